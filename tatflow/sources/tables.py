"""Read the landed tables kept as one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = ["inquiry_feed", "client_master", "client_top_list", "arrival_events", "landed_objects"]


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The landed table ``name`` under ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction feed lines as text, with the key of the file they came from."""
    return read_table(spark, source_dir, "inquiry_feed")


def client_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-clients reference feed lines."""
    return read_table(spark, source_dir, "client_master")


def top_client_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-clients reference feed lines."""
    return read_table(spark, source_dir, "client_top_list")


def arrival_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Storage arrival notifications as received."""
    return read_table(spark, source_dir, "arrival_events")


def landed_objects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Storage listing of the landing area."""
    return read_table(spark, source_dir, "landed_objects")
