"""Parquet writers for snapshots and date-partitioned facts.

All writers leave no commit marker or summary files.  Partitioned writes
rebalance on the partition columns first: adaptive execution then splits a
large day over several tasks and merges small ones, so each day gets a few
well-sized files instead of one file per task per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tatflow.schemas import PARTITION_COLUMNS
from tatflow.session import NO_MARKER_OPTIONS


def parquet_overwrite(df: DataFrame, path: str) -> None:
    """Write an unpartitioned snapshot, replacing the previous one whole."""
    df.write.mode("overwrite").options(**NO_MARKER_OPTIONS).parquet(path)


def partitioned_overwrite(
    df: DataFrame,
    path: str,
    scope: str = "all",
    partition_cols: list[str] = PARTITION_COLUMNS,
    gather: bool = True,
) -> None:
    """Write a fact partitioned by ``partition_cols``.

    ``scope="all"`` replaces the whole dataset, so days no longer present
    disappear.  ``scope="touched"`` replaces only the partitions present in
    ``df`` and keeps every other one (dynamic partition overwrite).  Turn
    ``gather`` off if the rows of a partition lie together already.
    """
    if scope not in ("all", "touched"):
        raise ValueError(f"unknown overwrite scope {scope!r}")
    mode = "dynamic" if scope == "touched" else "static"
    gathered = df.hint("rebalance", *partition_cols) if gather else df
    (
        gathered.write.mode("overwrite")
        .options(**NO_MARKER_OPTIONS)
        .option("partitionOverwriteMode", mode)
        .option("compression", "zstd")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def parquet_append(df: DataFrame, path: str, partition_cols: list[str] | None = None) -> None:
    """Append rows to a dataset, optionally partitioned."""
    writer = df.write.mode("append").options(**NO_MARKER_OPTIONS)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
