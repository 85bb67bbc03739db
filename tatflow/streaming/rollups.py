"""A stream that keeps turnaround figures per day, month and year current from sums alone.

Each batch stores one row of sums for each business day and client that its files mention.  Figures of any
period are merged from these rows, so lines are read once, however late they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tatflow.functions.turnaround import case_turnaround
from tatflow.operators.lake import typed_feed, with_turnaround
from tatflow.sinks.versions import folder_for, make_current
from tatflow.streaming.common import run_available, write_batch
from tatflow.streaming.feeds import FEED_PREFIX, read_feed_stream

SUMS_SCHEMA = "bus_dt date, client_id string, total_tat bigint, tats bigint, total_value double, rslv_cnt bigint"


def partial_sums(lines: DataFrame) -> DataFrame:
    """Sums and counts per business day and client; those of several sets of lines can be added."""
    tat = case_turnaround()
    return (
        with_turnaround(typed_feed(lines, keep=[]))
        .groupBy("bus_dt", "client_id")
        .agg(
            F.sum(tat).alias("total_tat"),
            F.count(tat).alias("tats"),
            F.sum("inqr_amt").alias("total_value"),
            F.count("inqr_id").alias("rslv_cnt"),
        )
    )


def rollup(sums: DataFrame) -> DataFrame:
    """Figures per day, month and year, for each client and over all of them.

    Averages are taken from sums and counts, never from other averages.  Lines without a business date
    form one period of each grain.
    """
    periods = F.array(
        *[F.struct(F.lit(g).alias("grain"), F.trunc("bus_dt", g).alias("period")) for g in ("month", "year")],
        F.struct(F.lit("day").alias("grain"), F.col("bus_dt").alias("period")),
    )
    clients = F.array(
        F.struct(F.lit(False).alias("all_clients"), F.col("client_id")),
        F.struct(F.lit(True).alias("all_clients"), F.lit(None).cast("string").alias("client_id")),
    )
    figures = ("total_tat", "tats", "total_value", "rslv_cnt")
    return (
        sums.select(F.explode(periods).alias("p"), "client_id", *figures)
        .select("p.*", F.explode(clients).alias("c"), *figures)
        .groupBy("grain", "period", "c.all_clients", "c.client_id")
        .agg(*[F.sum(f).alias(f) for f in figures])
        .select(
            "grain", "period", "all_clients", "client_id", "total_tat",
            F.when(F.col("tats") > 0, F.col("total_tat") / F.col("tats")).alias("avg_tat"), "total_value", "rslv_cnt",
        )
    )


def turnaround_rollup_stream(
    spark: SparkSession, landing_root: str, output_dir: str, checkpoint: str, files_per_batch: int = 4, prefix: str = FEED_PREFIX
) -> str:
    """Add the sums of all newly landed files; returns where the sums are stored.

    A batch that is run again replaces its sums.  Read the figures with ``read_rollup``.
    """
    output = folder_for(spark, output_dir, checkpoint)

    def add(batch: DataFrame, batch_id: int) -> None:
        # Summed by all tasks, then written by one.
        write_batch(partial_sums(batch).repartition(1), output, batch_id, [])

    run_available(read_feed_stream(spark, landing_root, prefix, files_per_batch).writeStream.foreachBatch(add), checkpoint)
    make_current(spark, output_dir, output)
    return output


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    """The figures of all files whose sums are stored at ``path``."""
    return rollup(spark.read.schema(SUMS_SCHEMA).parquet(path))
