"""Dense 1-based positions in a global order without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tatflow.session import materialize


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Add ``name``: each row's 1-based position when ``df`` is sorted by ``order``.

    A window without a partition would pull every row into one task.  Here
    the rows are range-partitioned by a global sort, numbered within each
    partition, and shifted by the row counts of all earlier partitions; only
    one count per partition travels to a broadcast.  The sorted rows are
    materialized once so both uses see the same partitioning.  ``order`` must make the
    position unique (end it with a key) for the result to be repeatable.
    """
    part = "__range_part"
    sorted_rows = materialize(df.orderBy(*order).withColumn(part, F.spark_partition_id()))
    local = F.row_number().over(Window.partitionBy(part).orderBy(*order))
    counts = sorted_rows.groupBy(part).agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(part, F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    return (
        sorted_rows.withColumn("__local", local)
        .join(F.broadcast(offsets), on=[part], how="inner")
        .withColumn(name, F.col("__local") + F.col("__offset"))
        .drop(part, "__local", "__offset")
    )
