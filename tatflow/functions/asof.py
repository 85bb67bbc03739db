"""As-of joins: what was in force at a point in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(rows: DataFrame, changes: DataFrame, time: str, value: str, ties: list[str] | None = None) -> DataFrame:
    """Add ``value`` to ``rows``: that of the last of ``changes`` at or before each row's ``time``.

    Both tables have the timestamp ``time``.  Changes without one come before all others, and rows
    without one after all changes.  ``ties`` orders changes at the same time, NULL first; of what is still
    equal any counts.  Rows before the first change get NULL.

    Changes are first reduced to the last of each day, so only one row per calendar day is put in one
    order.  Within a day rows meet the changes of that day, in one task per day: use this for files
    or days, and join lines to the result.
    """
    order = F.struct(F.col(time), *ties or [])
    dated = changes.select(F.to_date(time).alias("__day"), order.alias("__order"), F.struct(value).alias("__value"))
    own = rows.select(F.coalesce(F.to_date(time), F.lit("9999-12-31").cast("date")).alias("__day"), F.struct("*").alias("__row"))
    daily = dated.groupBy("__day").agg(F.max_by("__value", "__order").alias("__last"))
    earlier = Window.orderBy(F.asc_nulls_first("__day")).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        daily.unionByName(own.select("__day").distinct(), allowMissingColumns=True)
        .groupBy("__day")
        .agg(F.first("__last", ignorenulls=True).alias("__last"))
        .select(F.col("__day").alias("__on"), F.last("__last", ignorenulls=True).over(earlier).alias("__carried"))
    )
    both = own.withColumn("__order", F.struct(F.col(f"__row.{time}").alias(time))).select(
        "__day", "__row", F.col(f"__order.{time}").alias("__at"), F.lit(None).cast(dated.schema["__order"].dataType).alias("__order"),
        F.lit(None).cast(dated.schema["__value"].dataType).alias("__value"),
    ).unionByName(dated.withColumn("__at", F.col(f"__order.{time}")), allowMissingColumns=True)
    so_far = Window.partitionBy("__day").orderBy(
        F.asc_nulls_last("__at"), F.col("__row").isNotNull(), F.asc_nulls_first("__order")
    ).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("__found", F.last("__value", ignorenulls=True).over(so_far)).where("__row is not null")
    kept = [F.col(f"__row.`{c}`") for c in rows.columns if c != value]
    return found.join(F.broadcast(carried), F.col("__day") == F.col("__on"), "left").select(
        *kept, F.coalesce("__found", "__carried")[value].alias(value)
    )
