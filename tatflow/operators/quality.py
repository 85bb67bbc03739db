"""Constraint checks, row counts, column profiles and ordered previews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tatflow.schemas import CLIENT_LENGTH_LIMITS, TOP_CLIENT_LENGTH_LIMITS


def _violation(column: str, rule: str, broken: Column) -> Column:
    return F.when(
        broken,
        F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), F.col(column).alias("value")),
    )


def dimension_violations(limits: dict[str, int], key: str = "client_id") -> Column:
    """Array of ``(column_name, rule, value)`` for the rules a dimension line breaks.

    ``null_key`` when the key is NULL or empty, ``too_long`` over a declared
    length in characters, ``comma`` when a field holds a comma (the loader
    treats quotes as data, so a comma splits the line).
    """
    k = F.col(key)
    checks = [_violation(key, "null_key", k.isNull() | (k == ""))]
    for c, limit in limits.items():
        checks.append(_violation(c, "too_long", F.length(c) > limit))
    for c in limits:
        checks.append(_violation(c, "comma", F.col(c).contains(",")))
    return F.filter(F.array(*checks), lambda v: v.isNotNull())


def client_violations(clients: DataFrame, top: DataFrame) -> DataFrame:
    """One row per client reference line and broken rule, for both feeds."""
    all_clients = clients.select(
        F.lit("client_master").alias("table_name"),
        "client_id",
        F.inline(dimension_violations(CLIENT_LENGTH_LIMITS)),
    )
    top_clients = top.select(
        F.lit("client_top_list").alias("table_name"),
        "client_id",
        F.inline(dimension_violations(TOP_CLIENT_LENGTH_LIMITS)),
    )
    return all_clients.unionByName(top_clients).select(
        "table_name", "client_id", "column_name", "rule", "value"
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its number of rows, repeats and NULLs included."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def column_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum per column.

    One aggregation pass over ``df`` computes every statistic of every
    column; the result is then unpivoted to one row per column.
    """
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(v).alias("count"),
                F.avg(v).alias("mean"),
                F.stddev_samp(v).alias("stddev"),
                F.min(v).alias("min"),
                F.max(v).alias("max"),
            ).alias(c)
        )
    return df.agg(*aggs).select(F.inline(F.array(*[F.col(c) for c in columns])))


def ordered_preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows sorted by every column, ascending with NULLs first.

    Planned as a per-task top-``n`` followed by a merge of those candidates,
    never a full sort.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)
