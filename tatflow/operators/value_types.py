"""What types the values of landed files have, and which files depart from the usual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tatflow.functions.parsing import day_first_date
from tatflow.schemas import FEED_COLUMNS
from tatflow.session import materialize

# From narrow to wide, with the kinds of values that each type covers.
TYPES = {
    "integer": ["integer"],
    "decimal": ["integer", "decimal"],
    "date": ["date"],
    "text": ["integer", "decimal", "date", "text"],
}

# A column's usual type covers at least this share of its values.
USUAL_SHARE = 0.9


def value_kind(value: Column) -> Column:
    """The narrowest type of one text, untrimmed: ``007`` and `` 2`` are text."""
    number = r"^-?(0|[1-9][0-9]*)"
    whole = value.rlike(number + r"\z") & value.try_cast("bigint").isNotNull()
    date = value.rlike(r"^[0-9-]+\z") & day_first_date(value, "-").isNotNull()
    return F.when(whole, "integer").when(value.rlike(number + r"(\.[0-9]+)?\z"), "decimal").when(date, "date").otherwise("text")


def type_summary(lines: DataFrame, columns: list[str] = FEED_COLUMNS) -> DataFrame:
    """Per file, column and kind of value: how many values there are, and the smallest.

    Summaries of any two sets of lines merge by adding ``values`` and taking the smaller ``least``.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    return (
        lines.select("feed_key", cells.alias("cell"))
        .where("cell.value is not null")
        .groupBy("feed_key", "cell.column_name", value_kind(F.col("cell.value")).alias("kind"))
        .agg(F.count(F.lit(1)).alias("values"), F.min("cell.value").alias("least"))
    )


def common_type(share: float) -> Column:
    """Over the grouped rows of a type summary: the first type that covers ``share`` of all values."""
    everything = F.sum("values")
    found = F.lit("text")
    for name in reversed(TYPES):
        covered = F.sum(F.when(F.col("kind").isin(TYPES[name]), F.col("values")).otherwise(0))
        found = F.when(covered >= share * everything, name).otherwise(found)
    return found


def type_drift(summary: DataFrame) -> DataFrame:
    """Files in which a column has another type than usual, with the values that the usual type does not cover.

    The summary is stored first, as it is read twice and takes all values to make.
    """
    summary = materialize(summary)
    usual = summary.groupBy("column_name").agg(common_type(USUAL_SHARE).alias("usual_type"))
    # One row for each column of the feed.
    judged = summary.join(F.broadcast(usual), "column_name")
    covered = F.lit(False)
    for name, kinds in TYPES.items():
        covered = F.when(F.col("usual_type") == name, F.col("kind").isin(kinds)).otherwise(covered)
    return (
        judged.withColumn("misfit", ~covered)
        .groupBy("column_name", "feed_key", "usual_type")
        .agg(
            common_type(1.0).alias("file_type"),
            F.sum(F.when(F.col("misfit"), F.col("values")).otherwise(0)).alias("misfits"),
            F.min(F.when(F.col("misfit"), F.col("least"))).alias("value"),
        )
        .where("usual_type != file_type")
    )
