"""Small hand-made feeds used by the unit tests (all values made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import types as T

from tatflow.schemas import FEED_TEXT_SCHEMA, TOP_CLIENT_TEXT_SCHEMA

# Eight feed lines in lake form: a never-reopened case, a leap day, a negative
# turnaround, a NULL inquiry id, a NULL client key, a year boundary and a NULL
# business date.
GOLDEN_LINES = [
    ("01-06-2020", "1", "I1", "C1", "20-05-2020", "01-05-2020", "04-05-2020", "18-05-2020", "1", "100", "USD", "Owner A"),
    ("01-06-2020", "1", "I2", "C1", "25-05-2020", "10-05-2020", "14-05-2020", "21-05-2020", "2", "250", "EUR", "Owner B"),
    ("01-06-2020", "007", "I3", "C1", "12-05-2020", "02-05-2020", "12-05-2020", None, "0", "50", "USD", "Owner A"),
    ("01-06-2020", "2", "I4", "C2", "03-03-2020", "28-02-2020", "01-03-2020", None, "0", None, "USD", "Owner C"),
    ("02-06-2020", "2", "I5", "C2", "10-05-2020", "08-05-2020", "03-05-2020", "09-05-2020", "1", "10", "GBP", "Owner C"),
    ("02-06-2020", "2", None, "C2", "10-05-2020", "05-05-2020", "02-05-2020", "10-05-2020", "1", "20", "GBP", "Owner C"),
    ("02-06-2020", "3", "I7", None, "02-01-2020", "30-12-2019", "31-12-2019", "01-01-2020", "1", "70", "USD", "Owner B"),
    (None, "3", "I8", "C3", "06-05-2020", "01-05-2020", "02-05-2020", "04-05-2020", "1", "5", "USD", "Owner A"),
]

GOLDEN_TATS = [(3, 2), (4, 4), (10, None), (2, None), (-5, 1), (-3, 0), (1, 1), (1, 2)]

TOP = [("C1", "Y"), ("C9", "Y")]

KEYED_SCHEMA = T.StructType([T.StructField("feed_key", T.StringType())] + FEED_TEXT_SCHEMA.fields)


def slash(row: tuple) -> tuple:
    """The warehouse form of a line: '-' becomes '/' in the five dates."""
    dates = {0, 4, 5, 6, 7}
    return tuple(v.replace("-", "/") if i in dates and v is not None else v for i, v in enumerate(row))


def lines(spark: SparkSession, rows=None, key: str = "large/s1/investigations_20200602_1.csv", form=None) -> DataFrame:
    rows = GOLDEN_LINES if rows is None else rows
    if form is not None:
        rows = [form(r) for r in rows]
    return spark.createDataFrame([(key, *r) for r in rows], KEYED_SCHEMA)


def top(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(TOP if rows is None else rows, TOP_CLIENT_TEXT_SCHEMA)

