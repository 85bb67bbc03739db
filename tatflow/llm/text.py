"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tatflow.session import new_run_dir

# Unicode white space inside a character class, without the four ASCII
# separators (1C to 1F) that Python also counts as white space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# ASCII white space in the SQL regular expressions.
ASCII_SPACE = r"[\x20\x09-\x0D]"

PART = 500

# Spark's setting for how many rows travel to Python at once, and its value for texts.
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1000

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = ASCII_UPPER.lower()


def folded_words(text: str) -> list[bytes]:
    """Words between ASCII white space as UTF-8, with A-Z in lower case."""
    return text.encode().lower().split()


def send_few_texts(spark: SparkSession) -> None:
    """Let at most ``BATCH_ROWS`` rows travel to Python at once for the rest of the session.

    Spark counts rows and not bytes, and its usual 10,000 long texts would take much of an
    executor's memory.
    """
    if int(spark.conf.get(BATCH_SETTING)) > BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, str(BATCH_ROWS))


def per_text(parse: Callable[[], Callable[[str], tuple]], schema: str) -> Callable[[Column], Column]:
    """A vectorized UDF that maps each text (null counts as empty) to a struct.

    ``parse`` builds the function for one text once per task, so models and
    vocabularies are loaded once and not per batch.
    """
    names = [field.split()[0] for field in schema.split(",")]
    send_few_texts(SparkSession.active())

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        one = parse()
        for texts in batches:
            # Results leave in small parts, as they can be larger than the texts.
            for at in range(0, len(texts), PART):
                yield pd.DataFrame([one(t or "") for t in texts.iloc[at : at + PART]], columns=names)

    return F.pandas_udf(run, schema)


def known_id(doc_id: Column) -> Column:
    """An integer id for joins and windows, where a null id is the smallest of all."""
    return F.coalesce(doc_id.cast("long"), F.lit(-(2**63)))


def text_hash(text: Column) -> Column:
    """64-bit hash of a text that, with the id, tells rows of a table apart (null: empty)."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into the shared working folder and return the written table.

    Later steps all read the same rows, and losing an executor costs no more
    than reading a file again.
    """
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
