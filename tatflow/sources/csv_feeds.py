"""CSV feed readers for both profiles.

* ``csv_scan_inferred``: header names and inferred types, as ad hoc loads do.
* ``csv_scan_directory``: every feed file under a landing prefix as one text
  table, with the key of each line's file.
* ``delimited_bulk_load``: load by position with quotes as data; a line that
  does not split into the declared number of fields marks its file as failed.
* ``csv_scan_typed``: a declared text schema followed by the lake parsers.

All readers keep ``multiLine`` off so files split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tatflow.schemas import FEED_COLUMNS, FEED_TEXT_SCHEMA

CORRUPT_COLUMN = "_corrupt_record"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def relative_key(path: Column, root: str) -> Column:
    """The object key of a file: its decoded path relative to the landing root.

    File paths come back URL-encoded (a space is ``%20``), while a literal
    ``+`` stays as it is, so it is protected before decoding.  Every line has
    its path, so one without anything encoded is taken as it is.
    """
    decoded = F.when(path.contains("%"), F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))).otherwise(path)
    marker = root.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    return F.substring_index(decoded, marker, -1)


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV taking names from the header and inferring each column's type.

    Inference costs a full extra pass over the input; pipelines declare
    schemas instead and keep this for exploration.  It also lists every file once more, by
    default with a task for each, so files share a few tasks per core here.
    """
    tasks = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        return (
            spark.read.option("header", True)
            .option("inferSchema", True)
            .option("escape", '"')
            .option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.csv")
            .csv(path)
        )
    finally:
        spark.conf.set(LISTING_TASKS, tasks)


def csv_scan_directory(
    spark: SparkSession,
    root: str,
    prefix: str = "large",
    columns: list[str] | None = None,
) -> DataFrame:
    """Every ``.csv`` file under ``root/prefix`` as one all-text table.

    Repeated lines and resent files are kept; empty fields are NULL; header
    only files add nothing.  ``feed_key`` is each line's file key relative to
    ``root``.  With ``enforceSchema`` off, a header that does not name the
    declared columns fails the read instead of binding by position.
    """
    schema = FEED_TEXT_SCHEMA if columns is None else T.StructType(
        [T.StructField(c, T.StringType()) for c in columns]
    )
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("enforceSchema", False)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .csv(f"{root.rstrip('/')}/{prefix}")
    )
    names = [f.name for f in schema.fields]
    return df.select(relative_key(F.col("_metadata.file_path"), root).alias("feed_key"), *names)


def listed_key(path: Column, root: str) -> Column:
    """The object key of a path from a file listing (already decoded)."""
    marker = root.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    return F.substring_index(path, marker, -1)


def feed_listing(spark: SparkSession, path: str, root: str) -> DataFrame:
    """``feed_key`` and ``size_bytes`` of every ``.csv`` file under ``path``; contents are not read."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .load(path)
    )
    return files.select(listed_key(F.col("path"), root).alias("feed_key"), F.col("length").alias("size_bytes"))


def delimited_bulk_load(
    spark: SparkSession,
    path: str | list[str],
    columns: list[str] = FEED_COLUMNS,
    delimiter: str = ",",
    root: str | None = None,
) -> DataFrame:
    """Load delimited files by position into text columns, quotes as data.

    One header line per file is skipped.  Returns the columns, the file key
    (relative to ``root`` when given) and ``malformed``: true on a line that
    does not split into exactly ``len(columns)`` fields.  Every line is split whole,
    whichever columns a query asks for.  Spark refuses a query that reads only
    the malformed flag of a raw file, so ask for one of the columns as well.
    """
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in columns]
        + [T.StructField(CORRUPT_COLUMN, T.StringType())]
    )
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", delimiter)
        .option("quote", "")
        .option("escape", "\u0000")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .option("columnPruning", False)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .csv(path)
    )
    key_root = root if root is not None else path
    if not isinstance(key_root, str):
        raise ValueError("give the landing root when loading a list of files")
    return df.select(
        relative_key(F.col("_metadata.file_path"), key_root).alias("feed_key"),
        *columns,
        F.col(CORRUPT_COLUMN).isNotNull().alias("malformed"),
    )


def csv_scan_typed(spark: SparkSession, root: str, prefix: str = "large") -> DataFrame:
    """Read the transaction feed with the declared lake types.

    Dates are day-first with dashes; unreadable values become NULL.
    """
    from tatflow.operators.lake import typed_feed

    return typed_feed(csv_scan_directory(spark, root, prefix))
