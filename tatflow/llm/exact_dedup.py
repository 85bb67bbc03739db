"""Find documents with identical texts by refining groups step by step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatflow.llm.text import stored

PREFIX = 256


def sized_texts(docs: DataFrame, text: str) -> DataFrame:
    """Add ``size`` and ``prefix`` of each text (null counts as empty)."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns({"size": F.octet_length(whole), "prefix": F.xxhash64(F.substring(whole, 1, PREFIX))})


def shared_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that more than one row has."""
    return rows.groupBy(*keys).agg(F.sum("copies").alias("n")).where("n > 1").select(*keys)


def identical_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``docs``, which row of its group of identical texts stays.

    Returns ``doc_id, keep_id, group_size, kept`` and what the groups were made by: ``size``
    (bytes), ``prefix`` (a hash of the beginning) and ``digest``, the SHA-256 of the text
    in hex, or null where no other row has the same size and beginning.  Texts are compared without
    any change; null counts as empty.  The largest ``doc_id`` of a group stays
    (a null id is smaller than any other).  Rows repeated whole all come back,
    and exactly one of them stays.  Other columns are ignored.

    Rows are grouped by length, then by length and a hash of the first
    ``PREFIX`` characters.  Only rows that still share a group have their whole
    text hashed (SHA-256); the others are known to be alone.  What is shuffled for
    grouping are ids and numbers; whole texts move only in the last step.
    """
    sized = sized_texts(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("content")), "content")
    # One row per id, length and prefix: repeated rows are counted, not listed.
    light = stored(
        sized.groupBy("doc_id", "size", "prefix").agg(F.count(F.lit(1)).alias("copies")), "identical_texts"
    )
    # The keys of groups are written, so that a join can split a group that holds many rows.
    lengths = stored(shared_keys(light, ["size"]), "identical_texts")
    same_length = light.join(lengths, "size", "left_semi")
    prefixes = stored(shared_keys(same_length, ["size", "prefix"]), "identical_texts")
    shared = same_length.join(prefixes, ["size", "prefix"], "left_semi")
    alone = light.join(prefixes, ["size", "prefix"], "left_anti")

    survivors = shared.select(F.col("doc_id").alias("id"), F.col("size").alias("s"), F.col("prefix").alias("p"))
    full = (
        sized.join(
            survivors,
            F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("size") == F.col("s")) & (F.col("prefix") == F.col("p")),
            "left_semi",
        )
        .select("doc_id", "size", "prefix", F.sha2(F.coalesce("content", F.lit("")), 256).alias("digest"))
        .groupBy("doc_id", "size", "prefix", "digest")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    full = stored(full, "identical_texts")
    groups = full.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    columns = ["doc_id", "keep_id", "group_size", "kept", "size", "prefix", "digest"]
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
    judged = (
        full.join(stored(groups, "identical_texts"), "digest")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .withColumn("kept", stays)
        .select(*columns)
    )
    single = alone.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long"), "kept": F.lit(True), "digest": F.lit(None).cast("string")}
    ).select(*columns)
    return judged.unionByName(single)
