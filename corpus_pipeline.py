"""Turn raw documents into token ids for training, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and returns a table that is written
and read again as the next one's ``docs``.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tatflow.llm import bpe, line_dedup, mixing, simhash, toxicity
from tatflow.llm.text import stored
from tatflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove documents that are likelier toxic than not, as learned from ``labels``."""
    grammar = toxicity.learn(docs, read_table(spark, source_dir, "labels"))
    return toxicity.score_toxicity(docs, grammar, score="__score").where("__score < 0.5").drop("__score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep each line that many documents share in one of them only."""
    slim = line_dedup.drop_repeated_lines(docs).select(docs.columns)
    return slim.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take documents so that sources have their target weights; some are taken twice."""
    return mixing.mix_sources(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each text (little-endian 32-bit integers), with a digest of what they decode to."""
    definition = bpe.read_definition("word_bpe_49k.json")
    coded = bpe.encode(docs, definition, decoded="decoded")
    return coded.select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), "corpus/" + name.replace(" ", "_"))
    return docs
