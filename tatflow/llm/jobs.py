"""Corpus jobs over a folder of tables: each takes (spark, source_dir) and returns a table.

``documents`` holds ``doc_id, text, lang, source, n_chars``, ``labels`` holds
``doc_id, quality, toxic``, and ``embeddings`` holds ``vec_id, embedding, label``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tatflow.llm import (
    bpe,
    class_lm,
    exact_dedup,
    line_dedup,
    mixing,
    quality_rules,
    secret_ledger,
    simhash,
    token_alignment,
    token_counts,
    toxicity,
    vector_codes,
)
from tatflow.llm.text import stored
from tatflow.session import new_run_dir
from tatflow.sources.tables import read_table

TOKEN_LIMIT = 512

# Shorter texts are poor whatever the learned rules say, and so are those of which more than this
# percentage of words lies in repeated passages.
LEAST_WORDS = 20
MOST_REPEATED = 30


def fold(doc_id: Column) -> Column:
    """One of five parts of the corpus, by a checksum of the id."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(5))


def digest(value: Column) -> Column:
    return F.sha2(value, 256)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold 0."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").where(fold(F.col("doc_id")) != 0)
    scored = toxicity.score_toxicity(docs, toxicity.learn(docs, labels))
    return scored.select(
        "doc_id",
        F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, source_dir, "documents"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def token_id_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of tokens, and digests of the token ids and the decoded text, of every document."""
    definition = bpe.read_definition("word_bpe_49k.json")
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    coded = bpe.encode(docs, definition, decoded="decoded")
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        digest(F.col("ids")).alias("ids_sha256"),
        digest(F.col("decoded")).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of every document by a class bigram model learned outside the held-out fold 1."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id")) == 1, F.lit(False))
    return class_lm.score_texts(docs, ~held_out).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def repeated_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines dropped from every document because others hold them too, and a digest of the rest."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", digest(F.col("text")).alias("kept_sha256")
    )


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context limit."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, bpe.read_definition("byte_bpe_50k.json"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: how many of each kind, and where."""
    found = secret_ledger.find_secrets(
        read_table(spark, source_dir, "documents").select("doc_id", "text"), new_run_dir(spark, "secret_ledger")
    )
    listed = F.array_join(
        F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))),
        ",",
    )

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, digest(listed).alias("base_sha256"), listed.alias("spans"))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document stays of each group with identical texts, and a digest of every text."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    groups = exact_dedup.identical_texts(docs)
    # A text that no other row resembles is the only one of its size and beginning.
    own = exact_dedup.sized_texts(docs, "text").select(
        F.col("size").alias("s"), F.col("prefix").alias("p"), digest(F.coalesce("text", F.lit(""))).alias("own")
    )
    alone = groups.where("digest is null").join(own, (F.col("size") == F.col("s")) & (F.col("prefix") == F.col("p")))
    columns = ["doc_id", "keep_id", "group_size", "kept"]
    return (
        groups.where("digest is not null")
        .select(*columns, F.col("digest").alias("text_sha256"))
        .unionByName(alone.select(*columns, F.col("own").alias("text_sha256")))
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix of sources takes from every document."""
    copies = mixing.sample_copies(read_table(spark, source_dir, "documents"))
    return copies.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics of every document, and whether fixed limits and the learned rules keep it."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    measured = stored(quality_rules.measure(docs).drop("text"), "quality_rules")
    rule = quality_rules.first_rule(quality_rules.learn(measured, read_table(spark, source_dir, "labels")))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return (
        measured.select("doc_id", *[f"statistics.{c}" for c in columns], rule.alias("rule"))
        .withColumn("base_failed", failed)
        .select("doc_id", *columns, "base_failed", (~F.col("base_failed") & (F.col("rule") == 0)).alias("kept"), "rule")
    )


def compressed_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """A short code for every vector, with its error and that of all vectors with the same label."""
    coded, codebooks = vector_codes.compress(read_table(spark, source_dir, "embeddings"), keep=("label",))
    coded = stored(coded, "vector_codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(stored(totals, "vector_codes"), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.sha2(F.lit(vector_codes.listed(codebooks)), 256).alias("codebooks_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual its links are."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    aligned = token_alignment.align(docs, bpe.read_definition("byte_bpe_50k.json"), token_alignment.read_model("piece_bpe_32k.model"))
    groups = F.when(F.col("groups") == "", "").otherwise(digest(F.col("groups")))
    slim = aligned.withColumn("groups_sha256", groups).drop("groups")
    return token_alignment.with_link_counts(slim).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
