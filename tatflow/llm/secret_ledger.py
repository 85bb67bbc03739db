"""Find secrets in versioned texts, scanning each distinct text once per rule version."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tatflow.llm.text import stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what it looks like, and how long the part that counts must be.

    ``group`` is the part of the match whose length is judged (0: all of it); a
    match that is too short is dropped, but the text it covers is used up.  Raise
    ``version`` when a pattern changes, so texts are scanned anew.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}/{self.version}"


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=12,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

MATCHES = "array<struct<rank:int,kind:string,rule:string,gap:int,size:int,counts:boolean>>"

LEDGER_SCHEMA = (
    "blob string, rules array<string>, findings array<struct<start:int,rank:int,kind:string,end:int,rule:string>>"
)


def _matches(rule: Rule, rank: int) -> Column:
    """All matches of a rule with the length of the text since the match before."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("content", rule.pattern, -1).alias("between"),
        F.regexp_extract_all("content", pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all("content", pattern, F.lit(rule.group)).alias("judged"),
    )
    found = F.transform(
        F.filter(parts, lambda m: m["whole"].isNotNull()),
        lambda m: F.struct(
            F.lit(rank).alias("rank"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.key).alias("rule"),
            F.length(m["between"]).alias("gap"),
            F.length(m["whole"]).alias("size"),
            (F.length(m["judged"]) >= rule.least).alias("counts"),
        ),
    )
    due = ~F.array_contains("seen", rule.key) & F.col("content").rlike(rule.pattern)
    return F.when(due, found).otherwise(F.array().cast(MATCHES))


def scan_new(addressed: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows for the texts and rule versions that ``ledger`` does not hold yet."""
    seen = ledger.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("seen"))
    keys = F.array(*[F.lit(r.key) for r in rules])
    due = (
        addressed.groupBy("blob")
        .agg(F.first("content").alias("content"))
        .join(seen, "blob", "left")
        .withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
        .withColumn("rules", F.array_except(keys, "seen"))
        .where(F.size("rules") > 0)
    )
    matches = F.concat(*[_matches(rule, rank) for rank, rule in enumerate(rules)])
    before = Window.partitionBy("blob", "m.rule").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("m.gap") + F.col("m.size")).over(before).cast("int")
    return (
        due.select("blob", "rules", F.posexplode_outer(matches).alias("at", "m"))
        .withColumn("end", end)
        .groupBy("blob")
        .agg(
            F.first("rules").alias("rules"),
            F.sort_array(
                F.collect_list(
                    F.when(
                        F.col("m.counts"),
                        F.struct(
                            (F.col("end") - F.col("m.size")).alias("start"),
                            F.col("m.rank").alias("rank"),
                            F.col("m.kind").alias("kind"),
                            F.col("end"),
                            F.col("m.rule").alias("rule"),
                        ),
                    )
                )
            ).alias("findings"),
        )
    )


def find_secrets(
    versions: DataFrame,
    ledger_path: str,
    path: str = "doc_id",
    content: str = "text",
    rules: tuple[Rule, ...] = RULES,
) -> DataFrame:
    """Secrets in every version of every path, from a ledger of texts scanned before.

    Each text is known by its SHA-256.  Texts and rule versions that the ledger at
    ``ledger_path`` does not hold are scanned, each distinct text once however many
    paths carry it, and added to the ledger; the findings then go back to all rows.
    The ledger is created if it does not exist, so a later run over a longer history
    scans only what is new.

    Returns one row per row of ``versions``: the ``path`` column, ``blob`` (the
    SHA-256) and ``findings``, an array of ``start, rank, kind, end`` by start and
    then by order of rules.  Positions count characters from 0, ``end`` is exclusive.
    Null counts as an empty text, which has no findings.  Other columns are ignored.
    """
    spark = versions.sparkSession
    addressed = versions.select(
        F.col(path).alias("path"), F.coalesce(F.col(content).cast("string"), F.lit("")).alias("content")
    ).withColumn("blob", F.sha2("content", 256))
    # Opening the ledger creates it where there is none.
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    scan_new(addressed, ledger, rules).write.mode("append").parquet(ledger_path)

    keys = [r.key for r in rules]
    known = (
        spark.read.schema(LEDGER_SCHEMA)
        .parquet(ledger_path)
        .groupBy("blob")
        .agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("findings")))).alias("findings"))
        .withColumn("findings", F.filter("findings", lambda f: f["rule"].isin(keys)))
        .where(F.size("findings") > 0)
    )
    # Written first, so that Spark can split the many paths of one text in the join.
    known = stored(known, "secret_findings")
    return addressed.select("path", "blob").join(known, "blob", "left").select(
        F.col("path").alias(path),
        "blob",
        F.coalesce("findings", F.array().cast(known.schema["findings"].dataType)).alias("findings"),
    )
