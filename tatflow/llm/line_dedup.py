"""Drop lines that repeat across documents, keeping each in one document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tatflow.llm.text import ASCII_LOWER, ASCII_SPACE, ASCII_UPPER, known_id, stored, text_hash

MIN_CHARS = 40
MIN_DOCS = 5
BATCHES = 4
FANOUT = 2


def line_key(line: Column) -> Column:
    """What makes two lines the same: no white space at the ends, A-Z in lower case."""
    bare = F.regexp_replace(line, rf"^{ASCII_SPACE}+|(?<!{ASCII_SPACE}){ASCII_SPACE}+\z", "")
    return F.translate(bare, ASCII_UPPER, ASCII_LOWER)


class LineRuns:
    """Sorted runs of line hashes in levels, as written tables.

    A run holds one row per line hash: in how many documents it was seen and
    the largest id among them.  Batches arrive in descending order of id, so the
    first batch that holds a line settles which document keeps it, and once a
    line was seen in ``min_docs`` documents nothing about it can change.  Each
    new batch is anti-joined with those settled lines and adds the rest as a run of
    its own.  When a level has ``fanout`` runs, they are merged into one run of the
    next level.
    """

    HASH = ["h1", "h2"]

    def __init__(self, min_docs: int, fanout: int = FANOUT):
        self.min_docs, self.fanout = min_docs, fanout
        self.levels: list[list[DataFrame]] = []

    def merged(self, runs: list[DataFrame]) -> DataFrame:
        both = runs[0]
        for run in runs[1:]:
            both = both.unionByName(run)
        return both.groupBy(*self.HASH).agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))

    def written(self, run: DataFrame) -> DataFrame:
        return stored(run.sortWithinPartitions(*self.HASH), "line_runs")

    def add(self, batch: DataFrame) -> None:
        """Add the distinct ``(h1, h2, doc_id)`` rows of one batch."""
        own = batch.groupBy(*self.HASH).agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("keeper"))
        for run in (run for level in self.levels for run in level):
            settled = run.where(F.col("docs") >= self.min_docs).select(*self.HASH)
            own = own.join(settled, self.HASH, "left_anti")
        carried, level = self.written(own), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(carried)
            if len(self.levels[level]) < self.fanout:
                return
            carried, self.levels[level] = self.written(self.merged(self.levels[level])), []
            level += 1

    def repeated(self) -> DataFrame:
        """Lines seen in at least ``min_docs`` documents, with the id that keeps each."""
        runs = [run for level in self.levels for run in level]
        return self.merged(runs).where(F.col("docs") >= self.min_docs).select(*self.HASH, "keeper")


def drop_repeated_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    batches: int = BATCHES,
) -> DataFrame:
    """Remove lines found in many documents from all but the one with the largest id.

    Returns all rows and columns of ``docs`` with ``text`` rewritten, and adds
    ``n_lines`` (before) and ``n_dropped``.  Lines end at ``\\n``; a null or empty
    text is one empty line, and becomes an empty text.  Lines are equal when
    ``line_key`` gives the same; keys shorter than ``min_chars`` characters or in
    fewer than ``min_docs`` distinct ids never lose a line.  A line repeated inside
    the document that keeps it stays there each time.  Rows repeated whole are treated
    alike, and null ids count as one document with the smallest id.  Columns named
    ``n_lines`` or ``n_dropped`` are replaced.

    Only hashes of long lines (128 bits), ids and positions are shuffled by line.
    """
    ident = known_id(F.col(doc_id))
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)
    row_hash = text_hash(F.col(text))

    keyed = (
        docs.select(ident.alias("doc_id"), row_hash.alias("row"), F.posexplode(lines).alias("at", "line"))
        .where(F.length("line") >= min_chars)
        .withColumn("key", line_key(F.col("line")))
        .where(F.length("key") >= min_chars)
        .select("doc_id", "row", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    keyed = stored(keyed, "line_keys")

    cuts = [k / batches for k in range(1, batches)]
    bounds = keyed.agg(F.percentile_approx("doc_id", cuts, 1000).alias("b")).first()["b"] if cuts else []
    edges = [None, *sorted(set(bounds or [])), None]
    runs = LineRuns(min_docs)
    for low, high in reversed(list(zip(edges, edges[1:]))):
        batch = keyed
        if low is not None:
            batch = batch.where(F.col("doc_id") > low)
        if high is not None:
            batch = batch.where(F.col("doc_id") <= high)
        runs.add(batch.select("h1", "h2", "doc_id").distinct())

    drops = (
        keyed.join(stored(runs.repeated(), "line_runs"), ["h1", "h2"])
        .where(F.col("doc_id") != F.col("keeper"))
        .select("doc_id", "row", "at")
        .distinct()
        .groupBy("doc_id", "row")
        .agg(F.sort_array(F.collect_list("at")).alias("__drops"))
        .select(F.col("doc_id").alias("__id"), F.col("row").alias("__row"), "__drops")
    )
    joined = docs.drop("n_lines", "n_dropped").join(
        drops, (ident == F.col("__id")) & (row_hash == F.col("__row")), "left"
    )
    # What stays are the stretches between dropped lines.
    ends = F.concat(F.col("__drops"), F.array(F.size(lines)))
    kept = F.flatten(
        F.transform(
            F.arrays_zip(F.concat(F.array(F.lit(-1)), F.col("__drops")).alias("a"), ends.alias("b")),
            lambda s: F.slice(lines, s["a"] + 2, s["b"] - s["a"] - 1),
        )
    )
    rewritten = F.when(F.col("__drops").isNull(), F.coalesce(F.col(text), F.lit(""))).otherwise(
        F.array_join(kept, "\n")
    )
    return joined.select(
        *[rewritten.alias(text) if c == text else F.col(f"`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped")],
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("__drops"), F.lit(0)).cast("long").alias("n_dropped"),
    )
