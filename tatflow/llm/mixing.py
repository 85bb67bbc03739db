"""Mix sources to target weights by systematic sampling of documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tatflow.functions.ranking import global_row_number
from tatflow.llm.text import known_id, stored, text_hash

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
SEED = 42
# Documents are drawn from large to small, in steps of sizes that differ by at most this factor.
STEP = 4


def word_count(text: Column) -> Column:
    """Words between ASCII white space (null: none)."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...], total_share: float, most_copies: int
) -> DataFrame:
    """Target size of each source, given its ``source`` and ``source_size``.

    Sources in order of name, null last, take the weights in turn.  Each gets the
    share of ``total_share`` times all sizes that its weight gives it, but at most
    ``most_copies`` times its own size; the excess is shared among the others by
    weight until no target is above its limit.  There is one level, target over
    weight, at which the shares of the sources below their limit use up the rest:
    sources are taken in order of limit over weight until the level is under the next.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    wheel = F.array(*[F.lit(float(w)) for w in weights])
    levels = (
        sizes.withColumn("turn", (F.row_number().over(named) - 1) % len(weights))
        .withColumn("weight", F.element_at(wheel, (F.col("turn") + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(most_copies)))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("rest", F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.when(F.col("rest") / F.col("open") <= F.col("ratio"), F.col("rest") / F.col("open")))
        .withColumn("level", F.min_by("level", F.when(F.col("level").isNotNull(), F.col("ratio"))).over(everything))
    )
    target = F.least("limit", F.coalesce(F.col("weight") * F.col("level"), F.col("limit")))
    return levels.select("source", "source_size", target.alias("target"))


def sample_copies(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_copies: int = MOST_COPIES,
    seed: int = SEED,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: ``doc_id, row`` (a hash of the text),
    ``source, size`` (words), ``source_size, target, copies``.  Documents of a source stand
    in order of size, largest first.  The expected copies of each are added up from one random
    offset, and a document is taken once for each whole number that the sum crosses at it.

    Expected copies are what the target still lacks over the words still to come, found anew
    for each step of sizes.  So smaller documents make up for what larger ones took too much or
    too little, and a source is off its target by about the size of its smallest documents,
    if they can make up for the others.  There are as many steps as the longest text needs.

    The offset depends on ``seed`` and the source's name, so reruns agree.  Sources without words
    give nothing.  Null texts count as empty and null sources as a source of their own; repeated
    rows are documents of their own.
    """
    light = docs.select(
        F.col(doc_id).alias("doc_id"),
        text_hash(F.col(text)).alias("row"),
        F.col(source).alias("source"),
        word_count(F.col(text)).alias("size"),
    )
    order = [F.col("source").asc_nulls_last(), F.col("size").desc(), F.col("doc_id"), F.col("row")]
    step = F.floor(F.log(F.greatest("size", F.lit(1)).cast("double")) / F.log(F.lit(float(STEP)))).cast("int")
    placed = stored(global_row_number(stored(light, "mix_sizes"), order, "place").withColumn("step", step), "mix_places")
    steps = stored(
        placed.groupBy("source", "step").agg(
            F.count(F.lit(1)).alias("docs"), F.sum("size").alias("words"), F.min("place").alias("first")
        ),
        "mix_steps",
    )
    sizes = steps.groupBy("source").agg(F.sum("words").alias("source_size"))
    # Dividing by 2^53 gives an offset from 0 up to, but not including, 1.
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit("\0"))), 11) / F.lit(2.0**53)
    state = source_targets(sizes, weights, total_share, most_copies).select(
        F.col("source").alias("s"), "source_size", "target",
        F.col("target").alias("due"), F.col("source_size").alias("rest"), offset.alias("sum"),
    )
    rate = F.when(F.col("rest") > 0, F.greatest(F.lit(0.0), F.least(F.lit(float(most_copies)), F.col("due") / F.col("rest"))))
    place = F.col("place") - F.col("first")
    crossed = F.floor(F.col("sum") + (place + 1) * F.col("rate")) - F.floor(F.col("sum") + place * F.col("rate"))
    drawn = []
    for at in range(steps.agg(F.max("step")).first()[0] or 0, -1, -1):
        own = steps.where(F.col("step") == at).drop("step")
        plan = stored(
            state.join(own, F.col("s").eqNullSafe(F.col("source")), "left").drop("source").withColumn("rate", F.coalesce(rate, F.lit(0.0))),
            "mix_rates",
        )
        drawn.append(
            stored(
                placed.where(F.col("step") == at)
                .join(plan, F.col("source").eqNullSafe(F.col("s")))
                .withColumn("copies", F.least(crossed, F.lit(most_copies)).cast("int"))
                .select("doc_id", "row", "source", "size", "source_size", "target", "copies"),
                "mix_copies",
            )
        )
        taken = drawn[-1].groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"))
        state = plan.join(taken, F.col("s").eqNullSafe(F.col("source")), "left").select(
            "s", "source_size", "target",
            (F.col("due") - F.coalesce("taken", F.lit(0))).alias("due"),
            (F.col("rest") - F.coalesce("words", F.lit(0))).alias("rest"),
            # Whole numbers that were crossed before do not matter.
            ((F.col("sum") + F.coalesce("docs", F.lit(0)) * F.col("rate")) % 1).alias("sum"),
        )
    return reduce(DataFrame.unionByName, drawn)


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The mix itself: rows of ``docs`` with all their columns, each as often as it is taken.

    Takes the options of ``sample_copies``.  Rows with equal id and text take turns at
    the places that were drawn for them.
    """
    alike = Window.partitionBy("__id", "__row").orderBy("__id")
    taken = (
        sample_copies(docs, doc_id, text, **options)
        .select(known_id(F.col("doc_id")).alias("__id"), F.col("row").alias("__row"), "copies")
        .groupBy("__id", "__row")
        .agg(F.collect_list("copies").alias("__copies"))
        .where(F.exists("__copies", lambda n: n > 0))
    )
    rows = docs.withColumns({"__id": known_id(F.col(doc_id)), "__row": text_hash(F.col(text))})
    return (
        rows.join(taken, ["__id", "__row"])
        .withColumn("__turn", F.row_number().over(alike))
        .withColumn("__times", F.element_at("__copies", F.col("__turn")))
        .where("__times > 0")
        .withColumn("__time", F.explode(F.sequence(F.lit(1), F.col("__times"))))
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )
