"""Group near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tatflow.llm.components import connected_components
from tatflow.llm.text import folded_words, known_id, per_text, stored, text_hash

SHINGLE = 4
MAX_BITS = 4
BLOCKS = 6
PIVOTS = 16
TILE = 2048
HASH_SEED = 42
BYTES_AT_ONCE = 1 << 19


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of a text's word shingles, repeats included, as a signed integer.

    A bit is set if it is set in over half of the shingles' hashes.  A text of
    fewer words is one shingle; a text without words has fingerprint zero.
    """
    words = folded_words(text)
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.frombuffer(b"".join(map(partial(xxh64_digest, seed=HASH_SEED), map(b" ".join, runs))), np.uint8)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BYTES_AT_ONCE):
        ones += np.unpackbits(hashes[i : i + BYTES_AT_ONCE].reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes) // 8).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, fingerprint`` of each row of ``docs`` (null counts as an empty text)."""
    made = per_text(lambda: lambda t: (fingerprint(t, shingle),), "f long")
    return docs.select(F.col(doc_id).alias("doc_id"), made(F.col(text))["f"].alias("fingerprint"))


def block_keys(value: Column, max_bits: int, blocks: int) -> Column:
    """Keys of which two fingerprints at most ``max_bits`` apart share at least one.

    The 64 bits are cut into ``blocks`` parts.  That many differing bits touch at
    most ``max_bits`` parts, so the others are equal; each choice of so many parts is a key.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    keys = []
    for number, chosen in enumerate(combinations(masks, blocks - max_bits)):
        mask = sum(chosen)
        keys.append(F.xxhash64(F.lit(number), value.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))))
    return F.array(*keys)


def pivot_table(values: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Hamming distance of each fingerprint to each pivot, one row per pivot."""
    return np.bitwise_count(values[None, :] ^ pivots[:, None]).astype(np.int8)


def join_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the groups of rows ``i`` and ``j``; ``root`` names each row's group by its first row."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def links_within(keys: np.ndarray, values: np.ndarray, max_bits: int, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints at most ``max_bits`` apart under a common key.

    Rows are put in order of key and distance to the first pivot.  Two fingerprints
    differ by at least as many bits as their distances to any pivot do, so a row is
    compared only with the rows after it up to ``max_bits`` further from the first
    pivot, and pairs further apart from another pivot are discarded.  What survives is
    verified bit by bit.  Only one link per row comes back: to the first row of its group.
    """
    table = pivot_table(values, pivots)
    order = np.lexsort((table[0], keys))
    keys, values, table = keys[order], values[order], table[:, order]
    root = np.arange(len(keys))
    reach = np.arange(len(keys))
    step = 1
    while len(reach := reach[reach + step < len(keys)]):
        after = reach + step
        near = (keys[reach] == keys[after]) & (table[0, after] - table[0, reach] <= max_bits)
        reach = reach[near]
        i, j = reach, reach + step
        for distances in table[1:]:
            close = np.abs(distances[i] - distances[j]) <= max_bits
            i, j = i[close], j[close]
        same = np.bitwise_count(values[i] ^ values[j]) <= max_bits
        root = join_roots(root, i[same], j[same])
        step += 1
    moved = (root != np.arange(len(keys))) & (values != values[root])
    return values[moved], values[root[moved]]


def close_links(distinct: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS, pivots: int = PIVOTS) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints at most ``max_bits`` apart.

    Fingerprints meet under the keys of ``block_keys``.  A key with over ``TILE``
    fingerprints is cut into slices that meet pairwise, so no task holds more than two
    slices of a key at once and no pair is missed.  More ``blocks`` make more, but
    smaller groups; use 7 from some hundred million fingerprints on.
    """
    keyed = distinct.select("fingerprint", F.explode(block_keys(F.col("fingerprint"), max_bits, blocks)).alias("key"))
    large = keyed.groupBy("key").count().where(F.col("count") > TILE).select("key", F.ceil(F.col("count") / TILE).alias("slices"))
    slices = F.coalesce("slices", F.lit(1))
    slot = F.pmod(F.xxhash64("key", "fingerprint"), slices)
    meets = F.transform(
        F.sequence(F.lit(0).cast("long"), slices - 1),
        lambda other: F.xxhash64("key", F.least(slot, other), F.greatest(slot, other)),
    )
    tiled = keyed.join(large, "key", "left").select(
        "fingerprint", F.explode(F.when(F.col("slices").isNull(), F.array("key")).otherwise(meets)).alias("key")
    )
    marks = np.random.default_rng(HASH_SEED).integers(0, 2**64, pivots, dtype=np.uint64)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy(np.int64)])
            values = np.concatenate([values, batch["fingerprint"].to_numpy(np.int64).view(np.uint64)])
            if not len(keys):
                continue
            # The last key may go on in the next batch.
            full = np.searchsorted(keys, keys[-1])
            a, b = links_within(keys[:full], values[:full], max_bits, marks)
            yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})
            keys, values = keys[full:], values[full:]
        a, b = links_within(keys, values, max_bits, marks)
        yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return tiled.repartition("key").sortWithinPartitions("key").mapInPandas(link, "a long, b long").distinct()


def with_roots(distinct: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS, pivots: int = PIVOTS) -> DataFrame:
    """``fingerprint, first_id`` of distinct fingerprints, with the ``root`` that names the group of each."""
    groups = connected_components(close_links(distinct.select("fingerprint"), max_bits, blocks, pivots))
    return distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle: int = SHINGLE,
    max_bits: int = MAX_BITS,
    blocks: int = BLOCKS,
    pivots: int = PIVOTS,
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of each row of ``docs``.

    Documents whose fingerprints differ by at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest id that a document reaches over such links, itself
    included.  Documents without words all have fingerprint zero and are linked like any
    other.  Null counts as an empty text.  Null ids never name a component unless all
    its ids are null.  Repeated rows come back each time.  Other columns are ignored.
    """
    marked = stored(fingerprints(docs, doc_id, text, shingle), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    placed = with_roots(distinct, max_bits, blocks, pivots)
    names = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(names, "root").select(F.col("fingerprint").alias("f"), "component_id")
    return marked.join(named, F.col("fingerprint") == F.col("f")).select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, **options) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with all columns.

    The row with the smallest id stays, one without an id only if no other has one; between
    equal ids the text decides.  Different texts stay even if they share an id or have none.
    Takes the options of ``near_duplicates``.
    """
    keys = {"__id": known_id(F.col(doc_id)), "__row": text_hash(F.col(text))}
    made = per_text(lambda: lambda t: (fingerprint(t, shingle),), "f long")
    marked = stored(
        docs.select(
            F.struct(F.col(doc_id).isNull().alias("unnamed"), *[c.alias(k) for k, c in keys.items()]).alias("id"),
            made(F.col(text))["f"].alias("fingerprint"),
        ),
        "fingerprints",
    )
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    keep = with_roots(distinct, **options).groupBy("root").agg(F.min("first_id").alias("id")).select("id.__id", "id.__row")
    # Only copies with the same id and text are left to choose from.
    return docs.withColumns(keys).join(keep, list(keys)).dropDuplicates(list(keys)).select(*[F.col(f"`{c}`") for c in docs.columns])
