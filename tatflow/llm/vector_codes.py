"""Compress vectors to short codes, with exact integer arithmetic.

Vectors are cut into parts, and each part is replaced by the number of its nearest entry in a
codebook.  Distances from every part to a few fixed pivots are computed once.  In
each round the entries' own distances to the pivots then bound how near an entry can be:
entries are tried in the order of these bounds, until no other can be nearer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tatflow.llm.text import stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
PIVOTS = 4
SCALE = 256
# Scaled components beyond this size count as this size, so that squared distances fit 64 bits.
LARGEST = 1 << 26

# parts x entries x components of a part, as whole numbers.
Codebooks = np.ndarray


def whole_components(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def in_parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """parts x rows x components."""
    return np.ascontiguousarray(vectors.reshape(len(vectors), parts, vectors.shape[1] // parts).swapaxes(0, 1))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.square(a - b).sum(axis=-1)


def choose_pivots(codebooks: Codebooks, count: int = PIVOTS) -> Codebooks:
    """For each part, entries that lie far from each other; they stay the pivots in all rounds."""
    chosen = []
    for entries in codebooks:
        picked = [0]
        nearest = squared_distances(entries, entries[0])
        while len(picked) < min(count, len(entries)):
            picked.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, squared_distances(entries, entries[picked[-1]]))
        chosen.append(entries[picked])
    return np.stack(chosen)


def pivot_distances(parts: np.ndarray, pivots: Codebooks) -> np.ndarray:
    """parts x pivots x rows: the distance to each pivot."""
    return np.stack([[np.sqrt(squared_distances(rows, p)) for p in own] for rows, own in zip(parts, pivots)])


def nearest_entries(rows: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the nearest entry (of equally near ones the first) and its squared distance."""
    bounds = np.zeros((len(rows), len(entries)))
    for own, pivot in zip(to_pivots, pivots):
        others = np.sqrt(squared_distances(entries, pivot))
        # Rounding must not lift a bound above the true distance.
        apart = np.abs(own[:, None] - others) - 1e-6 * (own[:, None] + others)
        np.maximum(bounds, apart, out=bounds)
    np.square(bounds, out=bounds)
    order = bounds.argsort(axis=1)
    best = np.full(len(rows), np.iinfo(np.int64).max)
    code = np.zeros(len(rows), np.int64)
    active = np.arange(len(rows))
    for tried in order.T:
        active = active[bounds[active, tried[active]] <= best[active]]
        if not len(active):
            break
        entry = tried[active]
        distance = squared_distances(rows[active], entries[entry])
        nearer = (distance < best[active]) | ((distance == best[active]) & (entry < code[active]))
        best[active[nearer]], code[active[nearer]] = distance[nearer], entry[nearer]
    return code, best


def as_array(column: pa.Array, kind: str) -> np.ndarray:
    """One row of numbers for each binary value of a column."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def assign(batch: pa.RecordBatch, codebooks: Codebooks, pivots: Codebooks) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The parts of a batch of prepared vectors, with their codes and squared distances."""
    parts = in_parts(as_array(batch["whole"], "<i4").astype(np.int64), len(codebooks))
    near = as_array(batch["near"], "<f4").astype(np.float64).reshape(len(batch), *pivots.shape[:2])
    found = [nearest_entries(*part) for part in zip(parts, near.transpose(1, 2, 0), codebooks, pivots)]
    return parts, np.stack([f[0] for f in found]), np.stack([f[1] for f in found])


def replaced(batch: pa.RecordBatch, old: list[str], new: dict[str, pa.Array]) -> pa.RecordBatch:
    kept = [name for name in batch.schema.names if name not in old]
    return pa.RecordBatch.from_arrays([*[batch[name] for name in kept], *new.values()], names=[*kept, *new])


def schema_without(df: DataFrame, old: list[str], new: str) -> str:
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name not in old]
    return ", ".join([*kept, new])


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite, F.lit(False))


def prepare(vectors: DataFrame, vector: str, pivots: Broadcast, parts: int) -> DataFrame:
    """Replace the vector by ``whole``, its components as integers, and ``near``, the pivot distances."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                whole = whole_components(batch[vector].flatten().to_numpy().reshape(len(batch), -1))
                near = pivot_distances(in_parts(whole, parts), pivots.value).transpose(2, 0, 1)
                new = {
                    "whole": pa.array([v.tobytes() for v in whole.astype("<i4")]),
                    "near": pa.array([d.tobytes() for d in near.astype("<f4")]),
                }
                yield replaced(batch, [vector], new)

    return vectors.mapInArrow(run, schema_without(vectors, [vector], "whole binary, near binary"))


def moved_entries(prepared: DataFrame, codebooks: Codebooks, pivots: Broadcast) -> Codebooks:
    """Each entry becomes the mean of the parts nearest to it, rounded down; unused ones stay."""
    shared = prepared.sparkSession.sparkContext.broadcast(codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = shared.value
        # One more place than components, for the count.
        sums = np.zeros((*entries.shape[:2], entries.shape[2] + 1), np.int64)
        for batch in batches:
            if len(batch):
                parts, codes, _ = assign(batch, entries, pivots.value)
                for total, rows, code in zip(sums, parts, codes):
                    np.add.at(total, code, np.column_stack([rows, np.ones(len(rows), np.int64)]))
        part, entry = np.nonzero(sums[:, :, -1])
        columns = [part.astype(np.int32), entry.astype(np.int32), list(sums[part, entry])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0]), pa.array(columns[1]), pa.array(columns[2], pa.list_(pa.int64()))],
            names=["part", "entry", "sums"],
        )

    width = codebooks.shape[2] + 1
    totals = (
        prepared.select("whole", "near")
        .mapInArrow(run, "part int, entry int, sums array<long>")
        .groupBy("part", "entry")
        .agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
    )
    moved = codebooks.copy()
    # At most one row for each entry of the codebooks.
    for row in totals.collect():
        moved[row["part"], row["entry"]] = [total // row["sums"][-1] for total in row["sums"][:-1]]
    return moved


def coded(prepared: DataFrame, codebooks: Codebooks, pivots: Broadcast) -> DataFrame:
    """Replace the prepared columns by ``code`` (one byte for each part) and ``error``."""
    shared = prepared.sparkSession.sparkContext.broadcast(codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                _, codes, distances = assign(batch, shared.value, pivots.value)
                new = {
                    "code": pa.array([c.tobytes() for c in codes.T.astype(np.uint8)]),
                    "error": pa.array(distances.sum(axis=0)),
                }
                yield replaced(batch, ["whole", "near"], new)

    return prepared.mapInArrow(run, schema_without(prepared, ["whole", "near"], "code binary, error long"))


def compress(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    keep: tuple[str, ...] = (),
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, Codebooks]:
    """Code every usable vector; returns ``vec_id, *keep, code, error`` and the codebooks.

    ``code`` has the entry number of each part, one byte each, and ``error`` is the squared
    distance between the scaled vector and what its code stands for.  Codebooks start as the parts of
    the ``entries`` vectors with the smallest ids (at equal ids: the smallest vectors; null ids come
    last) and move ``rounds`` times.  There are 256 entries at most, so that a code takes one byte.

    Left out are null vectors, those with a null or non-finite component, and those whose length
    differs from that of the first vector or does not divide by ``parts``.  Repeated rows all
    come back with equal codes.  A table without usable vectors gives an empty table and codebooks
    without entries.
    """
    if entries > 256:
        raise ValueError("a codebook holds at most 256 entries")
    rows = vectors.select(vec_id, *keep, vector).where(usable(F.col(vector)))
    rows = rows.where((F.size(vector) > 0) & (F.size(vector) % parts == 0))
    first = rows.select(vec_id, vector).orderBy(F.col(vec_id).asc_nulls_last(), vector).limit(1).collect()
    length = len(first[0][vector]) if first else parts
    rows = rows.where(F.size(vector) == length)
    start = rows.select(vec_id, vector).orderBy(F.col(vec_id).asc_nulls_last(), vector).limit(entries).collect()
    codebooks = in_parts(whole_components(np.array([r[vector] for r in start]).reshape(-1, length)), parts)
    if not start:
        schema = rows.drop(vector).withColumns({"code": F.lit(b""), "error": F.lit(0).cast("long")})
        return schema.limit(0), codebooks
    pivots = vectors.sparkSession.sparkContext.broadcast(choose_pivots(codebooks))
    prepared = stored(prepare(rows, vector, pivots, parts), "vector_codes")
    for _ in range(rounds):
        codebooks = moved_entries(prepared, codebooks, pivots)
    return coded(prepared, codebooks, pivots), codebooks


def listed(codebooks: Codebooks) -> str:
    """All components in decimal, by part, entry and place."""
    return ",".join(map(str, codebooks.ravel().tolist()))
