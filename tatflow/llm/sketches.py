"""Document fingerprints that grow with the text, to compare very unequal documents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tatflow.llm.text import folded_words, per_text

SHINGLE = 5
# One in 2 ** SCALE_BITS shingle hashes is kept.
SCALE_BITS = 3
# Texts with fewer hashes than this in their sketch keep all they have.
FEW = 16

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str, shingle: int = SHINGLE) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    A text with fewer words is one shingle; a text without words has none.
    """
    words = folded_words(text)
    if not words:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle, len(words))
    count = len(words) - width + 1
    mixed = np.zeros(count, np.uint64)
    for i in range(width):
        mixed = (mixed ^ each[i : i + count]) * MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def sketch(text: str, shingle: int = SHINGLE, scale_bits: int = SCALE_BITS) -> bytes:
    """The upper halves of all shingle hashes below a fixed fraction of all values, as big-endian numbers.

    A text of which fewer than ``FEW`` hashes are that small keeps all of its hashes.  The first byte says
    which: one in 2 to its power was kept.  Texts without words have an empty sketch.
    """
    hashes = np.unique(shingle_hashes(text, shingle) >> np.uint64(32))
    kept = below(hashes, scale_bits)
    return packed(0, hashes) if len(kept) < FEW else packed(scale_bits, kept)


def below(numbers: np.ndarray, scale_bits: int) -> np.ndarray:
    return numbers[: np.searchsorted(numbers, 1 << (32 - scale_bits))]


def packed(scale_bits: int, numbers: np.ndarray) -> bytes:
    return bytes([scale_bits]) + numbers.astype(">u4").tobytes() if len(numbers) else b""


def comparable(a: bytes, b: bytes) -> tuple[int, np.ndarray, np.ndarray]:
    """The smaller fraction of two sketches, and the numbers of both that it covers."""
    scale_bits = max(a[:1] + b[:1], default=0)
    x, y = (below(np.frombuffer(s[1:], ">u4").astype(np.int64), scale_bits) for s in (a, b))
    return scale_bits, x, y


def merge(a: bytes, b: bytes) -> bytes:
    """The sketch of two documents together."""
    scale_bits, x, y = comparable(a, b)
    return packed(scale_bits, np.union1d(x, y))


def resemblance(a: bytes, b: bytes) -> float:
    """Estimated share of the shingles of either text that both have; two empty texts are alike."""
    if a == b:
        return 1.0
    _, x, y = comparable(a, b)
    both = len(np.intersect1d(x, y, assume_unique=True))
    either = len(x) + len(y) - both
    return both / either if either else 0.0


def containment(a: bytes, b: bytes) -> float:
    """Estimated share of the shingles of text ``a`` that text ``b`` has (empty ``a``: 1)."""
    if not a or a == b:
        return 1.0
    _, x, y = comparable(a, b)
    return len(np.intersect1d(x, y, assume_unique=True)) / len(x) if len(x) else 0.0


def _compared(measure, a: Column, b: Column) -> Column:
    @F.pandas_udf("double")
    def run(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([measure(p or b"", q or b"") for p, q in zip(x, y)], dtype="float64")

    return run(a, b)


def resemblance_of(a: Column, b: Column) -> Column:
    """``resemblance`` of two columns of sketches (null counts as the sketch of an empty text)."""
    return _compared(resemblance, a, b)


def containment_of(a: Column, b: Column) -> Column:
    """``containment`` of two columns of sketches (null counts as the sketch of an empty text)."""
    return _compared(containment, a, b)


def sketch_of(text: Column) -> Column:
    """The sketch of a column of texts (null counts as empty, which has an empty sketch)."""
    return per_text(lambda: lambda t: (sketch(t),), "s binary")(text)["s"]


def sketched(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Replace text columns by sketches: ``texts`` maps each text column to its sketch's name.

    All other columns and all rows stay; equal texts get equal sketches.
    """
    made = docs.withColumns({name: sketch_of(F.col(column)) for column, name in texts.items()})
    return made.drop(*[c for c in texts if c not in texts.values()])
