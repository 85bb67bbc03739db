"""Short digests that stand for whole lines where only their equality matters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_digest(columns: list[str]) -> Column:
    """128 bits that are equal for lines with the same text, or NULL, in all ``columns``.

    Two independent 64-bit hashes: a shuffle then moves 16 bytes of a line instead of its text.
    Hashes pass over NULL, so the places of missing values are hashed as well.
    """
    missing = [F.isnull(c) for c in columns]
    return F.struct(*[F.xxhash64(F.lit(seed), *columns, *missing).alias(f"h{seed}") for seed in (1, 2)])
