"""Reports checked against brute-force Python on hand-made files."""

from __future__ import annotations

import random
from collections import Counter


def _brute_force_copies(files: dict[str, list[tuple]]) -> dict[str, tuple[int, str]]:
    groups: dict[frozenset, list[str]] = {}
    for key, rows in files.items():
        groups.setdefault(frozenset(Counter(rows).items()), []).append(key)
    out = {}
    for keys in groups.values():
        if len(keys) > 1:
            for k in keys:
                out[k] = (len(keys) - 1, min(keys))
    return out


def test_global_row_number_matches_sorted_positions(spark):
    from pyspark.sql import functions as F

    from tatflow.functions.ranking import global_row_number

    rnd = random.Random(3)
    rows = [(f"k{i:04d}", rnd.choice([None, 1, 2, 3, 5, 8])) for i in range(500)]
    df = spark.createDataFrame(rows, "key string, t int").repartition(7)
    order = [F.col("t").asc_nulls_last(), F.col("key")]
    got = {r.key: r.pos for r in global_row_number(df, order, "pos").collect()}
    expected = sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[0]))
    assert got == {k: i + 1 for i, (k, _) in enumerate(expected)}
