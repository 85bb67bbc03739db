"""As-of joins against a search through all changes."""

from __future__ import annotations

import datetime as dt
import random

from tatflow.functions.asof import as_of


def test_the_last_change_counts(spark):
    rng = random.Random(8)

    def moment():
        return None if rng.random() < 0.1 else dt.datetime(2024, 12, 30) + dt.timedelta(hours=rng.randrange(0, 24 * 9, 4))

    changes = [(moment(), rng.choice([None, 1, 2, 3]), f"v{i}" if i % 5 else None) for i in range(25)]
    rows = [(moment(), i, "old") for i in range(80)] + [(dt.datetime(2020, 1, 1), 100, None)]
    schema = "at timestamp, tie int, value string"
    least = dt.datetime.min

    def expected(at):
        known = [c for c in changes if c[0] is None or at is None or c[0] <= at]
        return max(known, key=lambda c: (c[0] or least, c[1] or 0, c[2] or ""))[2] if known else None

    got = as_of(spark.createDataFrame(rows, "at timestamp, n int, value string"), spark.createDataFrame(changes, schema), "at", "value", ["tie", "value"])
    assert got.columns == ["at", "n", "value"]
    assert {r.n: r.value for r in got.collect()} == {n: expected(at) for at, n, _ in rows}


def test_without_changes_nothing_is_in_force(spark):
    rows = spark.createDataFrame([(dt.datetime(2024, 1, 1),), (None,)], "at timestamp")
    changes = spark.createDataFrame([], "at timestamp, value string")
    assert [r.value for r in as_of(rows, changes, "at", "value").collect()] == [None, None]
    assert as_of(rows.limit(0), changes, "at", "value").count() == 0
