"""Vector codes against a plain computation of all distances."""

from __future__ import annotations

import random

import numpy as np

from tatflow.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label string"


def slow_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, errors and codebooks of vectors that are in the order of their ids."""
    whole = np.floor(vectors * 256).astype(int)
    codes, errors, books = [], 0, []
    for own in np.split(whole, parts, axis=1):
        book = own[:entries].copy()
        for step in range(rounds + 1):
            distances = ((own[:, None] - book) ** 2).sum(axis=2)
            code = distances.argmin(axis=1)
            if step < rounds:
                for entry in set(code):
                    book[entry] = own[code == entry].sum(axis=0) // (code == entry).sum()
        codes.append(code)
        errors = errors + distances.min(axis=1)
        books.append(book)
    return np.array(codes).T, errors, np.array(books)


def test_codes_equal_all_distances(spark):
    rng = random.Random(4)
    # Few different components, so that many distances are equal.
    vectors = [[float(np.float32(rng.choice([-0.5, 0.1, 0.25, 0.3]) * rng.choice([1, 1, 3]))) for _ in range(12)] for _ in range(300)]
    rows = [(1000 - i, v, None) for i, v in enumerate(vectors)]
    got, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA), parts=4, entries=20, rounds=3)
    codes, errors, want = slow_codes(np.array(vectors[::-1]), 4, 20, 3)
    assert np.array_equal(books, want)
    found = sorted((r.vec_id, list(r.code), r.error) for r in got.collect())
    assert found == [(701 + i, c.tolist(), e) for i, (c, e) in enumerate(zip(codes, errors))]
    assert vector_codes.listed(books).startswith(",".join(map(str, want[0, 0])))


def test_bounds_never_hide_the_nearest_entry():
    rng = np.random.default_rng(5)
    for spread in (3, 1000, vector_codes.LARGEST):
        rows, book = rng.integers(-spread, spread, (500, 4)), rng.integers(-spread, spread, (1, 60, 4))
        pivots = vector_codes.choose_pivots(book)
        near = vector_codes.pivot_distances(rows[None], pivots).astype("f4").astype(float)
        code, best = vector_codes.nearest_entries(rows, near[0], book[0], pivots[0])
        distances = vector_codes.squared_distances(rows[:, None], book)
        assert np.array_equal(code, distances.argmin(axis=1)) and np.array_equal(best, distances.min(axis=1))


def test_unusable_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    good = [0.5] * 16
    rows = [(1, good, "a"), (1, good, "a"), (None, [1e30] * 16, None), (2, None, "a"), (3, [None] + good[1:], "a"), (4, [nan] + good[1:], "a")]
    rows += [(5, [-inf] + good[1:], "a"), (6, good * 2, "a"), (7, [0.5] * 7, "a"), (8, [], "a"), (2**60 + 1, good, "b")]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS code", "2 AS whole")
    got, _ = vector_codes.compress(table, keep=("label",))
    found = got.collect()
    assert got.columns == ["vec_id", "label", "code", "error"]
    assert {(r.vec_id, r.label) for r in found} == {(1, "a"), (None, None), (2**60 + 1, "b")} and len(found) == 4
    assert {r.error for r in found} == {0} and {len(r.code) for r in found} == {16}
    nothing, books = vector_codes.compress(table.where("vec_id = 2"), keep=("label",))
    assert nothing.columns == got.columns and nothing.count() == 0 and vector_codes.listed(books) == ""
