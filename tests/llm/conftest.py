"""Python workers of the shared session import the library from this repository."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

ROOT = str(Path(__file__).resolve().parents[2])


@pytest.fixture(autouse=True, scope="session")
def workers_find_the_library(spark):
    spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def docs(spark):
    """Small texts with nulls, repeats, ties and columns whose names clash with the operators' own."""
    line = "this line is long enough to count as a repeated one"
    rows = [(i, f"{line}\nown words of document number {i} follow here", "a" if i % 3 else "b") for i in range(12)]
    rows += [(20, None, None), (21, "", "b"), (22, "same text", "a"), (23, "same text", "a"), (23, "same text", "a"), (None, "no id", "a")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return frame.selectExpr("*", "'x' AS size", "1 AS row", "'y' AS fingerprint", "0 AS n_lines")
