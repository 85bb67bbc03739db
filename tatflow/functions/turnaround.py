"""Turnaround days and date partition keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_turnaround(entry: str = "case_entr_dt", first_resolution: str = "frst_rslv_dt") -> Column:
    """Calendar days from case entry to first resolution; negatives kept."""
    return F.datediff(F.col(first_resolution), F.col(entry))


def last_turnaround(reopen: str = "last_ropned_dt", resolution: str = "calc_rslv_dt") -> Column:
    """Calendar days from the last reopen to the calculated resolution."""
    return F.datediff(F.col(resolution), F.col(reopen))


def case_turnaround(first: str = "first_tat", last: str = "last_tat") -> Column:
    """Sum of both turnarounds as a long; NULL when either is NULL.

    A case that was never reopened therefore adds nothing to turnaround
    totals or averages, while it still counts in case counts and values.
    """
    return F.col(first).cast("long") + F.col(last).cast("long")


def partition_keys(date_col: str = "bus_dt") -> dict[str, Column]:
    """Zero-padded ``year``, ``month`` and ``day`` text of a date column."""
    d = F.col(date_col)
    return {
        "year": F.date_format(d, "yyyy"),
        "month": F.date_format(d, "MM"),
        "day": F.date_format(d, "dd"),
    }
