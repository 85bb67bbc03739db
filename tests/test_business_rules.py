"""Turnaround, flag and summary rules on hand-made golden lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tatflow.operators.lake import lake_detail, lake_summary
from tests import golden

D1, D2 = dt.date(2020, 6, 1), dt.date(2020, 6, 2)


def _by_inquiry(rows):
    return sorted(rows, key=lambda r: (r.inqr_id is None, r.inqr_id or ""))


def test_turnarounds_and_flags(spark):
    detail = lake_detail(golden.lines(spark), golden.top(spark), keep=["feed_key"]).collect()
    assert len(detail) == 8
    by_id = {r.inqr_id: r for r in detail}
    got = [(by_id[i].first_tat, by_id[i].last_tat) for i in ["I1", "I2", "I3", "I4", "I5", None, "I7", "I8"]]
    assert got == golden.GOLDEN_TATS
    assert [by_id[i].top_client_ind for i in ["I1", "I2", "I3", "I4"]] == ["Y", "Y", "Y", None]
    assert by_id["I3"].prpc_lob_seq_id == 7
    assert (by_id["I8"].year, by_id["I8"].month, by_id["I8"].day) == (None, None, None)
    assert (by_id["I1"].year, by_id["I1"].month, by_id["I1"].day) == ("2020", "06", "01")


def test_repeated_list_key_doubles_detail(spark):
    top = golden.top(spark, golden.TOP + [("C1", "Y")])
    detail = lake_detail(golden.lines(spark), top)
    assert detail.count() == 11
    c1 = lake_summary(detail).where((F.col("client_id") == "C1") & (F.col("bus_dt") == D1)).first()
    assert (c1.total_tat, c1.total_value, c1.rslv_cnt) == (26, 800.0, 6)


def test_flag_lookup_is_exact(spark):
    rows = [golden.GOLDEN_LINES[0][:3] + (k,) + golden.GOLDEN_LINES[0][4:] for k in ["C1", "c1", "C1 ", None]]
    detail = lake_detail(golden.lines(spark, rows), golden.top(spark)).collect()
    assert sorted((r.client_id or "~", r.top_client_ind or "-") for r in detail) == [
        ("C1", "Y"), ("C1 ", "-"), ("c1", "-"), ("~", "-")
    ]
