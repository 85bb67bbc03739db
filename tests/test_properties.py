"""Properties over randomly generated small feeds (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tatflow.operators.lake import lake_detail, lake_summary
from tests import golden

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

day = st.dates(min_value=dt.date(2019, 12, 20), max_value=dt.date(2020, 1, 10))
client = st.sampled_from(["C1", "C2", "C3", "c1", "C1 ", None])


@st.composite
def clean_line(draw):
    """A line whose every value is valid in both profiles."""

    def text(d):
        return None if d is None else f"{d.day}-{d.month}-{d.year}"

    maybe_day = st.one_of(st.none(), day)
    return (
        text(draw(day)),
        str(draw(st.integers(1, 12))),
        draw(st.one_of(st.none(), st.sampled_from(["I1", "I2", "I3"]))),
        draw(client),
        text(draw(maybe_day)),
        text(draw(maybe_day)),
        text(draw(maybe_day)),
        text(draw(maybe_day)),
        str(draw(st.integers(0, 5))),
        draw(st.one_of(st.none(), st.integers(-500, 5000).map(str))),
        draw(st.sampled_from(["USD", "EUR"])),
        "Owner",
    )


feeds = st.lists(clean_line(), min_size=1, max_size=25)


@SETTINGS
@given(rows=feeds)
def test_unique_list_keys_keep_every_line_once(spark, rows):
    top = golden.top(spark, [("C1", "Y"), ("C2", None), ("C9", "N")])
    assert lake_detail(golden.lines(spark, rows), top).count() == len(rows)


@SETTINGS
@given(rows=feeds)
def test_summary_totals_equal_detail_totals(spark, rows):
    detail = lake_detail(golden.lines(spark, rows), golden.top(spark))
    d = detail.agg(F.count("inqr_id"), F.sum("inqr_amt"), F.sum(F.col("first_tat") + F.col("last_tat"))).first()
    s = lake_summary(detail).agg(F.sum("rslv_cnt"), F.sum("total_value"), F.sum("total_tat")).first()
    assert (d[0], d[1], d[2]) == (s[0], s[1], s[2])
