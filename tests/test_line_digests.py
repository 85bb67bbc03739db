"""Equal lines are told from different ones by digests, so that their text stays where it is read."""

from datetime import date

import pytest

from tatflow.functions.digests import line_digest
from tatflow.operators.cases import case_lifecycle, client_month_scorecard
from tatflow.schemas import FEED_COLUMNS


def feed(spark, rows):
    """Lines of inquiries made up for the test: each row gives the columns that are not NULL."""
    columns = ["feed_key", *FEED_COLUMNS]
    return spark.createDataFrame([[row.get(c) for c in columns] for row in rows], ", ".join(f"{c} string" for c in columns))


def line(inquiry, resolved="05-12-2024", **other):
    dates = {"case_entr_dt": "01-12-2024", "frst_rslv_dt": "03-12-2024", "last_ropned_dt": "04-12-2024", "calc_rslv_dt": resolved}
    return {"feed_key": "large/a.csv", "bus_dt": "02-12-2024", "inqr_id": inquiry, "client_id": "C1", **dates, **other}


def test_missing_values_and_their_places_count(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("a", "a"), ("a", None)]
    seen = spark.createDataFrame(rows, "x string, y string").select(line_digest(["x", "y"]).alias("d"))
    assert seen.distinct().count() == 4


def test_lifecycle_counts_each_line_file_and_client_once(spark):
    lines = feed(spark, [
        line("I1"), line("I1"), line("I1", feed_key="large/b.csv"), line("I1", client_id=None),
        line("I1", client_id="C2", feed_key="large/c.csv"), line("I2", client_id=None),
    ])
    rows = {r.inqr_id: (r.reports, r.files, r.clients) for r in case_lifecycle(lines).collect()}
    assert rows == {"I1": (3, 3, 2), "I2": (1, 1, 0)}


def test_scorecard_takes_equal_lines_once_and_ranks_days_exactly(spark):
    lines = [line(f"I{n}", resolved=f"{n + 4:02}-12-2024") for n in range(10)]
    lines += [lines[9]] * 20 + [line("I1", resolved=None), line(None, resolved=None)]
    clients = spark.createDataFrame([("C1", "One")], "client_id string, client_name string")
    top = spark.createDataFrame([("C1", "Y")], "client_id string, top_client_ind string")
    (row,) = client_month_scorecard(feed(spark, lines), clients, top).collect()
    assert (row.month, row.cases, row.median_tat, row.p90_tat) == (date(2024, 12, 1), 10, 6, 10)


@pytest.mark.parametrize("job", ["lifecycle", "scorecard"])
def test_text_of_lines_is_not_shuffled(spark, job):
    lines = feed(spark, [line("I1")])
    few = spark.createDataFrame([("C1", "One", "Y")], "client_id string, client_name string, top_client_ind string")
    out = case_lifecycle(lines) if job == "lifecycle" else client_month_scorecard(lines, few, few)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    above, shuffle, _ = plan.partition("RepartitionByExpression")
    assert shuffle and "Expand" not in above and "case_own_nm" not in above
