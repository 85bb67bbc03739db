"""Lake publishing: reruns, overwrite scope, markers, read-back and registration."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tatflow import jobs
from tatflow.operators.lake import lake_detail
from tests import golden


def _files(path: str) -> list[str]:
    return [f for _, _, fs in os.walk(path) for f in fs]


def test_lake_keeps_numbers_the_warehouse_rejects(spark):
    row = list(golden.GOLDEN_LINES[0])
    row[8], row[9] = "40000", "12.5"
    (r,) = lake_detail(golden.lines(spark, [tuple(row)]), golden.top(spark)).collect()
    assert (r.ropn_cn, r.inqr_amt) == (40000, 12.5)


def test_directory_scan_keeps_keys_and_reads_header_only_files_as_empty(spark):
    from tatflow.sources.csv_feeds import csv_scan_directory
    from tatflow.schemas import FEED_COLUMNS

    root = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(f"{root}/large/s1")
    os.makedirs(f"{root}/small")
    header = ",".join(FEED_COLUMNS) + "\n"
    # Made-up owner names holding a comma and a doubled quote, in standard CSV quoting.
    line = '01-06-2020,1,I1,C1,20-05-2020,01-05-2020,04-05-2020,,1,100,USD,"Owner, ""A"""\n'
    with open(f"{root}/large/s1/investigations_20200601_1 (resend).csv", "w") as fh:
        fh.write(header + line + line)
    with open(f"{root}/large/s1/investigations_20200601_2.csv", "w") as fh:
        fh.write(header)
    with open(f"{root}/small/clients_top.csv", "w") as fh:
        fh.write("client_id,top_client_ind\nC1,Y\n")
    rows = csv_scan_directory(spark, root, "large").collect()
    assert len(rows) == 2
    assert {r.feed_key for r in rows} == {"large/s1/investigations_20200601_1 (resend).csv"}
    assert rows[0].case_own_nm == 'Owner, "A"' and rows[0].last_ropned_dt is None


def test_jobs_replace_what_they_published_before(spark, data_root):
    out, source = tempfile.mkdtemp(prefix="published-"), f"{data_root}/sf0.001"
    counts = [jobs.lake_fact_detail(spark, source, out).count() for _ in range(2)]
    assert counts[0] == counts[1] and os.listdir(out) == ["fact_detail"]
    days = [jobs.lake_table_registration(spark, source, out).count() for _ in range(2)]
    assert days[0] == days[1] and sorted(os.listdir(out)) == ["fact_detail", "fact_summ"]
