"""Warehouse loads: all-or-nothing files and dimensions, summary modes, status."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tatflow.plans import warehouse as wh
from tatflow.schemas import FEED_COLUMNS
from tatflow.sources.csv_feeds import delimited_bulk_load
from tests import golden


def _db(spark) -> str:
    return wh.new_warehouse(spark, tempfile.mkdtemp(prefix="wh-"))


def test_refresh_and_append_modes_after_two_loads(spark):
    lines = golden.lines(spark, form=golden.slash)
    refresh, append = _db(spark), _db(spark)
    for _ in range(2):
        wh.warehouse_facts(spark, lines, golden.top(spark), refresh, summary_mode="refresh")
        wh.warehouse_facts(spark, lines, golden.top(spark), append, summary_mode="append")
    assert spark.table(f"{refresh}.fact_detail").count() == 16
    assert spark.table(f"{refresh}.fact_summ").count() == 5
    assert spark.table(f"{append}.fact_summ").count() == 10


def test_bad_date_rejects_only_its_file(spark):
    bad = list(golden.GOLDEN_LINES[0])
    bad[4] = "31-02-2020"
    good = golden.lines(spark, form=golden.slash)
    rejected = golden.lines(spark, [tuple(bad)], key="large/s1/investigations_20200602_2.csv", form=golden.slash)
    db = _db(spark)
    status = {r.feed_key: r for r in wh.warehouse_facts(spark, good.unionByName(rejected), golden.top(spark), db).collect()}
    assert status["large/s1/investigations_20200602_2.csv"].status == "rejected"
    assert status["large/s1/investigations_20200602_1.csv"].status == "loaded"
    assert status["large/s1/investigations_20200602_1.csv"].subject.startswith("Investigations | Feed Processed  | ")
    assert spark.table(f"{db}.fact_detail").count() == 8


def test_bad_numbers_fail_the_warehouse_but_not_the_lake(spark):
    row = list(golden.GOLDEN_LINES[0])
    row[8], row[9] = "40000", "12.5"
    df = golden.lines(spark, [tuple(row)], form=golden.slash)
    violations = {(r.column_name, r.rule) for r in wh.violations_report(df).collect()}
    assert violations == {("ropn_cn", "bad_smallint"), ("inqr_amt", "bad_bigint")}


def test_dimension_reload_is_all_or_nothing(spark):
    db = _db(spark)
    good = spark.createDataFrame([("C1", "Y"), ("C1", "N"), ("C2", None)], "client_id string, top_client_ind string")
    wh.reload_top_clients(spark, good, db)
    # Made-up feeds: an empty key and a flag longer than one character.
    for bad_rows in ([("", "Y")], [("C3", "YES")]):
        bad = spark.createDataFrame(bad_rows, "client_id string, top_client_ind string")
        with pytest.raises(wh.LoadRejected):
            wh.reload_top_clients(spark, bad, db)
        assert sorted(spark.table(f"{db}.dim_clients_top").collect()) == sorted(good.collect())


def test_positional_load_fails_files_with_quoted_commas(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(f"{root}/large/s1")
    header = "bus_dt,prpc_lob_seq_id,inqr_id,client_id,calc_rslv_dt,case_entr_dt,frst_rslv_dt,last_ropned_dt,ropn_cn,inqr_amt,inqr_amt_ccy,case_own_nm\n"
    ok_line = "01/06/2020,1,I1,C1,20/05/2020,01/05/2020,04/05/2020,18/05/2020,1,100,USD,Owner A\n"
    # A made-up owner name holding a quoted comma splits into thirteen fields.
    bad_line = '01/06/2020,1,I2,C1,20/05/2020,01/05/2020,04/05/2020,18/05/2020,1,100,USD,"Owner, A"\n'
    with open(f"{root}/large/s1/investigations_20200601_1.csv", "w") as fh:
        fh.write(header + ok_line + ok_line)
    with open(f"{root}/large/s1/investigations_20200601_2 (resend).csv", "w") as fh:
        fh.write(header + ok_line + bad_line)
    with open(f"{root}/large/s1/investigations_20200601_3.csv", "w") as fh:
        fh.write(header)
    db = _db(spark)
    loaded = delimited_bulk_load(spark, f"{root}/large", root=root)
    files = {r.feed_key: r for r in wh.stage_positional_load(spark, loaded, db).collect()}
    assert files["large/s1/investigations_20200601_2 (resend).csv"].staged is False
    assert files["large/s1/investigations_20200601_1.csv"].staged is True
    staged = spark.table(f"{db}.stg_investigations").collect()
    assert len(staged) == 2 and {r.feed_key for r in staged} == {"large/s1/investigations_20200601_1.csv"}


def test_dimension_file_routing_and_rejection(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(f"{root}/small")
    with open(f"{root}/small/clients_top.csv", "w") as fh:
        fh.write("client_id,top_client_ind\nC1,Y\nC2,\n")
    with open(f"{root}/small/clients_all.csv", "w") as fh:
        # A made-up client name with a quoted comma: quotes are data, so it splits.
        fh.write('client_id,client_name\nC1,"Acme, Inc"\nC2,Beta\n')
    with open(f"{root}/small/notes.csv", "w") as fh:
        fh.write("note\nhello\n")
    db = _db(spark)
    assert wh.warehouse_dimension(spark, root, "small/clients_top.csv", db) == "top_clients"
    assert sorted(spark.table(f"{db}.dim_clients_top").collect()) == [("C1", "Y"), ("C2", None)]
    with pytest.raises(wh.LoadRejected):
        wh.warehouse_dimension(spark, root, "small/clients_all.csv", db)
    assert spark.table(f"{db}.dim_clients").count() == 0
    assert wh.warehouse_dimension(spark, root, "small/notes.csv", db) == "unrouted"


def test_landing_folder_to_facts_with_header_only_files(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(f"{root}/large/s1")
    header = ",".join(FEED_COLUMNS)
    line = ",".join(v or "" for v in golden.slash(golden.GOLDEN_LINES[0]))
    for name, body in (("a.csv", [header, line]), ("empty.csv", [header])):
        with open(f"{root}/large/s1/{name}", "w") as fh:
            fh.write("\n".join(body) + "\n")
    db = _db(spark)
    wh.reload_top_clients(spark, golden.top(spark), db)
    status = {r.feed_key: r for r in wh.warehouse_facts_from_landing(spark, root, db).collect()}
    assert {k: (r.lines, r.status) for k, r in status.items()} == {
        "large/s1/a.csv": (1, "loaded"), "large/s1/empty.csv": (0, "loaded")
    }
    assert status["large/s1/empty.csv"].body == f"[File Size: {len(header) + 1}]"
    assert [r.top_client_ind for r in spark.table(f"{db}.fact_detail").collect()] == ["Y"]


def test_each_feed_is_flagged_by_the_list_of_its_time(spark):
    feeds = golden.lines(spark, golden.GOLDEN_LINES[:1], key="large/1.csv", form=golden.slash)
    for n in (2, 3):
        feeds = feeds.unionByName(golden.lines(spark, golden.GOLDEN_LINES[:1], key=f"large/{n}.csv", form=golden.slash))
    at = [dt.datetime(2025, 1, day) for day in range(1, 7)]
    landed = spark.createDataFrame(
        [("large/1.csv", 1, at[0]), ("large/2.csv", 1, at[2]), ("large/3.csv", 1, at[4]), ("large/empty.csv", 1, at[4])],
        "object_key string, size_bytes long, last_modified timestamp",
    )
    # Made-up lists: a good one at the time of the second feed, then one with a flag that is too long.
    lists = spark.createDataFrame(
        [(at[2], at[2], "m1", "good"), (at[3], at[3], "m2", "bad")],
        "event_time timestamp, received_at timestamp, message_id string, etag string",
    )
    versions = spark.createDataFrame([("good", "C1", "Y"), ("bad", "C1", "NO")], "etag string, client_id string, top_client_ind string")
    db = _db(spark)
    flags = [r.top_client_ind for r in wh.load_in_order(spark, feeds, landed, lists, versions, db).collect()]
    assert sorted(flags, key=str) == [None, "Y", "Y"]
    assert spark.table(f"{db}.load_status").count() == 4


def test_append_mode_adds_to_the_summary_table(spark):
    db = _db(spark)
    lines = golden.lines(spark, form=golden.slash)
    landed = spark.createDataFrame([], "object_key string, last_modified timestamp")
    counts = [wh.append_load_summaries(spark, lines, golden.top(spark), landed, db).count() for _ in range(2)]
    assert counts == [5, 10]


def test_equal_summaries_of_successive_loads_are_stored_once(spark):
    db, names = _db(spark), [f"large/{n:02d}.csv" for n in range(20)]
    line = golden.lines(spark, golden.GOLDEN_LINES[:1], form=golden.slash).drop("feed_key")
    first = line.withColumn("feed_key", F.explode(F.array(*map(F.lit, names[:2]))))
    others = line.withColumns({"feed_key": F.explode(F.array(*map(F.lit, names[2:]))), "client_id": F.col("feed_key")})
    landed = spark.createDataFrame([], "object_key string, last_modified timestamp")
    rows = wh.append_load_summaries(spark, first.unionByName(others), golden.top(spark), landed, db)
    # The client of the first two files is in all 20 summaries, and each other one from its own file on.
    counts = {(r.client_id, r.rslv_cnt): r["count"] for r in rows.groupBy("client_id", "rslv_cnt").count().collect()}
    client = line.first().client_id
    assert counts == {(client, 1): 1, (client, 2): 19} | {(name, 1): 20 - n for n, name in enumerate(names) if n > 1}
    assert spark.table(f"{db}.fact_summ_loads").count() == 20
