"""Landed files that are old, deeply nested or oddly named, and odd text in feeds."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tatflow.plans import warehouse
from tatflow.schemas import FEED_COLUMNS
from tatflow.sources.csv_feeds import LISTING_TASKS, csv_scan_inferred, csv_scan_typed, relative_key
from tests import golden

DAY = 86_400
FILES = ["large/a.csv", "large/s1/b [resend].csv", "large/s1/old/c.csv"]


def _land(root: str, key: str, line: tuple, age_days: int) -> None:
    path = f"{root}/{key}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(",".join(FEED_COLUMNS) + "\n" + ",".join("" if v is None else v for v in line) + "\n")
    os.utime(path, (1_700_000_000 - age_days * DAY,) * 2)


@pytest.fixture()
def landing() -> str:
    root = tempfile.mkdtemp(prefix="landing-")
    for i, key in enumerate(FILES):
        _land(root, key, golden.GOLDEN_LINES[0], age_days=10 * i)
    return root


def test_failed_dimension_write_keeps_the_old_rows(spark):
    db = warehouse.new_warehouse(spark, tempfile.mkdtemp(prefix="warehouse-"))
    schema = "client_id string, client_name string"
    warehouse.reload_clients(spark, spark.createDataFrame([("C1", "Acme"), ("C2", "")], schema), db)
    old = sorted(tuple(r) for r in spark.table(f"{db}.dim_clients").collect())
    assert old == [("C1", "Acme"), ("C2", None)]
    # The name passes the checks but can't be written.
    broken = spark.createDataFrame([("C3", "x")], schema).withColumn(
        "client_name", F.when(F.monotonically_increasing_id() >= 0, F.raise_error(F.lit("disk full"))).cast("string")
    )
    with pytest.raises(Exception):
        warehouse.reload_clients(spark, broken, db)
    assert sorted(tuple(r) for r in spark.table(f"{db}.dim_clients").collect()) == old


def test_typed_scan_reads_the_declared_types(spark):
    root = tempfile.mkdtemp(prefix="typed-")
    os.makedirs(f"{root}/large/s1")
    with open(f"{root}/large/s1/a.csv", "w") as fh:
        fh.write(",".join(FEED_COLUMNS) + "\n")
        fh.write("1-6-2020,007,I1,C1,31-02-2020,01/05/2020,,x, 2,12.5,USD,\"Owner, A\"\n")
    (row,) = csv_scan_typed(spark, root).collect()
    assert row.feed_key == "large/s1/a.csv" and row.bus_dt == dt.date(2020, 6, 1)
    assert (row.prpc_lob_seq_id, row.ropn_cn, row.inqr_amt, row.case_own_nm) == (7, 2, 12.5, "Owner, A")
    assert [row.calc_rslv_dt, row.case_entr_dt, row.frst_rslv_dt, row.last_ropned_dt] == [None] * 4


def test_keys_of_plain_and_encoded_paths(spark):
    paths = ["file:///in/land/large/a+b.csv", "file:///in/land/large/a%20(1)+.csv", None]
    df = spark.createDataFrame([(p,) for p in paths], "path string").select(relative_key(F.col("path"), "/in/land").alias("k"))
    assert [r.k for r in df.collect()] == ["large/a+b.csv", "large/a (1)+.csv", None]
    # Only a path with something encoded is decoded.
    assert "CASE WHEN" in df._jdf.queryExecution().analyzed().toString()


def test_inference_lists_many_files_in_few_tasks(spark, tmp_path):
    for n in range(60):
        (tmp_path / f"{n}.csv").write_text(f"a,b\n{n},x\n")
    sc, before = spark.sparkContext, spark.conf.get(LISTING_TASKS)
    sc.setJobGroup("inference", "types of many files")
    try:
        df = csv_scan_inferred(spark, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("inference") for s in tracker.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages) <= 4 * sc.defaultParallelism < 60
    assert df.dtypes == [("a", "int"), ("b", "string")] and df.count() == 60
    assert spark.conf.get(LISTING_TASKS) == before
