"""Loads that break off after any write and are repeated store every line once."""

from __future__ import annotations

import tempfile

import pytest

from tatflow.plans import warehouse as wh
from tests import golden

KEY = "large/s1/investigations_20200602_1.csv"


class Broken(Exception):
    pass


@pytest.fixture
def database(spark) -> str:
    return wh.new_warehouse(spark, tempfile.mkdtemp(prefix="wh-"))


def figures(spark, database: str) -> tuple:
    tables = [spark.table(f"{database}.{t}") for t in ("fact_detail", "fact_summ", "load_status", "quarantine")]
    return tuple(t.count() for t in tables)


def test_a_load_without_files_changes_nothing(spark, database):
    lines, top = golden.lines(spark, form=golden.slash), golden.top(spark)
    wh.warehouse_facts(spark, lines, top, database)
    wh.warehouse_facts(spark, lines.limit(0), top, database)
    assert figures(spark, database) == (8, 5, 1, 0)


def test_a_reload_stays_in_its_warehouse(spark):
    root = tempfile.mkdtemp(prefix="wh-") + "/load_area/wh"
    database = wh.new_warehouse(spark, root)
    for rows in ([("C1", "Y")], [("C2", "Y")]):
        wh.reload_top_clients(spark, golden.top(spark, rows), database)
        assert [r.client_id for r in spark.table(f"{database}.dim_clients_top").collect()] == [rows[0][0]]
    place = spark.sql(f"DESCRIBE FORMATTED {database}.dim_clients_top").where("col_name = 'Location'").first()["data_type"]
    assert place.split(":")[-1].startswith(f"{root}/dim_clients_top/load_") and place.count("load_") == 2
