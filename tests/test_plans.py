"""Physical plans: broadcast lookup, one shuffle per summary, native expressions only."""

from __future__ import annotations

import tempfile

from tatflow.operators.lake import lake_detail, lake_summary
from tatflow.operators.value_types import type_drift, type_summary
from tatflow.plans.warehouse import new_warehouse, rejected_file_lines
from tests import golden


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_is_a_broadcast_join(spark):
    plan = _plan(lake_detail(golden.lines(spark), golden.top(spark)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_summary_shuffles_once_with_partial_aggregation(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(lake_summary(lake_detail(golden.lines(spark), golden.top(spark))))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan and "partial_avg" in plan and "partial_count" in plan


def test_preview_is_a_top_n_not_a_full_sort(spark):
    from tatflow.operators.quality import ordered_preview

    plan = _plan(ordered_preview(lake_detail(golden.lines(spark), golden.top(spark)), 5))
    assert "TakeOrderedAndProject" in plan


def test_column_profile_is_one_aggregation_pass(spark):
    from tatflow.operators.quality import column_profile

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = column_profile(lake_detail(golden.lines(spark), golden.top(spark)), ["ropn_cn", "inqr_amt", "first_tat"])
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("HashAggregate") == 2 and plan.count("Exchange SinglePartition") == 1
    assert [r.column_name for r in df.collect()] == ["ropn_cn", "inqr_amt", "first_tat"]


def test_scan_reads_only_the_columns_a_summary_needs(spark, data_root):
    from tatflow import jobs

    plan = _plan(jobs.client_day_summary(spark, f"{data_root}/sf0.001"))
    scan = [line for line in plan.splitlines() if "inquiry_feed" in line][0]
    assert "case_own_nm" not in scan and "prpc_lob_seq_id" not in scan and "bus_dt" in scan


def test_rows_of_finished_loads_stay_where_they_are_read(spark):
    root = tempfile.mkdtemp(prefix="warehouse-")
    database = new_warehouse(spark, root)
    plan = _plan(spark.table(f"{database}.fact_detail"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_values_are_typed_once_to_find_the_files_that_depart(spark):
    drift = type_drift(type_summary(golden.lines(spark)))
    assert "Generate" not in _plan(drift)
