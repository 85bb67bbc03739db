"""Each job with reference SQL gives exactly the SQL's rows on the sample tables."""

from __future__ import annotations

import pytest

from tatflow import jobs
from tests.compare import assert_same

CASES = {
    "arrival_event_decode": (jobs.arrival_event_decode, jobs.ARRIVAL_EVENT_DECODE_SQL),
    "feed_routing": (jobs.feed_routing, jobs.FEED_ROUTING_SQL),
    "feed_audit_log": (jobs.feed_audit_log, jobs.FEED_AUDIT_LOG_SQL),
    "arrival_work_queue": (jobs.arrival_work_queue, jobs.ARRIVAL_WORK_QUEUE_SQL),
    "dimension_change_detection": (jobs.dimension_change_detection, jobs.DIMENSION_CHANGE_DETECTION_SQL),
    "late_row_report": (jobs.late_row_report, jobs.LATE_ROW_REPORT_SQL),
    "duplicate_feed_files": (jobs.duplicate_feed_files, jobs.DUPLICATE_FEED_FILES_SQL),
    "near_miss_client_keys": (jobs.near_miss_client_keys, jobs.NEAR_MISS_CLIENT_KEYS_SQL),
    "top_client_duplicates": (jobs.top_client_duplicates, jobs.TOP_CLIENT_DUPLICATES_SQL),
    "avg_tat_profiles": (jobs.avg_tat_profiles, jobs.AVG_TAT_PROFILES_SQL),
    "lake_typed_feed": (jobs.lake_typed_feed, jobs.LAKE_TYPED_FEED_SQL),
    "lake_date_parsing": (jobs.lake_date_parsing, jobs.LAKE_DATE_PARSING_SQL),
    "partition_key_derivation": (jobs.partition_key_derivation, jobs.PARTITION_KEY_DERIVATION_SQL),
    "numeric_field_casts": (jobs.numeric_field_casts, jobs.NUMERIC_FIELD_CASTS_SQL),
    "case_turnaround": (jobs.case_turnaround, jobs.CASE_TURNAROUND_SQL),
    "top_client_lookup": (jobs.top_client_lookup, jobs.TOP_CLIENT_LOOKUP_SQL),
    "table_row_counts": (jobs.table_row_counts, jobs.TABLE_ROW_COUNTS_SQL),
    "detail_column_profile": (jobs.detail_column_profile, jobs.DETAIL_COLUMN_PROFILE_SQL),
    "ordered_preview": (jobs.ordered_preview, jobs.ORDERED_PREVIEW_SQL),
    "client_constraint_violations": (jobs.client_constraint_violations, jobs.CLIENT_CONSTRAINT_VIOLATIONS_SQL),
    "warehouse_client_reload": (jobs.warehouse_client_reload, jobs.WAREHOUSE_CLIENT_RELOAD_SQL),
    "warehouse_top_client_reload": (jobs.warehouse_top_client_reload, jobs.WAREHOUSE_TOP_CLIENT_RELOAD_SQL),
    "lake_client_dimensions": (jobs.lake_client_dimensions, jobs.LAKE_CLIENT_DIMENSIONS_SQL),
    "lake_fact_detail": (jobs.lake_fact_detail, jobs.LAKE_DETAIL_SQL),
    "fact_readback": (jobs.fact_readback, jobs.LAKE_DETAIL_SQL),
    "lake_touched_day_overwrite": (jobs.lake_touched_day_overwrite, jobs.LAKE_TOUCHED_DAY_OVERWRITE_SQL),
    "lake_table_registration": (jobs.lake_table_registration, jobs.LAKE_TABLE_REGISTRATION_SQL),
    "summary_day_range": (jobs.summary_day_range, jobs.SUMMARY_DAY_RANGE_SQL),
    "client_day_summary": (jobs.client_day_summary, jobs.CLIENT_DAY_SUMMARY_SQL),
    "currency_split_summary": (jobs.currency_split_summary, jobs.CURRENCY_SPLIT_SUMMARY_SQL),
    "case_lifecycle": (jobs.case_lifecycle, jobs.CASE_LIFECYCLE_SQL),
    "open_case_backlog": (jobs.open_case_backlog, jobs.OPEN_CASE_BACKLOG_SQL),
    "client_month_scorecard": (jobs.client_month_scorecard, jobs.CLIENT_MONTH_SCORECARD_SQL),
    "client_snapshot_history": (jobs.client_snapshot_history, jobs.CLIENT_SNAPSHOT_HISTORY_SQL),
    "client_dimension_history": (jobs.client_dimension_history, jobs.CLIENT_DIMENSION_HISTORY_SQL),
    "landing_reconciliation": (jobs.landing_reconciliation, jobs.LANDING_RECONCILIATION_SQL),
    "client_day_as_of": (jobs.client_day_as_of, jobs.CLIENT_DAY_AS_OF_SQL),
    "feed_type_drift": (jobs.feed_type_drift, jobs.FEED_TYPE_DRIFT_SQL),
    "first_resolution_curve": (jobs.first_resolution_curve, jobs.FIRST_RESOLUTION_CURVE_SQL),
    "lake_published_versions": (jobs.lake_published_versions, jobs.LAKE_PUBLISHED_VERSIONS_SQL),
    "lake_case_merge": (jobs.lake_case_merge, jobs.LAKE_CASE_MERGE_SQL),
    "late_day_restatement": (jobs.late_day_restatement, jobs.LATE_DAY_RESTATEMENT_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    source = f"{data_root}/{scale}"
    assert_same(job(spark, source), source, sql)
