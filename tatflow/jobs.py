"""Runnable jobs over a folder of landed tables.

Each job takes a ``SparkSession`` and the folder holding the landed tables
(one Parquet dataset per table: ``inquiry_feed``, ``client_master``,
``client_top_list``, ``arrival_events``, ``landed_objects``) and returns a
DataFrame.  Jobs that publish data return what they wrote, read back from
storage.  Those that take an ``output_dir`` write there, and a later run
replaces what an earlier one wrote; without it, and for all other jobs, each run
writes below a fresh folder under the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tatflow.functions.parsing import blank_to_null, day_first_date, integer_text
from tatflow.functions.joins import top_client_lookup as flag_top_clients
from tatflow.functions.turnaround import case_turnaround as case_tat
from tatflow.functions.turnaround import first_turnaround, last_turnaround, partition_keys
from tatflow.operators import arrivals, cases, histories, quality, reports, value_types
from tatflow.operators.lake import lake_detail, lake_summary, typed_feed
from tatflow.plans import lake as lake_plans
from tatflow.plans import case_table, published
from tatflow.plans import warehouse as wh
from tatflow.schemas import CLIENT_TEXT_SCHEMA, DATE_COLUMNS, FEED_COLUMNS
from tatflow.session import new_run_dir
from tatflow.sinks.files import parquet_append, parquet_overwrite, partitioned_overwrite
from tatflow.sources.stored import stored_table_scan
from tatflow.sources import tables
from tatflow.sources.events import decode_arrival_events

# Business days queried across the year end by ``summary_day_range``.
YEAR_END_FIRST_DAY = dt.date(2024, 12, 23)
YEAR_END_LAST_DAY = dt.date(2025, 1, 3)

# Rows shown by ``ordered_preview``.
PREVIEW_ROWS = 5


def _decoded(spark: SparkSession, source_dir: str) -> DataFrame:
    return decode_arrival_events(tables.arrival_events(spark, source_dir))


def _lake_detail(spark: SparkSession, source_dir: str, keep: list[str] | None = None) -> DataFrame:
    lines = tables.feed_lines(spark, source_dir)
    return lake_detail(lines, tables.top_client_feed(spark, source_dir), keep)


# Arrival notifications -----------------------------------------------------


def arrival_event_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per object announced by a notification, key URL-decoded."""
    return _decoded(spark, source_dir)


def feed_routing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target of every announced or listed object key."""
    return arrivals.feed_routing(_decoded(spark, source_dir), tables.landed_objects(spark, source_dir))


def feed_audit_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append one arrival notice per announced feed object to an audit table."""
    path = f"{new_run_dir(spark, 'feed_audit_log')}/arrival_notices"
    notices = arrivals.arrival_notices(_decoded(spark, source_dir), tables.landed_objects(spark, source_dir))
    parquet_append(notices, path)
    return stored_table_scan(spark, path, notices.schema)


def arrival_work_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct transaction files to ingest, with first and last announcement."""
    return arrivals.work_queue(_decoded(spark, source_dir))


def dimension_change_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client reference arrivals flagged when their content changed."""
    return arrivals.dimension_changes(_decoded(spark, source_dir))


# Feed reports ----------------------------------------------------------------


def late_row_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed file: lines restating business days before the file's date."""
    return reports.late_rows(tables.feed_lines(spark, source_dir))


def duplicate_feed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed files whose content exactly copies another landed file."""
    return reports.duplicate_files(tables.feed_lines(spark, source_dir))


def near_miss_client_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed keys that lose their top-client flag only to case or spaces."""
    return reports.near_miss_keys(tables.feed_lines(spark, source_dir), tables.top_client_feed(spark, source_dir))


def top_client_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-client keys listed more than once and the detail rows they add."""
    return reports.top_client_repeats(tables.top_client_feed(spark, source_dir), tables.feed_lines(spark, source_dir))


def avg_tat_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day and client groups where the lake and warehouse averages differ."""
    return reports.average_disagreements(_lake_detail(spark, source_dir))


# Parsing and derived columns --------------------------------------------------


def lake_typed_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed lines with the lake's declared types; bad values become NULL."""
    return typed_feed(tables.feed_lines(spark, source_dir))


def lake_date_parsing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct date text of the feed with its lake parse."""
    texts = (
        tables.feed_lines(spark, source_dir)
        .select(F.explode(F.array(*DATE_COLUMNS)).alias("date_text"))
        .where(F.col("date_text").isNotNull())
        .distinct()
    )
    return texts.select("date_text", day_first_date("date_text", "-").alias("parsed_date"))


def partition_key_derivation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct business date text with its date and partition text."""
    texts = tables.feed_lines(spark, source_dir).select(F.col("bus_dt").alias("bus_dt_text")).distinct()
    return texts.withColumn("bus_dt", day_first_date("bus_dt_text", "-")).withColumns(partition_keys("bus_dt"))


def numeric_field_casts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct id, reopen count and amount text cast to warehouse integers."""
    types = {"prpc_lob_seq_id": "smallint", "ropn_cn": "smallint", "inqr_amt": "bigint"}
    texts = (
        tables.feed_lines(spark, source_dir)
        .select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text")) for c in types])
            ).alias("t")
        )
        .select("t.*")
        .where(F.col("raw_text").isNotNull())
        .distinct()
    )
    cast = F.coalesce(
        *[F.when(F.col("column_name") == c, integer_text("raw_text", t).cast("long")) for c, t in types.items()]
    )
    return texts.select(
        "column_name",
        "raw_text",
        cast.alias("cast_value"),
        (blank_to_null("raw_text").isNull() | cast.isNotNull()).alias("valid"),
    )


def case_turnaround(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed line: days to first resolution, from last reopen, and their sum."""
    typed = typed_feed(tables.feed_lines(spark, source_dir))
    return typed.select(
        "feed_key",
        "inqr_id",
        "client_id",
        first_turnaround().alias("first_tat"),
        last_turnaround().alias("last_tat"),
    ).withColumn("case_tat", case_tat().cast("int"))


def top_client_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every feed line with its top-client flag by exact key."""
    lines = tables.feed_lines(spark, source_dir).select("feed_key", "inqr_id", "client_id")
    return flag_top_clients(lines, tables.top_client_feed(spark, source_dir)).select(
        "feed_key", "inqr_id", "client_id", "top_client_ind"
    )


# Quality ----------------------------------------------------------------------


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each landed table."""
    return quality.row_counts({name: tables.read_table(spark, source_dir, name) for name in tables.LANDED_TABLES})


def detail_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, deviation, minimum and maximum of the detail's numeric columns."""
    columns = ["prpc_lob_seq_id", "ropn_cn", "inqr_amt", "first_tat", "last_tat"]
    return quality.column_profile(_lake_detail(spark, source_dir), columns)


def ordered_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """First rows of the lake detail in a fixed order."""
    return quality.ordered_preview(_lake_detail(spark, source_dir), PREVIEW_ROWS)


def client_constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client reference lines breaking a declared dimension constraint."""
    return quality.client_violations(tables.client_feed(spark, source_dir), tables.top_client_feed(spark, source_dir))


# Lake publishing -------------------------------------------------------------------


def lake_client_dimensions(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish both client snapshots; returns the all-clients snapshot."""
    paths = lake_plans.lake_dimensions(
        tables.client_feed(spark, source_dir),
        tables.top_client_feed(spark, source_dir),
        output_dir or new_run_dir(spark, "lake_client_dimensions"),
    )
    return stored_table_scan(spark, paths["dim_clients"], CLIENT_TEXT_SCHEMA)


def lake_fact_detail(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the lake detail partitioned by day; returns it as stored."""
    path = f"{output_dir or new_run_dir(spark, 'lake_fact_detail')}/fact_detail"
    lines = tables.feed_lines(spark, source_dir)
    lake_plans.write_lake_detail(lines, tables.top_client_feed(spark, source_dir), path)
    return lake_plans.read_lake_detail(spark, path)


def fact_readback(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Written lake detail read back with its declared schema."""
    return lake_fact_detail(spark, source_dir, output_dir)


def lake_touched_day_overwrite(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write earlier files' detail, then rewrite only the days of the latest files."""
    lines = tables.feed_lines(spark, source_dir)
    key_date = F.regexp_extract("feed_key", r"([0-9]{8})", 1)
    lines = lines.withColumn("key_date", F.when(key_date != "", key_date))
    latest = lines.agg(F.max("key_date")).first()[0]
    top = tables.top_client_feed(spark, source_dir)
    path = f"{output_dir or new_run_dir(spark, 'lake_touched_day_overwrite')}/fact_detail"
    batch_a = lake_detail(lines.where(F.col("key_date") < latest).drop("key_date"), top)
    batch_b = lake_detail(lines.where(F.col("key_date") == latest).drop("key_date"), top)
    partitioned_overwrite(batch_a, path, scope="all")
    partitioned_overwrite(batch_b, path, scope="touched")
    return lake_plans.read_lake_detail(spark, path)


def _registered_facts(spark: SparkSession, source_dir: str, job: str, output_dir: str | None) -> dict[str, str]:
    run = output_dir or new_run_dir(spark, job)
    lines = tables.feed_lines(spark, source_dir)
    lake_plans.lake_facts(spark, lines, tables.top_client_feed(spark, source_dir), run)
    # Facts in a chosen folder keep their table names from run to run.
    return lake_plans.register_lake_tables(spark, run, job if output_dir else f"{job}_{run.rsplit('/', 1)[-1][:12]}")


def lake_table_registration(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Register the lake facts as SQL tables; rows per visible detail partition."""
    names = _registered_facts(spark, source_dir, "lake_table_registration", output_dir)
    return lake_plans.partition_rows(spark, names[lake_plans.DETAIL])


def summary_day_range(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Summary rows of the business days around the year end, by partition."""
    names = _registered_facts(spark, source_dir, "summary_day_range", output_dir)
    return lake_plans.day_range(spark, names[lake_plans.SUMMARY], YEAR_END_FIRST_DAY, YEAR_END_LAST_DAY)


def lake_published_versions(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the lake facts after each day of deliveries; what each version says about the days it touched."""
    root = output_dir or new_run_dir(spark, "lake_published_versions")
    lines, top = tables.feed_lines(spark, source_dir), tables.top_client_feed(spark, source_dir)
    published.publish_days(spark, lines, top, tables.landed_objects(spark, source_dir), root)
    return published.version_report(spark, root)


def lake_case_merge(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The latest report of each inquiry: all files but the last are merged first, then the one that landed last."""
    root = output_dir or new_run_dir(spark, "lake_case_merge")
    lines, landed = tables.feed_lines(spark, source_dir), tables.landed_objects(spark, source_dir)
    times = landed.select(F.col("object_key").alias("feed_key"), "last_modified")
    place = case_table.landing_place("feed_key", "last_modified")
    last = lines.select("feed_key").distinct().join(times, "feed_key", "left").agg(F.max(place)["feed_key"]).first()[0]
    case_table.merge_files(spark, lines.where(F.col("feed_key") != F.lit(last)), landed, root)
    case_table.merge_files(spark, lines.where(F.col("feed_key") == F.lit(last)), landed, root)
    return case_table.read_cases(spark, root)


# Warehouse dimensions ---------------------------------------------------------------


def warehouse_client_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the all-clients dimension all or nothing; returns its rows after."""
    database = wh.new_warehouse(spark, new_run_dir(spark, "warehouse_client_reload"))
    try:
        wh.reload_clients(spark, tables.client_feed(spark, source_dir), database)
    except wh.LoadRejected:
        # The feed broke a constraint: the dimension keeps its earlier rows,
        # which are then this job's answer.
        pass
    return spark.table(f"{database}.dim_clients")


def warehouse_top_client_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the top-clients dimension all or nothing; returns its rows after."""
    database = wh.new_warehouse(spark, new_run_dir(spark, "warehouse_top_client_reload"))
    try:
        wh.reload_top_clients(spark, tables.top_client_feed(spark, source_dir), database)
    except wh.LoadRejected:
        # A rejected feed leaves the dimension as it was.
        pass
    return spark.table(f"{database}.dim_clients_top")


# Summaries ------------------------------------------------------------------------


def client_day_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per business day and client: total and average turnaround, value, cases.

    The lake summary computed straight from the landed feed and top-client
    list, without publishing anything.
    """
    return lake_summary(_lake_detail(spark, source_dir))


def currency_split_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per business day, client and currency: value, cases and resolved cases.

    The client summary adds amounts across currencies unconverted; this
    split shows what each total is made of.  Currency codes are kept as
    landed (``usd`` and `` USD`` are separate groups), NULL forming its own.
    """
    detail = _lake_detail(spark, source_dir)
    return detail.groupBy("bus_dt", "client_id", "inqr_amt_ccy").agg(
        F.sum("inqr_amt").alias("total_value"),
        F.count(F.lit(1)).alias("lines"),
        F.count("inqr_id").alias("rslv_cnt"),
    )


# Cases and histories ---------------------------------------------------------------


def case_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per inquiry across all deliveries that report it."""
    return cases.case_lifecycle(tables.feed_lines(spark, source_dir))


def open_case_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per business day: cases entered, resolved and still open, and how old those are."""
    return cases.open_case_backlog(tables.feed_lines(spark, source_dir))


def client_month_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each client's turnaround per month, with name, top-client mark and the month before."""
    return cases.client_month_scorecard(
        tables.feed_lines(spark, source_dir), tables.client_feed(spark, source_dir), tables.top_client_feed(spark, source_dir)
    )


def client_snapshot_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client reference file arrivals with the size of the content they carried."""
    return histories.client_snapshot_history(
        _decoded(spark, source_dir),
        tables.read_table(spark, source_dir, "client_master_versions"),
        tables.read_table(spark, source_dir, "client_top_versions"),
    )


def client_dimension_history(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write when each client name and each top-client flag was valid; returns the names."""
    run = output_dir or new_run_dir(spark, "client_dimension_history")
    decoded = _decoded(spark, source_dir)
    for name, key, table, value in (
        ("top_clients", arrivals.TOP_CLIENTS_KEY, "client_top_versions", "top_client_ind"),
        ("clients", arrivals.ALL_CLIENTS_KEY, "client_master_versions", "client_name"),
    ):
        history = histories.dimension_history(decoded, key, tables.read_table(spark, source_dir, table), value)
        parquet_overwrite(history, f"{run}/{name}")
    return stored_table_scan(spark, f"{run}/clients", history.schema)


def client_day_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily turnaround of each client under the name and top-client mark valid on that day."""
    return histories.client_day_as_of(
        tables.feed_lines(spark, source_dir),
        _decoded(spark, source_dir),
        tables.read_table(spark, source_dir, "client_master_versions"),
        tables.read_table(spark, source_dir, "client_top_versions"),
    )


def first_resolution_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of cases still unresolved after each number of days, for top clients and others."""
    return cases.first_resolution_curve(tables.feed_lines(spark, source_dir), tables.top_client_feed(spark, source_dir))


def feed_type_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction files whose values give a column another type than usual."""
    return value_types.type_drift(value_types.type_summary(tables.feed_lines(spark, source_dir)))


def landing_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction files with whether each was listed, announced and read."""
    return histories.landing_reconciliation(
        tables.landed_objects(spark, source_dir), _decoded(spark, source_dir), tables.feed_lines(spark, source_dir)
    )


def late_day_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per business day: its summary after the first file that touched it and after the last."""
    return histories.late_day_restatement(
        tables.feed_lines(spark, source_dir), tables.top_client_feed(spark, source_dir), tables.landed_objects(spark, source_dir)
    )


# Reference SQL ------------------------------------------------------------------
#
# Plain SQL statements of what several jobs return, written for DuckDB over
# the landed tables registered as views under their own names.  The test
# suite runs each one next to its job and compares the rows exactly.


def _sql_blank(x: str) -> str:
    return f"NULLIF(trim({x}), '')"


def _sql_date(x: str, sep: str = "-") -> str:
    t = f"trim({x})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}{sep}[0-9]{{1,2}}{sep}[0-9]{{4}}') "
        f"AND NOT ends_with({t}, '{sep}0000') "
        f"THEN CAST(try_strptime({t}, '%d{sep}%m{sep}%Y') AS DATE) END"
    )


def _sql_int(x: str, type_name: str = "INTEGER") -> str:
    t = f"trim({x})"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS {type_name}) END"


def _sql_decimal(x: str) -> str:
    t = f"trim({x})"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast({t} AS DOUBLE) END"


_SQL_TYPED_FEED = f"""
SELECT feed_key,
       {_sql_date('bus_dt')} AS bus_dt,
       {_sql_int('prpc_lob_seq_id')} AS prpc_lob_seq_id,
       inqr_id, client_id,
       {_sql_date('calc_rslv_dt')} AS calc_rslv_dt,
       {_sql_date('case_entr_dt')} AS case_entr_dt,
       {_sql_date('frst_rslv_dt')} AS frst_rslv_dt,
       {_sql_date('last_ropned_dt')} AS last_ropned_dt,
       {_sql_int('ropn_cn')} AS ropn_cn,
       {_sql_decimal('inqr_amt')} AS inqr_amt,
       inqr_amt_ccy, case_own_nm
FROM inquiry_feed
"""

_SQL_LAKE_DETAIL = f"""
SELECT f.client_id, f.bus_dt, f.prpc_lob_seq_id, f.inqr_id, f.calc_rslv_dt, f.case_entr_dt,
       f.frst_rslv_dt, f.last_ropned_dt, f.ropn_cn, f.inqr_amt, f.inqr_amt_ccy, f.case_own_nm,
       CAST(date_diff('day', f.case_entr_dt, f.frst_rslv_dt) AS INTEGER) AS first_tat,
       CAST(date_diff('day', f.last_ropned_dt, f.calc_rslv_dt) AS INTEGER) AS last_tat,
       strftime(f.bus_dt, '%Y') AS year, strftime(f.bus_dt, '%m') AS month, strftime(f.bus_dt, '%d') AS day,
       t.top_client_ind, f.feed_key
FROM ({_SQL_TYPED_FEED}) f
LEFT JOIN client_top_list t ON f.client_id = t.client_id
"""

_LAKE_DETAIL_COLUMNS = (
    "client_id, bus_dt, prpc_lob_seq_id, inqr_id, calc_rslv_dt, case_entr_dt, frst_rslv_dt, "
    "last_ropned_dt, ropn_cn, inqr_amt, inqr_amt_ccy, case_own_nm, first_tat, last_tat, year, month, day, "
    "top_client_ind"
)

LAKE_TYPED_FEED_SQL = _SQL_TYPED_FEED

LAKE_DETAIL_SQL = f"SELECT {_LAKE_DETAIL_COLUMNS} FROM ({_SQL_LAKE_DETAIL})"

CLIENT_DAY_SUMMARY_SQL = f"""
SELECT bus_dt, client_id,
       CAST(sum(CAST(first_tat AS BIGINT) + last_tat) AS BIGINT) AS total_tat,
       avg(CAST(first_tat AS BIGINT) + last_tat) AS avg_tat,
       sum(inqr_amt) AS total_value,
       count(inqr_id) AS rslv_cnt,
       strftime(bus_dt, '%Y') AS year, strftime(bus_dt, '%m') AS month, strftime(bus_dt, '%d') AS day
FROM ({_SQL_LAKE_DETAIL})
GROUP BY bus_dt, client_id
"""

CASE_TURNAROUND_SQL = f"""
SELECT feed_key, inqr_id, client_id,
       CAST(date_diff('day', case_entr_dt, frst_rslv_dt) AS INTEGER) AS first_tat,
       CAST(date_diff('day', last_ropned_dt, calc_rslv_dt) AS INTEGER) AS last_tat,
       CAST(date_diff('day', case_entr_dt, frst_rslv_dt) + date_diff('day', last_ropned_dt, calc_rslv_dt) AS INTEGER)
           AS case_tat
FROM ({_SQL_TYPED_FEED})
"""

LAKE_DATE_PARSING_SQL = f"""
SELECT date_text, {_sql_date('date_text')} AS parsed_date
FROM (SELECT DISTINCT unnest([bus_dt, calc_rslv_dt, case_entr_dt, frst_rslv_dt, last_ropned_dt]) AS date_text
      FROM inquiry_feed)
WHERE date_text IS NOT NULL
"""

PARTITION_KEY_DERIVATION_SQL = f"""
SELECT bus_dt_text, d AS bus_dt, strftime(d, '%Y') AS year, strftime(d, '%m') AS month, strftime(d, '%d') AS day
FROM (SELECT bus_dt_text, {_sql_date('bus_dt_text')} AS d
      FROM (SELECT DISTINCT bus_dt AS bus_dt_text FROM inquiry_feed))
"""

NUMERIC_FIELD_CASTS_SQL = f"""
SELECT column_name, raw_text, cast_value,
       ({_sql_blank('raw_text')} IS NULL OR cast_value IS NOT NULL) AS valid
FROM (
  SELECT column_name, raw_text,
         CASE WHEN column_name = 'inqr_amt' THEN {_sql_int('raw_text', 'BIGINT')}
              ELSE CAST({_sql_int('raw_text', 'SMALLINT')} AS BIGINT) END AS cast_value
  FROM (SELECT DISTINCT column_name, raw_text FROM (
          SELECT 'prpc_lob_seq_id' AS column_name, prpc_lob_seq_id AS raw_text FROM inquiry_feed
          UNION ALL SELECT 'ropn_cn', ropn_cn FROM inquiry_feed
          UNION ALL SELECT 'inqr_amt', inqr_amt FROM inquiry_feed)
        WHERE raw_text IS NOT NULL)
)
"""

TOP_CLIENT_LOOKUP_SQL = """
SELECT f.feed_key, f.inqr_id, f.client_id, t.top_client_ind
FROM inquiry_feed f LEFT JOIN client_top_list t ON f.client_id = t.client_id
"""

TOP_CLIENT_DUPLICATES_SQL = """
SELECT d.client_id, d.listings, d.flags, coalesce(c.n, 0) AS feed_lines,
       coalesce(c.n, 0) * (d.listings - 1) AS extra_detail_rows
FROM (SELECT client_id, count(*) AS listings,
             coalesce(list_sort(list(DISTINCT top_client_ind) FILTER (WHERE top_client_ind IS NOT NULL)), []) AS flags
      FROM client_top_list GROUP BY client_id HAVING count(*) > 1) d
LEFT JOIN (SELECT client_id, count(*) AS n FROM inquiry_feed GROUP BY client_id) c ON c.client_id = d.client_id
"""

NEAR_MISS_CLIENT_KEYS_SQL = """
SELECT f.client_id, list_sort(list(DISTINCT t.client_id)) AS listed_ids, any_value(f.n) AS feed_lines
FROM (SELECT client_id, count(*) AS n FROM inquiry_feed WHERE client_id IS NOT NULL GROUP BY client_id) f
JOIN client_top_list t ON upper(trim(f.client_id)) = upper(trim(t.client_id))
WHERE f.client_id NOT IN (SELECT client_id FROM client_top_list)
GROUP BY f.client_id
"""

LATE_ROW_REPORT_SQL = f"""
SELECT feed_key, file_date, count(*) AS lines,
       count(*) FILTER (WHERE bus < file_date) AS late_lines,
       min(bus) AS earliest_bus_dt, count(DISTINCT bus) AS touched_dates
FROM (SELECT feed_key,
             CAST(try_strptime(regexp_extract(feed_key, 'investigations_([0-9]{{8}})', 1), '%Y%m%d') AS DATE)
                 AS file_date,
             {_sql_date('bus_dt')} AS bus
      FROM inquiry_feed)
GROUP BY feed_key, file_date
"""

DUPLICATE_FEED_FILES_SQL = """
WITH lines AS (
  SELECT feed_key,
         concat_ws(chr(1), coalesce('v' || bus_dt, 'n'), coalesce('v' || prpc_lob_seq_id, 'n'),
                   coalesce('v' || inqr_id, 'n'), coalesce('v' || client_id, 'n'),
                   coalesce('v' || calc_rslv_dt, 'n'), coalesce('v' || case_entr_dt, 'n'),
                   coalesce('v' || frst_rslv_dt, 'n'), coalesce('v' || last_ropned_dt, 'n'),
                   coalesce('v' || ropn_cn, 'n'), coalesce('v' || inqr_amt, 'n'),
                   coalesce('v' || inqr_amt_ccy, 'n'), coalesce('v' || case_own_nm, 'n')) AS line
  FROM inquiry_feed),
files AS (SELECT feed_key, string_agg(line, chr(2) ORDER BY line) AS sig FROM lines GROUP BY feed_key),
grouped AS (SELECT feed_key, count(*) OVER (PARTITION BY sig) - 1 AS copies,
                   min(feed_key) OVER (PARTITION BY sig) AS first_key FROM files)
SELECT feed_key, copies, first_key FROM grouped WHERE copies > 0
"""

LAKE_CASE_MERGE_SQL = f"""
WITH lines AS (SELECT *, CAST(to_json([{', '.join(FEED_COLUMNS)}]) AS VARCHAR) AS line FROM inquiry_feed),
files AS (SELECT feed_key, string_agg(line, chr(2) ORDER BY line) AS content FROM lines GROUP BY feed_key),
placed AS (SELECT feed_key, content, row_number() OVER (ORDER BY last_modified NULLS LAST, feed_key) AS place
           FROM files LEFT JOIN landed_objects ON object_key = feed_key),
originals AS (SELECT feed_key, place FROM placed QUALIFY row_number() OVER (PARTITION BY content ORDER BY place) = 1),
cases AS (
  SELECT lines.*, count(DISTINCT line) OVER (PARTITION BY inqr_id) AS versions
  FROM lines JOIN originals USING (feed_key) WHERE inqr_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY inqr_id
                             ORDER BY place DESC, {', '.join(f'{c} DESC NULLS LAST' for c in FEED_COLUMNS)}) = 1)
SELECT inqr_id, typed.feed_key, {', '.join(f'typed.{c}' for c in FEED_COLUMNS if c != 'inqr_id')}, versions
FROM ({_SQL_TYPED_FEED.replace('FROM inquiry_feed', 'FROM cases')}) typed JOIN cases USING (inqr_id)
"""

AVG_TAT_PROFILES_SQL = f"""
SELECT bus_dt, client_id, avg(tat) AS avg_fractional, CAST(sum(tat) // count(tat) AS INTEGER) AS avg_truncated
FROM (SELECT bus_dt, client_id, CAST(first_tat AS BIGINT) + last_tat AS tat FROM ({_SQL_LAKE_DETAIL}))
GROUP BY bus_dt, client_id
HAVING count(tat) > 0 AND sum(tat) % count(tat) <> 0
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'inquiry_feed' AS table_name, count(*) AS rows FROM inquiry_feed
UNION ALL SELECT 'client_master', count(*) FROM client_master
UNION ALL SELECT 'client_top_list', count(*) FROM client_top_list
UNION ALL SELECT 'arrival_events', count(*) FROM arrival_events
UNION ALL SELECT 'landed_objects', count(*) FROM landed_objects
"""

DETAIL_COLUMN_PROFILE_SQL = f"""
WITH d AS ({_SQL_LAKE_DETAIL})
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT 'prpc_lob_seq_id' AS column_name, CAST(prpc_lob_seq_id AS DOUBLE) AS v FROM d
      UNION ALL SELECT 'ropn_cn', CAST(ropn_cn AS DOUBLE) FROM d
      UNION ALL SELECT 'inqr_amt', inqr_amt FROM d
      UNION ALL SELECT 'first_tat', CAST(first_tat AS DOUBLE) FROM d
      UNION ALL SELECT 'last_tat', CAST(last_tat AS DOUBLE) FROM d)
GROUP BY column_name
"""

ORDERED_PREVIEW_SQL = f"""
SELECT {_LAKE_DETAIL_COLUMNS} FROM ({_SQL_LAKE_DETAIL})
ORDER BY {', '.join(c.strip() + ' ASC NULLS FIRST' for c in _LAKE_DETAIL_COLUMNS.split(','))}
LIMIT {PREVIEW_ROWS}
"""

_SQL_DECODED = """
SELECT message_id, timezone('UTC', received_at) AS received_at,
       timezone('UTC', try_cast(r ->> 'eventTime' AS TIMESTAMPTZ)) AS event_time,
       r ->> 'eventName' AS event_name,
       r -> 's3' -> 'bucket' ->> 'name' AS bucket,
       url_decode(replace(r -> 's3' -> 'object' ->> 'key', '+', ' ')) AS object_key,
       try_cast(r -> 's3' -> 'object' ->> 'size' AS BIGINT) AS size_bytes,
       r -> 's3' -> 'object' ->> 'eTag' AS etag
FROM (SELECT message_id, received_at, unnest(CAST(j -> 'Records' AS JSON[])) AS r
      FROM (SELECT message_id, received_at, CAST(body AS JSON) AS j FROM arrival_events WHERE json_valid(body))
      WHERE json_type(j -> 'Records') = 'ARRAY')
"""

ARRIVAL_EVENT_DECODE_SQL = _SQL_DECODED

FEED_ROUTING_SQL = f"""
SELECT object_key,
       CASE WHEN object_key = 'small/clients_top.csv' THEN 'top_clients'
            WHEN object_key = 'small/clients_all.csv' THEN 'all_clients'
            WHEN starts_with(object_key, 'large/') THEN 'investigations'
            ELSE 'unrouted' END AS route
FROM (SELECT object_key FROM ({_SQL_DECODED}) UNION SELECT object_key FROM landed_objects)
"""

FEED_AUDIT_LOG_SQL = f"""
SELECT d.message_id, d.event_time, d.object_key,
       CASE WHEN starts_with(d.object_key, 'large/') THEN 'Investigations | Feed Arrived [large] | '
            ELSE 'Investigations | Feed Arrived [small] | ' END || d.object_key AS subject,
       '[File Size: ' || CAST(d.size_bytes AS VARCHAR) || ']' AS body,
       l.content_type
FROM ({_SQL_DECODED}) d LEFT JOIN landed_objects l ON l.object_key = d.object_key
WHERE starts_with(d.object_key, 'large/') OR starts_with(d.object_key, 'small/')
"""

ARRIVAL_WORK_QUEUE_SQL = f"""
SELECT object_key, etag, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       count(*) AS notices
FROM ({_SQL_DECODED}) WHERE starts_with(object_key, 'large/')
GROUP BY object_key, etag
"""

DIMENSION_CHANGE_DETECTION_SQL = f"""
SELECT object_key, message_id, event_time, etag, size_bytes,
       (row_number() OVER w = 1
        OR etag IS DISTINCT FROM lag(etag) OVER w
        OR size_bytes IS DISTINCT FROM lag(size_bytes) OVER w) AS changed
FROM ({_SQL_DECODED})
WHERE object_key IN ('small/clients_all.csv', 'small/clients_top.csv')
WINDOW w AS (PARTITION BY object_key ORDER BY event_time, received_at, message_id)
"""

_SQL_CLIENT_VIOLATIONS = """
SELECT 'client_master' AS table_name, client_id, column_name, rule, value FROM (
  SELECT client_id, 'client_id' AS column_name, 'null_key' AS rule, client_id AS value FROM client_master
    WHERE client_id IS NULL OR client_id = ''
  UNION ALL SELECT client_id, 'client_id', 'too_long', client_id FROM client_master WHERE length(client_id) > 50
  UNION ALL SELECT client_id, 'client_name', 'too_long', client_name FROM client_master WHERE length(client_name) > 100
  UNION ALL SELECT client_id, 'client_id', 'comma', client_id FROM client_master WHERE contains(client_id, ',')
  UNION ALL SELECT client_id, 'client_name', 'comma', client_name FROM client_master WHERE contains(client_name, ','))
UNION ALL
SELECT 'client_top_list', client_id, column_name, rule, value FROM (
  SELECT client_id, 'client_id' AS column_name, 'null_key' AS rule, client_id AS value FROM client_top_list
    WHERE client_id IS NULL OR client_id = ''
  UNION ALL SELECT client_id, 'client_id', 'too_long', client_id FROM client_top_list WHERE length(client_id) > 50
  UNION ALL SELECT client_id, 'top_client_ind', 'too_long', top_client_ind FROM client_top_list
    WHERE length(top_client_ind) > 1
  UNION ALL SELECT client_id, 'client_id', 'comma', client_id FROM client_top_list WHERE contains(client_id, ',')
  UNION ALL SELECT client_id, 'top_client_ind', 'comma', top_client_ind FROM client_top_list
    WHERE contains(top_client_ind, ','))
"""

CLIENT_CONSTRAINT_VIOLATIONS_SQL = _SQL_CLIENT_VIOLATIONS

WAREHOUSE_CLIENT_RELOAD_SQL = f"""
SELECT client_id, client_name FROM client_master
WHERE NOT EXISTS (SELECT 1 FROM ({_SQL_CLIENT_VIOLATIONS}) v WHERE v.table_name = 'client_master')
"""

WAREHOUSE_TOP_CLIENT_RELOAD_SQL = f"""
SELECT client_id, top_client_ind FROM client_top_list
WHERE NOT EXISTS (SELECT 1 FROM ({_SQL_CLIENT_VIOLATIONS}) v WHERE v.table_name = 'client_top_list')
"""

LAKE_CLIENT_DIMENSIONS_SQL = "SELECT client_id, client_name FROM client_master"

LAKE_TABLE_REGISTRATION_SQL = f"""
SELECT year, month, day, count(*) AS rows FROM ({_SQL_LAKE_DETAIL}) GROUP BY year, month, day
"""

SUMMARY_DAY_RANGE_SQL = f"""
SELECT * FROM ({CLIENT_DAY_SUMMARY_SQL})
WHERE bus_dt BETWEEN DATE '{YEAR_END_FIRST_DAY.isoformat()}' AND DATE '{YEAR_END_LAST_DAY.isoformat()}'
"""

LAKE_TOUCHED_DAY_OVERWRITE_SQL = f"""
WITH d AS (SELECT *, nullif(regexp_extract(feed_key, '([0-9]{{8}})', 1), '') AS key_date FROM ({_SQL_LAKE_DETAIL})),
latest AS (SELECT max(key_date) AS k FROM d),
b AS (SELECT * FROM d WHERE key_date = (SELECT k FROM latest)),
a AS (SELECT * FROM d WHERE key_date < (SELECT k FROM latest))
SELECT {_LAKE_DETAIL_COLUMNS} FROM b
UNION ALL
SELECT {_LAKE_DETAIL_COLUMNS} FROM a
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.year IS NOT DISTINCT FROM a.year
                  AND b.month IS NOT DISTINCT FROM a.month AND b.day IS NOT DISTINCT FROM a.day)
"""

CURRENCY_SPLIT_SUMMARY_SQL = f"""
SELECT bus_dt, client_id, inqr_amt_ccy, sum(inqr_amt) AS total_value, count(*) AS lines, count(inqr_id) AS rslv_cnt
FROM ({_SQL_LAKE_DETAIL})
GROUP BY bus_dt, client_id, inqr_amt_ccy
"""

CASE_LIFECYCLE_SQL = f"""
WITH raw AS (SELECT feed_key, client_id, inqr_id, md5(CAST(row(bus_dt, prpc_lob_seq_id, inqr_id, client_id, calc_rslv_dt,
                    case_entr_dt, frst_rslv_dt, last_ropned_dt, ropn_cn, inqr_amt, inqr_amt_ccy, case_own_nm) AS VARCHAR)) AS line,
                    {_sql_date('bus_dt')} AS b, {_sql_date('case_entr_dt')} AS e, {_sql_date('frst_rslv_dt')} AS f,
                    {_sql_date('calc_rslv_dt')} AS c, {_sql_int('ropn_cn')} AS r
             FROM inquiry_feed WHERE inqr_id IS NOT NULL)
SELECT inqr_id, count(DISTINCT line) AS reports, count(DISTINCT feed_key) AS files, count(DISTINCT client_id) AS clients,
       min(b) AS first_bus_dt, max(b) AS last_bus_dt, min(e) AS case_entr_dt, min(f) AS frst_rslv_dt,
       max(c) AS calc_rslv_dt, max(r) AS ropn_cn, CAST(max(c) - min(e) AS INTEGER) AS days_to_resolve
FROM raw GROUP BY inqr_id
"""

OPEN_CASE_BACKLOG_SQL = f"""
WITH cases AS (SELECT * FROM ({CASE_LIFECYCLE_SQL}) WHERE case_entr_dt IS NOT NULL
               AND (calc_rslv_dt IS NULL OR calc_rslv_dt >= case_entr_dt)),
days AS (SELECT DISTINCT bus_dt AS d FROM ({_SQL_TYPED_FEED}) WHERE bus_dt IS NOT NULL)
SELECT d AS bus_dt, count(*) FILTER (WHERE case_entr_dt = d) AS entered, count(*) FILTER (WHERE calc_rslv_dt = d) AS resolved,
       count(*) FILTER (WHERE is_open) AS open_cases, avg(d - case_entr_dt) FILTER (WHERE is_open) AS avg_age_days,
       min(case_entr_dt) FILTER (WHERE is_open) AS oldest_entr_dt
FROM (SELECT *, case_entr_dt <= d AND (calc_rslv_dt IS NULL OR calc_rslv_dt > d) AS is_open FROM days LEFT JOIN cases ON true)
GROUP BY d
"""

CLIENT_MONTH_SCORECARD_SQL = f"""
WITH inquiry_feed AS (SELECT DISTINCT '' AS feed_key, * EXCLUDE (feed_key) FROM main.inquiry_feed),
m AS (SELECT CAST(date_trunc('month', bus_dt) AS DATE) AS month, client_id, count(DISTINCT inqr_id) AS cases,
             quantile_disc(tat, 0.5) AS median_tat, quantile_disc(tat, 0.9) AS p90_tat
      FROM (SELECT *, CAST((frst_rslv_dt - case_entr_dt) + (calc_rslv_dt - last_ropned_dt) AS INTEGER) AS tat
            FROM ({_SQL_TYPED_FEED})) WHERE bus_dt IS NOT NULL AND client_id IS NOT NULL GROUP BY ALL)
SELECT m.month, m.client_id, (SELECT min(client_name) FROM client_master c WHERE c.client_id = m.client_id) AS client_name,
       m.client_id IN (SELECT client_id FROM client_top_list WHERE top_client_ind = 'Y' AND client_id IS NOT NULL) AS top_client,
       m.cases, m.median_tat, m.p90_tat, p.median_tat AS previous_median_tat
FROM m LEFT JOIN m p ON p.client_id = m.client_id AND p.month + INTERVAL 1 MONTH = m.month
"""

CLIENT_SNAPSHOT_HISTORY_SQL = f"""
WITH a AS (SELECT DISTINCT object_key, event_time, etag FROM ({ARRIVAL_EVENT_DECODE_SQL})
           WHERE object_key IN ('small/clients_all.csv', 'small/clients_top.csv')),
v AS (SELECT 'small/clients_all.csv' AS k, etag, client_id FROM client_master_versions
      UNION ALL SELECT 'small/clients_top.csv', etag, client_id FROM client_top_versions)
SELECT object_key, event_time, a.etag, count(v.k) AS row_count, count(DISTINCT client_id) AS key_count
FROM a LEFT JOIN v ON v.k = object_key AND v.etag = a.etag GROUP BY ALL
"""

CLIENT_DIMENSION_HISTORY_SQL = f"""
WITH s AS (SELECT etag, event_time, row_number() OVER (ORDER BY event_time) AS v, lead(event_time) OVER (ORDER BY event_time) AS next_time
           FROM (SELECT * FROM ({ARRIVAL_EVENT_DECODE_SQL}) WHERE object_key = 'small/clients_all.csv' AND event_time IS NOT NULL
                 QUALIFY row_number() OVER (PARTITION BY event_time
                         ORDER BY received_at DESC NULLS LAST, message_id DESC NULLS LAST, etag DESC NULLS LAST) = 1)),
h AS (SELECT DISTINCT client_id, client_name, v, event_time, next_time FROM client_master_versions JOIN s USING (etag)),
r AS (SELECT *, v - row_number() OVER (PARTITION BY client_id, client_name ORDER BY v) AS run FROM h)
SELECT client_id, client_name, min(event_time) AS valid_from, arg_max_null(next_time, v) AS valid_to
FROM r GROUP BY client_id, client_name, run
"""

LANDING_RECONCILIATION_SQL = f"""
WITH d AS ({ARRIVAL_EVENT_DECODE_SQL}),
k AS (SELECT object_key FROM landed_objects UNION SELECT object_key FROM d UNION SELECT feed_key FROM inquiry_feed),
x AS (SELECT object_key, object_key IN (SELECT object_key FROM landed_objects WHERE object_key IS NOT NULL) AS listed,
             (SELECT count(DISTINCT message_id) FROM d WHERE d.object_key = k.object_key) AS notices,
             (SELECT count(*) FROM inquiry_feed f WHERE f.feed_key = k.object_key) AS lines,
             (SELECT count(*) FROM d JOIN landed_objects l USING (object_key, etag) WHERE d.object_key = k.object_key) AS current
      FROM k WHERE starts_with(object_key, 'large/'))
SELECT object_key, listed, notices, lines,
       CASE WHEN NOT listed THEN 'not_listed' WHEN notices = 0 THEN 'not_announced'
            WHEN current = 0 THEN 'outdated_notice' WHEN lines = 0 THEN 'no_lines' END AS gap
FROM x
"""

LATE_DAY_RESTATEMENT_SQL = f"""
WITH d AS (SELECT x.*, CAST(first_tat AS BIGINT) + last_tat AS tat, r.rank,
                  coalesce(try_strptime(regexp_extract(feed_key, 'investigations_([0-9]{{8}})', 1), '%Y%m%d') > bus_dt, false) AS late
           FROM ({_SQL_LAKE_DETAIL}) x
           JOIN (SELECT feed_key, row_number() OVER (ORDER BY last_modified NULLS LAST, feed_key) AS rank
                 FROM (SELECT DISTINCT feed_key FROM inquiry_feed) LEFT JOIN landed_objects ON object_key = feed_key) r USING (feed_key)),
b AS (SELECT bus_dt AS touched, min(rank) AS lo FROM d GROUP BY bus_dt)
SELECT bus_dt, count(DISTINCT feed_key) AS files, arg_min(feed_key, rank) AS first_key, arg_max(feed_key, rank) AS last_key,
       count(*) FILTER (WHERE late) AS late_rows,
       count(inqr_id) FILTER (WHERE rank = lo) AS first_rslv_cnt, count(inqr_id) AS last_rslv_cnt,
       CAST(sum(tat) FILTER (WHERE rank = lo) AS BIGINT) AS first_total_tat, CAST(sum(tat) AS BIGINT) AS last_total_tat,
       avg(tat) FILTER (WHERE rank = lo) AS first_avg_tat, avg(tat) AS last_avg_tat,
       sum(inqr_amt) FILTER (WHERE rank = lo) AS first_total_value, sum(inqr_amt) AS last_total_value
FROM d JOIN b ON bus_dt IS NOT DISTINCT FROM touched GROUP BY bus_dt
"""

CLIENT_DAY_AS_OF_SQL = f"""
WITH e AS (SELECT * FROM ({ARRIVAL_EVENT_DECODE_SQL}) WHERE event_time IS NOT NULL),
s AS (SELECT bus_dt, client_id, CAST(sum(tat) AS BIGINT) AS total_tat, avg(tat) AS avg_tat, sum(inqr_amt) AS total_value, count(inqr_id) AS rslv_cnt
      FROM (SELECT *, (frst_rslv_dt - case_entr_dt) + (calc_rslv_dt - last_ropned_dt) AS tat FROM ({_SQL_TYPED_FEED})) GROUP BY ALL),
d AS (SELECT bus_dt AS on_day, object_key AS k, arg_max(etag, row(event_time, received_at, message_id, etag)) AS tag
      FROM (SELECT DISTINCT bus_dt FROM s) JOIN e ON event_time < bus_dt + INTERVAL 1 DAY GROUP BY ALL)
SELECT bus_dt, client_id,
       (SELECT min(client_name) FROM client_master_versions v JOIN d ON k = 'small/clients_all.csv' AND tag = v.etag
        WHERE on_day = s.bus_dt AND v.client_id = s.client_id) AS client_name,
       EXISTS (SELECT 1 FROM client_top_versions v JOIN d ON k = 'small/clients_top.csv' AND tag = v.etag
               WHERE on_day = s.bus_dt AND v.client_id = s.client_id AND top_client_ind = 'Y') AS top_client,
       total_tat, avg_tat, total_value, rslv_cnt
FROM s
"""

FIRST_RESOLUTION_CURVE_SQL = f"""
WITH c AS (SELECT inqr_id IN (SELECT inqr_id FROM inquiry_feed JOIN client_top_list USING (client_id) WHERE top_client_ind = 'Y' AND inqr_id IS NOT NULL) AS top_client,
                  coalesce(frst_rslv_dt, last_bus_dt) - case_entr_dt AS days, frst_rslv_dt IS NOT NULL AS ended
           FROM ({CASE_LIFECYCLE_SQL})),
r AS (SELECT top_client, days, (SELECT count(*) FROM c x WHERE x.top_client = c.top_client AND x.days >= c.days) AS at_risk, count(*) AS resolved
      FROM c WHERE ended AND days >= 0 GROUP BY top_client, days)
SELECT top_client, CAST(days AS INTEGER) AS days, at_risk, resolved,
       (SELECT product(1 - p.resolved / p.at_risk) FROM r p WHERE p.top_client = r.top_client AND p.days <= r.days) AS still_open
FROM r
"""

_SQL_KIND = f"""CASE WHEN regexp_full_match(v, '-?(0|[1-9][0-9]*)') AND try_cast(v AS BIGINT) IS NOT NULL THEN 1
            WHEN regexp_full_match(v, '-?(0|[1-9][0-9]*)([.][0-9]+)?') THEN 2
            WHEN v = trim(v) AND ({_sql_date('v')}) IS NOT NULL THEN 3 ELSE 4 END"""
_SQL_COMMON_TYPE = """CASE WHEN count(*) FILTER (WHERE k = 1) >= {0} * count(*) THEN 'integer' WHEN count(*) FILTER (WHERE k <= 2) >= {0} * count(*) THEN 'decimal'
            WHEN count(*) FILTER (WHERE k = 3) >= {0} * count(*) THEN 'date' ELSE 'text' END"""

FEED_TYPE_DRIFT_SQL = f"""
WITH x AS (SELECT feed_key, column_name, v, {_SQL_KIND} AS k FROM (UNPIVOT inquiry_feed ON COLUMNS(* EXCLUDE feed_key) INTO NAME column_name VALUE v)),
u AS (SELECT column_name, {_SQL_COMMON_TYPE.format(0.9)} AS usual_type FROM x GROUP BY column_name),
m AS (SELECT x.*, usual_type, CASE usual_type WHEN 'integer' THEN k > 1 WHEN 'decimal' THEN k > 2 WHEN 'date' THEN k <> 3 ELSE false END AS misfit FROM x JOIN u USING (column_name))
SELECT column_name, feed_key, usual_type, {_SQL_COMMON_TYPE.format(1)} AS file_type, count(*) FILTER (WHERE misfit) AS misfits, min(v) FILTER (WHERE misfit) AS value
FROM m GROUP BY column_name, feed_key, usual_type HAVING usual_type <> file_type
"""

TURNAROUND_ROLLUP_SQL = f"""
WITH t AS (SELECT *, (frst_rslv_dt - case_entr_dt) + (calc_rslv_dt - last_ropned_dt) AS tat FROM ({_SQL_TYPED_FEED})),
g AS (SELECT 'day' AS grain, bus_dt AS period, * FROM t UNION ALL SELECT 'month', CAST(date_trunc('month', bus_dt) AS DATE), * FROM t
      UNION ALL SELECT 'year', CAST(date_trunc('year', bus_dt) AS DATE), * FROM t)
SELECT grain, period, grouping(client_id) = 1 AS all_clients, client_id, CAST(sum(tat) AS BIGINT) AS total_tat, avg(tat) AS avg_tat,
       sum(inqr_amt) AS total_value, count(inqr_id) AS rslv_cnt
FROM g GROUP BY GROUPING SETS ((grain, period, client_id), (grain, period))
"""

LAKE_PUBLISHED_VERSIONS_SQL = f"""
WITH f AS (SELECT feed_key, CAST(last_modified AS DATE) AS landed_on FROM (SELECT DISTINCT feed_key FROM inquiry_feed) LEFT JOIN landed_objects ON object_key = feed_key),
d AS (SELECT x.*, coalesce(landed_on, (SELECT max(landed_on) FROM f)) AS landed_on FROM ({_SQL_LAKE_DETAIL}) x JOIN f USING (feed_key)),
t AS (SELECT DISTINCT landed_on AS version, bus_dt AS touched FROM d)
SELECT version, bus_dt, count(DISTINCT client_id) AS clients, count(inqr_id) AS rslv_cnt,
       CAST(sum(CAST(first_tat AS BIGINT) + last_tat) AS BIGINT) AS total_tat, sum(inqr_amt) AS total_value
FROM t JOIN d ON d.bus_dt IS NOT DISTINCT FROM touched AND landed_on <= version GROUP BY version, bus_dt
"""
