"""Warehouse pipelines: dimension reloads, fact loads and summary modes.

Tables live in a database created by ``create_star_schema``.  A load checks
every line before it writes anything: a dimension feed with any bad line
raises ``LoadRejected`` and leaves the dimension as it was, and a transaction
file with any bad line adds nothing, while the other files of the same load
go ahead.  Each file's outcome is recorded in a load status table.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tatflow.functions.asof import as_of
from tatflow.functions.joins import bounded_broadcast, file_list
from tatflow.functions.ranking import global_row_number
from tatflow.functions.turnaround import case_turnaround
from tatflow.operators.arrivals import ALL_CLIENTS_KEY, PROCESSED_SUBJECT, TOP_CLIENTS_KEY, TRANSACTION_PREFIX, size_text
from tatflow.operators.lake import lake_detail
from tatflow.operators.quality import dimension_violations
from tatflow.operators.warehouse import (
    accepted_lines,
    feed_line_violations,
    file_verdicts,
    line_is_bad,
    line_violations,
    warehouse_detail,
    warehouse_summary,
)
from tatflow.schemas import (
    CLIENT_COLUMNS,
    CLIENT_LENGTH_LIMITS,
    FEED_COLUMNS,
    TOP_CLIENT_COLUMNS,
    TOP_CLIENT_LENGTH_LIMITS,
    WAREHOUSE_SUMMARY_SCHEMA,
)
from tatflow.session import materialize
from tatflow.sinks.loads import LEDGER, LOAD, REPEATS, finish_load, is_finished, load_of, new_load, not_loaded, write_load
from tatflow.sinks.tables import create_star_schema
from tatflow.sources.csv_feeds import delimited_bulk_load, feed_listing

STATUS_COLUMNS = ["feed_key", "lines", "bad_lines", "status", "subject", "body"]


class LoadRejected(RuntimeError):
    """A feed broke a declared constraint; nothing was written."""


def new_warehouse(spark: SparkSession, root: str, name: str | None = None) -> str:
    """Create a star schema database with its tables under ``root``."""
    database = name or f"tatflow_{uuid.uuid4().hex[:12]}"
    create_star_schema(spark, database, root)
    return database


def reload_dimension(feed: DataFrame, table: str, columns: list[str], limits: dict[str, int]) -> None:
    """Replace a dimension with every feed line, or raise and change nothing.

    Lines are written to a new folder first, and then the table is pointed at it, so
    a write that fails leaves the old rows in place.  Empty text is stored as NULL.
    """
    bad = feed.where(F.size(dimension_violations(limits)) > 0).limit(1).count()
    if bad:
        raise LoadRejected(f"{table}: feed has lines breaking declared constraints")
    spark = feed.sparkSession
    described = spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first()["data_type"]
    # An earlier reload may have moved the table to a folder of its own below its first one.
    location = f"{re.sub(r'/load_[0-9a-f]{32}/?$', '', described)}/load_{uuid.uuid4().hex}"
    feed.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in columns]).write.parquet(location)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def reload_clients(spark: SparkSession, feed: DataFrame, database: str) -> None:
    """Reload the all-clients dimension from ``small/clients_all.csv``."""
    reload_dimension(feed, f"{database}.dim_clients", CLIENT_COLUMNS, CLIENT_LENGTH_LIMITS)


def reload_top_clients(spark: SparkSession, feed: DataFrame, database: str) -> None:
    """Reload the top-clients dimension from ``small/clients_top.csv``."""
    reload_dimension(feed, f"{database}.dim_clients_top", TOP_CLIENT_COLUMNS, TOP_CLIENT_LENGTH_LIMITS)


def load_status(verdicts: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """Status rows for per-file verdicts, with the processed notice text."""
    out = verdicts.select(
        "feed_key",
        "lines",
        "bad_lines",
        F.when(F.col("accepted"), "loaded").otherwise("rejected").alias("status"),
        F.concat(F.lit(PROCESSED_SUBJECT), F.col("feed_key")).alias("subject"),
    )
    if landed is None:
        return out.withColumn("body", F.lit(None).cast("string"))
    sizes = bounded_broadcast(landed.select(F.col("object_key").alias("feed_key"), "size_bytes"))
    return out.join(sizes, on=["feed_key"], how="left").select(
        *STATUS_COLUMNS[:-1], size_text("size_bytes").alias("body")
    )


def with_empty_files(verdicts: DataFrame, files: DataFrame) -> DataFrame:
    """Add a verdict for each of ``files`` (``feed_key``) without lines: an accepted, empty load.

    The verdicts are read once, so lines are judged once even if the verdicts are not stored.
    """
    zero = F.lit(0).cast("long")
    listed = files.select("feed_key", zero.alias("lines"), zero.alias("bad_lines"), F.lit(True).alias("accepted"))
    return (
        verdicts.select(*listed.columns)
        .unionByName(listed)
        .groupBy("feed_key")
        .agg(F.sum("lines").alias("lines"), F.sum("bad_lines").alias("bad_lines"), F.bool_and("accepted").alias("accepted"))
    )


def stage_files(spark: SparkSession, lines: DataFrame, database: str) -> DataFrame:
    """Empty the staging table and fill it with the lines of accepted files.

    ``lines`` holds ``feed_key`` and the twelve text fields, optionally with
    a ``malformed`` flag from a positional load.  Returns the per-file
    verdicts.
    """
    verdicts = file_verdicts(lines).persist()
    accepted = accepted_lines(lines, verdicts)
    accepted.select("feed_key", *FEED_COLUMNS).write.insertInto(
        f"{database}.stg_investigations", overwrite=True
    )
    return verdicts


def warehouse_facts(
    spark: SparkSession,
    lines: DataFrame,
    top: DataFrame,
    database: str,
    summary_mode: str = "refresh",
    landed: DataFrame | None = None,
    files: DataFrame | None = None,
    load: str | None = None,
    lists: DataFrame | None = None,
) -> DataFrame:
    """Stage, check and append detail, then summarise all stored detail.

    ``summary_mode="refresh"`` replaces the summary with one of all stored
    detail; ``"append"`` adds a full summary after every load without
    clearing earlier ones.  Returns the per-file status rows, which are also
    appended to the load status table.  ``files`` lists the ``feed_key`` of every file
    of the load, so that those with only a header get a status row too.

    ``load`` names the load.  One that broke off anywhere can be repeated under its name: it
    goes on from where it stopped and stores every line once.  Without a name each call adds its lines.

    If files are flagged by different lists, ``lists`` names the list of each ``feed_key`` in the column
    ``list_tag``, and ``top`` has the lines of all lists with theirs.
    """
    if summary_mode not in ("refresh", "append"):
        raise ValueError(f"unknown summary mode {summary_mode!r}")
    load = load or new_load()
    verdicts = stage_files(spark, lines, database)
    judged = verdicts if files is None else with_empty_files(verdicts, files)
    if not is_finished(spark, database, load):
        staged = spark.table(f"{database}.stg_investigations")
        if lists is None:
            detail = warehouse_detail(staged, top)
        else:
            tagged = staged.join(bounded_broadcast(lists.select("feed_key", "list_tag")), "feed_key", "left")
            detail = warehouse_detail(tagged, top, keep=["list_tag"], keys=("client_id", "list_tag")).drop("list_tag")
        write_load(detail, database, "fact_detail", load)
        finish_load(ledger_rows(judged, landed), database, load)
    # A load without any file changes nothing.
    if is_finished(spark, database, load):
        refresh_summary(spark, database, load, summary_mode)
        write_load(load_status(judged, landed), database, "load_status", load)
    verdicts.unpersist()
    return spark.table(f"{database}.load_status")


def ledger_rows(verdicts: DataFrame, landed: DataFrame | None) -> DataFrame:
    """What the ledger keeps of judged files: their key, content tag if listed, and line counts."""
    rows = verdicts.select(F.col("feed_key").alias("object_key"), "lines", "bad_lines")
    if landed is None or "etag" not in landed.columns:
        tagged = rows.withColumn("etag", F.lit(None).cast("string"))
    else:
        tagged = rows.join(bounded_broadcast(landed.select("object_key", "etag")), "object_key", "left")
    return tagged.select("object_key", "etag", "lines", "bad_lines", F.lit(None).cast("long").alias("detail_rows"))


def refresh_summary(spark: SparkSession, database: str, load: str, summary_mode: str = "refresh") -> None:
    """Summarise all stored detail, and in ``refresh`` mode drop the summaries of earlier loads."""
    summary = warehouse_summary(spark.table(f"{database}.fact_detail")).withColumn(REPEATS, F.lit(1).cast("long"))
    if summary_mode == "append":
        write_load(summary, database, "fact_summ", load)
    else:
        summary.withColumn(LOAD, F.lit(load)).write.insertInto(f"{database}.fact_summ_loads", overwrite=True)


def warehouse_facts_from_landing(
    spark: SparkSession, landing_root: str, database: str, prefix: str = "large", summary_mode: str = "refresh"
) -> DataFrame:
    """Load every feed file under ``landing_root/prefix`` into the warehouse facts.

    Clients are flagged by the stored top-client dimension.  Files are loaded by position, and
    the listing gives each its size and a status row, even if it has only a header.
    Returns the load status table.
    """
    folder = f"{landing_root.rstrip('/')}/{prefix}"
    listed = feed_listing(spark, folder, landing_root)
    loaded = delimited_bulk_load(spark, folder, root=landing_root).persist()
    try:
        return warehouse_facts(
            spark,
            loaded,
            spark.table(f"{database}.dim_clients_top"),
            database,
            summary_mode=summary_mode,
            landed=listed.withColumnRenamed("feed_key", "object_key"),
            files=listed,
        )
    finally:
        loaded.unpersist()


def load_in_order(
    spark: SparkSession, lines: DataFrame, landed: DataFrame, lists: DataFrame, versions: DataFrame, database: str
) -> DataFrame:
    """Load feeds and top-client lists in the order in which they landed; returns the stored detail.

    ``lists`` has the arrivals of the list (``event_time, received_at, message_id, etag``) and
    ``versions`` the lines of each ``etag``.  A list replaces the dimension if all its lines pass; each
    feed is flagged by the dimension stored when it landed.  At equal times a list comes first.
    Feeds that ``landed`` does not name are left out.

    Each file is matched with the list of its time, so all load at once, however often the list changed.
    """
    bad = F.size(dimension_violations(TOP_CLIENT_LENGTH_LIMITS)) > 0
    failed = versions.groupBy("etag").agg(F.count_if(bad).alias("bad")).where("bad > 0").select("etag")
    passed = materialize(
        lists.join(failed, "etag", "left_anti").select(
            F.col("event_time").alias("at"), "received_at", "message_id", F.col("etag").alias("list_tag")
        )
    )
    fed = lines.select(F.col("feed_key").alias("object_key")).distinct().withColumn("fed", F.lit(True))
    due = landed.join(fed, "object_key", "left").where(F.col("fed") | F.col("object_key").startswith(TRANSACTION_PREFIX))
    files = materialize(
        as_of(
            due.select(F.col("object_key").alias("feed_key"), F.col("last_modified").alias("at")),
            passed,
            "at",
            "list_tag",
            ["received_at", "message_id", "list_tag"],
        )
    )
    stored = versions.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in TOP_CLIENT_COLUMNS], F.col("etag").alias("list_tag"))
    own = lines.join(bounded_broadcast(files.select("feed_key")), "feed_key", "left_semi")
    warehouse_facts(spark, own, stored, database, landed=landed, files=files, lists=files)
    order = [F.desc_nulls_last(c) for c in ("at", "received_at", "message_id", "list_tag")]
    for last in passed.orderBy(*order).limit(1).collect():
        reload_top_clients(spark, versions.where(F.col("etag") == F.lit(last["list_tag"]).cast("string")), database)
    return spark.table(f"{database}.fact_detail")


def load_announced(
    spark: SparkSession, announced: DataFrame, landed: DataFrame, lines: DataFrame, top: DataFrame, database: str
) -> DataFrame:
    """Load the good lines of every announced transaction file, each file once, and set bad lines aside.

    ``announced`` has the ``object_key`` and ``etag`` of each notice, repeats included.  A file is
    ``outdated``, and not loaded, if ``landed`` does not list its key with that tag.  Bad lines go to the
    ``quarantine`` table unchanged, with the rules they break.  Files in the ledger are skipped, so a
    repeated call adds nothing, and one after a load that broke off finishes it.

    Returns each announced file with its ``status`` and what the ledger says about its lines.
    """
    listed = landed.select(F.col("object_key").alias("k"), F.col("etag").alias("t")).distinct().withColumn("listed", F.lit(True))
    files = materialize(
        announced.where(F.col("object_key").startswith(TRANSACTION_PREFIX))
        .select("object_key", "etag")
        .distinct()
        .join(bounded_broadcast(listed), (F.col("object_key") == F.col("k")) & F.col("etag").eqNullSafe(F.col("t")), "left")
        .select("object_key", "etag", F.when(F.col("listed"), "loaded").otherwise("outdated").alias("status"))
    )
    due = materialize(not_loaded(files.where("status = 'loaded'").select("object_key", "etag"), database))
    if due.limit(1).count():
        load = load_of(due)
        tags = file_list(due.withColumnRenamed("object_key", "feed_key"))
        own = lines.select("feed_key", *FEED_COLUMNS).join(tags, "feed_key").withColumn("bad", line_is_bad())
        broken = own.where("bad").select("feed_key", "etag", *FEED_COLUMNS, feed_line_violations())
        write_load(broken, database, "quarantine", load)
        write_load(warehouse_detail(own.where("not bad"), top), database, "fact_detail", load)
        # A good line is stored once for each time its client is listed, or once if it is not.
        listings = bounded_broadcast(top.groupBy("client_id").agg(F.count(F.lit(1)).alias("listings")))
        rows = F.when(~F.col("bad"), F.coalesce("listings", F.lit(1)))
        counted = own.join(listings, "client_id", "left").groupBy("feed_key").agg(
            F.count(F.lit(1)).alias("lines"), F.count_if("bad").alias("bad_lines"), F.sum(rows).alias("detail_rows")
        )
        numbers = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("lines", "bad_lines", "detail_rows")]
        entries = due.withColumn("feed_key", F.col("object_key")).join(counted, "feed_key", "left")
        finish_load(entries.select("object_key", "etag", *numbers), database, load)
    # A call that broke off here left the summary behind, so it is always brought up to date.
    for entry in spark.table(f"{database}.{LEDGER}").limit(1).collect():
        refresh_summary(spark, database, entry[LOAD])
    entered = spark.table(f"{database}.{LEDGER}").select(F.col("object_key").alias("k"), F.col("etag").alias("t"), "lines", "bad_lines", "detail_rows")
    zero = F.lit(0).cast("long")
    return files.join(bounded_broadcast(entered), (F.col("object_key") == F.col("k")) & F.col("etag").eqNullSafe(F.col("t")), "left").select(
        "object_key", "etag", "status",
        F.coalesce("lines", zero).alias("lines"), F.coalesce("bad_lines", zero).alias("quarantined"), F.coalesce("detail_rows", zero).alias("detail_rows"),
    )


def violations_report(lines: DataFrame) -> DataFrame:
    """Every line and rule that would fail a warehouse load."""
    return line_violations(lines, ["feed_key", "inqr_id"]).select(
        "feed_key", "inqr_id", "column_name", "rule", "value"
    )


def load_order(files: DataFrame, landed: DataFrame) -> DataFrame:
    """Rank feed files by landing time, ties by key; unlisted files last.

    One row per file.  The ranking is a distributed global sort, so even a
    long history of files never meets in a single task.
    """
    times = landed.select(F.col("object_key").alias("feed_key"), "last_modified")
    timed = files.join(times, on=["feed_key"], how="left")
    return global_row_number(timed, [F.col("last_modified").asc_nulls_last(), F.col("feed_key")], "load_rank")


def appended_summaries(lines: DataFrame, top: DataFrame, landed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Every summary row the append mode writes over a sequence of loads, equal rows of successive loads as one.

    Files load one at a time by landing time; after the k-th accepted file a
    full summary of the detail of the first k accepted files is appended.
    Rather than re-aggregating all detail k times, per-file partial sums are
    accumulated by a window per (day, client).  Each running state is appended again by
    every load until that group next changes: ``repeats`` says by how many.  So the rows made here
    grow with the lines, and not with the loads times the groups.
    """
    order = materialize(load_order(verdicts.where("accepted").select("feed_key"), landed))
    order = order.withColumn("k", F.col("load_rank")).select("feed_key", "k")
    loads = order.count()
    detail = warehouse_detail(lines.join(file_list(order), on=["feed_key"]), top, keep=["k"])
    tat = case_turnaround()
    partial = (
        detail.groupBy("bus_dt", "client_id", "k")
        .agg(
            F.sum(tat).alias("s"),
            F.count(tat).alias("c"),
            F.try_sum(F.col("inqr_amt").cast("long")).alias("v"),
            F.count("inqr_id").alias("r"),
        )
    )
    w = Window.partitionBy("bus_dt", "client_id").orderBy("k")
    running = partial.select(
        "bus_dt",
        "client_id",
        "k",
        F.sum("s").over(w).alias("total_tat"),
        F.sum("c").over(w).alias("tat_cnt"),
        F.try_sum("v").over(w).alias("total_value"),
        F.sum("r").over(w).alias("rslv_cnt"),
        (F.coalesce(F.lead("k").over(w), F.lit(loads + 1)) - F.col("k")).alias(REPEATS),
    )
    return running.withColumn(
        "avg_tat", F.when(F.col("tat_cnt") > 0, F.expr("total_tat div tat_cnt")).try_cast("smallint")
    ).select(*[f.name for f in WAREHOUSE_SUMMARY_SCHEMA.fields], REPEATS)


def append_load_summaries(
    spark: SparkSession, lines: DataFrame, top: DataFrame, landed: DataFrame, database: str
) -> DataFrame:
    """Append to ``fact_summ`` what loading the files one at a time in append mode adds.

    Returns the summary table, which keeps what it held before.
    """
    load, verdicts = new_load(), materialize(file_verdicts(lines))
    write_load(appended_summaries(lines, top, landed, verdicts), database, "fact_summ", load)
    finish_load(ledger_rows(verdicts, landed), database, load)
    return spark.table(f"{database}.fact_summ")


def reconcile(detail: DataFrame, summary: DataFrame) -> DataFrame:
    """Per business day, detail totals against summary totals."""
    tat = case_turnaround()
    d = detail.groupBy("bus_dt").agg(
        F.coalesce(F.sum(tat), F.lit(0)).alias("detail_tat"),
        F.count("inqr_id").alias("detail_cnt"),
        F.coalesce(F.try_sum(F.col("inqr_amt").cast("long")), F.lit(0)).alias("detail_value"),
    )
    s = summary.groupBy(F.col("bus_dt").alias("s_bus_dt")).agg(
        F.coalesce(F.sum("total_tat"), F.lit(0)).alias("summary_tat"),
        F.coalesce(F.sum("rslv_cnt"), F.lit(0)).alias("summary_cnt"),
        F.coalesce(F.try_sum("total_value"), F.lit(0)).alias("summary_value"),
    )
    joined = d.join(s, d["bus_dt"].eqNullSafe(s["s_bus_dt"]), "full")
    zero = F.lit(0).cast("long")
    out = joined.select(
        F.coalesce("bus_dt", "s_bus_dt").alias("bus_dt"),
        *[F.coalesce(c, zero).alias(c) for c in ("detail_tat", "summary_tat", "detail_cnt", "summary_cnt", "detail_value", "summary_value")],
    )
    return out.withColumn(
        "matched",
        (F.col("detail_tat") == F.col("summary_tat"))
        & (F.col("detail_cnt") == F.col("summary_cnt"))
        & (F.col("detail_value") == F.col("summary_value")),
    )


def top_list_restatement(
    lake_lines: DataFrame,
    warehouse_lines: DataFrame,
    top_before: DataFrame,
    top_after: DataFrame,
    landed: DataFrame,
) -> DataFrame:
    """Detail rows per file and flag after a top-client list change.

    The warehouse loads the earlier half of the files (by landing time)
    under the old list and the rest under the new one, so only later loads
    see the change; the lake rebuilds every file under the new list.
    """
    verdicts = file_verdicts(warehouse_lines)
    order = materialize(load_order(verdicts.select("feed_key", "accepted"), landed))
    half = order.count() // 2
    ranked = order.select("feed_key", "accepted", (F.col("load_rank") <= half).alias("early"))
    ranked = bounded_broadcast(ranked)
    ok = warehouse_lines.join(ranked.where("accepted"), on=["feed_key"], how="inner")
    # Only the flag is asked for, so lines need no parsing, and one join serves both list versions.
    lists = top_before.select("client_id", "top_client_ind", F.lit(True).alias("early")).unionByName(
        top_after.select("client_id", "top_client_ind", F.lit(False).alias("early"))
    )
    warehouse = (
        ok.select("feed_key", "client_id", "early")
        .join(bounded_broadcast(lists), on=["client_id", "early"], how="left")
        .select(F.lit("warehouse").alias("profile"), "feed_key", "top_client_ind")
    )
    lake = lake_detail(lake_lines, top_after, keep=["feed_key"]).select(
        F.lit("lake").alias("profile"), "feed_key", "top_client_ind"
    )
    return (
        warehouse.unionByName(lake)
        .groupBy("profile", "feed_key", "top_client_ind")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def without_busiest_client(top: DataFrame, lines: DataFrame) -> DataFrame:
    """The list without the feed's most frequent client key (ties: smallest)."""
    busiest = (
        lines.where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("client_id"))
        .limit(1)
        .select("client_id")
    )
    return top.join(F.broadcast(busiest), on=["client_id"], how="left_anti")


def stage_positional_load(spark: SparkSession, loaded: DataFrame, database: str) -> DataFrame:
    """Stage a positional bulk load, failing every file that has a malformed line.

    ``loaded`` comes from ``sources.csv_feeds.delimited_bulk_load``.  The
    staging table is emptied and refilled with the lines of the other files.
    Returns one row per file with ``lines``, ``malformed_lines`` and ``staged``.
    Files are judged in one aggregation and read again to be staged, so nothing of a
    large load has to be kept in memory.
    """
    files = (
        loaded.groupBy("feed_key")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if("malformed").alias("malformed_lines"),
            # The flag can only be read along with a column of the file.
            F.count("bus_dt").alias("dated_lines"),
        )
        .withColumn("staged", F.col("malformed_lines") == 0)
    )
    files = materialize(files).drop("dated_lines")
    ok = file_list(files.where("staged").select("feed_key"))
    loaded.join(ok, on=["feed_key"], how="left_semi").select("feed_key", *FEED_COLUMNS).write.insertInto(
        f"{database}.stg_investigations", overwrite=True
    )
    return files


def limited_insert(lines: DataFrame, top: DataFrame, database: str, n: int = 10) -> None:
    """Insert at most ``n`` arbitrary detail rows of accepted files into the detail fact."""
    verdicts = materialize(file_verdicts(lines))
    detail = warehouse_detail(accepted_lines(lines, verdicts), top)
    load = new_load()
    write_load(detail.limit(n), database, "fact_detail", load)
    finish_load(ledger_rows(verdicts, None), database, load)


def warehouse_dimension(spark: SparkSession, landing_root: str, key: str, database: str) -> str:
    """Reload the dimension a landed client file belongs to; returns its route.

    The file is bulk-loaded by position with quotes as data, so a comma
    inside a value makes the line malformed and the whole reload fails with
    ``LoadRejected``, leaving the dimension unchanged.  Any other key is
    ``unrouted`` and changes nothing.
    """
    targets = {
        ALL_CLIENTS_KEY: ("all_clients", f"{database}.dim_clients", CLIENT_COLUMNS, CLIENT_LENGTH_LIMITS),
        TOP_CLIENTS_KEY: ("top_clients", f"{database}.dim_clients_top", TOP_CLIENT_COLUMNS, TOP_CLIENT_LENGTH_LIMITS),
    }
    if key not in targets:
        return "unrouted"
    route_name, table, columns, limits = targets[key]
    loaded = delimited_bulk_load(spark, f"{landing_root.rstrip('/')}/{key}", columns=columns, root=landing_root).persist()
    try:
        if loaded.where("malformed").limit(1).count():
            raise LoadRejected(f"{table}: {key} has lines that do not split into {len(columns)} fields")
        reload_dimension(loaded.select(*columns), table, columns, limits)
    finally:
        loaded.unpersist()
    return route_name


def rejected_file_lines(lines: DataFrame) -> DataFrame:
    """Every line of each rejected file, with all the rules it breaks.

    Clean lines of a rejected file are listed too, with an empty
    ``broken_rules``, so the file can be repaired and resent whole.
    """
    verdicts = materialize(file_verdicts(lines))
    rejected = file_list(verdicts.where(~F.col("accepted")).select("feed_key"))
    return lines.join(rejected, on=["feed_key"], how="left_semi").select(
        "feed_key", *FEED_COLUMNS, feed_line_violations().alias("broken_rules")
    )
