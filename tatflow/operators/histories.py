"""What the landing area held over time: file versions, missing files and restated days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tatflow.functions.asof import as_of
from tatflow.functions.joins import bounded_broadcast
from tatflow.functions.turnaround import case_turnaround
from tatflow.operators.arrivals import ALL_CLIENTS_KEY, TOP_CLIENTS_KEY, TRANSACTION_PREFIX
from tatflow.operators.lake import lake_detail, lake_summary, typed_columns, typed_feed, with_turnaround
from tatflow.plans.warehouse import load_order
from tatflow.schemas import PARTITION_COLUMNS


def client_snapshot_history(decoded: DataFrame, client_versions: DataFrame, top_versions: DataFrame) -> DataFrame:
    """Each client file arrival with the rows and keys of the content it carried.

    Messages delivered again add no row; unchanged content that is sent again does.
    """
    arrivals = decoded.where(F.col("object_key").isin(ALL_CLIENTS_KEY, TOP_CLIENTS_KEY))
    sizes = [
        versions.groupBy(F.lit(key).alias("object_key"), "etag").agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct("client_id").alias("key_count")
        )
        for key, versions in ((ALL_CLIENTS_KEY, client_versions), (TOP_CLIENTS_KEY, top_versions))
    ]
    zero = F.lit(0).cast("long")
    return (
        arrivals.select("object_key", "event_time", "etag")
        .distinct()
        .join(sizes[0].unionByName(sizes[1]), ["object_key", "etag"], "left")
        .select(
            "object_key", "event_time", "etag",
            F.coalesce("row_count", zero).alias("row_count"), F.coalesce("key_count", zero).alias("key_count"),
        )
    )


def dimension_history(decoded: DataFrame, key: str, versions: DataFrame, value: str) -> DataFrame:
    """When each ``(client_id, value)`` pair was in the client file ``key``.

    One row per pair and unbroken run of versions that hold it, from ``valid_from`` up to, but not
    including, ``valid_to`` (NULL: still there).  Of several arrivals at one time the last
    received counts.  Content sent again unchanged is no new version.
    """
    same_time = Window.partitionBy("event_time").orderBy(*[F.desc(c) for c in ("received_at", "message_id", "etag")])
    # These windows hold the arrivals of one file, a few records a day.
    in_time = Window.partitionBy(F.lit(key)).orderBy("event_time")
    sent = (
        decoded.where((F.col("object_key") == key) & F.col("event_time").isNotNull())
        .withColumn("turn", F.row_number().over(same_time))
        .where("turn = 1")
        .withColumns({"first": F.row_number().over(in_time) == 1, "before": F.lag("etag").over(in_time)})
        .where(F.col("first") | ~F.col("etag").eqNullSafe(F.col("before")))
        .select("etag", "event_time", F.row_number().over(in_time).alias("v"), F.lead("event_time").over(in_time).alias("next_time"))
    )
    held = versions.select("etag", "client_id", value).distinct().join(bounded_broadcast(sent), "etag")
    pair = Window.partitionBy("client_id", value).orderBy("v")
    return (
        held.withColumn("run", F.col("v") - F.row_number().over(pair))
        .groupBy("client_id", value, "run")
        .agg(F.min("event_time").alias("valid_from"), F.max_by("next_time", "v").alias("valid_to"))
        .drop("run")
    )


def client_day_as_of(lines: DataFrame, decoded: DataFrame, client_versions: DataFrame, top_versions: DataFrame) -> DataFrame:
    """Each client's daily turnaround, with the name and top-client mark that were valid on that day.

    Valid on a day is the last version of a client file that was sent before the day ended (UTC).
    """
    figures = lake_summary(with_turnaround(typed_feed(lines, keep=[]))).drop(*PARTITION_COLUMNS)
    day_end = F.timestamp_micros((F.unix_date("bus_dt").cast("long") + 1) * 86_400_000_000 - 1)
    days = lines.select(typed_columns()["bus_dt"].alias("bus_dt")).where("bus_dt is not null").distinct().withColumn("event_time", day_end)
    sent = decoded.where("event_time is not null")
    for key, tag in ((ALL_CLIENTS_KEY, "names"), (TOP_CLIENTS_KEY, "marks")):
        changes = sent.where(F.col("object_key") == key).select("event_time", "received_at", "message_id", F.col("etag").alias(tag))
        days = as_of(days, changes, "event_time", tag, ["received_at", "message_id", tag])
    names = client_versions.groupBy(F.col("etag").alias("names"), "client_id").agg(F.min("client_name").alias("client_name"))
    marked = top_versions.where("top_client_ind = 'Y'").select(F.col("etag").alias("marks"), "client_id", F.lit(True).alias("marked")).distinct()
    return (
        figures.join(bounded_broadcast(days.drop("event_time")), "bus_dt", "left")
        .join(names, ["names", "client_id"], "left")
        .join(bounded_broadcast(marked), ["marks", "client_id"], "left")
        .select(
            "bus_dt", "client_id", "client_name", F.coalesce("marked", F.lit(False)).alias("top_client"),
            "total_tat", "avg_tat", "total_value", "rslv_cnt",
        )
    )


def landing_reconciliation(landed: DataFrame, decoded: DataFrame, lines: DataFrame) -> DataFrame:
    """Every transaction file that was listed, announced or read, with the first gap in its way."""
    listed = landed.select("object_key", "etag").distinct().withColumn("current", F.lit(True))
    seen = [
        landed.select("object_key", F.lit(True).alias("listed")),
        decoded.join(listed, ["object_key", "etag"], "left").select("object_key", "message_id", "current"),
        lines.groupBy(F.col("feed_key").alias("object_key")).agg(F.count(F.lit(1)).alias("lines")),
    ]
    both = seen[0].unionByName(seen[1], allowMissingColumns=True).unionByName(seen[2], allowMissingColumns=True)
    keys = (
        both.where(F.col("object_key").startswith(TRANSACTION_PREFIX))
        .groupBy("object_key")
        .agg(
            F.coalesce(F.max("listed"), F.lit(False)).alias("listed"),
            F.count_distinct("message_id").alias("notices"),
            F.coalesce(F.sum("lines"), F.lit(0).cast("long")).alias("lines"),
            F.coalesce(F.max("current"), F.lit(False)).alias("current"),
        )
    )
    gap = (
        F.when(~F.col("listed"), "not_listed")
        .when(F.col("notices") == 0, "not_announced")
        .when(~F.col("current"), "outdated_notice")
        .when(F.col("lines") == 0, "no_lines")
    )
    return keys.withColumn("gap", gap).drop("current")


def late_day_restatement(lines: DataFrame, top: DataFrame, landed: DataFrame) -> DataFrame:
    """How each business day's summary changed from the first file that touched it to the last.

    Detail is summed per day and file before the files are put in order of landing.
    """
    file_date = F.try_to_date(F.regexp_extract("feed_key", r"investigations_([0-9]{8})", 1), "yyyyMMdd")
    tat = case_turnaround()
    per_file = (
        lake_detail(lines, top, keep=["feed_key"])
        .groupBy("bus_dt", "feed_key")
        .agg(
            F.count_if(file_date > F.col("bus_dt")).alias("late"),
            F.count("inqr_id").alias("rslv_cnt"),
            F.sum(tat).alias("total_tat"),
            F.count(tat).alias("tat_cnt"),
            F.sum("inqr_amt").alias("total_value"),
        )
    )
    order = load_order(lines.select("feed_key").distinct(), landed).select("feed_key", "load_rank")
    first = F.min_by(F.struct("feed_key", "rslv_cnt", "total_tat", "tat_cnt", "total_value"), "load_rank")
    days = (
        per_file.join(order, "feed_key")
        .groupBy("bus_dt")
        .agg(
            F.count(F.lit(1)).alias("files"),
            first.alias("first"),
            F.max_by("feed_key", "load_rank").alias("last_key"),
            F.sum("late").alias("late_rows"),
            *[F.sum(c).alias(c) for c in ("rslv_cnt", "total_tat", "tat_cnt", "total_value")],
        )
    )

    def mean(total: str, count: str):
        return F.when(F.col(count) > 0, F.col(total) / F.col(count))

    return days.select(
        "bus_dt", "files", F.col("first.feed_key").alias("first_key"), "last_key", "late_rows",
        F.col("first.rslv_cnt").alias("first_rslv_cnt"), F.col("rslv_cnt").alias("last_rslv_cnt"),
        F.col("first.total_tat").alias("first_total_tat"), F.col("total_tat").alias("last_total_tat"),
        mean("first.total_tat", "first.tat_cnt").alias("first_avg_tat"), mean("total_tat", "tat_cnt").alias("last_avg_tat"),
        F.col("first.total_value").alias("first_total_value"), F.col("total_value").alias("last_total_value"),
    )
