"""Routing, notices and work lists derived from decoded arrival records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tatflow.functions.joins import bounded_broadcast
from tatflow.functions.ranking import global_row_number

# Object keys of the two client reference feeds and the transaction prefix.
TOP_CLIENTS_KEY = "small/clients_top.csv"
ALL_CLIENTS_KEY = "small/clients_all.csv"
TRANSACTION_PREFIX = "large/"
REFERENCE_PREFIX = "small/"

# Notice texts sent when a feed arrives or has been processed.
ARRIVED_LARGE_SUBJECT = "Investigations | Feed Arrived [large] | "
ARRIVED_SMALL_SUBJECT = "Investigations | Feed Arrived [small] | "
PROCESSED_SUBJECT = "Investigations | Feed Processed  | "


def route(key: Column | str = "object_key") -> Column:
    """Target of an object: exact client keys, the transaction prefix, or unrouted."""
    k = F.col(key) if isinstance(key, str) else key
    return (
        F.when(k == TOP_CLIENTS_KEY, "top_clients")
        .when(k == ALL_CLIENTS_KEY, "all_clients")
        .when(k.startswith(TRANSACTION_PREFIX), "investigations")
        .otherwise("unrouted")
    )


def size_text(size: Column | str) -> Column:
    """Notice body ``[File Size: <bytes>]``; NULL when the size is unknown."""
    s = F.col(size) if isinstance(size, str) else size
    return F.when(s.isNotNull(), F.concat(F.lit("[File Size: "), s.cast("string"), F.lit("]")))


def feed_routing(decoded: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per distinct object key announced or listed, with its route."""
    keys = decoded.select("object_key").unionByName(landed.select("object_key")).distinct()
    return keys.select("object_key", route("object_key").alias("route"))


def arrival_notices(decoded: DataFrame, landed: DataFrame) -> DataFrame:
    """One notice per decoded record of a transaction or reference feed.

    The stored content type comes from the storage listing, whose key is
    unique, so the lookup never multiplies records.
    """
    k = F.col("object_key")
    feeds = decoded.where(k.startswith(TRANSACTION_PREFIX) | k.startswith(REFERENCE_PREFIX))
    types = bounded_broadcast(landed.select("object_key", "content_type"))
    return feeds.join(types, on=["object_key"], how="left").select(
        "message_id",
        "event_time",
        "object_key",
        F.concat(
            F.when(k.startswith(TRANSACTION_PREFIX), ARRIVED_LARGE_SUBJECT).otherwise(
                ARRIVED_SMALL_SUBJECT
            ),
            k,
        ).alias("subject"),
        size_text("size_bytes").alias("body"),
        "content_type",
    )


def work_queue(decoded: DataFrame) -> DataFrame:
    """Distinct transaction files to ingest, each once however often announced."""
    return (
        decoded.where(F.col("object_key").startswith(TRANSACTION_PREFIX))
        .groupBy("object_key", "etag")
        .agg(
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
            F.count(F.lit(1)).alias("notices"),
        )
    )


def dimension_changes(decoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Client reference arrivals flagged ``changed`` when their content differs.

    Within a key, records are ordered by event time, receipt time and message
    id; the first record and any record whose eTag or size differs from the
    previous one require a reload.  Columns in ``keep`` are passed on,
    and put records in order that are otherwise alike.  Records are numbered in one
    global order and each is joined with the one before, so no task holds all
    arrivals of a file.
    """
    refs = decoded.where(F.col("object_key").isin(ALL_CLIENTS_KEY, TOP_CLIENTS_KEY)).select(
        "object_key", "message_id", "event_time", "etag", "size_bytes", "received_at", *(keep or [])
    )
    order = ["object_key", "event_time", "received_at", "message_id", *(keep or []), "etag", "size_bytes"]
    numbered = global_row_number(refs, [F.col(c) for c in order], "n")
    before = numbered.select(
        (F.col("n") + 1).alias("n"),
        F.col("object_key").alias("prev_key"),
        F.struct("etag", "size_bytes").alias("prev_content"),
    )
    same = F.col("object_key").eqNullSafe(F.col("prev_key")) & F.struct("etag", "size_bytes").eqNullSafe(
        F.col("prev_content")
    )
    return numbered.join(before, on=["n"], how="left").select(
        "object_key", "message_id", "event_time", "etag", "size_bytes", (~same).alias("changed"), *(keep or [])
    )
