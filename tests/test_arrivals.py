"""Arrival notifications: decoding, routing, notices and change detection."""

from __future__ import annotations

import datetime as dt
import json
import random

from tatflow.operators import arrivals


def _body(*records) -> str:
    return json.dumps(
        {
            "Records": [
                {
                    "eventVersion": "2.1",
                    "eventTime": t,
                    "eventName": "ObjectCreated:Put",
                    "s3": {"bucket": {"name": "landing"}, "object": {"key": k, "size": size, "eTag": tag}},
                }
                for k, t, size, tag in records
            ]
        }
    )


def _events(spark, rows):
    return spark.createDataFrame(rows, "message_id string, received_at timestamp, body string")


def test_routing_is_exact(spark):
    keys = ["small/clients_top.csv", "small/clients_all.csv", "large/x/a.csv", "small/notes.csv", "Small/clients_top.csv", "largefile.csv"]
    df = spark.createDataFrame([(k,) for k in keys], "object_key string")
    got = {r.object_key: r.route for r in df.select("object_key", arrivals.route().alias("route")).collect()}
    assert got == {
        "small/clients_top.csv": "top_clients",
        "small/clients_all.csv": "all_clients",
        "large/x/a.csv": "investigations",
        "small/notes.csv": "unrouted",
        "Small/clients_top.csv": "unrouted",
        "largefile.csv": "unrouted",
    }


def test_changes_follow_the_record_before_within_each_file(spark):
    rng, at = random.Random(4), dt.datetime(2025, 1, 2)
    keys = [arrivals.ALL_CLIENTS_KEY, arrivals.TOP_CLIENTS_KEY]
    rows = [
        (f"m{i}", at, rng.choice(keys), rng.choice([None, at, at + dt.timedelta(minutes=i)]), rng.choice(["a", "b", None]), rng.choice([1, None]))
        for i in range(400)
    ]
    decoded = spark.createDataFrame(
        rows, "message_id string, received_at timestamp, object_key string, event_time timestamp, etag string, size_bytes long"
    )
    want, before = {}, {}
    for message, _, key, _, *content in sorted(rows, key=lambda r: (r[3] is not None, r[3] or at, r[0])):
        want[message] = before.get(key) != content
        before[key] = content
    assert {r.message_id: r.changed for r in arrivals.dimension_changes(decoded).collect()} == want
    assert arrivals.dimension_changes(decoded.limit(0)).count() == 0
