"""Column lists, declared types and limits of the feeds and star schema tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Transaction feed columns, in file order.
FEED_COLUMNS = [
    "bus_dt",
    "prpc_lob_seq_id",
    "inqr_id",
    "client_id",
    "calc_rslv_dt",
    "case_entr_dt",
    "frst_rslv_dt",
    "last_ropned_dt",
    "ropn_cn",
    "inqr_amt",
    "inqr_amt_ccy",
    "case_own_nm",
]

# The five day-first date columns of the transaction feed.
DATE_COLUMNS = ["bus_dt", "calc_rslv_dt", "case_entr_dt", "frst_rslv_dt", "last_ropned_dt"]

# Declared varchar lengths of the staging table, in characters.
FEED_LENGTH_LIMITS = {
    "bus_dt": 20,
    "prpc_lob_seq_id": 10,
    "inqr_id": 100,
    "client_id": 50,
    "calc_rslv_dt": 20,
    "case_entr_dt": 20,
    "frst_rslv_dt": 20,
    "last_ropned_dt": 20,
    "ropn_cn": 10,
    "inqr_amt": 100,
    "inqr_amt_ccy": 20,
    "case_own_nm": 100,
}

# Declared varchar lengths of the two client dimensions.
CLIENT_LENGTH_LIMITS = {"client_id": 50, "client_name": 100}
TOP_CLIENT_LENGTH_LIMITS = {"client_id": 50, "top_client_ind": 1}

CLIENT_COLUMNS = ["client_id", "client_name"]
TOP_CLIENT_COLUMNS = ["client_id", "top_client_ind"]

PARTITION_COLUMNS = ["year", "month", "day"]


def text_schema(columns: list[str]) -> T.StructType:
    """All-text schema, as the feeds land."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


FEED_TEXT_SCHEMA = text_schema(FEED_COLUMNS)
CLIENT_TEXT_SCHEMA = text_schema(CLIENT_COLUMNS)
TOP_CLIENT_TEXT_SCHEMA = text_schema(TOP_CLIENT_COLUMNS)

# Lake detail fact, in stored column order (the key moves first in the join).
LAKE_DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("bus_dt", T.DateType()),
        T.StructField("prpc_lob_seq_id", T.IntegerType()),
        T.StructField("inqr_id", T.StringType()),
        T.StructField("calc_rslv_dt", T.DateType()),
        T.StructField("case_entr_dt", T.DateType()),
        T.StructField("frst_rslv_dt", T.DateType()),
        T.StructField("last_ropned_dt", T.DateType()),
        T.StructField("ropn_cn", T.IntegerType()),
        T.StructField("inqr_amt", T.DoubleType()),
        T.StructField("inqr_amt_ccy", T.StringType()),
        T.StructField("case_own_nm", T.StringType()),
        T.StructField("first_tat", T.IntegerType()),
        T.StructField("last_tat", T.IntegerType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("top_client_ind", T.StringType()),
    ]
)

# Lake summary fact.
LAKE_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("bus_dt", T.DateType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("total_tat", T.LongType()),
        T.StructField("avg_tat", T.DoubleType()),
        T.StructField("total_value", T.DoubleType()),
        T.StructField("rslv_cnt", T.LongType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
    ]
)

# Warehouse detail fact, in declared column order.
WAREHOUSE_DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("bus_dt", T.DateType()),
        T.StructField("prpc_lob_seq_id", T.StringType()),
        T.StructField("inqr_id", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("calc_rslv_dt", T.DateType()),
        T.StructField("case_entr_dt", T.DateType()),
        T.StructField("frst_rslv_dt", T.DateType()),
        T.StructField("last_ropned_dt", T.DateType()),
        T.StructField("ropn_cn", T.ShortType()),
        T.StructField("inqr_amt", T.LongType()),
        T.StructField("inqr_amt_ccy", T.StringType()),
        T.StructField("case_own_nm", T.StringType()),
        T.StructField("first_tat", T.ShortType()),
        T.StructField("last_tat", T.ShortType()),
        T.StructField("top_client_ind", T.StringType()),
    ]
)

# Warehouse summary fact; total_tat and rslv_cnt are widened to long.
WAREHOUSE_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("bus_dt", T.DateType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("total_tat", T.LongType()),
        T.StructField("avg_tat", T.ShortType()),
        T.StructField("total_value", T.LongType()),
        T.StructField("rslv_cnt", T.LongType()),
    ]
)

# Arrival notification body, with the fields the jobs read.
ARRIVAL_BODY_SCHEMA = T.StructType(
    [
        T.StructField(
            "Records",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("eventVersion", T.StringType()),
                        T.StructField("eventTime", T.StringType()),
                        T.StructField("eventName", T.StringType()),
                        T.StructField(
                            "s3",
                            T.StructType(
                                [
                                    T.StructField(
                                        "bucket", T.StructType([T.StructField("name", T.StringType())])
                                    ),
                                    T.StructField(
                                        "object",
                                        T.StructType(
                                            [
                                                T.StructField("key", T.StringType()),
                                                T.StructField("size", T.LongType()),
                                                T.StructField("eTag", T.StringType()),
                                            ]
                                        ),
                                    ),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)

ARRIVAL_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)
