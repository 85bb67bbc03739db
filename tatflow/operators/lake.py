"""Lake profile: typed feed, detail fact and per day and client summary.

Everything here is a narrow projection except the top-client lookup (a
broadcast join against a size-checked list) and the summary (one hash
aggregation with map-side partial aggregation, so a hot client is combined
in every task before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tatflow.functions.joins import top_client_lookup
from tatflow.functions.parsing import day_first_date, decimal_text, integer_text
from tatflow.functions.turnaround import (
    case_turnaround,
    first_turnaround,
    last_turnaround,
    partition_keys,
)
from tatflow.schemas import DATE_COLUMNS, FEED_COLUMNS, LAKE_DETAIL_SCHEMA, LAKE_SUMMARY_SCHEMA


def typed_columns() -> dict[str, Column]:
    """Lake parsers for the typed feed columns; the others keep their text."""
    cols: dict[str, Column] = {c: day_first_date(c, "-") for c in DATE_COLUMNS}
    cols["prpc_lob_seq_id"] = integer_text("prpc_lob_seq_id", "int")
    cols["ropn_cn"] = integer_text("ropn_cn", "int")
    cols["inqr_amt"] = decimal_text("inqr_amt")
    return cols


def typed_feed(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Feed lines with the lake types: one row per line, none dropped.

    ``keep`` lists extra columns to carry in front (``feed_key`` by default
    when present).
    """
    if keep is None:
        keep = ["feed_key"] if "feed_key" in lines.columns else []
    typed = typed_columns()
    return lines.select(*keep, *[typed.get(c, F.col(c)).alias(c) for c in FEED_COLUMNS])


def with_turnaround(typed: DataFrame) -> DataFrame:
    """Adds ``first_tat`` and ``last_tat`` and the date partition keys."""
    return typed.withColumns(
        {"first_tat": first_turnaround(), "last_tat": last_turnaround(), **partition_keys("bus_dt")}
    )


def lake_detail(lines: DataFrame, top: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The lake detail fact for raw feed lines and the top-client list.

    One row per line per exactly matching list row, or one unmatched row with
    NULL ``top_client_ind``.  Columns follow the stored order; ``keep`` adds
    columns (such as ``feed_key``) at the end.
    """
    keep = keep or []
    detail = top_client_lookup(with_turnaround(typed_feed(lines, keep=keep)), top)
    return detail.select(*[f.name for f in LAKE_DETAIL_SCHEMA.fields], *keep)


def lake_summary(detail: DataFrame) -> DataFrame:
    """Per business day and client summary of lake detail, NULL keys grouped.

    ``total_tat`` and ``avg_tat`` use only cases with both turnarounds, so
    ``avg_tat`` is not ``total_tat / rslv_cnt``.  Amounts are added across
    currencies unconverted, and ``rslv_cnt`` counts non-NULL inquiry ids.
    """
    tat = case_turnaround()
    summary = detail.groupBy("bus_dt", "client_id").agg(
        F.sum(tat).alias("total_tat"),
        F.avg(tat).alias("avg_tat"),
        F.sum("inqr_amt").alias("total_value"),
        F.count("inqr_id").alias("rslv_cnt"),
    )
    return summary.withColumns(partition_keys("bus_dt")).select(
        *[f.name for f in LAKE_SUMMARY_SCHEMA.fields]
    )
