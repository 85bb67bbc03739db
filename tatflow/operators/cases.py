"""Inquiries followed across all deliveries that report them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tatflow.functions.digests import line_digest
from tatflow.functions.joins import bounded_broadcast
from tatflow.functions.turnaround import case_turnaround, first_turnaround, last_turnaround
from tatflow.operators.lake import typed_feed
from tatflow.schemas import FEED_COLUMNS

# Stands for the resolution date of a case that is still open.
NEVER = "9999-12-31"

CASE_DATES = ["bus_dt", "case_entr_dt", "frst_rslv_dt", "calc_rslv_dt"]


def case_lifecycle(lines: DataFrame) -> DataFrame:
    """One row per inquiry: its reports, files, clients, dates, reopens and days to resolution.

    Lines that are equal in all feed columns count as one report.  Dates and reopen counts that
    cannot be read are ignored.
    """
    typed = typed_feed(lines.where("inqr_id is not null").withColumn("line", line_digest(FEED_COLUMNS)), keep=["feed_key", "line"])
    counted = {"reports": "line", "files": "feed_key", "clients": "client_id"}
    # All lines of an inquiry meet once; the first line with each value stands for it in the counts.
    met = typed.select("inqr_id", *counted.values(), *CASE_DATES, "ropn_cn").repartition("inqr_id")
    for name, c in counted.items():
        nth = F.row_number().over(Window.partitionBy("inqr_id", c).orderBy(c))
        met = met.withColumn(name, (nth == 1) & F.col(c).isNotNull()).drop(c)
    return (
        met.groupBy("inqr_id")
        .agg(
            *[F.count_if(name).alias(name) for name in counted],
            F.min("bus_dt").alias("first_bus_dt"),
            F.max("bus_dt").alias("last_bus_dt"),
            F.min("case_entr_dt").alias("case_entr_dt"),
            F.min("frst_rslv_dt").alias("frst_rslv_dt"),
            F.max("calc_rslv_dt").alias("calc_rslv_dt"),
            F.max("ropn_cn").alias("ropn_cn"),
        )
        .withColumn("days_to_resolve", F.datediff("calc_rslv_dt", "case_entr_dt"))
    )


def open_case_backlog(lines: DataFrame) -> DataFrame:
    """Per business day: cases entered, resolved and open, and the age of the open ones.

    Cases are first counted per entry and resolution day.  All later steps, running totals
    included, handle at most one row per calendar day.
    """
    typed = typed_feed(lines, keep=[])
    cases = (
        typed.where("inqr_id is not null")
        .groupBy("inqr_id")
        .agg(F.min("case_entr_dt").alias("entr"), F.max("calc_rslv_dt").alias("rslv"))
        .where("entr is not null and (rslv is null or rslv >= entr)")
        .groupBy("entr", "rslv")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    entr_day = F.unix_date("entr").cast("long")
    zero = F.lit(0).cast("long")
    days = typed.where("bus_dt is not null").select("bus_dt").distinct()
    moves = (
        cases.select(F.col("entr").alias("bus_dt"), F.col("n").alias("entered"), zero.alias("resolved"), (F.col("n") * entr_day).alias("entry_days"))
        .unionByName(
            cases.where("rslv is not null").select(
                F.col("rslv").alias("bus_dt"), zero.alias("entered"), F.col("n").alias("resolved"), (-F.col("n") * entr_day).alias("entry_days")
            )
        )
        .unionByName(days.select("bus_dt", zero.alias("entered"), zero.alias("resolved"), zero.alias("entry_days")))
        .groupBy("bus_dt")
        .agg(*[F.sum(c).alias(c) for c in ("entered", "resolved", "entry_days")])
    )
    so_far = Window.orderBy("bus_dt").rowsBetween(Window.unboundedPreceding, 0)
    opened = F.sum(F.col("entered") - F.col("resolved")).over(so_far)
    running = moves.withColumns({"open_cases": opened, "open_entry_days": F.sum("entry_days").over(so_far)})
    # An entry day has open cases until the last of its cases is resolved.
    spans = cases.groupBy("entr").agg(F.max(F.coalesce("rslv", F.lit(NEVER).cast("date"))).alias("until"))
    oldest = (
        days.join(bounded_broadcast(spans), (F.col("entr") <= F.col("bus_dt")) & (F.col("until") > F.col("bus_dt")))
        .groupBy("bus_dt")
        .agg(F.min("entr").alias("oldest_entr_dt"))
    )
    age = (F.unix_date("bus_dt") * F.col("open_cases") - F.col("open_entry_days")) / F.col("open_cases")
    return (
        running.join(days, "bus_dt", "left_semi")
        .join(oldest, "bus_dt", "left")
        .select("bus_dt", "entered", "resolved", "open_cases", F.when(F.col("open_cases") > 0, age).alias("avg_age_days"), "oldest_entr_dt")
    )


def first_resolution_curve(lines: DataFrame, top: DataFrame) -> DataFrame:
    """The share of cases still unresolved after each number of days, for top clients and others.

    An open case counts until the last business date that reports it (the Kaplan-Meier estimate), so
    cases that take long are not left out as in an average.  Running products and sums are taken over at
    most one row per group and number of days.
    """
    listed = top.where("top_client_ind = 'Y'").select("client_id", F.lit(True).alias("listed")).distinct()
    typed = typed_feed(lines, keep=[]).where("inqr_id is not null")
    cases = (
        typed.join(bounded_broadcast(listed), "client_id", "left")
        .groupBy("inqr_id")
        .agg(
            F.coalesce(F.max("listed"), F.lit(False)).alias("top_client"),
            F.min("case_entr_dt").alias("entered"),
            F.min("frst_rslv_dt").alias("resolved"),
            F.max("bus_dt").alias("watched"),
        )
    )
    counted = (
        cases.select("top_client", F.datediff(F.coalesce("resolved", "watched"), "entered").alias("days"), F.col("resolved").isNotNull().alias("ended"))
        .where("days >= 0")
        .groupBy("top_client", "days")
        .agg(F.count(F.lit(1)).alias("cases"), F.count_if("ended").alias("resolved"))
    )
    from_here = Window.partitionBy("top_client").orderBy("days").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.partitionBy("top_client").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    left = F.log(1 - F.col("resolved") / F.col("at_risk"))
    # The logarithm of 0 is NULL in Spark: once all cases are resolved, none is open.
    none_left = F.max(F.col("resolved") == F.col("at_risk")).over(so_far)
    return (
        counted.withColumn("at_risk", F.sum("cases").over(from_here))
        .where("resolved > 0")
        .withColumn("still_open", F.when(none_left, 0.0).otherwise(F.exp(F.sum(left).over(so_far))))
        .select("top_client", "days", "at_risk", "resolved", "still_open")
    )


def client_month_scorecard(lines: DataFrame, clients: DataFrame, top: DataFrame) -> DataFrame:
    """Median and 90th percentile turnaround of each client and month, next to the month before.

    Lines that are equal in all feed columns count once; lines without a business date or a
    client are left out.
    """
    typed = typed_feed(lines.withColumn("line", line_digest(FEED_COLUMNS)), keep=["line"])
    inquiry = ["month", "client_id", "inqr_id"]
    # Equal lines have the same inquiry, so they meet with it, and only their digests have to travel.
    distinct = (
        typed.where("bus_dt is not null and client_id is not null")
        .withColumns({"first_tat": first_turnaround(), "last_tat": last_turnaround(), "month": F.trunc("bus_dt", "month")})
        .select(*inquiry, case_turnaround().cast("int").alias("tat"), "line")
        .repartition("client_id", "inqr_id")
        .distinct()
    )
    first = F.row_number().over(Window.partitionBy(*inquiry).orderBy("inqr_id")) == 1
    by_tat = (
        distinct.withColumn("first", first & F.col("inqr_id").isNotNull())
        .groupBy("month", "client_id", "tat")
        .agg(F.count("tat").alias("lines"), F.count_if("first").alias("cases"))
    )
    # From here on there is one row per client, month and number of days.
    own = Window.partitionBy("month", "client_id")
    so_far = F.sum("lines").over(own.orderBy("tat").rowsBetween(Window.unboundedPreceding, 0))
    scored = (
        by_tat.withColumns({"so_far": so_far, "all": F.sum("lines").over(own)})
        .groupBy("month", "client_id")
        .agg(
            F.sum("cases").alias("cases"),
            F.min(F.when(F.col("so_far") * 10 >= F.col("all") * 5, F.col("tat"))).alias("median_tat"),
            F.min(F.when(F.col("so_far") * 10 >= F.col("all") * 9, F.col("tat"))).alias("p90_tat"),
        )
    )
    months = Window.partitionBy("client_id").orderBy("month")
    follows = F.add_months(F.lag("month").over(months), 1) == F.col("month")
    names = clients.groupBy("client_id").agg(F.min("client_name").alias("client_name"))
    marked = top.where("top_client_ind = 'Y'").select("client_id", F.lit(True).alias("marked")).distinct()
    return (
        scored.withColumn("previous_median_tat", F.when(follows, F.lag("median_tat").over(months)))
        .join(names, "client_id", "left")
        .join(bounded_broadcast(marked), "client_id", "left")
        .select(
            "month", "client_id", "client_name", F.coalesce("marked", F.lit(False)).alias("top_client"),
            "cases", "median_tat", "p90_tat", "previous_median_tat",
        )
    )
