"""Case turnaround analytics on Spark.

Turns landed feeds of investigation cases and client reference lists into a
star schema: typed detail with turnaround days and a top-client flag, and a
per business day and client summary.  Two profiles share the transforms:

* ``lake``: day-first dash dates, bad values become NULL, facts are written as
  Parquet partitioned by year, month and day and replaced whole or per day.
* ``warehouse``: day-first slash dates, every line is validated and a file
  with any bad line is rejected, detail is appended and the summary is
  refreshed from all stored detail with a whole-day average.

Storage arrival notifications are decoded, routed and audited, and both
profiles can be kept current with Structured Streaming.
"""

__all__ = ["schemas", "session"]
