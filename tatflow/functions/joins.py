"""Lookups against small reference lists, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest reference list shipped to every task.  The top-client list is
# documented as under a thousand rows; this leaves ample room while keeping
# the broadcast far below executor memory.
BROADCAST_ROW_LIMIT = 200_000

# Largest list of feed files shipped to every task: a key takes about 100 bytes, so 100 MB at most.
FILE_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows.  A larger input is left
    unhinted, so the join shuffles on its key and adaptive execution may
    still split skewed keys or switch strategy at run time.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def file_list(files: DataFrame) -> DataFrame:
    """Mark a list of feed files for broadcast, so that their lines stay where they are read.

    The list is counted first, so pass one that is stored or cheap to compute.
    """
    return bounded_broadcast(files, FILE_ROW_LIMIT)


def top_client_lookup(lines: DataFrame, top: DataFrame, *keys: str) -> DataFrame:
    """Left outer equi-join of feed lines to the top-client list by exact key.

    One output row per line per matching list row (a key listed twice doubles
    its lines), or one row with NULL ``top_client_ind`` when nothing matches.
    NULL keys match nothing.  ``keys`` are ``client_id`` unless others are given; they come
    first, as in a join by name.
    """
    on = list(keys or ["client_id"])
    flags = bounded_broadcast(top.select(*on, "top_client_ind"))
    return lines.join(flags, on=on, how="left")
