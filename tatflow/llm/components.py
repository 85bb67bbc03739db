"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatflow.llm.text import stored


def _pointing_down(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()


def _hooked(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node, and the node, to the smallest of them.

    With ``both_ways`` only larger neighbours move, and all neighbours count when
    looking for the smallest; otherwise only smaller neighbours take part.
    """
    seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    least = seen.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
    joined = seen.join(least, F.col("a") == F.col("node"))
    if both_ways:
        return _pointing_down(joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
    return _pointing_down(joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b"))))


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links(a, b)`` (integers): ``node, root``, the smallest node it reaches.

    Nodes are linked ever closer to the smallest node around them, alternately over
    larger and smaller neighbours, until every component is a star; the number of passes
    grows with the logarithm of the longest path.  Each pass is written to the
    working folder.  Links with a null end, and links of a node to itself, are ignored.
    """
    stars = stored(_pointing_down(links.where("a is not null and b is not null")), "components")
    mark = None
    while True:
        size = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(size) == mark:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        mark = tuple(size)
        stars = stored(_hooked(_hooked(stars, both_ways=True), both_ways=False), "components")
