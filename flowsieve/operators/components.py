"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.session import checkpoint_root


def _toward_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the least node among it and them.

    ``larger_only`` moves the neighbours above the node (from links seen from
    both ends); otherwise the node and its lower neighbours move.
    """
    if larger_only:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(least, "a").select(
            F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                              F.struct(F.col("a"), F.col("m").alias("b")))).alias("l")).select("l.a", "l.b")
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Least reachable node of every node that has a link.

    ``links`` has two long columns (nodes). Returns (node, component); nodes
    without a link to another node, and null ones, are absent. Each round moves
    links toward the least neighbour, once seen from above and once from below,
    until they form stars; the number of rounds grows with the logarithm of the
    longest chain. Neighbourhoods are only aggregated and joined, never
    gathered, so a node may have any number of links.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    links = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .where("a > b").distinct().checkpoint())
    state = None
    while True:
        # Whole-table figures that stay the same only when no link moves any more.
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if tuple(found) == state or not found[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = tuple(found)
        links = _toward_least(_toward_least(links, larger_only=True), larger_only=False).checkpoint()
