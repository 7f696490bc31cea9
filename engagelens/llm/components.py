"""Connected components by alternating large-star and small-star steps.

Both steps replace links by links to the smallest neighbour. Large-star moves the larger
neighbours of each node, small-star the smaller ones. A node's links are streamed, never held in
memory together; those of a node with very many links pass through one task unless adaptive execution
splits it. After few rounds every node is linked to the smallest of its component and to nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import saved


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One step over links (a, b) with a > b; returns links of the same form."""
    both = links.union(links.select("b", "a")) if large else links
    lowest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = both.join(lowest, "a")
    if large:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l")).select("l.*")
    return moved.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of node ids, in any order and with repeats; links with a null end or to
    the node itself are ignored. Returns ``node`` and ``component`` for every node that is not the
    smallest of its component.
    """
    first, second = links.columns
    ordered = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"), (F.col(first) != F.col(second)).alias("ok"))
    present = saved(ordered.filter("ok").select("a", "b").distinct(), "links")
    state = None
    while True:
        seen = present.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return present.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = seen
        present = saved(_star(_star(present, True), False), "links")
