"""Closeness in a graph, by random walks that keep coming back to their start."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.io import written
from ..sources.session import fresh_work_dir

_STEPS_AT_ONCE = 4  # between tables that cut the lineage


def restart_walk(moves: DataFrame, start: str, restart: float = 0.3, error: float = 1e-6) -> DataFrame:
    """The share of time that a walk from ``start`` spends at each item it can reach: ``item``, ``share``.

    ``moves`` has ``source``, ``target`` and ``chance``, which add up to 1 for each source. Before each
    move the walk returns to its start with probability ``restart``. A step brings the shares closer to their
    final values by the factor 1 - ``restart``, so the number of steps follows from the ``error`` allowed
    in their sum. A start without moves gives no rows.
    """
    spark = moves.sparkSession
    home = written(moves.filter(F.col("source") == start).select(F.col("source").alias("item")).distinct(), fresh_work_dir(spark, "walk-start"))
    back = home.select("item", F.lit(restart).alias("share"))
    shares = home.select("item", F.lit(1.0).alias("share"))
    for step in range(1, math.ceil(math.log(error / 2, 1 - restart)) + 1):
        moved = shares.join(moves, F.col("item") == F.col("source")).select(
            F.col("target").alias("item"), (F.col("share") * F.col("chance") * (1 - restart)).alias("share"))
        shares = moved.union(back).groupBy("item").agg(F.sum("share").alias("share"))
        if step % _STEPS_AT_ONCE == 0:
            shares = written(shares, fresh_work_dir(spark, "walk"))
    return shares
