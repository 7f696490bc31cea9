"""Exact value quartiles of one column within groups, summarised by the mean of another.

Rows are not ranked one by one. They are first aggregated to one row per group and distinct
x value (count, sum and non-NULL count of y), with map-side partial aggregation, and the
running counts are then taken over those distinct values. A group holding a third of all rows
therefore costs as many window rows as it has distinct x values, not as many as it has rows.

A value's quartile is the quarter that holds its first row in x order:
``1 + (4 · rows with a smaller x) div (rows in the group)``. Tied rows always share a quartile,
so a quartile can be empty when one value covers more than a quarter of its group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def quartile_means(df: DataFrame, key: str, x: str, y: str, quartile: str = "quartile") -> DataFrame:
    """Per ``key`` and x quartile: rows ``n``, smallest and largest x, and the mean of y.

    Rows with a NULL x are left out; a NULL y does not count towards the mean, which is NULL
    when the quartile holds no y at all.
    """
    per_value = (
        df.filter(F.col(x).isNotNull())
        .groupBy(key, x)
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col(y).cast("double")).alias("_sum"),
             F.count(y).alias("_ny"))
    )
    ordered = Window.partitionBy(key).orderBy(x).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(ordered), F.lit(0))
    total = F.sum("_n").over(Window.partitionBy(key))
    placed = per_value.withColumn(quartile, (F.lit(1) + F.call_function("div", F.lit(4) * before, total)).cast("int"))
    return placed.groupBy(key, quartile).agg(
        F.sum("_n").alias("n"),
        F.min(x).alias(f"min_{x}"),
        F.max(x).alias(f"max_{x}"),
        F.try_divide(F.sum("_sum"), F.sum("_ny")).alias(f"mean_{y}"),
    )
