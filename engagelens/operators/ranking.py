"""Global ranking without funnelling the rows through one task.

``row_number().over(Window.orderBy(...))`` with no partition moves every row into a
single partition. :func:`rank_rows` instead sorts with Spark's range-partitioned sort,
numbers rows inside each sorted partition and adds the row count of all earlier
partitions. The sorted rows and their positions are written once as a table in the shared
checkpoint folder, so the per-partition counts and the numbering read the same stored
positions even if an executor is lost (a second evaluation of the sort could partition the
rows differently).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.session import fresh_work_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add an INT column ``name`` = 1-based position of each row in ``order``, without gaps.

    ``order`` should be a total order (end it with a unique key) for reproducible ranks.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, "ranked")
    df.orderBy(*order).withColumn("_pos", F.monotonically_increasing_id()).write.parquet(path)
    positioned = spark.read.parquet(path).withColumn("_part", F.shiftright("_pos", _POSITION_BITS))
    # One row per sorted partition: bounded by the partition count, not by the data.
    offsets = (
        positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
        .select("_part", "_before")
    )
    local = F.col("_pos") - F.shiftleft("_part", _POSITION_BITS)
    return (
        positioned.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_before") + local + 1).cast("int"))
        .drop("_pos", "_part", "_before")
    )


def number_rows(df: DataFrame, groups: Sequence[str], order: Sequence[str], name: str = "position", size: str = "n") -> DataFrame:
    """Add each row's 0-based BIGINT position within its group, and the number of rows in the group.

    ``groups`` may be empty: the whole table is then one group. Null group values are equal to each
    other. The rows of a large group stay spread over many tasks: each sorted partition counts its own
    part of a group, and only these counts meet.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, "numbered")
    df.orderBy(*groups, *order).withColumn("_pos", F.monotonically_increasing_id()).write.parquet(path)
    placed = spark.read.parquet(path).withColumn("_part", F.shiftright("_pos", _POSITION_BITS))
    names = [f"_group{k}" for k in range(len(groups))]
    parts = placed.groupBy(F.col("_part").alias("_own"), *[F.col(g).alias(k) for g, k in zip(groups, names)]).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*names).orderBy("_own").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).withColumn(
        size, F.sum("_rows").over(Window.partitionBy(*names)))
    same = F.col("_part") == F.col("_own")
    for group, key in zip(groups, names):
        same &= F.col(group).eqNullSafe(F.col(key))
    return placed.join(parts, same).withColumn(name, F.col("_before") + F.col("_pos") - F.col("_first")).select(
        *df.columns, name, size)


def top_and_bottom(ranked: DataFrame, k: int, rank_col: str = "rank", end_col: str = "end") -> DataFrame:
    """Rows ranked 1..k tagged 'top' and the last k ranks tagged 'bottom' (a row may be both)."""
    total = ranked.count()
    top = ranked.filter(F.col(rank_col) <= k).withColumn(end_col, F.lit("top"))
    bottom = ranked.filter(F.col(rank_col) > total - k).withColumn(end_col, F.lit("bottom"))
    return top.unionByName(bottom)
