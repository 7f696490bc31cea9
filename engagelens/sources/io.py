"""Reading from a database, writing reports, previewing, and a synthetic comparison sample."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_sql(spark: SparkSession, url: str, query: str | None = None, table: str | None = None,
             properties: dict | None = None, partition_column: str | None = None,
             lower_bound: int | None = None, upper_bound: int | None = None,
             num_partitions: int | None = None) -> DataFrame:
    """Load a query result or a table over JDBC.

    For large tables pass ``table`` with ``partition_column`` and its bounds, so that
    ``num_partitions`` tasks read disjoint ranges in parallel; a ``query`` is read by one task.
    Credentials travel in ``properties`` (``user``, ``password``, ``driver``).
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if query is not None:
        return reader.option("query", query).load()
    reader = reader.option("dbtable", table)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions or 1))
    return reader.load()


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header row and no index column; ``path`` must not exist yet."""
    df.write.mode("errorifexists").option("header", True).csv(path)


def preview(df: DataFrame, n: int = 20) -> None:
    """Print the first ``n`` rows."""
    df.show(n, truncate=False)


def correlated_normal(spark: SparkSession, n: int = 1000, means: tuple[float, float] = (50.0, 50.0),
                      stds: tuple[float, float] = (50.0 / 3, 50.0 / 3), rho: float = 0.8, seed: int = 0) -> DataFrame:
    """Bivariate normal sample ``(x, y)`` with correlation ``rho``, for comparing real scatter plots.

    ``y = my + sy·(rho·z1 + sqrt(1 - rho²)·z2)``. Each point comes from a hash of its number and the seed (by
    the Box-Muller transform), so the sample does not depend on how the work is divided.
    """
    def uniform(draw: int):  # strictly between 0 and 1
        bits = F.shiftrightunsigned(F.xxhash64("id", F.lit(seed), F.lit(draw)), 12)
        return (bits.cast("double") + 0.5) / float(1 << 52)

    radius, angle = F.sqrt(-2 * F.log(uniform(1))), 2 * math.pi * uniform(2)
    draws = spark.range(n).select((radius * F.cos(angle)).alias("z1"), (radius * F.sin(angle)).alias("z2"))
    z1, z2 = F.col("z1"), F.col("z2")
    return draws.select(
        (F.lit(means[0]) + F.lit(stds[0]) * z1).alias("x"),
        (F.lit(means[1]) + F.lit(stds[1]) * (F.lit(rho) * z1 + F.lit(math.sqrt(1 - rho * rho)) * z2)).alias("y"),
    )


def written(df: DataFrame, path: str) -> DataFrame:
    """Write a table to a folder that must not exist yet and return it as read from there."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
