"""Joins of a large table with a small one whose keys are uneven."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16  # tasks that share the rows of one key


def join_spread(large: DataFrame, small: DataFrame, keys: list[str], spread_by: str | Column, how: str = "inner") -> DataFrame:
    """Join on ``keys`` with the rows of each key dealt over several tasks.

    Every row of ``small`` is repeated SALTS times and meets the part of ``large`` with the same salt,
    taken from a hash of ``spread_by``. Use it for inner and left joins, with ``small`` holding few rows
    for each key.
    """
    salted = large.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int"))
    repeated = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(repeated, [*keys, "_salt"], how).drop("_salt")
