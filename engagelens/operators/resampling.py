"""How far a group's r² can be trusted: intervals from redrawn groups.

A redraw takes as many units (students, say) as the group has, at random with replacement, each with all its
rows. Units are split into chunks of fixed size. How many units a redraw takes from each chunk is settled by
halving: a draw that depends on the group and the range of chunks only says how many fall into the lower half. Every
chunk can therefore work out its own number alone, all chunks agree, and no task needs a whole group.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.stats import ORDER_DIGITS
from .ranking import number_rows

REDRAWS = 2000
CHUNK = 1024  # units of a group that one task redraws at a time
_SUMS = ["n", "x", "y", "xx", "yy", "xy"]
_ENDS = ["x_min", "x_max", "y_min", "y_max"]


def _dice(*names) -> np.random.Generator:
    return np.random.default_rng(list(sha256(repr(names).encode()).digest()))


def units_drawn(group: str, units: int, chunk: int, redraws: int, seed: int, size: int = CHUNK) -> np.ndarray:
    """How many units each redraw of a group takes from one of its chunks."""
    total, low, high = np.full(redraws, units), 0, -(-units // size)
    while high - low > 1:
        middle = (low + high) // 2
        lower, every = (middle - low) * size, min(high * size, units) - low * size
        below = _dice(seed, group, low, high).binomial(total, lower / every)
        total, low, high = (below, low, middle) if chunk < middle else (total - below, middle, high)
    return total


def _redrawn(key: tuple, own: pa.Table, redraws: int, seed: int) -> pa.Table:
    """Sums and ranges over the rows that each redraw takes from one chunk."""
    group, chunk = str(key[0].as_py()), key[1].as_py()
    own = own.sort_by("position")
    drawn = units_drawn(group, own["units"][0].as_py(), chunk, redraws, seed)
    picked = _dice(seed, group, chunk).integers(0, own.num_rows, drawn.sum())
    times = np.bincount(np.repeat(np.arange(redraws), drawn) * own.num_rows + picked, minlength=redraws * own.num_rows)
    times = times.reshape(redraws, own.num_rows)
    there = np.flatnonzero(drawn)
    columns = {"redraw": there.astype(np.int32)}
    columns |= {c: (times @ own[c].to_numpy().astype(float))[there] for c in _SUMS}
    for c in _ENDS:
        values, worst, best = own[c].to_numpy().astype(float), *((np.inf, np.min) if c.endswith("min") else (-np.inf, np.max))
        columns[c] = best(np.where(times > 0, values, worst), axis=1)[there]
    return pa.table({"group": pa.array([key[0].as_py()] * len(there), own["group"].type), **columns})


def r_squared_intervals(
    rows: DataFrame, group: str, unit: str, x: str, y: str, redraws: int = REDRAWS, seed: int = 1, share: float = 0.95
) -> DataFrame:
    """Per group: ``low`` and ``high``, between which ``share`` of the redraws' r² of x and y lie.

    Redraws in which x or y is constant have no r² and do not count; a group without any other has null
    limits. ``x`` and ``y`` must not be null. The same rows and seed give the same result, however the work is divided.
    """
    a, b = F.col(x).cast("double"), F.col(y).cast("double")
    units = rows.groupBy(F.col(group).alias("group"), F.col(unit).alias("unit")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(a).alias("x"), F.sum(b).alias("y"), F.sum(a * a).alias("xx"), F.sum(b * b).alias("yy"),
        F.sum(a * b).alias("xy"), F.min(a).alias("x_min"), F.max(a).alias("x_max"), F.min(b).alias("y_min"), F.max(b).alias("y_max"))
    placed = number_rows(units, ["group"], ["unit"], size="units").withColumn("chunk", F.expr(f"position div {CHUNK}"))
    kind = placed.schema["group"].dataType.simpleString()
    schema = ", ".join([f"group {kind}", "redraw INT", *[f"{c} DOUBLE" for c in _SUMS + _ENDS]])
    parts = placed.groupBy("group", "chunk").applyInArrow(lambda key, own: _redrawn(key, own, redraws, seed), schema)
    whole = parts.groupBy("group", "redraw").agg(
        *[F.sum(c).alias(c) for c in _SUMS], *[(F.min if c.endswith("min") else F.max)(c).alias(c) for c in _ENDS])
    varies = (F.col("x_min") < F.col("x_max")) & (F.col("y_min") < F.col("y_max"))
    n, sum_x, sum_y, xx, yy, xy = map(F.col, _SUMS)
    value = F.try_divide(F.pow(n * xy - sum_x * sum_y, F.lit(2)), (n * xx - sum_x * sum_x) * (n * yy - sum_y * sum_y))
    value = F.round(F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0)), ORDER_DIGITS)
    values = F.sort_array(F.collect_list(F.when(varies, value)))  # at most one per redraw
    tail = (1 - share) / 2
    return whole.groupBy("group").agg(values.alias("v")).select(
        F.col("group").alias(group),
        F.get("v", F.floor(F.size("v") * tail).cast("int")).alias("low"),
        F.get("v", F.size("v") - 1 - F.floor(F.size("v") * tail).cast("int")).alias("high"))
