"""Bands of a number within which another one changes least, found by trying every division.

The rows of a group are first summed per distinct value, so a group costs as much as it has distinct values. The
best divisions of all tails of these values, with one band more at a time, then give the best of the whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_SHARE = 20  # a band holds at least one row in so many
SAME = 1e-9  # sums this close, as a share of the undivided one, count as equal


def best_cuts(n: np.ndarray, total: np.ndarray, squares: np.ndarray, most: int, least_share: int = LEAST_SHARE) -> tuple[list[int], float]:
    """First values of the bands with the least squared differences from their means, and the part explained.

    ``n``, ``total`` and ``squares`` are the rows, sums and sums of squares per distinct value, in order.
    Among equally good divisions the one with fewer bands wins, then the one with the smaller cuts.
    """
    mean = total.sum() / n.sum()
    squares, total = squares - 2 * mean * total + n * mean * mean, total - n * mean
    rows, sums, squared = (np.concatenate(([0.0], np.cumsum(c))) for c in (n, total, squares))
    values = len(n)

    def spread(first: int, stops: np.ndarray) -> np.ndarray:
        """Squared differences within a band from one value up to each stop; infinite if it is too small."""
        held = rows[stops] - rows[first]
        found = squared[stops] - squared[first] - (sums[stops] - sums[first]) ** 2 / np.maximum(held, 1)
        return np.where(held * least_share >= rows[-1], np.maximum(found, 0), np.inf)

    tails = [np.array([*(spread(first, np.array([values]))[0] for first in range(values)), np.inf])]
    for _ in range(most - 1):
        tails.append(np.array([*((spread(first, np.arange(first + 1, values + 1)) + tails[-1][first + 1:]).min() for first in range(values)), np.inf]))
    whole = tails[0][0]
    least = min(tail[0] for tail in tails) + SAME * whole
    bands = next(k for k, tail in enumerate(tails) if tail[0] <= least)
    cuts, spent = [0], 0.0
    for left in range(bands, 0, -1):
        stops = np.arange(cuts[-1] + 1, values + 1)
        cost = spread(cuts[-1], stops)
        at = int(np.flatnonzero(spent + cost + tails[left - 1][stops] <= least)[0])
        spent += cost[at]
        cuts.append(int(stops[at]))
    return cuts, 1 - min(tail[0] for tail in tails) / whole if whole else 0.0


def value_bands(rows: DataFrame, group: str, x: str, y: str, most: int = 4) -> DataFrame:
    """Per group, one to ``most`` bands of neighbouring x values between which the mean of y differs most.

    Rows with equal x share a band, and a band holds at least 5% of the group's rows. Returns the group, ``band`` (from 1),
    ``from_x`` and ``to_x``, ``n``, ``average`` of y, and ``explained``: the share of y's squared differences that
    the bands account for, null if y is constant. ``x`` must be whole and neither may be null.
    """
    b = F.col(y).cast("double")
    values = rows.groupBy(F.col(group).alias("group"), F.col(x).cast("long").alias("x")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(b).alias("total"), F.sum(b * b).alias("squares"), F.min(b).alias("low"), F.max(b).alias("high"))

    def divide(own: pa.Table) -> pa.Table:
        own = own.sort_by("x")
        x, n, total, squares, low, high = (own[c].to_numpy() for c in ("x", "n", "total", "squares", "low", "high"))
        constant = low.min() == high.max()
        cuts, explained = ([0], None) if constant else best_cuts(n.astype(float), total, squares, most)
        held = np.add.reduceat(n, cuts)
        return pa.table({
            "group": pa.array([own["group"][0].as_py()] * len(cuts), own["group"].type), "band": np.arange(1, len(cuts) + 1, dtype=np.int32),
            "from_x": x[cuts], "to_x": x[[*(np.array(cuts[1:], int) - 1), len(x) - 1]], "n": held,
            "average": np.add.reduceat(total, cuts) / held, "explained": pa.array([explained] * len(cuts), pa.float64()),
        })

    kind = values.schema["group"].dataType.simpleString()
    found = values.groupBy("group").applyInArrow(
        divide, f"group {kind}, band INT, from_x BIGINT, to_x BIGINT, n BIGINT, average DOUBLE, explained DOUBLE")
    return found.withColumnRenamed("group", group)
