"""A map on which similar items lie close together.

Items start at random places. They are first moved twice to the middle of the items they resemble, which sorts them
roughly. Then the map is cut into strips of a bounded number of items, and the items of a strip move together: towards
their nearest neighbours and away from all others, of which those outside the strip stand still. Each round cuts
the map in another direction, so that every border is moved over in the next one.

Places are rounded and sums are of decimals, so the same items and seed give the same map on any number of tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.io import written
from ..sources.session import fresh_work_dir
from .ranking import number_rows

ROUNDS = 3
STEPS = 100  # moves within a round
PACE = 0.5
STRIP = 512  # most items that move together
SAMPLE = 1024  # items that the others keep away from; all of them if there are no more
_PLACE = "item STRING, x DOUBLE, y DOUBLE"


def _start(items: DataFrame, similar: DataFrame, seed: int) -> DataFrame:
    """Random places, twice replaced by the mean place of each item and those it resembles."""
    places = items.select("item", *[
        (F.pmod(F.xxhash64("item", F.lit(seed + k)), F.lit(1 << 20)) / (1 << 19) - 1).cast("decimal(18,12)").alias(c)
        for k, c in enumerate("xy")])
    itself = items.select("item", F.col("item").alias("other"), F.lit(1).cast("decimal(18,15)").alias("similarity"))
    pulls = similar.select("item", "other", F.col("similarity").cast("decimal(18,15)").alias("similarity")).unionByName(itself)
    for _ in range(2):
        total = F.sum("similarity").cast("double")
        places = pulls.join(places.withColumnRenamed("item", "other"), "other").groupBy("item").agg(*[
            (F.sum((F.col("similarity") * F.col(c)).cast("decimal(28,18)")).cast("double") / total).cast("decimal(18,12)").alias(c) for c in "xy"])
    places = written(places, fresh_work_dir(items.sparkSession, "map-start"))
    square = [F.sum((F.col(c) * F.col(c)).cast("decimal(30,20)")).cast("double").alias(f"{c}{c}") for c in "xy"]
    n, x, y, xx, yy = places.agg(F.count(F.lit(1)), *[F.sum(c).cast("double") for c in "xy"], *square).first()
    widths = [math.sqrt(max(s / n - (m / n) ** 2, 1e-24)) * 4 / math.sqrt(n) for m, s in ((x, xx), (y, yy))] if n else [1, 1]
    middles = [m / n for m in (x, y)] if n else [0, 0]
    return places.select("item", *[F.round((F.col(c).cast("double") - m) / w, 6).alias(c) for c, m, w in zip("xy", middles, widths)])


def _nearest(similar: DataFrame, k: int) -> DataFrame:
    """Each item's ``k`` nearest (ties: the smaller name) and the items that it is near to, with weights."""
    order = Window.partitionBy("item").orderBy(F.col("similarity").desc(), "other")
    near = similar.filter(F.col("similarity") > 0).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    both = near.select("item", "other").unionAll(near.select("other", "item"))
    return both.groupBy("item", "other").agg(F.count(F.lit(1)).alias("weight"))


def _moved(own: pa.Table, drawn: list[tuple[str, float, float]], n: int) -> pa.Table:
    """New places of the items of one strip, from rows of each with one of its neighbours."""
    own = own.sort_by([("item", "ascending"), ("other", "ascending")])
    names, first, item = np.unique(np.array(own["item"].to_pylist(), object), return_index=True, return_inverse=True)
    place = np.stack([own[c].to_numpy()[first] for c in "xy"], axis=1)
    number = {name: k for k, name in enumerate(names)}
    beside = np.array([number.get(other, -1) for other in own["other"].to_pylist()])
    weight = np.nan_to_num(own["weight"].to_numpy(zero_copy_only=False).astype(float))
    weight /= np.maximum(np.bincount(item, weight), 1)[item]
    target = np.nan_to_num(np.stack([own[f"other_{c}"].to_numpy(zero_copy_only=False) for c in "xy"], axis=1).astype(float))
    away = np.array([(x, y) for name, x, y in drawn if name not in number]).reshape(-1, 2)
    each = np.concatenate([np.ones(len(names)), np.full(len(away), (n - len(names)) / max(len(away), 1))])
    speed = np.zeros_like(place)
    for step in range(STEPS):
        gap = place[:, None] - np.concatenate([place, away])[None]
        close = 1 / (1 + (gap ** 2).sum(2))
        push = ((close ** 2 * each)[:, :, None] * gap).sum(1) / np.maximum(close @ each - 1, 1e-9)[:, None]
        pull = place[item] - np.where(beside[:, None] >= 0, place[beside], target)
        pull *= (weight / (1 + (pull ** 2).sum(1)))[:, None]
        pull = np.stack([np.bincount(item, pull[:, k], len(names)) for k in (0, 1)], axis=1)
        speed = 0.8 * speed + PACE * (1 - 0.9 * step / STEPS) * (push - pull)
        place = place + speed
    x, y = np.round(place, 6).T
    return pa.table({"item": pa.array(names, pa.string()), "x": x, "y": y})


def _mover(drawn: list[tuple[str, float, float]], n: int):
    return lambda own: _moved(own, drawn, n)


def neighbour_map(items: DataFrame, similar: DataFrame, k: int = 10, seed: int = 7, strip: int = STRIP) -> DataFrame:
    """Coordinates ``(item, x, y)`` that keep each item's ``k`` most similar items close to it.

    ``items`` holds every ``item`` once; ``similar`` holds ordered pairs of different ones (``item``, ``other``,
    ``similarity``) in both directions. Items without similar ones end up at the edge. No item gives no place.
    """
    spark = items.sparkSession
    near = written(_nearest(similar, k), fresh_work_dir(spark, "map-neighbours"))
    places = written(_start(items, similar, seed), fresh_work_dir(spark, "map-places"))
    n = places.count()
    for turn in range(ROUNDS):
        angle = 0.1 + turn * math.pi / ROUNDS
        along = F.round(F.col("x") * math.cos(angle) + F.col("y") * math.sin(angle), 6)
        placed = number_rows(places.withColumn("along", along), [], ["along", "item"])
        placed = placed.withColumn("strip", F.expr(f"position * {-(-n // strip)} div n")).select("item", "x", "y", "strip")
        drawn = [tuple(r) for r in places.orderBy(F.xxhash64("item", F.lit(turn)), "item").limit(SAMPLE).collect()]
        others = places.select(F.col("item").alias("other"), F.col("x").alias("other_x"), F.col("y").alias("other_y"))
        rows = placed.join(near.join(others, "other"), "item", "left")
        moved = rows.groupBy("strip").applyInArrow(_mover(drawn, n), _PLACE)
        places = written(moved, fresh_work_dir(spark, "map-places"))
    return places
