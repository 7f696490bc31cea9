"""Exact cosine nearest neighbours.

``nearest_to`` ranks all vectors against one query vector: the query is a single row
(broadcast), the dot products are SQL higher-order functions, and Spark's distributed
top-k (``TakeOrderedAndProject``) keeps k rows per partition.

``all_nearest`` finds the k nearest neighbours of every vector exactly. Vectors are split
into B blocks and each pair of blocks is one group, so no task ever holds more than two blocks.
numpy multiplies them slice by slice and keeps only each query's k best candidates from that
block. The B·k candidates per query are then reduced to the final k with a window partitioned by
query. Total work stays quadratic, as exact all-pairs search is, but memory per task is bounded. Each
vector travels B + 1 times, so blocks are as large as a task can hold and still leave work for all cores.

Similarities are ordered by their value rounded to 12 decimal places, then by id: repeated
vectors have equal similarities that block-wise products can return a unit in the last
place apart, and rounding makes them ties broken by id on every run and block layout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import ORDER_DIGITS, order_key
from .embeddings import unit_rows

BLOCK_VALUES = 4 << 20  # most numbers in a block of vectors
SIMILARITIES = 4 << 20  # similarities that a task holds at a time
_CANDIDATES = pa.schema([("query_id", pa.int64()), ("neighbour_id", pa.int64()), ("similarity", pa.float64()), ("label", pa.int32())])


def nearest_to(vectors: DataFrame, id_col: str, vec: str, query_id, k: int = 10) -> DataFrame:
    """The query itself at rank 0 (similarity 1.0) and its ``k`` most cosine-similar vectors.

    Returns ``(rank, <id_col>, similarity)``; ties are broken by id ascending.
    """
    units = unit_rows(vectors.select(id_col, vec), vec)
    query = units.filter(F.col(id_col) == F.lit(query_id)).select(F.col("unit").alias("_q"), F.col("dim").alias("_qd"))
    scored = (
        units.join(F.broadcast(query), F.col("dim") == F.col("_qd"), "inner")
        .withColumn("similarity", F.aggregate(F.zip_with("unit", "_q", lambda a, b: a * b), F.lit(0.0),
                                              lambda acc, x: acc + x))
        .withColumn("similarity", F.greatest(F.least("similarity", F.lit(1.0)), F.lit(-1.0)))
    )
    others = (
        scored.filter(F.col(id_col) != F.lit(query_id))
        .orderBy(order_key("similarity").desc(), F.col(id_col)).limit(k)
    )
    ranked = others.withColumn("rank", F.row_number().over(
        Window.orderBy(order_key("similarity").desc(), F.col(id_col))))  # at most k rows
    itself = scored.filter(F.col(id_col) == F.lit(query_id)).select(
        F.lit(0).alias("rank"), F.col(id_col), F.lit(1.0).alias("similarity"))
    return itself.unionByName(ranked.select(F.col("rank").cast("int"), id_col, "similarity"))


def _block_top_k(k: int):
    def units(vectors: pa.ChunkedArray) -> np.ndarray:
        flat = vectors.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
        return flat / np.sqrt((flat * flat).sum(1))[:, None]

    def top(a, a_id, b, b_id, b_label, same: bool) -> Iterator[pa.Table]:
        take = min(k, len(b))
        fold = 32 if len(b) >= 128 * take else 1
        columns = len(b) // fold
        step = max(1, SIMILARITIES // len(b))
        for start in range(0, len(a), step):
            ids = a_id[start:start + step]
            sims = a[start:start + step] @ b.T
            np.clip(sims, -1.0, 1.0, out=sims)
            if same:
                sims[ids[:, None] == b_id] = -np.inf
            # The k-th best of the maxima of many small groups: k values at least reach it. All that do, but for
            # rounding, are candidates, so ties are settled by id.
            maxima = sims[:, :fold * columns].reshape(len(ids), fold, columns).max(1)
            least = np.partition(maxima, columns - take, axis=1)[:, columns - take]
            row, col = np.nonzero(sims >= np.maximum(least - 2 * 10.0 ** -ORDER_DIGITS, -2)[:, None])
            found = sims[row, col]
            order = np.lexsort((b_id[col], -np.round(found, ORDER_DIGITS), row))
            row = row[order]
            kept = np.arange(len(row)) - np.searchsorted(row, row) < take
            row, col, found = row[kept], col[order][kept], found[order][kept]
            yield pa.table({"query_id": ids[row], "neighbour_id": b_id[col], "similarity": found, "label": b_label.take(pa.array(col))})

    def run(key, left: pa.Table, right: pa.Table) -> pa.Table:
        found = [_CANDIDATES.empty_table()]
        if left.num_rows and right.num_rows:
            a, b = units(left["vector"]), units(right["other_vector"])
            a_id, b_id = left["id"].to_numpy(), right["other_id"].to_numpy()
            same = key[1] == key[2]
            found += top(a, a_id, b, b_id, right["other_label"].combine_chunks(), same)
            if not same:
                found += top(b, b_id, a, a_id, left["label"].combine_chunks(), same)
        return pa.concat_tables(found)

    return run


def _blocks(n: int, dim: int, cores: int) -> int:
    """As few blocks as a task's memory allows and as give every core a few pairs of blocks."""
    return max(1, math.ceil(n * dim / BLOCK_VALUES), min(math.ceil(n / 2048), math.ceil(math.sqrt(4 * cores))))


def all_nearest(vectors: DataFrame, id_col: str, vec: str, label_col: str, k: int = 10,
                block_size: int | None = None) -> DataFrame:
    """For every complete non-zero vector: itself at rank 0, then its ``k`` most similar vectors.

    Only vectors of the same dimension are compared. Returns
    ``(query_id, rank, neighbour_id, similarity, label)`` with the neighbour's label. ``block_size`` sets how
    many vectors a block has, by default as many as make sense for their number and dimension.
    """
    chosen = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vec).alias("vector"), F.col(label_col).cast("int").alias("label"))
    units = unit_rows(chosen, "vector").drop("unit")
    n, dim = units.agg(F.count(F.lit(1)), F.coalesce(F.max("dim"), F.lit(1))).first()
    blocks = max(1, math.ceil(n / block_size)) if block_size else _blocks(n, dim, vectors.sparkSession.sparkContext.defaultParallelism)
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    base = units.select("id", "vector", "dim", "label", block.alias("home"))
    # Two blocks meet once, as (first, second) with first <= second, and serve both directions.
    left = base.select("id", "vector", "label", "dim", F.col("home").alias("first"),
                       F.explode(F.sequence("home", F.lit(blocks - 1))).alias("second"))
    # Both sides derive from ``base``; names of their own keep the two cogrouped inputs apart.
    right = base.select(F.col("id").alias("other_id"), F.col("vector").alias("other_vector"), F.col("label").alias("other_label"),
                        F.col("dim").alias("other_dim"), F.explode(F.sequence(F.lit(0), "home")).alias("first"), F.col("home").alias("second"))
    # With a few places for each pair of blocks, hardly any two pairs share a task.
    places = 2 * blocks * (blocks + 1)
    partial = (
        left.repartition(places, "dim", "first", "second").groupBy("dim", "first", "second")
        .cogroup(right.repartition(places, "other_dim", "first", "second").groupBy("other_dim", "first", "second"))
        .applyInArrow(_block_top_k(k), "query_id BIGINT, neighbour_id BIGINT, similarity DOUBLE, label INT")
    )
    best = Window.partitionBy("query_id").orderBy(order_key("similarity").desc(), F.col("neighbour_id"))
    neighbours = (
        partial.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int"), "neighbour_id", "similarity", "label")
    )
    itself = units.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("neighbour_id"),
                          F.lit(1.0).alias("similarity"), F.col("label").cast("int"))
    return itself.unionByName(neighbours)
