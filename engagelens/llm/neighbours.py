"""Approximate nearest neighbours from an index of pivot permutations.

A vector is described by the order in which it meets its nearest pivots. Vectors that lie close
together meet them in nearly the same order, so the footrule distance of two orders (the sum of
the differences in rank) ranks candidates without comparing vectors. Inverted files, one for each
pivot, hold the rank that the pivot has for every vector; a query adds up the files of its own
pivots. A long vector can have a larger product than a closer one, so candidates are ranked by their
length times the cosine that their footrule distance suggests. The best ones are then ranked again by
their exact inner product.

Directions are seen from the centre of the data. Many text models give vectors that all point
roughly the same way; seen from zero, they would meet all pivots in much the same order.

Vectors and queries are packed into blocks of fixed size. Each index block goes to one task, and the
query blocks pass through it one after the other, so no group grows with the data and no vector is left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import column, table

PIVOTS = 256
NEAR_COPY = 0.8  # cosine, seen from the centre, from which two vectors are too much alike to both be pivots
POSTED = 128  # nearest pivots that describe a vector
BLOCK = 4096  # vectors in an index block
QUERY_BLOCK = 512
RERANKED = 0.15  # share of an index block (10 k vectors at least, and ties) whose exact products a query computes

PROBES = 256  # vectors of an index block whose cosines show a query what a footrule distance means


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that is not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1. They are scaled by their largest component first, so no square overflows."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame, count: int = PIVOTS) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` clearly different directions, seen from the centre of all; and that centre.

    They are taken from the ``8 * count`` vectors with the smallest hashes, in a part of the table
    that is also chosen by hash. Without a distance between them, a large group of near copies
    would hold many pivots that all say the same. The centre is the mean direction of the same vectors.
    """
    parts = 1 + vectors.count() // (100 * count)
    mark = F.xxhash64("vector")
    few = vectors.filter(F.pmod(F.shiftright(mark, 20), F.lit(parts)) == 0)
    rows = few.groupBy(mark.alias("mark")).agg(F.first("vector").alias("vector")).orderBy("mark").limit(8 * count).collect()
    found = np.array([r.vector for r in rows])
    pointed = _directions(found)
    centre = pointed.mean(0)
    seen = pointed - centre
    seen /= np.maximum(np.linalg.norm(seen, axis=1, keepdims=True), 1e-12)
    chosen: list[int] = []
    for i in range(len(found)):
        if len(chosen) < count and (seen[chosen] @ seen[i]).max(initial=-1.0) < NEAR_COPY:
            chosen.append(i)
    return seen[chosen].astype(np.float32), centre


def _ranks(vectors: np.ndarray, pivots: np.ndarray, centre: np.ndarray, posted: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivots of each vector in order, and each pivot's rank (``posted`` if not among them)."""
    order = np.argsort(-((_directions(vectors) - centre).astype(np.float32) @ pivots.T), axis=1, kind="stable")[:, :posted]
    ranks = np.full((len(vectors), len(pivots)), posted, np.int16)
    np.put_along_axis(ranks, order, np.arange(order.shape[1], dtype=np.int16)[None], 1)
    return order, ranks


def _packed(vectors: DataFrame, size: int, dealt_by: Column) -> tuple[DataFrame, int]:
    """Rows of ``size`` vectors or so: a number, and the vectors as one array."""
    blocks = 1 + vectors.count() // size
    numbered = vectors.withColumn("number", F.pmod(dealt_by, F.lit(blocks)).cast("int"))
    return numbered.groupBy("number").agg(F.array_sort(F.collect_list(F.struct("id", "vector"))).alias("rows")), blocks


def _unpack(rows: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    structs = rows.values
    ids = structs.field("id").to_numpy(zero_copy_only=False)
    return ids, structs.field("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding",
    reranked: float = RERANKED,
) -> DataFrame:
    """For each query, its ``k`` nearest vectors found, by inner product in double precision.

    ``queries`` has the columns of ``vectors``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, ties by smaller id. Vectors that are null, zero or hold a null or non-finite
    component take no part, nor do those without an id or with a length other than the most
    common one. A query never finds rows with its own id. Repeated rows are found like others, but rows of
    ``queries`` with one id are one query; should their vectors differ, the smallest counts.
    """
    def clean(df):
        return df.select(column(vec_id).cast("long").alias("id"), column(vector).cast("array<double>").alias("vector")).filter(
            F.col("id").isNotNull() & _usable(F.col("vector"))
        )

    schema = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    found, asked = clean(vectors), clean(queries)
    size = found.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if size is None:
        return vectors.sparkSession.createDataFrame([], "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE")
    found, asked = (df.filter(F.size("vector") == size.n) for df in (found, asked))
    known = vectors.sparkSession.sparkContext.broadcast(choose_pivots(found))
    index, blocks = _packed(found, BLOCK, F.monotonically_increasing_id())
    packed, _ = _packed(asked.groupBy("id").agg(F.min("vector").alias("vector")), QUERY_BLOCK, F.xxhash64("id"))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    meetings = index.select(F.col("number").alias("block"), F.lit(-1).alias("part"), "rows").unionByName(
        packed.select(everywhere.alias("block"), F.col("number").alias("part"), "rows"))

    def search(batches):
        block = None
        for batch in batches:
            for part, rows in zip(batch.column("part").to_pylist(), batch.column("rows")):
                if part < 0:  # an index block comes before its queries
                    block = _Block(*_unpack(rows), *known.value, k, reranked)
                else:
                    yield block.search(*_unpack(rows))

    placed = meetings.repartition(2 * blocks, "block").sortWithinPartitions("block", "part")
    best = placed.select("part", "rows").mapInArrow(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


class _Block:
    """The inverted files of an index block, ready for queries."""

    def __init__(self, ids, own, pivots, centre, k, reranked):
        # Of equal vectors only the k + 1 smallest ids can be among a query's k nearest.
        _, same = np.unique(own, axis=0, return_inverse=True)
        by_vector = np.argsort(same.ravel(), kind="stable")
        first = np.searchsorted(same.ravel()[by_vector], same.ravel()[by_vector])
        kept = np.sort(by_vector[np.arange(len(ids)) - first <= k])
        self.ids, self.own = ids[kept], own[kept]
        self.pivots, self.centre, self.k = pivots, centre, k
        self.posted = min(POSTED, len(pivots))
        self.files = np.ascontiguousarray(_ranks(self.own, pivots, centre, self.posted)[1].T)  # one for each pivot
        # Ranks of pivots that only the other vector holds are counted through each vector's total.
        self.outside = (self.posted - self.files).sum(0, dtype=np.int32) - self.posted**2
        self.wanted = min(len(self.ids), max(10 * k, int(len(self.ids) * reranked)))
        scaled = np.linalg.norm(self.own / np.abs(self.own).max(), axis=1)
        # In steps of one percent, so that vectors of one length tie whatever their rounding.
        self.lengths = np.exp2(np.round(np.log2(np.maximum(scaled, 1e-300)) * 64) / 64)
        self.probes = np.linspace(0, len(self.ids) - 1, min(len(self.ids), PROBES)).astype(int)
        self.probed = _directions(self.own[self.probes])

    def _promise(self, footrule: np.ndarray, cosine: np.ndarray) -> np.ndarray:
        """Each vector's length times its likely cosine, from a line through those of the probes."""
        apart = footrule[self.probes].astype(float)
        spread = apart - apart.mean()
        slope = min(0.0, (spread @ cosine) / max(spread @ spread, 1e-12))
        return self.lengths * (cosine.mean() + slope * (footrule - apart.mean()))

    def search(self, query_ids, asked_for) -> pa.RecordBatch:
        orders, _ = _ranks(asked_for, self.pivots, self.centre, self.posted)
        steps = np.arange(self.posted, dtype=np.int16)[:, None]
        out_query, out_id, out_score = [], [], []
        cosines = _directions(asked_for) @ self.probed.T  # all at once: small products keep idle threads busy
        for query_id, query, cosine, order in zip(query_ids, asked_for, cosines, orders):
            held = self.files[order]
            differences = np.abs(held - steps)
            differences += held  # sums of up to 2 * POSTED ** 2 fit into 16 bits
            footrule = differences.view(np.uint16).sum(0, dtype=np.uint16) + self.outside
            promise = self._promise(footrule, cosine)
            near = np.flatnonzero(promise >= np.partition(promise, -self.wanted)[-self.wanted])  # with all that tie at the cut
            near = near[self.ids[near] != query_id]
            score = (self.own[near] * query).sum(1)
            top = np.lexsort((self.ids[near], -score))[:self.k]
            out_query.append(np.full(len(top), query_id))
            out_id.append(self.ids[near][top])
            out_score.append(score[top])
        arrays = [np.concatenate(a) if a else np.zeros(0) for a in (out_query, out_id, out_score)]
        kinds = (np.int64, np.int64, np.float64)
        return pa.RecordBatch.from_arrays(
            [pa.array(a.astype(t)) for a, t in zip(arrays, kinds)], names=["query_id", "vec_id", "score"])


def embedding_searches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = table(spark, sf_dir, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
