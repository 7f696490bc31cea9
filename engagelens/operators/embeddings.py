"""Item sequences, skip-gram item vectors and 2-D projections.

``item_sequences`` builds one token list per entity with one shuffle. ``fit_item_vectors`` learns skip-gram
vectors from how often items stand near each other, a table that no longer grows with the number of
sequences. ``project_2d`` centres vectors and projects them on the first two principal components with Spark
ML's distributed PCA.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.io import written
from ..sources.session import fresh_work_dir
from .ranking import rank_rows

NEGATIVES = 5  # weight of the items that do not stand nearby, against those that do
SAMPLE = 512  # such items that a round looks at; all of them if there are no more
DECAY = 0.02  # pull of every vector towards zero
NEWTON_STEPS = 4
VECTORS = 160_000  # vectors that a task may hold, 800 bytes each
PAIRS = 8_000_000  # most pairs of neighbours that a task handles, roughly; 12 bytes each
_UNPACKED = 1 << 18  # pairs that a task spreads out at a time, or those of one word
_VECTOR = "word STRING, vector ARRAY<DOUBLE>"


def item_sequences(df: DataFrame, entity: str, token: str, out: str = "items") -> DataFrame:
    """One row per entity with its tokens sorted as text (byte order), repeats kept."""
    return df.groupBy(entity).agg(F.sort_array(F.collect_list(token)).alias(out))


def neighbour_counts(sequences: DataFrame, items: str, window: int) -> DataFrame:
    """How often ``context`` stands within ``window`` places of ``word``, over all sequences."""

    # Two places near each other are counted once, under the smaller item, and serve both directions.
    def beside(word: Column, at: Column) -> Column:
        pair = lambda a, b: F.struct(a.alias("word"), b.alias("context"))
        return F.transform(F.slice(items, at + 2, window), lambda c: F.when(F.coalesce(c < word, c.isNull()), pair(c, word)).otherwise(pair(word, c)))

    pairs = sequences.select(F.inline(F.flatten(F.transform(items, beside))))
    once = pairs.groupBy("word", "context").agg(F.count(F.lit(1)).alias("n"))
    there, back = F.struct("word", "context", "n"), F.struct(F.col("context").alias("word"), F.col("word").alias("context"), "n")
    twice = F.struct("word", "context", (2 * F.col("n")).alias("n"))
    return once.select(F.inline(F.when(F.col("word").eqNullSafe(F.col("context")), F.array(twice)).otherwise(F.array(there, back))))


def _start_vector(word: str, size: int, seed: int) -> list[float]:
    """A random vector that depends on the word and the seed only."""
    dice = np.random.default_rng(list(sha256(f"{seed} {word}".encode()).digest()))
    return (dice.normal(size=size) / np.sqrt(size)).tolist()


def _best_vector(near: np.ndarray, weight: np.ndarray, far: np.ndarray, far_weight: np.ndarray) -> np.ndarray:
    """The vector that best tells the items nearby (weights adding up to 1) from those drawn at large."""
    both = np.concatenate([near, far])
    pull = np.concatenate([weight, np.zeros(len(far))])
    total = np.concatenate([weight, NEGATIVES * far_weight])
    vector = np.zeros(both.shape[1])
    for _ in range(NEWTON_STEPS):
        chance = 1 / (1 + np.exp(-np.clip(both @ vector, -30, 30)))
        slope = both.T @ (pull - total * chance) - DECAY * vector
        bend = (both * (total * np.maximum(chance * (1 - chance), 0.05))[:, None]).T @ both
        vector = vector + np.linalg.solve(bend + DECAY * np.eye(len(vector)), slope)
    return vector


def _solver(far: np.ndarray, far_weight: np.ndarray):
    """The step that finds the best vectors of some words.

    It takes their rows (``word``, ``context``, ``n``) and the vectors of all their contexts, each once.
    """

    def solve(own: pa.Table, contexts: pa.Table) -> pa.Table:
        contexts = contexts.sort_by("context").combine_chunks()
        vectors = np.zeros((0, far.shape[1]))
        if contexts.num_rows:
            vectors = contexts["vector"].combine_chunks().flatten().to_numpy().reshape(-1, far.shape[1])
        own = own.sort_by([("word", "ascending"), ("context", "ascending")]).combine_chunks()
        # A word alone has one row without a context, which is in no place.
        place = pc.index_in(own["context"], value_set=contexts["context"], skip_nulls=True).fill_null(-1).to_numpy()
        times, names = own["n"].to_numpy().astype(float), own["word"].to_pylist()
        borders = [0, *[k for k in range(1, len(names)) if names[k] != names[k - 1]], len(names)]
        words, best = [], []
        for first, last in zip(borders[:-1], borders[1:]):
            if first < last:
                near = np.arange(first, last)[place[first:last] >= 0]
                words.append(names[first])
                best.append(_best_vector(vectors[place[near]], times[near] / max(times[near].sum(), 1), far, far_weight).tolist())
        return pa.table({"word": pa.array(words, pa.string()), "vector": pa.array(best, pa.list_(pa.float64()))})

    return solve


def _list_solver(far: np.ndarray, far_weight: np.ndarray):
    """The same step for one row per word, with lists of its ``contexts`` and of the ``times`` they stand near it."""
    solve = _solver(far, far_weight)

    def run(own: pa.Table, contexts: pa.Table) -> pa.Table:
        contexts = contexts.select(["context", "vector"]).sort_by("context").combine_chunks()
        sizes = pc.list_value_length(own["contexts"]).to_numpy()
        ends, start, found = np.append(0, np.cumsum(sizes)), 0, []
        while start < own.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + _UNPACKED, "right")) - 1)
            part = own.slice(start, stop - start)
            rows = {"word": part["word"].take(pa.array(np.repeat(np.arange(stop - start), sizes[start:stop])))}
            rows |= {"context": pc.list_flatten(part["contexts"]), "n": pc.list_flatten(part["times"])}
            found.append(solve(pa.table(rows), contexts))
            start = stop
        return pa.concat_tables(found)

    return run


def fit_item_vectors(
    sequences: DataFrame,
    items: str,
    size: int = 100,
    window: int = 2,
    min_count: int = 10,
    rounds: int = 3,
    seed: int = 23,
    partitions: int | None = None,
) -> DataFrame:
    """Learn skip-gram vectors; returns ``(word, vector ARRAY<DOUBLE>)`` for tokens seen ``min_count``+ times.

    A word's vector should have a large product with those of the items it stands near, and a small one with
    items drawn at large. Words and contexts have vectors of their own. In each round all words find
    their best vectors for the contexts as they are, and then all contexts theirs for the words. Within a
    half round no vector depends on another, so any number of tasks (``partitions``, by default one per core or more)
    shares the work and gives exactly the same vectors. A task gets the vector of each neighbour of its words once.

    Sequences of any length are used whole. Without a token that is frequent enough the result is empty.
    """
    spark = sequences.sparkSession
    tokens = sequences.select(F.explode(items).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("times"))
    words = written(rank_rows(tokens.filter(F.col("times") >= min_count), [F.col("word")], "number"), fresh_work_dir(spark, "frequent-items"))
    if words.isEmpty():
        return spark.createDataFrame([], _VECTOR)
    # One row per word, with its contexts by number: the pairs move in every half round, and so take little room.
    numbers = words.select(F.col("word").alias("context"), "number")
    near = neighbour_counts(sequences.select(items), items, window).join(numbers, "context")
    near = near.groupBy("word").agg(F.sort_array(F.collect_list(F.struct("number", "n"))).alias("near"))
    # A word alone in all its sequences has no neighbours; it learns from the items at large only.
    alone = F.expr("array(named_struct('number', cast(null as int), 'n', 0L))")
    near = words.select("word").join(near, "word", "left").select("word", F.coalesce("near", alone).alias("near"))
    pairs = written(near.select("word", F.col("near.number").alias("contexts"), F.col("near.n").alias("times")), fresh_work_dir(spark, "item-pairs"))
    known, held = pairs.agg(F.count("word"), F.sum(F.size("contexts"))).first()
    tasks = partitions or max(spark.sparkContext.defaultParallelism, -(-held // (PAIRS if known <= VECTORS else VECTORS)))

    def started(batches):
        for batch in batches:
            names = batch.column(0)
            vectors = pa.array([_start_vector(w, size, seed) for w in names.to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([names, vectors], names=["word", "vector"])

    vectors = written(words.select("word").mapInArrow(started, _VECTOR), fresh_work_dir(spark, "item-vectors"))
    # With a few places for each part, hardly any two parts share a task.
    own = pairs.withColumn("part", F.pmod(F.xxhash64("word"), F.lit(tasks)).cast("int")).repartition(4 * tasks, "part")
    needed = own.select("part", F.explode("contexts").alias("number")).dropna().distinct()
    needed = written(needed.join(words.select("word", "number"), "number"), fresh_work_dir(spark, "item-contexts"))
    for half in range(2 * rounds - 1):
        # Frequent items are more likely to be drawn; the draw depends on the words and the seed only.
        dice = (F.pmod(F.xxhash64("word", F.lit(seed + half)), F.lit(1 << 40)) + 1) / float((1 << 40) + 1)
        draw = words.select("word", (-F.log(dice) / F.pow("times", F.lit(0.75))).alias("late"), "times").orderBy("late", "word").limit(SAMPLE)
        drawn = sorted(draw.join(vectors, "word").select("word", "times", "vector").collect())  # at most SAMPLE rows
        far = np.array([row.vector for row in drawn])
        share = np.array([float(row.times) for row in drawn]) ** (0.75 if len(drawn) < SAMPLE else 0)

        solve = _list_solver(far, share / share.sum())
        contexts = needed.join(vectors, "word").select("part", F.col("number").alias("context"), "vector").repartition(4 * tasks, "part")
        solved = own.groupBy("part").cogroup(contexts.groupBy("part")).applyInArrow(solve, _VECTOR)
        vectors = written(solved, fresh_work_dir(spark, "item-vectors"))
    return vectors


def complete(vec: str) -> Column:
    """Whether a vector is there and every component is a finite number."""
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def unit_rows(df: DataFrame, vec: str, out: str = "unit") -> DataFrame:
    """Keep rows whose vector is complete with a non-zero norm; add the unit vector and its size."""
    v = F.col(vec)
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    return (
        df.filter(complete(vec))
        .withColumn("_norm", norm)
        .filter(F.col("_norm") > 0)
        .withColumn(out, F.transform(v, lambda x: x.cast("double") / F.col("_norm")))
        .withColumn("dim", F.size(v))
        .drop("_norm")
    )


def most_common_dimension(df: DataFrame, vec: str) -> int | None:
    """The most frequent array length among complete vectors (ties: the smaller length)."""
    row = (
        df.filter(complete(vec))
        .groupBy(F.size(vec).alias("d")).count()
        .orderBy(F.col("count").desc(), F.col("d")).first()
    )
    return None if row is None else int(row["d"])


def project_2d(df: DataFrame, vec: str, x: str = "x", y: str = "y") -> DataFrame:
    """Centre the vectors and project them on the two leading principal components.

    Vectors must be complete and of one dimension. Each component is signed so that its
    entry of largest absolute value is positive, which makes the map reproducible. Unlike
    t-SNE, PCA keeps global distances and may separate local clusters less sharply. An empty
    table stays empty.
    """
    if df.isEmpty():
        return df.withColumns({x: F.lit(None).cast("double"), y: F.lit(None).cast("double")})
    vectors = df.withColumn("_v", array_to_vector(F.col(vec).cast("array<double>")))
    centred = StandardScaler(withMean=True, withStd=False, inputCol="_v", outputCol="_c").fit(vectors).transform(vectors)
    model = PCA(k=2, inputCol="_c", outputCol="_p").fit(centred)
    pc = model.pc.toArray()
    signs = [1.0 if pc[abs(pc[:, j]).argmax(), j] > 0 else -1.0 for j in range(2)]
    proj = vector_to_array("_p")
    return (
        model.transform(centred)
        .withColumn(x, proj[0] * F.lit(signs[0]))
        .withColumn(y, proj[1] * F.lit(signs[1]))
        .drop("_v", "_c", "_p")
    )
