"""Text quality classifier: an additive model of binned features with pairwise interactions.

Boosting goes round and round over the features. Each turn fits one shallow tree on a single
feature (or on one pair) to what is still unexplained, and adds its leaves to that feature's table.
The finished model is a set of look-up tables: scoring a text bins its features and adds up
the entries.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import column, remainder, saved, table, utf8, with_columns_from_text
from .words import SPACED, fingerprints

TRAINING_ROWS = 100_000  # at most about so many labelled rows train the model, chosen by hash
BINS, ROUNDS, RATE, LEAVES, PAIRS = 32, 150, 0.1, 3, 6
FEATURES = [
    "log_bytes", "log_words", "bytes_per_word", "distinct_words", "repeated_neighbours", "upper", "digits",
    "marks", "symbols", "spaces", "lines_per_word", "beyond_ascii", "most_frequent_word", "distinct_bytes",
]


def _ranges(*pairs: tuple[int, int]) -> np.ndarray:
    out = np.zeros(256, bool)
    for first, last in pairs:
        out[first:last + 1] = True
    return out


# Bytes of upper-case letters, digits, sentence marks, other ASCII signs, spaces, line breaks, non-ASCII.
_KINDS = [
    _ranges((65, 90)), _ranges((48, 57)), _ranges((33, 34), (39, 41), (44, 46), (58, 59), (63, 63)),
    _ranges((35, 38), (42, 43), (47, 47), (60, 62), (64, 64), (91, 96), (123, 126)), _ranges((32, 32)),
    _ranges((10, 10)), _ranges((128, 255)),
]


def features_of(texts: pa.Array) -> np.ndarray:
    """One row of numbers for each text; an empty or null text has zeros."""
    data, ends = utf8(texts)
    words, words_from = fingerprints(data, ends, SPACED)
    out = np.zeros((len(texts), len(FEATURES)), np.float32)
    for i in range(len(texts)):
        own, text = words[words_from[i]:words_from[i + 1]], data[ends[i]:ends[i + 1]]
        size, n = len(text), max(len(own), 1)
        if size == 0:
            continue
        found = np.bincount(text, minlength=256)
        shares = [found[kind].sum() / size for kind in _KINDS]
        ordered = np.sort(own)
        starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))[:len(own)]
        most = np.diff(np.append(starts, len(own))).max(initial=0)
        out[i] = [
            np.log1p(size), np.log1p(len(own)), size / n, len(starts) / n, (own[1:] == own[:-1]).sum() / n, *shares[:5],
            shares[5] * size / n, shares[6], most / n, (found > 0).sum() / min(size, 256),
        ]
    return out


class AdditiveModel:
    """Bin borders, one table for each feature and one for each chosen pair of features."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
        self.borders = [np.unique(np.quantile(x[:, j], quantiles)) for j in range(x.shape[1])] if len(x) else [np.zeros(0)] * len(FEATURES)
        self.tables = np.zeros((len(self.borders), BINS))
        self.pairs: list[tuple[int, int]] = []
        self.pair_tables = np.zeros((0, BINS * BINS))
        share = (y.sum() + 1) / (len(y) + 2)
        self.base = float(np.log(share / (1 - share)))
        if len(x):
            self._fit(self.bins(x), y)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(b, x[:, j], "right") for j, b in enumerate(self.borders)])

    def _fit(self, bins: np.ndarray, y: np.ndarray) -> None:
        total = np.full(len(y), self.base)
        for _ in range(ROUNDS):
            for j, own in enumerate(bins):
                step = RATE * _tree(*_errors(own, total, y, BINS))
                self.tables[j] += step
                total += step[own]
        cells = {(i, j): bins[i] * BINS + bins[j] for i, j in combinations(range(len(bins)), 2)}

        def promise(pair):  # how much of the remaining error the pair's cells explain
            error, weight = _errors(cells[pair], total, y, BINS * BINS)
            return float((error ** 2 / (weight + 1)).sum())

        self.pairs = sorted(cells, key=promise, reverse=True)[:PAIRS]
        self.pair_tables = np.zeros((len(self.pairs), BINS * BINS))
        for _ in range(ROUNDS // 3):
            for k, pair in enumerate(self.pairs):
                error, weight = (v.reshape(BINS, BINS) for v in _errors(cells[pair], total, y, BINS * BINS))
                # A shallow tree on two features: split the first one, then the second in each part.
                cut = _cut(error.sum(1), weight.sum(1))
                halves = [(slice(0, cut), cut), (slice(cut, BINS), BINS - cut)]
                step = np.concatenate([np.tile(_tree(error[h].sum(0), weight[h].sum(0), 2), (n, 1)) for h, n in halves])
                step = RATE * step.ravel()
                self.pair_tables[k] += step
                total += step[cells[pair]]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        bins, total = self.bins(x), np.full(len(x), self.base)
        for own, values in zip(bins, self.tables):
            total += values[own]
        for (i, j), values in zip(self.pairs, self.pair_tables):
            total += values[bins[i] * BINS + bins[j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _errors(bins: np.ndarray, total: np.ndarray, y: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per bin: sum of the errors of the present scores, and of their second derivatives."""
    p = 1 / (1 + np.exp(-total))
    return np.bincount(bins, y - p, n), np.bincount(bins, p * (1 - p), n)


def _cut(error: np.ndarray, weight: np.ndarray) -> int:
    """The bin at which a split explains most; 0 if none helps."""
    e, w = np.cumsum(error), np.cumsum(weight)
    gain = e[:-1] ** 2 / (w[:-1] + 1) + (e[-1] - e[:-1]) ** 2 / (w[-1] - w[:-1] + 1)
    best = int(gain.argmax())
    return best + 1 if gain[best] > e[-1] ** 2 / (w[-1] + 1) else 0


def _tree(error: np.ndarray, weight: np.ndarray, leaves: int = LEAVES) -> np.ndarray:
    """Leaf value of each bin in a tree with up to ``leaves`` leaves."""
    cut = _cut(error, weight) if leaves > 1 and len(error) > 1 else 0
    if cut == 0:
        return np.full(len(error), error.sum() / (weight.sum() + 1))
    return np.concatenate([_tree(error[:cut], weight[:cut], leaves - 1), _tree(error[cut:], weight[cut:], leaves - 1)])


def train(examples: DataFrame, seen: DataFrame, key: str = "doc_id", label: str = "label") -> AdditiveModel:
    """Fit on the rows of ``seen`` (key, ``features``) that have a 0/1 label in ``examples``.

    When there are more than about TRAINING_ROWS labels, a part of the keys chosen by hash is used,
    so what reaches the driver is bounded. Keys without a label, and null labels, are left out.
    """
    labels = examples.select(column(key).alias("k"), column(label).cast("double").alias("y")).dropna()
    parts = 1 + labels.count() // TRAINING_ROWS
    chosen = labels.filter(F.pmod(F.xxhash64("k"), F.lit(parts)) == 0)
    rows = seen.select(column(key).alias("k"), "features").join(chosen, "k").select("features", "y").toArrow()
    x = np.array(rows.column(0).to_pylist(), np.float32).reshape(-1, len(FEATURES))
    return AdditiveModel(x, rows.column(1).to_numpy().astype(float))


def text_features(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the numbers that describe each text, as ``features``; nothing else of a row is used."""

    def kernel(texts: pa.Array) -> list[pa.Array]:
        found = features_of(texts)
        ends = np.arange(len(found) + 1, dtype=np.int32) * len(FEATURES)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))]

    return with_columns_from_text(df, text, "features ARRAY<FLOAT>", kernel, keep)


def score(df: DataFrame, model: AdditiveModel) -> DataFrame:
    """Replace ``features`` by ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on).

    Every row gets a score, those of empty and null texts too; equal texts score alike.
    """
    from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

    from .common import without

    shared = df.sparkSession.sparkContext.broadcast(model)
    kept = without(df, ["score", "predicted"])
    at = kept.columns.index("features")
    fields = [f for f in kept.schema.fields if f.name != "features"]
    schema = StructType([*fields, StructField("score", DoubleType()), StructField("predicted", IntegerType())])

    def run(batches):
        for batch in batches:
            flat = batch.column(at).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
            found = shared.value.scores(flat)
            others = [c for i, c in enumerate(batch.columns) if i != at]
            yield pa.RecordBatch.from_arrays(
                [*others, pa.array(found), pa.array((found >= 0.5).astype(np.int32))], names=schema.names
            )

    return kept.mapInArrow(run, schema)


def held_out(key: str = "doc_id") -> Column:
    """Rows whose labels are never learned from: a fixed third of the keys."""
    return F.coalesce(remainder(key, 3) == 1, F.lit(False))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the quality score of its whole text."""
    seen = saved(text_features(table(spark, sf_dir, "documents"), keep=["doc_id"]), "features")
    labels = table(spark, sf_dir, "labels").filter(~held_out()).withColumnRenamed("quality", "label")
    return score(seen.withColumn("held_out", held_out()), train(labels, seen))
