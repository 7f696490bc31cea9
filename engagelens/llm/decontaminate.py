"""Benchmark decontamination: find documents that hold passages of benchmark items.

Each shard of documents gets a suffix array over its words: the places where a benchmark passage
can begin, sorted by the words that follow. Every suffix of every benchmark item is looked up
in it by binary search, which yields the verbatim matches and where they lie. The documents are
read once and never moved.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import column, saved, set_aside, table, utf8, with_columns_from_text
from .words import ALPHANUMERIC, fingerprints, runs

WINDOW = 10  # consecutive words of an item that make a match
BLOCK_BYTES = 16 << 20  # benchmark text that one pass over the documents looks for
_FILTER_BITS = 20
_FOUND = "n_words BIGINT, hit_spans ARRAY<STRUCT<first: INT, last: INT>>, item_ids ARRAY<STRING>, longest_match INT"


class ItemSuffixes:
    """The suffixes of benchmark items, as sorted keys to look up in a shard's suffix array."""

    def __init__(self, ids: list, texts: list, window: int = WINDOW):
        words, ends = fingerprints(*utf8(pa.array(texts, pa.string())), ALPHANUMERIC)
        sizes = np.diff(ends)
        self.window = window
        self.ids = np.array([None if i is None else str(i) for i in ids], object)
        self.vocabulary = np.unique(words)
        numbers = np.searchsorted(self.vocabulary, words).astype(np.uint32) + np.uint32(1)
        item = np.repeat(np.arange(len(sizes)), sizes)
        left = ends[item + 1] - np.arange(len(words))
        # A suffix counts if a whole window is left of it, or if it is a whole, shorter item.
        at = np.flatnonzero((left >= window) | (left == sizes[item]))
        depth = np.minimum(left[at], window)
        self.opening = int(min(3, depth.min(initial=3)))
        self.openings = _filter(runs(words, self.opening)[at] if len(at) else words)
        self.known = _filter(words)
        keys = _keys(numbers, at, at + depth, window)
        self.keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
        self.place, self.depth = at[first], depth[first]  # where each distinct suffix first stands
        pairs = np.unique(np.stack([which.ravel(), item[at]], 1), axis=0)
        self.items, self.items_from = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(self.keys) + 1))

    def find(self, words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (position, suffix) pairs where a document word begins a match, sorted by position."""
        none = np.zeros(0, np.int64)
        n = len(words) - self.opening + 1
        if n <= 0 or len(self.keys) == 0:
            return none, none
        numbers = np.zeros(len(words), np.uint32)
        known = np.flatnonzero(self.known[words >> np.uint64(64 - _FILTER_BITS)])
        place = np.minimum(np.searchsorted(self.vocabulary, words[known]), len(self.vocabulary) - 1)
        numbers[known] = np.where(self.vocabulary[place] == words[known], place + 1, 0)
        at = np.flatnonzero(numbers[:n])
        at = at[self.openings[runs(words, self.opening)[at] >> np.uint64(64 - _FILTER_BITS)]]
        if len(at) == 0:
            return none, none
        text_end = ends[np.searchsorted(ends, at, "right")]
        keys = _keys(numbers, at, np.minimum(at + self.window, text_end), self.window)
        order = np.argsort(keys, kind="stable")
        suffixes = keys[order]
        low = np.searchsorted(suffixes, self.keys)
        high = low.copy()
        whole = self.depth == self.window
        high[whole] = np.searchsorted(suffixes, self.keys[whole], "right")
        high[~whole] = np.searchsorted(suffixes, _after(self.keys[~whole], self.depth[~whole], self.window), "right")
        count = high - low
        suffix = np.repeat(np.arange(len(count)), count)
        position = at[order[np.arange(len(suffix)) + np.repeat(low - np.cumsum(count) + count, count)]]
        by_position = np.argsort(position, kind="stable")
        return position[by_position], suffix[by_position]


def _filter(values: np.ndarray) -> np.ndarray:
    bits = np.zeros(1 << _FILTER_BITS, bool)
    bits[values >> np.uint64(64 - _FILTER_BITS)] = True
    return bits


def _keys(numbers: np.ndarray, at: np.ndarray, stop: np.ndarray, window: int) -> np.ndarray:
    """The word numbers from each position up to its stop, as byte strings in the order of words."""
    steps = at[:, None] + np.arange(window)
    rows = np.where(steps < stop[:, None], numbers[np.minimum(steps, max(len(numbers) - 1, 0))], 0)
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * window}").ravel()


def _after(keys: np.ndarray, depth: np.ndarray, window: int) -> np.ndarray:
    """The last possible key that begins with the first ``depth`` words of each key."""
    rows = np.frombuffer(keys.tobytes(), np.uint8).reshape(len(keys), 4 * window).copy()
    rows[np.arange(4 * window) >= 4 * depth[:, None]] = 255
    return rows.view(f"S{4 * window}").ravel()


def _search(texts: pa.Array, items: ItemSuffixes) -> list[pa.Array]:
    words, ends = fingerprints(*utf8(texts), ALPHANUMERIC)
    position, suffix = items.find(words, ends)
    doc = np.searchsorted(ends, position, "right") - 1
    last = position + items.depth[suffix] if len(suffix) else position
    # Overlapping and touching matches of a document make one span.
    furthest = np.maximum.accumulate(last) if len(last) else last
    new = np.ones(len(position), bool)
    new[1:] = (position[1:] > furthest[:-1]) | (doc[1:] != doc[:-1])
    begins = np.flatnonzero(new)
    span_doc = doc[begins]
    span_last = np.maximum.reduceat(last, begins) if len(begins) else last
    spans = pa.StructArray.from_arrays(
        [pa.array(position[begins] - ends[span_doc], pa.int32()), pa.array(span_last - ends[span_doc], pa.int32())],
        names=["first", "last"],
    )
    span_ends = np.searchsorted(span_doc, np.arange(len(texts) + 1)).astype(np.int32)
    # A match goes on while the next word begins the item's next suffix.
    longest = np.zeros(len(texts), np.int32)
    if len(position):
        diagonal = items.place[suffix] - position
        order = np.lexsort((position, diagonal, doc))
        broken = np.ones(len(order), bool)
        broken[1:] = (np.diff(position[order]) != 1) | (np.diff(diagonal[order]) != 0) | (np.diff(doc[order]) != 0)
        heads = np.flatnonzero(broken)
        length = np.maximum.reduceat(last[order], heads) - position[order][heads]
        np.maximum.at(longest, doc[order][heads], length.astype(np.int32))
    found: list[list[str]] = [[] for _ in range(len(texts))]
    pairs = np.unique(doc * (len(items.keys) + 1) + suffix)
    for d, group in _groups(pairs // (len(items.keys) + 1), pairs % (len(items.keys) + 1)):
        own = np.unique(np.concatenate([items.items[items.items_from[s]:items.items_from[s + 1]] for s in group]))
        found[d] = sorted({i for i in items.ids[own] if i is not None})
    return [
        pa.array(np.diff(ends), pa.int64()), pa.ListArray.from_arrays(pa.array(span_ends), spans),
        pa.array(found, pa.list_(pa.string())), pa.array(longest),
    ]


def _groups(keys: np.ndarray, values: np.ndarray):
    borders = np.flatnonzero(np.diff(keys)) + 1
    for part, k in zip(np.split(values, borders), keys[np.concatenate(([0], borders))] if len(keys) else []):
        yield int(k), part


def find_benchmark_passages(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = WINDOW, keep: list[str] | None = None,
) -> DataFrame:
    """Add to each document where it repeats ``window`` words in a row of a benchmark item.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z in lower case. An
    item of fewer words counts as one passage. New columns: ``n_words``; ``hit_spans``, the
    repeated word ranges (``last`` is the word after the range); ``item_ids``, the items found, as
    sorted text; and ``longest_match``, the words of the longest verbatim match with the place
    where its passages first stand in the benchmark. Documents and items without words match
    nothing; items without an id are found but not listed; repeated documents get equal results.

    The items are searched in blocks of bounded size, one pass over the documents for each.
    """
    keep = docs.columns if keep is None else keep
    usable = items.select(column(item_id).alias("id"), column(item_text).alias("text")).filter("text is not null")
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    context, found = docs.sparkSession.sparkContext, None
    for block in range(blocks):
        rows = usable.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        shared = context.broadcast(ItemSuffixes([r.id for r in rows], [r.text for r in rows], window))
        if found is None:
            found = with_columns_from_text(docs, text, _FOUND, lambda t, b=shared: _search(t, b.value), keep=[*dict.fromkeys([*keep, *([text] if blocks > 1 else [])])])
            continue
        earlier = saved(found.withColumnsRenamed({c: f"_{c}" for c in ("hit_spans", "item_ids", "longest_match")}), "passages")
        found = with_columns_from_text(earlier, text, _FOUND, lambda t, b=shared: _search(t, b.value))
        found = found.withColumns({
            "hit_spans": _merged(F.concat("_hit_spans", "hit_spans")),
            "item_ids": F.array_sort(F.array_union("_item_ids", "item_ids")),
            "longest_match": F.greatest("_longest_match", "longest_match"),
        }).drop("_hit_spans", "_item_ids", "_longest_match")
    return found if text in keep else found.drop(text)


def _merged(spans):
    """Word ranges with overlapping and touching ones joined."""
    empty = F.array().cast("array<struct<first:int,last:int>>")

    def add(done, span):
        top = F.element_at(done, -1)
        joined = F.struct(top["first"].alias("first"), F.greatest(top["last"], span["last"]).alias("last"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["last"] >= span["first"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))
                      ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), empty, add)


def without_benchmark_passages(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The documents that repeat no passage of a benchmark item, with their own columns."""
    renamed, own_columns = set_aside(docs, [text])
    return find_benchmark_passages(renamed, items, text).filter(F.size("hit_spans") == 0).select(*own_columns)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words inside benchmark passages and the items they come from."""
    docs, items = table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark")
    found = find_benchmark_passages(docs, items, keep=["doc_id"])
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"), "longest_match", "hit_spans",
    )
