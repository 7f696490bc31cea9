"""Near-duplicate documents: MinHash bands, signature checks and confirmed links.

A document is the set of its word shingles. Universal hash functions give each set a signature
of minima; sets that agree on all minima of a band become candidates. Their whole signatures
drop most chance meetings, and the rest is confirmed on the full sets. Components of confirmed
links are the groups of near copies.

Documents with equal sets count as one from the start. A large candidate group is split into
blocks, and its smallest document joins each of them; that settles a group of near copies. Only
members that stay apart from the main part of their group then meet all others, block by block.
A block reports no more links than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import column, saved, slices, table, utf8, with_columns_from_text
from .components import connected_components
from .words import SPACED, fingerprints, mix, runs

BANDS, ROWS = 24, 6  # misses a pair of similarity 0.85 once in 80,000, one of 0.8 once in 1,500
BLOCK = 512  # members of a candidate group that are compared at a time
TEXT_BYTES = 1 << 19  # text whose shingles a task holds at a time when it computes signatures
FILTER_BITS = 1 << 25  # 4 MB; with more candidates than that, more texts are moved in vain
SIGNATURE_SLACK = 0.13  # over four standard deviations of a similarity estimated from a signature
_random = np.random.default_rng(5)
_FACTORS = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_OFFSETS = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
_SKETCH = "n_shingles BIGINT, set_a BIGINT, set_b BIGINT, bands ARRAY<BIGINT>, signature BINARY"


def shingle_sets(texts: pa.Array, shingle: int) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted; fewer words make one shingle, none an empty set."""
    words, ends = fingerprints(*utf8(texts), SPACED)
    out = []
    for first, last in zip(ends[:-1], ends[1:]):
        found = np.sort(runs(words[first:last], max(1, min(shingle, last - first))))
        out.append(found[np.append(True, found[1:] != found[:-1])] if len(found) else found)
    return out


def _sketches(texts: pa.Array, shingle: int) -> list[pa.Array]:
    sets = shingle_sets(texts, shingle)
    sizes = np.array([len(s) for s in sets], np.int64)
    filled = np.flatnonzero(sizes)
    minima = np.zeros((len(sets), BANDS * ROWS), np.uint32)
    totals = np.zeros((2, len(sets)), np.uint64)
    if len(filled):
        every = np.concatenate(sets)
        starts = (np.cumsum(sizes) - sizes)[filled]
        totals[0, filled] = np.add.reduceat(every, starts)
        totals[1, filled] = np.add.reduceat(mix(every), starts)
        short = (every >> np.uint64(32)).astype(np.uint32)
        for k, (factor, offset) in enumerate(zip(_FACTORS, _OFFSETS)):
            minima[filled, k] = np.minimum.reduceat(short * factor + offset, starts)
    keys = np.zeros((len(sets), BANDS), np.uint64)
    for row in range(ROWS):
        keys = mix(keys + minima[:, row::ROWS] + np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    signature = minima.astype(np.uint8)  # the low bits: the high ones of a large set's minima are all zero
    offsets = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS)
    return [
        pa.array(sizes), pa.array(totals[0].view(np.int64)), pa.array(totals[1].view(np.int64)),
        pa.ListArray.from_arrays(offsets, pa.array(keys.ravel().view(np.int64))),
        pa.array([row.tobytes() for row in signature], pa.binary()),
    ]


def _groups(batches: Iterator[pa.RecordBatch], read) -> Iterator[tuple[np.ndarray, list]]:
    """Members (ids and what ``read`` makes of a batch) of each run of equal keys in sorted batches."""
    key, ids, values = None, [], []
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        own_ids, own = batch.column(1).to_numpy(zero_copy_only=False), read(batch.column(2))
        borders = np.flatnonzero(np.diff(keys)) + 1
        for first, last in zip([0, *borders], [*borders, len(keys)]):
            if first == last:
                continue
            if keys[first] != key and ids:
                yield np.concatenate(ids), values
                ids, values = [], []
            key = keys[first]
            ids.append(own_ids[first:last])
            values = values + own[first:last]
    if ids:
        yield np.concatenate(ids), values


def _parts(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first member that each member can reach."""
    part = np.full(len(linked), -1)
    for start in range(len(linked)):
        if part[start] < 0:
            part[start], front = start, np.array([start])
            while len(front):
                front = np.flatnonzero(linked[front].any(0) & (part < 0))
                part[front] = start
    return part


def _alike_signatures(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """From groups that share a band, the parts whose signatures agree well enough."""
    def read(signatures):
        return [np.frombuffer(s, np.uint8) for s in signatures.to_pylist()]

    def found():
        for ids, signatures in _groups(batches, read):
            ids, first = np.unique(ids, return_index=True)
            rows = np.stack([signatures[i] for i in first])
            if len(ids) <= 32:
                same = (rows[:, None] == rows[None]).sum(2)
            else:
                same = np.zeros((len(ids), len(ids)), np.int16)
                for part in rows.T:
                    same += part[:, None] == part[None]
            part = _parts(same >= least * rows.shape[1])
            order = np.argsort(part, kind="stable")
            for members in np.split(ids[order], np.flatnonzero(np.diff(part[order])) + 1):
                if len(members) > 1:
                    yield members

    for members in found():
        name = np.add.reduce(mix(members.astype(np.uint64) + np.uint64(1))).astype(np.uint64)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name]).view(pa.int64()), pa.array([members.tolist()], pa.list_(pa.int64()))], names=["part", "members"]
        )


def _confirmed_links(batches: Iterator[pa.RecordBatch], shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links that hold on the full sets; of each connected part, those to its first member."""
    parts = (part for batch in batches for part in slices(batch, 2))
    for ids, sets in _groups(parts, lambda texts: shingle_sets(texts, shingle)):
        sizes = np.array([len(s) for s in sets])
        _, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        shared = count[number] > 1
        place = np.cumsum(count > 1) - 1
        owner, number = owner[shared], place[number[shared]]
        common = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(number, kind="stable")
        owner, number = owner[order], number[order]
        step = 4096
        for start in range(0, int(number[-1]) + 1 if len(number) else 0, step):
            first, last = np.searchsorted(number, [start, start + step])
            held = np.zeros((len(sets), step), np.float32)
            held[owner[first:last], number[first:last] - start] = 1
            common += held @ held.T
        common = common.astype(np.int64)
        part = _parts(100 * common >= percent * (sizes[:, None] + sizes - common))
        linked = np.flatnonzero(part != np.arange(len(part)))
        if len(linked):
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[part[linked]])], names=["a", "b"])


def _among(known: DataFrame, own: str, other: str) -> Column:
    """Whether ``other`` may be among the values of ``own``: true for all that are, and for few others.

    It looks at one of a fixed number of bits, so that rows can be left out before a join moves them.
    """
    bit = F.pmod(F.xxhash64(own), F.lit(FILTER_BITS))
    words = known.select(F.shiftright(bit, 6).alias("word"), (bit % 64).cast("int").alias("bit")).groupBy("word")
    found = words.agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()
    shared = known.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def is_set(at: pd.Series) -> pd.Series:
        return pd.Series((shared.value[at.to_numpy() >> 6] >> (at.to_numpy() & 63) & 1).astype(bool))

    return is_set(F.pmod(F.xxhash64(other), F.lit(FILTER_BITS)))


def _links(met: DataFrame, classes: DataFrame, source: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) among the nodes of each meeting, enough to connect all that belong together."""
    # Members that meet in several bands are compared once, so few signatures travel.
    members = met.groupBy("meeting").agg(F.sort_array(F.collect_set("node")).alias("members")).filter(F.size("members") > 1)
    met = members.select("members").distinct().select(F.xxhash64("members").alias("meeting"), F.explode("members").alias("node"))
    signed = met.join(classes.select("node", "signature"), "node").select("meeting", "node", "signature")
    least = percent / 100 - SIGNATURE_SLACK
    alike = signed.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(
        lambda batches: _alike_signatures(batches, least), "part BIGINT, members ARRAY<BIGINT>"
    )
    candidates = alike.groupBy("part").agg(F.first("members").alias("members")).select("part", F.explode("members").alias("node"))
    candidates = saved(candidates, "candidates")
    texts = source.filter(_among(candidates, "node", "doc_id"))
    compared = candidates.join(texts, F.col("node") == F.col("doc_id")).select("part", "node", "text")
    return compared.repartition("part").sortWithinPartitions("part").mapInArrow(
        lambda batches: _confirmed_links(batches, shingle, percent), "a BIGINT, b BIGINT"
    )


def _block(count: str, seed: int) -> tuple[Column, Column]:
    """How many blocks a number of members needs, and the block of a node among them."""
    blocks = F.ceil(F.col(count) / BLOCK).cast("int")
    return blocks, F.pmod(F.xxhash64("node", F.lit(seed)), blocks).cast("int")


def _every(blocks: Column) -> Column:
    return F.sequence(F.lit(0), blocks - 1)


def _meetings_left(banded: DataFrame, groups: DataFrame) -> DataFrame:
    """Meetings of the members of large bands that are not yet connected with the band's main part."""
    placed = banded.filter(F.col("n") > BLOCK).join(groups, "node", "left").select("band", "n", "node", F.coalesce("component", "node").alias("component"))
    parts = placed.groupBy("band", "n", "component").agg(F.count("node").alias("size"))
    main = parts.groupBy("band", "n").agg(F.max(F.struct("size", "component")).alias("main")).filter("main.size < n")
    main = main.select("band", F.col("main.component").alias("main"), (F.col("n") - F.col("main.size")).alias("apart"))
    blocks, own = _block("n", 0)
    blocks_apart, own_apart = _block("apart", 1)
    # Each block of members apart meets each block of the whole band, which holds them as well.
    met = F.transform(_every(blocks_apart), lambda i: F.struct(i.alias("i"), own.alias("j")))
    met_apart = F.transform(_every(blocks), lambda j: F.struct(own_apart.alias("i"), j.alias("j")))
    all_met = F.when(F.col("component") == F.col("main"), met).otherwise(F.array_union(met, met_apart))
    return placed.join(main, "band").select("node", "band", F.explode(all_met).alias("pair")).select("node", F.xxhash64("band", "pair.i", "pair.j").alias("meeting"))


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their shingle sets overlap by ``percent`` of their union or more. The
    component is named after the smallest id in it, and that document is the one kept. Words are
    separated by ASCII white space, with A-Z in lower case; a shorter text is one shingle, and a
    null or blank one has none and is linked with nothing. Rows with the same id are one document.
    A row without an id stands alone: its component is null and it is kept.
    """
    source = docs.select(column(doc_id).cast("long").alias("doc_id"), column(text).alias("text"))
    sketched = saved(with_columns_from_text(source, "text", _SKETCH, lambda t: _sketches(t, shingle), ["doc_id"], TEXT_BYTES), "sketches")
    known = sketched.filter("doc_id is not null and n_shingles > 0")
    same = ["n_shingles", "set_a", "set_b"]
    classes = saved(known.groupBy(*same).agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("signature").alias("signature")), "classes")

    # Bands shared by several nodes, with the smallest of them.
    banded = classes.select("node", F.explode("bands").alias("band"))
    crowded = banded.groupBy("band").agg(F.count("node").alias("n"), F.min("node").alias("lowest")).filter("n > 1")
    banded = saved(banded.join(crowded, "band"), "bands")
    blocks, own = _block("n", 0)
    met = F.when(F.col("node") == F.col("lowest"), _every(blocks)).otherwise(F.array(own))
    met = banded.select("node", "band", F.explode(met).alias("block")).select("node", F.xxhash64("band", "block").alias("meeting"))
    groups = connected_components(_links(met, classes, source, shingle, percent))
    if not banded.filter(F.col("n") > BLOCK).isEmpty():
        links = _links(_meetings_left(banded, groups), classes, source, shingle, percent)
        groups = connected_components(groups.toDF("a", "b").union(links))
    named = classes.join(groups, "node", "left")
    named = named.select(*same, F.coalesce("component", "node").alias("component_id"))
    out = sketched.select("doc_id", *same).join(named, same, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents but for near copies of one with a smaller id, with their own columns."""
    dropped = near_duplicate_groups(docs, doc_id, text).filter("not kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, column(doc_id) == F.col("_dropped"), "left_anti")


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its group of near copies, by three-word shingles that overlap by 85 percent."""
    return near_duplicate_groups(table(spark, sf_dir, "documents"), shingle=3, percent=85)
