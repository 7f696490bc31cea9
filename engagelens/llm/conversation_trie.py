"""Prefix trie of conversations: which openings are shared, by how many, and what that could save.

Conversations are sorted by their turns and cut into shards of neighbours, so that conversations with the same
opening stand together, however many there are. Each shard becomes a double-array trie: a node is a slot, and
the child for turn ``c`` of the node in slot ``s`` stands in slot ``base[s] + c``, where ``check`` names ``s``. The
codes ``c`` are dense within the shard. Walking the conversations through the arrays counts each node's
conversations.

Neighbouring shards can only share nodes on the way to a shard's first or last conversation. These few border
nodes are added up over all shards; every other node is complete where it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import number_rows
from .common import column, saved

SHARD_TURNS = 50_000  # turns of a shard; a longer conversation is a shard of its own
NO_ENDS = sha256(b"").hexdigest()
_TOTALS = "conv_id BIGINT, n_convs BIGINT, n_children BIGINT, n_leaves BIGINT, saved_tokens BIGINT"
_SLOT = f"base INT, parent INT, depth INT, {_TOTALS}, parent_conv_id BIGINT, ends_sha256 STRING, border INT"
_STEP = f"key BINARY, above BINARY, depth INT, once BOOLEAN, before BIGINT, bytes BIGINT, {_TOTALS}, ends STRING"
_TRIE = f"slots ARRAY<STRUCT<{_SLOT}>>, first ARRAY<STRUCT<{_STEP}>>, last ARRAY<STRUCT<{_STEP}>>"


def turn_lists(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Each conversation's turns in order, as fingerprints: ``(conv_id, turns ARRAY<STRUCT<a, b, bytes>>)``.

    Null turn numbers come first; turns with equal numbers follow their roles and then their fingerprints.
    A null role or text counts as empty. Rows without a conversation id belong to no conversation.
    """
    said = [F.coalesce(column(c).cast("string"), F.lit("")) for c in (role, text)]
    turns = rows.filter(column(conv_id).isNotNull()).select(column(conv_id).cast("long").alias("conv_id"), F.struct(
        column(turn).alias("turn"), said[0].alias("role"), F.xxhash64(*said).alias("a"),
        F.xxhash64(F.lit(1), *reversed(said)).alias("b"), F.octet_length(said[1]).alias("bytes")).alias("turn"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.withColumn("turns", F.transform("turns", lambda t: F.struct(t["a"], t["b"], t["bytes"])))


def _turn_codes(a: np.ndarray, b: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, int]:
    """Dense codes of equal turns, counted level by level so that siblings get neighbouring codes."""
    order = np.lexsort((b, a))
    new = np.append(True, (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0))[:len(order)]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    by_level = np.argsort(depth, kind="stable")
    _, met = np.unique(group[by_level], return_index=True)
    code = np.empty(len(met), np.int64)
    code[np.argsort(met)] = np.arange(len(met))
    return code[group], len(met)


class DoubleArray:
    """The packed arrays of a trie. Slot 0 is the root; ``check`` is -1 in open slots."""

    def __init__(self, codes: int):
        self.codes, self.end = codes, 1  # no slot from end on is taken
        self.base, self.check = np.zeros(2 * codes + 64, np.int64), np.full(2 * codes + 64, -1, np.int64)
        self.check[0] = 0

    def _grow(self, more: int) -> None:
        missing = self.end + more - len(self.check)
        if missing > 0:
            missing = max(missing, len(self.check))
            self.base = np.append(self.base, np.zeros(missing, np.int64))
            self.check = np.append(self.check, np.full(missing, -1, np.int64))

    def _open(self, wanted: int) -> np.ndarray:
        """Open slots among the latest ones, then slots from the end on: as many as wanted."""
        latest = max(1, self.end - 4 * wanted - 256)
        gaps = latest + np.flatnonzero(self.check[latest:self.end] < 0)[:wanted]
        return np.append(gaps, self.end + np.arange(wanted - len(gaps)))

    def add_children(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Add the given children, sorted by parent and code, of nodes that have none yet."""
        starts = np.flatnonzero(np.append(True, np.diff(parents) != 0))
        counts = np.diff(np.append(starts, len(parents)))
        for first, count in zip(starts[counts > 1], counts[counts > 1]):
            self._grow(self.codes + 1)
            own = codes[first:first + count]
            bases = np.append(self._open(16), self.end) - own[0]
            base = next(base for base in bases if (self.check[base + own] < 0).all())
            self.base[parents[first]], self.check[base + own] = base, parents[first]
            self.end = max(self.end, base + own[-1] + 1)
        alone = starts[counts == 1]
        if len(alone):
            self._grow(len(alone))
            slots = self._open(len(alone))
            self.base[parents[alone]], self.check[slots] = slots - codes[alone], parents[alone]
            self.end = max(self.end, int(slots[-1]) + 1)


def _way(trie: DoubleArray, slot: int) -> list[int]:
    """Slots from the root to a node."""
    way = [slot]
    while way[-1]:
        way.append(int(trie.check[way[-1]]))
    return way[::-1]


def _shard(conv: np.ndarray, ends: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
    """The trie of some conversations, sorted by their turns and ids; ``ends`` are the offsets of their turns."""
    lengths = np.diff(ends)
    codes, n_codes = _turn_codes(a, b, np.arange(len(a)) - np.repeat(ends[:-1], lengths))
    trie, at = DoubleArray(n_codes), np.zeros(len(conv), np.int64)
    levels = [(np.zeros(1, np.int64), conv.min(keepdims=True), np.array([len(conv)]), np.zeros(1, np.int64))]
    for depth in range(lengths.max()):
        going = np.flatnonzero(lengths > depth)
        turn = ends[going] + depth
        order = np.argsort(at[going] * n_codes + codes[turn], kind="stable")
        going, turn = going[order], turn[order]
        edge = at[going] * n_codes + codes[turn]
        new = np.flatnonzero(np.append(True, np.diff(edge) != 0))
        trie.add_children(at[going[new]], codes[turn[new]])
        at[going] = trie.base[at[going]] + codes[turn]
        levels.append((at[going[new]], np.minimum.reduceat(conv[going], new), np.diff(np.append(new, len(going))), size[turn[new]]))
    slots, lowest, count, held = (np.concatenate(part) for part in zip(*levels))
    columns = np.zeros((6, trie.end), np.int64)
    depths, convs, n_convs, n_bytes, leaves, saved_tokens = columns
    depths[slots] = np.repeat(np.arange(len(levels)), [len(level[0]) for level in levels])
    convs[slots], n_convs[slots], n_bytes[slots] = lowest, count, held
    check = trie.check[:trie.end]
    children = np.bincount(check[slots[1:]], minlength=trie.end)
    leaves[slots] = children[slots] == 0
    saved_tokens[slots] = (count - 1) * held
    for own, *_ in levels[:0:-1]:
        np.add.at(leaves, check[own], leaves[own])
        np.add.at(saved_tokens, check[own], saved_tokens[own])

    first, last = _way(trie, int(at[0])), _way(trie, int(at[-1]))
    border = np.zeros(trie.end, np.int64)
    border[slots[1:]] = np.where(np.isin(check[slots[1:]], first), 1, np.where(np.isin(check[slots[1:]], last), 2, 0))
    border[first + last] = -1
    digests, open_ends = np.full(trie.end, NO_ENDS, object), {}
    groups = np.flatnonzero(np.append(True, np.diff(at) != 0))
    for start, stop in zip(groups, [*groups[1:], len(at)]):
        members = ",".join(map(str, conv[start:stop].tolist()))
        if border[at[start]] < 0:
            open_ends[int(at[start])] = members
        else:
            digests[at[start]] = sha256(members.encode()).hexdigest()

    def steps(way: list[int], row: int, passed: list[int]) -> list[dict]:
        name, found, before = blake2b(digest_size=16), [], 0
        for depth, slot in enumerate(way):
            above = name.digest() if depth else None
            if depth:
                turn = ends[row] + depth - 1
                name.update(a[turn].tobytes() + b[turn].tobytes())
            found.append({
                "key": name.digest(), "above": above, "depth": depth, "once": slot not in passed, "before": before,
                "bytes": int(n_bytes[slot]), "conv_id": int(convs[slot]), "n_convs": int(n_convs[slot]),
                "n_children": int(children[slot]), "n_leaves": int(leaves[slot]), "saved_tokens": int(saved_tokens[slot]),
                "ends": open_ends.get(slot) if slot not in passed else None,
            })
            before += int(n_bytes[slot])
        return found

    fields = [trie.base[:trie.end], check, depths, convs, n_convs, children, leaves, saved_tokens, convs[np.maximum(check, 0)], digests, border]
    row = pa.StructArray.from_arrays([pa.array(f, field.type) for f, field in zip(fields, _SLOTS)], fields=_SLOTS)
    ways = [pa.array([steps(first, 0, [])], pa.list_(_STEPS)), pa.array([steps(last, len(conv) - 1, first)], pa.list_(_STEPS))]
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, trie.end], row), *ways], names=["slots", "first", "last"])


def _arrow_fields(ddl: str) -> list[pa.Field]:
    kinds = {"INT": pa.int32(), "BIGINT": pa.int64(), "STRING": pa.string(), "BINARY": pa.binary(), "BOOLEAN": pa.bool_()}
    return [pa.field(name, kinds[kind]) for name, kind in (part.split() for part in ddl.split(", "))]


_SLOTS, _STEPS = _arrow_fields(_SLOT), pa.struct(_arrow_fields(_STEP))


def _shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Tries of consecutive conversations, with up to so many turns each."""
    for batch in batches:
        turns = batch.column(1)
        offsets = turns.offsets.to_numpy().astype(np.int64)
        load = (offsets[1:] - offsets[0] + np.arange(1, len(offsets))) // most
        cuts = [0, *(np.flatnonzero(np.diff(load)) + 1), batch.num_rows]
        conv = batch.column(0).to_numpy()
        fields = [turns.values.field(k).to_numpy(zero_copy_only=False) for k in range(3)]
        for start, stop in zip(cuts, cuts[1:]):
            if stop > start:
                own = slice(offsets[start], offsets[stop])
                yield _shard(conv[start:stop], offsets[start:stop + 1] - offsets[start], *(f[own] for f in fields))


def _joined_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each node's comma-joined ids, from parts sorted by node and shard."""
    key, digest = None, None
    for batch in batches:
        for own, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if own == key:
                digest.update(b"," + part.encode())
                continue
            if digest:
                yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]})
            key, digest = own, sha256(part.encode())
    if digest:
        yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]})


def build_tries(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The stored tries of ``(conv_id, turns)`` rows, one row per shard, numbered in order by ``shard``.

    ``slots`` are the packed arrays with each node's figures within the shard; ``first`` and ``last`` are the
    border nodes on the way to its first and last conversation.
    """
    lists = saved(conversations.select("conv_id", "turns"), "turn-lists")
    ordered = lists.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    tries = ordered.mapInArrow(lambda batches: _shards(batches, shard_turns), _TRIE)
    return saved(tries.withColumn("shard", F.monotonically_increasing_id()), "tries")


def prefix_nodes(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Every distinct opening of the conversations, from the empty one on, with what depends on it.

    Takes ``(conv_id, turns)`` rows as :func:`turn_lists` gives them, one per conversation. Returns per node:
    ``conv_id`` (smallest of the conversations that start with it), ``depth`` (its turns), ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself included),
    ``saved_tokens`` (bytes that need not be processed again in its subtree, as every turn is needed once) and
    ``ends_sha256`` (digest of the ids of the conversations that end there, ascending and comma-joined).

    Equal conversations end in one node, and one without turns ends in the root. Without any conversation there
    is no node. A conversation is held whole by one task, as 20 bytes a turn.
    """
    tries = build_tries(conversations, shard_turns)
    borders = number_rows(tries.select("shard", "first", "last"), [], ["shard"])
    steps = borders.select("shard", F.explode(F.concat("first", F.filter("last", lambda s: s["once"]))).alias("s")).select("shard", "s.*")
    totals = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    named = ["key", "above", "depth", "conv_id", *totals]

    # Nodes on the way to the end of one shard and to the start of the next were counted in both.
    following = borders.select((F.col("position") - 1).alias("position"), F.col("first").alias("next"))
    both = borders.select("position", "last").join(following, "position").withColumn(
        "common", F.size(F.filter(F.zip_with("last", "next", lambda x, y: x["key"] == y["key"]), lambda same: same)))
    deepest = F.element_at("last", F.col("common"))
    both = both.withColumn("read", deepest["before"] + deepest["bytes"]).withColumn("ended", F.size("last") == F.col("common"))
    twice = both.select("common", "read", "ended", F.explode(F.slice("last", 1, F.col("common"))).alias("s")).select(
        "s.key", "s.above", "s.depth", "s.conv_id", F.lit(0).cast("long").alias("n_convs"),
        F.when(F.col("s.depth") < F.col("common") - 1, -1).otherwise(0).cast("long").alias("n_children"),
        F.when(F.col("ended"), -1).otherwise(0).cast("long").alias("n_leaves"),
        (F.col("read") - F.col("s.before")).alias("saved_tokens"))
    merged = steps.select(*named).unionByName(twice).groupBy("key", "above", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(t).alias(t) for t in totals])
    merged = saved(merged, "border-nodes")

    parts = steps.filter(F.col("ends").isNotNull()).select("key", "ends", "shard")
    ends = parts.repartition("key").sortWithinPartitions("key", "shard").mapInArrow(_joined_ends, "key BINARY, ends_sha256 STRING")
    parents = merged.select(F.col("key").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", *totals, "ends_sha256"]
    shared = merged.join(ends, "key", "left").join(parents, "above", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))).select(*columns)

    # The other nodes are complete; those below a border node learn its smallest conversation.
    ways = borders.select("shard", F.explode(F.concat(*[
        F.transform(side, lambda s: F.struct(F.lit(k).alias("side"), s["depth"].alias("depth"), s["key"].alias("key")))
        for k, side in enumerate(("first", "last"))])).alias("s")).select("shard", "s.*")
    ways = ways.join(merged.select("key", "conv_id"), "key").groupBy("shard").agg(*[
        F.sort_array(F.collect_list(F.when(F.col("side") == k, F.struct("depth", "conv_id")))).alias(f"way{k}") for k in (0, 1)])

    def node(s):
        parent = F.when(s["border"] == 1, F.get("way0", s["depth"] - 1)["conv_id"]).when(
            s["border"] == 2, F.get("way1", s["depth"] - 1)["conv_id"]).otherwise(s["parent_conv_id"])
        return F.struct(*[(parent if c == "parent_conv_id" else s[c]).alias(c) for c in columns])

    inner = F.filter("slots", lambda s: (s["parent"] >= 0) & (s["border"] >= 0))
    complete = tries.select("shard", "slots").join(ways, "shard").select(F.inline(F.transform(inner, node)))
    return shared.unionByName(complete)
