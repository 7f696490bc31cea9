"""Merkle manifest of a dataset: one root digest over all documents, and a short proof for each.

The documents of a source are the leaves of its tree, in the order of their ids. Three neighbouring
nodes at a time are hashed into one until a single node is left, and the sources' nodes are the leaves
of one more tree, whose top is the root. A document's proof lists the neighbours it was hashed with, so
the document can be checked against the root without reading any other.

Trees are stored in blocks of up to eight levels. Within a block the nodes stand in van Emde Boas order:
the upper half of the levels first, then each subtree below it, both laid out the same way. The nodes that
a proof visits thus lie in few runs of memory, whatever the size of a cache line. The tops of the blocks
are the leaves of the next tier of blocks.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import number_rows
from .common import column, saved

RUN = 3  # neighbouring nodes that are hashed into one
HEIGHT = 8  # levels of hashing in a full stored block
_BLOCK = "tree STRING, block BIGINT, n BIGINT, held INT, height INT, top STRING, nodes BINARY"
_PROOF = "ARRAY<STRUCT<left: STRING, right: STRING>>"


def digest_of(*fields: str) -> Column:
    """SHA-256 over columns, each written as its length in bytes and its text, or as ``-`` if null."""
    texts = [column(f).cast("string") for f in fields]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def tree_size(levels: int) -> int:
    """Nodes of a full tree with so many levels."""
    return (RUN ** levels - 1) // (RUN - 1)


def addresses(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Places, in van Emde Boas order, of the nodes ``index`` at a depth (0: the top) of a full tree."""
    at = np.zeros(len(index), np.int64)
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
            continue
        leaves = RUN ** (depth - upper)  # of the lower tree, at this depth
        at += tree_size(upper) + index // leaves * tree_size(levels - upper)
        index, depth, levels = index % leaves, depth - upper, levels - upper
    return at


def _hashed(level: np.ndarray) -> np.ndarray:
    """The next level of digests: one for every run of neighbours, the last run possibly shorter."""
    data, step = level.tobytes(), 64 * RUN
    return np.array([sha256(data[i:i + step]).hexdigest() for i in range(0, len(data), step)], "S64")


def _build(leaves: pa.Table, most: int) -> pa.Table:
    """One stored block from its leaves (``tree``, ``block``, ``position``, ``n``, ``digest``).

    A tree with a single block only has the levels it needs, otherwise all blocks have the most.
    """
    leaves = leaves.sort_by("position")
    n, held = leaves["n"][0].as_py(), leaves.num_rows
    height = next((h for h in range(most) if RUN ** h >= n), most)
    nodes, level = np.zeros(tree_size(height + 1), "S64"), np.array(leaves["digest"].to_pylist(), "S64")
    for depth in range(height, -1, -1):
        nodes[addresses(height + 1, depth, np.arange(len(level)))] = level
        if depth:
            level = _hashed(level)
    row = {"tree": leaves["tree"][0].as_py(), "block": leaves["block"][0].as_py(), "n": n, "held": held,
           "height": height, "top": level[0].decode(), "nodes": nodes.tobytes()}
    return pa.Table.from_pylist([row], _ARROW_BLOCK)


_ARROW_BLOCK = pa.schema([
    ("tree", pa.string()), ("block", pa.int64()), ("n", pa.int64()), ("held", pa.int32()), ("height", pa.int32()),
    ("top", pa.string()), ("nodes", pa.binary()),
])


def tiers_of(leaves: DataFrame, height: int = HEIGHT) -> list[DataFrame]:
    """Stored blocks over ``(tree, position, n, digest)`` rows, tier by tier, until each tree has one top."""
    tiers, span = [], RUN ** height
    while True:
        located = leaves.select("tree", "position", "n", "digest", F.expr(f"position div {span}").alias("block"))
        tiers.append(saved(located.groupBy("tree", "block").applyInArrow(lambda own: _build(own, height), _BLOCK), f"manifest-tier-{len(tiers)}"))
        unfinished = tiers[-1].filter(F.col("n") > span)
        if unfinished.isEmpty():
            return tiers
        count = F.expr(f"(n + {span - 1}) div {span}")
        leaves = unfinished.select("tree", F.col("block").alias("position"), count.alias("n"), F.col("top").alias("digest"))


def tops_of(tiers: list[DataFrame], height: int = HEIGHT) -> DataFrame:
    """The last remaining node of every tree: ``(tree, digest)``."""
    done = [t.filter(F.col("n") <= RUN ** height).select("tree", F.col("top").alias("digest")) for t in tiers]
    return reduce(DataFrame.unionAll, done)


def _neighbours(nodes: bytes, held: int, height: int, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Digests left and right of the way from some leaves to the top of a block, one column per level."""
    stored = np.frombuffer(nodes, "S64")
    sides = np.zeros((2, len(leaves), height, RUN - 1), "S64")
    index, width = leaves, held
    for level in range(height):
        slot, first = index % RUN, index - index % RUN
        for k in range(RUN):
            there = np.minimum(first + k, width - 1)
            found = np.where(first + k < width, stored[addresses(height + 1, height - level, there)], b"")
            before, after = np.flatnonzero(slot > k), np.flatnonzero(slot < k)
            sides[0, before, level, np.full(len(before), k)] = found[before]
            sides[1, after, level, k - slot[after] - 1] = found[after]
        index, width = index // RUN, -(-width // RUN)
    joined = sides.view(f"S{64 * (RUN - 1)}")[..., 0]
    return joined[0], joined[1]


def _with_proofs(rows: pa.Table, block: pa.Table, height: int) -> pa.Table:
    """The rows of one block with their proofs: the way through the block, then the block's own proof."""
    stored = block.to_pylist()[0]
    leaves = rows["position"].to_numpy() - stored["block"] * RUN ** height
    own = _neighbours(stored["nodes"], stored["held"], stored["height"], leaves)
    sides = []
    for side, name in zip(own, ("left", "right")):
        above = np.array([step[name] for step in stored["above"]], side.dtype)
        every = np.concatenate([side, np.broadcast_to(above, (len(leaves), len(above)))], axis=1)
        sides.append(pa.array(every.ravel()).cast(pa.string()))
    ends = pa.array(np.arange(len(leaves) + 1, dtype=np.int32) * every.shape[1])
    rows = rows.append_column("proof", pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, ["left", "right"])))
    for name in ("subroot", "root"):
        rows = rows.append_column(name, pa.array([stored[name]] * len(leaves), pa.string()))
    return rows


def proofs_from(tiers: list[DataFrame], rows: DataFrame, above: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Add ``proof``, ``subroot`` and ``root`` to rows that name a leaf by ``tree`` and ``position``.

    ``above`` holds for each ``tree`` its own proof (``above``), which ends the proofs of its leaves, and
    the ``subroot`` and ``root`` to hand on.
    """
    proofs, span = None, RUN ** height
    for k in range(len(tiers) - 1, -1, -1):
        whole = tiers[k].filter(F.col("n") <= RUN ** height).select("tree", "block").join(above, "tree")
        proofs = whole if proofs is None else whole.unionByName(proofs)
        blocks = tiers[k].join(proofs, ["tree", "block"])
        # The leaves of a higher tier are the blocks below it.
        wanted = tiers[k - 1].filter(F.col("n") > span).select("tree", F.col("block").alias("position")) if k else rows
        located = wanted.withColumn("block", F.expr(f"position div {span}"))
        names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in located.schema)
        found = located.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(
            lambda own, block: _with_proofs(own, block, height), f"{names}, proof {_PROOF}, subroot STRING, root STRING")
        if k:
            proofs = saved(found.select("tree", F.col("position").alias("block"), F.col("proof").alias("above"), "subroot", "root"), "manifest-proofs")
    return found.drop("block")


def root_from(digest: str | Column, proof: str | Column) -> Column:
    """The root that a document's digest and its proof lead to; the true root only if nothing changed."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(proof, start, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def prove(
    docs: DataFrame, fields: list[str], received: list[str] | None = None, doc_id: str = "doc_id", source: str = "source",
    height: int = HEIGHT,
) -> DataFrame:
    """Build the manifest of some documents and check each document, as received, against its root.

    ``fields`` are the columns that a document's digest covers, ``received`` those that hold it as it
    arrived (default: the same). Returns per row: ``doc_id``, ``leaf`` (its digest), ``subroot`` (of its
    source), ``root``, ``proof`` (digests left and right of its way to the root, from the leaf up),
    ``folded_root`` (from the received document and the proof) and ``verified``.

    Sources are ordered bytewise with the null source first, documents by id with null ids first;
    rows with equal ids follow the order of their digests, and equal rows are leaves of their own. The
    only document of a source is that source's node itself. An empty table has no rows and no root.
    """
    arrived = digest_of(*received) if received else F.lit(None).cast("string")
    tree = F.coalesce(F.concat(F.lit("="), column(source).cast("string")), F.lit(""))
    digests = saved(docs.select(column(doc_id).alias("doc_id"), tree.alias("tree"), digest_of(*fields).alias("digest"),
                                arrived.alias("arrived")), "digests")
    leaves = number_rows(digests, ["tree"], ["doc_id", "digest", "arrived"])
    tiers = tiers_of(leaves, height)
    # The sources' trees are the leaves of the tree of all sources.
    tops = number_rows(tops_of(tiers, height).select(F.col("tree").alias("below"), "digest"), [], ["below"]).withColumn("tree", F.lit("all"))
    top_tiers = tiers_of(tops, height)
    root = F.col("digest")
    start = tops_of(top_tiers, height).select("tree", F.array().cast(_PROOF).alias("above"), root.alias("subroot"), root.alias("root"))
    sources = proofs_from(top_tiers, tops, start, height).select(
        F.col("below").alias("tree"), F.col("proof").alias("above"), F.col("digest").alias("subroot"), "root")
    proven = proofs_from(tiers, leaves, saved(sources, "manifest-sources"), height)
    folded = root_from(F.coalesce("arrived", "digest"), "proof")
    return proven.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof", folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
