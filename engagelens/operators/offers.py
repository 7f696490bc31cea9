"""The items that go best with those somebody holds already.

Every owner's candidates are scored within a task, from the similarities of all items to a block of candidates. Blocks of
candidates and parts of the owners are bounded, and each part meets each block once, so no table of owners and
candidates is ever built; only an owner's best ones of each block leave the task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIRS = 8_000_000  # most similarities in a block of candidates, as long as the block has several
OWNERS = 500_000  # owners in a part, roughly
_UNIT = 10**15  # similarities are summed in whole numbers of this fraction, so their order does not matter
_STEP = 10**9  # of these make up the sixth decimal place
_BEST = pa.list_(pa.struct([("loss", pa.int64()), ("item", pa.int32())]))


def _best(total: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Negative scores in millionths and numbers of the ``k`` best items, ties by number."""
    found = np.flatnonzero(total)
    sums = total[found]
    if len(found) > k:
        # What rounding can still bring level with the k-th best stays in.
        near = sums > np.partition(sums, len(sums) - k)[len(sums) - k] - _STEP
        found, sums = found[near], sums[near]
    loss = -((sums + _STEP // 2) // _STEP)
    order = np.lexsort((found, loss))[:k]
    return loss[order], found[order]


def _scorer(n: int, k: int):
    """The step that scores one block of candidates for one part of the owners."""

    def score(owners: pa.Table, block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        others, values = (block[c].combine_chunks() for c in ("others", "values"))
        starts, others, values = others.offsets.to_numpy(), others.values.to_numpy(), values.values.to_numpy()
        rows = {item: slice(starts[at], starts[at + 1]) for at, item in enumerate(block["item"].to_pylist())}
        held = owners["items"].combine_chunks()
        first, items = held.offsets.to_numpy(), held.values.to_numpy()
        keys = [items[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
        total = np.zeros(n, np.int64)
        losses, found, sizes, last = [], [], [], None
        order = sorted(range(len(keys)), key=keys.__getitem__)
        for at in order:
            if keys[at] != last:  # owners of the same items follow each other
                last, own = keys[at], items[first[at]:first[at + 1]]
                total[:] = 0
                for item in own.tolist():
                    if item in rows:
                        total[others[rows[item]]] += values[rows[item]]
                total[own] = 0
                loss, best = _best(total, k)
            losses.append(loss)
            found.append(best)
            sizes.append(len(best))
        ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        flat = pa.StructArray.from_arrays(
            [np.concatenate(losses or [[]]).astype(np.int64), np.concatenate(found or [[]]).astype(np.int32)], fields=list(_BEST.value_type))
        return pa.table({"owner": owners["owner"].take(pa.array(order, pa.int64())), "best": pa.ListArray.from_arrays(ends, flat, type=_BEST)})

    return score


def best_additions(owners: DataFrame, similar: DataFrame, n: int, k: int, pairs: int = PAIRS, part: int = OWNERS) -> DataFrame:
    """Each owner's ``k`` best items among those not held: ``(owner, rank, item, score)``.

    ``owners`` has one row for each ``owner`` (BIGINT) with the sorted, distinct ``items`` (ARRAY<INT>, numbers
    below ``n``). ``similar`` has ordered pairs of different items (``item``, ``other``, ``similarity`` as a decimal) and both
    tables are read several times. The score is the sum of an item's similarities to those held, rounded to six places; ties go
    to the smaller number. Items similar to none held are left out.
    """
    blocks = max(1, min(n, -(-similar.count() // pairs)))
    tasks = owners.sparkSession.sparkContext.defaultParallelism
    parts = max(-(-owners.count() // part), -(-tasks // blocks))
    value = (F.col("similarity") * F.lit(_UNIT)).cast("long")
    lists = similar.groupBy((F.col("other") % blocks).alias("block"), "item").agg(
        F.collect_list(F.struct("other", value.alias("value"))).alias("near"))
    lists = lists.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "block", "item",
                         F.col("near.other").alias("others"), F.col("near.value").alias("values"))
    dealt = owners.select(F.pmod(F.xxhash64("owner"), F.lit(parts)).cast("int").alias("part"),
                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "owner", "items")
    # With a few places for each group, hardly any two groups share a task; small as they are, they take long.
    dealt, lists = (side.repartition(4 * parts * blocks, "part", "block") for side in (dealt, lists))
    best = dealt.groupBy("part", "block").cogroup(lists.groupBy("part", "block")).applyInArrow(
        _scorer(n, k), "owner BIGINT, best ARRAY<STRUCT<loss: BIGINT, item: INT>>")
    if blocks > 1:
        best = best.groupBy("owner").agg(F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best"))
    return best.select("owner", F.posexplode("best").alias("at", "one")).select(
        "owner", (F.col("at") + 1).alias("rank"), "one.item", (-F.col("one.loss") / 1e6).alias("score"))
