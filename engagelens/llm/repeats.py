"""Removal of repeated byte strings, by buckets of suffixes that are refined step by step.

A string of LENGTH bytes is filed in the bucket of its smallest q-gram, so equal strings from
different documents always meet in the same bucket. Most buckets hold one document and are given up at
once. In the others, a string's identifier is refined from the identifiers that stand at its own
and at later offsets: those of 8 bytes give those of 16, these give 32, these the full length.
Sorting by the last identifiers brings equal strings together, and the smallest document keeps its copy.

Neighbouring strings of one bucket form a piece of text. A piece that an earlier document holds
as a whole is settled by its fingerprint. Two other pieces can only share a string if they also agree on
the 16 bytes before or after their q-gram; those that do travel as text and are refined. This is
much smaller than an entry for every suffix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import SLICE_BYTES, column, slices, table, utf8
from .words import mix, ranges

LENGTH = 50  # bytes that have to repeat
GRAM = 16
SHARD_BYTES = 48 << 20  # text whose q-grams one task compares
REPLY_ROWS = 1 << 16  # rows that a task hands over at a time
PIECE_BYTES = 8 << 20  # text pieces compared at a time inside a task
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _refined(ids: np.ndarray, offset: int) -> np.ndarray:
    """Identifiers of longer strings, from those at each position and at a later offset."""
    return mix(ids[:max(len(ids) - offset, 0)] * _STEP + ids[offset:])


def _bytes8(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on, as one number."""
    if len(data) < 8:
        return np.zeros(0, np.uint64)
    return np.lib.stride_tricks.sliding_window_view(data, 8).copy().view(np.uint64).ravel()


def _filed(data: np.ndarray, ends: np.ndarray, length: int, grams: np.ndarray):
    """Runs of strings in the same bucket: (bucket, text, first start, last start) as arrays."""
    smallest = grams
    span, width = 1, length - GRAM + 1
    while 2 * span <= width:
        smallest = np.minimum(smallest[:max(len(smallest) - span, 0)], smallest[span:])
        span *= 2
    if width > span:
        smallest = np.minimum(smallest[:max(len(smallest) - width + span, 0)], smallest[width - span:])
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[:len(smallest)]
    at = np.flatnonzero(np.arange(len(smallest)) + length <= ends[1:][text])
    bucket, text = smallest[at], text[at]
    new = np.ones(len(at), bool)
    new[1:] = (bucket[1:] != bucket[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1 if len(first) else first
    return bucket[first], text[first], at[first], at[last]


def _sides(grams: np.ndarray, bucket: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """Two short fingerprints for each piece: of the 16 bytes before its q-gram and of those after it.

    Both are 0 if the q-gram occurs more than once in the piece, and never otherwise. A string that two
    pieces share holds their q-gram and 34 bytes or more around it if its length is 50, so at least 16 on one
    side; shorter strings cannot promise that, and their pieces get 0 too.
    """
    sides = np.zeros((len(bucket), 2), np.uint16)
    if length < 3 * GRAM - 1 or len(bucket) == 0:
        return sides
    width = length - GRAM
    times, place = np.zeros(len(bucket), np.int32), np.zeros(len(bucket), np.int64)
    for step in range(2 * width + 1):
        at = first + step
        hit = (at <= last + width) & (grams[np.minimum(at, len(grams) - 1)] == bucket)
        times += hit
        place[hit] = at[hit]
    # A longer run than this holds the q-gram more than once.
    once = np.flatnonzero((times == 1) & (last - first <= width))
    for side, shift in enumerate((-GRAM, GRAM)):
        near = grams[np.clip(place[once] + shift, 0, len(grams) - 1)]
        sides[once, side] = np.maximum(near & np.uint64(0xFFFF), np.uint64(1))
    return sides


def _grams(batches: Iterator[pa.RecordBatch], shards: int, length: int) -> Iterator[pa.RecordBatch]:
    """For every shard of buckets, the pieces that each document of a slice files there."""
    for batch in batches:
        for part in slices(batch, 1, 4 * SLICE_BYTES):
            grams, pieces, sides, texts, before = [], [], [], [], 0
            for few in slices(part, 1):
                data, ends = utf8(few.column(1))
                every = _refined(_bytes8(data), GRAM - 8)
                bucket, text, first, last = _filed(data, ends, length, every)
                sides.append(_sides(every, bucket, first, last, length))
                grams.append((bucket >> np.uint64(32)).astype(np.uint32))
                pieces.append(ranges(data, first, last + length))
                texts.append(text + before)
                before += few.num_rows
            gram, piece, side, text = (np.concatenate(v) for v in (grams, pieces, sides, texts))
            shard = gram % np.uint32(shards)
            ids = part.column(0).to_numpy()
            for s in range(shards):
                own = np.flatnonzero(shard == s)
                if len(own):
                    docs, count = np.unique(text[own], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([s], pa.int32()), pa.array([ids[docs]], pa.list_(pa.int64())),
                         pa.array([count.astype(np.int32)], pa.list_(pa.int32())), pa.array([gram[own].tobytes()], pa.binary()),
                         pa.array([_short(piece[own])], pa.binary()), pa.array([side[own].tobytes()], pa.binary())],
                        names=["shard", "ids", "counts", "gram", "piece", "sides"],
                    )


def _short(pieces: np.ndarray) -> bytes:
    """Six bytes of each fingerprint; with its bucket that is enough to tell pieces apart."""
    return pieces.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _several(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether other documents have the same key, for each entry."""
    order = np.argsort(key, kind="stable")
    starts = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1]))
    mixed = np.minimum.reduceat(doc[order], starts) < np.maximum.reduceat(doc[order], starts)
    found = np.empty(len(key), bool)
    found[order] = np.repeat(mixed, np.diff(np.append(starts, len(key))))
    return found


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document, the pieces that an earlier one holds too, and those still open.

    Open is the first copy of a piece if the first copy of another piece, in another document, may share a
    string with it.
    """
    found: dict[int, list[tuple]] = {}
    for batch in batches:
        for row in range(batch.num_rows):
            lists = [batch.column(k)[row].values.to_numpy().copy() for k in (1, 2)]
            gram = np.frombuffer(batch.column(3)[row].as_buffer(), np.uint32).copy()
            piece = np.zeros((len(gram), 8), np.uint8)
            piece[:, 2:] = np.frombuffer(batch.column(4)[row].as_buffer(), np.uint8).reshape(-1, 6)
            sides = np.frombuffer(batch.column(5)[row].as_buffer(), np.uint16).reshape(-1, 2).copy()
            found.setdefault(batch.column(0)[row].as_py(), []).append((gram, piece.view(np.uint64).ravel(), sides, *lists))
    for shard in list(found):
        gram, piece, sides, ids, counts = (np.concatenate(v) for v in zip(*found.pop(shard)))
        doc = np.repeat(ids, counts)
        order = np.lexsort((doc, piece, gram))
        gram, piece, sides, doc = gram[order], piece[order], sides[order], doc[order]
        new_piece = np.append(True, (gram[1:] != gram[:-1]) | (piece[1:] != piece[:-1]))
        settled = doc > doc[new_piece][np.cumsum(new_piece) - 1]
        first = np.flatnonzero(~settled)
        bucket, own = gram[first].astype(np.uint64) << np.uint64(16), doc[first]
        may_share = _several(bucket | sides[first, 0], own) | _several(bucket | sides[first, 1], own)
        # A piece with its q-gram in several places may share a string with any other of the bucket.
        unclear = np.isin(gram[first], gram[first][sides[first, 0] == 0])
        may_share[unclear] |= _several(bucket, own)[unclear]
        kept = np.sort(np.concatenate((np.flatnonzero(settled), first[may_share])))
        # The lowest bit, unused so far, tells settled pieces from open ones.
        codes = piece[kept] | settled[kept].astype(np.uint64)
        for begin in range(0, len(kept), REPLY_ROWS):
            part = slice(begin, begin + REPLY_ROWS)
            yield pa.RecordBatch.from_arrays([pa.array(doc[kept[part]]), pa.array(codes[part].view(np.int64))], names=["id", "code"])


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Settled stretches of each document (without text), and its open pieces with their text."""
    names = ["bucket", "id", "_key", "start", "stop", "piece"]
    for batch in batches:
        for part in slices(batch, 2):
            data, ends = utf8(part.column(2))
            bucket, text, first, last = _filed(data, ends, length, _refined(_bytes8(data), GRAM - 8))
            lists = part.column(3)
            owner = np.repeat(np.arange(part.num_rows, dtype=np.uint64), np.diff(lists.offsets.to_numpy()))
            known = lists.flatten().to_numpy().view(np.uint64)
            if len(known) == 0 or len(bucket) == 0:
                continue
            stop = last + length
            low = np.uint64(0xFFFF)
            code = mix((known & ~low) + owner * _STEP)
            order = np.argsort(code)
            own = mix((ranges(data, first, stop) & ~low) + text.astype(np.uint64) * _STEP)
            place = order[np.minimum(np.searchsorted(code, own, sorter=order), len(code) - 1)]
            here = code[place] == own
            settled = here & ((known[place] & np.uint64(1)) == 1)

            def rows(at, begin, end, bucket_of, texts):
                which = pa.array(text[at])
                shift = ends[text[at]]
                return pa.RecordBatch.from_arrays(
                    [pa.array(bucket_of.view(np.int64)), part.column(0).take(which), part.column(1).take(which),
                     pa.array((begin - shift).astype(np.int32)), pa.array((end - shift).astype(np.int32)), texts], names=names)

            at = np.flatnonzero(settled)
            if len(at):
                # Pieces that overlap or touch make one stretch.
                new = np.ones(len(at), bool)
                new[1:] = (first[at[1:]] > stop[at[:-1]]) | (text[at[1:]] != text[at[:-1]])
                heads = np.flatnonzero(new)
                tails = np.append(heads[1:], len(at)) - 1
                yield rows(at[heads], first[at[heads]], stop[at[tails]], bucket[at[heads]], pa.nulls(len(heads), pa.binary()))
            at = np.flatnonzero(here & ~settled)
            if len(at):
                size = stop[at] - first[at]
                stops = np.cumsum(size)
                held = data[np.arange(stops[-1]) + np.repeat(first[at] - stops + size, size)]
                offsets = pa.py_buffer(np.concatenate(([0], stops)).astype(np.int32))
                texts = pa.Array.from_buffers(pa.binary(), len(at), [None, offsets, pa.py_buffer(held)])
                yield rows(at, first[at], stop[at], bucket[at], texts)


def _repeated(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans of each document that a document with a smaller id holds too.

    The rows come by bucket and document id. Of a bucket that goes on in the next rows, the strings seen
    are remembered with the first document that holds them.
    """
    open_bucket, seen, seen_doc = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for rows in batches:
        batch = rows.filter(rows.column(5).is_valid())
        done = rows.filter(rows.column(5).is_null())
        yield pa.RecordBatch.from_arrays([done.column(k) for k in (1, 2, 3, 4)], names=["id", "_key", "first", "last"])
        step = max(1, int(batch.num_rows * PIECE_BYTES / max(batch.column(5).nbytes, 1)))
        for begin in range(0, batch.num_rows, step):
            part = batch.slice(begin, step)
            bucket = part.column(0).to_numpy()
            data, ends = utf8(part.column(5).cast(pa.large_binary()).view(pa.large_string()))
            ids = _refined(_refined(_refined(_bytes8(data), 8), 16), length - 32)
            row = np.repeat(np.arange(part.num_rows), np.diff(ends))[:len(ids)]
            at = np.flatnonzero(np.arange(len(ids)) + length <= ends[1:][row])
            ids, row = ids[at], row[at]
            docs = part.column(1).to_numpy()
            doc = docs[row]
            if bucket[0] != open_bucket:
                seen, seen_doc = seen[:0], seen_doc[:0]
            every, every_doc = np.concatenate((seen, ids)), np.concatenate((seen_doc, doc))
            order = np.lexsort((every_doc, every))
            starts = np.flatnonzero(np.append(True, every[order][1:] != every[order][:-1]))
            lowest = np.empty(len(every), np.int64)
            lowest[order] = np.repeat(every_doc[order][starts], np.diff(np.append(starts, len(every))))
            hit = np.flatnonzero(lowest[len(seen):] < doc)
            # Only the last bucket can go on.
            going = order[starts]
            in_last = np.concatenate((np.full(len(seen), bucket[-1] == open_bucket), bucket[row] == bucket[-1]))[going]
            seen, seen_doc, open_bucket = every[going][in_last], every_doc[going][in_last], bucket[-1]
            if len(hit) == 0:
                continue
            new = np.ones(len(hit), bool)
            new[1:] = (np.diff(at[hit]) != 1) | (np.diff(row[hit]) != 0)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(hit)) - 1
            own = row[hit[first]]
            shift = part.column(3).to_numpy()[own] - ends[own]
            yield pa.RecordBatch.from_arrays(
                [part.column(1).take(pa.array(own)), part.column(2).take(pa.array(own)), pa.array((at[hit[first]] + shift).astype(np.int32)),
                 pa.array((at[hit[last]] + length + shift).astype(np.int32))],
                names=["id", "_key", "first", "last"],
            )


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Add ``removed`` to each row: the byte ranges (``first``, ``last``) that repeat earlier documents.

    A byte is in such a range if it lies in a string of ``length`` bytes (32 to 64) that also starts
    in a document with a smaller id. Strings never cross documents. Null, empty and shorter texts
    have no ranges. Ranges may overlap. Rows with the same id do not repeat each other, and a row without
    an id has no ranges and lends none. The new columns replace existing ones of the same name.
    """
    if not 32 <= length <= 64:
        raise ValueError("length must be from 32 to 64")
    kept = [c for c in docs.columns if c.lower() != "removed"]
    # Rows meet by a hash of their id, which is never null; the second hash tells rows with the same id apart.
    number = column(doc_id).cast("long")
    rows = docs.select(F.xxhash64(number).alias("_doc"), F.xxhash64(number, column(text)).alias("_key"), *[column(c) for c in kept])
    named = rows.filter(column(doc_id).isNotNull())
    size = named.agg(F.sum(F.octet_length(column(text)))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES
    grams = named.select(number.alias("id"), column(text)).mapInArrow(
        lambda b: _grams(b, shards, length),
        "shard INT, ids ARRAY<BIGINT>, counts ARRAY<INT>, gram BINARY, piece BINARY, sides BINARY",
    )
    shared = grams.repartition(shards, "shard").mapInArrow(_shared, "id BIGINT, code BIGINT")
    known = shared.groupBy(F.xxhash64("id").alias("_doc")).agg(F.collect_list("code").alias("codes"))
    # Both joins with the texts deal them out alike, so Spark moves the texts only once.
    searched = rows.join(known, "_doc").select(number.alias("id"), "_key", column(text), "codes")
    pieces = searched.mapInArrow(
        lambda b: _pieces(b, length), "bucket BIGINT, id BIGINT, _key BIGINT, start INT, stop INT, piece BINARY"
    )
    spans = pieces.repartition("bucket").sortWithinPartitions("bucket", "id").mapInArrow(
        lambda b: _repeated(b, length), "id BIGINT, _key BIGINT, first INT, last INT"
    )
    found = spans.groupBy(F.xxhash64("id").alias("_doc")).agg(F.collect_list(F.struct("_key", "first", "last")).alias("_spans"))
    own = F.transform(F.filter("_spans", lambda span: span["_key"] == F.col("_key")),
                      lambda span: F.struct(span["first"].alias("first"), span["last"].alias("last")))
    return rows.join(found, "_doc", "left").select(*[column(c) for c in kept], F.when(F.size(own) > 0, own).alias("removed"))


def remove_spans(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``kept`` (the bytes outside ``removed``), ``n_bytes``, ``n_removed`` and ``n_spans``."""
    from pyspark.sql.types import BinaryType, LongType, StructField, StructType

    keep = keep or []
    source = df.select(column(text).alias("_text"), "removed", *[column(c) for c in keep])
    new = [StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")] + [StructField("kept", BinaryType())]
    schema = StructType(source.schema.fields[2:] + new)

    def run(batches):
        for batch in batches:
            for part in slices(batch, 0):
                data, ends = utf8(part.column(0))
                counts, kept = [], []
                for i, spans in enumerate(part.column(1)):
                    own = data[ends[i]:ends[i + 1]]
                    if not spans.is_valid:
                        counts.append((len(own), 0, 0))
                        kept.append(own.tobytes())
                        continue
                    first, last = (np.minimum(spans.values.field(k).to_numpy(), len(own)) for k in (0, 1))
                    depth = np.zeros(len(own) + 1, np.int32)
                    np.add.at(depth, first, 1)
                    np.add.at(depth, last, -1)
                    gone = np.cumsum(depth)[:-1] > 0
                    counts.append((len(own), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum())))
                    kept.append(own[~gone].tobytes())
                numbers = np.array(counts, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[2:], *(pa.array(n) for n in numbers), pa.array(kept, pa.binary())], names=schema.names
                )

    return source.mapInArrow(run, schema)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many bytes repeat earlier documents, and the digest of what is left."""
    found = repeated_spans(table(spark, sf_dir, "documents").select("doc_id", "text"))
    left = remove_spans(found, keep=["doc_id"])
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
