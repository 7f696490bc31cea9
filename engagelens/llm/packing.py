"""Pack documents into training sequences of a fixed length, with no padding to speak of.

Documents are dealt into random groups. Within a group, every full sequence of tokens in a document stands
alone, and the rests go by first-fit decreasing into the first sequence with enough room. A tournament
tree over the room left in all sequences finds it in a few steps. The small gaps that remain are filled
from the sequences opened last.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import column, slices, table

LENGTH = 4096  # tokens of a sequence
GROUP_TOKENS = 1 << 21  # a group is packed when it holds so many; bounds the memory of a task
_PIECES = "start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT, ids BINARY"
_KNOWN_WORDS = 1 << 20  # words whose ids a task remembers, in some 200 MB; beyond, it forgets those that came up once
_SLICE = 1 << 20  # bytes of text encoded at a time

# The preparation of text that WordIds can do by itself, as tokenizer files describe it.
_LOWER_CASE = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
_LETTERS_DIGITS_SIGNS = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
_LATIN = re.compile(r"[!-~\xa1-\xff]*")  # without white space and control characters
_LETTER, _DIGIT = r"a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff", r"0-9\xb2\xb3\xb9\xbc-\xbe"
_PIECES_OF_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_DIGIT}]|[^{_LETTER}{_DIGIT}]+")


def _byte_signs() -> dict[int, str]:
    """How byte-level tokenizers spell Latin-1 characters: a printable sign for each UTF-8 byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    sign = {byte: chr(byte) for byte in printable} | {byte: chr(256 + k) for k, byte in enumerate(others)}
    return {code: "".join(sign[byte] for byte in chr(code).encode()) for code in range(0x80, 0x100)}


_BYTE_SIGNS = _byte_signs()
_PACK = [struct.Struct(f"<{n}I").pack for n in range(16)]  # quicker than numpy for a few numbers

Piece = tuple[int, int, int]  # document, first token, number of tokens


class WordIds:
    """Token ids of whole texts, as little-endian 32-bit numbers, for a tokenizer that drops white space.

    Such a tokenizer never looks across a space or line break, so each word is encoded once and its ids
    are looked up from then on. Words that came up in several calls stay known when memory is cleared; most
    others never come again.

    If the tokenizer splits lower-cased text into letters, digits and signs, words of Latin-1 characters are split
    here and only their pieces are merged by the library, which spends most of its time on that preparation.
    """

    def __init__(self, path: str, most: int = _KNOWN_WORDS):
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        self._merges = self._library.model
        self._most = most
        self._known: dict[str, bytes] = {}
        self._again: set[str] = set()
        parts = self._library.normalizer, self._library.pre_tokenizer
        self._splits = [p and json.loads(p.__getstate__()) for p in parts] == [_LOWER_CASE, _LETTERS_DIGITS_SIGNS]
        added = [re.escape(t.content.lower()) for t in self._library.get_added_tokens_decoder().values()]
        self._added = re.compile("|".join(added) or r"(?!)")

    def _pieces(self, word: str) -> list[str] | None:
        """The parts of a word that are merged by themselves, or None if only the library can tell."""
        if not self._splits or not _LATIN.fullmatch(word):
            return None
        lower = word.lower()
        return None if self._added.search(lower) else _PIECES_OF_WORDS.findall(lower)

    def _merged(self, piece: str) -> bytes:
        found = self._known.get(piece)
        if found is None:
            spelled = piece if piece.isascii() else piece.translate(_BYTE_SIGNS)
            ids = [token.id for token in self._merges.tokenize(spelled)]
            found = self._known[piece] = _PACK[len(ids)](*ids) if len(ids) < len(_PACK) else np.array(ids, "<u4").tobytes()
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        words = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self._known) > self._most:
            kept = self._again if 2 * len(self._again) < self._most else ()
            self._known, self._again = {word: self._known[word] for word in kept}, set()
        every = set().union(*words)
        new = every - self._known.keys()
        self._again |= every - new
        others = []
        for word in new:
            pieces = self._pieces(word)
            if pieces is None:
                others.append(word)
            else:
                self._known[word] = b"".join(map(self._merged, pieces))
        for start in range(0, len(others), 1024):
            part = others[start:start + 1024]
            for word, found in zip(part, self._library.encode_batch_fast(part, add_special_tokens=False)):
                self._known[word] = np.array(found.ids, "<u4").tobytes()
        return [b"".join(map(self._known.__getitem__, own)) for own in words]


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def first_fit_decreasing(sizes: list[int], room: int) -> list[list[int]]:
    """Items by bin: each item, largest first, goes to the first bin that has room for it."""
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    most = [room] * (2 * leaves)  # most[k]: the most room below node k; bins are the leaves
    bins: list[list[int]] = []
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size, node = sizes[item], 1
        while node < leaves:
            node *= 2
            if most[node] < size:
                node += 1
        if node - leaves == len(bins):
            bins.append([])
        bins[node - leaves].append(item)
        most[node] -= size
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
    return bins


def _cut(pieces: list[Piece], tokens: int) -> tuple[list[Piece], list[Piece]]:
    """The last so many tokens of some pieces, and what is left of them."""
    taken, left = [], list(pieces)
    while tokens:
        doc, start, length = left.pop()
        if length > tokens:
            left.append((doc, start, length - tokens))
            start, length = start + length - tokens, tokens
        taken.append((doc, start, length))
        tokens -= length
    return taken, left


def pack(lengths: list[int], room: int = LENGTH) -> list[list[Piece]]:
    """Sequences of at most ``room`` tokens that hold every token of every document once.

    All sequences are full but for a few at the end, whose lengths are different powers of two if
    ``room`` is one, so that none of them needs padding.
    """
    full = [[(doc, start, room)] for doc, n in enumerate(lengths) for start in range(0, n - room + 1, room)]
    rests = [(doc, n - n % room, n % room) for doc, n in enumerate(lengths) if n % room]
    bins = [[rests[i] for i in own] for own in first_fit_decreasing([r[2] for r in rests], room)]
    held = [sum(piece[2] for piece in own) for own in bins]
    at = 0
    while at < len(bins) - 1:
        moved = min(room - held[at], held[-1])
        taken, bins[-1] = _cut(bins[-1], moved)
        bins[at] += taken
        held[at] += moved
        held[-1] -= moved
        if not held[-1]:
            bins.pop()
            held.pop()
        if held[at] == room:
            at += 1
    while bins and held[-1] & (held[-1] - 1) and held[-1] < room:
        rest = 1 << (held[-1].bit_length() - 1)
        taken, left = _cut(bins[-1], held[-1] - rest)
        bins[-1:] = [left, taken]
        held[-1:] = [rest, held[-1] - rest]
    return full + bins


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text",
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of ``length`` tokens.

    Each document is its text's ids, without added special tokens, and then ``end_id``; a null or empty text is
    ``end_id`` alone. The tokenizer must be one that drops white space. Returns one row per piece of a
    document: ``doc_id``, ``start`` (tokens before it in the document), ``length``, ``doc_tokens`` (of the whole
    document), ``sequence_id``, ``offset`` (in the sequence) and ``ids`` (little-endian 32-bit).

    Each row is a document of its own, also when ids or whole rows repeat. Documents are dealt and ordered by a
    hash of id and text, so a lost task packs the same groups again. An empty table gives no pieces.
    """
    source = docs.select(column(doc_id).alias("doc_id"), column(text).alias("text"))
    mixed = source.withColumn("mix", F.xxhash64("doc_id", "text"))
    dealt = mixed.repartition("mix").sortWithinPartitions("mix", "doc_id").select("doc_id", "text")
    kind = dealt.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def packed(keys: list[pa.Array], ids: list[bytes], first: int) -> tuple[pa.RecordBatch, int]:
        sequences = pack([len(i) // 4 for i in ids], length)
        rows = [(doc, start, n, len(ids[doc]) // 4, first + k, sum(p[2] for p in own[:j]))
                for k, own in enumerate(sequences) for j, (doc, start, n) in enumerate(own)]
        columns = [np.array(c, np.int64) for c in zip(*rows)]
        pieces = pa.array([ids[doc][4 * start:4 * (start + n)] for doc, start, n, *_ in rows], pa.binary())
        found = [pa.concat_arrays(keys).take(pa.array(columns[0])), *map(pa.array, columns[1:]), pieces]
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        return pa.RecordBatch.from_arrays(found, names=names), first + len(sequences)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer_path)
        keys, ids, size, number = [], [], 0, TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch, 1, _SLICE):
                keys.append(part.column(0))
                ids += [own + end for own in encoder.encode([t or "" for t in part.column(1).to_pylist()])]
                size += sum(len(own) // 4 for own in ids[-part.num_rows:])
                if size >= group_tokens:
                    found, number = packed(keys, ids, number)
                    yield found
                    keys, ids, size = [], [], 0
        if ids:
            yield packed(keys, ids, number)[0]

    return dealt.mapInArrow(run, f"doc_id {kind}, {_PIECES}")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per piece of a document: the sequence it is packed into, its place there, and a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(table(spark, sf_dir, "documents"), path, end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
