"""Exact byte-pair pieces of a SentencePiece model by forward tables over shared prefixes.

Merging by priority has a useful property: the encoding of every prefix of a string ends in
exactly one piece, and a sequence of pieces is the encoding of its text if and only if each
two neighbours, taken alone, encode to themselves. So a left-to-right pass can keep, for every
prefix, its last piece and its number of pieces, and never has to revisit earlier text. The
pass depends on the prefix only: words in sorted order share the tables of their common
prefixes, as in a depth-first walk over a trie.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable

# A unit is a run of spaces with the word after it, a word without a space, or one line break.
# No piece of the model crosses these borders, so units are encoded on their own.
_UNIT = re.compile(r" +[^ \n]*|[^ \n]+|\n")
_SPACE = "▁"  # how the model's pieces write a space
_CACHED_UNITS = 120_000  # with ids; up to twice as many are held
_CACHED_COUNTS = 1_000_000
_CACHED_PAIRS = 2_000_000


def units_of(text: str) -> list[str]:
    """Split a text into independently encoded units; the model puts one space before a text.

    The character that pieces use for a space means a space in texts too.
    """
    return _UNIT.findall(" " + text.replace(_SPACE, " ")) if text else []


class Recent:
    """A bounded dictionary of encoded units that keeps those in use."""

    def __init__(self, limit: int):
        self.limit, self.new, self.old = limit, {}, {}

    def missing(self, units) -> list[str]:
        """Carry known units over to ``new``; return the others."""
        if len(self.new) > self.limit:
            self.new, self.old = {}, self.new
        new, old, unknown = self.new, self.old, []
        for unit in units:
            if unit not in new:
                value = old.get(unit)
                if value is None:
                    unknown.append(unit)
                else:
                    new[unit] = value
        return unknown


class PieceEncoder:
    """Encodes distinct words with a model file (kept per worker process, with bounded caches)."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self._size = self.model.get_piece_size()
        special = [i for i in range(size) if self.model.is_control(i) or self.model.is_unknown(i)]
        bytes_at = {i for i in range(size) if self.model.is_byte(i)}
        self.piece_ids = {
            self.model.id_to_piece(i): i for i in range(size) if i not in bytes_at and i not in special
        }
        self.byte_ids = {int(self.model.id_to_piece(i)[3:5], 16): i for i in bytes_at}
        for piece in self.piece_ids:
            if "\n" in piece or _SPACE in piece.lstrip(_SPACE):
                raise ValueError(f"the model's piece {piece!r} crosses a word border")
        self._raw = [b""] * size
        for piece, i in self.piece_ids.items():
            self._raw[i] = piece.replace(_SPACE, " ").encode()
        for byte, i in self.byte_ids.items():
            self._raw[i] = bytes([byte])
        # The pieces spelled backwards, as nested dictionaries; a piece's id is kept under "".
        self._backwards: dict = {}
        for piece, i in self.piece_ids.items():
            node = self._backwards
            for char in reversed(piece):
                node = node.setdefault(char, {})
            node[""] = i
        self._pairs: dict[int, bool] = {}
        self._ids = Recent(_CACHED_UNITS)
        self._counts = Recent(_CACHED_COUNTS)

    def _adjacent(self, left: int, right: int) -> bool:
        """Whether two pieces stay as they are when their joined text is encoded."""
        if len(self._pairs) >= _CACHED_PAIRS:
            self._pairs.clear()
        # The line break keeps the model's own leading space away from the pair.
        text = "\n" + self.model.id_to_piece(left) + self.model.id_to_piece(right)
        known = self._pairs[left * self._size + right] = self.model.encode(text)[2:] == [left, right]
        return known

    def forward(self, words: list[str]):
        """For each word in sorted order, yield (word, starts, last, counts).

        For the prefix of length ``i``, ``starts[i]`` is where its last piece begins,
        ``last[i]`` that piece's id (-1: a character spelled in bytes) and ``counts[i]`` its
        number of tokens. The lists are reused: copy what must last.
        """
        starts, last, counts, before = [0], [-1], [0], ""
        pairs, backwards, size = self._pairs, self._backwards, self._size
        for word in words:
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del starts[shared + 1:], last[shared + 1:], counts[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                node, start = backwards, end
                while start:
                    start -= 1
                    node = node.get(word[start])
                    if node is None:
                        # A character without a piece: one token for each of its bytes.
                        start, piece = end - 1, -1
                        break
                    piece = node.get("")
                    if piece is not None:
                        left = last[start]
                        if left < 0:
                            break
                        fits = pairs.get(left * size + piece)
                        if fits or fits is None and self._adjacent(left, piece):
                            break
                starts.append(start)
                last.append(piece)
                counts.append(counts[start] + (1 if piece >= 0 else len(word[start].encode("utf-8", "replace"))))
            before = word
            yield word, starts, last, counts

    def unit_counts(self, units: set[str]) -> dict[str, int]:
        """Number of tokens of at least the given units."""
        new = sorted(u.replace(" ", _SPACE) for u in self._counts.missing(units))
        for word, _, _, counts in self.forward(new):
            self._counts.new[word.replace(_SPACE, " ")] = counts[-1]
        return self._counts.new

    def prefix_counts(self, unit: str) -> list[int]:
        """Number of tokens of each prefix of a unit, from the empty one to the whole."""
        return next(self.forward([unit.replace(" ", _SPACE)]))[3]

    def unit_ids(self, units: Iterable[str]) -> dict[str, bytes]:
        """Token ids of at least the given units, four bytes each: half the room of a tuple."""
        new = sorted(u.replace(" ", _SPACE) for u in self._ids.missing(units))
        for word, starts, last, _ in self.forward(new):
            end, found = len(word), []
            while end:
                if last[end] >= 0:
                    found.append(last[end])
                else:
                    spelled = word[starts[end]:end].encode("utf-8", "replace")
                    found.extend(self.byte_ids[b] for b in reversed(spelled))
                end = starts[end]
            found.reverse()
            self._ids.new[word.replace(_SPACE, " ")] = array("i", found).tobytes()
        return self._ids.new

    def decode(self, ids) -> str:
        """The text of token ids, without the space that the model puts first."""
        return b"".join(map(self._raw.__getitem__, ids)).decode("utf-8", "replace")[1:]


_encoders: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """This worker's encoder for a model file."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]
