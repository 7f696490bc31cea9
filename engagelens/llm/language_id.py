"""Language identification with labelled spans for texts that mix languages.

Words are scored per language by their letter trigrams, learned from labelled documents; scripts
with thousands of letters, such as Han, by single letters. The script of a word narrows the
languages it may belong to. A Viterbi pass over the words, with a
penalty for changing the language, then labels the spans; the language with the most letters
names the document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import column, remainder, slices, table, with_columns_from_text

SWITCH_PENALTY = 12.0  # log-likelihood that another language has to gain before it takes over
RARE_SCRIPT = 0.001  # a language is a candidate for a script with at least this share of its letters
_SLICE = 1 << 20  # bytes of text learned from at a time
_LABELLED = 1 << 18  # bytes labelled at a time, which takes some hundred bytes of memory for each

# First code point of consecutive ranges and the script that letters in each range belong to.
_SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "south-east asian"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x3040, "kana"), (0x3100, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD800, "other"),
    (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x40000, "other"),
]
SCRIPT_NAMES = sorted({name for _, name in _SCRIPTS})
_LARGE_SCRIPTS = ["han", "hangul", "other"]  # their trigrams would be too many to learn
_tables: dict[str, np.ndarray] = {}


def _letters() -> dict[str, np.ndarray]:
    """Per code point: its lower-case letter (0 if it is no letter), the number of its script, and
    the letter again if its script is small enough for trigrams."""
    if not _tables:
        lower = np.zeros(0x110000, np.uint32)
        for code in range(0x110000):
            char = chr(code)
            if char.isalpha():
                folded = char.lower()
                lower[code] = ord(folded) if len(folded) == 1 else code
        starts = [first for first, _ in _SCRIPTS]
        number = {name: i for i, name in enumerate(SCRIPT_NAMES)}
        script = np.zeros(0x110000, np.uint8)
        for (first, name), last in zip(_SCRIPTS, [*starts[1:], 0x110000]):
            script[first:last] = number[name]
        large = np.isin(script, [number[name] for name in _LARGE_SCRIPTS])
        _tables.update(lower=lower, script=script, joined=np.where(large, 0, lower).astype(np.int64))
    return _tables


def _trigrams(texts: list[str | None]):
    """For the letters of all texts: trigram, script, and where words and texts begin.

    A trigram is one number made of a letter and its two neighbours, 21 bits each. A letter of a large
    script stands alone, and so does its neighbour on that side.
    """
    known = _letters()
    codes = np.frombuffer(" ".join(t or "" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t or "") + 1 for t in texts])
    folded, joined = known["lower"][codes], known["joined"][codes]
    trigram = folded.astype(np.int64)
    trigram[1:] |= np.where(joined[1:] > 0, joined[:-1], 0) << 21
    trigram[:-1] |= np.where(joined[:-1] > 0, joined[1:], 0) << 42
    at = np.flatnonzero(folded)
    begins = np.ones(len(folded), bool)
    begins[1:] = folded[:-1] == 0
    letters_from = np.searchsorted(at, np.concatenate(([0], ends)))
    return trigram[at], known["script"][codes[at]], np.flatnonzero(begins[at]), letters_from


class LanguageModel:
    """Log-probabilities of letter trigrams, and the candidate languages of each script."""

    def __init__(self, languages: list[str], trigrams: np.ndarray, counts: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        self.trigrams = trigrams  # sorted
        smooth = counts + np.float32(0.5)
        # Trigram x language. The last row is for trigrams nobody taught, which speak for no language.
        self.scores = np.zeros((len(trigrams) + 1, len(languages)), np.float32)
        self.scores[:-1] = np.log(smooth / smooth.sum(0, dtype=np.float64))
        share = scripts / np.maximum(scripts.sum(0), 1)  # script x language
        self.candidates = share >= RARE_SCRIPT
        self.candidates[~self.candidates.any(1)] = True  # a script nobody taught: every language may have it

    def rows(self, trigrams: np.ndarray) -> np.ndarray:
        """The row of ``scores`` for each trigram."""
        place = np.searchsorted(self.trigrams, trigrams)
        found = np.append(self.trigrams, -1)[place] == trigrams
        return np.where(found, place, len(self.trigrams))

    def label(self, texts: list[str | None]) -> list[tuple[str, float, list]]:
        """For each text: its language, the share of letters in it, and the spans of words."""
        trigrams, script, words, letters_from = _trigrams(texts)
        if not self.languages or len(trigrams) == 0:
            return [("und", 0.0, [])] * len(texts)
        scores = np.add.reduceat(self.scores[self.rows(trigrams)], words, axis=0)
        scores[~self.candidates[script[words]]] -= 1000.0
        sizes = np.diff(np.append(words, len(trigrams)))
        words_from = np.searchsorted(words, letters_from)
        out = []
        for first, last in zip(words_from[:-1], words_from[1:]):
            if first == last:
                out.append(("und", 0.0, []))
                continue
            spans = _spans(scores[first:last])
            weight = np.zeros(len(self.languages))
            for begin, end, language in spans:
                weight[language] += sizes[first + begin:first + end].sum()
            best = int(weight.argmax())
            named = [(b, e, self.languages[k]) for b, e, k in spans]
            out.append((self.languages[best], float(weight[best] / weight.sum()), named))
        return out


def _spans(scores: np.ndarray) -> list[tuple[int, int, int]]:
    """The best labelling of a text's words, as (first word, word after the last, language)."""
    best = int(scores.sum(0, dtype=np.float64).argmax())
    gain = np.cumsum(scores - scores[:, best:best + 1], axis=0, dtype=np.float64)
    lowest = np.minimum(np.minimum.accumulate(gain, axis=0), 0.0)
    lowest[1:], lowest[0] = lowest[:-1].copy(), 0.0
    if (gain - lowest).max() <= SWITCH_PENALTY / 2:
        return [(0, len(scores), best)]  # not even two such stretches would pay for the change between them
    totals, came_from = scores[0].tolist(), []
    for row in scores[1:].tolist():
        top = max(totals)
        leader, bar = totals.index(top), top - SWITCH_PENALTY
        came_from.append([k if total >= bar else leader for k, total in enumerate(totals)])
        totals = [(total if total >= bar else bar) + s for total, s in zip(totals, row)]
    state, end, spans = totals.index(max(totals)), len(scores), []
    for word in range(len(scores) - 1, 0, -1):
        previous = came_from[word - 1][state]
        if previous != state:
            spans.append((word, end, state))
            state, end = previous, word
    return [(0, end, state), *reversed(spans)]


def _added(known: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and their counts, with further keys counted in."""
    new, times = np.unique(keys, return_counts=True)
    every, place = np.unique(np.concatenate((known[0], new)), return_inverse=True)
    counts = np.zeros(len(every), np.int64)
    np.add.at(counts, place, np.concatenate((known[1], times)))
    return every, counts


def train(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn from every row with a text and a language; without any, the model knows no language.

    Every trigram that occurs is kept. Their number is bounded by the spellings of the languages
    taught, not by the rows, so the counts fit on the driver.
    """

    def count(batches):
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part in slices(batch, 0, _SLICE):
                texts, languages = part.column(0).to_pylist(), part.column(1).to_pylist()
                for name in set(languages):
                    trigrams, script, _, _ = _trigrams([t for t, l in zip(texts, languages) if l == name])
                    # Scripts are counted under the numbers below zero.
                    totals[name] = _added(totals.get(name, nothing), np.concatenate((trigrams, -1 - script.astype(np.int64))))
        for name, (keys, counts) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(keys), pa.string()), pa.array(keys), pa.array(counts)], names=["language", "key", "n"]
            )

    rows = labelled.select(column(text).alias("t"), column(language).alias("l")).dropna()
    totals = rows.mapInArrow(count, "language STRING, key BIGINT, n BIGINT").groupBy("language", "key").agg(F.sum("n").alias("n"))
    found = totals.toArrow()
    languages, which = np.unique(np.array(found.column("language").to_pylist(), object), return_inverse=True)
    trained, place = np.unique(found.column("key").to_numpy(), return_inverse=True)
    counts = np.zeros((len(trained), len(languages)), np.float32)
    counts[place, which] = found.column("n").to_numpy()
    first = int(np.searchsorted(trained, 0))
    scripts = np.zeros((len(SCRIPT_NAMES), len(languages)))
    scripts[-1 - trained[:first]] = counts[:first]
    return LanguageModel(languages.tolist(), trained[first:], counts[first:], scripts)


def identify(df: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` to each row of a text column.

    ``score`` is the share of letters inside spans of the named language. A null text, an empty
    one and one without letters are ``und`` with score 0. Texts of any length are read whole,
    repeated rows get equal results, and existing columns with these names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("lang", pa.string())]))

    def kernel(texts: pa.Array) -> list[pa.Array]:
        found = shared.value.label(texts.to_pylist())
        spans = [[{"first": b, "last": e, "lang": k} for b, e, k in s] for _, _, s in found]
        return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()), pa.array(spans, kind)]

    added = "lang_pred STRING, score DOUBLE, lang_spans ARRAY<STRUCT<first: INT, last: INT, lang: STRING>>"
    return with_columns_from_text(df, text, added, kernel, keep, _LABELLED)


def held_out(key: str = "doc_id") -> Column:
    """Rows that language models never learn from: a fixed quarter of the keys."""
    return F.coalesce(remainder(key, 4) == 2, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its predicted language, by a model that learned from the other documents."""
    docs = table(spark, sf_dir, "documents")
    model = train(docs.filter(~held_out()))
    return identify(docs.withColumn("held_out", held_out()), model, keep=["doc_id", "held_out"])
