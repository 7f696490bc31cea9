"""Text operators against brute-force answers on made-up rows, odd ones included.

The rows hold null and empty texts, a very long text, repeated rows, null ids and extra columns with
the names of result columns. The words in them are made up for these tests.
"""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from engagelens.llm import decontaminate, encode, language_id, line_dedup, near_duplicates, neighbours, quality, repeats
from engagelens.llm import token_counts, urls
from engagelens.llm.common import SLICE_BYTES, with_columns_from_text
from engagelens.llm.components import connected_components

SCHEMA = "doc_id BIGINT, text STRING, score STRING, N_LINES STRING"  # the last two clash with results
_dice = random.Random(4)
VOCABULARY = ["".join(_dice.choice("abdeiklmnorstu") for _ in range(_dice.randint(2, 8))) for _ in range(400)]


def words(n: int) -> str:
    return " ".join(_dice.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base = [words(80) for _ in range(12)]
    near = [t.replace(t.split()[40], "CHANGED", 1) for t in base[:6]]
    passage = words(30)
    found = [*base, *near, base[0], base[0], f"{words(20)} {passage}\n{words(9)}", f"{passage}. {words(40)}", words(30_000)]
    found += [None, "", "   \n\n ", "one", "two words", "日本語 текст é" * 3, "the the the " * 40, "a\nb\nc\nd\ne", "x\na\nb\nc\ny"]
    out = [(i, t, "s", "n") for i, t in enumerate(found)]
    return [*out, out[3], out[-1], (None, base[1], None, None), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def model_path() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_encoding_counts_and_round_trip(docs, none, rows):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model_path())
    coded = encode.decode_texts(encode.encode_texts(docs, model_path()), model_path()).collect()
    assert len(coded) == len(rows)
    for r in coded:
        assert r.token_ids == (None if r.text is None else library.encode(r.text)) and r.decoded == r.text
    for r in token_counts.count_tokens(docs, model_path(), limit=50).collect():
        text = r.text or ""
        assert r.n_tokens == len(library.encode(text))
        assert len(library.encode(text[:r.fitting_chars])) <= 50
        assert r.fitting_chars == len(text) or len(library.encode(text[:r.fitting_chars + 1])) > 50
    for text in ("", " a  b\n", "½ éa▁b 日本", "hello   world 123"):
        assert token_counts.prefix_token_counts(text, model_path()) == [len(library.encode(text[:i])) for i in range(len(text) + 1)]
    assert encode.encode_texts(none, model_path()).count() == token_counts.count_tokens(none, model_path()).count() == 0


def test_encoding_takes_little_memory_at_a_time(monkeypatch):
    handled = []
    monkeypatch.setattr(encode, "with_columns_from_text", lambda *a: handled.append(a))
    encode.encode_texts(None, model_path())
    kernel, most = handled[0][3], handled[0][5] if len(handled[0]) > 5 else SLICE_BYTES
    text = ("some words of a made-up text " * 40)[:1000]
    kernel(pa.array([text]))
    tracemalloc.start()
    kernel(pa.array([text] * (most // 1000)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 << 20


def test_encoded_documents_are_decoded_too(spark, docs, rows, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(model_path()))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    texts = Counter((r[0], r[1]) for r in rows)
    assert Counter((r.doc_id, r.decoded) for r in encode.encoded_documents(spark, str(tmp_path)).collect()) == texts
    labelled = docs.selectExpr("doc_id", "text", "'en' AS lang", "'web' AS source")
    assert Counter((r.doc_id, r.decoded) for r in corpus_pipeline.to_tokens(spark, labelled, "").collect()) == texts


def test_benchmark_passages(spark, docs, none, rows):
    whole = rows[20][1].split("\n")[0]
    items = [(7, whole), (10, whole), (8, "Two WORDS"), (9, None), (11, ""), (None, words(12)), (7, whole)]
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        own = split.findall((text or "").lower())
        for i in range(max(len(own) - 9, min(len(own), 1))):
            windows.setdefault(tuple(own[i:i + 10]), set()).add(item)
    benchmark = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    for r in decontaminate.find_benchmark_passages(docs, benchmark).collect():
        own, hit, found = split.findall((r.text or "").lower()), set(), set()
        for i in range(len(own)):
            for size in {len(w) for w in windows}:
                if tuple(own[i:i + size]) in windows and i + size <= len(own):
                    hit.update(range(i, i + size))
                    found |= windows[tuple(own[i:i + size])]
        assert r.n_words == len(own) and set(r.item_ids) == {str(i) for i in found if i is not None}
        assert hit == {i for s in r.hit_spans for i in range(s.first, s.last)}
    left = decontaminate.without_benchmark_passages(docs, benchmark)
    assert left.columns == docs.columns and 0 < left.count() < len(rows)
    assert decontaminate.find_benchmark_passages(none, benchmark).count() == 0
    assert decontaminate.without_benchmark_passages(docs, benchmark.limit(0)).count() == len(rows)


def test_benchmark_in_several_blocks(spark, docs, monkeypatch):
    items = spark.createDataFrame([(i, r.text) for i, r in enumerate(docs.limit(8).collect())], "item_id BIGINT, text STRING")
    at_once = decontaminate.find_benchmark_passages(docs, items).select("doc_id", "hit_spans", "item_ids")
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 1000)
    parts = decontaminate.find_benchmark_passages(docs, items).select("doc_id", "hit_spans", "item_ids")
    assert sorted(map(str, at_once.collect())) == sorted(map(str, parts.collect()))


def test_repeated_lines(docs, none, rows):
    found = {(r.doc_id, r.text): r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert found[30, "a\nb\nc\nd\ne"].n_removed == 0
    last = [r for r in found.values() if r.text == "x\ny"]
    assert len(last) == 1 and last[0].n_removed == 3 and last[0].n_lines == 5
    assert line_dedup.remove_repeated_lines(docs).count() == len(rows)
    assert line_dedup.remove_repeated_lines(none).count() == 0


def _shingles(text, size):
    own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(own[i:i + size]) for i in range(max(len(own) - size + 1, min(len(own), 1)))}


def test_repeated_lines_equal_a_plain_search(spark):
    dice = random.Random(8)
    texts = ["\n".join(dice.choice(["a", "b", "c", "\r", " \t"]) for _ in range(dice.randint(0, 12))) for _ in range(60)]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        lines, lost = text.split("\n"), set()
        for at in range(len(lines) - 2):
            window = tuple(lines[at:at + 3])
            if "".join(window).strip():
                lost |= {at, at + 1, at + 2} if window in seen else set()
                seen.add(window)
        expected[i] = ("\n".join(line for at, line in enumerate(lines) if at not in lost), len(lines), len(lost))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    found = line_dedup.remove_repeated_lines(docs).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in found} == expected


def test_near_duplicates(docs, none, rows):
    named = {r[0]: _shingles(r[1], 3) for r in rows if r[0] is not None}
    expected = {i: i for i in named}
    for a in sorted(named):
        for b in sorted(named):
            if a < b and named[a] and 100 * len(named[a] & named[b]) >= 85 * len(named[a] | named[b]):
                low, high = sorted((expected[a], expected[b]))
                expected = {k: low if v == high else v for k, v in expected.items()}
    found = near_duplicates.near_duplicate_groups(docs, shingle=3, percent=85).collect()
    assert len(found) == len(rows) and len(set(expected.values())) < len(expected)
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(named[r.doc_id]), expected[r.doc_id], expected[r.doc_id] == r.doc_id)
    assert near_duplicates.near_duplicate_groups(none).count() == 0


def test_near_duplicates_in_groups_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    texts = []
    for _ in range(3):  # texts that drift: each is close to the next ones only, and all share a long passage
        drift, passage = words(90).split(), words(150)
        texts += [f"{passage} {' '.join(drift[at:at + 40])}" for at in range(0, 50, 2)]
    for _ in range(12):  # pairs beside the main part of their group
        end = words(30)
        texts += [f"{passage} {end}", f"{passage} {end} more"]
    _dice.shuffle(texts)
    sets = [_shingles(t, 5) for t in texts]
    expected = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 88 * len(sets[a] | sets[b]):
            low, high = sorted((expected[a], expected[b]))
            expected = [low if c == high else c for c in expected]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    found = near_duplicates.near_duplicate_groups(docs, percent=88).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(expected)) and 5 < len(set(expected)) < 40


def test_near_duplicates_in_one_very_large_group(spark):
    base, other = words(60), words(60)
    docs = spark.range(20_000).selectExpr("id AS doc_id", f"concat('{base} end', id) AS text")
    docs = docs.union(spark.range(20_000, 20_003).selectExpr("id", f"concat('{other} end', id)"))
    found = near_duplicates.near_duplicate_groups(docs).groupBy("component_id").count().collect()
    assert {tuple(r) for r in found} == {(0, 20_000), (20_000, 3)}


def test_texts_that_are_no_candidates_are_left_out_before_they_move(spark):
    known = spark.range(0, 4000, 2).selectExpr("id - 1000 as node")
    rows = spark.range(20000).selectExpr("id - 1000 as doc_id")
    found = {r.doc_id for r in rows.filter(near_duplicates._among(known, "node", "doc_id")).collect()}
    expected = set(range(-1000, 3000, 2))
    assert expected <= found and len(found - expected) < 20
    assert rows.filter(near_duplicates._among(known.limit(0), "node", "doc_id")).isEmpty()


def test_signatures_of_long_unrelated_texts_differ():
    long = words(5000)
    signatures = near_duplicates._sketches(pa.array([long, words(5000), long + " end"]), 5)[4].to_pylist()
    first, other, near = (np.frombuffer(s, np.uint8) for s in signatures)
    assert np.mean(first == other) < 0.1 and np.mean(first == near) > 0.9


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3), (2, 1)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a BIGINT, b BIGINT")).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, **{i: 100 for i in range(101, 160)}}


def check_repeated_bytes(docs, rows):
    first = {}
    for i, text in sorted((r[0], (r[1] or "").encode()) for r in rows if r[0] is not None):
        for at in range(len(text) - 49):
            first.setdefault(text[at:at + 50], i)
    found = repeats.remove_spans(repeats.repeated_spans(docs), keep=["doc_id", "text"]).collect()
    assert len(found) == len(rows)
    for r in found:
        text = (r.text or "").encode()
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 49) if r.doc_id is not None else []:
            if first[text[at:at + 50]] < r.doc_id:
                gone[at:at + 50] = True
        assert bytes(r.kept) == bytes(np.frombuffer(text, np.uint8)[~gone]) and r.n_removed == gone.sum()


def test_repeated_bytes(docs, none, rows):
    check_repeated_bytes(docs, rows)
    assert repeats.repeated_spans(none).count() == 0


def test_repeated_bytes_at_edges_and_in_periodic_texts(spark):
    texts = []
    for size in (49, 50, 51, 60):  # a passage at the start, the end and in the middle, just long enough or not
        passage = words(20)[:size]
        texts += [passage, passage + words(9), words(9) + passage, words(12) + passage + words(12)]
    for period in ("a", "ab", "abcdefg ", words(4)[:17], words(5)[:23]):  # each q-gram occurs many times
        texts += [(period * 90)[:n] for n in (50, 83, 200)] + [words(6) + (period * 90)[3:95] + words(6)]
    _dice.shuffle(texts)
    rows = [(i // 2 if i % 9 == 0 else i, text) for i, text in enumerate(texts)]  # some ids stand twice
    check_repeated_bytes(spark.createDataFrame(rows, "doc_id BIGINT, text STRING").repartition(3), rows)


def test_languages(spark, docs, none, rows):
    dutch, greek = ["het een van de", "een huis en de boom"], ["το σπίτι και", "η θάλασσα είναι"]
    labelled = [(t * 20, lang) for lang, texts in (("nl", dutch), ("el", greek)) for t in texts] + [(None, "nl"), ("x", None)]
    model = language_id.train(spark.createDataFrame(labelled, "text STRING, lang STRING"))
    mixed = spark.createDataFrame([(1, "het huis en de boom " * 3 + "η θάλασσα και το σπίτι"), (2, "12 !"), (3, None)], "doc_id BIGINT, text STRING")
    found = {r.doc_id: r for r in language_id.identify(mixed, model).collect()}
    assert [(s.first, s.last, s.lang) for s in found[1].lang_spans] == [(0, 15, "nl"), (15, 20, "el")]
    assert found[1].lang_pred == "nl" and 0.5 < found[1].score < 1
    assert found[2].lang_pred == found[3].lang_pred == "und" and found[2].score == 0
    assert language_id.identify(docs, model).count() == len(rows) and language_id.identify(none, model).count() == 0


def test_language_spans_equal_the_best_of_all_labellings():
    rng = np.random.default_rng(6)
    for trial in range(300):
        scores = rng.normal(scale=rng.choice([2, 6, 12]), size=(rng.integers(1, 7), 3)).astype(np.float32)

        def worth(labels):
            changes = sum(a != b for a, b in itertools.pairwise(labels))
            return sum(float(s[k]) for s, k in zip(scores, labels)) - language_id.SWITCH_PENALTY * changes

        spans = language_id._spans(scores)
        found = [k for first, last, k in spans for _ in range(first, last)]
        assert len(found) == len(scores) and [s[0] for s in spans[1:]] == [s[1] for s in spans[:-1]]
        assert worth(found) == pytest.approx(max(map(worth, itertools.product(range(3), repeat=len(scores)))), abs=1e-3)


def test_languages_and_signatures_take_little_memory_at_a_time(spark, monkeypatch):
    handled = []
    monkeypatch.setattr(language_id, "with_columns_from_text", lambda df, *a: handled.append(a[-1]) or df)
    monkeypatch.setattr(near_duplicates, "with_columns_from_text", lambda df, *a: handled.append(a[-1]) or with_columns_from_text(df, *a))
    rows = spark.createDataFrame([(1, "some words here")], "doc_id LONG, text STRING")
    language_id.identify(rows, None)
    near_duplicates.near_duplicate_groups(rows)
    text = "some words of a made-up text " * 40_000
    model = language_id.LanguageModel(["en"], np.arange(1), np.ones((1, 1), np.float32), np.ones((len(language_id.SCRIPT_NAMES), 1)))
    for kernel, most in zip((lambda t: model.label(t.to_pylist()), lambda t: near_duplicates._sketches(t, 5)), handled, strict=True):
        tracemalloc.start()
        kernel(pa.array([text[:1000]] * (most // 1000)))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 32 << 20


def test_language_models_tell_all_trigrams_of_large_alphabets_apart(spark):
    dice = random.Random(9)
    letters = [chr(c) for c in [*range(0x61, 0x7B), *range(0xE0, 0xF7), *range(0x430, 0x450), *range(0x3041, 0x3091)]]
    han = [chr(c) for c in range(0x4E00, 0x5E00)]
    texts = {name: " ".join("".join(dice.choices(letters, k=6)) for _ in range(20_000)) + " ".join(dice.sample(han, 2000)) for name in "ab"}
    model = language_id.train(spark.createDataFrame([(t, name) for name, t in texts.items()], "text STRING, lang STRING"))
    seen = {name: Counter() for name in texts}
    for name, text in texts.items():
        for word in re.findall(r"\w+", text):
            for at, letter in enumerate(word):
                near = [word[i] if 0 <= i < len(word) and letter < "\u4e00" > word[i] else "" for i in (at - 1, at + 1)]
                seen[name][near[0], letter, near[1]] += 1
    assert len(model.trigrams) == len(seen["a"] | seen["b"]) > 1 << 16
    total = {name: sum(counts.values()) + len(model.trigrams) / 2 for name, counts in seen.items()}
    for before, letter, after in dice.sample(sorted(seen["a"]), 500):
        key = ord(letter) + (ord(before or "\0") << 21) + (ord(after or "\0") << 42)
        own = [math.log((seen[name][before, letter, after] + 0.5) / total[name]) for name in "ab"]
        assert model.scores[model.rows(np.array([key]))[0]].tolist() == pytest.approx(own, abs=1e-4)


def test_quality_learns_from_labels(spark, docs, none, rows):
    texts = [(i, words(60) if i % 2 else " ".join(f"{w.upper()}!!" for w in words(60).split())) for i in range(300)]
    seen = quality.text_features(spark.createDataFrame(texts, "doc_id BIGINT, text STRING"), keep=["doc_id"])
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(900, None), (None, 1)], "doc_id BIGINT, label INT")
    model = quality.train(labels, seen)
    found = quality.score(seen.filter("doc_id >= 200"), model).collect()
    assert np.mean([r.predicted == r.doc_id % 2 for r in found]) > 0.95
    scores = quality.score(quality.text_features(docs), model).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    assert quality.score(quality.text_features(none), model).count() == 0
    untaught = quality.train(labels.limit(0), seen)
    assert quality.score(seen, untaught).count() == 300


def test_urls(spark):
    good = [f"https://site{i}.org/read/{i}" for i in range(60)]
    bad = [f"http://x{i}.example.org/es/buy-{i}" for i in range(60)]
    odd = ["https://A.Example.ORG/en/12?q#f", "https://notorg/x", "http://w.com/de/1", "http://com/fr/", None, "no url", "", "http://x.net", "http://shop.net/es/buy-3", "https://site.net/read/9"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate([*good, *bad, *odd, odd[0]])], "page_id BIGINT, url STRING, host STRING")
    found = {r.page_id: r for r in urls.judge_urls(pages).collect()}
    assert len(found) == 131
    at = {u: found[120 + i] for i, u in enumerate(odd)}
    assert tuple(at[odd[0]])[2:6] == ("a.example.org", "/en/12", "example.org/en/1", "block") == tuple(found[130])[2:6]
    assert at[odd[1]].rule is None and at[odd[2]].rule == "com/de/" and at[odd[3]].rule == "com/fr/"
    assert (at[None].host, at[None].path) == ("", "") == (at["no url"].host, at["no url"].path)
    assert at["http://shop.net/es/buy-3"].verdict == "block" and at["https://site.net/read/9"].verdict == "allow"
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_urls_without_examples_of_both_kinds_or_without_text(spark):
    good = [(f"https://site{i}.org/read/{i}", "kept", i) for i in range(40)]
    bad = [(f"http://x{i}.example.org/es/buy-{i}", "kept", i) for i in range(40)]
    open_ones = [("http://shop.net/es/buy-3", "kept", 1), (None, None, None), ("", "kept", 2)]
    schema = "url STRING, said STRING, _row INT"
    for taught in (good, bad, []):
        found = urls.judge_urls(spark.createDataFrame([*taught, *open_ones], schema)).filter("rule is null").collect()
        assert [(r.verdict, r.gain) for r in found] == [("allow", 0.0)] * 3
    found = urls.judge_urls(spark.createDataFrame([*good, *bad, *open_ones], schema))
    assert found.columns == ["url", "said", "_row", "host", "path", "rule", "verdict", "gain"]
    rows = {r.url: r for r in found.collect()}
    assert rows[None].gain == rows[""].gain == 0 and rows[open_ones[0][0]].verdict == "block"
    assert sorted(tuple(r)[:3] for u, r in rows.items() if u) == sorted([*good, *bad, open_ones[0]])


def test_url_models_keep_rare_sequences(spark):
    common = [(f"http://shop.org/page/{i % 10}", i % 2 == 0) for i in range(3000)]
    rows = [*common, ("http://quiz.org/", True), ("http://quit.org/", False), ("http://quiz.net/", None)]
    found = {r.gram: r for r in urls.train(spark.createDataFrame(rows, "said STRING, good BOOLEAN")).collect()}
    seen = {True: Counter(), False: Counter(), None: Counter()}
    for said, good in rows:
        text = "^^^^" + said + "$"
        for at in range(4, len(text)):
            seen[good].update(text[at - k:at + 1] for k in range(5))
    context = {good: Counter() for good in seen}
    for good, counts in seen.items():
        for gram, n in counts.items():
            context[good][gram[:-1]] += n

    def chance(gram, good):
        if not gram:
            return 1 / 128
        shorter = chance(gram[1:], good)
        if not seen[True][gram] + seen[False][gram]:
            return shorter
        return (seen[good][gram] + 4 * shorter) / (context[good][gram[:-1]] + 4)

    assert set(found) == {g for counts in seen.values() for g in counts if len(g) == 5}
    for gram, r in found.items():
        assert r.gain == pytest.approx(math.log(chance(gram, True) / chance(gram, False)), abs=1e-8)
    assert found["/quiz"].gain > 0.5 and found["/quit"].gain < -0.5


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[700:1000] = vectors[700]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0, None]), (2004, [1.0]), (None, vectors[0].tolist())]
    table = spark.createDataFrame([*rows, *odd], "vec_id BIGINT, embedding ARRAY<FLOAT>")
    found = neighbours.nearest(table, table.filter("vec_id % 20 == 0"), k=20).collect()
    exact, hits = vectors.astype(float), 0
    for q in range(0, 1500, 20):
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r[0] for r in own] == list(range(1, 21)) and q not in {r[1] for r in own}
        scores = exact @ exact[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(1500), -np.round(scores, 9)))[:20]
        hits += len({r[1] for r in own} & set(best.tolist()))
    assert hits / (75 * 20) >= 0.9
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


@pytest.mark.parametrize("dimensions", [32, 1])
def test_neighbours_of_vectors_that_point_the_same_way(spark, dimensions):
    rng = np.random.default_rng(3)
    vectors = np.full((3000, 32), 3.0)
    vectors[:, :dimensions] += rng.normal(size=(3000, dimensions))  # with one, few pivots differ and most footrules tie
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    found = neighbours.nearest(table, table.filter("vec_id % 50 == 0"), k=20).collect()
    hits = 0
    for q in range(0, 3000, 50):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        least = np.sort(scores)[-20]
        hits += sum(r.score >= least - 1e-12 for r in found if r.query_id == q)
    assert hits / (60 * 20) >= 0.9


@pytest.mark.parametrize("spread", [0.25, 1.0])
def test_neighbours_of_vectors_with_unequal_lengths(spark, spread):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(4000, 32))
    vectors *= (np.exp(spread * rng.normal(size=4000)) / np.linalg.norm(vectors, axis=1))[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, rows[100]], "vec_id BIGINT, embedding ARRAY<DOUBLE>")  # a repeated query row
    found = neighbours.nearest(table, table.filter("vec_id % 50 == 0"), k=20).collect()
    hits = 0
    for q in range(0, 4000, 50):
        own = [r for r in found if r.query_id == q]
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len({r.vec_id for r in own} & set(np.argsort(-scores)[:20].tolist()))
        assert sorted(r["rank"] for r in own) == list(range(1, 21))
        if q == 100:
            assert len({r.vec_id for r in own}) == 20
    assert hits / (80 * 20) >= 0.9
