"""The corpus pipeline, stage by stage and as a whole, on invented texts with planted copies and passages."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from engagelens.llm import language_id

_dice = random.Random(12)
ALPHABETS = {"xa": "aeioubdgklm", "xb": "yöüäwrstnhz"}  # two made-up languages
WORDS = {lang: ["".join(_dice.choices(letters, k=_dice.randint(3, 8))) for _ in range(300)] for lang, letters in ALPHABETS.items()}


def prose(lang: str, n: int = 60) -> str:
    return " ".join(_dice.choices(WORDS[lang], k=n))


def test_pipeline_removes_what_was_planted_and_nothing_else(spark, tmp_path):
    texts = {k: prose(("xa", "xb")[k % 2], 120) for k in range(60)}
    passage, lines = prose("xa", 25), "\n".join(prose("xb", 8) for _ in range(4))
    texts |= {60: texts[3] + " end", 61: texts[4], 62: f"{prose('xa')} {passage} {prose('xa')}", 63: "123 456", 64: None, 65: ""}
    texts |= {66: f"{prose('xb')}\n{lines}", 67: f"{prose('xb')}\n{lines}\n{prose('xb')}", 68: lines}
    rows = [(k, t, ("xa", "xb")[k % 2] if k < 60 else None, "made up", len(t or ""), k, f"own {k}", "s") for k, t in texts.items()]
    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, n_lines INT, item_ids STRING, score STRING"
    docs = spark.createDataFrame(rows, schema).repartition(3)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q1", passage)], "item_id STRING, text STRING").write.parquet(str(tmp_path / "benchmark.parquet"))

    gone = [{63, 64, 65}, {68}, {60, 61}, {62}]
    left = set(texts)
    for (name, stage), dropped in zip(corpus_pipeline.STAGES, gone):
        docs = corpus_pipeline.saved(stage(spark, docs, str(tmp_path)), "stage")
        kept = {r.doc_id: r for r in docs.collect()}
        left -= dropped
        assert set(kept) == left, name
        assert docs.schema.names == [part.split()[0] for part in schema.split(", ")], name
        assert all((r.n_lines, r.item_ids, r.score) == (k, f"own {k}", "s") for k, r in kept.items()), name
    assert kept[67].text == "\n".join(texts[67].split("\n")[::5]) and kept[67].n_chars == len(kept[67].text)
    assert all(kept[k].text == texts[k] for k in left - {67})
    result = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {k: r.decoded for k, r in result.items()} == {k: r.text for k, r in kept.items()}


def test_spans_equal_the_best_of_all_labellings():
    rng = np.random.default_rng(6)
    for _ in range(300):
        scores = rng.normal(scale=rng.choice([3, 8]), size=(rng.integers(1, 8), 3))
        best = scores[0]
        for row in scores[1:]:
            best = row + np.maximum(best, best.max() - language_id.SWITCH_PENALTY)
        spans = language_id._spans(scores)
        value = sum(scores[b:e, k].sum() for b, e, k in spans) - language_id.SWITCH_PENALTY * (len(spans) - 1)
        assert np.isclose(value, best.max()) and spans[0][0] == 0 and spans[-1][1] == len(scores)


def test_tokens_are_written_before_they_are_decoded(spark):
    docs = spark.createDataFrame([(1, prose("xa"), "xa", "made up"), (2, None, None, None)], "doc_id BIGINT, text STRING, lang STRING, source STRING")
    found = corpus_pipeline.to_tokens(spark, docs, "")
    assert any("corpus-tokens" in path for path in found.inputFiles())
    assert {r.doc_id: r.decoded for r in found.collect()} == {r.doc_id: r.text for r in docs.collect()}
