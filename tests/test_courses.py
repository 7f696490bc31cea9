"""Course catalogue, corpus, embeddings, similarity search and 2-D maps."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest
from pyspark.sql import functions as F

from engagelens.operators.embeddings import item_sequences, project_2d
from engagelens.operators.similarity import all_nearest, nearest_to
from engagelens.plans import courses as C
from engagelens.plans import courses_sql as S

from .conftest import assert_same_rows, duck_for

CASES = [
    (C.course_catalogue, S.COURSE_CATALOGUE),
    (C.course_sequences, S.COURSE_SEQUENCES),
    (C.course_token_counts, S.COURSE_TOKEN_COUNTS),
    (C.course_code_labels, S.COURSE_CODE_LABELS),
    (C.course_co_enrolment, S.COURSE_CO_ENROLMENT),
    (C.embedding_neighbours, S.EMBEDDING_NEIGHBOURS),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, root, folder, query, sql):
    base = os.path.join(root, folder)
    assert_same_rows(query(spark, base), sql, base)


def test_sequences_sort_as_text_and_keep_everyone(spark):
    df = spark.createDataFrame([(1, "A2"), (1, "A10"), (1, "A2"), (2, "A7")], "p long, t string")
    got = {r.p: r.items for r in item_sequences(df, "p", "t").collect()}
    assert got == {1: ["A10", "A2", "A2"], 2: ["A7"]}


def test_embeddings_vocabulary_and_repeatability(spark, root):
    base = os.path.join(root, "sf0.01")
    first = {r.course_code: r for r in C.course_embeddings(spark, base).collect()}
    counts = duck_for(base).sql(S.COURSE_TOKEN_COUNTS).fetchall()
    assert set(first) == {code for code, occ, _, _ in counts if occ >= 10}
    for r in first.values():
        v = np.array(r.vector)
        assert v.shape == (100,) and np.isfinite(v).all() and np.abs(v).sum() > 0
    again = {r.course_code: r.vector for r in C.course_embeddings(spark, base).collect()}
    for code, r in first.items():
        assert np.allclose(r.vector, again[code])


def test_planted_groups_are_closer(spark):
    # made-up corpus: two groups of courses that never share a person
    rows = []
    rng = np.random.default_rng(7)
    for p in range(400):
        group = ["G1", "G2", "G3", "G4"] if p % 2 else ["H1", "H2", "H3", "H4"]
        rows += [(p, c) for c in rng.choice(group, size=4)]
    df = spark.createDataFrame(rows, "person long, course string")
    seqs = item_sequences(df, "person", "course", out="items")
    from engagelens.operators.embeddings import fit_item_vectors

    vecs = {r.word: np.array(r.vector) for r in fit_item_vectors(seqs, "items").collect()}

    def cos(a, b):
        return float(vecs[a] @ vecs[b] / np.linalg.norm(vecs[a]) / np.linalg.norm(vecs[b]))

    again = fit_item_vectors(seqs.repartition(5), "items", partitions=3).collect()
    assert {r.word: r.vector for r in again} == {w: v.tolist() for w, v in vecs.items()}
    within = np.mean([cos("G1", "G2"), cos("H1", "H2"), cos("G3", "G4"), cos("H3", "H4")])
    across = np.mean([cos("G1", "H1"), cos("G2", "H2"), cos("G3", "H3"), cos("G4", "H4")])
    assert within > across


def test_nearest_to_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(60, 8))
    df = spark.createDataFrame([(i, data[i].tolist()) for i in range(60)], "id long, v array<double>")
    got = nearest_to(df, "id", "v", 5, k=10).orderBy("rank").collect()
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    sims = unit @ unit[5]
    order = [i for i in np.lexsort((np.arange(60), -sims)) if i != 5][:10]
    assert [r.id for r in got] == [5, *order]
    assert np.allclose([r.similarity for r in got[1:]], sims[order])


def test_all_nearest_blocks_agree_with_one_block(spark):
    rng = np.random.default_rng(11)
    rows = [(i, rng.normal(size=6).tolist(), i % 3) for i in range(90)]
    rows.append((90, [0.0] * 6, 1))   # zero vector: left out
    rows.append((91, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1))  # incomplete vector: left out
    rows.append((92, [1.0, 2.0], 2))  # other dimension: only compared with its own kind
    df = spark.createDataFrame(rows, "id long, v array<double>, label int")
    one = sorted(tuple(r) for r in all_nearest(df, "id", "v", "label", k=5, block_size=1000).collect())
    many = sorted(tuple(r) for r in all_nearest(df, "id", "v", "label", k=5, block_size=7).collect())
    assert len(one) == len(many)
    for a, b in zip(one, many):
        assert a[:3] == b[:3] and abs(a[3] - b[3]) < 1e-12 and a[4] == b[4]
    ids = {r[0] for r in one}
    assert 90 not in ids and 91 not in ids and 92 in ids


def test_projection_matches_numpy(spark, root):
    base = os.path.join(root, "sf0.01")
    got = C.embedding_projection_2d(spark, base).toPandas().sort_values("vec_id")
    emb = duck_for(base).sql("SELECT vec_id, embedding FROM embeddings WHERE embedding IS NOT NULL ORDER BY vec_id").df()
    dims = emb["embedding"].map(len)
    d = dims.mode().min()
    keep = emb[(dims == d) & emb["embedding"].map(lambda e: all(x is not None and x == x for x in e))]
    x = np.stack(keep["embedding"].to_numpy()).astype(np.float64)
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xc, rowvar=False))
    top = vecs[:, np.argsort(vals)[::-1][:2]]
    for j in range(2):
        if top[np.abs(top[:, j]).argmax(), j] < 0:
            top[:, j] *= -1
    expected = xc @ top
    assert list(got["vec_id"]) == list(keep["vec_id"])
    assert np.allclose(got["x"].to_numpy(), expected[:, 0], atol=1e-6)
    assert np.allclose(got["y"].to_numpy(), expected[:, 1], atol=1e-6)
    assert abs(got["x"].mean()) < 1e-6 and abs(np.corrcoef(got["x"], got["y"])[0, 1]) < 1e-6


def test_similar_courses_and_map(spark, root):
    base = os.path.join(root, "sf0.01")
    near = C.similar_courses(spark, base, "A101").orderBy("rank").collect()
    assert near[0].course_code == "A101" and near[0].similarity == 1.0
    assert [r.rank for r in near] == list(range(len(near))) and len(near) == 11
    sims = [r.similarity for r in near[1:]]
    assert sims == sorted(sims, reverse=True)
    cmap = C.course_map(spark, base)
    embedded = C.course_embeddings(spark, base).select("course_code")
    assert cmap.select("course_code").distinct().count() == embedded.join(
        C.course_catalogue(spark, base).select("course_code").distinct(), "course_code").count()
    assert cmap.filter(F.col("x").isNull() | F.col("y").isNull()).count() == 0


def test_projection_helper_centres(spark):
    rng = np.random.default_rng(5)
    df = spark.createDataFrame([(i, rng.normal(size=4).tolist()) for i in range(30)], "id long, v array<double>")
    out = project_2d(df, "v").toPandas()
    assert abs(out["x"].mean()) < 1e-9 and abs(out["y"].mean()) < 1e-9


def test_all_nearest_breaks_ties_of_repeated_vectors_by_id(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(12, 5))
    # Copies and positive multiples of the same vectors: many exactly equal similarities.
    data = np.vstack([base, base, base * 3.0, base[:4] * 0.5])
    rows = [(int(i), data[i].tolist(), int(i % 4)) for i in range(len(data))]
    df = spark.createDataFrame(rows, "id long, v array<double>, label int")
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    sims = unit @ unit.T
    ids = np.arange(len(data))
    for block_size in (1000, 9, 4):
        got = {}
        for r in all_nearest(df, "id", "v", "label", k=6, block_size=block_size).collect():
            got.setdefault(r.query_id, []).append((r.rank, r.neighbour_id))
        for q in ids:
            others = ids[ids != q]
            order = others[np.lexsort((others, -np.round(sims[q, others], 12)))][:6]
            assert [n for _, n in sorted(got[q])] == [q, *order.tolist()], (block_size, q)


def test_no_frequent_token_and_long_sequences(spark):
    from engagelens.operators.embeddings import fit_item_vectors, project_2d

    rare = spark.createDataFrame([(1, ["a", "b"])], "person INT, items ARRAY<STRING>")
    empty = fit_item_vectors(rare, "items")
    assert empty.columns == ["word", "vector"] and empty.count() == 0
    assert project_2d(empty, "vector").count() == 0
    # Past the thousandth token only these two words stand together.
    long = spark.createDataFrame([(1, ["a"] * 1500 + ["b", "c"] * 20)], "person INT, items ARRAY<STRING>")
    assert {r.word for r in fit_item_vectors(long, "items").collect()} == {"a", "b", "c"}


def test_neighbours_of_proportional_and_nan_vectors(spark):
    from engagelens.operators.similarity import all_nearest

    rows = [(i, [0.1 * i, 0.7 * i, 0.3 * i], 0) for i in range(1, 13)]
    rows += [(i, [float("nan"), 1.0, 1.0], 0) for i in range(20, 32)]
    found = all_nearest(spark.createDataFrame(rows, "id BIGINT, v ARRAY<DOUBLE>, label INT"), "id", "v", "label", block_size=4).collect()
    assert {r.query_id for r in found} == set(range(1, 13)) == {r.neighbour_id for r in found}
    assert len(found) == 12 * 11 and all(-1 <= r.similarity <= 1 for r in found)


def test_saved_vectors_serve_search_and_map(spark, root, tmp_path):
    base, path = os.path.join(root, "sf0.001"), str(tmp_path / "vectors")
    saved = C.course_embeddings(spark, base, path)
    code = saved.orderBy("course_code").first().course_code
    near = C.similar_courses(spark, base, code, vectors_path=path).collect()
    assert near[0].course_code == code and near[0].similarity == 1.0
    assert C.course_map(spark, base, vectors_path=path).count() >= saved.count()
    assert C.course_map(spark, base, course="no such title", vectors_path=path).count() == 0


def test_words_solved_together_share_the_vectors_of_their_contexts():
    from engagelens.operators.embeddings import _solver

    rng = np.random.default_rng(2)
    solve = _solver(rng.normal(size=(4, 3)), np.full(4, 0.25))
    contexts = pa.table({"context": ["y", "x"], "vector": pa.array(rng.normal(size=(2, 3)).tolist(), pa.list_(pa.float64()))})
    own = pa.table({"word": ["b", "a", "c", "b"], "context": pa.array(["x", "y", None, "y"]), "n": [3, 1, 0, 2]})
    together = {r["word"]: r["vector"] for r in solve(own, contexts).to_pylist()}
    assert set(together) == {"a", "b", "c"}
    for word, vector in together.items():
        alone = own.filter(pa.compute.equal(own["word"], word))
        assert solve(alone, contexts).to_pylist() == [{"word": word, "vector": vector}]
    assert solve(own.slice(2, 1), contexts.slice(0, 0))["vector"].to_pylist() == [together["c"]]


def test_all_nearest_of_many_vectors_in_few_blocks(spark):
    from engagelens.operators.similarity import _blocks

    rng = np.random.default_rng(8)
    data = rng.integers(-3, 4, size=(2500, 3)).astype(float)  # few directions, so most places are tied
    data[(data == 0).all(1)] = 1
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(data)], "id BIGINT, v ARRAY<DOUBLE>, label INT")
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    keys = -np.round(unit @ unit.T, 12)
    np.fill_diagonal(keys, -2)
    expected = np.argsort(keys, axis=1, kind="stable")[:, :4]
    found = sorted((r.query_id, r.rank, r.neighbour_id) for r in all_nearest(df, "id", "v", "label", k=3).collect())
    assert np.array_equal(np.array(found)[:, 2].reshape(-1, 4), expected)
    # Every vector travels once for each block; with six times the vectors that is hardly more often.
    assert _blocks(600_000, 64, 12) <= 1.5 * _blocks(100_000, 64, 12)


def test_search_without_saved_vectors_saves_them_first(spark, root):
    found = C.similar_courses(spark, os.path.join(root, "sf0.001"))
    assert any("course-vectors" in path for path in found.inputFiles())


def test_map_without_saved_vectors_saves_them_first(spark, root):
    found = C.course_map(spark, os.path.join(root, "sf0.001"))
    assert any("course-vectors" in path for path in found.inputFiles())


def test_neighbours_are_counted_in_both_directions(spark):
    from engagelens.operators.embeddings import neighbour_counts

    rows = [["a", "b", "a", "c"], ["c", "b", None, "b", "b"], ["a"], []]
    expected = Counter((s[i], s[j]) for s in rows for i in range(len(s)) for j in range(len(s)) if 0 < abs(i - j) <= 2)
    found = neighbour_counts(spark.createDataFrame([(r,) for r in rows], "items ARRAY<STRING>"), "items", 2).collect()
    assert {(r.word, r.context): r.n for r in found} == expected and len(found) == len(expected)


def test_words_with_lists_of_contexts_have_the_same_vectors(monkeypatch):
    from engagelens.operators import embeddings

    rng = np.random.default_rng(4)
    drawn = rng.normal(size=(4, 3)), np.full(4, 0.25)
    contexts = pa.table({"context": pa.array([3, 1, 2], pa.int32()), "vector": pa.array(rng.normal(size=(3, 3)).tolist(), pa.list_(pa.float64()))})
    lists = {"b": ([1, 2, 3], [4, 1, 2]), "a": ([2], [3]), "c": ([None], [0]), "d": ([1, 3], [1, 1])}
    rows = [(w, c, n) for w, own in lists.items() for c, n in zip(*own)]
    plain = pa.table({k: pa.array(v, t) for k, v, t in zip(["word", "context", "n"], zip(*rows), [pa.string(), pa.int32(), pa.int64()])})
    packed = pa.table({"word": [*lists], "contexts": pa.array([v[0] for v in lists.values()], pa.list_(pa.int32())),
                       "times": pa.array([v[1] for v in lists.values()], pa.list_(pa.int64()))})
    expected = {r["word"]: r["vector"] for r in embeddings._solver(*drawn)(plain, contexts).to_pylist()}
    for most in (1, 4, 100):
        monkeypatch.setattr(embeddings, "_UNPACKED", most)
        assert {r["word"]: r["vector"] for r in embeddings._list_solver(*drawn)(packed, contexts).to_pylist()} == expected
