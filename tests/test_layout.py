"""The map of neighbouring courses keeps more neighbours than a plain projection, however it is cut."""

from __future__ import annotations

import os

import numpy as np
import pytest

from engagelens.operators.layout import neighbour_map
from engagelens.plans import recommendations
from engagelens.plans.courses import person_tokens
from engagelens.sources.tables import Tables


def lost(similarity: np.ndarray, places: np.ndarray) -> int:
    """Neighbours (ten most similar, above 0) that are not among the ten nearest on the map."""
    alike = similarity.copy()
    np.fill_diagonal(alike, -1)
    apart = ((places[:, None] - places[None]) ** 2).sum(2)
    np.fill_diagonal(apart, np.inf)
    near = np.argsort(-alike, axis=1, kind="stable")[:, :10]
    seen = np.argsort(apart, axis=1, kind="stable")[:, :10]
    return sum(len({j for j in a if alike[i, j] > 0} - set(b)) for i, (a, b) in enumerate(zip(near, seen)))


def projected(similarity: np.ndarray) -> np.ndarray:
    u, s, _ = np.linalg.svd(similarity - similarity.mean(0))
    return u[:, :2] * s[:2]


def test_course_map_keeps_neighbours(spark, root):
    base = os.path.join(root, "sf0.1")
    found = {r.course_code: r for r in recommendations.course_neighbour_map(spark, base).collect()}
    held = person_tokens(Tables(spark, base)).distinct().toPandas()
    codes = sorted(held.course_code.unique())
    assert sorted(found) == codes and all(np.isfinite([r.x, r.y]).all() for r in found.values())
    holds = (held.assign(one=1).pivot(index="person_code", columns="course_code", values="one").fillna(0))[codes].to_numpy()
    shared = holds.T @ holds
    similarity = np.round(shared / np.sqrt(np.outer(np.diag(shared), np.diag(shared))), 15)
    places = np.array([(found[c].x, found[c].y) for c in codes])
    assert lost(similarity, places) <= 0.9 * lost(similarity, projected(similarity))


@pytest.mark.parametrize("strip", [512, 25])
def test_map_repeats_exactly_and_works_in_strips(spark, strip):
    # Items on a ring, each similar to those up to eight places away.
    n = 70
    rows = [(f"i{a:02}", f"i{(a + d) % n:02}", 1 - abs(d) / 9) for a in range(n) for d in range(-8, 9) if d]
    similar = spark.createDataFrame(rows, "item STRING, other STRING, similarity DOUBLE")
    items = similar.select("item").distinct()
    found = {r.item: (r.x, r.y) for r in neighbour_map(items, similar, strip=strip).collect()}
    assert found == {r.item: (r.x, r.y) for r in neighbour_map(items.repartition(3), similar.repartition(5), strip=strip).collect()}
    similarity = np.eye(n)
    for a, b, s in rows:
        similarity[int(a[1:]), int(b[1:])] = s
    assert lost(similarity, np.array([found[f"i{a:02}"] for a in range(n)])) < 0.4 * 10 * n
    assert neighbour_map(items.limit(0), similar.limit(0)).count() == 0
