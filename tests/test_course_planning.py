"""Scorecards, participation, trends, recommendations, forecasts and chosen scatter plots."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from engagelens.operators.fixed_effects import within_group_fit
from engagelens.operators.walks import restart_walk
from engagelens.plans import cases, cases_sql, courses, courses_sql, engagement, forecast, participation, participation_sql
from engagelens.plans import recommendations, scatter, scorecard
from engagelens.sources.tables import Tables

from .conftest import assert_same_rows

CASES = [
    (cases.area_case_trend, cases_sql.AREA_CASE_TREND),
    (participation.forum_rule_audit, participation_sql.FORUM_RULE_AUDIT),
    (participation.module_drop_off, participation_sql.MODULE_DROP_OFF),
    (scorecard.course_scorecard, participation_sql.COURSE_SCORECARD),
    (recommendations.person_course_recommendations, courses_sql.PERSON_COURSE_RECOMMENDATIONS),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, root, folder, query, sql):
    base = os.path.join(root, folder)
    assert_same_rows(query(spark, base), sql, base)


def test_within_group_fit_equals_a_fit_with_a_column_per_group(spark):
    draw = np.random.default_rng(5)
    group, a = draw.integers(0, 6, 200), draw.normal(size=200)
    b = (draw.random(200) < 0.3).astype(int)
    y = 3 * a - 2 * b + 10 * group + draw.normal(size=200)
    rows = spark.createDataFrame([(int(g), float(p), int(q), float(r)) for g, p, q, r in zip(group, a, b, y)], "g INT, a DOUBLE, b INT, y DOUBLE")
    found = {r.term: r for r in within_group_fit(rows, "g", "y", ["a", "b"]).collect()}
    design = np.column_stack([a, b, group[:, None] == np.arange(6)])
    fitted, left, *_ = np.linalg.lstsq(design, y)
    errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * left[0] / (200 - 8))
    for i, term in enumerate("ab"):
        assert found[term].coefficient == pytest.approx(fitted[i])
        assert found[term].standard_error == pytest.approx(errors[i])
        assert found[term].t_value == pytest.approx(fitted[i] / errors[i])
    same = rows.withColumn("b", 2 * F.col("a"))
    assert {(r.coefficient, r.n) for r in within_group_fit(same, "g", "y", ["a", "b"]).collect()} == {(None, 200)}
    assert {(r.coefficient, r.n) for r in within_group_fit(rows.limit(0), "g", "y", ["a", "b"]).collect()} == {(None, 0)}


def test_adjusted_effect_always_has_six_terms(spark, root):
    rows = scatter.adjusted_posts_effect(spark, os.path.join(root, "sf0.01")).collect()
    assert {r.term for r in rows} == {"posts", "Dreamers", "Leaders", "Pros", "Realists", "Reinventors"}
    assert all(r.standard_error > 0 for r in rows)


def test_chosen_slices_agree_with_the_course_lines(spark, root):
    base = os.path.join(root, "sf0.001")
    asked = [("course_abbreviation", "^BRM-DSA$"), ("course_abbreviation", "^BRM-DSA$"), ("subject_vertical", "no such subject")]
    found = {(r.pattern, r.relation): r for r in scatter.chosen_slice_trendlines(spark, base, asked).collect()}
    assert len(found) == 4
    line = engagement.course_posts_trendlines(spark, base).filter("course_abbreviation = 'BRM-DSA'").first()
    own = found["^BRM-DSA$", "posts"]
    assert (own.n, own.slope, own.intercept) == (line.n, pytest.approx(line.slope), pytest.approx(line.intercept))
    assert (found["no such subject", "nps"].n, found["no such subject", "nps"].slope) == (0, None)


def test_example_scatter_repeats_and_has_its_correlation(spark, root):
    base = os.path.join(root, "sf0.001")
    first, again, other = (scatter.synthetic_posts_marks_sample(spark, base, seed).toPandas() for seed in (0, 0, 1))
    points = [set(zip(*(d.loc[d.series == "example", c] for c in ("final_mark", "number_of_posts")))) for d in (first, again, other)]
    assert points[0] == points[1] and not points[0] & points[2] and len(points[0]) == 1000
    x, y = np.array(sorted(points[0])).T
    assert 0.74 < np.corrcoef(x, y)[0, 1] < 0.85 and abs(x.mean() - 50) < 3 and abs(y.mean() - 50) < 3
    actual = first[first.series == "actual"]
    slope, intercept = np.polyfit(actual.final_mark, actual.number_of_posts, 1)
    assert np.allclose(actual.fitted_posts, intercept + slope * actual.final_mark)


def test_forecast_beats_the_mean_mark_by_half(spark, root, tmp_path):
    base = os.path.join(root, "sf0.01")
    marks = forecast.student_mark_forecast(spark, base, str(tmp_path / "error")).toPandas()
    assert marks.registration_id.is_unique and marks.predicted_mark.between(0, 100).all()
    error = spark.read.parquet(str(tmp_path / "error")).first()
    assert error.tested > 100 and error.squared_error <= 0.5 * error.squared_error_of_mean


def test_search_of_saved_vectors(spark, root, tmp_path):
    base, saved = os.path.join(root, "sf0.001"), str(tmp_path / "vectors")
    codes = {r.course_code for r in courses.course_embeddings(spark, base, saved).collect()}
    found = courses.saved_vector_course_search(spark, base, vectors_path=saved).toPandas()
    assert set(found.query_code) == codes and (found.groupby("query_code").size() == min(11, len(codes))).all()
    assert (found[found["rank"] == 0].similarity == 1).all() and np.isfinite(found[["x", "y"]]).all().all()
    assert (found.groupby("neighbour_code")[["x", "y"]].nunique() == 1).all().all()
    one = courses.saved_vector_course_search(spark, base, "A101", vectors_path=saved).toPandas()
    expected = found[found.query_code == "A101"]
    assert one.sort_values("rank").values.tolist() == expected.sort_values("rank").values.tolist()
    assert courses.saved_vector_course_search(spark, base, "A0", vectors_path=saved).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_courses_through_people_equal_the_solved_walk(spark, root, folder):
    base = os.path.join(root, folder)
    held = courses.person_tokens(Tables(spark, base)).distinct().toPandas()
    on = pd.crosstab(held.person_code, held.course_code)
    holds = on.to_numpy(float)
    chance = (holds / holds.sum(0)).T @ (holds / holds.sum(1, keepdims=True))
    start = (on.columns == "A101").astype(float)
    share = dict(zip(on.columns, np.linalg.solve(np.eye(len(start)) - 0.7 * chance.T, 0.3 * start)))
    both = dict(zip(on.columns, holds[:, start > 0].T[0] @ holds))
    found = recommendations.courses_through_people(spark, base).collect()
    assert {r.course_code for r in found} == {c for c, s in share.items() if s > 0 and c != "A101"}
    assert all(abs(r.closeness - share[r.course_code]) < 2e-6 and r.shared_people == both[r.course_code] for r in found)
    ordered = sorted(found, key=lambda r: r["rank"])
    assert [r["rank"] for r in ordered] == list(range(1, len(found) + 1))
    assert ordered == sorted(found, key=lambda r: (-r.closeness, r.course_code))
    assert recommendations.courses_through_people(spark, base, "A0").isEmpty()


def test_walks_reach_courses_without_shared_people(spark):
    held = [(1, "a"), (1, "b"), (2, "b"), (2, "c"), (3, "d"), (3, "d")]  # nobody holds both a and c; d stands alone
    moves = recommendations.course_moves(spark.createDataFrame(held, "person_code BIGINT, course_code STRING"))
    assert {(r.source, r.target): r.chance for r in moves.collect()} == {
        ("a", "a"): 0.5, ("a", "b"): 0.5, ("b", "a"): 0.25, ("b", "b"): 0.5, ("b", "c"): 0.25, ("c", "b"): 0.5, ("c", "c"): 0.5, ("d", "d"): 1}
    share = {r["item"]: r.share for r in restart_walk(moves, "a", restart=0.5).collect()}
    assert set(share) == {"a", "b", "c"} and sum(share.values()) == pytest.approx(1)
    assert share["a"] > share["b"] > share["c"] > 0
