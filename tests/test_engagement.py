"""Engagement analyses against their reference SQL, on clean, small and odd tables."""

from __future__ import annotations

import os

import pytest

from engagelens.plans import engagement as E
from engagelens.plans import engagement_sql as S

from .conftest import assert_same_rows

CASES = [
    (E.class_wide_activities, S.CLASS_WIDE_ACTIVITIES),
    (E.student_class_wide_posts, S.STUDENT_CLASS_WIDE_POSTS),
    (E.course_r_squared, S.COURSE_R_SQUARED),
    (E.subject_r_squared, S.SUBJECT_R_SQUARED),
    (E.course_type_r_squared, S.COURSE_TYPE_R_SQUARED),
    (E.tribe_r_squared, S.TRIBE_R_SQUARED),
    (E.university_r_squared, S.UNIVERSITY_R_SQUARED),
    (E.presentation_r_squared, S.PRESENTATION_R_SQUARED),
    (E.cohort_r_squared, S.COHORT_R_SQUARED),
    (E.course_posts_trendlines, S.COURSE_POSTS_TRENDLINES),
    (E.slice_posts_trendlines, S.SLICE_POSTS_TRENDLINES),
    (E.course_trend_fitted_marks, S.COURSE_TREND_FITTED_MARKS),
    (E.course_run_r_squared_spread, S.COURSE_RUN_R_SQUARED_SPREAD),
    (E.course_posts_mark_quartiles, S.COURSE_POSTS_MARK_QUARTILES),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, root, folder, query, sql):
    base = os.path.join(root, folder)
    views = {"engagement": E.engagement_extract(spark, base)} if "FROM engagement" in sql else {}
    assert_same_rows(query(spark, base), sql, base, views=views)
