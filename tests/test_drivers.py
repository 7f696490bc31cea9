"""Course driver analyses against their reference SQL."""

from __future__ import annotations

import os

import pytest

from engagelens.plans import drivers as D
from engagelens.plans import drivers_sql as S
from engagelens.plans.engagement import engagement_extract
from engagelens.plans.spine import spine
from engagelens.sources.tables import Tables

from .conftest import assert_same_rows

CASES = [
    (D.driver_forum_activities, S.DRIVER_FORUM_ACTIVITIES),
    (D.course_forum_totals, S.COURSE_FORUM_TOTALS),
    (D.activity_course_keys, S.ACTIVITY_COURSE_KEYS),
    (D.course_tribe_mix, S.COURSE_TRIBE_MIX),
    (D.course_price_grade_averages, S.COURSE_PRICE_GRADE_AVERAGES),
    (D.course_features, S.COURSE_FEATURES),
    (D.driver_table, S.DRIVER_TABLE),
    (D.driver_r_squared, S.DRIVER_R_SQUARED),
    (D.driver_correlation_matrix, S.DRIVER_CORRELATION_MATRIX),
    (D.driver_feature_trendlines, S.DRIVER_FEATURE_TRENDLINES),
    (D.staff_response_ratio, S.STAFF_RESPONSE_RATIO),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, root, folder, query, sql):
    base = os.path.join(root, folder)
    views = {}
    if "FROM spine" in sql:
        views["spine"] = spine(Tables(spark, base))
    if "FROM engagement" in sql:
        views["engagement"] = engagement_extract(spark, base)
    assert_same_rows(query(spark, base), sql, base, views=views)


def test_driver_r_squared_has_every_numeric_column(spark, root):
    rows = D.driver_r_squared(spark, os.path.join(root, "sf0.001")).collect()
    assert [r.drivers for r in rows] == D.DRIVER_NUMERIC
    for r in rows:
        assert r.r_squared is None or 0.0 <= r.r_squared <= 1.0
