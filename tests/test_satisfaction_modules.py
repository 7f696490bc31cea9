"""Satisfaction-score and module-grade analyses against their reference SQL."""

from __future__ import annotations

import csv
import glob
import os
import tempfile

import pytest

from engagelens.plans import modules as M
from engagelens.plans import modules_sql as MS
from engagelens.plans import satisfaction as N
from engagelens.plans import satisfaction_sql as NS
from engagelens.sources.tables import Tables

from .conftest import assert_same_rows

CASES = [
    (N.nps_course_r_squared, NS.NPS_COURSE_R_SQUARED),
    (N.nps_top_bottom_courses, NS.NPS_TOP_BOTTOM_COURSES),
    (N.nps_mark_trendline, NS.NPS_MARK_TRENDLINE),
    (N.course_nps_summary, NS.COURSE_NPS_SUMMARY),
    (M.module_forum_activities, MS.MODULE_FORUM_ACTIVITIES),
    (M.module_r_squared, MS.MODULE_R_SQUARED),
    (M.presentation_module_report, MS.PRESENTATION_MODULE_REPORT),
    (M.course_module_report, MS.COURSE_MODULE_REPORT),
    (M.module_grade_conflicts, MS.MODULE_GRADE_CONFLICTS),
    (M.module_grade_trendlines, MS.MODULE_GRADE_TRENDLINES),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, root, folder, query, sql):
    base = os.path.join(root, folder)
    views = {"survey_marks": N.survey_marks(Tables(spark, base))} if "FROM survey_marks" in sql else {}
    assert_same_rows(query(spark, base), sql, base, views=views)


def test_report_is_written_with_header(spark, root):
    out = os.path.join(tempfile.mkdtemp(prefix="report-"), "course_module")
    df = M.course_module_report(spark, os.path.join(root, "sf0.001"), report_path=out)
    parts = glob.glob(os.path.join(out, "*.csv"))
    assert parts
    rows = []
    for p in parts:
        with open(p, newline="") as fh:
            reader = list(csv.reader(fh))
            if reader:
                assert reader[0] == ["course_module", "number_of_posts", "average_grade", "r_squared"]
                rows.extend(reader[1:])
    assert len(rows) == df.count()
