"""The main analyses on a few made-up rows, with answers worked out by hand.

One completed run (10, ABC-XYZ-2020-01) and one still running (20). The data hold a student with two
class-wide forums, one without a registration, one who withdrew, a mark above 100, two namesakes in the
same module, and a grade that is stored twice.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from engagelens.plans import courses, drivers, engagement, modules, satisfaction
from engagelens.sources.tables import SCHEMAS, table_path

REG = ("Uni", "ABC", "Course X", "XYZ", "Run 1", "ABC-XYZ-2020-01", datetime.date(2020, 1, 6), "Short", "Politics")


def post(user, name, posts, role="student", likes=0, module="Module 1", who=("Ann", "Lee")):
    return ("Platform Uni", 100, "ABC-XYZ-2020-01", 7, 1, module, "forum", name, user, role, *who, posts, likes)


ROWS = {
    "partner": [(5, "ABC", "Platform Uni")],
    "presentation": [(10, 1, 5, "ABC", 3, "Completed"), (20, 1, 5, "ABC", 4, "Running")],
    "enrolment": [
        (1, 10, 100, 501, "Pass", 60.0), (2, 10, 100, 502, "Pass", 120.0), (3, 10, 100, 503, "Fail", 40.0),
        (4, 10, 100, 504, "Withdrawn", 10.0), (5, 20, 200, 505, "Pass", 99.0), (6, 10, 100, 506, "Pass", None),
    ],
    # Enrolment 3 has no registration.
    "registration": [(i, *REG, tribe, price) for i, tribe, price in [
        (1, "Pros", Decimal("100.00")), (2, "Dreamers", Decimal("200.01")), (4, "Pros", None), (5, "Pros", None), (6, "Pros", Decimal("100.00"))]],
    "activities": [
        post(501, "Class-wide forum A", 2), post(501, "Class-wide forum A", 3), post(501, "Class-wide forum B", 1),
        post(502, "Class-wide forum A", 10, likes=4), post(502, "Quiz", 50),
        post(900, "Discussion Forum", 8, role="tutor", likes=2), post(502, "Orientation class-wide forum", 7, module="Orientation module"),
    ],
    "module_grades": [(501, 100, 7, 50.0), (502, 100, 7, 80.0), (502, 100, 7, 80.0)],
    "survey": [("Platform Uni", 100, 501, 4), ("Platform Uni", 100, 502, 8), ("Platform Uni", 100, 504, 0), ("Platform Uni", 100, 503, None)],
    "opportunity": [(1, 10, "Uni", "ABC", "XYZ", "Course X"), (2, 10, "Uni", "ABC", "XYZ", "Course X"), (3, -1, "Uni", "ABC", "QRS", "Course Q")],
}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("provider"))
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(folder, name))
    return folder


def test_engagement_extract(spark, base):
    rows = engagement.engagement_extract(spark, base).select(
        "course_abbreviation", "vle_user_id", "activity_name", "final_mark", "number_of_posts").collect()
    assert sorted(map(tuple, rows)) == [
        ("-", 503, "0", 40.0, 0),
        ("ABC-XYZ", 501, "Class-wide forum A", 60.0, 5), ("ABC-XYZ", 501, "Class-wide forum B", 60.0, 1),
        ("ABC-XYZ", 502, "Class-wide forum A", 100.0, 10), ("ABC-XYZ", 506, "0", 0.0, 0),
    ]


def test_course_features_and_driver_table(spark, base):
    row = drivers.course_features(spark, base).collect()
    assert len(row) == 1
    row = row[0].asDict()
    # Three graded students with a registration: prices 100, 200.01, 100 and marks 60, 120 and none.
    assert row["course_abbreviation"] == "ABC-XYZ"
    assert (row["average_course_price"], row["average_course_grade"]) == (133.34, 90.0)
    assert (row["posts_per_stakeholder"], row["likes_per_stakeholder"]) == (8.0, 2.0)
    assert row["posts_per_student"] == pytest.approx((2 + 3 + 1 + 10 + 7) / 3)
    assert row["likes_per_student"] == pytest.approx(4 / 3)
    assert row["proportion_pros"] == pytest.approx(200 / 3) and row["proportion_leaders"] == 0.0
    table = drivers.driver_table(spark, base).collect()
    # Posts 5, 1, 10, 0 and marks 60, 60, 100, 0: covariance sum 480, squares 62 and 5100.
    assert len(table) == 1 and table[0].performance_measure == pytest.approx(480 ** 2 / (62 * 5100))


def test_survey_correlation(spark, base):
    # Scores 4, 8, 0 with marks 60, 120, 10 (any status counts, marks are not capped).
    row = satisfaction.nps_course_r_squared(spark, base).collect()
    assert [(r.course_abbreviation, r.n, r["rank"]) for r in row] == [("ABC-XYZ", 3, 1)]
    assert row[0].r_squared == pytest.approx(440 ** 2 / (32 * (18200 / 3)))


def test_survey_line_of_chosen_courses(spark, base):
    assert satisfaction.nps_mark_trendline(spark, base, "XYZ").first().n == 3
    assert satisfaction.nps_mark_trendline(spark, base, "QRS").first().n == 0


def test_module_reports(spark, base):
    # The grade stored twice doubles the rows of user 502: 6 posts of 501, and 2 x (10 + 7 orientation left out).
    row = modules.presentation_module_report(spark, base).collect()
    assert [(r.presentation_module, r.number_of_posts) for r in row] == [("ABC-XYZ-2020-01 Module 1", 26)]
    # Three rows with grade 50 and two with 80.
    assert row[0].average_grade == 62.0 and row[0].r_squared == pytest.approx(1.0)
    row = modules.course_module_report(spark, base).collect()
    assert [(r.course_module, r.number_of_posts, r.average_grade) for r in row] == [("ABC-XYZ Module 1", 26, 62.0)]
    assert modules.module_r_squared(spark, base).count() == 1


def test_catalogue(spark, base):
    rows = courses.course_catalogue(spark, base).collect()
    assert len(rows) == 1 and rows[0].course_code == "A1"
