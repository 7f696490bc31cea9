"""Case curves: reference SQL, running-total laws and order independence."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from engagelens.plans import cases as C
from engagelens.plans import cases_sql as S
from engagelens.sources.tables import schema_of

from .conftest import assert_same_rows

CASES = [
    (C.case_reports_parsed, S.CASE_REPORTS_PARSED),
    (C.case_curves, S.CASE_CURVES),
    (C.area_case_curves, S.AREA_CASE_CURVES),
    (C.peak_active_cases, S.PEAK_ACTIVE_CASES),
    (C.late_case_reports, S.LATE_CASE_REPORTS),
    (C.missing_report_days, S.MISSING_REPORT_DAYS),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, root, folder, query, sql):
    base = os.path.join(root, folder)
    assert_same_rows(query(spark, base), sql, base)


def test_last_day_totals_equal_column_sums(spark, root):
    base = os.path.join(root, "sf0.001")
    curves = C.case_curves(spark, base)
    last = curves.orderBy(F.col("day").desc()).first()
    sums = curves.agg(*[F.sum(c).alias(c) for c in C.COUNT_COLUMNS]).first()
    assert (last.total_cases, last.total_recoveries, last.total_deaths) == tuple(sums)
    areas = C.area_case_curves(spark, base)
    per_area_last = areas.groupBy("area").agg(F.max_by("total_cases", "day").alias("t")).agg(F.sum("t")).first()[0]
    assert per_area_last == last.total_cases


def test_text_dates_sort_by_calendar_and_copies_count_once(spark):
    ts = datetime.datetime(2020, 4, 2, 12, 0)
    rows = [  # made-up reports for the test
        (1, "X", "31-MAR-20", 5, 1, 0, ts), (2, "X", "01-apr-20", 2, 1, 1, ts),
        (2, "X", "01-apr-20", 2, 1, 1, ts), (3, "X", "31-FEB-20", 9, 9, 9, ts),
        (4, " ", "01-APR-20", 9, 9, 9, ts), (5, "X", "1-APR-20", 9, 9, 9, ts),
        (6, "X", "05-MAR-20", -1, None, 0, ts),
    ]
    df = spark.createDataFrame(rows, schema_of("daily_counts"))
    parsed = {r.report_id: r for r in C.parse_reports(df).collect()}
    assert len(parsed) == 6
    assert parsed[3].error == "bad_date" and parsed[5].error == "bad_date" and parsed[4].error == "no_area"
    curves = C.area_curves(C.usable_reports(C.parse_reports(df))).orderBy("day").collect()
    assert [r.day for r in curves] == [datetime.date(2020, 3, 5), datetime.date(2020, 3, 31), datetime.date(2020, 4, 1)]
    assert [r.total_cases for r in curves] == [-1, 4, 6]
    assert curves[-1].active_cases == 6 - (2 + 1)
