"""Date-of-life calculations: worked cases and agreement with the reference SQL."""

from __future__ import annotations

import datetime
import os

import pytest

from engagelens.plans import lifespans as L
from engagelens.plans import lifespans_sql as S
from engagelens.sources.tables import schema_of

from .conftest import assert_same_rows

CASES = [
    (L.lifespan_validation, S.LIFESPAN_VALIDATION),
    (L.birth_from_age_calendar, S.BIRTH_FROM_AGE_CALENDAR),
    (L.birth_from_age_thirty_day, S.BIRTH_FROM_AGE_THIRTY_DAY),
    (L.exact_ages, S.EXACT_AGES),
    (L.approximate_ages, S.APPROXIMATE_AGES),
    (L.lifespan_weekdays, S.LIFESPAN_WEEKDAYS),
    (L.complete_lifespans, S.COMPLETE_LIFESPANS),
    (L.lifespan_age_distribution, S.LIFESPAN_AGE_DISTRIBUTION),
    (L.lifespan_age_consistency, S.LIFESPAN_AGE_CONSISTENCY),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, root, folder, query, sql):
    base = os.path.join(root, folder)
    assert_same_rows(query(spark, base), sql, base)


def _records(spark, rows):
    return spark.createDataFrame(rows, schema_of("lifespans"))


def test_worked_birth_dates(spark):
    rec = _records(spark, [
        (1, None, None, None, "1889", "5", "6", "71", "7", "9"),
        (2, None, None, None, "2020", "3", "5", "0", "0", "10"),
        (3, None, None, None, "2021", "3", "31", "0", "1", "0"),
        (4, None, None, None, "2021", "3", "31", " 1", "1", "0"),  # padded age: invalid
        (5, None, None, None, "2021", "3", "31", "+1", "1", "0"),  # signed age: invalid
    ])
    cal = {r.id: r for r in L.birth_dates(rec, "B").collect()}
    assert cal[1].birth_date == datetime.date(1817, 9, 27) and cal[1].text == "Saturday, Sep. 27, 1817"
    assert cal[2].text == "Monday, Feb. 24, 2020"
    assert (cal[3].birth_year, cal[3].birth_month, cal[3].birth_day, cal[3].birth_date) == (2021, 2, 31, None)
    assert cal[4].error == "age_years" and cal[4].birth_year is None
    assert cal[5].error == "age_years"
    thirty = {r.id: r for r in L.birth_dates(rec, "8").collect()}
    assert thirty[1].birth_date == datetime.date(1817, 9, 27)
    assert thirty[2].text == "Tuesday, Feb. 25, 2020"
    assert (thirty[3].birth_year, thirty[3].birth_month, thirty[3].birth_day) == (2021, 1, 61)


def test_worked_exact_and_approximate_ages(spark):
    rec = _records(spark, [
        (1, "1817", "9", "27", "1889", "5", "6", None, None, None),
        (2, "2000", "1", "1", "2001", "2", "2", None, None, None),
        (3, "2000", "2", "29", "2001", "2", "28", None, None, None),
        (4, "2021", "1", "31", "2021", "3", "1", None, None, None),
        (5, "2021", "2", "30", "2021", "3", "1", None, None, None),
    ])
    ex = {r.id: r for r in L.exact_ages_of(rec).collect()}
    assert ex[1].text == "71 years, 7 months, 9 days"
    assert ex[2].text == "1 year, 1 month, 1 day"
    assert ex[3].text == "0 years, 11 months, 30 days"
    assert (ex[4].years, ex[4].months, ex[4].days) == (0, 1, -2)
    assert ex[5].bad_dates is True and ex[1].bad_dates is False
    ap = {r.id: r for r in L.approximate_ages_of(rec).collect()}
    assert ap[1].text == "71 or 72 years" and ap[2].text == "0 or 1 years"


def test_weekdays_agree_with_python(spark):
    rows = [(i, str(y), str(m), str(d), str(y), str(m), str(d), "1", "1", "1")
            for i, (y, m, d) in enumerate([(1690, 1, 1), (1752, 9, 14), (1900, 2, 28), (2000, 2, 29), (2099, 12, 31)])]
    df = L.parse_fields(_records(spark, rows))
    got = df.select("id", L.weekday_name(L.make_date_if_exists(L._v("birth_year"), L._v("birth_month"),
                                                               L._v("birth_day"))).alias("w")).collect()
    for r in got:
        y, m, d = [(1690, 1, 1), (1752, 9, 14), (1900, 2, 28), (2000, 2, 29), (2099, 12, 31)][r.id]
        assert r.w == datetime.date(y, m, d).strftime("%A")
