"""Data-quality, volume and approximate-statistics queries."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from engagelens.plans import quality as Q
from engagelens.plans import quality_sql as S

from .conftest import assert_same_rows, duck_for

CASES = [
    (Q.activities_deduplicated, S.ACTIVITIES_DEDUPLICATED),
    (Q.enrolment_quarantine, S.ENROLMENT_QUARANTINE),
    (Q.unmatched_student_activity, S.UNMATCHED_STUDENT_ACTIVITY),
    (Q.course_activity_volume, S.COURSE_ACTIVITY_VOLUME),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, root, folder, query, sql):
    base = os.path.join(root, folder)
    assert_same_rows(query(spark, base), sql, base)


def test_copies_add_up_to_row_count(spark, root):
    base = os.path.join(root, "odd")
    total = Q.activities_deduplicated(spark, base).agg({"copies": "sum"}).first()[0]
    assert total == duck_for(base).sql("SELECT count(*) FROM activities").fetchall()[0][0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_students_estimate_within_bounds(spark, root, folder):
    base = os.path.join(root, folder)
    exact = {(u, c): n for u, c, n in duck_for(base).sql(S.EXACT_ACTIVE_STUDENTS).fetchall()}
    got = {(r.university, r.course_id): r.students_estimate for r in Q.approx_active_students(spark, base).collect()}
    assert set(got) == set(exact)
    within5 = 0
    for k, n in exact.items():
        est = got[k]
        if n == 0:
            assert est == 0
            within5 += 1
            continue
        assert abs(est - n) <= max(0.10 * n, 0.5)
        within5 += abs(est - n) <= max(0.05 * n, 0.5)
    assert within5 >= 0.99 * len(exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_post_quantiles_rank_error(spark, root, folder):
    base = os.path.join(root, folder)
    values = duck_for(base).sql(S.STUDENT_FORUM_POSTS).df()
    groups = {k: np.sort(g["all_posts"].to_numpy()) for k, g in values.groupby("course_abbreviation")}
    rows = Q.approx_post_quantiles(spark, base).collect()
    assert {r.course_abbreviation for r in rows} == set(groups)
    for r in rows:
        v = groups[r.course_abbreviation]
        assert r.rows == len(v)
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert got in set(v.tolist())
            below = np.searchsorted(v, got, side="left") / len(v)
            at_most = np.searchsorted(v, got, side="right") / len(v)
            assert below <= q + 0.01 and at_most >= q - 0.01


def test_quarantine_tables_are_written_once(spark, root, tmp_path):
    from engagelens.plans.cases import case_reports_parsed
    from engagelens.plans.quality import enrolment_quarantine

    base = os.path.join(root, "odd")
    for query, name in ((enrolment_quarantine, "enrolments"), (case_reports_parsed, "reports")):
        path = str(tmp_path / name)
        result = query(spark, base, path)
        failing = result if name == "enrolments" else result.filter("error is not null")
        assert spark.read.parquet(path).count() == failing.count()
        with pytest.raises(Exception, match="already exists"):
            query(spark, base, path)


def test_copies_are_counted_for_few_rows_at_a_time(spark):
    rows = spark.createDataFrame([(n % 1000 if n % 500 else None, f"text {n % 5}") for n in range(2000)], "number INT, words STRING")
    found = Q.row_copies(rows, part=100)
    assert {(r.number, r.copies) for r in found.collect()} == {(None, 4)} | {(n, 2) for n in range(1000) if n % 500}
    held = found.groupBy(F.spark_partition_id()).agg(F.sum("copies").alias("rows")).collect()
    assert len(held) > 15 and max(r.rows for r in held) < 200
