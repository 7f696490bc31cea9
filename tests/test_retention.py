"""New and returning students: exact for small groups, within the stated error for large ones."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from engagelens.plans import retention
from engagelens.plans.spine import spine
from engagelens.sources.tables import Tables


def _exact(rows):
    groups, first = defaultdict(set), {}
    for subject, quarter, student in rows:
        groups[subject, quarter].add(student)
        first[student] = min(quarter, first.get(student, quarter))
    return {key: (len(own), sum(first[s] < key[1] for s in own)) for key, own in groups.items()}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_returning_students_equal_counting(spark, root, folder):
    base = os.path.join(root, folder)
    rows = spine(Tables(spark, base), graded=False).filter("presentation_start_date is not null").select(
        "subject_vertical", F.trunc("presentation_start_date", "quarter"), F.struct("la_university", "vle_user_id")).collect()
    found = retention.returning_students(spark, base).collect()
    assert len(found) > 3 and any(r.returning for r in found)
    assert {(r.subject_vertical, r.quarter): (r.students, r.returning) for r in found} == _exact(map(tuple, rows))
    assert all(r.returning_share == r.returning / r.students for r in found)


def test_small_sketches_stay_within_their_error(spark):
    rows = spark.range(60_000).select(F.lit("Law").alias("subject_vertical"), F.when(F.col("id") < 30_000, "2020-01-01").otherwise(
        "2020-04-01").cast("date").alias("quarter"), (F.col("id") % 40_000).alias("student"))
    sketches = rows.groupBy("subject_vertical", "quarter").agg(F.theta_sketch_agg("student", 12).alias("students"))
    first, second = retention.new_and_returning(sketches, 12).orderBy("quarter").collect()
    assert first.returning == 0 and first.students == pytest.approx(30_000, rel=0.06)
    assert second.students == pytest.approx(30_000, rel=0.06)
    assert second.returning == pytest.approx(20_000, rel=0.1)  # ids 0 to 19,999 stand in both quarters


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_shared_students_equal_counting(spark, root, folder):
    base = os.path.join(root, folder)
    groups = defaultdict(set)
    for r in spine(Tables(spark, base), graded=False).collect():
        for key in (("course", r.course_abbreviation), ("run", r.presentation_abbreviation), ("tribe", r.customer_tribe)):
            groups[key].add((r.la_university, r.vle_user_id))
    for chosen in (("course", "BRM-DSA"), ("tribe", "Pros")):
        expected = {k: (len(s), len(s & groups[chosen])) for k, s in groups.items() if k[1] is not None and k != chosen}
        found = retention.shared_students(spark, base, *chosen).collect()
        assert {(r.kind, r.name): (r.students, r.shared) for r in found} == expected and any(r.shared for r in found)
        assert all(r.shared_share == r.shared / r.students for r in found)
    assert retention.shared_students(spark, base, "run", "no such run").schema.names == ["kind", "name", "students", "shared", "shared_share"]
