"""Streaming jobs: final results equal the batch results, across restarts and re-deliveries."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from engagelens.plans import cases as C
from engagelens.plans import engagement as E
from engagelens.streaming import cases as SC
from engagelens.streaming import courses as SR
from engagelens.streaming import posts as SP
from engagelens.streaming import upsert_log as U
from engagelens.sources.tables import Tables, read_table

from .conftest import _norm


def _rows(df):
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def _land(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files in arrival order under ``folder`` (one file per slice)."""
    ordered = df.withColumn("_slot", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i:03d}")
        ordered.filter(F.col("_slot") == i).drop("_slot").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_case_stream_survives_restart_and_matches_batch(spark, root):
    base = os.path.join(root, "odd")
    daily = read_table(spark, base, "daily_counts")
    work = tempfile.mkdtemp(prefix="stream-")
    staged = _land(daily, os.path.join(work, "staged"), 4, "reported_at")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    out = os.path.join(work, "out")
    for i, path in enumerate(staged):
        os.rename(path, os.path.join(landing, f"batch-{i}"))
        if i in (1, 3):  # stop and restart twice, picking up what landed meanwhile
            for q in SC.start_case_curves_stream(spark, os.path.join(landing, "*"), out, files_per_trigger=1,
                                                 snapshot_every=1):
                q.awaitTermination()
    assert U.last_snapshot(spark, os.path.join(out, "daily")) is not None
    assert U.last_snapshot(spark, os.path.join(out, "curves")) is not None
    assert _rows(SC.current_curves(spark, out)) == _rows(C.area_case_curves(spark, base))
    bad = C.quarantined_reports(C.case_reports_parsed(spark, base)).select("report_id")
    assert _rows(SC.quarantined(spark, out).select("report_id")) == _rows(bad)


def test_posts_stream_matches_batch_sum(spark, root):
    base = os.path.join(root, "odd")
    acts = read_table(spark, base, "activities")
    work = tempfile.mkdtemp(prefix="stream-")
    staged = _land(acts.withColumn("_o", F.monotonically_increasing_id()), os.path.join(work, "staged"), 3, "_o")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    out = os.path.join(work, "out")
    for i, path in enumerate(staged):
        os.rename(path, os.path.join(landing, f"batch-{i}"))
        SP.start_student_posts_stream(spark, os.path.join(landing, "*"), out, files_per_trigger=1,
                                      snapshot_every=2).awaitTermination()
    assert U.last_snapshot(spark, os.path.join(out, "totals")) == 2
    got = SP.current_totals(spark, out)
    students = acts.filter((F.col("user_role") == "student") & F.col("activity_type").isin("hsuforum", "forum"))
    expected = students.groupBy("university", "course_id", "user_id").agg(
        F.sum(F.coalesce("all_posts", F.lit(0))).alias("posts"),
        F.sum(F.coalesce("nr_of_likes", F.lit(0))).alias("likes"),
        F.count(F.lit(1)).alias("activity_rows"))
    assert _rows(got) == _rows(expected)


def _ranking(df):
    return {r.course_abbreviation: (r.n, r["rank"], r.r_squared and round(r.r_squared, 9)) for r in df.collect()}


@pytest.mark.parametrize("first", ["activities", "enrolment"])
def test_course_ranking_stream_equals_batch_after_restarts(spark, root, first):
    base = os.path.join(root, "odd")
    work = tempfile.mkdtemp(prefix="stream-")
    second = "enrolment" if first == "activities" else "activities"
    staged = {}
    for name in (first, second):
        mixed = read_table(spark, base, name).withColumn("_o", F.xxhash64(F.lit(first), "*"))
        staged[name] = _land(mixed, os.path.join(work, "staged", name), 2, "_o")
        os.makedirs(os.path.join(work, name))
    for step, (name, part) in enumerate([(first, 0), (second, 0), (second, 1), (first, 1)]):
        os.rename(staged[name][part], os.path.join(work, name, f"batch-{part}"))
        if step:  # both folders hold files from the second step on
            SR.start_student_changes(spark, os.path.join(work, "activities", "*"), os.path.join(work, "enrolment", "*"), base,
                                     os.path.join(work, "out"), files_per_trigger=1).awaitTermination()
            if step > 1:
                SR.start_course_ranking(spark, os.path.join(work, "out")).awaitTermination()
    found = _ranking(SR.current_ranking(spark, os.path.join(work, "out")))
    assert len(found) > 5 and found == _ranking(E.course_r_squared(spark, base))


def test_r_squared_of_sums_equals_the_correlation_and_knows_constant_columns(spark):
    cases = {"line": ([0, 1, 5], [50.1, 60.1, 100.1]), "cloud": ([3, 0, 0, 9], [71.3, 20.0, 99.9, 64.2]),
             "same posts": ([7, 7, 7], [1.0, 2.0, 3.0]), "same marks": ([1, 2, 4], [33.3, 33.3, 33.3]), "one": ([4], [50.0])}
    rows = []
    for name, (x, marks) in cases.items():
        y = [round(m * SR.MARK_UNITS) for m in marks]
        products = [sum(a * b for a, b in zip(*pair)) for pair in ((x, x), (y, y), (x, y))]
        rows.append((name, *map(Decimal, (len(x), sum(x), sum(y), *products))))
    sums = spark.createDataFrame(rows, SR.CHANGES)
    found = {r[0]: r[1] for r in sums.select("course_abbreviation", SR.r_squared_of_sums()).collect()}
    for name in ("line", "cloud"):
        assert found.pop(name) == pytest.approx(np.corrcoef(*cases[name])[0, 1] ** 2, abs=1e-12)
    assert set(found.values()) == {None}


def test_upsert_table_compacts_and_tolerates_reruns(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "t")
    schema = "k string, v long"

    def batch(rows, epoch):
        U.append_epoch(spark.createDataFrame(rows, schema), path, epoch)

    batch([("a", 1), ("b", 1)], 0)
    batch([("a", 2)], 1)
    batch([("a", 2)], 1)  # the same batch run again after a failure
    assert U.last_snapshot(spark, path) is None
    U.compact_if_due(spark, path, ["k"], 1, every=1)
    U.compact(spark, path, ["k"], 1)  # a re-run of the compaction appends the same rows
    assert U.last_snapshot(spark, path) == 1
    batch([("b", 5), ("c", 7)], 2)
    assert _rows(U.epoch_rows(spark, path, 2)) == [("b", 5), ("c", 7)]
    assert _rows(U.latest_rows(spark, path, ["k"])) == [("a", 2), ("b", 5), ("c", 7)]
    # Only the newest snapshot and later epochs are read.
    assert _rows(U._current(spark, path, None).select("epoch").distinct()) == [(1,), (2,)]
    U.compact_if_due(spark, path, ["k"], 3, every=2)  # not due
    assert U.last_snapshot(spark, path) == 1


def test_streams_without_a_usable_row_give_empty_tables(spark, tmp_path):
    from engagelens.sources.tables import schema_of
    from engagelens.streaming import posts as SP

    reports = spark.createDataFrame([(1, "North", "no date", 1, 1, 1, None)], schema_of("daily_counts"))
    reports.coalesce(1).write.parquet(str(tmp_path / "daily_counts.parquet"))
    none = [None] * (len(schema_of("activities")) - 1)
    spark.createDataFrame([("Uni", *none)], schema_of("activities")).coalesce(1).write.parquet(str(tmp_path / "activities.parquet"))
    curves = SC.case_curves_stream(spark, str(tmp_path))
    assert curves.columns == SC.CURVE_COLUMNS and curves.count() == 0
    assert SP.student_posts_stream(spark, str(tmp_path)).count() == 0


def test_students_of_a_run_share_states(spark, root, tmp_path):
    base = os.path.join(root, "sf0.01")
    query = SR.start_student_changes(spark, os.path.join(base, "activities.parque[t]"), os.path.join(base, "enrolment.parque[t]"), base, str(tmp_path))
    query.awaitTermination()
    states = max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"])
    students = SR.forum_posts(Tables(spark, base).activities).select("run", "student").distinct()
    assert states <= SR.SHARES * students.select("run").distinct().count() * 2 and 2 * states < students.count()


def test_students_keep_their_states_after_a_restart(spark, root, tmp_path, monkeypatch):
    base, out = os.path.join(root, "sf0.001"), str(tmp_path / "out")
    staged = {name: _land(read_table(spark, base, name).withColumn("_o", F.xxhash64("*")), str(tmp_path / "staged" / name), 2, "_o")
              for name in ("activities", "enrolment")}
    monkeypatch.setattr(SR, "SHARES", 3)
    for part, registrations in enumerate((64, 16)):  # for each state, as if many came in between
        monkeypatch.setattr(SR, "STUDENTS", registrations)
        for name, paths in staged.items():
            os.makedirs(tmp_path / name, exist_ok=True)
            os.rename(paths[part], tmp_path / name / f"batch-{part}")
        query = SR.start_student_changes(spark, str(tmp_path / "activities" / "*"), str(tmp_path / "enrolment" / "*"), base, out)
        query.awaitTermination()
        states = max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"])
        assert states <= max(3, Tables(spark, base).registration.count() // 64)
    SR.start_course_ranking(spark, out).awaitTermination()
    assert _ranking(SR.current_ranking(spark, out)) == _ranking(E.course_r_squared(spark, base))
