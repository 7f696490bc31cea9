"""The ranking of courses by posts-to-mark r², kept up to date from streams of activities and enrolments.

Two streaming jobs run one after the other, or side by side:

* The first keeps for every student of a course run the posts in each class-wide forum and the marks
  per course. Whichever comes first waits there for the other. When a row changes what the student
  adds to a course's sums, the difference is written out, so an old total is taken back in the same
  step. Students are dealt over states by a hash of course run and student. Opening a state takes far more
  time than reading a student in it, so each holds many students; their number grows with the registrations,
  and the students of a large run are spread over all tasks.
* The second adds the differences up per course and writes the whole ranking after each batch.

The sums are whole numbers. They come out the same in any order of rows, and Spark's checkpoints
make a restarted job count every row once.
"""

from __future__ import annotations

import json
import os

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from ..functions.stats import order_key
from ..functions.text import student_name
from ..operators.cleaning import cap
from ..operators.ranking import rank_rows
from ..plans.engagement import class_wide_rows
from ..plans.spine import spine
from ..sources.session import fresh_work_dir
from ..sources.tables import Tables, nan_to_null, schema_of
from .upsert_log import append_epoch, epoch_rows, single_file_pattern

SHARES = 32  # states that students are dealt over at least
STUDENTS = 64  # registrations for each state, if that makes more states
MARK_UNITS = 10**8  # marks are added up in whole units of this fraction
SUMS = ["n", "x", "y", "xx", "yy", "xy"]  # rows; and sums of posts x, marks y and their products
CHANGES = "course_abbreviation STRING, " + ", ".join(f"{s} DECIMAL(38,0)" for s in SUMS)
RANKING = "course_abbreviation STRING, n BIGINT, r_squared DOUBLE, rank INT"


def _student(university: str) -> list[Column]:
    """The course run and the student on it."""
    run = F.to_json(F.array(F.col(university).cast("string"), F.col("vle_course_id").cast("string")))
    return [run.alias("run"), F.col("vle_user_id").cast("string").alias("student")]


def forum_posts(activities: DataFrame) -> DataFrame:
    """Class-wide activity rows as ``run``, ``student``, ``forum`` and ``amount`` (posts); the other rows go."""
    rows = class_wide_rows(activities).withColumnsRenamed({"course_id": "vle_course_id", "user_id": "vle_user_id"})
    known = rows.dropna(subset=["university", "vle_course_id", "vle_user_id"])
    forum = F.md5(F.to_json(F.array("activity_type", "activity_name", student_name())).cast("binary"))
    return known.select(*_student("university"), F.lit(None).cast("string").alias("course"),
                        forum.alias("forum"), F.coalesce("all_posts", F.lit(0)).alias("amount"))


def course_marks(t: Tables) -> DataFrame:
    """Graded enrolments on completed runs as ``run``, ``student``, ``course`` and ``amount`` (capped mark in units)."""
    mark = cap(F.coalesce("final_mark", F.lit(0.0)))
    return spine(t, graded=True).select(
        *_student("la_university"), F.col("course_abbreviation").alias("course"),
        F.lit(None).cast("string").alias("forum"), F.round(mark * MARK_UNITS).cast("long").alias("amount"))


def _student_sums(forums: dict[str, int], marks: dict[str, list[int]]) -> dict[str, tuple[int, ...]]:
    """What a student adds to each course: every mark meets every forum, or 0 posts if there is none."""
    met, x, xx = max(1, len(forums)), sum(forums.values()), sum(p * p for p in forums.values())
    return {course: (n * met, n * x, met * y, n * xx, met * yy, x * y) for course, (n, y, yy) in marks.items()}


def _take_in(key, batches, state: GroupState):
    """Add new rows to the state of some students; yield by how much the sums of their courses change.

    Rows come in and changes go out as one text column each, since making small tables takes most of the time.
    Each course's change is a row of its own: states are held back in memory until enough rows have gone out.
    """
    students = json.loads(state.get[0]) if state.exists else {}
    before = {}
    for rows in batches:
        for row in map(json.loads, rows["row"].tolist()):
            forums, marks = students.setdefault(row["student"], ({}, {}))
            if row["student"] not in before:
                before[row["student"]] = _student_sums(forums, marks)
            amount = row["amount"]
            if "forum" in row:
                forums[row["forum"]] = forums.get(row["forum"], 0) + amount
            else:
                n, y, yy = marks.get(row["course"], (0, 0, 0))
                marks[row["course"]] = [n + 1, y + amount, yy + amount * amount]
    state.update((json.dumps(students),))
    changes = {}
    for student, old in before.items():
        for course, sums in _student_sums(*students[student]).items():
            change = zip(changes.get(course, [0] * len(SUMS)), sums, old.get(course, [0] * len(SUMS)))
            changes[course] = [total + new - last for total, new, last in change]
    changed = [json.dumps([course, *map(str, change)]) for course, change in changes.items() if any(change)]
    if changed:
        yield pd.DataFrame({"change": changed})


def r_squared_of_sums() -> Column:
    """r² from the columns SUMS; null if posts or marks are constant.

    The whole part of each mean is subtracted first. What remains is exact and small, and it is zero
    for a constant column only.
    """
    whole = "DECIMAL(38,0)"
    mid_x, mid_y = (F.floor(F.try_divide(F.col(s), F.col("n"))).cast(whole) for s in "xy")

    def centred(product: str, a: str, mid_a: Column, b: str, mid_b: Column) -> tuple[Column, Column]:
        exact = F.col(product) - (mid_a * F.col(b)).cast(whole) - (mid_b * F.col(a)).cast(whole) + (
            (mid_a * mid_b).cast(whole) * F.col("n")).cast(whole)
        rest_a, rest_b = (F.col(s) - (m * F.col("n")).cast(whole) for s, m in ((a, mid_a), (b, mid_b)))
        return exact, exact.cast("double") - rest_a.cast("double") * rest_b.cast("double") / F.col("n").cast("double")

    around_x, sxx = centred("xx", "x", mid_x, "x", mid_x)
    around_y, syy = centred("yy", "y", mid_y, "y", mid_y)
    _, sxy = centred("xy", "x", mid_x, "y", mid_y)
    return F.when((around_x > 0) & (around_y > 0), F.least(F.lit(1.0), F.try_divide(sxy * sxy, sxx * syy)))


def _rank(sums: DataFrame) -> DataFrame:
    found = sums.select("course_abbreviation", F.col("n").cast("long").alias("n"), r_squared_of_sums().alias("r_squared"))
    return rank_rows(found, [order_key("r_squared").desc_nulls_last(), F.col("course_abbreviation").asc()])


def _stream(spark: SparkSession, table: str, source: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema_of(table))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return nan_to_null(reader.parquet(source))


def _number_of_states(t: Tables, out_dir: str) -> int:
    """How many states the students are dealt over: decided at the first start and kept from then on.

    With another number after a restart, students would no longer find what they had before.
    """
    path = os.path.join(out_dir, "states")
    try:
        decided = t.spark.read.schema("states BIGINT").parquet(path).first()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        decided = None
    if decided:
        return decided.states
    states = max(SHARES, t.registration.count() // STUDENTS)
    t.spark.range(1).select(F.lit(states).cast("long").alias("states")).write.mode("append").parquet(path)
    return states


def start_student_changes(spark: SparkSession, activities: str, enrolments: str, base_dir: str, out_dir: str,
                          available_now: bool = True, files_per_trigger: int | None = None):
    """Start the first job: watch both sources and write what changes in the courses' sums.

    Registrations, course runs and partners are read from ``base_dir`` and must be complete.
    """
    t = Tables(spark, base_dir)
    t.enrolment = _stream(spark, "enrolment", enrolments, files_per_trigger)
    rows = forum_posts(_stream(spark, "activities", activities, files_per_trigger)).unionByName(course_marks(t))
    share = F.pmod(F.xxhash64("run", "student"), F.lit(_number_of_states(t, out_dir))).alias("share")
    student = F.concat_ws(" ", "student", "run").alias("student")
    packed = rows.select(share, F.to_json(F.struct(student, "course", "forum", "amount")).alias("row"))
    found = packed.groupBy("share").applyInPandasWithState(
        _take_in, "change STRING", "students STRING", "append", GroupStateTimeout.NoTimeout)
    change = found.select(F.from_json("change", "ARRAY<STRING>").alias("change"))
    changes = change.select(F.col("change")[0].alias("course_abbreviation"), *[
        F.col("change")[k].cast("DECIMAL(38,0)").alias(s) for k, s in enumerate(SUMS, 1)])
    writer = changes.writeStream.outputMode("append").option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "changes"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(os.path.join(out_dir, "changes"), format="parquet")


def start_course_ranking(spark: SparkSession, out_dir: str, available_now: bool = True):
    """Start the second job: add up the changes per course and write the ranking after each batch."""
    changes = spark.readStream.schema(CHANGES).parquet(os.path.join(out_dir, "changes"))
    sums = changes.groupBy("course_abbreviation").agg(*[F.sum(s).cast("DECIMAL(38,0)").alias(s) for s in SUMS])
    writer = (
        sums.writeStream.outputMode("complete")
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "ranking"))
        .foreachBatch(lambda df, epoch: append_epoch(_rank(df), os.path.join(out_dir, "ranking"), epoch))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_ranking(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ranking written last. A batch that ran twice wrote the same rows twice; they count once."""
    path = os.path.join(out_dir, "ranking")
    last = spark.read.schema("epoch BIGINT").parquet(os.path.join(path, "log")).agg(F.max("epoch")).first()[0]
    return epoch_rows(spark, path, -1 if last is None else last, StructType.fromDDL(RANKING)).distinct()


def course_r_squared_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run both jobs over the stored activities and enrolments until caught up; return the ranking."""
    out_dir = fresh_work_dir(spark, "course-ranking-stream")
    sources = [single_file_pattern(os.path.join(base_dir, f"{name}.parquet")) for name in ("activities", "enrolment")]
    start_student_changes(spark, *sources, base_dir, out_dir).awaitTermination()
    start_course_ranking(spark, out_dir).awaitTermination()
    return current_ranking(spark, out_dir)
