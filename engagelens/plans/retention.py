"""Who comes back, and who else do courses share their students with? Answers from mergeable student sketches.

A theta sketch holds a bounded sample of student hashes. Sketches can be united and intersected later, so
one pass over the enrolments answers how many students any quarters, courses, runs or tribes share; no list
of students is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.session import fresh_work_dir
from ..sources.tables import Tables
from .spine import spine

SKETCH_BITS = 14  # a sketch keeps 2 ** 14 hashes: exact up to there, then within about 1% of a union's students


# A student is a user of one platform university.
STUDENT = ("la_university", "vle_user_id")


def _sketch(bits: int) -> Column:
    return F.theta_sketch_agg(F.to_json(F.array(*[F.col(c).cast("string") for c in STUDENT])), bits)


def student_sketches(t: Tables, bits: int = SKETCH_BITS) -> DataFrame:
    """Per subject and quarter in which completed runs started: a sketch of the enrolled students.

    Enrolments without a start date are left out.
    """
    rows = spine(t, graded=False).filter(F.col("presentation_start_date").isNotNull())
    quarter = F.trunc("presentation_start_date", "quarter").alias("quarter")
    return rows.groupBy("subject_vertical", quarter).agg(_sketch(bits).alias("students"))


def new_and_returning(sketches: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Students of each subject and quarter, and how many of them studied anything in an earlier quarter."""
    by_quarter = sketches.groupBy("quarter").agg(F.theta_union_agg("students", bits).alias("everyone"))
    before = Window.orderBy("quarter").rowsBetween(Window.unboundedPreceding, -1)  # one row per quarter
    known = by_quarter.select("quarter", F.theta_union_agg("everyone", bits).over(before).alias("known"))
    seen = sketches.join(known, "quarter")
    students = F.theta_sketch_estimate("students")
    returning = F.theta_sketch_estimate(F.theta_intersection("students", "known"))
    return seen.select("subject_vertical", "quarter", students.alias("students"), F.coalesce(returning, F.lit(0)).alias("returning"))


def returning_students(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per subject and start quarter: students, those who studied in an earlier quarter, and their share."""
    path = fresh_work_dir(spark, "student-sketches")
    student_sketches(Tables(spark, base_dir)).write.parquet(path)
    found = new_and_returning(spark.read.parquet(path))
    return found.withColumn("returning_share", F.try_divide("returning", "students"))


def group_sketches(t: Tables, bits: int = SKETCH_BITS) -> DataFrame:
    """A sketch of the students on completed runs for each course, course run and customer tribe.

    ``kind`` is ``course``, ``run`` or ``tribe``; ``name`` is the course key, the run's abbreviation or the tribe.
    """
    kinds = {"course": "course_abbreviation", "run": "presentation_abbreviation", "tribe": "customer_tribe"}
    finest = spine(t, graded=False).groupBy(*kinds.values()).agg(_sketch(bits).alias("students"))
    names = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("name")) for kind, c in kinds.items()])
    named = finest.select("students", F.inline(names)).filter("name is not null")
    return named.groupBy("kind", "name").agg(F.theta_union_agg("students", bits).alias("students"))


def shared_students(spark: SparkSession, base_dir: str, kind: str = "course", name: str = "BRM-DSA") -> DataFrame:
    """How many students each other course, course run and tribe shares with a chosen one of them.

    ``shared_share`` is the part of the group's own students. A choice that does not occur gives no rows.
    """
    path = fresh_work_dir(spark, "group-sketches")
    group_sketches(Tables(spark, base_dir)).write.parquet(path)
    groups = spark.read.parquet(path)
    is_chosen = (F.col("kind") == kind) & (F.col("name") == name)
    chosen = groups.filter(is_chosen).first()  # one sketch: at most 2 ** SKETCH_BITS hashes
    if chosen is None:
        return groups.limit(0).selectExpr("kind", "name", "0L AS students", "0L AS shared", "0D AS shared_share")
    shared = F.theta_sketch_estimate(F.theta_intersection("students", F.lit(chosen.students)))
    found = groups.filter(~is_chosen).select("kind", "name", F.theta_sketch_estimate("students").alias("students"), shared.alias("shared"))
    return found.withColumn("shared_share", F.try_divide("shared", "students"))
