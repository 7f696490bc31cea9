"""Data-quality and volume checks on the course-provider tables.

These measure what the analyses lose or inflate: repeated activity rows, enrolments that
cannot enter the spine, student activity with no enrolment to attach to, and how activity
and forum posting are spread over courses (exactly, or approximately where an exact
distinct count or quantile per course would be needlessly expensive).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import forum
from ..functions.text import course_key_of_presentation
from ..operators.spread import join_spread
from ..sources.io import written
from ..sources.session import fresh_work_dir
from ..sources.tables import Tables, column_names

# Enrolment statuses the course provider records (compared exactly).
ENROLMENT_STATUSES = ["Pass", "Fail", "Withdrawn", "Deferred", "Incomplete"]
ACTIVITY_COLUMNS = column_names("activities")
ROWS_AT_ONCE = 250_000


def row_copies(rows: DataFrame, part: int = ROWS_AT_ONCE) -> DataFrame:
    """Distinct rows (NULLs equal) with the number of copies of each, counted for about ``part`` rows at a time.

    Rows are dealt out before they are counted: few have copies, so counting them where they are read would
    keep nearly all rows of a large file in memory and save little.
    """
    parts = max(1, -(-rows.count() // part))
    return rows.repartition(parts, *rows.columns).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))


def activities_deduplicated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct activity rows (NULLs equal) with the number of copies of each."""
    return row_copies(Tables(spark, base_dir).activities.select(*ACTIVITY_COLUMNS))


def quarantine_reasons(t: Tables) -> DataFrame:
    """Every enrolment with the first failing check, or NULL when it passes them all."""
    reg = t.registration.select("registration_id", F.lit(True).alias("has_registration"))
    pres = t.presentation.select("presentation_code", F.lit(True).alias("has_presentation"))
    mark = F.col("final_mark")
    reason = (
        F.when(F.col("has_registration").isNull(), F.lit("no_registration"))
        .when(F.col("has_presentation").isNull(), F.lit("no_presentation"))
        .when(F.col("vle_user_id").isNull(), F.lit("no_user"))
        .when(F.col("vle_course_id").isNull(), F.lit("no_course"))
        .when(~F.coalesce(F.col("status").isin(ENROLMENT_STATUSES), F.lit(False)), F.lit("bad_status"))
        .when(mark > 100, F.lit("mark_above_100"))
        .when(mark < 0, F.lit("negative_mark"))
    )
    return (
        join_spread(t.enrolment.join(reg, "registration_id", "left"), pres, ["presentation_code"], "registration_id", "left")
        .select("registration_id", reason.alias("reason"))
    )


def enrolment_quarantine(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Enrolments failing a check, with the first reason, written to a quarantine table.

    The table is ``quarantine_path``, which must not exist yet, or else a new folder under the shared
    work folder; so a run never adds to the rows of another. Returns the written table.
    """
    failing = quarantine_reasons(Tables(spark, base_dir)).filter(F.col("reason").isNotNull())
    return written(failing, quarantine_path or fresh_work_dir(spark, "enrolment-quarantine"))


def unmatched_student_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per platform course: student activity rows and those with no enrolment to attach to."""
    t = Tables(spark, base_dir)
    runs = t.presentation.select("presentation_code", "vle_credential_id", "university_code").join(
        t.partner, ["vle_credential_id", "university_code"], "inner")
    enrolled = (
        join_spread(t.enrolment, runs, ["presentation_code"], "registration_id")
        .select(F.col("la_university").alias("university"), F.col("vle_course_id").alias("course_id"),
                F.col("vle_user_id").alias("user_id"))
        .dropna()
        .distinct()
        .withColumn("matched", F.lit(True))
    )
    keys = ["university", "course_id", "user_id"]
    students = t.activities.filter(F.col("user_role") == "student").groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return (
        students.join(enrolled, keys, "left")
        .groupBy("university", "course_id")
        .agg(F.sum("rows").alias("student_rows"),
             F.sum(F.when(F.col("matched").isNull(), F.col("rows")).otherwise(0)).alias("unmatched_rows"))
    )


def course_activity_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per course key: rows, users, student users, posts, likes and share of all activity rows.

    Users are counted in two steps (per course and user, then per course), so the distinct
    counts need no extra expansion of the rows.
    """
    activities = Tables(spark, base_dir).activities
    total = activities.count()
    per_user = (
        activities.withColumn("course_abbreviation", course_key_of_presentation("course_name"))
        .groupBy("course_abbreviation", "user_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.max((F.col("user_role") == "student").cast("int")).alias("student"),
            F.sum("all_posts").alias("posts"),
            F.sum("nr_of_likes").alias("likes"),
        )
    )
    return per_user.groupBy("course_abbreviation").agg(
        F.sum("rows").alias("activity_rows"),
        F.count("user_id").alias("users"),
        F.count_if(F.col("student") == 1).alias("student_users"),
        F.coalesce(F.sum("posts"), F.lit(0)).cast("bigint").alias("posts"),
        F.coalesce(F.sum("likes"), F.lit(0)).cast("bigint").alias("likes"),
        (F.sum("rows") / F.lit(float(total))).alias("share"),
    )


def approx_active_students(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct students with posts per platform course (HyperLogLog++, ~1% error)."""
    students = Tables(spark, base_dir).activities.filter(F.col("user_role") == "student")
    active = F.when(F.col("all_posts") > 0, F.col("user_id"))
    return students.groupBy("university", "course_id").agg(
        F.approx_count_distinct(active, rsd).alias("students_estimate"))


def approx_post_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of posts per student forum row, per course key.

    Each value is one of the group's own values with rank error at most 1/accuracy.
    """
    rows = Tables(spark, base_dir).activities.filter(
        (F.col("user_role") == "student") & F.col("activity_type").isin(forum.FORUM_TYPES)
        & F.col("all_posts").isNotNull())
    q = F.percentile_approx("all_posts", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.withColumn("course_abbreviation", course_key_of_presentation("course_name"))
        .groupBy("course_abbreviation")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select("course_abbreviation", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )
