"""Do class-wide forum posts predict the final mark?

The engagement extract joins every graded enrolment on a completed course run to the
student's class-wide forum post totals; the analyses correlate posts with marks per course,
subject, course type, tribe, university and course run, fit trendlines and compare cohorts.

Plan shape: the activities table (the largest input) is filtered and aggregated to one row
per student and activity *before* it meets the enrolment spine, so the join shuffles post
totals rather than raw activity rows. The join key includes the user id, which spreads even
a course holding a large share of all rows over many partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import forum
from ..functions.stats import r_squared
from ..functions.text import student_name
from ..operators.bands import value_bands
from ..operators.cleaning import cap, fill_missing
from ..operators.quantiles import quartile_means
from ..operators.correlation import (
    cohort_r_squared as _cohorts,
    fitted_values,
    ranked_r_squared,
    slice_trendlines,
    trendlines,
)
from ..operators.resampling import REDRAWS, r_squared_intervals
from ..sources.io import written
from ..sources.session import fresh_work_dir
from ..sources.tables import Tables
from .spine import spine

ENGAGEMENT_COLUMNS = [
    "university", "university_abbreviation", "course", "course_abbreviation", "presentation",
    "presentation_abbreviation", "vle_course_id", "presentation_start_date", "activity_type",
    "activity_name", "course_type", "subject_vertical", "customer_tribe", "vle_user_id",
    "student_name", "final_mark", "number_of_posts",
]
STUDENT_POST_KEYS = ["university", "course_id", "activity_type", "activity_name", "user_id",
                     "user_role", "student_name"]


def class_wide_rows(activities: DataFrame) -> DataFrame:
    """Student rows of class-wide forums outside orientation modules, repeats kept."""
    return activities.filter(forum.class_wide())


def student_post_totals(activities: DataFrame) -> DataFrame:
    """Class-wide posts summed per university, course, activity, student and role."""
    return (
        class_wide_rows(activities)
        .withColumn("student_name", student_name())
        .groupBy(*STUDENT_POST_KEYS)
        .agg(F.sum("all_posts").alias("number_of_posts"))
    )


def engagement(t: Tables) -> DataFrame:
    """Graded spine left-joined to class-wide post totals; zero-filled, marks capped at 100.

    One row per spine row and matching (activity, student) group, so a student with several
    class-wide activities appears several times.
    """
    posts = student_post_totals(t.activities).select(
        F.col("university").alias("la_university"),
        F.col("course_id").alias("vle_course_id"),
        F.col("user_id").alias("vle_user_id"),
        "activity_type", "activity_name", "student_name", "number_of_posts",
    )
    rows = (
        spine(t, graded=True)
        .join(posts, ["la_university", "vle_course_id", "vle_user_id"], "left")
        .select(
            "university",
            F.col("university_code").alias("university_abbreviation"),
            F.col("course_name").alias("course"),
            "course_abbreviation",
            F.col("presentation_name").alias("presentation"),
            "presentation_abbreviation", "vle_course_id", "presentation_start_date",
            "activity_type", "activity_name", "course_type", "subject_vertical", "customer_tribe",
            "vle_user_id", "student_name", "final_mark", "number_of_posts",
        )
    )
    return fill_missing(rows).withColumn("final_mark", cap("final_mark"))


# --- queries over (spark, base_dir) ------------------------------------------------------


def engagement_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per graded enrolment and class-wide activity: student attributes, capped mark, posts."""
    return engagement(Tables(spark, base_dir))


def class_wide_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity rows that feed the engagement extract's post counts."""
    return class_wide_rows(Tables(spark, base_dir).activities)


def student_class_wide_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-wide post totals per student, course run and activity."""
    return student_post_totals(Tables(spark, base_dir).activities)


def course_r_squared(spark: SparkSession, base_dir: str) -> DataFrame:
    """Courses ranked by how well class-wide posts predict the final mark."""
    return ranked_r_squared(engagement(Tables(spark, base_dir)), "course_abbreviation",
                            "number_of_posts", "final_mark")


def subject_r_squared(spark: SparkSession, base_dir: str) -> DataFrame:
    """r² of posts with mark per subject vertical, ranked."""
    return ranked_r_squared(engagement(Tables(spark, base_dir)), "subject_vertical",
                            "number_of_posts", "final_mark")


def course_type_r_squared(spark: SparkSession, base_dir: str) -> DataFrame:
    """r² of posts with mark per course type, ranked."""
    return ranked_r_squared(engagement(Tables(spark, base_dir)), "course_type",
                            "number_of_posts", "final_mark")


def tribe_r_squared(spark: SparkSession, base_dir: str) -> DataFrame:
    """r² of posts with mark per customer tribe, ranked."""
    return ranked_r_squared(engagement(Tables(spark, base_dir)), "customer_tribe",
                            "number_of_posts", "final_mark")


def university_r_squared(spark: SparkSession, base_dir: str) -> DataFrame:
    """r² of posts with mark per university, ranked."""
    return ranked_r_squared(engagement(Tables(spark, base_dir)), "university",
                            "number_of_posts", "final_mark")


def presentation_r_squared(spark: SparkSession, base_dir: str) -> DataFrame:
    """r² of posts with mark per course run, with the run's (smallest) course key."""
    return engagement(Tables(spark, base_dir)).groupBy("presentation_abbreviation").agg(
        F.min("course_abbreviation").alias("course_abbreviation"),
        F.count(F.lit(1)).alias("n"),
        r_squared("number_of_posts", "final_mark").alias("r_squared"),
    )


# Cohorts compared in the engagement analysis (posts thresholds are strict "greater than").
def engagement_cohorts() -> dict:
    posts = F.col("number_of_posts")
    return {
        "all": F.lit(True),
        "posts_gt_1": posts > 1,
        "posts_gt_5": posts > 5,
        "posts_gt_10": posts > 10,
        "dreamers_realists": F.col("customer_tribe").isin("Dreamers", "Realists"),
    }


def cohort_r_squared(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and r² of posts with mark for five overlapping cohorts."""
    return _cohorts(engagement(Tables(spark, base_dir)), engagement_cohorts(),
                    "number_of_posts", "final_mark")


def course_posts_trendlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of final mark on posts for each course."""
    return trendlines(engagement(Tables(spark, base_dir)), ["course_abbreviation"],
                      "number_of_posts", "final_mark")


def engagement_slices() -> dict:
    """Named slices of the engagement extract with their own trendline."""
    subject = F.col("subject_vertical")
    return {
        "all": F.lit(True),
        "dreamers_realists": F.col("customer_tribe").isin("Dreamers", "Realists"),
        "politics": subject.contains("Politics"),
        "finance": subject.contains("Finance"),
    }


def slice_posts_trendlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of mark on posts for everyone, Dreamers and Realists, Politics, Finance."""
    return slice_trendlines(engagement(Tables(spark, base_dir)), engagement_slices(),
                            "number_of_posts", "final_mark")


def course_trend_fitted_marks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each engagement row with its course trendline's predicted mark and the residual."""
    rows = engagement(Tables(spark, base_dir)).select(
        "course_abbreviation", "vle_user_id", "activity_name", "number_of_posts", "final_mark")
    lines = trendlines(rows, ["course_abbreviation"], "number_of_posts", "final_mark")
    return fitted_values(rows, lines, ["course_abbreviation"], "number_of_posts", "final_mark",
                         fitted="fitted_mark", residual="residual")


def course_run_r_squared_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much a course's posts-to-mark r² varies between its runs.

    Per course key: runs, runs with a defined r², and the smallest, largest and spread of the
    per-run r² values (NULL when no run has one).
    """
    runs = presentation_r_squared(spark, base_dir)
    return runs.groupBy("course_abbreviation").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("r_squared").alias("runs_with_r_squared"),
        F.min("r_squared").alias("min_r_squared"),
        F.max("r_squared").alias("max_r_squared"),
        (F.max("r_squared") - F.min("r_squared")).alias("spread"),
    )


def course_posts_mark_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean final mark per quartile of class-wide posts within each course.

    A robust companion to the per-course r²: it shows whether marks rise with posts without
    assuming a straight line. Quartiles are exact and tied post counts share one quartile
    (see :mod:`..operators.quantiles`); rows are those of the engagement extract.
    """
    out = quartile_means(engagement(Tables(spark, base_dir)), "course_abbreviation", "number_of_posts",
                         "final_mark", quartile="posts_quartile")
    return out.select("course_abbreviation", "posts_quartile", "n", F.col("min_number_of_posts").alias("min_posts"),
                      F.col("max_number_of_posts").alias("max_posts"), "mean_final_mark")


def course_r_squared_intervals(spark: SparkSession, base_dir: str, redraws: int = REDRAWS, seed: int = 1) -> DataFrame:
    """Per course: r² of posts with mark, and the range it takes in 95% of cases when the students are drawn anew."""
    course = "course_abbreviation"
    rows = written(engagement(Tables(spark, base_dir)).select(course, "vle_user_id", "number_of_posts", "final_mark"),
                   fresh_work_dir(spark, "course-engagement"))
    per_student = rows.select(course, "vle_user_id").distinct().groupBy(course).agg(F.count(F.lit(1)).alias("students"))
    found = rows.groupBy(course).agg(F.count(F.lit(1)).alias("n"), r_squared("number_of_posts", "final_mark").alias("r_squared"))
    limits = r_squared_intervals(rows, course, "vle_user_id", "number_of_posts", "final_mark", redraws, seed)
    defined = F.col("r_squared").isNotNull()
    return found.join(per_student, course).join(limits, course).select(
        course, "n", "students", "r_squared", F.when(defined, F.col("low")).alias("low"), F.when(defined, F.col("high")).alias("high"))


def course_post_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per course: the one to four bands of forum posts between which final marks differ most."""
    found = value_bands(engagement(Tables(spark, base_dir)), "course_abbreviation", "number_of_posts", "final_mark")
    return found.withColumnsRenamed({"from_x": "from_posts", "to_x": "to_posts", "average": "average_mark"})
