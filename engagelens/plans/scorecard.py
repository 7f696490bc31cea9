"""Yearly scorecard per course, from enrolments, forum activity and satisfaction scores.

Activities and survey rows are summed per student before they meet the enrolments, and every student
counts once per course and year however often they enrolled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import course_key
from ..operators.spread import join_spread
from ..sources.tables import Tables
from .spine import GRADED_STATUSES, platform_runs

COURSE_YEAR = ["course_abbreviation", "start_year"]
STUDENT = ["la_university", "vle_course_id", "vle_user_id"]


def registered_enrolments(t: Tables) -> DataFrame:
    """Enrolments of every status that have a registration, with their platform university if known."""
    reg = t.registration.select(
        "registration_id", "base_price", course_key("university_code", "course_abbreviation").alias("course_abbreviation"),
        F.year("presentation_start_date").alias("start_year"))
    runs = platform_runs(t.presentation, t.partner).select("presentation_code", "la_university")
    return join_spread(t.enrolment.join(reg, "registration_id"), runs, ["presentation_code"], "registration_id", "left")


def student_activity(t: Tables) -> DataFrame:
    """Posts and satisfaction scores per student of a platform course; repeated rows count each time."""
    posts = t.activities.filter(F.col("user_role") == "student").select(
        F.col("university").alias("la_university"), F.col("course_id").alias("vle_course_id"),
        F.col("user_id").alias("vle_user_id"), "all_posts", F.lit(None).cast("int").alias("npsscore"))
    scores = t.survey.select(
        F.col("university").alias("la_university"), F.col("course_id").alias("vle_course_id"),
        F.col("userid").alias("vle_user_id"), F.lit(None).cast("bigint").alias("all_posts"), "npsscore")
    return posts.unionByName(scores).groupBy(*STUDENT).agg(
        F.sum("all_posts").alias("posts"), F.count("npsscore").alias("scores"),
        F.count_if(F.col("npsscore") >= 9).alias("promoters"), F.count_if(F.col("npsscore") <= 6).alias("detractors"))


def course_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per course and start year: runs, enrolments, pass rate, mean mark, list revenue, posts per student and
    net promoter score. A mean or ratio over nothing is NULL."""
    t = Tables(spark, base_dir)
    rows = registered_enrolments(t)
    graded = F.col("status").isin(GRADED_STATUSES)
    mark = F.when(graded, F.col("final_mark"))
    # Summed per run first: runs are then counted without a second pass over the enrolments.
    per_run = rows.groupBy(*COURSE_YEAR, "presentation_code").agg(
        F.count(F.lit(1)).alias("enrolments"), F.count_if(F.col("status") == "Pass").alias("passed"),
        F.count_if(graded).alias("graded"), F.sum(mark).alias("marks"), F.count(mark).alias("marked"),
        F.sum("base_price").alias("revenue"))
    courses = per_run.groupBy(*COURSE_YEAR).agg(
        F.count("presentation_code").alias("runs"), F.sum("enrolments").alias("enrolments"),
        F.try_divide(F.sum("passed"), F.sum("graded")).alias("pass_rate"),
        F.try_divide(F.sum("marks"), F.sum("marked")).alias("average_mark"),
        F.sum("revenue").cast("decimal(22,2)").alias("list_revenue"))
    students = rows.select(*COURSE_YEAR, *STUDENT).dropna(subset=STUDENT).distinct()
    engaged = students.join(student_activity(t), STUDENT, "left").groupBy(*COURSE_YEAR).agg(
        (F.coalesce(F.sum("posts"), F.lit(0)) / F.count(F.lit(1))).alias("posts_per_student"),
        F.try_divide(100 * (F.sum("promoters") - F.sum("detractors")), F.sum("scores")).alias("net_promoter_score"))
    return courses.join(engaged, COURSE_YEAR, "left").select(
        *COURSE_YEAR, "runs", "enrolments", "pass_rate", "average_mark", "list_revenue", "posts_per_student", "net_promoter_score")
