"""Does a student's satisfaction score go with the final mark?

Survey responses join enrolments of any status on completed course runs by platform
university, course and user; marks are not capped here. A student who answered twice
contributes two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.correlation import ranked_r_squared, trendlines
from ..operators.ranking import top_and_bottom
from ..sources.tables import Tables
from .spine import spine


def survey_marks(t: Tables) -> DataFrame:
    """Enrolments with a mark matched to their survey scores (one row per response)."""
    scores = t.survey.filter(F.col("npsscore").isNotNull()).select(
        F.col("university").alias("la_university"),
        F.col("course_id").alias("vle_course_id"),
        F.col("userid").alias("vle_user_id"),
        "npsscore",
    )
    return (
        spine(t, graded=False)
        .filter(F.col("final_mark").isNotNull() & F.col("university").isNotNull())
        .join(scores, ["la_university", "vle_course_id", "vle_user_id"], "inner")
        .select("course_abbreviation", "subject_vertical", "final_mark", "npsscore")
    )


def nps_course_r_squared(spark: SparkSession, base_dir: str) -> DataFrame:
    """Courses ranked by r² of final mark with survey score."""
    return ranked_r_squared(survey_marks(Tables(spark, base_dir)), "course_abbreviation", "npsscore", "final_mark")


def nps_top_bottom_courses(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` best and ``k`` worst courses by mark-to-score r² (undefined values count as worst)."""
    ranked = nps_course_r_squared(spark, base_dir)
    return top_and_bottom(ranked, k).select("end", "course_abbreviation", "r_squared", "rank")


def nps_mark_trendline(spark: SparkSession, base_dir: str, course: str | None = None) -> DataFrame:
    """Least-squares line of final mark on survey score over all matched responses.

    ``course`` keeps the courses whose key contains it.
    """
    marks = survey_marks(Tables(spark, base_dir))
    if course:
        marks = marks.filter(F.col("course_abbreviation").contains(course))
    return trendlines(marks, [], "npsscore", "final_mark")


def course_nps_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses, distinct respondents and score statistics per platform course."""
    survey = Tables(spark, base_dir).survey.filter(F.col("npsscore").isNotNull())
    return survey.groupBy("university", "course_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct("userid").alias("respondents"),
        F.avg("npsscore").alias("mean_score"),
        F.min("npsscore").alias("min_score"),
        F.max("npsscore").alias("max_score"),
    )
