"""Posts and marks beyond the fixed reports: slices that the caller picks, run-adjusted effects, and a
drawn example of strong correlation to hold the real scatter against."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import cap
from ..operators.correlation import slice_trendlines, trendlines
from ..operators.fixed_effects import within_group_fit
from ..sources.io import correlated_normal, written
from ..sources.session import fresh_work_dir
from ..sources.tables import Tables
from .engagement import class_wide_rows, engagement
from .satisfaction import survey_marks
from .spine import spine

BASE_TRIBE = "Aspirants"  # customer tribe that the others are compared with
TRIBES = ["Dreamers", "Leaders", "Pros", "Realists", "Reinventors"]
SLICES = [("course_abbreviation", "BRM-DSA"), ("course_abbreviation", "^BRM-"),
          ("subject_vertical", "Politics"), ("subject_vertical", "Finance")]


def chosen_slice_trendlines(spark: SparkSession, base_dir: str, slices: Sequence[tuple[str, str]] = SLICES) -> DataFrame:
    """Lines of final mark on forum posts and on survey score for chosen courses or subjects.

    A slice is a column (``course_abbreviation`` or ``subject_vertical``) and a regular expression that
    is looked for anywhere in its value, case-sensitively. Slices may overlap; one that matches nothing
    still has its two rows.
    """
    slices = list(dict.fromkeys(map(tuple, slices)))
    for name, _ in slices:
        if name not in ("course_abbreviation", "subject_vertical"):
            raise ValueError(f"slices choose by course_abbreviation or subject_vertical, not {name}")
    t = Tables(spark, base_dir)
    conditions = {str(i): F.col(name).rlike(pattern) for i, (name, pattern) in enumerate(slices)}
    chosen = spark.createDataFrame([(str(i), *s) for i, s in enumerate(slices)], "slice STRING, slice_column STRING, pattern STRING")
    if not slices:
        return chosen.selectExpr("slice_column", "pattern", "'' relation", "0L n", "0D slope", "0D intercept", "0D r_squared")
    posts = slice_trendlines(engagement(t), conditions, "number_of_posts", "final_mark")
    scores = slice_trendlines(survey_marks(t), conditions, "npsscore", "final_mark")
    lines = posts.withColumn("relation", F.lit("posts")).unionByName(scores.withColumn("relation", F.lit("nps")))
    return lines.join(chosen, "slice").select("slice_column", "pattern", "relation", "n", "slope", "intercept", "r_squared")


def adjusted_posts_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marks that go with one more class-wide post among students of the same run and customer tribe.

    Each graded enrolment counts once, with all its class-wide posts. The other rows are the effects of the
    tribes compared with Aspirants.
    """
    t = Tables(spark, base_dir)
    posts = class_wide_rows(t.activities).groupBy(
        F.col("university").alias("la_university"), F.col("course_id").alias("vle_course_id"),
        F.col("user_id").alias("vle_user_id")).agg(F.sum("all_posts").alias("posts"))
    enrolled = spine(t).filter(F.col("final_mark").isNotNull() & F.col("customer_tribe").isin(BASE_TRIBE, *TRIBES))
    rows = enrolled.join(posts, ["la_university", "vle_course_id", "vle_user_id"], "left").select(
        "presentation_code", cap("final_mark").alias("mark"), F.coalesce("posts", F.lit(0)).alias("posts"),
        *[(F.col("customer_tribe") == tribe).cast("int").alias(tribe) for tribe in TRIBES])
    return within_group_fit(rows, "presentation_code", "mark", ["posts", *TRIBES])


def synthetic_posts_marks_sample(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """The points of the posts-to-mark scatter and 1,000 drawn ones with correlation 0.8, each with the value
    of its series' trendline. The same seed always draws the same points."""
    actual = engagement(Tables(spark, base_dir)).select(
        F.lit("actual").alias("series"), "final_mark", F.col("number_of_posts").cast("double").alias("number_of_posts"))
    example = correlated_normal(spark, 1000, seed=seed).select(
        F.lit("example").alias("series"), F.col("x").alias("final_mark"), F.col("y").alias("number_of_posts"))
    points = written(actual.unionByName(example), fresh_work_dir(spark, "scatter-points"))
    lines = trendlines(points, ["series"], "final_mark", "number_of_posts").select("series", "slope", "intercept")
    # Two rows, one for each series.
    return points.join(F.broadcast(lines), "series").select(
        "series", "final_mark", "number_of_posts",
        (F.col("intercept") + F.col("slope") * F.col("final_mark")).alias("fitted_posts"))
