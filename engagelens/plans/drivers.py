"""What explains the differences between courses?

Each course gets features (mean price and grade, staff and student forum activity per head,
customer tribe shares); the course's posts-to-mark r² from the engagement analysis is its
performance measure, and each feature is correlated with it.

Plan shape: the activities table is read once for staff and students together. Rows are
first reduced to one row per course, user and role (keyed by user, so a hot course spreads
over many tasks), then to one row per course; the per-course totals are small and join the
enrolment spine on (platform university, course key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import forum
from ..functions.stats import mean_half_up
from ..functions.text import course_key_of_presentation
from ..operators.cleaning import fill_missing
from ..operators.correlation import correlation_long, grouped_r_squared, target_r_squared, trendline_aggs
from ..operators.spread import join_spread
from ..sources.tables import Tables
from .engagement import engagement
from .spine import spine

# Customer segments ("tribes") of the course provider, as stored in registrations.
TRIBES = ["Aspirants", "Dreamers", "Leaders", "Pros", "Realists", "Reinventors"]

FEATURE_COLUMNS = [
    "average_course_price", "average_course_grade", "posts_per_stakeholder", "likes_per_stakeholder",
    "posts_per_student", "likes_per_student",
    *[f"proportion_{t.lower()}" for t in TRIBES],
]
DRIVER_NUMERIC = ["performance_measure", *FEATURE_COLUMNS]
# Drivers whose trendline against the performance measure is reported.
TRENDLINE_DRIVERS = ["proportion_pros", "proportion_dreamers", "posts_per_student"]


def driver_rows(activities: DataFrame) -> DataFrame:
    """Discussion-forum rows of staff and students that feed course driver features."""
    return activities.filter(forum.driver())


def forum_totals(activities: DataFrame) -> DataFrame:
    """Per platform university and course key: distinct staff, staff and student posts and likes."""
    staff = F.col("user_role").isin(forum.STAFF_ROLES)
    per_user = (
        driver_rows(activities)
        .withColumn("course_abbreviation", course_key_of_presentation("course_name"))
        .withColumn("is_staff", staff)
        .groupBy("university", "course_abbreviation", "user_id", "is_staff")
        .agg(F.sum("all_posts").alias("posts"), F.sum("nr_of_likes").alias("likes"))
    )
    is_staff = F.col("is_staff")
    return per_user.groupBy("university", "course_abbreviation").agg(
        F.when(F.max(is_staff.cast("int")) == 1, F.count_if(is_staff)).alias("number_of_stakeholders"),
        F.sum(F.when(is_staff, F.col("posts"))).alias("stakeholder_posts"),
        F.sum(F.when(is_staff, F.col("likes"))).alias("stakeholder_likes"),
        F.sum(F.when(~is_staff, F.col("posts"))).alias("student_posts"),
        F.sum(F.when(~is_staff, F.col("likes"))).alias("student_likes"),
    )


def _tribe_counts() -> list[Column]:
    return [F.count_if(F.col("customer_tribe") == t).alias(f"number_of_{t.lower()}") for t in TRIBES]


def tribe_mix(t: Tables) -> DataFrame:
    """Per course key: distinct graded students, runs (largest run number) and rows per tribe."""
    return spine(t, graded=True).groupBy("course_abbreviation").agg(
        F.count_distinct("vle_user_id").alias("number_of_students"),
        F.max("presentation_nr").alias("number_of_presentations"),
        *_tribe_counts(),
    )


def price_grade_averages(t: Tables) -> DataFrame:
    """Per course key: exact half-up means of list price and (uncapped) final mark."""
    return spine(t, graded=True).groupBy("course_abbreviation").agg(
        mean_half_up("base_price").alias("average_course_price"),
        mean_half_up("final_mark").alias("average_course_grade"),
    )


def features(t: Tables) -> DataFrame:
    """Per course: type, subject and the twelve driver features; incomplete courses are dropped."""
    totals = forum_totals(t.activities).withColumnRenamed("university", "la_university")
    grouped = (
        join_spread(spine(t, graded=True), totals, ["la_university", "course_abbreviation"], "vle_user_id", "left")
        .groupBy("course_abbreviation", "course_type", "subject_vertical", "number_of_stakeholders",
                 "stakeholder_posts", "stakeholder_likes", "student_posts", "student_likes")
        .agg(
            F.max("presentation_nr").alias("number_of_presentations"),
            F.count_distinct("vle_user_id").alias("number_of_students"),
            *_tribe_counts(),
            mean_half_up("base_price").alias("average_course_price"),
            mean_half_up("final_mark").alias("average_course_grade"),
        )
        .na.drop("any")
    )

    def per(n: str, d: str) -> Column:
        return F.try_divide(F.col(n).cast("double"), F.col(d).cast("double"))

    return grouped.select(
        "course_abbreviation", "course_type", "subject_vertical",
        "average_course_price", "average_course_grade",
        per("stakeholder_posts", "number_of_stakeholders").alias("posts_per_stakeholder"),
        per("stakeholder_likes", "number_of_stakeholders").alias("likes_per_stakeholder"),
        per("student_posts", "number_of_students").alias("posts_per_student"),
        per("student_likes", "number_of_students").alias("likes_per_student"),
        *[(per(f"number_of_{x.lower()}", "number_of_students") * 100).alias(f"proportion_{x.lower()}")
          for x in TRIBES],
    )


def driver_frame(t: Tables) -> DataFrame:
    """Course features with the course's posts-to-mark r² as ``performance_measure``, zero-filled."""
    measure = grouped_r_squared(engagement(t), ["course_abbreviation"], "number_of_posts", "final_mark")
    joined = (
        measure.select("course_abbreviation", F.col("r_squared").alias("performance_measure"))
        .join(features(t), "course_abbreviation", "inner")
        .select("performance_measure", "course_type", "subject_vertical", *FEATURE_COLUMNS)
    )
    return fill_missing(joined)


# --- queries over (spark, base_dir) ------------------------------------------------------


def driver_forum_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity rows used for course driver features."""
    return driver_rows(Tables(spark, base_dir).activities)


def course_forum_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff and student forum posts and likes per university and course key."""
    return forum_totals(Tables(spark, base_dir).activities)


def activity_course_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Course key of each platform course name, with its activity row count."""
    return (
        Tables(spark, base_dir).activities.groupBy("course_name")
        .agg(F.count(F.lit(1)).alias("activity_rows"))
        .select("course_name", course_key_of_presentation("course_name").alias("course_abbreviation"),
                "activity_rows")
    )


def course_tribe_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Graded students, runs and rows per customer tribe for each course."""
    return tribe_mix(Tables(spark, base_dir))


def course_price_grade_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean list price and mean final mark per course, rounded half-up to hundredths."""
    return price_grade_averages(Tables(spark, base_dir))


def course_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-course driver features."""
    return features(Tables(spark, base_dir))


def driver_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Performance measure joined to the course features, ready for driver analysis."""
    return driver_frame(Tables(spark, base_dir))


def driver_r_squared(spark: SparkSession, base_dir: str) -> DataFrame:
    """r² of every numeric driver column with the performance measure."""
    return target_r_squared(driver_frame(Tables(spark, base_dir)), "performance_measure", DRIVER_NUMERIC)


def driver_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of numeric driver columns, in long form."""
    return correlation_long(driver_frame(Tables(spark, base_dir)), DRIVER_NUMERIC)


def driver_feature_trendlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares lines of the performance measure on three chosen drivers."""
    frame = driver_frame(Tables(spark, base_dir))
    lines = [
        F.struct(F.lit(c).alias("feature"), *trendline_aggs(c, "performance_measure"))
        for c in TRENDLINE_DRIVERS
    ]
    return frame.agg(F.array(*lines).alias("_l")).select(F.inline("_l"))



def staff_response_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff discussion-forum posts per student post, per platform university and course key.

    NULL when the course has no student posts (or none counted); shows where tutors carry
    the discussion and where students do.
    """
    totals = forum_totals(Tables(spark, base_dir).activities)
    ratio = F.when(F.col("student_posts") > 0,
                   F.col("stakeholder_posts").cast("double") / F.col("student_posts").cast("double"))
    return totals.select("university", "course_abbreviation", "number_of_stakeholders", "stakeholder_posts",
                         "student_posts", ratio.alias("staff_posts_per_student_post"))
