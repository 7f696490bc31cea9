"""Do forum posts go with module grades?

Student forum rows (strict or broad naming rule) are joined to the module grade of the
same user, platform course and module; repeated grade keys multiply rows, as a grade table
with duplicates would in any relational join. Three reports follow: r² per course-run
module, and posts, mean grade and r² per course-run module and per course module.

Both inputs are large, so the join is a sort-merge join on (user, course, module); the
user id in the key spreads a hot course. Reports are written as CSV with a header; the
output path must not exist yet, so a report never replaces data it did not write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import forum
from ..functions.stats import mean_half_up, r_squared
from ..functions.text import contains_any, course_key_of_presentation, label, student_name
from ..operators.cleaning import cap
from ..operators.correlation import ranked_r_squared, trendlines
from ..sources.io import written
from ..sources.session import fresh_work_dir
from ..sources.tables import Tables

GRADE_KEYS = ["user_id", "course_id", "course_module_id"]
MODULE_ACTIVITY_COLUMNS = ["university", "course_id", "course_name", "course_module_id",
                           "module_nr_from_name", "module_name", "activity_name", "user_id",
                           "firstname", "lastname", "all_posts"]


STUDENT_KEYS = ["university", "course_name", "course_id", "course_module_id", "module_nr_from_name", "module_name",
                "activity_name", "user_id", "user_role", "student_name"]


def graded_forum_rows(t: Tables, rule: str) -> DataFrame:
    """Each student's posts per forum under ``rule`` ('strict' or 'broad') with the module grade.

    Activity rows are summed before they meet the grades, and grades stored several times are counted:
    ``all_posts`` and ``rows`` are what joining every single row would add up to.
    """
    grades = t.module_grades.filter(F.col("module_grade").isNotNull()).groupBy(*GRADE_KEYS, "module_grade").agg(
        F.count(F.lit(1)).alias("copies"))
    posts = (
        t.activities.filter(forum.RULES[rule]()).withColumn("student_name", student_name()).groupBy(*STUDENT_KEYS)
        .agg(F.sum("all_posts").alias("all_posts"), F.count(F.lit(1)).alias("rows"))
    )
    return (
        posts.join(grades, GRADE_KEYS, "inner")
        .withColumn("all_posts", F.col("all_posts") * F.col("copies"))
        .withColumn("rows", F.col("rows") * F.col("copies")).drop("copies")
    )


def _student_points(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Posts and joined rows per student group and grade."""
    return rows.groupBy(*keys, "module_grade").agg(F.sum("all_posts").alias("posts"), F.sum("rows").alias("rows"))


def _scored(points: DataFrame, label_col: str) -> DataFrame:
    """Points with posts zero-filled and grades capped; NULL labels left out."""
    return (
        points.filter(F.col(label_col).isNotNull())
        .withColumn("posts", F.coalesce("posts", F.lit(0)))
        .withColumn("module_grade", cap("module_grade"))
    )


def _report_frame(rows: DataFrame, base_keys: list[str], student_keys: list[str], label_col: str) -> DataFrame:
    """Posts, mean grade and r² per module, all from one table of student points.

    The points are written to the shared work folder, so the forum rows are read only once.
    """
    points = written(_student_points(rows, student_keys), fresh_work_dir(rows.sparkSession, "student-points"))
    base = (
        points.filter(F.col(label_col).isNotNull()).groupBy(*base_keys, label_col)
        .agg(F.sum("posts").alias("number_of_posts"), mean_half_up("module_grade", weight="rows").alias("average_grade"))
    )
    scores = _scored(points, label_col).groupBy(label_col).agg(r_squared("module_grade", "posts").alias("r_squared"))
    return base.join(scores, label_col, "inner").select(label_col, "number_of_posts", "average_grade", "r_squared")


def module_scores(t: Tables) -> DataFrame:
    """r² of module grade with posts per course-run module under the strict rule, ranked."""
    rows = graded_forum_rows(t, "strict").withColumn("course_module", label("course_name", "module_name"))
    keys = [k for k in STUDENT_KEYS if k != "module_nr_from_name"]
    per_student = _scored(_student_points(rows, [*keys, "course_module"]), "course_module")
    return ranked_r_squared(per_student, "course_module", "posts", "module_grade").select(
        "course_module", "r_squared", "rank")


def presentation_module_frame(t: Tables) -> DataFrame:
    """Posts, mean grade and r² per course-run module under the broad rule."""
    rows = graded_forum_rows(t, "broad").withColumn("presentation_module", label("course_name", "module_name"))
    base_keys = ["university", "course_name", "course_id", "course_module_id", "module_name"]
    student_keys = [*base_keys, "presentation_module", "module_nr_from_name", "user_id", "student_name"]
    return _report_frame(rows, base_keys, student_keys, "presentation_module")


COURSE_MODULE_KEYS = ["course_key", "module_nr_from_name", "module_name"]
COURSE_MODULE_STUDENT = [*COURSE_MODULE_KEYS, "course_module", "student_name"]


def course_module_rows(t: Tables) -> DataFrame:
    """Graded broad-rule forum rows labelled with their course key and ``course_module``."""
    return (
        graded_forum_rows(t, "broad")
        .withColumn("course_key", course_key_of_presentation("course_name"))
        .withColumn("course_module", label("course_key", "module_name"))
    )


def course_module_frame(t: Tables) -> DataFrame:
    """Posts, mean grade and r² per course module across runs under the broad rule.

    Students are told apart by name and grade only, so namesakes with equal grades merge.
    """
    return _report_frame(course_module_rows(t), COURSE_MODULE_KEYS, COURSE_MODULE_STUDENT, "course_module")


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Write a report as CSV with a header row (no index column) and return it as read from there.

    ``path`` must not exist yet.
    """
    df.write.mode("errorifexists").option("header", True).csv(path)
    return df.sparkSession.read.schema(df.schema).option("header", True).csv(path)


# --- queries over (spark, base_dir) ------------------------------------------------------


def module_forum_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Student module forum rows tagged by naming rule; a row meeting both rules appears twice."""
    rows = Tables(spark, base_dir).activities.filter(forum.module_excluded())
    tags = F.array(
        F.when(contains_any("activity_name", forum.DISCUSSION_NAMES), F.lit("strict")),
        F.when(contains_any("activity_name", forum.BROAD_FORUM_NAMES), F.lit("broad")),
    )
    return (
        rows.withColumn("rule", F.explode(F.filter(tags, lambda x: x.isNotNull())))
        .select("rule", *MODULE_ACTIVITY_COLUMNS)
    )


def module_r_squared(spark: SparkSession, base_dir: str, report_path: str | None = None) -> DataFrame:
    """Per course-run module r² of posts with module grade; written as CSV when a path is given."""
    out = module_scores(Tables(spark, base_dir))
    return write_report(out, report_path) if report_path else out


def presentation_module_report(spark: SparkSession, base_dir: str, report_path: str | None = None) -> DataFrame:
    """Per course-run module: posts, mean grade and r²; written as CSV when a path is given."""
    out = presentation_module_frame(Tables(spark, base_dir))
    return write_report(out, report_path) if report_path else out


def course_module_report(spark: SparkSession, base_dir: str, report_path: str | None = None) -> DataFrame:
    """Per course module across runs: posts, mean grade and r²; written as CSV when a path is given."""
    out = course_module_frame(Tables(spark, base_dir))
    return write_report(out, report_path) if report_path else out


def module_grade_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grade keys that occur more than once, with how many distinct grades they carry."""
    grades = Tables(spark, base_dir).module_grades
    return (
        grades.groupBy(*GRADE_KEYS)
        .agg(
            F.count(F.lit(1)).alias("grade_rows"),
            F.count_distinct("module_grade").alias("distinct_grades"),
            F.min("module_grade").alias("min_grade"),
            F.max("module_grade").alias("max_grade"),
        )
        .filter(F.col("grade_rows") > 1)
    )


def module_grade_trendlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of module grade on forum posts per course module, across runs.

    The rows are the per-student points behind the course-module report's r² (broad rule,
    posts summed per student and grade, grade capped at 100), so the line and that r² agree.
    Per course module: n points, slope, intercept and r².
    """
    points = _scored(_student_points(course_module_rows(Tables(spark, base_dir)), COURSE_MODULE_STUDENT), "course_module")
    return trendlines(points, ["course_module"], "posts", "module_grade")
