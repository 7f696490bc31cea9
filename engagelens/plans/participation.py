"""Who takes part in forums: which names the forum rules accept, and where students stop posting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import forum
from ..functions.stats import ols_slope, r_squared
from ..functions.text import course_key_of_presentation
from ..sources.tables import Tables


def student_forum_rows(t: Tables) -> DataFrame:
    """Student rows of discussion forums of any name, repeats kept."""
    return t.activities.filter(F.col("activity_type").isin(forum.FORUM_TYPES) & (F.col("user_role") == "student"))


def forum_rule_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every forum name (in lower case) with the naming rules that accept it and the posts at stake.

    Rows without a name form one row that no rule accepts. Each student is counted once per name by
    grouping on name and student first, which also spreads a very common name.
    """
    per_student = student_forum_rows(Tables(spark, base_dir)).groupBy(
        F.lower("activity_name").alias("forum_name"), "user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("all_posts").alias("posts"))
    names = per_student.groupBy("forum_name").agg(
        F.sum("rows").alias("activity_rows"), F.count("user_id").alias("students"),
        F.coalesce(F.sum("posts"), F.lit(0)).alias("posts"))
    accepted = [F.coalesce(forum.accepts_name(rule, "forum_name"), F.lit(False)).alias(rule) for rule in forum.NAME_RULES]
    return names.select("forum_name", *accepted, "activity_rows", "students", "posts")


def module_drop_off(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per course and module number: how many students still post, and how many never post again.

    A student who takes part in two runs of a course counts in each. Students of runs in which nobody
    posts after a module are not counted as dropped there.
    """
    run = ["course_abbreviation", "university", "course_id"]
    posting = student_forum_rows(Tables(spark, base_dir)).filter(
        (F.col("all_posts") > 0) & F.col("module_nr_from_name").isNotNull()
    ).withColumn("course_abbreviation", course_key_of_presentation("course_name"))
    students = posting.groupBy(*run, "user_id").agg(F.collect_set("module_nr_from_name").alias("modules"))
    per_run = (
        students.select(*run, F.array_max("modules").alias("last"), F.explode("modules").alias("module_nr"))
        .groupBy(*run, "module_nr")
        .agg(F.count(F.lit(1)).alias("active"), F.count_if(F.col("last") == F.col("module_nr")).alias("ended"))
    )
    # Every student ends in exactly one module, so these add up to the run's participants.
    whole_run = Window.partitionBy(*run)
    counted = per_run.withColumn("participants", F.sum("ended").over(whole_run)).withColumn(
        "dropped", F.when(F.col("module_nr") < F.max("module_nr").over(whole_run), F.col("ended")).otherwise(0))
    totals = counted.groupBy("course_abbreviation", "module_nr").agg(
        *[F.sum(c).alias(c) for c in ("participants", "active", "dropped")])
    return totals.select(
        "course_abbreviation", "module_nr", "participants", "active",
        (F.col("active") / F.col("participants")).alias("share_active"),
        "dropped", (F.col("dropped") / F.col("active")).alias("drop_rate"))


def time_to_next_course(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long students stay away before their next course, by customer tribe and subject.

    A product-limit estimate: at each length at which someone returned, the share of those still away who stay
    away longer. Students who have not returned yet count for as long as they have been seen to be away.
    """
    t = Tables(spark, base_dir)
    group = ["customer_tribe", "subject_vertical"]
    started = t.enrolment.filter(F.col("vle_user_id").isNotNull()).select("registration_id", "vle_user_id").join(
        t.registration.select("registration_id", F.col("presentation_start_date").alias("start"), *group), "registration_id")
    spells = started.select("vle_user_id", "start", *group).distinct()
    starts = spells.groupBy("vle_user_id", "start").agg(F.collect_list(F.struct(*group)).alias("groups"))
    following = F.lead("start").over(Window.partitionBy("vle_user_id").orderBy("start"))
    latest = started.agg(F.max("start").alias("latest"))
    away = starts.withColumn("next", following).crossJoin(F.broadcast(latest)).select(
        F.datediff(F.coalesce("next", "latest"), "start").alias("days"), F.col("next").isNotNull().alias("back"), F.inline("groups"))
    lengths = away.groupBy(*group, "days").agg(F.count(F.lit(1)).alias("spells"), F.count_if("back").alias("returned"))
    # Lengths in days are bounded by the calendar, however many students there are.
    longest_first = Window.partitionBy(*group).orderBy(F.col("days").desc()).rowsBetween(Window.unboundedPreceding, 0)
    shortest_first = Window.partitionBy(*group).orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    ended = lengths.withColumn("at_risk", F.sum("spells").over(longest_first)).filter("returned > 0")
    share = F.product(1 - F.col("returned") / F.col("at_risk")).over(shortest_first)
    return ended.withColumn("share_away", share).select(*group, "days", "at_risk", "returned", "share_away")


def module_posts_timing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether students post more before better module grades or after them: five rows, gaps -2 to 2 modules.

    Grades and posts are taken as differences from the student's own means in the course, so that keen
    students do not count as a link between the two. Each grade meets the posts ``gap`` modules later.
    """
    t = Tables(spark, base_dir)
    student, module = ["user_id", "course_id"], ["course_id", "course_module_id"]
    grades = t.module_grades.filter(F.col("module_grade").isNotNull()).groupBy(*student, "course_module_id").agg(
        F.avg(F.least("module_grade", F.lit(100.0))).alias("grade"))
    posts = t.activities.filter(forum.module_strict()).groupBy(*student, "course_module_id").agg(F.sum("all_posts").alias("posts"))
    numbers = t.activities.groupBy(*module).agg(F.min("module_nr_from_name").alias("number")).filter("number is not null")
    own = Window.partitionBy(*student)
    # Rounded, since a student's equal values can differ from their mean by rounding noise.
    rows = grades.join(posts, [*student, "course_module_id"], "left").join(numbers, module).fillna(0, ["posts"]).select(
        *student, "number", *[F.round(F.col(c) - F.avg(c).over(own), 9).alias(c) for c in ("grade", "posts")])
    gaps = F.explode(F.array(*map(F.lit, range(-2, 3)))).alias("gap")
    wanted = rows.select(*student, "number", "grade", gaps).withColumn("number", F.col("number") + F.col("gap"))
    pairs = wanted.join(rows.select(*student, "number", "posts"), [*student, "number"])
    found = pairs.groupBy("gap").agg(F.count(F.lit(1)).alias("n"), ols_slope("posts", "grade").alias("marks_per_post"),
                                     r_squared("posts", "grade").alias("r_squared"))
    every = spark.range(-2, 3).select(F.col("id").cast("int").alias("gap"))
    return every.join(found, "gap", "left").fillna(0, ["n"])
