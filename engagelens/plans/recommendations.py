"""Courses to offer a person next, judged by the people that courses share, and maps of such courses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.layout import neighbour_map
from ..operators.offers import best_additions
from ..operators.ranking import rank_rows
from ..operators.walks import restart_walk
from ..sources.io import written
from ..sources.session import fresh_work_dir
from ..sources.tables import Tables
from .courses import code_labels, person_tokens, shared_people


def course_similarities(held: DataFrame) -> DataFrame:
    """People on both courses over the root of the product of their people, for each ordered pair that shares any."""
    people = held.groupBy("course_code").agg(F.count(F.lit(1)).cast("double").alias("n"))
    pairs = (
        shared_people(held)
        .join(people.select(F.col("course_code").alias("course_a"), F.col("n").alias("n_a")), "course_a")
        .join(people.select(F.col("course_code").alias("course_b"), F.col("n").alias("n_b")), "course_b")
        # Decimals add up to the same score in any order.
        .withColumn("similarity", (F.col("people") / F.sqrt(F.col("n_a") * F.col("n_b"))).cast("decimal(18,15)"))
    )
    both = F.array(F.struct(F.col("course_a").alias("course_code"), F.col("course_b").alias("candidate")),
                   F.struct(F.col("course_b").alias("course_code"), F.col("course_a").alias("candidate")))
    return pairs.select("similarity", F.inline(both))


def person_course_recommendations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For each person, the ``k`` courses not held yet that are closest to those held.

    A candidate's score is the sum of its similarities to the person's courses, rounded to six places; ties
    go to the smaller course code.
    """
    t = Tables(spark, base_dir)
    held = written(person_tokens(t).distinct(), fresh_work_dir(spark, "held-courses"))
    # Numbered by code, so that equally close courses come in the order of their codes.
    courses = rank_rows(code_labels(t).select("course_code", "course_abbreviation"), [F.col("course_code")], "number")
    courses = written(courses.withColumn("number", F.col("number") - 1), fresh_work_dir(spark, "numbered-courses"))
    number = courses.select("course_code", "number")
    people = held.join(number, "course_code").groupBy(F.col("person_code").alias("owner")).agg(
        F.sort_array(F.collect_list("number")).alias("items"))
    similar = (
        course_similarities(held)
        .join(number.withColumnRenamed("number", "item"), "course_code")
        .join(number.select(F.col("course_code").alias("candidate"), F.col("number").alias("other")), "candidate")
        .select("item", "other", "similarity")
    )
    offers = best_additions(written(people, fresh_work_dir(spark, "course-holders")),
                            written(similar, fresh_work_dir(spark, "course-similarities")), courses.count(), k)
    return offers.join(courses.withColumnRenamed("number", "item"), "item").select(
        F.col("owner").alias("person_code"), "rank", "course_code", "course_abbreviation", "score")


def course_neighbour_map(spark: SparkSession, base_dir: str, seed: int = 7) -> DataFrame:
    """A map of all courses that anyone holds, on which courses that share people lie close together."""
    t = Tables(spark, base_dir)
    held = written(person_tokens(t).distinct(), fresh_work_dir(spark, "held-courses"))
    similar = course_similarities(held).withColumnsRenamed({"course_code": "item", "candidate": "other"})
    places = neighbour_map(held.select(F.col("course_code").alias("item")).distinct(), similar, seed=seed)
    labels = code_labels(t).select(F.col("course_code").alias("item"), "course_abbreviation")
    return places.join(labels, "item", "left").select(F.col("item").alias("course_code"), "course_abbreviation", "x", "y")


def course_moves(held: DataFrame) -> DataFrame:
    """Chance of getting from a course to each course by way of one of its people, and the people on both.

    The person is drawn evenly from those on the course, then a course evenly from those the person holds.
    People with the same courses are counted first and taken together.
    """
    sets = held.groupBy("person_code").agg(F.sort_array(F.collect_set("course_code")).alias("courses"))
    sets = sets.groupBy("courses").agg(F.count(F.lit(1)).alias("people"))
    pairs = sets.select("courses", "people", F.explode("courses").alias("source")).select(
        "source", F.explode("courses").alias("target"), "people", (F.col("people") / F.size("courses")).alias("weight"))
    pairs = pairs.groupBy("source", "target").agg(F.sum("people").alias("people"), F.sum("weight").alias("weight"))
    holders = pairs.filter("source = target").select("source", F.col("people").alias("holders"))
    return pairs.join(holders, "source").select("source", "target", "people", (F.col("weight") / F.col("holders")).alias("chance"))


def courses_through_people(spark: SparkSession, base_dir: str, course_code: str = "A101") -> DataFrame:
    """All courses linked with a given one through people, directly or through several, closest first.

    ``closeness`` is the share of time that a random walk from the course spends there, rounded to six
    places; ties go to the smaller course code. ``shared_people`` is 0 for courses that no person holds together
    with the given one, which a count of shared people cannot tell apart.
    """
    t = Tables(spark, base_dir)
    moves = written(course_moves(person_tokens(t)), fresh_work_dir(spark, "course-moves"))
    shares = restart_walk(moves, course_code).filter(F.col("item") != course_code)
    direct = moves.filter(F.col("source") == course_code).select(F.col("target").alias("item"), "people")
    found = shares.join(direct, "item", "left").select(
        F.col("item").alias("course_code"), F.round("share", 6).alias("closeness"), F.coalesce("people", F.lit(0)).alias("shared_people"))
    ranked = rank_rows(found, [F.col("closeness").desc(), F.col("course_code")])
    return ranked.join(code_labels(t).select("course_code", "course_abbreviation"), "course_code", "left").select(
        "rank", "course_code", "course_abbreviation", "closeness", "shared_people")
