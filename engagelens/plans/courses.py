"""Course embeddings from sales opportunities: which courses go together?

Each person's opportunities form a sequence of course-code tokens ('A' + course code);
skip-gram vectors learned from these sequences place courses that share people close
together. The vectors support a similar-course search and a 2-D course map.

:func:`course_embeddings` trains the vectors and saves them as a Parquet table; read it back
with :func:`load_course_vectors` for repeated searches and maps. The search and the map
functions taking only the tables train and save their own vectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.stats import order_key
from ..functions.text import course_key, course_token
from ..operators.embeddings import complete, fit_item_vectors, item_sequences, most_common_dimension, project_2d
from ..operators.ranking import rank_rows
from ..operators.similarity import all_nearest, nearest_to
from ..sources.io import written
from ..sources.session import fresh_work_dir
from ..sources.tables import Tables

CATALOGUE_COLUMNS = ["course_code", "course_abbreviation", "course", "university_abbreviation", "university"]


def opportunities_with_course(t: Tables) -> DataFrame:
    """Opportunities with their presentation's course code (NULL when the presentation is unknown)."""
    pres = t.presentation.select("presentation_code", "course_code")
    return t.opportunity.join(pres, "presentation_code", "left")


def catalogue(t: Tables) -> DataFrame:
    """Distinct courses: code token, course key, title and university."""
    rows = opportunities_with_course(t).dropna(
        subset=["course_code", "university_code", "course_abbreviation", "course_name", "university"])
    return rows.select(
        course_token("course_code").alias("course_code"),
        course_key("university_code", "course_abbreviation").alias("course_abbreviation"),
        F.col("course_name").alias("course"),
        F.col("university_code").alias("university_abbreviation"),
        "university",
    ).distinct()


def person_tokens(t: Tables) -> DataFrame:
    """(person_code, token) for every opportunity with a person and a course, repeats kept."""
    return (
        opportunities_with_course(t)
        .filter(F.col("person_code").isNotNull() & F.col("course_code").isNotNull())
        .select("person_code", course_token("course_code").alias("course_code"))
    )


def sequences(t: Tables) -> DataFrame:
    return item_sequences(person_tokens(t), "person_code", "course_code", out="courses")


def token_counts(t: Tables) -> DataFrame:
    """Occurrences and distinct people per token (counted per person first, then per token)."""
    per_person = person_tokens(t).groupBy("course_code", "person_code").agg(F.count(F.lit(1)).alias("c"))
    return per_person.groupBy("course_code").agg(
        F.sum("c").alias("occurrences"), F.count(F.lit(1)).alias("people")
    ).withColumn("embedded", F.col("occurrences") >= 10)


def code_labels(t: Tables) -> DataFrame:
    """Smallest catalogue course key per corpus token, with the number of distinct keys."""
    tokens = person_tokens(t).select("course_code").distinct()
    keys = catalogue(t).groupBy("course_code").agg(
        F.min("course_abbreviation").alias("course_abbreviation"),
        F.count_distinct("course_abbreviation").alias("labels"))
    return tokens.join(keys, "course_code", "left").select(
        "course_code", "course_abbreviation", F.coalesce("labels", F.lit(0)).alias("labels"))


def vectors(t: Tables, min_count: int = 10, seed: int = 23) -> DataFrame:
    """Trained course vectors ``(course_code, occurrences, vector)`` for tokens seen ``min_count``+ times."""
    counts = token_counts(t)
    trained = fit_item_vectors(sequences(t), "courses", min_count=min_count, seed=seed)
    return trained.join(counts.select("course_code", "occurrences"), trained["word"] == counts["course_code"]) \
        .select("course_code", "occurrences", "vector")


def load_course_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read course vectors saved by :func:`course_embeddings`."""
    return spark.read.parquet(path)


# --- queries over (spark, base_dir) ------------------------------------------------------


def course_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct course list built from sales opportunities."""
    return catalogue(Tables(spark, base_dir))


def course_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """One sorted token list per person: the embedding corpus."""
    return sequences(Tables(spark, base_dir))


def course_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences and people per token, and whether it reaches the embedding's minimum count."""
    return token_counts(Tables(spark, base_dir))


def course_code_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable course key per corpus token."""
    return code_labels(Tables(spark, base_dir))


def course_co_enrolment(spark: SparkSession, base_dir: str) -> DataFrame:
    """People holding opportunities on both courses, per unordered pair of course tokens.

    Opportunities collapse to distinct (person, course) first, so repeats and a person's
    many rows shrink map-side; each course is then paired with the later ones of the person, one row
    at a time, and the pairs are counted with partial aggregation before the shuffle.
    """
    return shared_people(person_tokens(Tables(spark, base_dir)).distinct())


def shared_people(held: DataFrame) -> DataFrame:
    """People holding both courses of each pair, from distinct ``(person_code, course_code)`` rows."""
    per_person = held.groupBy("person_code").agg(F.sort_array(F.collect_list("course_code")).alias("cs"))
    pairs = per_person.select("cs", F.posexplode("cs").alias("at", "course_a")).select(
        "course_a", F.explode(F.slice("cs", F.col("at") + 2, F.size("cs"))).alias("course_b"))
    return pairs.groupBy("course_a", "course_b").agg(
        F.count(F.lit(1)).alias("people"))


def course_embeddings(spark: SparkSession, base_dir: str, vectors_path: str | None = None) -> DataFrame:
    """Skip-gram course vectors (100 dimensions, window 2, minimum count 10), saved as a Parquet table.

    Without ``vectors_path`` the table goes to a new folder under ``spark.checkpoint.dir``.
    Returns the saved table.
    """
    path = vectors_path or fresh_work_dir(spark, "course-vectors")
    vectors(Tables(spark, base_dir)).write.mode("errorifexists").parquet(path)
    return load_course_vectors(spark, path)


def similar_courses(spark: SparkSession, base_dir: str, course_code: str = "A101", k: int = 10,
                    vectors_path: str | None = None) -> DataFrame:
    """The course itself at similarity 1 and its ``k`` nearest courses by cosine, labelled by course key.

    With the path of vectors saved by :func:`course_embeddings`, nothing is trained.
    """
    t = Tables(spark, base_dir)
    saved = load_course_vectors(spark, vectors_path) if vectors_path else course_embeddings(spark, base_dir)
    near = nearest_to(saved, "course_code", "vector", course_code, k)
    return near.join(code_labels(t), "course_code", "left").select(
        "rank", "course_code", F.col("course_abbreviation").alias("course"), "similarity")


def course_map(spark: SparkSession, base_dir: str, university: str | None = None, course: str | None = None,
               vectors_path: str | None = None) -> DataFrame:
    """2-D coordinates of every embedded course joined (on the code) to its catalogue rows.

    ``university`` keeps one university and ``course`` the courses whose title contains it. With the path
    of vectors saved by :func:`course_embeddings`, nothing is trained.
    """
    t = Tables(spark, base_dir)
    saved = load_course_vectors(spark, vectors_path) if vectors_path else course_embeddings(spark, base_dir)
    coords = project_2d(saved, "vector").select("course_code", "x", "y")
    out = catalogue(t).join(coords, "course_code", "inner").select(*CATALOGUE_COLUMNS, "x", "y")
    if course:
        out = out.filter(F.col("course").contains(course))
    return out.filter(F.col("university") == university) if university else out


def saved_vector_course_search(spark: SparkSession, base_dir: str, course_code: str | None = None, k: int = 10,
                               vectors_path: str | None = None) -> DataFrame:
    """Every course with its ``k`` nearest courses (rank 0 is the course itself) and their map coordinates.

    Searches the vectors saved at ``vectors_path``; without it they are trained and saved once first.
    ``course_code`` keeps the rows of one course; an unknown code has none.
    """
    saved = load_course_vectors(spark, vectors_path) if vectors_path else course_embeddings(spark, base_dir)
    # Numbered by code, so that equally similar courses come in the order of their codes.
    numbered = rank_rows(saved.select("course_code", "vector"), [F.col("course_code")], "id")
    nearest = all_nearest(numbered.withColumn("label", F.lit(None).cast("int")), "id", "vector", "label", k)
    found = written(nearest.drop("label"), fresh_work_dir(spark, "nearest-courses"))
    labels = code_labels(Tables(spark, base_dir)).select("course_code", "course_abbreviation")
    courses = project_2d(numbered, "vector").join(labels, "course_code", "left")
    query = courses.select(F.col("id").alias("query_id"), F.col("course_code").alias("query_code"),
                           F.col("course_abbreviation").alias("query_course"))
    neighbour = courses.select(F.col("id").alias("neighbour_id"), F.col("course_code").alias("neighbour_code"),
                               F.col("course_abbreviation").alias("neighbour_course"), "x", "y")
    if course_code is not None:
        query = query.filter(F.col("query_code") == course_code)
    return found.join(query, "query_id").join(neighbour, "neighbour_id").select(
        "query_code", "query_course", "rank", "neighbour_code", "neighbour_course",
        order_key("similarity").alias("similarity"), "x", "y")


def embedding_neighbours(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For every stored vector: itself and its ``k`` most cosine-similar vectors, ranked."""
    emb = Tables(spark, base_dir).embeddings
    return all_nearest(emb, "vec_id", "embedding", "label", k)


def embedding_projection_2d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coordinates of every stored vector of the most common dimension on two principal components."""
    emb = Tables(spark, base_dir).embeddings
    d = most_common_dimension(emb, "embedding")
    kept = emb.filter(complete("embedding") & (F.size("embedding") == F.lit(d or -1)))
    return project_2d(kept, "embedding").select("vec_id", "label", "x", "y")
