"""Line deduplication by overlapping windows of three lines.

Every three consecutive lines of a document are one window. A window that also stands earlier, in
a document with a smaller id or further up in the same one, is a repeat; the lines that
repeats cover are removed. Short lines that many texts share by chance stay, since they
only count together with their neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import column, table, without

WINDOW = 3
BLANK = " \t\r\f\v"


def remove_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW
) -> DataFrame:
    """Remove later occurrences of ``window`` lines in a row; add ``n_lines`` and ``n_removed``.

    The first occurrence, by document id and line, keeps its lines. A text of fewer lines has no
    window and stays whole. A text all of whose lines are repeats becomes empty; a null text stays
    null with no lines. Windows of blank lines only never count. Rows with a null id come before
    all others; rows with equal id and text are one occurrence, so repeated rows stay alike.
    """
    rows = without(docs, {"n_lines", "n_removed", "_id", "_hash", "_lines", "_covered"} - {text.lower()})
    rows = rows.withColumns({"_id": column(doc_id), "_hash": F.coalesce(F.xxhash64(column(text)), F.lit(0))})
    lines = F.split(column(text), "\n", -1)
    # A window's fingerprint holds its lines' lengths and contents; blank windows give null.
    found = F.transform(
        F.sequence(F.lit(1), F.size("_lines") - window + 1),
        lambda i: F.when(F.btrim(F.array_join(F.slice("_lines", i, window), ""), F.lit(BLANK)) != "", F.xxhash64(F.slice("_lines", i, window))),
    )
    windows = (
        rows.select("_id", "_hash", lines.alias("_lines")).filter(F.size("_lines") >= window)
        .select("_id", "_hash", F.posexplode(found.alias("w")).alias("at", "w")).filter("w is not null")
    )
    place = F.struct(F.col("_id").alias("id"), F.col("_hash").alias("hash"), F.col("at").alias("at"))
    first = windows.groupBy("w").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first != last")
    repeats = windows.join(first.select("w", "first"), "w").filter(place != F.col("first"))
    covered = repeats.groupBy("_id", "_hash").agg(F.collect_set("at").alias("_starts"))
    joined = rows.alias("d").join(
        covered.alias("c"), F.col("d._id").eqNullSafe(F.col("c._id")) & (F.col("d._hash") == F.col("c._hash")), "left"
    ).select("d.*", "c._starts")
    # Windows that overlap cover their lines together.
    lost = F.array_distinct(F.flatten(F.transform("_starts", lambda at: F.sequence(at, at + window - 1))))
    marked = joined.withColumns({"_lines": lines, "_covered": lost})
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_covered")
    rest = F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "\n")
    return marked.withColumns({
        "n_lines": F.coalesce(F.size("_lines"), F.lit(0)).cast("long"),
        "n_removed": F.coalesce(F.size("_covered"), F.lit(0)).cast("long"),
        text: F.when(F.col("_covered").isNull(), column(text)).otherwise(rest),
    }).drop("_id", "_hash", "_lines", "_covered", "_starts")


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its text without repeated passages of three lines, and how many lines went."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
