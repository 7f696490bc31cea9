"""Per-student forum post totals kept up to date from a stream of activity rows.

Student rows of forum activities are summed per platform university, course and user in
the streaming state store (update mode); every micro-batch appends the changed totals to an
upsert table (:mod:`.upsert_log`), compacted every few batches. Every row counts once, exact repeats included, exactly as
the batch sum does; the checkpoint makes a restart resume without losing or re-adding rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions import forum
from ..sources.tables import schema_of
from ..sources.session import fresh_work_dir
from .upsert_log import SNAPSHOT_EVERY, append_epoch, compact_if_due, latest_rows, single_file_pattern

KEYS = ["university", "course_id", "user_id"]
TOTALS_SCHEMA = (
    "university STRING, course_id BIGINT, user_id BIGINT, posts BIGINT, likes BIGINT, activity_rows BIGINT")


def start_student_posts_stream(spark: SparkSession, source: str, out_dir: str, available_now: bool = True,
                               files_per_trigger: int | None = None, snapshot_every: int = SNAPSHOT_EVERY):
    reader = spark.readStream.schema(schema_of("activities"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    rows = reader.parquet(source).filter(
        (F.col("user_role") == "student") & F.col("activity_type").isin(forum.FORUM_TYPES))
    totals = rows.groupBy(*KEYS).agg(
        F.sum(F.coalesce("all_posts", F.lit(0))).alias("posts"),
        F.sum(F.coalesce("nr_of_likes", F.lit(0))).alias("likes"),
        F.count(F.lit(1)).alias("activity_rows"),
    )
    table = os.path.join(out_dir, "totals")

    def save(df: DataFrame, epoch: int) -> None:
        append_epoch(df, table, epoch)
        compact_if_due(df.sparkSession, table, KEYS, epoch, snapshot_every, df.schema)

    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "totals"))
        .foreachBatch(save)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_rows(spark, os.path.join(out_dir, "totals"), KEYS, StructType.fromDDL(TOTALS_SCHEMA)).select(
        *KEYS, "posts", "likes", "activity_rows")


def student_posts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the stream over the stored activities until caught up; return the maintained totals."""
    out_dir = fresh_work_dir(spark, "student-posts-stream")
    start_student_posts_stream(spark, single_file_pattern(os.path.join(base_dir, "activities.parquet")), out_dir).awaitTermination()
    return current_totals(spark, out_dir)
