"""Per-area case curves kept up to date from a stream of case reports.

Two streaming queries share the report source:

* the quarantine query writes reports that fail validation to a Parquet file sink
  (exactly-once through the sink's own log);
* the totals query keeps valid reports, drops re-delivered report ids (streaming
  deduplication, state keyed by report id), sums new counts per area and day in the state
  store and, per micro-batch, recomputes the running totals of the areas that changed.

A late report, however late, updates its own day and every later day of its area. No
watermark is used because no lateness bound is promised; the deduplication state therefore
grows with the number of distinct report ids (keep it in a RocksDB state store on a
cluster). The per-day sums and the curves are appended to upsert tables
(:mod:`.upsert_log`), so a restart from the checkpoint neither loses nor double counts;
both tables are compacted every few batches, so a batch reads the latest sums of the areas it
touched without scanning the stream's whole history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..plans.cases import COUNT_COLUMNS, running_balance
from ..functions.dates import parse_day_month_year
from ..sources.tables import schema_of
from ..sources.session import fresh_work_dir
from .upsert_log import SNAPSHOT_EVERY, append_epoch, compact_if_due, epoch_rows, latest_rows, single_file_pattern

CURVE_COLUMNS = ["area", "day", "new_cases", "new_recoveries", "new_deaths", "total_cases", "total_recoveries",
                 "total_deaths", "total_closed_cases", "active_cases"]


CURVE_SCHEMA = (
    "area STRING, day DATE, " + ", ".join(f"{c} BIGINT" for c in CURVE_COLUMNS[2:]))
QUARANTINE_SCHEMA = (
    "report_id BIGINT, area STRING, date STRING, day DATE, "
    + ", ".join(f"{c} BIGINT" for c in COUNT_COLUMNS) + ", reported_at TIMESTAMP, error STRING")


def parsed_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema_of("daily_counts"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    raw = reader.parquet(source)
    error = (
        F.when(F.col("day").isNull(), F.lit("bad_date"))
        .when(F.col("area").isNull() | (F.trim(F.col("area")) == ""), F.lit("no_area"))
    )
    return raw.withColumn("day", parse_day_month_year("date")).withColumn("error", error)


def _refresh_curves(daily_path: str, curves_path: str, snapshot_every: int):
    def run(updates: DataFrame, epoch: int) -> None:
        spark = updates.sparkSession
        schema = updates.schema
        append_epoch(updates, daily_path, epoch)
        # The areas are taken from what was just written, so the batch is computed only once.
        touched = epoch_rows(spark, daily_path, epoch, schema).select("area").distinct()
        days = latest_rows(spark, daily_path, ["area", "day"], schema).join(touched, "area", "left_semi")
        append_epoch(running_balance(days, ["area"]), curves_path, epoch)
        compact_if_due(spark, daily_path, ["area", "day"], epoch, snapshot_every, schema)
        compact_if_due(spark, curves_path, ["area"], epoch, snapshot_every, StructType.fromDDL(CURVE_SCHEMA))

    return run


def start_case_curves_stream(spark: SparkSession, source: str, out_dir: str, available_now: bool = True,
                             files_per_trigger: int | None = None, snapshot_every: int = SNAPSHOT_EVERY):
    """Start both streaming queries over ``source`` (a folder of Parquet files or a pattern).

    ``out_dir`` holds the checkpoints and the result tables; reuse it to resume after a stop.
    The result tables are compacted every ``snapshot_every`` batches.
    """
    parsed = parsed_stream(spark, source, files_per_trigger)
    quarantine = (
        parsed.filter(F.col("error").isNotNull()).dropDuplicates(["report_id"])
        .select("report_id", "area", "date", "day", *COUNT_COLUMNS, "reported_at", "error")
        .writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "quarantine"))
        .option("path", os.path.join(out_dir, "quarantine"))
    )
    sums = (
        parsed.filter(F.col("error").isNull()).dropDuplicates(["report_id"])
        .groupBy("area", "day")
        .agg(*[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in COUNT_COLUMNS])
    )
    totals = (
        sums.writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "totals"))
        .foreachBatch(_refresh_curves(os.path.join(out_dir, "daily"), os.path.join(out_dir, "curves"), snapshot_every))
    )
    if available_now:
        quarantine, totals = quarantine.trigger(availableNow=True), totals.trigger(availableNow=True)
    return [quarantine.start(), totals.start()]


def current_curves(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest per-area curves written by the stream."""
    return latest_rows(spark, os.path.join(out_dir, "curves"), ["area"], StructType.fromDDL(CURVE_SCHEMA)).select(*CURVE_COLUMNS)


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(StructType.fromDDL(QUARANTINE_SCHEMA)).parquet(os.path.join(out_dir, "quarantine"))


def case_curves_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the stream over the stored reports until caught up; return the maintained curves."""
    out_dir = fresh_work_dir(spark, "case-curves-stream")
    for q in start_case_curves_stream(spark, single_file_pattern(os.path.join(base_dir, "daily_counts.parquet")), out_dir):
        q.awaitTermination()
    return current_curves(spark, out_dir)
