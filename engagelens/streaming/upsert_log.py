"""Append-only upsert tables for streaming results, safe under restarts and compacted now and then.

A table at ``path`` has three parts:

* ``log``: every micro-batch appends its changed rows, partitioned by the batch id (``epoch``);
* ``snapshot``: every few batches the latest rows of every key are written once more as a
  compacted snapshot, partitioned by the epoch it is current for;
* ``snapshot_done``: one row per finished snapshot, written only after the snapshot itself.

Nothing is ever deleted or overwritten. A batch that is re-run after a failure appends the
very same rows again under the same epoch, so readers take distinct rows and, per key, the
rows of the latest epoch. This gives exactly-once results on top of plain Parquet folders.

Readers start from the newest finished snapshot and read only the log epochs after it; both
are partition filters on ``epoch``, so the files of older epochs are never opened. A read
therefore costs the number of keys plus the batches since the last snapshot, not the whole
history of the stream. Older snapshots and log epochs below the newest snapshot are no
longer read and can be removed by a retention job.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

SNAPSHOT_EVERY = 20  # batches between two compacted snapshots


def _parts(path: str) -> tuple[str, str, str]:
    return os.path.join(path, "log"), os.path.join(path, "snapshot"), os.path.join(path, "snapshot_done")


def _with_epoch(schema: StructType | None) -> StructType | None:
    if schema is None:
        return None
    return StructType([f for f in schema.fields if f.name != "epoch"] + [StructField("epoch", LongType())])


def _read(spark: SparkSession, folder: str, schema: StructType | None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(folder)


def append_epoch(df: DataFrame, path: str, epoch: int) -> None:
    """Append ``df`` to the log of the table at ``path`` under ``epoch``."""
    log, _, _ = _parts(path)
    df.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("append").partitionBy("epoch").parquet(log)


def epoch_rows(spark: SparkSession, path: str, epoch: int, schema: StructType | None = None) -> DataFrame:
    """The rows appended under ``epoch`` (empty when that batch wrote none), without ``epoch``."""
    log, _, _ = _parts(path)
    rows = _read(spark, log, _with_epoch(schema))
    return rows.filter(F.col("epoch") == epoch).drop("epoch")


def last_snapshot(spark: SparkSession, path: str) -> int | None:
    """Epoch of the newest finished snapshot, or None before the first one."""
    _, _, done = _parts(path)
    try:
        return spark.read.parquet(done).agg(F.max("epoch")).first()[0]
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _current(spark: SparkSession, path: str, schema: StructType | None) -> DataFrame:
    """Rows of the newest finished snapshot and of every later log epoch, each with its epoch."""
    log, snapshot, _ = _parts(path)
    schema = _with_epoch(schema)
    rows = _read(spark, log, schema)
    since = last_snapshot(spark, path)
    if since is None:
        return rows.withColumn("epoch", F.col("epoch").cast("long"))
    base = _read(spark, snapshot, schema).filter(F.col("epoch") == since)
    later = rows.filter(F.col("epoch") > since)
    return base.unionByName(later).withColumn("epoch", F.col("epoch").cast("long"))


def latest_rows(spark: SparkSession, path: str, keys: list[str], schema: StructType | None = None) -> DataFrame:
    """Per key, the distinct rows written by the latest epoch that wrote that key."""
    rows = _current(spark, path, schema).distinct()
    last = Window.partitionBy(*keys)
    return rows.withColumn("_last", F.max("epoch").over(last)).filter(F.col("epoch") == F.col("_last")) \
        .drop("_last", "epoch")


def compact(spark: SparkSession, path: str, keys: list[str], epoch: int,
            schema: StructType | None = None) -> None:
    """Write the latest rows of every key as the snapshot for ``epoch``, then mark it finished.

    Call it after the rows of ``epoch`` are appended. Running it again for the same epoch
    (a re-run batch) appends identical rows, which readers collapse.
    """
    _, snapshot, done = _parts(path)
    latest_rows(spark, path, keys, schema).withColumn("epoch", F.lit(epoch).cast("long")) \
        .write.mode("append").partitionBy("epoch").parquet(snapshot)
    spark.range(1).select(F.lit(epoch).cast("long").alias("epoch")).write.mode("append").parquet(done)


def compact_if_due(spark: SparkSession, path: str, keys: list[str], epoch: int,
                   every: int = SNAPSHOT_EVERY, schema: StructType | None = None) -> None:
    """:func:`compact` on every ``every``-th epoch, unless that epoch's snapshot is finished already."""
    if every > 0 and epoch > 0 and epoch % every == 0 and last_snapshot(spark, path) != epoch:
        compact(spark, path, keys, epoch, schema)


def single_file_pattern(path: str) -> str:
    """A pattern matching exactly one stored file, for watching it with a file stream.

    File streams watch folders or patterns; a table kept as one Parquet file is read by a
    pattern that matches only that file.
    """
    return f"{path[:-1]}[{path[-1]}]"
