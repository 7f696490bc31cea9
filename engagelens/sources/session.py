"""Session settings the library relies on."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings for a local run; on a cluster these come from the job configuration.
LOCAL_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int | str = "*", app: str = "engagelens", extra: dict | None = None) -> SparkSession:
    """A local session with the settings above (tests and single-machine runs)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in {**LOCAL_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used to cut lineage (``spark.checkpoint.dir``).

    On a cluster it must be configured, since a machine-local folder is not visible to
    other executors. Only in local mode, when nothing is configured, is a folder inside
    ``spark.sql.warehouse.dir`` taken, so that single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_work"))
    return sc.getCheckpointDir()


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the session's shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
