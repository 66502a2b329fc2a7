"""Spark session defaults for the sector jobs.

The jobs are plain DataFrame plans; these settings only make sure adaptive
execution can re-plan joins and coalesce shuffles at run time, timestamps are
read in UTC, and there is a reliable checkpoint folder for lineage cuts.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Size under which adaptive execution turns a shuffled join into a broadcast
# join.  Spark measures the built side at run time against this threshold, so
# a side that grows past it falls back to a shuffled join on its own.
BROADCAST_THRESHOLD = str(64 * 1024 * 1024)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "sectorflow") -> SparkSession:
    """Create (or reuse) a session configured for the sector jobs."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.autoBroadcastJoinThreshold", BROADCAST_THRESHOLD)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing a local one only if unset.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as
    given.  A local folder is created only for sessions that did not set one,
    such as a laptop or a test run.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = tempfile.mkdtemp(prefix="sectorflow-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return os.path.abspath(folder)
