"""Spark session and shared-folder helpers.

Jobs run on any cluster manager; these helpers only set what the jobs rely
on - adaptive execution, UTC session time, no web UI for batch runs - and
find the shared folder for checkpoints and staged output.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "advancescore", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with the defaults above, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set on the Spark context so that ``DataFrame.checkpoint`` works.

    When the session names no folder and runs in local mode, a new temporary
    folder is made; on a cluster the folder must be configured, because
    intermediate tables have to survive the loss of an executor.
    """
    root = checkpoint_dir(spark)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="advancescore-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path for this run's own intermediate output, under the shared checkpoint folder."""
    return os.path.join(ensure_checkpoint_dir(spark), f"advancescore-{uuid.uuid4().hex}", name)


def staged(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so later reads neither recompute nor lose it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def with_bounded_batches(df: DataFrame) -> DataFrame:
    """``df``, in a session that hands Python at most 8 MB of rows at a time.

    The usual batch of 10,000 rows has no bound in bytes, and long texts would
    fill the memory of an executor's Python workers.  The setting stays on in
    the session; it changes no result.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    return df
