"""Session settings the jobs assume, and where they keep durable intermediate state."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew splitting,
# Arrow for the few pandas steps.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cellcast") -> SparkSession:
    """A local session configured as the jobs expect; clusters pass their own settings instead."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir, or else the one the caller gave the context.

    A session in one process may go without: it gets a fresh local folder. On a cluster that is an
    error, since executors could not read each other's files.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    given = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not current:
        if given.isDefined():
            current = given.get()
        elif re.match(r"local(\[|$)", spark.sparkContext.master):
            current = tempfile.mkdtemp(prefix="cellcast-ckpt-")
        else:
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.conf.set("spark.checkpoint.dir", current)
    if not given.isDefined():
        spark.sparkContext.setCheckpointDir(current)
    return current


def state_path(spark: SparkSession, *parts: str) -> str:
    """A path under the session's checkpoint folder for streaming state or written tables."""
    return os.path.join(ensure_checkpoint_dir(spark), *parts)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Jobs that branch over the same expensive input (a de-duplicating shuffle, say) would
    otherwise recompute it once per branch. The written table cuts the lineage, survives the loss
    of executors, and every branch scans only the columns it needs.
    """
    spark = df.sparkSession
    path = state_path(spark, "tables", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path)
