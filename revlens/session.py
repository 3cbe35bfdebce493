"""Session and work-folder helpers.

Jobs never create their own session: the caller owns it. These helpers only
give tests and the command line a sensible local session, and give jobs that
must write intermediate tables a folder that every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

LOCAL_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Local mode runs every executor thread inside this one JVM, so it needs
    # more than the 1 GB default heap; JVM log warnings go to stderr so they
    # never mix with a job's printed output.
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-Xlog:disable -Xlog:all=warning:stderr",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "revlens") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in LOCAL_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the operator (a folder on shared
    storage). Only a local-mode session without the setting gets a fresh
    folder of its own, which is then registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="revlens-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def materialize(df: DataFrame, *release: DataFrame) -> DataFrame:
    """``df`` computed now, written as a Parquet table in a new folder under
    the shared checkpoint root, and read back.

    Lineage is cut there, so the cached tables ``df`` was computed from can
    be released at once (``release``) instead of lingering for as long as
    the result is referenced; a lost executor costs a re-read of the written
    result, not a recomputation. The plan runs once (an RDD checkpoint of an
    uncached plan would run it twice). Meant for results of costly jobs.
    """
    spark = df.sparkSession
    path = work_folder(spark, "result")
    df.write.parquet(path)
    for cached in release:
        cached.unpersist()
    return spark.read.parquet(path)


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
