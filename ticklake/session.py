"""Session settings the jobs rely on, and where they may write shared state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Times in the feed carry no zone; every rendering and parse in this library is UTC.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The last of several equal names in a JSON object wins, as JSON readers commonly do.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs assume (UTC clock, adaptive execution)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(app_name: str = "ticklake", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A single-machine session for tests and trial runs; clusters bring their own session."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    A cluster names it in ``spark.checkpoint.dir``; it is also registered with the
    SparkContext so ``DataFrame.checkpoint`` writes there. On a single machine the
    context's own checkpoint folder will do, or else a fresh local one; on a cluster each
    executor would write to its own disk, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured and sc.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="ticklake-ckpt-"))
    return configured or sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint root, for one job run."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Block-wise plans read their input more than once (a per-block summary and the rows
    themselves); column pruning gives each read a different plan, so Spark would compute
    an expensive input (payload parsing, a de-duplicating shuffle) once per read. The
    checkpoint lands in the shared checkpoint folder, so losing an executor afterwards
    does not recompute the input either.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
