"""Session settings and the shared folder where jobs store their tables.

Stored tables live under the folder the cluster names in ``spark.checkpoint.dir``: it is
shared by all executors, so a lost executor never takes stored data with it.  Each job run
takes its own sub-folder, so concurrent or repeated runs never overwrite each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime settings every job relies on.  Wall-clock times are zone-less, but month and day
# truncations of zoned values are pinned to UTC; adaptive execution coalesces small shuffle
# partitions and splits skewed ones at run time.  Partition overwrites name their mode on
# each write, so other writers in the session are not affected.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Applies the runtime settings the jobs rely on; returns the session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder that every "
                           "executor can read and write")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Points ``DataFrame.checkpoint`` at the shared folder when nothing else did."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(spark)}/checkpoints")
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job run under the shared root."""
    return f"{shared_root(spark)}/faregrid/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materializes a DataFrame reliably (to the shared checkpoint folder) and returns it.

    Used where a result is both written and read again, or where a long chain of
    incremental steps would otherwise grow the plan without bound.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
