"""Session helpers: recommended settings and the shared scratch location.

The library never creates a session itself; callers pass one.  Iterative
operators cut their lineage with reliable checkpoints in the folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the operators are tuned for.  Adaptive execution re-plans joins
# from measured shuffle sizes, splits skewed partitions (a key can hold a
# large share of all partner rows) and coalesces small ones, so the shuffle
# partition count can be set high for the largest stage and left to shrink.
# Text files are split into 256 MiB blocks; Arrow batches handed to Python
# (ZIP archives) are bounded in bytes, not only in rows.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    # iterative operators checkpoint every round; let Spark delete the files
    # of rounds nothing refers to any more
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``).

    Also makes sure the SparkContext uses it for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(root)
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/cadastral-{name}-{uuid.uuid4().hex[:12]}"
