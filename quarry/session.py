"""Session construction and shared storage locations.

Jobs never hard-code where they write. Intermediate and output folders live
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), read
from the running session. Only a local session without that setting gets a
private scratch folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing,
# skew-join splitting, broadcast switching), UTC timestamps and ANSI casts.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "quarry", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Uses the session's checkpoint folder. A local session without one gets a
    fresh private folder; a cluster session without one is an error, because a
    machine-local folder is invisible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-ckpt-"))
    return sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "out", f"{job}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a result once as Parquet and return the stored copy.

    Cuts lineage so that a report written in several formats, or returned to
    the caller after being written, is computed exactly once and survives lost
    executors.
    """
    return read_back(df, path, df.write.mode("overwrite"))


def read_back(df: DataFrame, path: str, writer: DataFrameWriter) -> DataFrame:
    """Write ``df`` with ``writer`` and return the stored rows, also when there are none."""
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and continue from the stored copy.

    Used where one shuffled intermediate feeds several branches of a plan:
    the branches read the stored rows instead of recomputing the scan and the
    shuffle, the stored copy keeps the shuffle's partitioning, and a lost
    executor is recovered from storage rather than from the full lineage.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def latest_version(spark: SparkSession, store: str, before: int | None = None) -> int | None:
    """Number of the last complete version ``<store>/v=<n>`` (below ``before``), or None."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(store).getFileSystem(spark._jsc.hadoopConfiguration())
    done = files.globStatus(path(f"{store}/v=*/_SUCCESS")) or []
    versions = [int(f.getPath().getParent().getName()[2:]) for f in done]
    return max((v for v in versions if before is None or v < before), default=None)
