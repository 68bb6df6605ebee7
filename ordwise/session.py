"""Session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a job relies on: UTC wall clock for every time computation, and
# adaptive execution so joins switch to broadcast when a side turns out small,
# skewed partitions are split and small shuffle partitions are coalesced. Feed
# text shrinks to a twentieth when compressed, so small partitions are joined to
# 16 MB only: a task then sorts and counts its share in memory. For the same reason
# a join's partition with a very common key is split from 32 MB on, not from 256.
# Tables and steps written in between are packed with zstd, which takes less disk.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on to a session and return it."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Taken from the session: ``SparkContext.getCheckpointDir()`` or the
    ``spark.checkpoint.dir`` setting. A job that has to write tables or cut
    lineage needs it. Only a local-mode session, where the one machine is
    the whole cluster, gets a fresh folder of its own when none is set; on a
    cluster a missing setting is an error, never a machine-local fallback.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="ordwise-checkpoints-")
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir on the session"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/ordwise/{job}-{uuid.uuid4().hex[:12]}"


# The folder of each frame that ``materialize`` returned and that is still in use.
_FOLDERS: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` once to a new folder under the checkpoint root and read it back.

    This cuts the lineage like a reliable checkpoint, with a single pass over
    the input (a checkpoint of an unpersisted frame computes it twice), and
    the result is a Parquet table a restarted task reads instead of
    recomputing. Each call takes a new folder; nothing is overwritten.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/ordwise/materialized/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    written = spark.read.parquet(path)
    _FOLDERS[written] = path
    return written


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries run inside remove their shuffle files as soon as they end.

    Spark otherwise keeps them until the driver collects garbage. For steps that are
    written and read back: a frame that is collected twice would shuffle twice.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def few_texts_at_once(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hand Python workers batches of ``rows`` texts, which bounds what a task and its worker hold of them."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def discard(*frames: DataFrame) -> None:
    """Remove the folders that ``materialize`` made for ``frames``, which nothing reads any more.

    Frames that come from elsewhere are left alone.
    """
    for df in frames:
        if path := _FOLDERS.pop(df, None):
            sc = df.sparkSession.sparkContext
            folder = sc._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)
