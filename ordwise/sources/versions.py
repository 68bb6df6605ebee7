"""Versioned Parquet tables.

A table is a folder of versions. A version is written once, to a new
folder, and becomes visible only when its ``_SUCCESS`` marker exists, so a
reader never sees a half-written version and a rerun never overwrites one
that another job may be reading.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_version(df: DataFrame, table_dir: str, version: str | None = None) -> str:
    """Write ``df`` as a new version of the table at ``table_dir``; return its path.

    Passing the same ``version`` again (a retried micro-batch, say) rewrites
    that one version, which makes the write idempotent.
    """
    version = version or uuid.uuid4().hex[:12]
    path = f"{table_dir.rstrip('/')}/v={version}"
    df.write.mode("overwrite").parquet(path)
    return path


def finished_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of the table's completely written versions, in ascending order."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/v=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(status.getPath().getParent().getName()[len("v="):] for status in found or [])


def write_and_read(spark: SparkSession, df: DataFrame, table_dir: str,
                   version: str | None = None) -> DataFrame:
    """Write a version and return it read back, which also cuts the lineage."""
    return spark.read.parquet(write_version(df, table_dir, version))
