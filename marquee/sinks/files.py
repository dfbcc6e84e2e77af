"""File and table sinks: plain writes, partitioned layers, append-only registries."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.workspace import materialize


def write_files(df: DataFrame, path: str, format: str = "parquet", mode: str = "errorifexists", **options) -> None:
    """Write in any format and save mode; Parquet by default.

    The default mode refuses to touch an existing path: replacing data is the
    caller's explicit choice of mode.
    """
    df.write.format(format).mode(mode).options(**options).save(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Lay a new table out in Hive-style partition folders at ``path``.

    NULL partition values land in ``__HIVE_DEFAULT_PARTITION__`` and read back as
    NULL.  Rows are rebalanced by the partition columns first, so each task
    writes few files instead of one per partition value it happens to meet;
    adaptive execution splits a partition value too large for one task and
    merges small ones.
    """
    df.hint("rebalance", *by).write.partitionBy(*by).parquet(path)


def new_version_path(path: str) -> str:
    """A fresh version folder under ``path``; names sort by creation time."""
    return f"{path.rstrip('/')}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, path: str, by: Sequence[str] | None = None) -> str:
    """Replace the layer at ``path`` by writing a new version beside the old ones.

    Nothing is deleted: readers of the layer take its newest complete version
    (see ``read_newest``).  Returns the version folder written.
    """
    target = new_version_path(path)
    if by:
        write_partitioned(df, target, by)
    else:
        df.write.parquet(target)
    return target


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The newest completely written version folder of a layer, if any."""
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = [
        status.getPath().getName()
        for status in fs.listStatus(root)
        if status.getPath().getName().startswith("version=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
    ]
    return f"{path.rstrip('/')}/{max(done)}" if done else None


def read_newest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a versioned layer's newest version with its declared schema; empty before the first write."""
    newest = newest_version(spark, path)
    if newest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(newest)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system it names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a layer with its declared schema; a layer never written reads as empty."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def append_collection(df: DataFrame, path: str, pinned: bool = False) -> int:
    """Append a batch to an append-only registry, creating it if absent.

    An empty batch adds nothing.  There is no uniqueness check; callers that
    need one anti-join first.  Returns the number of rows appended.  The batch
    is usually an anti-join against this very registry, so its rows are first
    pinned in the shared folder (unless the caller says they already are) and
    the append cannot change what it reads.
    """
    spark = df.sparkSession
    batch = df if pinned else materialize(df)
    rows = batch.count()
    if rows or not path_exists(spark, path):
        batch.write.mode("append").parquet(path)
    return rows
