"""Where jobs keep the tables they write.

Every job that lands, appends or rewrites a layer takes an explicit folder.  When
the caller gives none, the job takes a fresh folder under the cluster's shared
checkpoint location (``spark.checkpoint.dir``), which every executor can reach.
On a cluster nothing is written to a machine-local temporary folder; only a
local-master session without a configured location falls back to one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables.

    On a cluster this must be configured (``spark.checkpoint.dir``).  Under a
    local master one machine runs every task, so a fresh temporary folder is
    shared by all of them and is taken when nothing is configured.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "no shared folder configured: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) to a location every executor can reach"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/marquee-{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut a frame's lineage by writing it as a Parquet table in the shared folder and reading it back.

    Used where a job reads a table and later writes to that same table, and
    where an expensive result is read several times: the written table pins
    the rows computed once, survives the loss of any executor, and later
    reads get column pruning.  (An RDD checkpoint would compute the plan a
    second time to write it.)
    """
    spark = df.sparkSession
    path = fresh_folder(spark, "pinned")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
