"""Write small hand-built input tables to a fresh scratch folder."""

import tempfile

from marquee import schemas


def write_tables(spark, tables):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
