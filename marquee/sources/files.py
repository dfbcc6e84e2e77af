"""File sources: any Spark format, declared schemas, landed tables, JSON inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.sinks.files import new_version_path

#: Bytes of files that one micro-batch of a stream takes.
BATCH_SIZE = 1 << 30


def scan_files(spark: SparkSession, path: str, format: str = "parquet", **options) -> DataFrame:
    """Read any file format Spark knows, with reader options; Parquet by default."""
    return spark.read.format(format).options(**options).load(path)


def scan_with_schema(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    strict: bool = False,
    format: str = "parquet",
) -> DataFrame:
    """Read files with a declared (possibly nested) schema.

    A declared column absent from the files reads as NULL; with ``strict`` the
    read raises instead.  A file column of another type than declared is an
    error either way, as Spark does not narrow types on read.
    """
    if strict:
        found = spark.read.format(format).load(path).schema
        missing = [f.name for f in schema.fields if f.name not in found.fieldNames()]
        if missing:
            raise ValueError(f"{path}: declared columns missing from the files: {missing}")
    return spark.read.format(format).schema(schema).load(path)


def table_path(root: str, name: str) -> str:
    """Location of a landed input table under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed input table with its declared schema, when there is one."""
    schema = schemas.TABLES.get(name)
    path = table_path(root, name)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path)


def ingest_inferred(spark: SparkSession, bodies: DataFrame, folder: str, body: str = "body") -> DataFrame:
    """Land raw JSON bodies as text and read them back with a schema inferred across all records.

    The bodies are written once to ``folder`` (one record per line), so inference
    and every later read work from the landed text rather than re-running the
    plan that produced them.  Records that are not JSON land in
    ``_corrupt_record``.
    """
    target = new_version_path(folder)
    bodies.select(F.col(body).alias("value")).where(F.col("value").isNotNull()).write.text(target)
    return spark.read.option("mode", "PERMISSIVE").json(target)


def ingest_typed(df: DataFrame, schema: T.StructType, body: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """Turn JSON records into typed columns with a declared schema (fields read by name).

    Missing keys and values of the wrong JSON type read as NULL; a record that
    is not a JSON object gives all declared columns NULL.
    """
    from marquee.functions.json import json_object

    fields, _ = json_object(body, schema)
    return df.select(*keep, *[fields[f.name].alias(f.name) for f in schema.fields])


def scan_collection(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Read a whole document collection whose documents may differ in their fields.

    Parquet parts written at different times are merged into one schema; a field
    a document lacks reads as NULL.
    """
    reader = spark.read.format(format)
    if format == "parquet":
        reader = reader.option("mergeSchema", "true")
    return reader.load(path)


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read a landed input table as a stream of its files, with its declared schema.

    A micro-batch takes waiting files up to ``BATCH_SIZE``, however many they are,
    so a backlog of small files costs what its bytes cost.  ``files_per_batch``
    counts files instead.
    A table stored as a folder streams its part files; a table stored as one
    file streams from its parent folder, filtered to that file name.
    """
    schema = schemas.TABLES[name]
    limit = ("maxBytesPerTrigger", BATCH_SIZE) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(schema).option(*limit)
    path = table_path(root, name)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())
