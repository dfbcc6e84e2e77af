"""Sources and sinks round-trip through a fresh folder."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee import schemas
from marquee.sinks.files import append_collection, read_or_empty, write_files, write_partitioned
from marquee.sources.files import scan_collection, scan_files, scan_with_schema


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_partitioned_write_keeps_null_dates_in_the_default_partition(spark):
    path = folder() + "/silver"
    df = spark.createDataFrame(
        [(1, datetime.date(2023, 6, 1)), (2, None)], "id bigint, release_date date"
    ).withColumns({"release_year": F.year("release_date"), "release_month": F.month("release_date")})
    write_partitioned(df, path, ["release_year", "release_month"])
    back = spark.read.parquet(path)
    assert sorted((r.id, r.release_year, r.release_month) for r in back.collect()) == [(1, 2023, 6), (2, None, None)]
    assert any("__HIVE_DEFAULT_PARTITION__" in d for d in os.listdir(path))


def test_empty_append_creates_the_registry_with_no_rows(spark):
    path = folder() + "/registry"
    empty = spark.createDataFrame([], schemas.NAME_REGISTRY)
    assert append_collection(empty, path) == 0
    assert read_or_empty(spark, path, schemas.NAME_REGISTRY).count() == 0
    rows = spark.createDataFrame([("d" * 24, "01-07-2024", "A", "2024")], schemas.NAME_REGISTRY)
    assert append_collection(rows, path) == 1
    assert append_collection(rows, path) == 1
    assert spark.read.parquet(path).count() == 2


def test_strict_schema_read_refuses_missing_columns(spark):
    path = folder() + "/t"
    write_files(spark.createDataFrame([(1,)], "id bigint"), path)
    schema = spark.createDataFrame([], "id bigint, title string").schema
    assert scan_with_schema(spark, path, schema).first().title is None
    with pytest.raises(ValueError):
        scan_with_schema(spark, path, schema, strict=True)


def test_collections_merge_documents_with_different_fields(spark):
    path = folder() + "/c"
    spark.createDataFrame([("a",)], "name string").write.parquet(path)
    spark.createDataFrame([("b", "2024")], "name string, year string").write.mode("append").parquet(path)
    got = sorted((r.name, r.year) for r in scan_collection(spark, path).collect())
    assert got == [("a", None), ("b", "2024")]
    assert scan_files(spark, path, "parquet", mergeSchema="true").count() == 2


def test_replacing_a_layer_keeps_old_versions_and_reads_the_newest(spark, sf001):
    from marquee.plans.silver import read_silver, write_silver

    path = folder() + "/silver"
    first = spark.createDataFrame([], schemas.SILVER)
    write_silver(first, path)
    rows = spark.createDataFrame(
        [(None, "", None, 1, "en", "", "", 0.0, "", datetime.date(2023, 6, 1), "T", None, 0.0, 0, "", 2023, 6)],
        schemas.SILVER,
    )
    write_silver(rows, path)
    versions = [d for d in os.listdir(path) if d.startswith("version=")]
    assert len(versions) == 2
    assert [r.id for r in read_silver(spark, path).collect()] == [1]
