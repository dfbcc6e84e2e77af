"""Keyed tables: upserts replace keys and write only their own rows, retries of a version are idempotent."""

import tempfile

from marquee.sinks.keyed import KeyedTable

SCHEMA = "name string, year string, value bigint"


def table(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = spark.createDataFrame([], SCHEMA).schema
    return KeyedTable(spark, f"{folder}/t", ["name", "year"], schema)


def rows(t):
    return sorted(tuple(r) for r in t.read().collect())


def test_upsert_replaces_keys_and_treats_null_as_a_value(spark):
    t = table(spark)
    t.upsert(spark.createDataFrame([("a", None, 1), ("b", "2024", 2)], SCHEMA), version=0)
    t.upsert(spark.createDataFrame([("a", None, 10), ("c", "2024", 3)], SCHEMA), version=1)
    assert rows(t) == [("a", None, 10), ("b", "2024", 2), ("c", "2024", 3)]
    assert sorted(tuple(r) for r in t.read(version=0).collect()) == [("a", None, 1), ("b", "2024", 2)]


def test_retrying_a_version_does_not_apply_it_twice(spark):
    t = table(spark)
    t.upsert(spark.createDataFrame([("a", "1", 1)], SCHEMA), version=0)
    batch = spark.createDataFrame([("a", "1", 5), ("b", "1", 6)], SCHEMA)
    t.upsert(batch, version=1)
    t.upsert(batch, version=1)
    assert rows(t) == [("a", "1", 5), ("b", "1", 6)]


def test_an_upsert_writes_only_its_own_rows(spark):
    t = table(spark)
    many = spark.createDataFrame([(f"n{i}", "y", i) for i in range(200)], SCHEMA)
    t.upsert(many, version=0)
    t.upsert(spark.createDataFrame([("n7", "y", 700)], SCHEMA), version=1)
    assert spark.read.parquet(t.attempts()[1]).count() == 1
    got = dict((r.name, r.value) for r in t.read().collect())
    assert len(got) == 200 and got["n7"] == 700 and got["n8"] == 8


def test_compaction_changes_no_row_and_a_retried_version_still_counts(spark):
    t = table(spark)
    t.upsert(spark.createDataFrame([("a", None, 1), ("b", "1", 2)], SCHEMA), version=0)
    t.upsert(spark.createDataFrame([("a", None, 3)], SCHEMA), version=1)
    before = rows(t)
    assert not t.compact(after=3)
    assert t.compact() and not t.compact()
    assert rows(t) == before == [("a", None, 3), ("b", "1", 2)]
    # The last version is written again, after it was compacted.
    t.upsert(spark.createDataFrame([("a", None, 4)], SCHEMA), version=1)
    assert rows(t) == [("a", None, 4), ("b", "1", 2)]
    t.compact()
    t.upsert(spark.createDataFrame([("c", "1", 5)], SCHEMA), version=2)
    assert rows(t) == [("a", None, 4), ("b", "1", 2), ("c", "1", 5)]
    found = t.lookup(spark.createDataFrame([("a", None)], "name string, year string"), before=2)
    assert [tuple(r) for r in found.collect()] == [("a", None, 4)]
