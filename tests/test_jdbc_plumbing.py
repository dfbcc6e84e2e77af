"""JDBC helpers pass batch size, connection cap, condition and columns through (no database is started)."""

from pyspark.sql import DataFrameReader, DataFrameWriter

from marquee.sinks.jdbc import run_statement, write_jdbc_batched
from marquee.sources.jdbc import scan_jdbc


def test_batched_write_sets_batch_size_and_caps_connections(spark, monkeypatch):
    seen = {}

    def fake_jdbc(self, url, table, mode=None, properties=None):
        seen.update(url=url, table=table, mode=mode, properties=properties, partitions=self._df.rdd.getNumPartitions())

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc)
    df = spark.range(100).repartition(10)
    # Made-up connection details for the test; nothing connects.
    write_jdbc_batched(df, "jdbc:postgresql://db.example.test/movies", "movies", batch_size=1000,
                       properties={"user": "u"}, max_connections=4)
    assert seen["properties"] == {"user": "u", "batchsize": "1000"}
    assert seen["mode"] == "append" and seen["partitions"] == 4


def test_scan_pushes_condition_and_columns(spark, monkeypatch):
    movies = spark.createDataFrame(
        [(1, "A", 10, "2021-01-01"), (2, "B", 20, "2019-01-01")], "id bigint, title string, vote_count int, release_date string"
    )
    monkeypatch.setattr(DataFrameReader, "jdbc", lambda self, url, table, **kw: movies)
    out = scan_jdbc(spark, "jdbc:postgresql://db.example.test/movies", "movies",
                    columns=["id", "title"], where="release_date >= '2020-01-01'")
    assert out.columns == ["id", "title"] and [r.id for r in out.collect()] == [1]


def test_statement_binds_values(spark):
    spark.createDataFrame([(1, 5), (2, 50)], "id bigint, votes int").createOrReplaceTempView("votes_for_binding")
    got = run_statement(spark, "SELECT id FROM votes_for_binding WHERE votes >= :min_votes", {"min_votes": 10})
    assert [r.id for r in got.collect()] == [2]
