"""Reshaping and cleaning operators on small hand-built rows, odd ones included."""

import math

import pytest
from pyspark.sql import functions as F

from marquee.operators.clean import (
    dedup_rows,
    drop_incomplete_rows,
    drop_missing_required,
    fill_boolean_false,
    fill_by_type,
    fill_date_sentinel,
    fill_default_map,
    fill_empty_arrays,
    fill_numeric_zero,
    fill_text_defaults,
)
from marquee.operators.gold import bridge_movie_genres, check_foreign_key, column_violation, expand, winners
from marquee.operators.latest import latest_per_key
from marquee.operators.reshape import explode_results, normalize_column_names
from marquee.plans.registry import find_documents


def test_explode_gives_no_rows_for_null_or_empty_arrays(spark):
    df = spark.createDataFrame([(1, None), (2, []), (3, [7, 8])], "k int, a array<int>")
    got = [tuple(r) for r in explode_results(df, "a", alias="x", position="pos").collect()]
    assert got == [(3, 1, 7), (3, 2, 8)]


def test_normalize_column_names_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "` Execution Date ` int, `a  b` int")
    assert normalize_column_names(df).columns == ["execution_date", "a__b"]
    clash = spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int")
    with pytest.raises(ValueError):
        normalize_column_names(clash)


def test_dedup_then_fill_keeps_rows_that_differed_by_null(spark):
    df = spark.createDataFrame([("x", None), ("x", ""), ("x", "")], "t string, overview string")
    out = fill_by_type(dedup_rows(df)).collect()
    assert sorted(tuple(r) for r in out) == [("x", ""), ("x", "")]


def test_drop_missing_required_keeps_empty_strings(spark):
    df = spark.createDataFrame([("", "2020-01-01"), (None, "x"), ("a", None)], "title string, release_date string")
    assert [tuple(r) for r in drop_missing_required(df, ["title", "release_date"]).collect()] == [("", "2020-01-01")]


def test_fill_by_type_leaves_other_types_null(spark):
    schema = "b boolean, a array<int>, s smallint, d decimal(5,2), x double, n bigint, t string"
    df = spark.createDataFrame([(None, None, None, None, float("nan"), None, None)], schema)
    row = fill_by_type(df).first()
    assert (row.b, row.a, row.s, row.d) == (None, None, None, None)
    assert (row.x, row.n, row.t) == (0.0, 0, "")


def test_numeric_zero_keeps_nan_and_default_map_has_null_values(spark):
    schema = "popularity double, genres array<struct<id:bigint,name:string>>, c map<string,string>"
    df = spark.createDataFrame([(float("nan"), None, None), (None, None, {"id": "5"})], schema)
    out = fill_default_map(fill_empty_arrays(fill_numeric_zero(df, ["popularity"]), ["genres"]), "c", ["id", "name"])
    rows = out.collect()
    assert math.isnan(rows[0].popularity) and rows[1].popularity == 0.0
    assert rows[0].genres == [] and rows[0].c == {"id": None, "name": None}
    assert rows[1].c == {"id": "5"}


def test_drop_incomplete_ignores_nested_nulls(spark):
    schema = "id bigint, m map<string,string>, x double"
    df = spark.createDataFrame([(1, {"id": None}, 1.0), (2, {"id": "1"}, float("nan")), (None, {}, 1.0)], schema)
    assert [r.id for r in drop_incomplete_rows(df).collect()] == [1]


def test_bridge_drops_null_and_repeated_genres(spark):
    df = spark.createDataFrame([(1, [3, 3, None]), (2, None), (3, [])], "id bigint, genre_ids array<bigint>")
    assert [tuple(r) for r in bridge_movie_genres(df).collect()] == [(1, 3)]


def test_winner_prefers_votes_then_popularity_then_smallest_columns(spark):
    cols = ["id", "adult", "backdrop_path", "title", "original_language", "original_title", "overview",
            "poster_path", "media_type", "popularity", "release_date", "video", "vote_average", "vote_count"]
    base = dict(adult=False, backdrop_path="", title="T", original_language="en", original_title="",
                overview="", poster_path="", media_type="", popularity=1.0, release_date=None, video=None,
                vote_average=0.0, vote_count=5)
    rows = [
        dict(base, id=1, vote_count=9, title="low-pop"),
        dict(base, id=1, vote_count=9, popularity=2.0, title="b"),
        dict(base, id=1, vote_count=9, popularity=2.0, title="a"),
        dict(base, id=2, title="x", video=True),
        dict(base, id=2, title="x", video=None),
    ]
    schema = ("id bigint, adult boolean, backdrop_path string, title string, original_language string, "
              "original_title string, overview string, poster_path string, media_type string, popularity double, "
              "release_date date, video boolean, vote_average double, vote_count bigint")
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
    got = {r.id: r for r in winners(df).collect()}
    assert got[1].title == "a" and got[1].popularity == 2.0
    assert got[2].video is None


def test_latest_per_key_breaks_ties_on_request_id(spark):
    df = spark.createDataFrame(
        [(1, "2024-01-01 00:00:00", 10, "old"), (1, "2024-01-02 00:00:00", 5, "new"), (1, "2024-01-02 00:00:00", 6, "newest")],
        "id bigint, fetched_at string, request_id bigint, body string",
    ).withColumn("fetched_at", F.to_timestamp_ntz("fetched_at"))
    row = latest_per_key(df, ["id"], ["fetched_at", "request_id"], ["body"]).first()
    assert row.body == "newest" and row.request_id == 6


def test_expand_repeats_rows(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", 1)], "v string, n bigint")
    assert sorted(r.v for r in expand(df, "n").collect()) == ["a", "a", "a", "c"]


def test_expand_splits_large_counts_into_chunks(spark):
    df = spark.createDataFrame([("hot", 25), ("cold", 2), ("edge", 10)], "v string, n bigint")
    got = expand(df, "n", chunk=10).groupBy("v").count().collect()
    assert {r.v: r["count"] for r in got} == {"hot": 25, "cold": 2, "edge": 10}


def test_find_documents_is_null_safe_and_checks_the_query(spark):
    df = spark.createDataFrame([("a", None), ("b", "2024"), ("c", "2024 ")], "name string, year string")
    assert [r.name for r in find_documents(df, {"year": None}).collect()] == ["a"]
    assert [r.name for r in find_documents(df, {"year": "2024"}).collect()] == ["b"]
    assert find_documents(df, {}).count() == 3
    with pytest.raises(TypeError):
        find_documents(df, [("year", "2024")])
    with pytest.raises(KeyError):
        find_documents(df, {"Year": "2024"})


def test_only_null_text_booleans_and_dates_take_their_defaults(spark):
    df = spark.createDataFrame([(None, None, None), ("", True, "soon"), ("x", False, "")], "t string, b boolean, d string")
    out = fill_date_sentinel(fill_boolean_false(fill_text_defaults(df, {"t": "none"}), ["b"]), "d", "1900-01-01")
    assert [tuple(r) for r in out.collect()] == [("none", False, "1900-01-01"), ("", True, "soon"), ("x", False, "")]


def test_column_rules_allow_ten_characters_of_language(spark):
    rows = [("a", "é" * 10), ("a", "é" * 11), ("a", None), (None, "x" * 11)]
    df = spark.createDataFrame(rows, "title string, original_language string")
    assert [r[0] for r in df.select(column_violation()).collect()] == [None, "language_too_long", None, "title_null"]


def test_foreign_key_check_splits_off_orphans(spark):
    pairs = spark.createDataFrame([(1, 7), (1, 7), (2, 7), (None, 8)], "movie_id bigint, genre_id int")
    movies = spark.createDataFrame([(1,), (1,), (3,)], "id bigint")
    valid, orphans = check_foreign_key(pairs, movies, "movie_id", "id")
    assert [tuple(r) for r in valid.collect()] == [(1, 7), (1, 7)]
    assert sorted((tuple(r) for r in orphans.collect()), key=str) == [(2, 7), (None, 8)]
