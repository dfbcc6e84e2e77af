"""Movies across layers and over time, against hand-built rows and plain Python over whole tables."""

import datetime
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee import schemas
from marquee.plans.history import (
    linked_names,
    movie_history,
    movie_layer_trace,
    movie_periods,
    newest_known,
    response_field_profile,
)
from marquee.plans.silver import read_bronze, silver_from_bronze
from marquee.sources.files import read_table


def day(number):
    return datetime.date(2024, 8, number)


def test_periods_end_when_a_value_changes_and_not_when_a_date_misses_the_movie(spark):
    # Made-up sightings: (crawl date, votes); the movie is not found on 3 August.
    seen = [(day(1), 5), (day(1), 5), (day(2), 5), (day(4), 5), (day(5), 9), (day(6), 5), (None, 7)]
    movie = {"id": 1, "title": "A", "release_date": "2024-01-01", "original_language": "en"}
    columns = [f.name for f in schemas.MOVIE.fields]
    rows = [(d, *({**movie, "vote_count": n}.get(c) for c in columns)) for d, n in seen]
    df = spark.createDataFrame(rows, "crawl_date date, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.MOVIE.fields))
    got = sorted((r.valid_from, r.valid_to, r.vote_count) for r in movie_periods(df).collect())
    assert got[0] == (day(1), day(5), 5) and got[1] == (day(5), day(6), 9)
    assert [(r[0], r[1]) for r in got[2:]] == [(day(6), None)]


def test_versions_are_chosen_without_a_shuffle_for_repeated_rows(spark, sf0001):
    # One shuffle finds the latest answers, one the version of each date, one puts a movie's dates in order.
    text = movie_history(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange hashpartitioning") == 3


def test_movie_values_are_put_in_order_once(spark, sf0001):
    # Spark names a value _w0 that it computes for the ordering and shuffles beside the columns it came from.
    assert "_w0" not in movie_history(spark, sf0001)._jdf.queryExecution().executedPlan().toString()


def test_periods_of_odd_rows(spark):
    # Made-up sightings: repeated rows, a negative zero, missing values, a row without a title and one without an id.
    full = {"id": 1, "title": "A", "release_date": "2024-01-01", "original_language": "en", "popularity": -0.0, "vote_count": 3}
    seen = [(day(1), full), (day(1), full), (day(1), {**full, "title": None, "vote_count": 9}), (day(2), {**full, "popularity": 0.0}),
            (day(3), {**full, "popularity": float("nan")}), (day(4), {**full, "release_date": ""}), (day(1), {"title": "B", "release_date": "soon"})]
    columns = [f.name for f in schemas.MOVIE.fields]
    rows = [(d, *(movie.get(c) for c in columns)) for d, movie in seen]
    df = spark.createDataFrame(rows, "crawl_date date, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.MOVIE.fields))
    got = sorted((r.id, r.valid_from, r.valid_to, r.title, r.release_date, str(r.popularity), r.overview) for r in movie_periods(df).collect())
    assert got == [
        (0, day(1), None, "B", None, "0.0", ""),
        (1, day(1), day(4), "A", datetime.date(2024, 1, 1), "0.0", ""),
        (1, day(4), None, "A", None, "0.0", ""),
    ]


def test_each_movie_has_one_open_period_and_no_gap(spark, sf0001):
    periods = {}
    for r in movie_history(spark, sf0001).collect():
        periods.setdefault(r.id, []).append((r.valid_from, r.valid_to))
    assert periods
    for own in periods.values():
        own.sort(key=lambda p: p[0])
        assert [end for _, end in own] == [start for start, _ in own[1:]] + [None]


def test_newest_known_value_of_each_field(spark):
    nan = float("nan")
    rows = [(1, day(1), "old", 3.0), (1, day(2), None, nan), (1, None, "oldest", 9.0), (1, day(1), "older", 2.0),
            (2, None, None, nan), (None, day(3), "x", 1.0)]
    df = spark.createDataFrame(rows, "id bigint, seen date, title string, popularity double")
    got = sorted(tuple(r) for r in newest_known(df).collect())
    assert got == [(1, "older", 3.0, day(2)), (2, None, None, None)]


def test_layer_counts_sum_to_their_tables(spark, data_root):
    for tables in (f"{data_root}/sf0.001", f"{data_root}/odd"):
        trace = movie_layer_trace(spark, tables)
        sums = trace.agg(F.sum("registered"), F.sum("silver_rows"), F.sum("genre_pairs"), F.count("*"), F.count_distinct("id")).first()
        assert sums[0] == read_table(spark, tables, "id_registry").where("id IS NOT NULL").count()
        assert sums[1] == silver_from_bronze(read_bronze(spark, tables)).count()
        assert sums[2] == read_table(spark, tables, "loaded_movie_genres").where("movie_id IS NOT NULL").count()
        assert sums[3] == sums[4]


def json_type(value):
    if value is None:
        return "null"
    names = {bool: "boolean", str: "string", list: "array", dict: "object"}
    return names.get(type(value), "number")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_field_profile_matches_plain_json(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    fields, objects = Counter(), Counter()
    for source, table, key in (("detail", "detail_responses", ["request_id"]), ("search", "search_responses", ["request_id"]),
                               ("feed", "feed_pages", ["crawl_id", "page"])):
        done = set()
        for r in read_table(spark, tables, table).where("status = 200").collect():
            try:
                body = json.loads(r.body or "")
            except ValueError:
                continue
            if not isinstance(body, dict) or tuple(r[k] for k in key) in done:
                continue
            done.add(tuple(r[k] for k in key))
            found = [body] if source == "detail" else body.get("results")
            month = r.fetched_at and r.fetched_at.date().replace(day=1)
            for item in found if isinstance(found, list) else []:
                if isinstance(item, dict):
                    objects[source, month] += 1
                    fields.update((source, month, name, json_type(value)) for name, value in item.items())
    got = {tuple(r)[:4]: (r.occurrences, r.objects) for r in response_field_profile(spark, tables).collect()}
    assert got == {k: (n, objects[k[:2]]) for k, n in fields.items()}


def test_a_chart_name_means_the_matching_movie_of_the_nearest_year(spark):
    # Made-up names and search results.
    names = spark.createDataFrame(
        [(" Straße ", "2020"), (" Straße ", "2020"), ("Straße", None), ("Nothing", "2020"), (None, "2020")], "name string, year string"
    )
    found = [("Straße", 1, "STRASSE", None, "2010-01-01", 90), ("Straße", 2, "x", "strasse ", "2021-01-01", 5),
             ("Straße", 2, "x", "strasse ", "2021-01-01", 5), ("Straße", 3, "strasse", None, "soon", None),
             ("Straße", 4, "Other", None, "2020-01-01", 7), ("Straße", None, "Straße", None, "2020-01-01", 7)]
    results = spark.createDataFrame(found, "query string, id bigint, title string, original_title string, release_date string, vote_count bigint")
    got = {(r.name, r.year): (r.movie_id, r.found, r.matching) for r in linked_names(names, results).collect()}
    assert got == {(" Straße ", "2020"): (2, 4, 3), ("Straße", None): (1, 4, 3), ("Nothing", "2020"): (None, 0, 0), (None, "2020"): (None, 0, 0)}
