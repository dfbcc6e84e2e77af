"""Searching the catalogue, against plain Python that compares every name with every movie."""

import math
import random
import unicodedata
from collections import Counter

import pytest

from marquee.plans.lookup import best_matches, catalogue_search
from marquee.sources.files import read_table

MOVIES = "id bigint, title string, original_title string, vote_count int"


def words(text):
    kept = (c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in (text or "").casefold())
    return set("".join(kept).split())


def expected(names, movies, page=20):
    holding = Counter(w for _, a, b, _ in movies for w in words(a) | words(b))

    def weight(found):
        return math.fsum(math.log(1 + len(movies) / (holding[w] + 1)) for w in found)

    out = {}
    for name in set(names) - {None}:
        own, scores = words(name), {}
        for movie, a, b, votes in movies:
            for title in (words(a), words(b)):
                if own & title:
                    score = weight(own & title) / weight(own | title)
                    scores[movie] = max(scores.get(movie, (0, 0)), (score, -1 if votes is None else votes))
        best = sorted(scores.items(), key=lambda m: (-round(m[1][0], 9), -m[1][1], m[0]))[:page]
        out |= {(name, rank): (movie, round(score, 9)) for rank, (movie, (score, _)) in enumerate(best, 1)}
    return out


def result(df):
    return {(r.name, r["rank"]): (r.id, round(r.score, 9)) for r in df.collect()}


@pytest.mark.parametrize("common_from", [1, 5, 1000])
def test_common_words_leave_no_movie_out(spark, common_from):
    # Made-up titles of few words, some of which stand in most titles.
    rng = random.Random(common_from)
    pool = ["the", "the", "the", "of", "of", "Night", "night", "Straße", "STRASSE", "2", "é", "moon", "river", "sea", "war"]

    def title():
        return rng.choice([" ", "-", ": "]).join(rng.choice(pool) for _ in range(rng.randint(1, 5)))

    movies = [(i, title(), rng.choice([None, title()]), rng.choice([None, 1, 1, 2, 3])) for i in range(150)]
    names = [title() for _ in range(60)] + ["", None, "?!", "the", "unheard of", "THE"]
    got = best_matches(
        spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame(movies, MOVIES), page=4, common_from=common_from
    )
    assert result(got) == expected(names, movies, page=4)


def test_the_same_words_in_any_order_score_one(spark):
    movies = spark.createDataFrame([(1, "Moon, the RIVER", None, 1), (2, "the moon", "x", 9)], MOVIES)
    rows = best_matches(spark.createDataFrame([("river the moon",)], "name string"), movies).collect()
    assert [(r["rank"], r.id) for r in sorted(rows, key=lambda r: r["rank"])] == [(1, 1), (2, 2)]
    assert max(r.score for r in rows) == 1.0


def test_empty_tables_match_nothing(spark):
    names, movies = spark.createDataFrame([("a",)], "name string"), spark.createDataFrame([], MOVIES)
    assert best_matches(names, movies).count() == 0
    assert best_matches(names.limit(0), spark.createDataFrame([(1, "a", None, 1)], MOVIES)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_plain_python_over_the_tables(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    movies = [tuple(r) for r in read_table(spark, tables, "loaded_movies").select("id", "title", "original_title", "vote_count").collect()]
    names = [r.name for r in read_table(spark, tables, "name_registry").select("name").collect()]
    assert result(catalogue_search(spark, tables)) == expected(names, movies)
