"""Similar movies against a comparison of all pairs, however features are divided into rare and common."""

import random
from fractions import Fraction

import pytest

from marquee.plans.recommend import most_similar

SCHEMA = "id bigint, vote_count bigint, features array<string>"


def expected(movies, top):
    out = set()
    for one, _, features in movies:
        own = set(features)
        others = [
            (-Fraction(len(own & set(f)), len(own | set(f))), -votes, other)
            for other, votes, f in movies
            if other != one and own & set(f)
        ]
        out |= {(one, rank, other, float(-s)) for rank, (s, _, other) in enumerate(sorted(others)[:top], 1)}
    return out


@pytest.mark.parametrize("common_from", [0, 15, 1000])
def test_matches_all_pairs(spark, common_from):
    rng = random.Random(11)
    movies = []
    for i in range(150):
        # One genre is in most movies; votes tie often.
        features = {f"genre {rng.choice([1, 1, 1, 2, 3, 4])}" for _ in range(rng.randint(1, 3))}
        features |= {f"company {rng.randint(1, 40)}" for _ in range(rng.randint(0, 3))}
        movies.append((i, rng.randint(0, 5), sorted(features)))
    movies.append((999, 3, ["collection 1"]))
    got = most_similar(spark.createDataFrame(movies, SCHEMA), top=4, common_from=common_from).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == expected(movies, 4)


def test_no_movies(spark):
    assert most_similar(spark.createDataFrame([], SCHEMA)).count() == 0
