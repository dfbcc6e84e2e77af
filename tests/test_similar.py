"""Near-duplicate names against a brute-force comparison of every pair."""

import itertools

import pytest

from marquee.plans.similar import near_duplicate_pairs, title_near_duplicates
from marquee.sources.files import read_table


def grams(name):
    form = name.strip().casefold()
    if len(form) < 3:
        return {form}
    return {form[i : i + 3] for i in range(len(form) - 2)}


def brute_force(names, threshold=0.8):
    names = sorted(set(n for n in names if n is not None))
    sets = {n: grams(n) for n in names}
    out = {}
    for a, b in itertools.combinations(names, 2):
        sim = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if sim >= threshold:
            out[(min(a, b), max(a, b))] = sim
    return out


def check(got_rows, expected):
    got = {(r.name_a, r.name_b): r.similarity for r in got_rows}
    assert len(got) == len(got_rows)
    assert got == pytest.approx(expected)


def test_hand_built_variants(spark):
    # Made-up titles: case, spacing and spelling variants, plus unrelated ones.
    names = ["The Long Night", "the long night ", "THE LONG NIGHT", "The Long Nights", "The Lung Night",
             "Straße", "STRASSE", "Ab", "ab", "", " ", "Completely Different", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    check(near_duplicate_pairs(df).collect(), brute_force(names))


def test_titles_that_share_most_grams(spark):
    # Made-up series titles: all share their long beginning, some differ in one letter only.
    names = [f"The Chronicles of the Northern Harbour {word}{n}" for n in range(40) for word in ("Part ", "Return of the King ", "")]
    names += ["aaaa", "aaaaa", "aaab", "abcd", "abcde", "abcdefgh", "abcdefghi"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    check(near_duplicate_pairs(df).collect(), brute_force(names))


def test_registry_names_match_brute_force(spark, sf001):
    names = [r.name for r in read_table(spark, sf001, "name_registry").select("name").distinct().collect()]
    check(title_near_duplicates(spark, sf001).collect(), brute_force(names))
