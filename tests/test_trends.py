"""Weekly vote gains, by hand-built sightings and against plain Python over whole tables."""

import datetime
import math
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from marquee.operators.ranking import numbered
from marquee.plans.trends import vote_sightings, weekly_gains, weekly_vote_gains

WEEK = datetime.timedelta(days=7)


def day(number):
    """Days of July 2024, whose first is a Monday."""
    return datetime.date(2024, 6, 30) + datetime.timedelta(days=number)


def expected(sightings):
    votes = defaultdict(dict)
    for movie, seen, count in sightings:
        if None not in (movie, seen, count):
            votes[movie][seen] = max(count, votes[movie].get(seen, count))
    gains = defaultdict(list)
    for movie, own in votes.items():
        days = sorted(own)

        def at(when, own=own, days=days):
            if when in own:
                return Fraction(own[when])
            after = next(i for i, d in enumerate(days) if d > when)
            a, b = days[after - 1], days[after]
            return own[a] + Fraction((own[b] - own[a]) * (when - a).days, (b - a).days)

        week = days[0] + datetime.timedelta(days=-days[0].weekday() % 7)
        while week + WEEK <= days[-1]:
            gains[week].append((at(week + WEEK) - at(week), movie))
            week += WEEK
    return {
        (movie, week): (float(gained), rank)
        for week, own in gains.items()
        for rank, (gained, movie) in enumerate(sorted(own, key=lambda g: (-round(g[0], 9), g[1])), 1)
    }


def test_votes_change_evenly_between_sightings(spark):
    rows = [(1, day(1), 10), (1, day(1), 3), (1, day(5), 14), (1, day(15), 34), (1, day(20), 0), (2, day(2), 5), (2, day(14), 5),
            (3, day(8), 5), (3, day(15), 1), (None, day(1), 1), (1, None, 1), (1, day(9), None)]
    df = spark.createDataFrame(rows, "id bigint, day date, vote_count bigint")
    got = {(r.id, r.week): r.gained for r in weekly_gains(df.union(df)).collect()}
    assert got == {(1, day(1)): 10.0, (1, day(8)): 14.0, (3, day(8)): -4.0}
    assert weekly_gains(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_plain_python_over_the_tables(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    want = expected(tuple(r) for r in vote_sightings(spark, tables).collect())
    got = {(r.id, r.week): (r.gained, r["rank"]) for r in weekly_vote_gains(spark, tables).collect()}
    assert got.keys() == want.keys() and want
    assert all(math.isclose(got[k][0], want[k][0], abs_tol=1e-6) and got[k][1] == want[k][1] for k in want)


def test_numbering_goes_on_across_tasks(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 3 > 0, F.lit("hot")).alias("g"), (F.col("id") * 7919 % 5000).alias("v"))
    places = defaultdict(list)
    for r in numbered(rows.repartition(7), "g", [F.col("v").desc()]).collect():
        places[r.g].append((r["rank"], -r.v))
    for own in places.values():
        own.sort()
        assert [rank for rank, _ in own] == list(range(1, len(own) + 1))
        assert [v for _, v in own] == sorted(v for _, v in own)
