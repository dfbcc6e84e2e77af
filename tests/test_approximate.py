"""Approximate reports stay within their promised error against exact computations."""

import math

from pyspark.sql import functions as F

from marquee.plans.catalog import distinct_movies_approx, popularity_quantiles_approx, result_ids
from marquee.plans.silver import read_bronze
from marquee.sources.files import read_table


def test_distinct_movies_within_five_percent(spark, sf001):
    exact = {
        r.crawl_date: r.n
        for r in result_ids(read_bronze(spark, sf001)).groupBy("crawl_date").agg(F.countDistinct("id").alias("n")).collect()
    }
    approx = {r.crawl_date: r.movies_estimate for r in distinct_movies_approx(spark, sf001).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_are_values_of_the_year_within_rank_tolerance(spark, sf001):
    movies = read_table(spark, sf001, "loaded_movies").where(
        F.col("release_date").isNotNull() & F.col("popularity").isNotNull()
    )
    values = {}
    for r in movies.select(F.year("release_date").alias("y"), "popularity").collect():
        values.setdefault(r.y, []).append(r.popularity)
    got = {r.release_year: (r.p50, r.p90) for r in popularity_quantiles_approx(spark, sf001).collect()}
    assert set(got) == set(values)
    for year, pops in values.items():
        pops.sort()
        n = len(pops)
        tolerance = max(1, 0.01 * n)
        for q, v in zip((0.5, 0.9), got[year]):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(pops) if p == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= tolerance
