"""Catalogue reports: gold movies by language and year, rankings, crawl history of search results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.plans.silver import read_bronze
from marquee.sources.files import read_table


def language_year_stats(spark: SparkSession, root: str) -> DataFrame:
    """Gold movies per original language and release year: count, votes and mean rating of voted movies."""
    movies = read_table(spark, root, "loaded_movies")
    voted = (F.col("vote_count") > 0) & F.col("vote_average").isNotNull()
    return movies.groupBy("original_language", F.year("release_date").alias("release_year")).agg(
        F.count(F.lit(1)).alias("movies"),
        F.sum(F.coalesce(F.col("vote_count"), F.lit(0)).cast("bigint")).alias("votes"),
        F.avg(F.when(voted, F.col("vote_average"))).alias("avg_vote"),
    )


def top_popular_per_year(spark: SparkSession, root: str, top: int = 10, salts: int = 64) -> DataFrame:
    """The ``top`` most popular gold movies of each release year, ties to the smaller id.

    Each year is first split into ``salts`` buckets by a hash of the movie id
    and cut to ``top`` rows per bucket, so the final per-year ranking sorts at
    most ``top * salts`` rows however large one year is.
    """
    movies = read_table(spark, root, "loaded_movies").where(
        F.col("release_date").isNotNull() & F.col("popularity").isNotNull()
    ).select(F.year("release_date").alias("release_year"), "id", "title", "popularity")
    order = [F.desc("popularity"), F.asc("id")]
    salted = movies.withColumn("_s", F.pmod(F.xxhash64("id"), F.lit(salts)))
    bucket_rank = F.row_number().over(Window.partitionBy("release_year", "_s").orderBy(*order))
    candidates = salted.withColumn("_r", bucket_rank).where(F.col("_r") <= top).drop("_s", "_r")
    rank = F.row_number().over(Window.partitionBy("release_year").orderBy(*order))
    ranked = candidates.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)
    return ranked.select("release_year", "rank", "id", "title", "popularity")


def popularity_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of popularity per release year (rank error within 1%)."""
    movies = read_table(spark, root, "loaded_movies").where(
        F.col("release_date").isNotNull() & F.col("popularity").isNotNull()
    )
    q = F.percentile_approx("popularity", [0.5, 0.9], accuracy)
    return movies.groupBy(F.year("release_date").alias("release_year")).agg(q.alias("_q")).select(
        "release_year", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def result_ids(bronze: DataFrame) -> DataFrame:
    """``(crawl_date, id)`` of every landed search result with an id."""
    return bronze.select("crawl_date", F.explode("movie_results.id").alias("id")).where(F.col("id").isNotNull())


def distinct_movies_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct movies found per crawl date, by HyperLogLog++ sketches."""
    ids = result_ids(read_bronze(spark, root))
    return ids.groupBy("crawl_date").agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("movies_estimate")
    )


def new_movies_per_crawl(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl date: distinct movies found, and those never found on an earlier date."""
    bronze = read_bronze(spark, root)
    dates = bronze.select("crawl_date").distinct()
    seen = result_ids(bronze).distinct()
    first = seen.groupBy("id").agg(F.min("crawl_date").alias("crawl_date"))
    found = seen.groupBy("crawl_date").agg(F.count(F.lit(1)).alias("movies"))
    new = first.groupBy("crawl_date").agg(F.count(F.lit(1)).alias("new_movies"))
    return (
        dates.join(found, "crawl_date", "left")
        .join(new, "crawl_date", "left")
        .select(
            "crawl_date",
            F.coalesce("movies", F.lit(0)).alias("movies"),
            F.coalesce("new_movies", F.lit(0)).alias("new_movies"),
        )
    )


def movie_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Per movie, the crawl dates on which its vote count changed since the previous crawl that saw it.

    Results are first reduced to one vote count per (movie, date), so the
    window per movie runs over its crawl dates, not over its raw occurrences.
    """
    bronze = read_bronze(spark, root, fields=["id", "vote_count"])
    results = bronze.select("crawl_date", F.explode("movie_results").alias("m")).select(
        "crawl_date", "m.id", "m.vote_count"
    ).where(F.col("id").isNotNull() & F.col("vote_count").isNotNull())
    daily = results.groupBy("id", "crawl_date").agg(F.max("vote_count").alias("vote_count"))
    order = Window.partitionBy("id").orderBy("crawl_date")
    history = daily.select(
        "id",
        "crawl_date",
        F.lag("crawl_date").over(order).alias("prev_crawl_date"),
        F.lag("vote_count").over(order).alias("prev_vote_count"),
        "vote_count",
    )
    return history.where(
        F.col("prev_crawl_date").isNotNull() & (F.col("vote_count") != F.col("prev_vote_count"))
    )
