"""A missed period of daily search runs, made up for in one job.

Run one after the other, each day's run reads all tables the earlier ones left.  Here
what a day would have found there is told from dates instead: a name is new on the
first good day that lists it, and a movie enters gold on the first good day with an
acceptable result for it.  So the job passes over the inputs once, however many days
were missed, and leaves the registry, bronze, silver and gold as single runs would.

Two things differ.  Rows that gold refuses are not recorded: every single run refuses
all rows of all days before it again, which only that day's run can be asked for.  And
the layers are written once, so silver has one new version instead of one for each day.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.dates import registry_date, stamp_date
from marquee.functions.text import strip_unicode
from marquee.operators.gold import GOLD, language_ok, null_safe_join, preference, versions, winners
from marquee.operators.reshape import explode_results, flatten_struct
from marquee.plans.daily import Lake, all_bronze, bronze_store
from marquee.plans.gold import GENRES, GoldTables
from marquee.plans.listing import NameRegistry, chart_names, page_links
from marquee.plans.search import latest_lookups, with_results
from marquee.plans.silver import clean_movies, read_bronze, silver_from_bronze, write_silver
from marquee.sinks.files import append_collection
from marquee.sources.files import read_table
from marquee.workspace import fresh_folder, materialize

FAILED_DAYS = "crawl_date DATE, reason STRING"


def _days(rows: DataFrame) -> set[datetime.date]:
    """The crawl dates in ``rows``: never more than the period has days."""
    return {r.crawl_date for r in rows.select("crawl_date").distinct().collect()}


def _on(days: set[datetime.date]):
    return F.col("crawl_date").isin(sorted(days))


def register_names(pages: DataFrame, registry: NameRegistry) -> None:
    """Register every unseen chart name on the first of the ``pages``' crawl dates that lists it."""
    names = chart_names(page_links(pages, ("page_id", "year", "crawl_date")))
    fresh = materialize(registry.unseen(names.select("crawl_date", "page_id", "position", "name", "year")))
    first = fresh.groupBy("name", "year").agg(F.min("crawl_date").alias("_first"))
    new = null_safe_join(fresh, first, ["name", "year"]).where(F.col("crawl_date") == F.col("_first"))
    registry.append(materialize(new.withColumn("execution_date", stamp_date("crawl_date"))))


def landed_lookups(registry: DataFrame, responses: DataFrame, days: set[datetime.date]) -> DataFrame:
    """``(crawl_date, name, status, results)``: the latest answer for each name on the day of its registration."""
    names = registry.select(registry_date("execution_date").alias("crawl_date"), "name").where(_on(days) & F.col("name").isNotNull())
    lookups = with_results(latest_lookups(responses.where(_on(days)))).select(
        "crawl_date", F.col("query").alias("_query"), "status", "results"
    )
    return names.distinct().withColumn("_query", strip_unicode("name")).join(lookups, ["crawl_date", "_query"], "left").drop("_query")


def winners_by_day(results: DataFrame) -> DataFrame:
    """Per movie and ``run_date``, the winner among that day's results; ``leads`` if it beats all days before."""
    movies = flatten_struct(explode_results(results, "movie_results", alias="movie"), "movie", keep=("run_date",))
    silver = clean_movies(movies, keep=("run_date",))
    best = winners(versions(silver, [*GOLD, GENRES, "run_date"]).where(language_ok()), extra=[GENRES], per=["run_date"])
    # At most one row for each day of the period.
    so_far = Window.partitionBy("id").orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    return best.withColumn("_order", preference([GENRES])).withColumn("leads", F.col("_order") == F.min("_order").over(so_far)).drop("_order")


def load_gold(best: DataFrame, gold: GoldTables) -> DataFrame:
    """Append each movie as of the first day that has it, then each genre pair as of the first day it is known.

    Returns the appended movies with their ``run_date``.  Both appends skip what gold
    holds, so a job that stopped between them is finished by running it again.
    """
    spark = best.sparkSession
    others = [c for c in GOLD if c != "id"]
    first = best.groupBy("id").agg(F.min(F.struct("run_date", *others)).alias("row")).select("row.run_date", "id", *(f"row.{c}" for c in others))
    votes = F.col("vote_count").cast("int")
    movies = materialize(gold.unloaded(first).withColumn("vote_count", votes).select("run_date", *GOLD))
    pairs = best.where("leads").select("run_date", F.col("id").alias("movie_id"), F.explode(GENRES).alias("genre_id"))
    pairs = pairs.withColumn("genre_id", F.col("genre_id").cast("int")).where(F.col("genre_id").isNotNull()).groupBy("movie_id", "genre_id").agg(F.min("run_date").alias("run_date"))
    new_pairs = materialize(pairs.join(gold.genres(spark), ["movie_id", "genre_id"], "left_anti"))
    batch = F.col("run_date").cast("string")
    gold.append_movies(movies, batch, pinned=True)
    gold.append_genres(new_pairs, batch, pinned=True)
    return movies


def run_period(spark: SparkSession, lake: Lake, first: str, last: str) -> DataFrame:
    """Run the search variant for every day from ``first`` to ``last``; returns the gold movies appended.

    A day with a failed chart page changes nothing; one with a failed lookup keeps its
    new names only.  Both are appended to the lake's ``failed_days`` with the reason.
    """
    start, end = (datetime.date.fromisoformat(d) for d in (first, last))
    period = {start + datetime.timedelta(n) for n in range((end - start).days + 1)}
    pages = read_table(spark, lake.root, "listing_pages").where(F.col("crawl_date").between(start, end))
    no_pages = _days(pages.where("status <> 200"))
    registry = lake.registry(spark)
    register_names(pages.where(~_on(no_pages)), registry)

    lookups = materialize(landed_lookups(registry.read(), read_table(spark, lake.root, "search_responses"), period - no_pages))
    no_lookups = _days(lookups.where("status <> 200"))
    failed = [(day, "chart page") for day in no_pages] + [(day, "search lookup") for day in no_lookups]
    append_collection(spark.createDataFrame(sorted(failed), FAILED_DAYS).coalesce(1), f"{lake.folder}/failed_days")

    done = period - no_pages - no_lookups
    gold = lake.gold_tables()
    if not done:
        return gold.movies(spark).limit(0).select(F.lit(None).cast("date").alias("run_date"), *GOLD)
    # The first run finds all earlier results but those of its own day, which it replaces.
    store = bronze_store(spark, lake)
    epoch = datetime.date(1970, 1, 1)
    landed_before = {epoch + datetime.timedelta(day) for day in store.parts()}
    earlier = read_bronze(spark, lake.root).where(F.coalesce(~_on(landed_before | {min(done)}), F.lit(True))).select("movie_results")
    stored = store.read({(day - epoch).days for day in landed_before - done}).select("movie_results")
    results = lookups.where(_on(done)).select("crawl_date", "name", F.col("results").alias("movie_results"))
    found = earlier.unionByName(stored).withColumn("run_date", F.lit(min(done))).unionByName(
        results.select("movie_results", F.col("crawl_date").alias("run_date"))
    )
    best = materialize(winners_by_day(found))
    store.write(results, F.unix_date("crawl_date"), {(day - epoch).days for day in done}, store.next_version())
    write_silver(silver_from_bronze(all_bronze(spark, lake)), lake.silver)
    return load_gold(best, gold)


def medallion_backfill(
    spark: SparkSession, root: str, first: str = "2024-07-01", last: str = "2024-12-31", lake: str | None = None, buckets: int = 16
) -> DataFrame:
    """Take a whole period from chart listings to gold; returns the gold movies appended, by the day they came."""
    return run_period(spark, Lake(root, lake or fresh_folder(spark, "lake"), buckets), first, last)
