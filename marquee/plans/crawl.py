"""Crawl the paged feed from the service itself, then the details of every movie it lists.

Nobody knows how many pages a crawl has until one fails.  Pages are asked for in waves
of 1, 2, 4, 8, ... so a crawl of any length takes few waves, and no more pages are asked
for past its first failed one than up to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.plans.feed import page_results, titled
from marquee.sinks.files import append_collection, read_or_empty
from marquee.sources.answers import AnswerLog, Service
from marquee.workspace import materialize


def stops(pages: DataFrame) -> DataFrame:
    """Per crawl, its first failed page so far (``stop``)."""
    return pages.where("status <> 200").groupBy("crawl_id").agg(F.min("page").alias("stop"))


def crawl_pages(crawls: DataFrame, service: Service, log: AnswerLog) -> DataFrame:
    """Ask for the pages of all ``crawls`` until each has failed once; returns the pages before that."""
    first = 1
    while True:
        # A crawl that was broken off may lack pages before its failed one; they are asked for now.
        last = F.least(F.lit(2 * first - 1), F.coalesce(F.col("stop") - 1, F.lit(2 * first - 1)))
        left = crawls.join(stops(log.answers()), "crawl_id", "left").withColumn("last", last).where(F.col("last") >= first)
        wave = left.select("crawl_id", F.explode(F.sequence(F.lit(first), "last")).alias("page"))
        if left.isEmpty():
            break
        log.ask_until_answered(wave, service)
        first *= 2
    pages = log.answers()
    return pages.join(stops(pages), "crawl_id").where(F.col("page") < F.col("stop")).drop("stop")


def register_listed(listed: DataFrame, registry: str) -> int:
    """Append listed movies to the id registry; those of pages registered before are skipped."""
    place = F.concat_ws("/", F.lit("feed"), "crawl_id", "page", "position")
    rows = listed.select(F.substring(F.sha2(place, 256), 1, 24).alias("doc_id"), "title", "id")
    known = read_or_empty(listed.sparkSession, registry, schemas.ID_REGISTRY).select("doc_id")
    return append_collection(rows.join(known, "doc_id", "left_anti"), registry)


def fetch_feed_details(spark: SparkSession, crawls: DataFrame, pages: Service, details: Service, folder: str) -> DataFrame:
    """``(id, listings, status, body)`` of every movie that the feed lists, each asked for once.

    ``crawls`` names the crawls by ``crawl_id``.  Failed answers end a crawl and are the
    result for a movie; neither is asked for again.  Everything landed is in ``folder``,
    where a job that was broken off goes on.
    """
    page_log = AnswerLog(spark, f"{folder}/pages", "crawl_id BIGINT, page INT", later=())
    found = crawl_pages(crawls.select("crawl_id").distinct(), pages, page_log)
    listed = materialize(titled(page_results(found)).where(F.col("id").isNotNull()))
    register_listed(listed, f"{folder}/id_registry")
    counts = materialize(listed.groupBy("id").agg(F.count("*").alias("listings")))
    detail_log = AnswerLog(spark, f"{folder}/details", "id BIGINT", later=())
    detail_log.ask_until_answered(counts, details)
    return counts.join(detail_log.answers(), "id").select("id", "listings", "status", "body")
