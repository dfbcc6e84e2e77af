"""Which movies are trending: votes gained from week to week.

Movies are crawled on irregular days, so the votes of a Monday are rarely known.
Between two days on which a movie was seen, its votes are taken to change evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.json import json_object
from marquee.operators.ranking import numbered
from marquee.plans.search import answered_movies
from marquee.plans.silver import read_bronze
from marquee.sources.files import read_table

_VOTES = T.StructType([T.StructField("vote_count", T.LongType())])


def vote_sightings(spark: SparkSession, root: str) -> DataFrame:
    """``(id, day, vote_count)``: every vote count that searches and detail lookups have shown."""
    fields = ["id", "vote_count"]
    landed = read_bronze(spark, root, fields).select("crawl_date", F.explode("movie_results").alias("m")).select("crawl_date", "m.*")
    searched = answered_movies(read_table(spark, root, "search_responses"), keep=("crawl_date",), fields=fields)
    votes, is_object = json_object("body", _VOTES)
    details = read_table(spark, root, "detail_responses").where((F.col("status") == 200) & is_object)
    found = landed.unionByName(searched).select("id", F.col("crawl_date").alias("day"), "vote_count")
    return found.union(details.select("id", F.to_date("fetched_at"), votes["vote_count"]))


def weekly_gains(sightings: DataFrame) -> DataFrame:
    """``(id, week, gained)`` for each week, named by its Monday, that lies within a movie's sightings.

    Each span between two sighting days gives every week it touches its share of the
    votes.  A week is whole when its shares cover seven days.
    """
    daily = sightings.dropna().groupBy("id", "day").agg(F.max("vote_count").alias("votes"))
    # At most one row per calendar day, however often a movie was looked up.
    order = Window.partitionBy("id").orderBy("day")
    spans = daily.select("id", "day", "votes", F.lead("day").over(order).alias("until"), F.lead("votes").over(order).alias("then"))
    monday = F.trunc("day", "week")
    weeks = F.sequence(monday, F.date_sub("until", 1), F.expr("INTERVAL 7 DAYS"))
    shares = spans.where("until IS NOT NULL").select("*", F.explode(weeks).alias("week"))
    days = F.datediff(F.least("until", F.date_add("week", 7)), F.greatest("day", "week"))
    change = (F.col("then") - F.col("votes")) * F.col("days") / F.datediff("until", "day")
    shares = shares.withColumn("days", days).select("id", "week", "days", change.alias("gained"))
    whole = shares.groupBy("id", "week").agg(F.sum("days").alias("days"), F.sum("gained").alias("gained")).where("days = 7")
    return whole.select("id", "week", "gained")


def weekly_vote_gains(spark: SparkSession, root: str) -> DataFrame:
    """The votes each movie gained per week, and its rank among that week's movies."""
    gains = weekly_gains(vote_sightings(spark, root))
    # Rounded, so that noise in the last digits does not part equal gains.
    return numbered(gains, "week", [F.round("gained", 9).desc(), F.col("id").asc()])
