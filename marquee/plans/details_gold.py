"""Gold from detail lookups: movies known from their details, with their genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.dates import parse_iso_date
from marquee.operators.clean import incomplete
from marquee.operators.gold import GOLD, language_ok
from marquee.plans.details import details_current
from marquee.plans.gold import GENRES, GoldTables
from marquee.workspace import fresh_folder, materialize

#: Name of the batch that comes from details.
BATCH = "details"


def as_gold(details: DataFrame) -> DataFrame:
    """Cleaned details as gold rows with ``genre_ids``; details have no media type."""
    ids = F.filter(F.transform("genres", lambda g: g["id"].cast("int")), lambda i: i.isNotNull())
    return details.withColumns({
        "media_type": F.lit(""), "release_date": parse_iso_date("release_date"), "vote_count": F.col("vote_count").cast("int"),
        GENRES: F.array_sort(F.array_distinct(ids)),
    }).select(*GOLD, GENRES)


def load_details(details: DataFrame, gold: GoldTables) -> DataFrame:
    """Append details that gold accepts, then their genre pairs; returns the appended movies.

    The others are written as refused, with the first reason that holds.  Pairs are
    those of every movie that came from details, so a load that stopped before them is
    finished by running it again.
    """
    spark = details.sparkSession
    loaded = gold.movies(spark).select("id").distinct().withColumn("_loaded", F.lit(True))
    reason = (
        F.when(incomplete(details), "incomplete").when(~language_ok(), "language_too_long").when(F.col("_loaded"), "already_loaded")
    )
    judged = materialize(details.join(loaded, "id", "left").withColumn("reason", reason).drop("_loaded"))
    accepted = materialize(as_gold(judged.where("reason IS NULL")))
    gold.write_rejects(judged.where("reason IS NOT NULL"), "movie", BATCH)
    gold.append_movies(accepted, BATCH, pinned=True)
    own = gold.movies(spark, "batch").where(F.col("batch") == BATCH).select("id")
    pairs = as_gold(judged).join(own, "id", "left_semi").select(F.col("id").alias("movie_id"), F.explode(GENRES).alias("genre_id"))
    gold.append_genres(pairs.join(gold.genres(spark), ["movie_id", "genre_id"], "left_anti"), BATCH)
    return accepted


def details_gold_load(spark: SparkSession, root: str, gold: str | None = None) -> DataFrame:
    """Load every movie's current details into gold; returns the accepted movies with their genres."""
    tables = GoldTables.starting_from(spark, root, gold or fresh_folder(spark, "gold-details"))
    return load_details(details_current(spark, root), tables)
