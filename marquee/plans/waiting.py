"""Genre pairs that wait for their movie.

Details of a movie may be fetched long before the movie reaches gold.  Its genre pairs
are kept in a waiting table instead of being refused, and go into the bridge table on
the day the movie is there.  What once arrived is never read from its source again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.operators.gold import language_ok
from marquee.operators.reshape import explode_results, flatten_struct
from marquee.plans.details import parsed
from marquee.plans.search import answered_movies, latest_lookups
from marquee.plans.silver import read_bronze
from marquee.sinks.files import append_collection, read_newest, read_or_empty, write_version
from marquee.sources.files import read_table
from marquee.workspace import fresh_folder, materialize

PAIR = ["movie_id", "genre_id"]
_WAITING = T.StructType([*schemas.GOLD_MOVIE_GENRES.fields, T.StructField("arrived", T.DateType())])
_LOADED = T.StructType([*_WAITING.fields, T.StructField("loaded_on", T.DateType())])


class GenreBridge:
    """The gold bridge table, with a waiting table for pairs whose movie is not in gold."""

    def __init__(self, spark: SparkSession, base: DataFrame, folder: str):
        self.spark, self.base, self.folder = spark, base, folder

    def waiting(self) -> DataFrame:
        return read_newest(self.spark, f"{self.folder}/waiting", _WAITING)

    def appended(self) -> DataFrame:
        """Pairs loaded since the table was first filled, with the day they came and the day they were let in."""
        return read_or_empty(self.spark, f"{self.folder}/movie_genres", _LOADED)

    def load(self, pairs: DataFrame, movies: DataFrame) -> DataFrame:
        """Take in ``(movie_id, genre_id, arrived)`` and let in all pairs, old and new, whose movie is in gold.

        ``movies`` has ``(id, entered)``; NULL means from the start.  Returns the pairs let
        in.  They are appended before they leave the waiting table, so a load that stopped
        in between is finished by running it again.
        """
        known = self.base.select(*PAIR).unionByName(self.appended().select(*PAIR))
        everything = self.waiting().unionByName(pairs.select(*PAIR, "arrived")).groupBy(*PAIR).agg(F.min("arrived").alias("arrived"))
        entered = movies.groupBy(F.col("id").alias("movie_id")).agg(
            F.when(F.count_if(F.col("entered").isNull()) == 0, F.min("entered")).alias("entered"), F.lit(True).alias("there")
        )
        sorted_out = materialize(everything.join(known, PAIR, "left_anti").join(entered, "movie_id", "left"))
        let_in = sorted_out.where("there").select(*PAIR, "arrived", F.greatest("arrived", "entered").alias("loaded_on"))
        append_collection(let_in, f"{self.folder}/movie_genres", pinned=True)
        write_version(sorted_out.where("there IS NULL").select(*PAIR, "arrived"), f"{self.folder}/waiting")
        return let_in


def detail_genres(responses: DataFrame) -> DataFrame:
    """Genre pairs of all good detail answers, with the day each first came."""
    rows = parsed(responses.where("status = 200"), ["genres"]).where("good")
    pairs = rows.select(F.col("id").alias("movie_id"), F.to_date("fetched_at").alias("arrived"), F.explode("_d.genres").alias("genre"))
    pairs = pairs.select("movie_id", F.col("genre.id").cast("int").alias("genre_id"), "arrived").where("genre_id IS NOT NULL")
    return pairs.groupBy(*PAIR).agg(F.min("arrived").alias("arrived"))


def first_acceptable_days(spark: SparkSession, root: str) -> DataFrame:
    """``(id, entered)``: the first crawl date with a search result that gold accepts, per movie."""
    fields = ["id", "title", "release_date", "original_language"]
    landed = explode_results(read_bronze(spark, root, fields).select("crawl_date", "movie_results"), "movie_results", alias="movie")
    answered = answered_movies(latest_lookups(read_table(spark, root, "search_responses")), ("crawl_date",), fields)
    results = flatten_struct(landed, "movie", keep=("crawl_date",)).select("crawl_date", *fields).unionByName(answered.select("crawl_date", *fields))
    fit = results.where(F.col("title").isNotNull() & F.col("release_date").isNotNull() & language_ok())
    return fit.groupBy("id").agg(F.min("crawl_date").alias("entered"))


def gold_genres_waiting(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every genre pair known from details that gold lacked, with the day it was loaded; NULL while it waits."""
    bridge = GenreBridge(spark, read_table(spark, root, "loaded_movie_genres"), folder or fresh_folder(spark, "genre-bridge"))
    loaded = read_table(spark, root, "loaded_movies").select("id", F.lit(None).cast("date").alias("entered"))
    bridge.load(detail_genres(read_table(spark, root, "detail_responses")), loaded.unionByName(first_acceptable_days(spark, root)))
    return bridge.appended().unionByName(bridge.waiting().withColumn("loaded_on", F.lit(None).cast("date")))
