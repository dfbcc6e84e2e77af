"""Movies like a given one, by shared genres, production companies and collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import matching
from marquee.plans.details import current_good_details
from marquee.sources.files import read_table
from marquee.workspace import materialize

#: Movies recommended for each movie.
TOP = 10


def movie_features(details: DataFrame) -> DataFrame:
    """``(id, vote_count, features)`` of cleaned details; movies without features are left out."""

    def named(kind: str, ids) -> F.Column:
        return F.transform(F.filter(ids, lambda i: i.isNotNull()), lambda i: F.concat(F.lit(kind), i.cast("string")))

    collection = F.array(F.try_element_at("belongs_to_collection", F.lit("id")).try_cast("bigint"))
    features = F.concat(
        named("genre ", F.col("genres.id")), named("company ", F.col("production_companies.id")), named("collection ", collection)
    )
    return details.select("id", "vote_count", F.array_distinct(features).alias("features")).where(F.size("features") > 0)


def most_similar(movies: DataFrame, top: int = TOP, common_from: int = matching.COMMON_FROM) -> DataFrame:
    """``(id, rank, similar_id, similarity)``: the ``top`` movies that share most features with each movie.

    Similarity is the number of shared features over that of all features of the
    two.  Ties go to the higher vote count, then to the smaller id.  ``common_from``
    decides how matches are found, not which.
    """
    listed = materialize(movies.select("id", "vote_count", F.explode("features").alias("item")))
    counts = listed.groupBy("item").agg(F.count("*").alias("n"))
    items = F.array_sort(F.collect_list(F.struct("n", "item", F.lit(1.0).alias("weight"))))
    owned = materialize(listed.join(counts, "item").groupBy("id", "vote_count").agg(items.alias("items")))
    # One movie more than asked for, as each also matches itself.
    best = matching.best_matches(owned, owned, top + 1, common_from)
    found = best.select("asked", F.col("rank").alias("place"), F.col("id").alias("similar_id"), F.col("score").alias("similarity"))
    others = owned.select("id", matching.name_of("items").alias("asked")).join(found, "asked").where("id <> similar_id")
    return matching.first(others, "id", top, F.col("place").asc()).select("id", "rank", "similar_id", "similarity")


def similar_movies(spark: SparkSession, root: str) -> DataFrame:
    """The ten movies most similar to each movie, by its latest successful details."""
    return most_similar(movie_features(current_good_details(read_table(spark, root, "detail_responses"))))
