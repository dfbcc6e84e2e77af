"""Search the own catalogue by name, without asking the movie service.

A title is as good a match as the weight of the words it shares with the name, over
that of all words of the two; rare words weigh more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import casefold
from marquee.operators import matching
from marquee.sources.files import read_table
from marquee.workspace import materialize

#: Movies on a page of results.
PAGE = 20


def words(text: Column | str) -> Column:
    """Distinct runs of letters, marks and digits of the case-folded text."""
    return F.array_distinct(F.regexp_extract_all(casefold(text), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), F.lit(1)))


def _word_sets(texts: DataFrame, holding: DataFrame, movies: int) -> DataFrame:
    """``(text, items)``: a text's words with the number of movies that have them, and their weight."""
    listed = texts.select("text", F.explode("words").alias("item")).join(holding, "item", "left")
    n = F.coalesce("n", F.lit(0))
    weight = F.log1p(F.lit(float(movies)) / (n + 1))
    items = F.array_sort(F.collect_list(F.struct(n.alias("n"), "item", weight.alias("weight"))))
    return listed.groupBy("text").agg(items.alias("items"))


def best_matches(names: DataFrame, movies: DataFrame, page: int = PAGE, common_from: int = matching.COMMON_FROM) -> DataFrame:
    """``(name, rank, id, score)``: the ``page`` best movies for each distinct name.

    ``movies`` has ``id``, ``title``, ``original_title`` and ``vote_count``; the better
    title counts.  Equal scores go to the higher vote count, then to the smaller id.
    Names and titles without words match nothing.
    """
    movies = materialize(
        movies.select("id", "vote_count", "title", "original_title", words("title").alias("a"), words("original_title").alias("b"))
    )
    either = F.array_distinct(F.concat(F.coalesce("a", F.array()), F.coalesce("b", F.array())))
    holding = materialize(movies.select(F.explode(either).alias("item")).groupBy("item").agg(F.count("*").alias("n")))
    count = movies.count()

    titled = movies.select("id", "vote_count", F.col("title").alias("text"), F.col("a").alias("words")).union(
        movies.select("id", "vote_count", "original_title", "b")
    )
    titles = _word_sets(titled.select("text", "words").distinct(), holding, count)
    owned = materialize(titled.select("id", "vote_count", "text").join(titles, "text"))
    named = names.select(F.col("name").alias("text")).where("text IS NOT NULL").distinct()
    asked = materialize(_word_sets(named.select("text", words("text").alias("words")), holding, count))
    best = matching.best_matches(asked, owned, page, common_from)
    return asked.select(F.col("text").alias("name"), matching.name_of("items").alias("asked")).join(best, "asked").drop("asked")


def catalogue_search(spark: SparkSession, root: str) -> DataFrame:
    """The loaded movies that match each registered chart name best."""
    movies = read_table(spark, root, "loaded_movies").select("id", "title", "original_title", "vote_count")
    return best_matches(read_table(spark, root, "name_registry").select("name"), movies)
