"""Movies across layers and over time: where they get lost, how they changed, what is known of them.

Also a profile of the answers themselves, which shows when the movie service
starts to send other fields or types than the declared schemas expect.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.functions.dates import parse_iso_date
from marquee.functions.json import json_object
from marquee.functions.text import casefold, strip_unicode
from marquee.operators.gold import GOLD, language_ok, winners
from marquee.plans.search import answered_movies, latest_lookups
from marquee.plans.silver import clean_movies, read_bronze, silver_from_bronze
from marquee.sources.files import read_table


def _bronze_movies(spark: SparkSession, root: str, keep: tuple[str, ...], fields: list[str] | None = None) -> DataFrame:
    """One flat row per result in search bronze."""
    rows = read_bronze(spark, root, fields).select(*keep, F.explode("movie_results").alias("movie"))
    return rows.select(*keep, "movie.*")


def movie_layer_trace(spark: SparkSession, root: str) -> DataFrame:
    """Per movie id, what registry, detail lookups, search results, silver and gold hold of it."""

    def counted(rows: DataFrame, name: str, key: str = "id") -> DataFrame:
        return rows.groupBy(F.col(key).alias("id")).agg(F.count("*").alias(name))

    responses = read_table(spark, root, "detail_responses")
    latest = responses.groupBy("id").agg(F.max(F.struct("fetched_at", "request_id", "status"))["status"].alias("detail_status"))
    layers = [
        counted(read_table(spark, root, "id_registry"), "registered"),
        latest,
        counted(_bronze_movies(spark, root, (), ["id"]), "found"),
        counted(silver_from_bronze(read_bronze(spark, root)), "silver_rows"),
        read_table(spark, root, "loaded_movies").select("id", F.lit(True).alias("in_gold")).distinct(),
        counted(read_table(spark, root, "loaded_movie_genres"), "genre_pairs", "movie_id"),
    ]
    # Each layer gives at most one row per id, so none of them fans out.
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), layers).where("id IS NOT NULL")

    def count(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)

    return together.groupBy("id").agg(
        count("registered"), F.max("detail_status").alias("detail_status"), count("found"), count("silver_rows"),
        F.coalesce(F.max("in_gold"), F.lit(False)).alias("in_gold"), count("genre_pairs"),
    )


def movie_periods(movies: DataFrame) -> DataFrame:
    """Periods in which each movie's gold values held, from raw result rows with a ``crawl_date``.

    Every date is cleaned by itself and gives one version per movie.  Rows without a date are left out.
    """
    silver = clean_movies(movies.where("crawl_date IS NOT NULL"), keep=("crawl_date",))
    versions = winners(silver.where(language_ok()), per=["crawl_date"])
    # At most one row per crawl date, however often a date found the movie.
    order = Window.partitionBy("id").orderBy("crawl_date")
    # In one column, so that the ordering moves the values once and no copy of them for the comparison.
    held = versions.select("id", "crawl_date", F.struct(*GOLD).alias("values"))
    changed = held.withColumn("last", F.lag("values").over(order)).where(~F.col("values").eqNullSafe(F.col("last")))
    return changed.select("values.*", F.col("crawl_date").alias("valid_from"), F.lead("crawl_date").over(order).alias("valid_to"))


def movie_history(spark: SparkSession, root: str) -> DataFrame:
    """Which gold values of each movie held from which crawl date until which."""
    searched = answered_movies(latest_lookups(read_table(spark, root, "search_responses")), keep=("crawl_date",))
    return movie_periods(_bronze_movies(spark, root, ("crawl_date",)).unionByName(searched))


#: What is kept of a movie, as the service names and types it.
MASTER = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("title", "original_title", "original_language", "overview", "release_date")]
    + [T.StructField(c, T.BooleanType()) for c in ("adult", "video")]
    + [T.StructField(c, T.StringType()) for c in ("backdrop_path", "poster_path")]
    + [T.StructField(c, T.DoubleType()) for c in ("popularity", "vote_average")]
    + [T.StructField("vote_count", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ("imdb_id", "homepage", "tagline")]
    + [T.StructField(c, T.LongType()) for c in ("runtime", "budget", "revenue")]
)


def newest_known(sightings: DataFrame) -> DataFrame:
    """Per id, each field's newest known value; the greatest of several on one day.

    A sighting without a date (``seen``) is older than all others.  NULL and NaN are unknown.
    """

    def newest(field: T.StructField) -> Column:
        known = F.col(field.name).isNotNull()
        if isinstance(field.dataType, T.DoubleType):
            known = known & ~F.isnan(field.name)
        return F.max(F.when(known, F.struct("seen", field.name)))[field.name].alias(field.name)

    fields = [f for f in sightings.schema.fields if f.name not in ("id", "seen")]
    return sightings.where("id IS NOT NULL").groupBy("id").agg(*(newest(f) for f in fields), F.max("seen").alias("last_seen"))


def movie_master_build(spark: SparkSession, root: str) -> DataFrame:
    """One record per movie with the newest known value of every field, whichever source had it."""
    searches = read_table(spark, root, "search_responses")
    found = _bronze_movies(spark, root, ("crawl_date",)).unionByName(answered_movies(searches, keep=("crawl_date",)))
    details, is_object = json_object("body", MASTER)
    looked_up = read_table(spark, root, "detail_responses").where((F.col("status") == 200) & is_object)
    looked_up = looked_up.select("id", F.to_date("fetched_at").alias("seen"), details.alias("d")).select("id", "seen", "d.*")
    gold = read_table(spark, root, "loaded_movies").withColumn("seen", F.lit(None).cast("date"))

    def sightings(rows: DataFrame) -> DataFrame:
        here = [f.name for f in MASTER.fields if f.name in rows.columns]
        dated = rows.select("id", "seen", *here)
        if dict(rows.dtypes)["release_date"] == "string":
            dated = dated.withColumn("release_date", parse_iso_date("release_date"))
        return dated

    together = sightings(looked_up)
    for rows in (found.withColumnRenamed("crawl_date", "seen"), gold):
        together = together.unionByName(sightings(rows), allowMissingColumns=True)
    return newest_known(together)


def _field_types(value: Column) -> Column:
    """``(field, type)`` of each top-level key of a JSON object held as VARIANT; NULL for anything else."""
    kind = F.schema_of_variant
    names = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}

    def named(v: Column) -> Column:
        found = F.when(v.isNull(), F.lit("null"))
        for spark_name, name in names.items():
            found = found.when(kind(v) == spark_name, F.lit(name))
        found = found.when(kind(v).startswith("ARRAY"), F.lit("array")).when(kind(v).startswith("OBJECT"), F.lit("object"))
        return found.otherwise(F.lit("number"))

    fields = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
    typed = F.transform(fields, lambda e: F.struct(e["key"].alias("field"), named(e["value"]).alias("type")))
    return F.when(kind(value).startswith("OBJECT"), typed)


def response_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per source and month, how often each field of the service's objects has which JSON type."""
    listed = T.StructType([T.StructField("results", T.ArrayType(T.VariantType()))])

    def objects(source: str, table: str, key: list[str]) -> DataFrame:
        fields, is_object = json_object("body", listed)
        found = F.array(F.from_json("body", "variant")) if source == "detail" else fields["results"]
        rows = read_table(spark, root, table).where((F.col("status") == 200) & is_object)
        # Responses landed twice are told apart by their key once the bodies are reduced to types.
        typed = rows.select(
            *key, F.trunc("fetched_at", "month").alias("month"), F.transform(found, _field_types).alias("objects")
        ).dropDuplicates(key)
        return typed.select(F.lit(source).alias("source"), "month", F.explode("objects").alias("fields"))

    seen = (
        objects("detail", "detail_responses", ["request_id"])
        .union(objects("search", "search_responses", ["request_id"]))
        .union(objects("feed", "feed_pages", ["crawl_id", "page"]))
        .where("fields IS NOT NULL")
    )
    # An object itself counts under a NULL field, so one pass gives both counts.
    marked = F.concat(F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit("").alias("type"))), "fields")
    counts = seen.select("source", "month", F.explode(marked).alias("f")).groupBy("source", "month", "f.field", "f.type").count()
    whole = counts.where("field IS NULL").select("source", F.col("month").alias("m"), F.col("count").alias("objects"))
    fields = counts.where("field IS NOT NULL").withColumnRenamed("count", "occurrences")
    joined = fields.join(whole.withColumnRenamed("source", "s"), (F.col("source") == F.col("s")) & F.col("month").eqNullSafe(F.col("m")))
    return joined.select("source", "month", "field", "type", "occurrences", "objects")


def linked_names(names: DataFrame, found: DataFrame) -> DataFrame:
    """Per distinct ``(name, year)``, the movie it means among what its searches ``found``.

    ``found`` has ``query`` and a result's id, titles, release date and vote count.  A
    result matches when one of its titles is the name, apart from case and outer space.
    """
    names = names.select("name", "year").distinct().withColumn("query", strip_unicode("name"))
    # Repeated searches return the same results again and again; each counts once.
    found = found.where("id IS NOT NULL").distinct().join(names.select("query").distinct(), "query", "left_semi")
    titles = [casefold(strip_unicode(c)) == casefold("query") for c in ("title", "original_title")]
    judged = found.withColumn("matches", F.coalesce(titles[0], F.lit(False)) | F.coalesce(titles[1], F.lit(False)))
    counts = judged.groupBy("query").agg(
        F.count_distinct("id").alias("found"), F.count_distinct(F.when(F.col("matches"), F.col("id"))).alias("matching")
    )
    away = F.abs(F.year(parse_iso_date("release_date")) - F.col("year").try_cast("int"))
    rank = F.struct(away.isNull(), away, F.col("vote_count").isNull(), -F.col("vote_count"), F.col("id").alias("id"))
    best = names.join(judged.where("matches"), "query").groupBy("name", "year").agg(F.min(rank)["id"].alias("movie_id"))
    best = best.select(F.col("name").alias("n"), F.col("year").alias("y"), "movie_id")
    same = F.col("name").eqNullSafe(F.col("n")) & F.col("year").eqNullSafe(F.col("y"))
    return names.join(counts, "query", "left").join(best, same, "left").select(
        "name", "year", "movie_id", F.coalesce("found", F.lit(0)).alias("found"), F.coalesce("matching", F.lit(0)).alias("matching")
    )


def chart_movie_links(spark: SparkSession, root: str) -> DataFrame:
    """Which movie each registered chart name means, judged by the results of its searches."""
    fields = [f.name for f in schemas.MOVIE.fields if f.name in ("id", "title", "original_title", "release_date", "vote_count")]
    landed = _bronze_movies(spark, root, ("name",), fields).withColumnRenamed("name", "query")
    searched = answered_movies(read_table(spark, root, "search_responses"), keep=("query",), fields=fields)
    return linked_names(read_table(spark, root, "name_registry"), landed.unionByName(searched))
