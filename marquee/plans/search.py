"""Search-by-name lookups: raw answers, their latest state, and what they found.

A lookup is one name searched on one crawl date.  It may be tried several
times (rate limits, server errors) and rows may be landed twice; the latest
response (greatest ``fetched_at``, then greatest ``request_id``) decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.functions.dates import registry_date
from marquee.functions.json import json_object, status_message
from marquee.functions.text import casefold, strip_unicode
from marquee.operators.latest import latest_per_key
from marquee.operators.reshape import explode_results, flatten_struct
from marquee.plans.silver import clean_movies, read_bronze, write_silver
from marquee.sources.files import read_table
from marquee.sinks.files import write_version
from marquee.workspace import fresh_folder, materialize
from marquee.shipping import ship_by_value

LOOKUP = ["crawl_date", "query"]
LATEST_ORDER = ["fetched_at", "request_id"]


def latest_lookups(responses: DataFrame) -> DataFrame:
    """Per lookup, its latest response: ``crawl_date, query, fetched_at, request_id, status, body``."""
    return latest_per_key(responses, LOOKUP, LATEST_ORDER, ["status", "body"])


def with_results(lookups: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Add ``results`` (the body's results, NULL when absent) and ``answered``.

    ``answered`` means status 200 with a body that is a JSON object.  With
    ``fields`` each result holds only those fields, and only they are parsed.
    """
    schema = schemas.SEARCH_BODY if fields is None else schemas.search_body_with(fields)
    fields, is_object = json_object("body", schema)
    return lookups.withColumns(
        {
            "answered": (F.col("status") == 200) & is_object,
            "results": fields["results"],
        }
    )


def answered_movies(
    lookups: DataFrame, keep: tuple[str, ...] = (), fields: list[str] | None = None
) -> DataFrame:
    """One flat movie row per result of every answered lookup (all fields, or ``fields``)."""
    parsed = with_results(lookups, fields).where("answered")
    movies = explode_results(parsed.select(*keep, "results"), "results", alias="movie")
    return flatten_struct(movies, "movie", keep=keep)


def silver_from_search_responses(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """Build silver straight from raw search responses, each lookup through its latest answer.

    Lookups whose latest response is not a parseable 200 are written to a
    report beside the silver layer.
    """
    folder = silver or fresh_folder(spark, "silver-responses")
    # Parse each lookup's latest body once; the report and silver both read the result.
    lookups = materialize(
        with_results(latest_lookups(read_table(spark, root, "search_responses"))).drop("body")
    )
    unanswered = lookups.where(~F.col("answered")).select(*LOOKUP, "fetched_at", "request_id", "status")
    write_version(unanswered, f"{folder}/_unanswered")
    movies = explode_results(lookups.where("answered").select("results"), "results", alias="movie")
    return write_silver(clean_movies(flatten_struct(movies, "movie")), f"{folder}/silver")


def search_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Every lookup's latest answer; the body only when the status is 200, failures carried on."""
    latest = latest_lookups(read_table(spark, root, "search_responses"))
    return latest.select(*LOOKUP, "status", F.when(F.col("status") == 200, F.col("body")).alias("body"))


def search_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Failed search requests with the service's error message or a fixed fallback."""
    responses = read_table(spark, root, "search_responses").where(F.col("status") != 200)
    failed = responses.dropDuplicates(["request_id"])
    return failed.select(
        "request_id", "crawl_date", "query", "status", status_message("body").alias("message")
    )


def search_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl date: lookups, answered lookups, lookups that found something, failed lookups."""
    lookups = with_results(latest_lookups(read_table(spark, root, "search_responses")), fields=["id"])
    found = F.col("answered") & (F.coalesce(F.size("results"), F.lit(0)) > 0)
    return lookups.groupBy("crawl_date").agg(
        F.count(F.lit(1)).alias("lookups"),
        F.count_if(F.col("answered")).alias("answered"),
        F.count_if(found).alias("with_results"),
        F.count_if(F.col("status") != 200).alias("failed"),
    )


@F.pandas_udf(T.ArrayType(T.StringType()))
def _fold_titles(titles):
    return titles.map(
        lambda ts: None if ts is None else [t.casefold() if isinstance(t, str) else None for t in ts]
    )


def name_match_quality(spark: SparkSession, root: str) -> DataFrame:
    """For each answered lookup: how many results, and whether a result title matches the name.

    Titles and the name are compared after trimming edge white space and full
    Unicode case folding.
    """
    lookups = with_results(latest_lookups(read_table(spark, root, "search_responses")), fields=["title"])
    lookups = lookups.where("answered")
    titles = F.transform(F.coalesce(F.col("results"), F.array()), lambda r: strip_unicode(r["title"]))
    folded = lookups.select(
        *LOOKUP,
        F.coalesce(F.size("results"), F.lit(0)).cast("int").alias("results"),
        _fold_titles(titles).alias("_titles"),
        casefold(strip_unicode("query")).alias("_name"),
    )
    match = F.exists("_titles", lambda t: t == F.col("_name"))
    return folded.select(*LOOKUP, "results", F.coalesce(match, F.lit(False)).alias("exact_match"))


def search_refetch_names(spark: SparkSession, root: str, since: str = "2024-07-01") -> DataFrame:
    """Registered names (from ``since`` on) whose lookup that day is missing or failed."""
    registry = read_table(spark, root, "name_registry").select(
        registry_date("execution_date").alias("registration_date"), "name"
    )
    registry = registry.where(F.col("registration_date") >= F.lit(since).cast("date")).distinct()
    keyed = registry.withColumn("_query", strip_unicode("name"))
    lookups = latest_lookups(read_table(spark, root, "search_responses"))
    _, is_object = json_object("body", schemas.search_body_with([]))
    lookups = lookups.select(
        F.col("crawl_date").alias("registration_date"),
        F.col("query").alias("_query"),
        F.col("status").alias("last_status"),
        ((F.col("status") == 200) & is_object).alias("_ok"),
    )
    joined = keyed.join(lookups, ["registration_date", "_query"], "left")
    return joined.where(~F.coalesce(F.col("_ok"), F.lit(False))).select(
        "registration_date", "name", "last_status"
    )


VERSION_FIELDS = ["title", "release_date", "vote_count", "popularity", "vote_average"]


def movie_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every crawled version of a movie: landed bronze results and latest answered lookups."""
    bronze = read_bronze(spark, root, fields=["id", *VERSION_FIELDS])
    landed = explode_results(bronze.select("crawl_date", "movie_results"), "movie_results", alias="m")
    landed = landed.select("crawl_date", "m.id", *[f"m.{c}" for c in VERSION_FIELDS])
    raw = answered_movies(
        latest_lookups(read_table(spark, root, "search_responses")), keep=("crawl_date",), fields=["id", *VERSION_FIELDS]
    )
    raw = raw.select("crawl_date", "id", *VERSION_FIELDS)
    return landed.unionByName(raw).where(F.col("id").isNotNull())


def _desc_nulls_last(c: str) -> list[Column]:
    col = F.col(c)
    return [col.isNull().alias(f"{c}_missing"), F.negative(col).alias(f"{c}_neg")]


def latest_versions(versions: DataFrame) -> DataFrame:
    """Per id the most recently crawled version.

    Ties on the date go to the highest vote count, then the highest popularity,
    then the smallest title (NULLs last at each step); the choice is one
    partially-aggregated ``min`` per id.
    """
    key = F.struct(
        F.negative(F.unix_date("crawl_date")).alias("neg_day"),
        *_desc_nulls_last("vote_count"),
        *_desc_nulls_last("popularity"),
        F.col("title").isNull().alias("title_missing"),
        F.col("title"),
        F.col("release_date"),
        F.col("vote_average"),
    )
    values = F.struct(*[F.col(c) for c in ["crawl_date", *VERSION_FIELDS]])
    best = versions.groupBy("id").agg(F.min(F.struct(key.alias("k"), values.alias("v"))).alias("b"))
    return best.select("id", "b.v.*").select("id", "crawl_date", *VERSION_FIELDS)


def movie_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """The most recently crawled version of every movie seen in landed or raw search results."""
    return latest_versions(movie_versions(spark, root))


def gold_stale_movies(spark: SparkSession, root: str) -> DataFrame:
    """Loaded gold movies whose vote count or popularity differs from the latest crawl."""
    loaded = read_table(spark, root, "loaded_movies").select(
        "id",
        F.col("vote_count").alias("loaded_vote_count"),
        F.col("popularity").alias("loaded_popularity"),
    )
    latest = movie_latest_version(spark, root).select(
        "id",
        F.col("vote_count").alias("latest_vote_count"),
        F.col("popularity").alias("latest_popularity"),
        "crawl_date",
    )
    joined = loaded.join(latest, "id")
    votes_moved = F.col("latest_vote_count").isNotNull() & ~F.col("loaded_vote_count").cast("bigint").eqNullSafe(
        F.col("latest_vote_count")
    )
    popularity_moved = F.col("latest_popularity").isNotNull() & ~F.col("loaded_popularity").eqNullSafe(
        F.col("latest_popularity")
    )
    return joined.where(votes_moved | popularity_moved).select(
        "id", "loaded_vote_count", "latest_vote_count", "loaded_popularity", "latest_popularity", "crawl_date"
    )


ship_by_value(__name__)
