"""Silver kept current by crawl date: only the release months that a date touches are rebuilt.

The full build replaces the whole layer.  Here silver is cut into one part per
release month.  Rows of different months are never duplicates of each other, so a
part can be rebuilt alone, from the bronze rows that fall in it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.functions.dates import parse_iso_date
from marquee.operators.reshape import explode_results
from marquee.plans.silver import clean_movies, read_bronze
from marquee.sinks.keyed import KeyedTable
from marquee.sinks.versioned import PartitionVersions
from marquee.workspace import fresh_folder, materialize

DAYS = T.StructType(
    [T.StructField("crawl_date", T.DateType()), T.StructField("parts", T.ArrayType(T.IntegerType()))]
)
ROWS = T.StructType([T.StructField("crawl_date", T.DateType()), *schemas.MOVIE.fields])


def month_part() -> Column:
    """A silver row's part: its release year and month as one number, -1 without a date."""
    return F.coalesce(F.col("release_year") * 100 + F.col("release_month"), F.lit(-1)).cast("int")


def _part() -> Column:
    """The same for a row as it was landed."""
    day = parse_iso_date("release_date")
    return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(-1)).cast("int")


def raw_rows(bronze: DataFrame) -> DataFrame:
    """Result rows that reach silver, as landed, with their crawl date and part."""
    movies = explode_results(bronze.select("crawl_date", "movie_results"), "movie_results", alias="movie")
    rows = movies.select("crawl_date", "movie.*").where(F.col("title").isNotNull() & F.col("release_date").isNotNull())
    return rows.withColumn("part", _part())


def parts_by_day(rows: DataFrame) -> DataFrame:
    """``(crawl_date, parts)``: the release months in which each crawl date has rows."""
    return rows.groupBy("crawl_date").agg(F.collect_set("part").alias("parts"))


def bring_in(bronze: DataFrame, folder: str, new: Column) -> set[int]:
    """Bring the ``new`` crawl dates of bronze into the silver under ``folder``; returns the parts they touch.

    Landed rows are kept by release month beside silver, so a month is rebuilt from its
    own rows and bronze of other dates is not read again.  Parts that an earlier landing
    of the same dates touched are rebuilt too, so rows that only it gave disappear.
    """
    spark = bronze.sparkSession
    days = KeyedTable(spark, f"{folder}/days", ["crawl_date"], DAYS)
    store = PartitionVersions(spark, f"{folder}/rows", ROWS)
    silver = PartitionVersions(spark, f"{folder}/silver", schemas.SILVER)
    fresh = materialize(raw_rows(bronze.where(new)))
    # One short row per crawl date.
    landed = {row.crawl_date: set(row.parts) for row in parts_by_day(fresh).collect()}
    before = {row.crawl_date: set(row.parts) for row in days.read().where(new).collect()}
    touched, changed = set().union(*landed.values()), set().union(*landed.values(), *before.values())
    if changed:
        # Recorded first: should this run stop, the next one rebuilds all that it may have written.
        both = [(day, sorted(parts | before.get(day, set()))) for day, parts in landed.items()]
        days.upsert(spark.createDataFrame(both, DAYS))
        days.compact(after=30)
        others = store.read(parts=changed).where(~new)
        rows = materialize(others.select(*ROWS.fieldNames()).unionByName(fresh.drop("part")))
        store.write(rows, _part(), changed, store.next_version())
        silver.write(clean_movies(rows.drop("crawl_date")), month_part(), changed, silver.next_version())
    return touched


def silver_incremental_build(
    spark: SparkSession, root: str, crawl_date: str | None = None, folder: str | None = None
) -> DataFrame:
    """Bring one crawl date (default: the latest) into silver; returns all rows of the release months it touches.

    A folder without silver first gets that of all earlier crawl dates.
    """
    folder = folder or fresh_folder(spark, "silver-daily")
    bronze = read_bronze(spark, root)
    day = datetime.date.fromisoformat(crawl_date) if crawl_date else bronze.agg(F.max("crawl_date")).first()[0]
    silver = PartitionVersions(spark, f"{folder}/silver", schemas.SILVER)
    if not PartitionVersions(spark, f"{folder}/rows", ROWS).manifests():
        bring_in(bronze, folder, F.col("crawl_date") < F.lit(day))
    touched = bring_in(bronze, folder, F.col("crawl_date") == F.lit(day))
    return silver.read(parts=touched).select(*schemas.SILVER_FIELDS)
