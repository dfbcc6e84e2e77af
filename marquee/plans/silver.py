"""Silver: one flat, cleaned row per search result.

The order of the cleaning steps is part of what silver means: duplicates are
removed before defaults are filled (so rows that differed only by NULL against
``''`` both survive and become identical), rows lacking a title or date are
dropped before filling (or nothing would be dropped), and the release date is
parsed last (so silver may hold NULL dates, which gold accepts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators.clean import (
    dedup_rows,
    derive_year_month,
    drop_missing_required,
    fill_by_type,
    parse_release_date,
)
from marquee.operators.reshape import explode_results, flatten_struct, normalize_column_names
from marquee.sinks.files import read_newest, write_version
from marquee.sources.files import scan_with_schema, table_path
from marquee.workspace import fresh_folder

REQUIRED = ["title", "release_date"]


def clean_movies(movies: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat movie rows (the 15 result fields) to silver rows, in the fixed step order.

    ``keep`` names extra columns that depend only on the raw row (so they do
    not change which rows are duplicates) and are carried through.
    """
    movies = dedup_rows(movies)
    movies = normalize_column_names(movies)
    movies = drop_missing_required(movies, REQUIRED)
    movies = fill_by_type(movies)
    movies = parse_release_date(movies)
    movies = derive_year_month(movies)
    return movies.select(*schemas.SILVER_FIELDS, *keep)


def silver_from_bronze(bronze: DataFrame) -> DataFrame:
    """Explode each bronze row's ``movie_results`` and clean the movies."""
    movies = explode_results(bronze.select("movie_results"), "movie_results", alias="movie")
    return clean_movies(flatten_struct(movies, "movie"))


def read_bronze(spark: SparkSession, root: str, fields: list[str] | None = None) -> DataFrame:
    """The landed search bronze, read with its declared schema.

    ``fields`` narrows the movie struct to the fields a job uses, so the scan
    skips the others (Spark does not prune several fields of an exploded
    array by itself).
    """
    schema = schemas.SEARCH_BRONZE if fields is None else schemas.bronze_with(fields)
    return scan_with_schema(spark, table_path(root, "search_bronze"), schema, strict=True)


def write_silver(silver: DataFrame, path: str) -> DataFrame:
    """Replace the silver layer at ``path`` and read it back.

    The new silver is a new version of the layer, partitioned by release year
    and month; readers take the newest version, so nothing is deleted.
    """
    write_version(silver, path, schemas.SILVER_PARTITIONS)
    return read_silver(silver.sparkSession, path)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read the newest silver version with its declared schema (a layer never written reads as empty)."""
    return read_newest(spark, path, schemas.SILVER).select(*schemas.SILVER_FIELDS)


def silver_movies_build(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """Build silver from all of search bronze, replacing the silver layer entirely.

    Returns the silver rows as written.
    """
    path = silver or fresh_folder(spark, "silver")
    return write_silver(silver_from_bronze(read_bronze(spark, root)), path)


def silver_partition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows per release-year and release-month partition (NULL dates form their own group)."""
    silver = silver_from_bronze(read_bronze(spark, root))
    return silver.groupBy(*schemas.SILVER_PARTITIONS).agg(F.count(F.lit(1)).alias("rows"))


def silver_month_read(
    spark: SparkSession, root: str, year: int = 2023, month: int = 6, silver: str | None = None
) -> DataFrame:
    """Build silver, then read one release month of it, touching only that partition's files."""
    path = silver or fresh_folder(spark, "silver")
    write_silver(silver_from_bronze(read_bronze(spark, root)), path)
    return read_silver(spark, path).where(
        (F.col("release_year") == F.lit(year)) & (F.col("release_month") == F.lit(month))
    )


def search_result_rows(spark: SparkSession, root: str) -> DataFrame:
    """One raw row per landed search result, with the crawl date, name and 1-based position."""
    bronze = read_bronze(spark, root)
    rows = explode_results(bronze, "movie_results", alias="movie", position="position")
    return rows.select("crawl_date", "name", "position", "movie.*")
