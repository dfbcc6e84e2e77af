"""Reports and lookups over the append-only name registry."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.dates import registry_date, stamp_date
from marquee.sources.files import read_table


def find_documents(df: DataFrame, query: Mapping[str, object]) -> DataFrame:
    """Rows where every given column equals its value, NULL-safe; ``{}`` matches every row."""
    if not isinstance(query, Mapping):
        raise TypeError(f"a query must be a mapping of column to value, not {type(query).__name__}")
    unknown = [k for k in query if k not in df.columns]
    if unknown:
        raise KeyError(f"not columns of the collection: {unknown}")
    cond = F.lit(True)
    for column, value in query.items():
        cond = cond & F.col(column).eqNullSafe(F.lit(value))
    return df.where(cond)


def registry_find(spark: SparkSession, root: str, query: Mapping[str, object] | None = None) -> DataFrame:
    """Name-registry documents matching a field-equality query (default: year 2024)."""
    return find_documents(read_table(spark, root, "name_registry"), {"year": "2024"} if query is None else query)


def latest_registration_date(registry: DataFrame) -> str:
    """The most recent registration date in the registry."""
    found = registry.agg(F.max(registry_date("execution_date"))).first()[0]
    if found is None:
        raise ValueError("the registry holds no dated rows")
    return found.isoformat()


def select_batch_keys(registry: DataFrame, date: str) -> DataFrame:
    """Names registered on ``date`` (given as ``yyyy-MM-dd``), repeats and NULLs kept, as stored."""
    stamp = stamp_date(F.lit(date).cast("date"))
    return registry.where(F.col("execution_date") == stamp).select("name")


def batch_name_keys(spark: SparkSession, root: str, date: str | None = None) -> DataFrame:
    """The day's lookup keys: names registered on one date (default: the latest registration date)."""
    registry = read_table(spark, root, "name_registry")
    return select_batch_keys(registry, date or latest_registration_date(registry))


def new_names_per_date(spark: SparkSession, root: str) -> DataFrame:
    """Registry rows and distinct (name, year) pairs registered per date."""
    registry = read_table(spark, root, "name_registry")
    return registry.groupBy(registry_date("execution_date").alias("registration_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.struct("name", "year")).alias("distinct_names"),
    )


def registry_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """(name, year) pairs registered more than once, with how often and when first and last."""
    registry = read_table(spark, root, "name_registry").withColumn("_d", registry_date("execution_date"))
    counted = registry.groupBy("name", "year").agg(
        F.count(F.lit(1)).alias("times"), F.min("_d").alias("first_date"), F.max("_d").alias("last_date")
    )
    return counted.where(F.col("times") > 1)
