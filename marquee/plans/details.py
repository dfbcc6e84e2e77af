"""Movie details: look up every registered id, land the raw answers, clean them.

The id registry repeats ids heavily (every feed crawl registers its ids again)
and one popular id may own a large share of it.  Every step therefore works
on one record per distinct id with the number of registry rows behind it,
and only expands to one row per registry row when a result is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.json import json_object
from marquee.operators.clean import (
    drop_incomplete_rows,
    fill_boolean_false,
    fill_date_sentinel,
    fill_default_map,
    fill_empty_arrays,
    fill_numeric_zero,
    fill_text_defaults,
)
from marquee.operators.gold import expand
from marquee.operators.latest import latest_per_key
from marquee.operators.reshape import map_entries_rows
from marquee.sinks.files import read_newest, write_version
from marquee.sinks.keyed import KeyedTable
from marquee.sources.files import ingest_inferred, read_table
from marquee.workspace import fresh_folder

LATEST_ORDER = ["fetched_at", "request_id"]
DETAIL_COLUMNS = ["id", *schemas.DETAIL_FIELDS]

LANDED = "id BIGINT, registry_rows BIGINT, status INT, fetched_at TIMESTAMP_NTZ, body STRING"


def latest_responses(responses: DataFrame, where: Column | None = None) -> DataFrame:
    """Per requested id, its latest response (optionally among rows matching ``where``)."""
    return latest_per_key(responses, ["id"], LATEST_ORDER, ["status", "body"], where=where)


def parsed(df: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Add ``good`` (status 200 with a JSON-object body) and the typed detail fields (all, or ``fields``)."""
    schema = schemas.DETAIL if fields is None else schemas.detail_with(fields)
    values, is_object = json_object("body", schema)
    return df.withColumns({"good": (F.col("status") == 200) & is_object, "_d": values})


def typed_fields(df: DataFrame, keep: tuple[str, ...], fields: list[str] | None = None) -> DataFrame:
    """``keep`` columns followed by the typed detail fields of ``_d`` (all, or ``fields``)."""
    names = schemas.DETAIL_FIELDS if fields is None else [c for c in schemas.DETAIL_FIELDS if c in fields]
    return df.select(*keep, *[F.col(f"_d.{c}").alias(c) for c in names])


def clean_details(details: DataFrame) -> DataFrame:
    """Fill every missing detail field with its fixed default; no row is dropped."""
    details = fill_text_defaults(details, schemas.DETAIL_TEXT_DEFAULTS)
    details = fill_date_sentinel(details, schemas.DETAIL_DATE_COLUMN, schemas.DETAIL_DATE_SENTINEL)
    details = fill_numeric_zero(details, schemas.DETAIL_NUMERIC_ZERO)
    details = fill_boolean_false(details, schemas.DETAIL_BOOLEAN_FALSE)
    details = fill_empty_arrays(details, schemas.DETAIL_EMPTY_ARRAYS)
    return fill_default_map(details, schemas.DETAIL_MAP_COLUMN, schemas.DETAIL_MAP_KEYS)


def registry_ids(registry: DataFrame) -> DataFrame:
    """Registered ids (NULL ids skipped) with how many registry rows name each."""
    return registry.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("registry_rows"))


def land_details(registry: DataFrame, responses: DataFrame) -> DataFrame:
    """One landed record per registered id: its latest response, all NULL when none is recorded.

    The record carries ``registry_rows`` so that readers can give one row per
    registry row without storing the body once per repeat.
    """
    latest = latest_responses(responses)
    return registry_ids(registry).join(latest, "id", "left").select(
        "id", "registry_rows", "status", "fetched_at", "body"
    )


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """The newest landed detail bronze at ``path``."""
    return read_newest(spark, path, _landed_schema(spark))


def _landed_schema(spark: SparkSession):
    return spark.createDataFrame([], LANDED).schema


def landed_rows(landed: DataFrame) -> DataFrame:
    """The landed records, one row per registry row."""
    return expand(landed, "registry_rows").select("id", "status", "fetched_at", "body")


def cleaned_records(landed: DataFrame) -> DataFrame:
    """Typed and cleaned details of landed records that are parseable 200s (with ``registry_rows``)."""
    good = parsed(landed).where("good")
    return clean_details(typed_fields(good, ("id", "registry_rows")))


def detail_bronze_land(spark: SparkSession, root: str, bronze: str | None = None) -> DataFrame:
    """Land every registered id's latest detail response, failures included, replacing detail bronze."""
    path = bronze or fresh_folder(spark, "detail-bronze")
    write_version(land_details(read_table(spark, root, "id_registry"), read_table(spark, root, "detail_responses")), path)
    return landed_rows(read_landed(spark, path))


def details_silver_clean(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Land, then type and clean the detail records; one cleaned row per registry row."""
    folder = folder or fresh_folder(spark, "details")
    landed = land_details(read_table(spark, root, "id_registry"), read_table(spark, root, "detail_responses"))
    write_version(landed, f"{folder}/bronze")
    cleaned = cleaned_records(read_landed(spark, f"{folder}/bronze"))
    write_version(cleaned, f"{folder}/silver")
    return expand(read_newest(spark, f"{folder}/silver", cleaned.schema), "registry_rows").select(*DETAIL_COLUMNS)


def clean_detail_rows(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned detail rows, computed without writing (one per registry row)."""
    landed = land_details(read_table(spark, root, "id_registry"), read_table(spark, root, "detail_responses"))
    return expand(cleaned_records(landed), "registry_rows").select(*DETAIL_COLUMNS)


def incomplete_detail_drop(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned detail rows with no NULL or NaN in any top-level column."""
    return drop_incomplete_rows(clean_detail_rows(spark, root))


def collection_entries(spark: SparkSession, root: str) -> DataFrame:
    """One key-value row per entry of each cleaned detail row's collection map."""
    return map_entries_rows(clean_detail_rows(spark, root), schemas.DETAIL_MAP_COLUMN, ["id"])


def detail_records_typed(spark: SparkSession, root: str) -> DataFrame:
    """Every status-200 detail response parsed with the declared detail schema; no defaults."""
    responses = read_table(spark, root, "detail_responses").where(F.col("status") == 200)
    return typed_fields(parsed(responses), ("request_id", "id"))


def detail_records_inferred(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Land the status-200 detail bodies as JSON text and read them with an inferred schema."""
    folder = folder or fresh_folder(spark, "details-inferred")
    responses = read_table(spark, root, "detail_responses").where(F.col("status") == 200)
    return ingest_inferred(spark, responses, folder)


def detail_refetch_ids(spark: SparkSession, root: str) -> DataFrame:
    """Registered ids whose latest lookup is missing, failed or unparseable."""
    landed = parsed(
        land_details(read_table(spark, root, "id_registry"), read_table(spark, root, "detail_responses")),
        fields=[],
    )
    return landed.where(~F.coalesce(F.col("good"), F.lit(False))).select(
        "id", F.col("status").alias("last_status"), F.col("fetched_at").alias("last_fetched_at")
    )


def detail_request_urls(spark: SparkSession, root: str, base: str = "https://api.example.test/3") -> DataFrame:
    """The details request URL of every registered id; credentials are added by the transport."""
    ids = read_table(spark, root, "id_registry").where(F.col("id").isNotNull()).select("id").distinct()
    return ids.select("id", F.concat(F.lit(base.rstrip("/") + "/movie/"), F.col("id").cast("string")).alias("url"))


def current_good_details(responses: DataFrame) -> DataFrame:
    """Per id, the latest response among parseable 200s, typed and cleaned, with its fetch time."""
    # Only "is it a JSON object" is needed to choose; the winner is parsed in full afterwards.
    good = parsed(responses.where(F.col("status") == 200), fields=[]).where("good")
    latest = latest_per_key(good.drop("_d", "good"), ["id"], LATEST_ORDER, ["status", "body"])
    return clean_details(typed_fields(parsed(latest), ("id", "fetched_at")))


def details_current(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Upsert each movie's latest successful details, cleaned, into a details table keyed by id."""
    current = current_good_details(read_table(spark, root, "detail_responses"))
    keyed = KeyedTable(spark, table or fresh_folder(spark, "details-current"), ["id"], current.schema)
    keyed.upsert(current)
    return keyed.read()


def latest_good_bodies(spark: SparkSession, root: str, fields: list[str] | None = None) -> DataFrame:
    """Per distinct id, its latest response overall, kept only when it is a parseable 200; typed.

    ``fields`` limits parsing to the detail fields the caller uses.
    """
    latest = parsed(latest_responses(read_table(spark, root, "detail_responses")), fields)
    return typed_fields(latest.where("good"), ("id",), fields)
