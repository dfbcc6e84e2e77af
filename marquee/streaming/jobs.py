"""Continuous versions of the catalogue jobs.

Each job reads a landed table as a stream of Parquet files, keeps its running
result in Spark's state store (an aggregation in update mode; continuous silver
keeps it in its own tables), and upserts the
changed keys of every micro-batch into a keyed table.  The micro-batch id is
the table version written, so a batch retried after a failure rewrites the
same version instead of applying twice; a restarted job resumes from its
checkpoint.  The aggregations are order-insensitive maxima and minima, so
arrival order, batch boundaries and rows landed twice do not change results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.functions.dates import parse_iso_date, registry_date
from marquee.functions.json import json_object
from marquee.plans.search import latest_lookups, with_results
from marquee.plans.silver import clean_movies
from marquee.sinks.files import read_newest, write_version
from marquee.sinks.keyed import KeyedTable
from marquee.sinks.versioned import PartitionVersions
from marquee.sources.files import stream_table
from marquee.workspace import fresh_folder, materialize

#: Upserts after which a finished run writes a keyed table out whole.
COMPACT_AFTER = 20
VOTES = T.StructType([T.StructField("vote_count", T.LongType()), T.StructField("popularity", T.DoubleType())])


def run_into(
    changes: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    after_batch: Callable[[int], None] | None = None,
) -> None:
    """Process everything available, upserting each micro-batch's changed rows into ``table``."""

    def upsert(batch: DataFrame, epoch: int) -> None:
        table.upsert(batch, version=epoch)
        if after_batch is not None:
            after_batch(epoch)

    query = (
        changes.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    table.compact(COMPACT_AFTER)


def _table_schema(df: DataFrame) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType) for f in df.schema.fields])


def latest_details_stream(stream: DataFrame) -> DataFrame:
    """Per id, the latest parseable 200 response's fetch time, request id, votes and popularity."""
    fields, is_object = json_object("body", VOTES)
    good = stream.where((F.col("status") == 200) & is_object).select(
        "id", "fetched_at", "request_id", fields["vote_count"].alias("vote_count"), fields["popularity"].alias("popularity")
    )
    best = F.max(F.struct("fetched_at", "request_id", "vote_count", "popularity")).alias("_b")
    return good.groupBy("id").agg(best).select("id", "_b.*")


def detail_stream_latest(
    spark: SparkSession, root: str, folder: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream detail responses into a table of each movie's latest successful details, keyed by id."""
    folder = folder or fresh_folder(spark, "detail-stream")
    changes = latest_details_stream(stream_table(spark, root, "detail_responses", files_per_batch))
    table = KeyedTable(spark, f"{folder}/latest", ["id"], _table_schema(changes))
    run_into(changes, table, f"{folder}/_checkpoint")
    return table.read()


def status_counts_stream(stream: DataFrame) -> DataFrame:
    """Responses per hour of ``fetched_at`` and status; a request id seen before is ignored."""
    fresh = stream.dropDuplicates(["request_id"])
    hourly = fresh.groupBy(F.window("fetched_at", "1 hour").alias("w"), "status").agg(
        F.count(F.lit(1)).alias("responses")
    )
    return hourly.select(F.col("w.start").alias("window_start"), "status", "responses")


def detail_stream_status_counts(
    spark: SparkSession, root: str, folder: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream detail responses into hourly counts per status; no row is dropped as late."""
    folder = folder or fresh_folder(spark, "status-stream")
    changes = status_counts_stream(stream_table(spark, root, "detail_responses", files_per_batch))
    table = KeyedTable(spark, f"{folder}/counts", ["window_start", "status"], _table_schema(changes))
    run_into(changes, table, f"{folder}/_checkpoint")
    return table.read()


def first_registrations_stream(stream: DataFrame) -> DataFrame:
    """Per (name, year), the earliest registration date and the smallest doc id of that date.

    Rows whose date does not parse sort after every dated row.
    """
    day = registry_date("execution_date")
    first = F.min(F.struct(day.isNull().alias("undated"), day.alias("first_date"), F.col("doc_id"))).alias("_f")
    return stream.groupBy("name", "year").agg(first).select("name", "year", "_f.first_date", "_f.doc_id")


def name_registry_stream_dedup(
    spark: SparkSession, root: str, folder: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream registry documents into one first registration per (name, year)."""
    folder = folder or fresh_folder(spark, "registry-stream")
    changes = first_registrations_stream(stream_table(spark, root, "name_registry", files_per_batch))
    table = KeyedTable(spark, f"{folder}/first", ["name", "year"], _table_schema(changes))
    run_into(changes, table, f"{folder}/_checkpoint")
    return table.read()


LOOKUP_KEY = ["crawl_date", "query"]
#: Sub-parts per release month for continuous silver.  More of them make smaller
#: rewrites if micro-batches hold few rows; large ones touch all of a month's anyway,
#: and each costs files of its own.
ROW_BUCKETS = 1
BUCKETS = T.StructType([T.StructField("row_buckets", T.IntegerType())])


def row_part(buckets: int = ROW_BUCKETS) -> Column:
    """The silver part of a raw result row: its release month and a hash of the whole raw row.

    Identical rows always share a part, so each part can be deduplicated and
    cleaned on its own; the hash spreads one busy month over many parts.
    """
    day = parse_iso_date("release_date")
    month = F.coalesce(F.year(day) * 100 + F.month(day), F.lit(-1))
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in schemas.MOVIE_FIELDS]), F.lit(buckets))
    return (month * buckets + bucket).cast("int")


def same_lookup(left: DataFrame, right: DataFrame) -> Column:
    """Rows of one lookup; a missing date or name equals another missing one."""
    same = [left[c].eqNullSafe(right[c]) for c in LOOKUP_KEY]
    return same[0] & same[1]


def newer_answers(batch: DataFrame, known: DataFrame) -> DataFrame:
    """Each lookup's latest response of the batch, if it is newer than the one ``known`` of it.

    Responses of one lookup with the same time and request id are taken to be copies.
    """
    latest = latest_lookups(batch)
    joined = latest.join(known, same_lookup(latest, known), "left")
    newer = F.struct(latest["fetched_at"], latest["request_id"]) > F.struct(known["fetched_at"], known["request_id"])
    # A lookup not known yet has no parts; one whose answer held nothing has an empty list.
    return joined.where(known["parts"].isNull() | newer).select(*[latest[c] for c in latest.columns])


def movie_rows(lookups: DataFrame, buckets: int = ROW_BUCKETS) -> DataFrame:
    """Raw result rows of answered lookups, keyed by lookup, with their silver part.

    Rows without title or release date never reach silver and are left out.
    """
    answered = with_results(lookups).where("answered")
    rows = answered.select(*LOOKUP_KEY, F.explode("results").alias("m")).select(*LOOKUP_KEY, "m.*")
    rows = rows.where(F.col("title").isNotNull() & F.col("release_date").isNotNull())
    return rows.withColumn("part", row_part(buckets))


def search_stream_silver(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    files_per_batch: int | None = None,
    row_buckets: int = ROW_BUCKETS,
) -> DataFrame:
    """Keep silver current from the stream of raw search responses, rewriting only touched parts.

    Silver rows of one release month never interact with another month's
    (deduplication is by whole row), so each micro-batch rebuilds just the
    parts that the changed lookups' old and new results fall in:

    1. answers newer than those in the lookup table are exploded into raw rows
       with their parts;
    2. the parts the same lookups occupied before come from the lookup table;
    3. those parts of the raw-row store are rewritten without the changed
       lookups' old rows and with their new ones;
    4. the same parts of silver are rebuilt from the store;
    5. the lookup table records each changed lookup's new parts.

    The lookup table is the job's only memory of past answers, so no bodies are
    kept in a state store.
    Every write is versioned by the micro-batch id, so a retried batch redoes
    the same versions and a restarted stream resumes from its checkpoint.
    """
    folder = folder or fresh_folder(spark, "search-stream")
    responses = stream_table(spark, root, "search_responses", files_per_batch)
    row_schema = T.StructType(
        [T.StructField("crawl_date", T.DateType()), T.StructField("query", T.StringType())] + list(schemas.MOVIE.fields)
    )
    lookup_schema = T.StructType(
        [
            T.StructField("crawl_date", T.DateType()),
            T.StructField("query", T.StringType()),
            T.StructField("fetched_at", T.TimestampNTZType()),
            T.StructField("request_id", T.LongType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("parts", T.ArrayType(T.IntegerType())),
        ]
    )
    # Stored rows stay in the parts they were dealt to, so a folder keeps the number it began with.
    known = read_newest(spark, f"{folder}/row_buckets", BUCKETS).first()
    if known is None:
        write_version(spark.createDataFrame([(row_buckets,)], BUCKETS), f"{folder}/row_buckets")
    else:
        row_buckets = known.row_buckets
    lookups = KeyedTable(spark, f"{folder}/lookups", LOOKUP_KEY, lookup_schema)
    store = PartitionVersions(spark, f"{folder}/rows", row_schema)
    silver = PartitionVersions(spark, f"{folder}/silver", schemas.SILVER)

    def apply(batch: DataFrame, epoch: int) -> None:
        before = materialize(lookups.lookup(batch.select(*LOOKUP_KEY), before=epoch))
        batch = materialize(newer_answers(batch, before))
        fresh = materialize(movie_rows(batch, row_buckets))
        keys = batch.select(*LOOKUP_KEY)
        before = before.join(keys, same_lookup(before, keys), "left_semi")
        # Part numbers are bounded by release months times ROW_BUCKETS.
        old_parts = {r[0] for r in before.select(F.explode("parts")).distinct().collect()}
        new_parts = {r[0] for r in fresh.select("part").distinct().collect()}
        touched = old_parts | new_parts
        if touched:
            kept = store.read(parts=touched, before=epoch)
            kept = kept.join(keys, same_lookup(kept, keys), "left_anti")
            rows = materialize(kept.withColumn("part", row_part(row_buckets)).unionByName(fresh))
            store.write(rows, F.col("part"), touched, epoch)
            rebuilt = clean_movies(rows.drop(*LOOKUP_KEY), keep=("part",))
            silver.write(rebuilt, F.col("part"), touched, epoch)
        parts = fresh.groupBy(*LOOKUP_KEY).agg(F.collect_set("part").alias("parts"))
        update = batch.join(parts, same_lookup(batch, parts), "left").select(
            *[batch[c] for c in (*LOOKUP_KEY, "fetched_at", "request_id", "status")],
            F.coalesce("parts", F.array().cast("array<int>")).alias("parts"),
        )
        lookups.upsert(update, version=epoch)

    query = (
        responses.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    lookups.compact(COMPACT_AFTER)
    return silver.read().select(*schemas.SILVER_FIELDS)
