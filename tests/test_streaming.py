"""Streaming jobs equal their batch counterparts whatever the file split, and resume from checkpoints."""

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee.plans.search import silver_from_search_responses
from marquee.sources.files import read_table
from marquee.streaming.jobs import (
    detail_stream_latest,
    detail_stream_status_counts,
    name_registry_stream_dedup,
    search_stream_silver,
)
from rows import frame_rows


def split_into_files(spark, root, name, parts, extra=None):
    """Copy a table into a folder of several files, shuffled, optionally with extra rows."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = read_table(spark, root, name)
    if extra is not None:
        df = df.unionByName(extra)
    df.orderBy(F.rand(7)).repartition(parts).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_latest_details_stream_resumes_without_double_applying(spark, sf001):
    root = split_into_files(spark, sf001, "detail_responses", 3)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/job"
    first = frame_rows(detail_stream_latest(spark, root, folder=out, files_per_batch=1))
    again = frame_rows(detail_stream_latest(spark, root, folder=out, files_per_batch=1))
    single = frame_rows(detail_stream_latest(spark, sf001))
    assert first == again == single


def test_status_counts_ignore_rows_landed_twice(spark, sf001):
    copies = read_table(spark, sf001, "detail_responses").limit(50)
    root = split_into_files(spark, sf001, "detail_responses", 4, extra=copies)
    streamed = frame_rows(detail_stream_status_counts(spark, root, files_per_batch=1))
    assert streamed == frame_rows(detail_stream_status_counts(spark, sf001))


def test_registry_stream_matches_single_pass(spark, sf001):
    root = split_into_files(spark, sf001, "name_registry", 3)
    assert frame_rows(name_registry_stream_dedup(spark, root, files_per_batch=1)) == frame_rows(name_registry_stream_dedup(spark, sf001))


def test_search_stream_silver_equals_batch_silver(spark, sf001):
    root = split_into_files(spark, sf001, "search_responses", 3)
    assert frame_rows(search_stream_silver(spark, root, files_per_batch=1)) == frame_rows(silver_from_search_responses(spark, sf001))


def test_restart_picks_up_new_files_without_double_counting(spark, sf001):
    responses = read_table(spark, sf001, "detail_responses")
    first, second = responses.randomSplit([0.5, 0.5], seed=3)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = f"{root}/detail_responses.parquet"
    first.write.parquet(table)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/job"
    detail_stream_status_counts(spark, root, folder=out, files_per_batch=1)
    # The second landing repeats some rows of the first (landed twice).
    second.unionByName(first.limit(40)).write.mode("append").parquet(table)
    resumed = frame_rows(detail_stream_status_counts(spark, root, folder=out, files_per_batch=1))
    assert resumed == frame_rows(detail_stream_status_counts(spark, sf001))


def test_search_silver_restart_drops_rows_of_superseded_answers(spark, sf001):
    responses = read_table(spark, sf001, "search_responses")
    ordered = responses.withColumn("_late", F.col("fetched_at") > F.lit("2024-10-01").cast("timestamp_ntz"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = f"{root}/search_responses.parquet"
    ordered.where(~F.col("_late")).drop("_late").write.parquet(table)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/job"
    search_stream_silver(spark, root, folder=out, files_per_batch=1)
    ordered.where("_late").drop("_late").write.mode("append").parquet(table)
    # Another number of parts than the folder began with must not lose or repeat rows.
    resumed = frame_rows(search_stream_silver(spark, root, folder=out, files_per_batch=1, row_buckets=5))
    assert resumed == frame_rows(silver_from_search_responses(spark, sf001))


def test_search_silver_in_any_arrival_order_with_missing_names(spark, sf0001):
    responses = read_table(spark, sf0001, "search_responses")
    some = responses.limit(60).withColumn("query", F.lit(None).cast("string"))
    copies = responses.limit(40)
    root = split_into_files(spark, sf0001, "search_responses", 5, extra=some.unionByName(copies))
    assert frame_rows(search_stream_silver(spark, root, files_per_batch=1)) == frame_rows(silver_from_search_responses(spark, root))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (detail_stream_status_counts, "detail_responses"),
        (detail_stream_latest, "detail_responses"),
        (name_registry_stream_dedup, "name_registry"),
        (search_stream_silver, "search_responses"),
    ],
)
def test_small_files_share_a_micro_batch(spark, sf0001, job, table):
    root = split_into_files(spark, sf0001, table, 5)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/job"
    assert frame_rows(job(spark, root, folder=out)) == frame_rows(job(spark, sf0001))
    assert len(glob.glob(f"{out}/_checkpoint/commits/[0-9]*")) == 1
