"""Fetching answers from a web service, spread over executors, landed once.

Fetching is a side effect: a lazy plan that fetches would fetch again on every
action and every task retry.  So a fetch runs once, straight into a landed
table, and every later step reads what was landed.  The caller supplies the
transport (a function from URL to ``(status, body)``) and any credentials stay
inside it, never in a column.  The distinct keys are spread over
``concurrency`` tasks, which is also the number of requests in flight.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.shipping import ship_by_value

Transport = Callable[[str], tuple[int, str | None]]

FETCHED = "url STRING, status INT, fetched_at TIMESTAMP_NTZ, body STRING"


class FailedFetch(RuntimeError):
    """A fetch that must succeed answered with another status than 200."""


def fetch_urls(urls: DataFrame, transport: Transport, concurrency: int = 8, url: str = "url") -> DataFrame:
    """``(url, status, fetched_at, body)`` for every distinct URL, fetched inside tasks.

    Land the result (write it) before using it: reading it twice would fetch twice.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for target in batch[url]:
                status, body = transport(target)
                rows.append((target, int(status), datetime.datetime.now(datetime.UTC).replace(tzinfo=None), body))
            yield pd.DataFrame(rows, columns=["url", "status", "fetched_at", "body"])

    distinct = urls.select(F.col(url).alias("url")).where(F.col("url").isNotNull()).distinct()
    return distinct.repartition(concurrency).mapInPandas(fetch, FETCHED)


def land_fetches(urls: DataFrame, transport: Transport, path: str, concurrency: int = 8, mode: str = "append") -> DataFrame:
    """Fetch every distinct URL once and land the answers at ``path``; returns the landed table."""
    fetch_urls(urls, transport, concurrency).write.mode(mode).parquet(path)
    return urls.sparkSession.read.parquet(path)


def require_success(landed: DataFrame, what: str) -> None:
    """Fail when any landed answer is not a 200 (the strict policy of listing and search batches)."""
    bad = landed.where(F.col("status") != 200).select("url", "status").limit(5).collect()
    if bad:
        raise FailedFetch(f"{what}: {[tuple(r) for r in bad]}")


ship_by_value(__name__)
