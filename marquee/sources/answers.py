"""Asking a service for many things, with every answer landed once and for good.

A crawl may ask for millions of pages over days, and executors are lost on the way.
So requests go out in rounds of small tasks, each task's answers are in the log as soon
as it ends, and whoever starts again asks only for what the log doesn't hold.  Answers
that say "later" are asked for again when their waiting time is over.

A service is a function from requests to answers, both DataFrames: it adds ``status``
and ``body`` to the requests' columns.  :func:`web_service` makes one from a transport.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.shipping import ship_by_value
from marquee.sinks.files import path_exists
from marquee.sources.fetch import Transport
from marquee.workspace import materialize

Service = Callable[[DataFrame], DataFrame]

#: Answers that ask to come back later: too many requests, and errors that pass.
LATER = (429, 500, 502, 503, 504)
_ANSWER = "status INT, body STRING"


def web_service(transport: Transport, url: Column) -> Service:
    """A service that asks for each request's ``url`` inside the task that holds the request."""

    def ask(requests: DataFrame) -> DataFrame:
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in requests.schema.fields)

        def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                answers = [transport(target) for target in batch.pop("_url")]
                yield batch.assign(status=[int(status) for status, _ in answers], body=[body for _, body in answers])

        return requests.withColumn("_url", url).mapInPandas(fetch, f"{fields}, {_ANSWER}")

    return ask


class AnswerLog:
    """All attempts at requests known by ``keys`` (an SQL schema), in one folder.

    ``later`` are the statuses to ask again for, up to ``tries`` times; the wait before
    the second try is ``wait`` seconds, and twice the last one before each further.
    """

    def __init__(self, spark: SparkSession, path: str, keys: str, later: Sequence[int] = LATER, tries: int = 5, wait: float = 60):
        self.spark, self.path, self.later, self.tries, self.wait = spark, path, list(later), tries, wait
        self.schema = f"{keys}, {_ANSWER}, try INT, asked_at DOUBLE"
        self.keys = spark.createDataFrame([], keys).columns

    def attempts(self) -> DataFrame:
        """The last attempt at every request so far."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        logged = self.spark.read.schema(self.schema).parquet(self.path)
        # A task that was lost after it had landed its answers has landed them twice.
        last = F.row_number().over(Window.partitionBy(*self.keys).orderBy(F.desc("try"), "asked_at", "status", "body"))
        return logged.withColumn("_last", last).where("_last = 1").drop("_last")

    def _waiting(self) -> Column:
        return F.col("status").isin(self.later) & (F.col("try") < self.tries)

    def answers(self) -> DataFrame:
        """Keys, status and body of every request that will not be asked again."""
        return self.attempts().where(~self._waiting()).select(*self.keys, "status", "body")

    def due(self, wanted: DataFrame, now: float) -> DataFrame:
        """Distinct ``wanted`` keys to ask for now, each with the number of this ``try``."""
        tried = self.attempts().select(
            *self.keys, "try", (self._waiting() & (F.col("asked_at") + self.wait * F.pow(F.lit(2.0), F.col("try") - 1) <= now)).alias("_again")
        )
        known = wanted.select(*self.keys).distinct().join(tried, self.keys, "left")
        return known.where(F.col("try").isNull() | F.col("_again")).select(*self.keys, (F.coalesce("try", F.lit(0)) + 1).alias("try"))

    def ask(self, wanted: DataFrame, service: Service, tasks: int = 8, per_task: int = 10_000) -> int:
        """Ask for everything that is due, and land the answers; returns the number of requests.

        ``tasks`` requests are under way at a time; a lost task costs at most its ``per_task``.
        """
        now = time.time()
        due = materialize(self.due(wanted, now))
        count = due.count()
        rounds = -(-count // (tasks * per_task))
        for number in range(rounds):
            part = due.where(F.pmod(F.xxhash64(*self.keys), F.lit(rounds)) == number).repartition(tasks, *self.keys)
            answers = service(part).select(*self.keys, "status", "body", "try", F.lit(now).alias("asked_at"))
            # With this committer a task's answers stay, whatever becomes of the others.
            answers.write.option("mapreduce.fileoutputcommitter.algorithm.version", "2").mode("append").parquet(self.path)
        return count

    def ask_until_answered(self, wanted: DataFrame, service: Service, **options: int) -> None:
        """Ask again, with the waits between, until every request has its last answer."""
        self.ask(wanted, service, **options)
        while self.later:
            open_requests = self.attempts().where(self._waiting()).join(wanted, self.keys, "left_semi")
            soonest = open_requests.agg(F.min(F.col("asked_at") + self.wait * F.pow(F.lit(2.0), F.col("try") - 1))).first()[0]
            if soonest is None:
                return
            time.sleep(max(soonest - time.time(), 0))
            self.ask(wanted, service, **options)


ship_by_value(__name__)
