"""The schema of raw JSON records, kept from landing to landing.

Inferring a schema over all records again for every new landing costs more each day.
Here each landing is looked at once: the kinds of value found under each path are merged
with those stored, and a path gets a new row whenever its type appears or changes.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.shipping import ship_by_value
from marquee.sinks.files import append_collection, read_or_empty
from marquee.sources.files import read_table
from marquee.workspace import fresh_folder, materialize

#: One bit for each kind of value, so that kinds of several landings are merged by OR.
KINDS = {"string": 1, "boolean": 2, "object": 4, "array": 8, "bigint": 16, "double": 32}
_CHANGES = "path STRING, since DATE, type STRING, kinds INT"


def kind_of(value: object) -> str:
    """Kind of a parsed JSON value that is not NULL."""
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "bigint" if -(2**63) <= value < 2**63 else "double"
    return {str: "string", dict: "object", list: "array", float: "double"}[type(value)]


def found_kinds(record: dict) -> set[tuple[str, int]]:
    """Every path inside a record with the kind of each value there.

    Keys are joined by ``.``, and ``[]`` stands for a step into an array.
    """
    found, left = set(), [("", record)]
    while left:
        path, value = left.pop()
        inner = [(f"{path}.{key}" if path else key, item) for key, item in value.items()] if isinstance(value, dict) else [(f"{path}[]", item) for item in value]
        for place, item in inner:
            if item is not None:
                kind = kind_of(item)
                found.add((place, KINDS[kind]))
                if kind in ("object", "array"):
                    left.append((place, item))
    return found


def kinds_by_landing(records: DataFrame) -> DataFrame:
    """``(landing, path, kinds)`` over ``(landing, body)``; bodies that are no JSON objects are passed over."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[tuple[object, str], int] = {}
            for landing, body in zip(batch["landing"], batch["body"], strict=True):
                try:
                    record = json.loads(body)
                except (TypeError, ValueError, RecursionError):
                    continue
                for path, kind in found_kinds(record) if isinstance(record, dict) else ():
                    found[landing, path] = found.get((landing, path), 0) | kind
            yield pd.DataFrame([(*key, kinds) for key, kinds in found.items()], columns=["landing", "path", "kinds"])

    kinds = records.select("landing", "body").mapInPandas(scan, "landing DATE, path STRING, kinds INT")
    return kinds.groupBy("landing", "path").agg(F.bit_or("kinds").alias("kinds"))


def type_of(kinds: Column) -> Column:
    """Type of a path from its kinds: the only one, ``double`` for all numbers, else ``mixed``."""
    out = F.when(kinds == KINDS["bigint"] | KINDS["double"], "double")
    for name, bit in KINDS.items():
        out = out.when(kinds == bit, name)
    return out.otherwise("mixed")


class SchemaLog:
    """Types of all paths over time, and the landings they were taken from, in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def changes(self) -> DataFrame:
        """``(path, since, type, kinds)``, a row for each day on which a path's type was new or changed."""
        return read_or_empty(self.spark, f"{self.folder}/changes", _schema(self.spark, _CHANGES)).dropDuplicates(["path", "since"])

    def current(self) -> DataFrame:
        """The newest row of every path."""
        newest = F.max(F.struct("since", "type", "kinds")).alias("row")
        return self.changes().groupBy("path").agg(newest).select("path", "row.*")

    def take_in(self, records: DataFrame) -> None:
        """Merge the landings in ``(landing, body)`` that were not taken in before, in order of their days.

        Only bodies of new landings are read.  Landings are expected in order: a day
        before one already taken in adds to the schema from that later day on.
        """
        taken = read_or_empty(self.spark, f"{self.folder}/landings", _schema(self.spark, "landing DATE"))
        new_days = materialize(records.select("landing").distinct().join(taken, "landing", "left_anti"))
        days = sorted(r.landing for r in new_days.collect())
        if not days:
            return
        found = kinds_by_landing(records.where(F.col("landing").isin(days)))
        before = self.current().select("path", F.col("since").alias("landing"), "kinds", F.lit(True).alias("stored"))
        # One row per path and landing, however many records there are.
        so_far = Window.partitionBy("path").orderBy(F.col("stored").desc(), "landing")
        merged = before.unionByName(found.withColumn("stored", F.lit(False))).withColumn("kinds", F.bit_or("kinds").over(so_far))
        typed = merged.withColumn("type", type_of(F.col("kinds")))
        changed = typed.withColumn("last", F.lag("type").over(so_far)).where(~F.col("stored") & ~F.col("type").eqNullSafe(F.col("last")))
        since = F.greatest("landing", F.lit(taken.agg(F.max("landing")).first()[0]))
        append_collection(changed.select("path", since.alias("since"), "type", "kinds"), f"{self.folder}/changes")
        append_collection(new_days, f"{self.folder}/landings", pinned=True)


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def detail_schema_versions(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """When each field of the detail records appeared or changed its type, one landing being one day of fetches."""
    answers = read_table(spark, root, "detail_responses").where("status = 200")
    log = SchemaLog(spark, folder or fresh_folder(spark, "detail-schema"))
    log.take_in(answers.select(F.to_date("fetched_at").alias("landing"), "body"))
    return log.changes().select("path", "since", "type")


ship_by_value(__name__)
