"""Tables kept current by key, upserted one version at a time.

Parquet files cannot be updated in place.  A keyed table writes each upsert as
it comes, so an upsert costs the size of its batch and not of the table::

    <path>/version=N/attempt=A/part-*.parquet        the rows of one upsert
    <path>/version=N/attempt=A-whole/part-*.parquet  the whole table as of N

A reader takes each key's row of the newest version, starting from the last
whole table.  ``compact`` writes one, which keeps reads short.  Each attempt at
a version has its own folder and the newest complete one counts, so a retried
micro-batch neither deletes anything nor applies a batch twice.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sinks.files import path_exists

_WHOLE = "-whole"


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema

    def attempts(self) -> dict[int, str]:
        """Each version with a complete attempt, and the folder of its newest one."""
        if not path_exists(self.spark, self.path):
            return {}
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found: dict[int, str] = {}
        for done in fs.globStatus(jvm.org.apache.hadoop.fs.Path(root, "version=*/attempt=*/_SUCCESS")):
            attempt = done.getPath().getParent()
            version = int(attempt.getParent().getName().split("=", 1)[1])
            folder = f"{self.path}/{attempt.getParent().getName()}/{attempt.getName()}"
            found[version] = max(folder, found.get(version, ""))
        return found

    def versions(self) -> list[int]:
        return sorted(self.attempts())

    def _changes(self, before: int | None) -> list[str]:
        """Folders a reader needs, oldest first: the last whole table and the upserts since."""
        folders = [a for v, a in sorted(self.attempts().items()) if before is None or v < before]
        whole = [i for i, folder in enumerate(folders) if folder.endswith(_WHOLE)]
        return folders[whole[-1] :] if whole else folders

    def _current(self, folders: list[str], only: DataFrame | None = None) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType([*self.schema.fields, T.StructField("version", T.IntegerType())])
        rows = self.spark.read.schema(stored).option("basePath", self.path).parquet(*folders)
        if only is not None:
            wanted = only.select(*[F.col(k).alias(f"_k_{k}") for k in self.keys]).distinct()
            match = F.lit(True)
            for k in self.keys:
                match = match & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
            rows = rows.join(wanted, match, "left_semi")
        names = self.schema.fieldNames()
        if len(folders) == 1:
            return rows.select(*names)
        others = [F.col(c) for c in names if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*others), "version").alias("_row"))
        return newest.select(*[c if c in self.keys else F.col("_row")[c].alias(c) for c in names])

    def read(self, version: int | None = None) -> DataFrame:
        """The table as of ``version`` (default: newest); empty before the first upsert."""
        return self._current(self._changes(None if version is None else version + 1))

    def lookup(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Rows whose key is among ``keys``, as of the versions below ``before``."""
        return self._current(self._changes(before), keys)

    def _write(self, rows: DataFrame, version: int, ending: str = "") -> None:
        attempt = f"{self.path}/version={version}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}{ending}"
        rows.select(*self.schema.fieldNames()).hint("rebalance").write.parquet(attempt)

    def upsert(self, batch: DataFrame, version: int | None = None) -> int:
        """Replace rows of the batch's keys and add new keys, as version ``version``.

        The batch has one row per key; only its rows are written.
        """
        if version is None:
            version = max(self.versions(), default=-1) + 1
        self._write(batch, version)
        return version

    def compact(self, after: int = 1) -> bool:
        """Write the whole table as of its newest version, if ``after`` upserts or more came since the last time."""
        folders = self._changes(None)
        since = sum(not folder.endswith(_WHOLE) for folder in folders)
        if since < max(after, 1):
            return False
        self._write(self._current(folders), max(self.versions()), _WHOLE)
        return True
