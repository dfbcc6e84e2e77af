"""SQL sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str] | None = None,
    where: Column | str | None = None,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 1,
) -> DataFrame:
    """Read chosen columns of a SQL table under an optional condition.

    The condition and the column list are pushed into the query the database
    runs.  With ``partition_column`` and ``bounds`` the read is split into
    ``partitions`` ranges read in parallel.
    """
    props = dict(properties or {})
    if partition_column and bounds:
        df = spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=bounds[0],
            upperBound=bounds[1],
            numPartitions=partitions,
            properties=props,
        )
    else:
        df = spark.read.jdbc(url, table, properties=props)
    if where is not None:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    return df
