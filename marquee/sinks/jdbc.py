"""SQL sinks and statements.

Credentials are arguments of the caller's connection properties; they never
enter a column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: Mapping[str, str] | None = None) -> None:
    """Write a frame to a SQL table; each partition writes over its own connection."""
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))


def write_jdbc_batched(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = 1000,
    mode: str = "append",
    properties: Mapping[str, str] | None = None,
    max_connections: int | None = None,
) -> None:
    """Insert by column name in batches of at most ``batch_size`` rows.

    Spark commits once per partition; ``max_connections`` caps how many
    partitions write at the same time, so a large frame cannot flood the
    database with connections.
    """
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    if max_connections:
        df = df.coalesce(max_connections)
    df.write.jdbc(url, table, mode=mode, properties=props)


def run_statement(spark: SparkSession, sql: str, params: Mapping[str, object] | None = None) -> DataFrame:
    """Run a parameterised statement for its effect, values bound as named parameters.

    Values never get pasted into the text: ``:name`` markers are bound by Spark's
    parser, so a value cannot change the statement.
    """
    return spark.sql(sql, args=dict(params or {}))
