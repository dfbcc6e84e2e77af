"""Latest record per key, computed as an aggregation.

Raw responses are append-only: the same key is looked up again and again and
the latest answer decides.  A window ``row_number()`` would sort every row of a
key inside one task, and one popular movie may own a third of all rows.  Taking
``max`` of a struct whose leading fields are the ordering instead lets Spark
combine partial maxima on the map side before the shuffle, so a hot key costs
no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple, with its ``payload``.

    Ties on ``order`` are broken by the payload itself, so the result does not
    depend on partitioning or arrival order.  ``where`` restricts the candidate
    rows before the choice.
    """
    rows = df if where is None else df.where(where)
    fields = [c for c in [*order, *payload] if c not in keys]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields])


def distinct_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows landed twice: rows that agree on ``keys`` are promised to be copies."""
    return df.dropDuplicates(list(keys))
