"""Reshaping: exploding result arrays, flattening structs, naming and projecting columns."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_results(df: DataFrame, col: str, alias: str = "item", position: str | None = None) -> DataFrame:
    """One row per element of array ``col``; NULL and empty arrays give no row.

    With ``position`` the element's 1-based index is kept under that name.
    Other columns are carried along.
    """
    others = [c for c in df.columns if c != col]
    if position is None:
        return df.select(*others, F.explode(col).alias(alias))
    return df.select(*others, F.posexplode(col).alias("_pos", alias)).select(
        *others, (F.col("_pos") + 1).cast("int").alias(position), alias
    )


def flatten_struct(df: DataFrame, col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Promote a struct's fields to top-level columns, dropping all but ``keep``."""
    return df.select(*keep, f"{col}.*")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip, lower-case and turn each space into ``_`` in top-level names.

    Two columns that end up with the same name are an error rather than a
    silent loss.
    """
    names = [re.sub(" ", "_", c.strip().lower()) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalise to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def project(df: DataFrame, columns: Sequence[str], types: dict[str, str] | None = None) -> DataFrame:
    """Select ``columns`` in order, casting those named in ``types``."""
    types = types or {}
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in columns])


def map_entries_rows(df: DataFrame, col: str, keep: Sequence[str]) -> DataFrame:
    """One ``(key, value)`` row per entry of map ``col``, carrying ``keep``."""
    return df.select(*keep, F.explode(col).alias("key", "value"))
