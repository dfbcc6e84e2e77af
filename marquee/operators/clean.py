"""Cleaning: deduplication, required fields, type-driven and per-column defaults."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.dates import parse_iso_date


def dedup_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct: NULLs compare equal, array element order matters.

    Identical rows are combined on the map side before the shuffle, so a row
    repeated a billion times costs one shuffled record per partition.
    """
    return df.dropDuplicates()


def drop_missing_required(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL; empty strings stay."""
    return df.dropna(subset=list(cols))


def _is_missing(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def incomplete(df: DataFrame) -> Column:
    """Whether a row has a NULL or NaN in any top-level column of ``df``.

    NULLs nested inside arrays, structs or maps do not count.
    """
    any_missing = F.lit(False)
    for field in df.schema.fields:
        any_missing = any_missing | _is_missing(field)
    return any_missing


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Keep rows with no NULL and no NaN in any top-level column."""
    return df.where(~incomplete(df))


def fill_by_type(df: DataFrame) -> DataFrame:
    """Fill NULLs by column type: text ``''``, float and double ``0.0`` (NaN too), int and bigint ``0``.

    A negative zero becomes ``0.0``, as grouping makes it, so that rows come out alike
    also where Spark leaves out a deduplication that a later step makes needless.

    Booleans, arrays, maps, structs, dates, small ints and decimals keep NULL.
    """
    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.coalesce(c, F.lit(""))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            zero = F.lit(0.0).cast(f.dataType)
            c = F.when(c.isNull() | F.isnan(c), zero).otherwise(c + zero)
        elif isinstance(f.dataType, (T.IntegerType, T.LongType)):
            c = F.coalesce(c, F.lit(0).cast(f.dataType))
        exprs.append(c.alias(f.name))
    return df.select(*exprs)


def fill_text_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace NULL (not empty) text in the named columns with fixed defaults."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def fill_numeric_zero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NULL becomes zero of the column's type; NaN stays NaN."""
    types = dict(df.dtypes)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(types[c])) for c in cols})


def fill_boolean_false(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NULL becomes ``false``."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(False)) for c in cols})


def fill_empty_arrays(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NULL becomes an empty array of the column's element type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.array().cast(types[c])) for c in cols}
    )


def fill_default_map(df: DataFrame, col: str, keys: Sequence[str]) -> DataFrame:
    """A NULL map becomes ``{key: NULL, ...}``, typed like the column (not an empty map)."""
    map_type = df.schema[col].dataType
    default = F.create_map(*[x for k in keys for x in (F.lit(k), F.lit(None))]).cast(map_type)
    return df.withColumn(col, F.coalesce(F.col(col), default))


def fill_date_sentinel(df: DataFrame, col: str, sentinel: str) -> DataFrame:
    """A NULL date text becomes ``sentinel``; other text is kept unparsed."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(sentinel)))


def parse_release_date(df: DataFrame, col: str = "release_date") -> DataFrame:
    """Parse ``yyyy-MM-dd`` text to DATE; empty or junk text becomes NULL and the row stays."""
    return df.withColumn(col, parse_iso_date(col))


def derive_year_month(df: DataFrame, col: str = "release_date") -> DataFrame:
    """Add ``release_year`` and ``release_month`` from a DATE column."""
    return df.withColumns({"release_year": F.year(col), "release_month": F.month(col)})
