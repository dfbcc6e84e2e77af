"""Registry operators: finding keys not seen before and stamping a batch with its date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import stamp_date


def new_keys_anti_join(batch: DataFrame, seen: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose ``keys`` tuple the ``seen`` rows do not hold; NULL matches NULL.

    Exact and case-sensitive; repeats within the batch survive.  ``seen`` is
    reduced to its distinct keys first, so a registry holding one key a
    billion times contributes one row per partition to the shuffle.
    """
    known = seen.select(*[F.col(k).alias(f"_seen_{k}") for k in keys]).distinct()
    match = None
    for k in keys:
        term = batch[k].eqNullSafe(known[f"_seen_{k}"])
        match = term if match is None else match & term
    return batch.join(known, match, "left_anti")


def stamp_batch(df: DataFrame, crawl_date: str | Column) -> DataFrame:
    """Add the crawl date as ``dd-MM-yyyy`` text (``execution_date``) and its year as text (``year``)."""
    day = F.lit(crawl_date).cast("date") if isinstance(crawl_date, str) else crawl_date
    return df.withColumns({"execution_date": stamp_date(day), "year": F.date_format(day, "yyyy")})
