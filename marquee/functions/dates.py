"""Date expressions for release dates and registry stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Registry documents stamp their registration date as day-month-year text.
REGISTRY_DATE_FORMAT = "dd-MM-yyyy"


def parse_iso_date(col: Column | str) -> Column:
    """``yyyy-MM-dd`` text naming a real calendar day as a DATE, anything else NULL.

    Empty text, single-digit months, impossible days and trailing junk all give
    NULL without failing the job (ANSI mode stays on).
    """
    col = F.col(col) if isinstance(col, str) else col
    # The text is named only once, so that Spark can merge this step with those around it.
    well_formed = F.get(F.regexp_extract_all(col, F.lit(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.lit(0)), F.lit(0))
    return F.try_to_date(well_formed, "yyyy-MM-dd")


def registry_date(col: Column | str) -> Column:
    """A registry's ``dd-MM-yyyy`` text as a DATE (NULL when malformed)."""
    col = F.col(col) if isinstance(col, str) else col
    well_formed = col.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$")
    return F.when(well_formed, F.try_to_date(col, REGISTRY_DATE_FORMAT))


def stamp_date(col: Column | str) -> Column:
    """A DATE written the way registries stamp it: ``dd-MM-yyyy``."""
    col = F.col(col) if isinstance(col, str) else col
    return F.date_format(col, REGISTRY_DATE_FORMAT)
