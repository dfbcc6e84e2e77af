"""Column expressions: JSON bodies, text, dates, URLs.

All of them are built from Spark's own expressions so they stay inside
whole-stage code generation; only case folding needs Python, as an Arrow UDF.
"""

from marquee.functions.dates import parse_iso_date, registry_date, stamp_date
from marquee.functions.json import json_object, status_message

__all__ = [
    "json_object",
    "parse_iso_date",
    "registry_date",
    "stamp_date",
    "status_message",
]
