"""Order-free, type-tolerant row comparison for query results."""

import datetime
import decimal
import math


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if f == 0:
            return 0.0
        return float(f"{f:.9g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted(((str(k), norm_value(x)) for k, x in v.items()), key=repr))
    if hasattr(v, "asDict"):
        return norm_value(v.asDict(recursive=True))
    return v


def normalize(rows, columns):
    return sorted((tuple(norm_value(r[c]) for c in columns) for r in rows), key=repr)


def frame_rows(df):
    return normalize([r.asDict(recursive=True) for r in df.collect()], df.columns)
