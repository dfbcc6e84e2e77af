"""Reading JSON answer bodies stored as text.

Bodies arrive as the service sent them: objects, error objects, HTML, empty
objects, truncated text or NULL.  Fields are read by name with a declared
schema; a missing field or a value of the wrong JSON type reads as NULL, and
``NaN`` reads as NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CORRUPT = "_corrupt_record"
_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE"}
_EDGE = "__edge__"


def _alone(body: Column, fields: list[T.StructField]) -> tuple[Column, Column]:
    """``(object, clean)``: the body as the only item of a list, and whether all of it parsed.

    Inside a list, text before or after the object is an error; on its own the
    parser would stop at the end of the object and ignore the rest.  A marked item on
    either side shows that the body did not close the list itself.
    """
    item = T.StructType([*fields, T.StructField(_EDGE, T.IntegerType())])
    listed = T.StructType([T.StructField("items", T.ArrayType(item)), T.StructField(_CORRUPT, T.StringType())])
    first, last = (F.lit(text) for text in (f'{{"items":[{{"{_EDGE}":1}},', f',{{"{_EDGE}":2}}]}}'))
    parsed = F.from_json(F.concat(first, body, last), listed, _OPTIONS)
    items = [F.get(parsed["items"], F.lit(i)) for i in range(3)]
    only = F.when((F.size(parsed["items"]) == 3) & (items[0][_EDGE] == 1) & (items[2][_EDGE] == 2), items[1])
    return only, parsed[_CORRUPT].isNull()


def _with_open_text(kind: T.DataType) -> T.DataType:
    """The type with text read as VARIANT, which remembers what JSON type a value had."""
    if isinstance(kind, T.StringType):
        return T.VariantType()
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_with_open_text(kind.elementType), kind.containsNull)
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _with_open_text(f.dataType), f.nullable) for f in kind.fields])
    return kind


def _only_text(value: Column, kind: T.DataType) -> Column:
    """A value read with open text, where what was no JSON string becomes NULL."""
    if _with_open_text(kind) == kind:
        return value
    if isinstance(kind, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda item: _only_text(item, kind.elementType))
    fields = [_only_text(value[f.name], f.dataType).alias(f.name) for f in kind.fields]
    return F.when(value.isNotNull(), F.struct(*fields))


def json_object(body: Column | str, schema: T.StructType) -> tuple[Column, Column]:
    """Parse ``body`` with ``schema``.

    Returns ``(fields, is_object)``: ``fields`` is the parsed struct (NULL when
    the body is not a JSON object), ``is_object`` tells whether the body is a
    well-formed JSON object.  A body that parses cleanly is an object without a
    second look; only bodies with a parse problem are probed again, with a
    schema that cannot type-fail, to tell a wrong-typed field inside a good
    object from text that is not an object at all.
    """
    body = F.col(body) if isinstance(body, str) else body
    parsed, clean = _alone(body, list(_with_open_text(schema).fields))
    probed, well_formed = _alone(body, [T.StructField("__never_a_key__", T.StringType())])
    # Asked first and for every body, so that Spark parses once for this and for all fields.
    is_object = F.when(parsed.isNotNull() & clean, F.lit(True)).otherwise(probed.isNotNull() & well_formed)
    fields = F.when(is_object, F.struct(*[_only_text(parsed[f.name], f.dataType).alias(f.name) for f in schema.fields]))
    return fields, is_object


def status_message(body: Column | str, fallback: str = "Unknown error") -> Column:
    """The ``status_message`` of an error body when it is a JSON string, else ``fallback``."""
    fields, _ = json_object(body, T.StructType([T.StructField("status_message", T.StringType())]))
    return F.coalesce(fields["status_message"], F.lit(fallback))
