"""Document collections whose documents differ in fields and types.

Writers of one collection need not agree: a field may be missing, or a number here and
text there.  Parquet files hold one type per column, so documents are stored by shape,
each shape in a folder of its own, and a reader finds out fields and types from those.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sinks.files import path_exists

#: Number types, each of which holds all values of those before it.
_WHOLE = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()]


def append_documents(docs: DataFrame, path: str) -> None:
    """Add documents to the collection at ``path``, beside others of the same fields and types."""
    shape = T.StructType([T.StructField(f.name, f.dataType) for f in sorted(docs.schema.fields, key=lambda f: f.name)])
    name = hashlib.sha256(shape.json().encode()).hexdigest()[:16]
    docs.select(*[F.col(f"`{f.name}`") for f in shape.fields]).write.mode("append").parquet(f"{path.rstrip('/')}/shape={name}")


def _shapes(spark: SparkSession, path: str) -> list[DataFrame]:
    """One frame per stored shape; the number of shapes depends on the writers, not on the documents."""
    if not path_exists(spark, path):
        return []
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(root)
    return [spark.read.parquet(f"{path.rstrip('/')}/{name}") for name in sorted(f.getPath().getName() for f in files) if name.startswith("shape=")]


def common_type(types: list[T.DataType]) -> T.DataType:
    """The type that holds every value of all ``types`` unchanged: a wider whole number, or else VARIANT."""
    distinct = [t for i, t in enumerate(types) if t not in types[:i]]
    if len(distinct) == 1:
        return distinct[0]
    if all(t in _WHOLE for t in distinct):
        return max(distinct, key=_WHOLE.index)
    return T.VariantType()


def scan_documents(spark: SparkSession, path: str, types: Mapping[str, str] | None = None) -> DataFrame:
    """Read a whole collection; a field that a document lacks is NULL.

    Where shapes disagree on a field's type, it is read as one that keeps all values
    (see :func:`common_type`).  ``types`` names the type to read a field as instead, and
    a value that doesn't fit it is an error, never lost.  Fields in ``types`` are there
    even if no document has them.
    """
    wanted = dict(types or {})
    shapes = _shapes(spark, path)
    found: dict[str, list[T.DataType]] = {}
    for shape in shapes:
        for field in shape.schema.fields:
            found.setdefault(field.name, []).append(field.dataType)
    read_as = {name: common_type(stored) for name, stored in found.items()} | wanted

    def aligned(docs: DataFrame) -> DataFrame:
        own = set(docs.columns)
        return docs.select(*[(F.col(f"`{name}`") if name in own else F.lit(None)).cast(kind).alias(name) for name, kind in read_as.items()])

    if not shapes:
        return aligned(spark.range(0).select())
    return reduce(DataFrame.unionByName, map(aligned, shapes))
