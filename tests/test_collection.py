"""Collections whose documents differ."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import types as T

from marquee.sources.collection import append_documents, common_type, scan_documents


def test_documents_of_all_shapes_are_read_without_loss(spark, tmp_path):
    path = f"{tmp_path}/docs"
    append_documents(spark.createDataFrame([("a", 1)], "doc string, id int"), path)
    append_documents(spark.createDataFrame([(2**40, "b")], "id bigint, doc string"), path)
    append_documents(spark.createDataFrame([("c", [1.5])], "doc string, `odd name` array<double>"), path)
    append_documents(spark.createDataFrame([("d", 1)], "doc string, id int"), path)
    docs = scan_documents(spark, path)
    assert {f.name: f.dataType.simpleString() for f in docs.schema.fields} == {"doc": "string", "id": "bigint", "odd name": "array<double>"}
    assert sorted((r.doc, r.id, r["odd name"]) for r in docs.collect()) == [("a", 1, None), ("b", 2**40, None), ("c", None, [1.5]), ("d", 1, None)]


def test_clashing_types_keep_their_values_or_fail_loudly(spark, tmp_path):
    path = f"{tmp_path}/docs"
    append_documents(spark.createDataFrame([("7",), (" 08",), (None,)], "id string"), path)
    append_documents(spark.createDataFrame([(9,)], "id bigint"), path)
    kinds = scan_documents(spark, path).selectExpr("schema_of_variant(id) AS k", "CAST(id AS string) AS v").collect()
    assert sorted(map(str, kinds)) == sorted(["Row(k='STRING', v='7')", "Row(k='STRING', v=' 08')", "Row(k=None, v=None)", "Row(k='BIGINT', v='9')"])
    assert sorted(r.id or 0 for r in scan_documents(spark, path, {"id": "bigint"}).collect()) == [0, 7, 8, 9]
    append_documents(spark.createDataFrame([("seven",)], "id string"), path)
    with pytest.raises(PySparkException):
        scan_documents(spark, path, {"id": "bigint"}).collect()


def test_empty_collections(spark, tmp_path):
    assert scan_documents(spark, f"{tmp_path}/none", {"id": "bigint"}).schema.simpleString() == "struct<id:bigint>"
    append_documents(spark.createDataFrame([], "id int"), f"{tmp_path}/docs")
    assert scan_documents(spark, f"{tmp_path}/docs").collect() == []


def test_common_types():
    whole, text = [T.IntegerType(), T.LongType()], T.StringType()
    assert common_type(whole) == T.LongType()
    assert common_type([text, text]) == text
    assert common_type([T.LongType(), T.DoubleType()]) == T.VariantType()
