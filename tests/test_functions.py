"""Column functions: trimming, case folding, query encoding, date parsing, JSON bodies."""

import datetime
import urllib.parse

from pyspark.sql import types as T

from marquee import schemas
from marquee.functions.dates import parse_iso_date, registry_date, stamp_date
from marquee.functions.json import json_object, status_message


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_release_dates_parse_strictly(spark):
    values = ["", "2020", "2020-1-5", "2020-02-30", "2020-01-05 x", " 2020-01-05", "2020-01-05\n", "2020-01-05", None]
    got = [r[0] for r in one_column(spark, values).select(parse_iso_date("v")).collect()]
    assert got == [None] * 7 + [datetime.date(2020, 1, 5), None]


def test_registry_dates_round_trip(spark):
    df = one_column(spark, ["05-01-2024", "31-12-2024", "2024-01-05"])
    got = [tuple(r) for r in df.select(registry_date("v"), stamp_date(registry_date("v"))).collect()]
    assert got == [(datetime.date(2024, 1, 5), "05-01-2024"), (datetime.date(2024, 12, 31), "31-12-2024"), (None, None)]


def test_json_object_tells_objects_from_other_text(spark):
    bodies = [
        '{"results": [{"id": 1, "title": "A", "popularity": NaN}]}',
        '{"results": "not a list"}',
        "{}",
        "[1, 2]",
        '{"results": [{"id": 1',
        "<html>error</html>",
        None,
        "",
        "   ",
        "null",
        '"text"',
        '{"results": []} trailing',
        '{"results": []} {"results": []}',
        '{"results": []}, {"results": []}',
        '{"results": []}, "page": 1',
    ]
    fields, is_object = json_object("v", schemas.SEARCH_BODY)
    rows = one_column(spark, bodies).select(is_object.alias("ok"), fields["results"].alias("r")).collect()
    assert [r.ok for r in rows] == [True, True, True] + [False] * 12
    first = rows[0].r[0]
    assert first.id == 1 and first.title == "A" and first.popularity != first.popularity
    assert rows[1].r is None and rows[3].r is None


def test_status_message_only_when_it_is_text(spark):
    bodies = [
        '{"status_code": 7, "status_message": "Invalid API key"}',
        '{"status_message": 42}',
        "{}",
        "<html>",
        '{"status_message": "cut',
        None,
    ]
    got = [r[0] for r in one_column(spark, bodies).select(status_message("v")).collect()]
    assert got == ["Invalid API key"] + ["Unknown error"] * 5


def test_text_fields_hold_only_json_strings(spark):
    schema = T.StructType.fromDDL("title string, budget bigint, genres array<struct<name: string>>, part struct<name: string>")
    bodies = [
        '{"title": "x", "budget": 5, "genres": [{"name": "a"}, {"name": 7}], "part": {"name": "p"}}',
        '{"title": 123, "genres": [], "part": {"name": [1]}}',
        '{"title": {"a": 1}, "part": null}',
    ]
    fields, good = json_object("body", schema)
    table = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    rows = [r.f for r in table.select("i", fields.alias("f"), good.alias("good")).where("good").orderBy("i").collect()]
    assert [r.title for r in rows] == ["x", None, None]
    assert [g.name for g in rows[0].genres] == ["a", None]
    assert (rows[0].budget, rows[0].part.name, rows[1].part.name, rows[2].part) == (5, "p", None, None)


def test_error_messages_are_read_as_other_fields_are(spark):
    # Error bodies made up for the test.
    bodies = {
        '{"status_message":"x","a":NaN}': "x",
        '{"status_message":"x","a":1,"a":2}': "x",
        '{"status_message":"x"} tail': "Unknown error",
        '{"status_message":"x"}],"more":[1': "Unknown error",
    }
    got = [r[0] for r in one_column(spark, list(bodies)).select(status_message("v")).collect()]
    assert got == list(bodies.values())


def test_text_that_closes_its_own_list_is_no_object(spark):
    bodies = ['{"page":1}],"x":[1', '{"page":1}],"items":[{"page":2}', '{"page":1},{"page":2}', '{"page":1}']
    fields, is_object = json_object("v", T.StructType([T.StructField("page", T.IntegerType())]))
    got = one_column(spark, bodies).select(is_object.alias("o"), fields["page"].alias("p")).collect()
    assert [(bool(r.o), r.p) for r in got] == [(False, None)] * 3 + [(True, 1)]
