"""Schemas kept from landing to landing equal those told from all records at once."""

import datetime
import json
import tempfile

from marquee.plans.schema_log import SchemaLog, detail_schema_versions
from marquee.sources.files import read_table

DAYS = [datetime.date(2024, 5, d) for d in range(1, 6)]
# Records made up for the test, by landing.
BODIES = [
    ['{"a": 1, "b": null, "c": {"d": "x"}}', "[1]", "cut {", None, '{"n": 9223372036854775808}'],
    ['{"a": 2, "c": {"d": "y"}, "e": []}'],
    ['{"a": 2.0, "e": [1, {"f": true}], "b": [null]}'],
    ['{"a": "text", "e": [2], "b": ["x"], "g": NaN, "a.b": -5}'],
    ['{"a": 1}'],
]
EXPECTED = [
    ("a", 1, "bigint"), ("a", 3, "double"), ("a", 4, "mixed"), ("a.b", 4, "bigint"), ("b", 3, "array"), ("b[]", 4, "string"),
    ("c", 1, "object"), ("c.d", 1, "string"), ("e", 2, "array"), ("e[]", 3, "mixed"), ("e[].f", 3, "boolean"), ("g", 4, "double"), ("n", 1, "double"),
]


def records(spark, days):
    return spark.createDataFrame([(DAYS[d], body) for d in days for body in BODIES[d]], "landing DATE, body STRING")


def rows(log):
    return sorted((r.path, r.since.day, r.type) for r in log.changes().collect())


def test_one_landing_after_the_other_equals_all_at_once(spark, tmp_path):
    at_once, daily = SchemaLog(spark, f"{tmp_path}/once"), SchemaLog(spark, f"{tmp_path}/daily")
    at_once.take_in(records(spark, range(5)))
    assert rows(at_once) == EXPECTED
    for day in range(5):
        daily.take_in(records(spark, [day]))
    assert rows(daily) == EXPECTED
    # Landings taken in before are not read again.
    broken = spark.createDataFrame([(DAYS[2], '{"never": "read"}')], "landing DATE, body STRING")
    daily.take_in(broken)
    assert rows(daily) == EXPECTED
    assert {r.path: r.type for r in daily.current().collect()}["a"] == "mixed"


def test_landed_details_match_plain_python(spark, data_root):
    names = {bool: "boolean", str: "string", dict: "object", list: "array", float: "double", int: "bigint"}

    def walk(value, path, out):
        steps = [(f"{path}.{k}".lstrip("."), v) for k, v in value.items()] if isinstance(value, dict) else [(f"{path}[]", v) for v in value]
        for place, item in steps:
            if item is not None:
                out.setdefault(place, set()).add(names[type(item)])
                if isinstance(item, (dict, list)):
                    walk(item, place, out)

    root = f"{data_root}/odd"
    expected, seen, last = set(), {}, {}
    answers = read_table(spark, root, "detail_responses").where("status = 200").collect()
    for row in sorted(answers, key=lambda r: r.fetched_at):
        try:
            record = json.loads(row.body)
        except (TypeError, ValueError):
            continue
        day = seen.setdefault(row.fetched_at.date(), {})
        if isinstance(record, dict):
            walk(record, "", day)
    total = {}
    for day, found in sorted(seen.items()):
        for path, kinds in found.items():
            total[path] = total.get(path, set()) | kinds
            kind = next(iter(total[path])) if len(total[path]) == 1 else "double" if total[path] == {"bigint", "double"} else "mixed"
            if last.get(path) != kind:
                expected.add((path, day, kind))
                last[path] = kind
    found = detail_schema_versions(spark, root, tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect()
    assert {tuple(r) for r in found} == expected
    assert len(found) == len(expected) > 20
