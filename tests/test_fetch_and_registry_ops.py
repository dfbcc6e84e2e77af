"""Fetching through a caller's transport (offline), key anti-joins and batch stamps."""

import pytest

from marquee import schemas
from marquee.operators.registry import new_keys_anti_join, stamp_batch
from marquee.shipping import ship_by_value
from marquee.sources.fetch import FailedFetch, land_fetches, require_success
from marquee.sources.files import ingest_typed


def fake_transport(url):
    # Made up for the test: a service that fails for one id and echoes the others.
    if url.endswith("/99"):
        return 500, '{"status_message": "boom"}'
    return 200, '{"id": %s, "title": "T%s"}' % (url.rsplit("/", 1)[1], url.rsplit("/", 1)[1])


def test_land_fetches_each_url_once_and_keeps_failures(spark, tmp_path):
    urls = spark.createDataFrame([(f"https://api.example.test/3/movie/{i}",) for i in [1, 2, 2, 99]], "url string")
    landed = land_fetches(urls, fake_transport, str(tmp_path / "landed"), concurrency=2)
    rows = {r.url.rsplit("/", 1)[1]: r.status for r in landed.collect()}
    assert rows == {"1": 200, "2": 200, "99": 500}
    with pytest.raises(FailedFetch):
        require_success(landed, "details")
    typed = ingest_typed(landed.where("status = 200"), schemas.DETAIL, keep=("url",))
    assert sorted(r.title for r in typed.collect()) == ["T1", "T2"]


def test_new_keys_anti_join_keeps_repeats_and_matches_case(spark):
    seen = spark.createDataFrame([("A", "2024"), ("N", None)], "name string, year string")
    batch = spark.createDataFrame(
        [("A", "2024"), ("A", "2025"), ("a", "2024"), ("B", "2024"), ("B", "2024"), ("N", None)],
        "name string, year string",
    )
    got = sorted(tuple(r) for r in new_keys_anti_join(batch, seen, ["name", "year"]).collect())
    assert got == [("A", "2025"), ("B", "2024"), ("B", "2024"), ("a", "2024")]


def test_stamp_batch(spark):
    df = stamp_batch(spark.createDataFrame([("x",)], "name string"), "2024-07-09")
    assert tuple(df.select("execution_date", "year").first()) == ("09-07-2024", "2024")


# The fake transport runs inside Spark tasks; ship this module with them.
ship_by_value(__name__)
