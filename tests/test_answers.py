"""Answer logs and the feed crawl, with made-up services."""

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from marquee import schemas
from marquee.plans.crawl import fetch_feed_details
from marquee.sources.answers import AnswerLog, web_service


def counting_service(folder, answer):
    """A web service that leaves one file for each request it gets."""
    folder.mkdir(exist_ok=True)
    place = str(folder)

    def transport(url):
        with open(f"{place}/{url.replace('/', ',')}#{uuid.uuid4().hex}", "w"):
            return answer(url)

    return transport


def requests(folder):
    return [name.split("#")[0].replace(",", "/") for name in os.listdir(folder)]


def test_landed_answers_survive_a_lost_task(spark, tmp_path):
    flag = f"{tmp_path}/failed"

    def fails_once(url):
        if url == "/17" and not os.path.exists(flag):
            open(flag, "w").close()
            raise ConnectionError("made up: the machine went away")
        return 200, f"body of {url}"

    service = web_service(counting_service(tmp_path / "seen", fails_once), F.concat(F.lit("/"), F.col("id").cast("string")))
    log = AnswerLog(spark, f"{tmp_path}/log", "id BIGINT")
    wanted = spark.range(60).unionByName(spark.range(10))
    with pytest.raises(Exception, match="the machine went away"):
        log.ask_until_answered(wanted, service, tasks=6, per_task=3)
    landed = {f"/{r.id}" for r in log.answers().collect()}
    assert 0 < len(landed) < 60
    log.ask_until_answered(wanted, service, tasks=6, per_task=3)
    assert sorted(r.body for r in log.answers().collect()) == sorted(f"body of /{i}" for i in range(60))
    seen = requests(tmp_path / "seen")
    assert [seen.count(url) for url in landed] == [1] * len(landed)
    # Only what the lost job had not landed was asked for twice, at most a task's worth each.
    assert len(seen) <= 60 + 6 * 10


def test_answers_that_say_later_are_asked_for_again(spark, tmp_path):
    seen = tmp_path / "seen"
    place = str(seen)

    def busy(url):
        tries = sum(name.startswith(f"{url.replace('/', ',')}#") for name in os.listdir(place))
        return {"/0": 200, "/1": 404, "/2": 200 if tries >= 3 else 503, "/3": 429}[url], None

    service = web_service(counting_service(seen, busy), F.concat(F.lit("/"), F.col("id").cast("string")))
    log = AnswerLog(spark, f"{tmp_path}/log", "id BIGINT", tries=4, wait=0.01)
    log.ask_until_answered(spark.range(4), service)
    assert sorted((r.id, r.status) for r in log.answers().collect()) == [(0, 200), (1, 404), (2, 200), (3, 429)]
    assert sorted(map(requests(seen).count, ("/0", "/1", "/2", "/3"))) == [1, 1, 3, 4]
    waiting = AnswerLog(spark, f"{tmp_path}/other", "id BIGINT", wait=1000)
    assert waiting.ask(spark.range(4), service) == 4
    assert waiting.ask(spark.range(4), service) == 0
    assert waiting.answers().count() == 2 + 1


@pytest.fixture
def feed(tmp_path):
    """Crawls 1, 2 and 3 fail on pages 6, 1 and 9; movie 7 is on every page, and untitled ones on some."""
    fails = {"1": 6, "2": 1, "3": 9}

    def page(url):
        _, crawl, number = url.split("/")
        if int(number) == fails[crawl]:
            return 500, "down"
        results = [{"id": 7, "title": "Everywhere"}, {"id": int(crawl) * 100 + int(number), "title": " "}, {"id": 8, "title": ""}, {"id": None, "title": "x"}]
        return 200, json.dumps({"page": int(number), "results": results})

    pages = web_service(counting_service(tmp_path / "pages", page), F.concat_ws("/", F.lit(""), "crawl_id", "page"))
    details = web_service(
        counting_service(tmp_path / "movies", lambda url: (404, None) if url == "/101" else (200, url)), F.concat(F.lit("/"), F.col("id").cast("string"))
    )
    return fails, pages, details


def test_feed_is_crawled_to_its_first_failed_page_and_goes_on_where_it_stopped(spark, tmp_path, feed):
    fails, pages, details = feed
    crawls = spark.createDataFrame([(1,), (2,), (3,), (3,)], "crawl_id BIGINT")
    lake = f"{tmp_path}/lake"

    def broken(_):
        raise ConnectionError("made up: no details today")

    with pytest.raises(ConnectionError):
        fetch_feed_details(spark, crawls, pages, broken, lake)
    rows = {r.id: (r.listings, r.status, r.body) for r in fetch_feed_details(spark, crawls, pages, details, lake).collect()}
    single = [100 + n for n in range(1, 6)] + [300 + n for n in range(1, 9)]
    assert rows == {7: (13, 200, "/7")} | {i: (1, 404, None) if i == 101 else (1, 200, f"/{i}") for i in single}

    asked = requests(tmp_path / "pages")
    assert len(asked) == len(set(asked))
    for crawl, stop in fails.items():
        numbers = sorted(int(url.split("/")[2]) for url in asked if url.split("/")[1] == crawl)
        assert numbers == list(range(1, len(numbers) + 1))
        assert stop <= len(numbers) <= 2 * stop
    movies = requests(tmp_path / "movies")
    assert len(movies) == len(set(movies)) == len(rows)
    # Registered once, though the job ran twice.
    assert spark.read.schema(schemas.ID_REGISTRY).parquet(f"{lake}/id_registry").count() == 26
