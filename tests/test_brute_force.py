"""Queries without expected-result SQL, checked against plain-Python computations over the same tables."""

import json
import urllib.parse

import duckdb
from marquee.plans.search import name_match_quality


def table(folder, name):
    return duckdb.sql(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')")


def edge_strip(text):
    # Unicode white space as Java's (?U)\s sees it: str.isspace minus the
    # ASCII information separators U+001C..U+001F.
    start, end = 0, len(text)
    while start < end and text[start].isspace() and not "\x1c" <= text[start] <= "\x1f":
        start += 1
    while end > start and text[end - 1].isspace() and not "\x1c" <= text[end - 1] <= "\x1f":
        end -= 1
    return text[start:end]


def test_name_match_quality_matches_python(spark, sf001):
    rel = table(sf001, "search_responses")
    latest = {}
    for request_id, crawl_date, query, status, fetched_at, body in rel.select(
        "request_id, crawl_date, query, status, fetched_at, body"
    ).fetchall():
        key = (crawl_date, query)
        if key not in latest or (fetched_at, request_id) > latest[key][0]:
            latest[key] = ((fetched_at, request_id), status, body)
    expected = {}
    for (crawl_date, query), (_, status, body) in latest.items():
        if status != 200 or body is None:
            continue
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        results = doc.get("results") if isinstance(doc.get("results"), list) else []
        name = edge_strip(query).casefold()
        titles = [r.get("title") for r in results if isinstance(r, dict)]
        match = any(isinstance(t, str) and edge_strip(t).casefold() == name for t in titles)
        expected[(crawl_date, query)] = (len(results), match)
    got = {(r.crawl_date, r.query): (r.results, r.exact_match) for r in name_match_quality(spark, sf001).collect()}
    assert got == expected
