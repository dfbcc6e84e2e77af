import gzip
import hashlib
import random

from marquee.llm import warc

LONG = "<html>" + "made-up page " * 20 + "</html>"
PAGES = [
    (5, "https://a.example.com/x?q=1#top", LONG),
    (3, "http://a.example.com/x?q=1", LONG),
    (9, "http://b.example.com/", LONG),
    (1, None, None),
    (2, "not a url \r\n", ""),
    (4, "http://[bad", "short"),
    (6, "http://a.example.com/", "short"),
    (7, "http://a.example.com/", "é🎬" * 30 + "\r\n\r\nWARC/1.1\r\n\r\n"),
    (8, "http://a.example.com/", "x" * 3_000_000),
]


def write(spark, folder, rows):
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    table.repartition(4).write.parquet(f"{folder}/pages.parquet")
    return str(folder)


def test_pages_survive_the_round_trip(spark, tmp_path):
    rows = warc.archived_pages(spark, write(spark, tmp_path, PAGES)).collect()
    expected = {}
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        first = min(i for i, _, other in PAGES if (other or "").encode() == payload)
        revisit = len(payload) >= 100 and first != page_id
        expected[page_id] = (
            len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", first if revisit else None
        )
    assert {r[0]: tuple(r)[1:5] for r in rows} == expected


def test_captures_are_globally_ordered(spark, tmp_path):
    pages = [(i, f"http://h{i * 7 % 11}.example.com/{i % 3}", f"page {i}") for i in range(300)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(6)
    captured = warc.F.timestamp_seconds(1000 - warc.F.col("page_id"))
    warc.write_archives(table, f"{tmp_path}/w", captured, archive_bytes=5000)
    rows = [(r.url_key, r.captured) for r in warc.captures(spark, f"{tmp_path}/w").collect()]
    assert rows == sorted(rows)
    assert len(rows) == 300
    assert rows[0][0] == "com,example,h0)/0"


def test_archives_are_bounded_and_records_are_read_by_position(spark, tmp_path):
    # Made-up pages; the last one is larger than an archive may be, and than a gzip member that ends in a zero byte.
    noise = random.Random(5)
    pages = [(i, f"http://a.example.com/{i}", noise.randbytes(400).hex()) for i in range(100)]
    pages.append((100, "http://a.example.com/large", "large page " * 1_600_000))
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2)
    warc.write_archives(table.withColumn("volume", warc.F.lit("x")), f"{tmp_path}/w", warc.F.current_timestamp(), archive_bytes=9000)
    found = warc.captures(spark, f"{tmp_path}/w").collect()
    assert len(found) == 101
    for row in found:
        archive = (tmp_path / "w" / row.archive).read_bytes()
        _, record = next(warc.members(archive, row.position))
        assert pages[row.page_id][2].encode() in record
        assert len(archive) <= 9000 or row.page_id == 100
        assert gzip.decompress(archive).count(b"WARC/1.1") == sum(r.archive == row.archive for r in found)


def test_rows_are_cut_into_runs_where_their_order_breaks():
    assert warc.ascending([]) == [[]]
    assert warc.ascending([(1,), (1,), (3,), (2,), (5,), (0,)]) == [[(1,), (1,), (3,)], [(2,), (5,)], [(0,)]]


def test_repeated_rows_missing_ids_and_empty_tables(spark, tmp_path):
    rows = [(1, "u", LONG), (1, "u", LONG), (None, "u", LONG), (2, "u", LONG)]
    found = warc.archived_pages(spark, write(spark, tmp_path / "a", rows)).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in found) == [
        (0, "response", 0), (1, "response", 0), (1, "response", 0), (2, "revisit", 1)
    ]
    assert warc.archived_pages(spark, write(spark, tmp_path / "b", [])).count() == 0


def test_merging_runs_of_any_number_and_length():
    rng = random.Random(3)
    for count in range(9):
        runs = [sorted((rng.randrange(20),) for _ in range(rng.randrange(6))) for _ in range(count)]
        assert list(warc.merged(runs)) == sorted(row for run in runs for row in run)
