"""Write web pages as WARC archives, read them back, and order their captures.

Pages with the same payload are stored once; the others become revisit records
that name the stored one.  Every record is compressed by itself, so one can be read
from its position alone.  Reading an archive gives its captures as a run sorted by
URL key and time.  The runs are dealt out by key range and merged with a loser tree,
which yields every URL's captures in order across all archives.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import workspace
from marquee.shipping import ship_by_value

#: Payloads below this size are stored each time.
MIN_REVISIT_BYTES = 100
#: An archive of several records is no larger, so that one task can hold it.
ARCHIVE_BYTES = 32 << 20
#: Compressed bytes inflated at a time.
_CHUNK = 1 << 13
_END = b"\r\n\r\n"
_EMPTY = gzip.compress(b"", mtime=0)
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURES = (
    "url_key string, captured string, page_id long, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, archive string, position long"
)


def line(name: str, value: Column) -> Column:
    """A header line."""
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def _page_number(urn: str | None) -> int | None:
    number = (urn or "")[len("<urn:page:") : -1]
    return int(number) if number else None


def records(pages: DataFrame, captured: Column) -> DataFrame:
    """One WARC record per page as text, without the blank lines that end it.

    Of equal payloads the page with the smallest id is the response.  A NULL
    payload is empty.  Pages without an id are stored, and nothing refers to them.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id",
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20").alias("url"),
        F.date_format(captured, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        payload.alias("payload"),
        F.octet_length(payload).alias("bytes"),
        F.sha2(payload.cast("binary"), 256).alias("digest"),
    )
    # Only payloads found twice have anything to join; the counts are combined before the shuffle.
    copied = (
        rows.where(F.col("bytes") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    rows = rows.join(copied, "digest", "left")
    revisit = F.coalesce(F.col("first") < F.col("page_id"), F.lit(False))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.col("bytes")), F.lit("\r\n")
    )
    body = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    return rows.select(
        F.concat(
            F.lit("WARC/1.1\r\n"),
            line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
            F.when(revisit, F.concat(
                line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first"), F.lit(">"))), line("WARC-Profile", F.lit(_PROFILE))
            )).otherwise(""),
            line("WARC-Target-URI", F.col("url")),
            line("WARC-Date", F.coalesce("date", F.lit("1970-01-01T00:00:00Z"))),
            line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
            line("Content-Type", F.lit("application/http; msgtype=response")),
            line("Content-Length", F.octet_length(body)),
            F.lit("\r\n"),
            body,
        ).alias("value")
    )


def write_archives(pages: DataFrame, folder: str, captured: Column, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write pages as WARC files of at most ``archive_bytes``, each record a gzip member.

    A larger record gets an archive of its own.
    """

    def volumes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        volume, size = 0, 0
        for batch in batches:
            rows = []
            for record in batch["value"]:
                member = gzip.compress(record.encode() + _END, 6, mtime=0)
                # Spark ends each row with a zero byte.  So does a member, but for those of 16 MB and more.
                member = member[:-1] if member.endswith(b"\0") else member + _EMPTY[:-1]
                if size and size + len(member) + 1 > archive_bytes:
                    volume, size = volume + 1, 0
                size += len(member) + 1
                rows.append((volume, member))
            yield pd.DataFrame(rows, columns=["volume", "value"])

    members = records(pages, captured).mapInPandas(volumes, "volume int, value binary")
    members.select("volume", F.col("value").cast("string")).write.partitionBy("volume").text(folder, lineSep="\0")


def url_key(url: str) -> str:
    """Sort key of a URL: host parts from the last to the first, then the path and query."""
    try:
        parts = urlsplit(url)
        host = parts.hostname or ""
    except ValueError:
        return url
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}"


def members(archive: bytes, position: int = 0) -> Iterator[tuple[int, bytes]]:
    """``(position, record)`` of each record from ``position`` on."""
    view = memoryview(archive)
    while position < len(view):
        start, parts, inflate = position, [], zlib.decompressobj(31)
        while not inflate.eof:
            if position >= len(view):
                raise EOFError("the archive ends within a record")
            chunk = view[position : position + _CHUNK]
            parts.append(inflate.decompress(chunk))
            position += len(chunk)
        position -= len(inflate.unused_data)
        if record := b"".join(parts):
            yield start, record


def capture(record: bytes) -> tuple:
    """What a record tells of its page, in the order of ``CAPTURES``, without its archive and position.

    A response's digest and size are those of the payload read; a revisit has
    none, so its headers tell them.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    named = (header.partition(":") for header in head.decode().split("\r\n")[1:])
    headers = {name.lower(): value.strip() for name, _, value in named}
    http, _, payload = rest[: int(headers["content-length"])].partition(b"\r\n\r\n")
    revisit = headers["warc-type"] == "revisit"
    return (
        url_key(headers["warc-target-uri"]), headers["warc-date"], _page_number(headers["warc-record-id"]), headers["warc-type"],
        _page_number(headers.get("warc-refers-to")),
        int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload),
        headers["warc-payload-digest"][7:] if revisit else hashlib.sha256(payload).hexdigest(),
    )


def merged(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each step replays one path from leaf to root."""
    count, sources = len(runs), [iter(run) for run in runs]
    heads = [next(source, None) for source in sources]

    def before(a: int, b: int) -> bool:
        return heads[b] is None or (heads[a] is not None and heads[a] <= heads[b])

    winners, losers = [0] * count + list(range(count)), [0] * count
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    top = winners[1] if count else 0
    while count and heads[top] is not None:
        yield heads[top]
        heads[top] = next(sources[top], None)
        node = (top + count) // 2
        while node:
            if not before(top, losers[node]):
                top, losers[node] = losers[node], top
            node //= 2


def ascending(rows: list[tuple]) -> list[list[tuple]]:
    """Cut rows into runs: a new one begins wherever the order breaks."""
    breaks = [i for i in range(1, len(rows)) if rows[i] < rows[i - 1]]
    return [rows[a:b] for a, b in zip([0, *breaks], [*breaks, len(rows)], strict=True)]


def captures(spark: SparkSession, folder: str) -> DataFrame:
    """All captures in a folder of archives, ordered by URL key, time and page."""
    names = [field.split()[0] for field in CAPTURES.split(", ")]
    order = ["url_key", "captured", "page_id", "archive", "position"]

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                archive = "/".join(path.split("/")[-2:])
                run = pd.DataFrame([(*capture(record), archive, at) for at, record in members(content)], columns=names)
                yield run.astype({"page_id": "Int64", "refers_to": "Int64"}).sort_values(order, na_position="first")

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dealt = pd.concat([pd.DataFrame(columns=names), *batches], ignore_index=True)
        keys = dealt[order].astype({"page_id": "Int64"}).fillna({"page_id": -1})
        # Runs stay in order on their way here; one that came in pieces would only make more runs.
        rows = list(zip(*(keys[c].tolist() for c in order), range(len(keys)), strict=True))
        yield dealt.iloc[[row[-1] for row in merged(ascending(rows))]]

    archives = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "part-*").load(folder)
    found = archives.select("path", "content").mapInPandas(runs, CAPTURES)
    return found.repartitionByRange(*order).mapInPandas(merge, CAPTURES)


def archived_pages(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Write all pages to archives and return what reading them back tells of each.

    The table has no capture times, so pages count as captured a second apart in
    the order of their ids.
    """
    folder = folder or workspace.fresh_folder(spark, "warc")
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    write_archives(pages, folder, F.timestamp_seconds(F.coalesce("page_id", F.lit(0))))
    return captures(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured"
    )


ship_by_value(__name__)
