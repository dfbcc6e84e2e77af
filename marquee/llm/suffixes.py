"""Remove byte strings that occur earlier in the corpus.

A full suffix array of a corpus is many times its size, so suffixes enter the sort
only where the text itself says so: every window of 100 bytes chooses the start of
its smallest hashed gram.  Equal windows choose alike wherever they stand, so no
repeat is missed, and only one suffix in about forty bytes is sorted.

The suffixes are dealt into ranges by their leading bytes, with splitters that Spark
samples, and each bucket is sorted by multikey quicksort.  Neighbours in that order
repeat each other in full, or share the chosen gram and are compared window by
window; so are those at the edges of a bucket, whose neighbours lie in another one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import workspace
from marquee.shipping import ship_by_value

WINDOW = 100
GRAM = 24
#: Bytes of a text that are hashed at a time.
_PART = 1 << 20
#: Suffixes that share a gram and are compared by one task; of more, each window is looked up by its hash.
_CROWD = 20_000
_FACTOR = 0x9E3779B97F4A7C15


def _grams(text: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on, made of those of 8 and 16 bytes."""
    hashes, size = text.astype(np.uint64) + np.uint64(1), 1
    while size < 16:
        if size == 8:
            eight = hashes
        hashes = hashes[:-size] * np.uint64(pow(_FACTOR, size, 1 << 64)) + hashes[size:]
        size *= 2
    both = hashes[:-8] * np.uint64(pow(_FACTOR, 8, 1 << 64)) + eight[16:]
    both = (both ^ (both >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return both ^ (both >> np.uint64(32))


def chosen_suffixes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(key, first, last)``: the windows that start from ``first`` to ``last`` choose one suffix.

    The key holds the suffix's three leading bytes and a hash of its gram.
    """
    keys, firsts, lasts = [], [], []
    for at in range(0, len(text) - WINDOW + 1, _PART):
        part = np.frombuffer(text, np.uint8, min(_PART + WINDOW - 1, len(text) - at), at)
        # Hash and position in one number: the smallest is the leftmost of equal grams.
        smallest = (_grams(part) >> np.uint64(21) << np.uint64(21)) | np.arange(part.size - GRAM + 1, dtype=np.uint64)
        width, span = WINDOW - GRAM + 1, 1
        while 2 * span <= width:
            smallest = np.minimum(smallest[:-span], smallest[span:])
            span *= 2
        smallest = np.minimum(smallest[: smallest.size - (width - span)], smallest[width - span :])
        first = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
        place = (smallest[first] & np.uint64((1 << 21) - 1)).astype(np.int64)
        lead = (part[place].astype(np.int64) << 16) | (part[place + 1].astype(np.int64) << 8) | part[place + 2]
        keys.append((lead << 39) | (smallest[first] >> np.uint64(25)).astype(np.int64))
        firsts.append(first + at)
        lasts.append(np.append(first[1:], smallest.size) - 1 + at)
    if not keys:
        return (np.empty(0, np.int64),) * 3
    return np.concatenate(keys), np.concatenate(firsts), np.concatenate(lasts)


def multikey_order(columns: list[np.ndarray], small: int = 1 << 15) -> np.ndarray:
    """Order of rows by several columns, by multikey quicksort.

    Rows below, at and above a pivot part; only those at it go on to the next column.
    """

    def ordered(rows: np.ndarray, depth: int) -> np.ndarray:
        if depth == len(columns) or rows.size < 2:
            return rows
        if rows.size <= small:
            return rows[np.lexsort([column[rows] for column in reversed(columns[depth:])])]
        values = columns[depth][rows]
        sample = np.sort(values[:: max(1, values.size // 1000)])
        pivot = sample[sample.size // 2]
        below, at = values < pivot, values == pivot
        return np.concatenate(
            [ordered(rows[below], depth), ordered(rows[at], depth + 1), ordered(rows[~below & ~at], depth)]
        )

    return ordered(np.arange(columns[0].size), 0)


def _suffix_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashed = xxhash.xxh3_64_intdigest
    for batch in batches:
        keys, wholes, spans = [], [], []
        for text in batch["text"]:
            data = text.encode()
            key, first, last = chosen_suffixes(data)
            keys.append(key)
            wholes += [hashed(data[a:b]) for a, b in zip(first.tolist(), (last + WINDOW).tolist(), strict=True)]
            spans.append(first << 32 | last)
        yield pd.DataFrame({
            "key": np.concatenate(keys),
            "whole": np.array(wholes, dtype=np.uint64).view(np.int64),
            "doc_id": np.repeat(batch["doc_id"].to_numpy(np.int64), [key.size for key in keys]),
            "span": np.concatenate(spans),
        })


def _repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of a sorted bucket, the suffixes that repeat an earlier one, and those still to be compared."""
    rows = pd.concat([pd.DataFrame({c: np.empty(0, np.int64) for c in ("key", "whole", "doc_id", "span")}), *batches])
    columns = [rows[c].to_numpy(np.int64) for c in rows.columns]
    order = multikey_order(columns)
    key, whole, doc, span = (column[order] for column in columns)
    if not key.size:
        return
    new_key = np.concatenate([[True], key[1:] != key[:-1]])
    new_class = new_key | np.concatenate([[True], whole[1:] != whole[:-1]])
    first = np.flatnonzero(new_class)[np.cumsum(new_class) - 1]
    sure = (doc != doc[first]) | (span != span[first])
    group = np.cumsum(new_key) - 1
    shared = (np.bincount(group, weights=new_class) > 1)[group] | (group == 0) | (group == group[-1])
    told = sure | (new_class & shared)
    yield pd.DataFrame({"key": key, "doc_id": doc, "span": span, "sure": sure})[told]


def _cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, keys, spans in zip(*(batch[c] for c in ("doc_id", "text", "keys", "spans")), strict=True):
            data = text.encode()
            for key, span in zip(keys.tolist(), spans.tolist(), strict=True):
                rows.append((key, doc_id, span >> 32, data[span >> 32 : (span & 0xFFFFFFFF) + WINDOW]))
        yield pd.DataFrame(rows, columns=["key", "doc_id", "first", "bytes"])


def _hashes(first: int, data: bytes) -> Iterator[tuple[int, bytes]]:
    for at in range(len(data) - WINDOW + 1):
        yield first + at, xxhash.xxh3_128_digest(data[at : at + WINDOW])


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Windows that an earlier text of the same key has; texts come in order."""
    current, seen, before = None, set(), None
    for batch in batches:
        found = []
        for key, doc_id, first, data in batch.itertuples(index=False):
            if key != current:
                current, seen, before = key, set(), None
            # A repeated row is no earlier text.
            if (doc_id, first) == before:
                continue
            before, own = (doc_id, first), set()
            for start, window in _hashes(first, data):
                if window in seen:
                    found.append((doc_id, start << 32 | start))
                else:
                    own.add(window)
            seen |= own
        yield pd.DataFrame(found, columns=["doc_id", "span"], dtype="int64")


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [
            (window, doc_id, start)
            for doc_id, first, data in zip(batch["doc_id"].tolist(), batch["first"].tolist(), batch["bytes"], strict=True)
            for start, window in _hashes(first, data)
        ]
        yield pd.DataFrame(rows, columns=["window", "doc_id", "start"])


def _repeated_windows(pieces: DataFrame) -> DataFrame:
    """Windows that stand earlier in any of the pieces; no task needs all pieces of one gram."""
    windows = workspace.materialize(pieces.mapInPandas(_windows, "window binary, doc_id long, start long"))
    place = F.struct("doc_id", "start")
    earliest = windows.groupBy("window").agg(F.min(place).alias("earliest"), F.max(place).alias("latest"))
    later = windows.join(earliest.where("latest > earliest"), "window").where(place > F.col("earliest"))
    return later.select("doc_id", F.expr("shiftleft(start, 32) | start").alias("span"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)``: starts of the windows that occur earlier, as packed first and last start."""
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    suffixes = texts.mapInPandas(_suffix_rows, "key long, whole long, doc_id long, span long")
    buckets = suffixes.repartitionByRange("key", "whole", "doc_id", "span")
    told = workspace.materialize(buckets.mapInPandas(_repeats, "key long, doc_id long, span long, sure boolean"))
    unsure = told.where("NOT sure").distinct()
    wanted = unsure.groupBy("doc_id").agg(F.collect_list(F.struct("key", "span")).alias("own"))
    holding = texts.join(wanted, "doc_id").select(
        "doc_id", "text", F.col("own.key").alias("keys"), F.col("own.span").alias("spans")
    )
    pieces = workspace.materialize(
        holding.mapInPandas(_cut_out, "key long, doc_id long, first long, bytes binary")
    )
    crowded = workspace.materialize(unsure.groupBy("key").count().where(F.col("count") > _CROWD).select("key"))
    few = pieces.join(crowded, "key", "left_anti").select("key", "doc_id", "first", "bytes")
    compared = few.repartition("key").sortWithinPartitions("key", "doc_id", "first").mapInPandas(_compare, "doc_id long, span long")
    compared = compared.union(_repeated_windows(pieces.join(crowded, "key", "left_semi")))
    return told.where("sure").select("doc_id", "span").union(compared).groupBy("doc_id").agg(F.collect_set("span").alias("spans"))


def _remaining(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    out = []
    for text, packed in zip(texts, spans, strict=True):
        data = text.encode()
        if packed is None or not len(packed):
            out.append((data, len(data), 0, 0))
            continue
        packed = np.sort(np.asarray(packed, dtype=np.int64))
        start, stop = packed >> 32, np.maximum.accumulate((packed & 0xFFFFFFFF) + WINDOW)
        apart = np.flatnonzero(start[1:] > stop[:-1])
        starts, stops = start[np.append(0, apart + 1)].tolist(), np.minimum(stop[np.append(apart, -1)], len(data)).tolist()
        kept = b"".join(data[a:b] for a, b in zip([0, *stops], [*starts, len(data)], strict=True))
        out.append((kept, len(data), len(data) - len(kept), len(starts)))
    return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, kept, n_bytes, n_removed, n_spans)``: each text's bytes without those of repeated strings.

    A byte goes if a string of ``WINDOW`` bytes over it also starts earlier: in a
    document with a smaller id, or further up in its own.  A NULL text has no bytes.
    Rows without an id stay whole and count for no other.  An id names one text; rows
    that repeat both get the same result.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    joined = rows.join(repeated_spans(docs), "doc_id", "left")
    remaining = F.pandas_udf(_remaining, "kept binary, n_bytes long, n_removed long, n_spans long")
    return joined.select("doc_id", remaining("text", "spans").alias("left")).select("doc_id", "left.*")


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how many bytes repeat earlier ones, in how many runs, and the hash of the rest."""
    left = without_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


ship_by_value(__name__)
