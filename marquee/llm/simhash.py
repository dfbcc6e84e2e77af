"""Group near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits must nearly agree in one of a few segments.
Each fingerprint therefore enters a table once per segment value and once per
value in the small Hamming ball around it; fingerprints that meet under one value
are compared in full.  Only links that connect something new leave a comparison,
so a crowd of near copies yields a tree of links and not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import workspace
from marquee.operators.components import connected_components
from marquee.shipping import ship_by_value

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = 3
_SEED = 42
#: Fingerprints compared with each other by one task at a time; larger groups are dealt out in blocks.
_BLOCK = 4096
#: Groups up to this size are compared pair by pair, all groups at once.
_SMALL = 16


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, ASCII letters in lower case; 0 for a text without words."""
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    last = ends[words - 1 :].tolist() or [len(joined)]
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    hashed = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(last), 1 << 16):
        part = slice(at, at + (1 << 16))
        values = [hashed(joined[a:b], _SEED) for a, b in zip(first[part], last[part], strict=True)]
        bits = np.unpackbits(np.array(values, dtype="<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(last), bitorder="little").tobytes(), "little", signed=True)


def _fingerprint_of(words: int) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, words) for text in texts], dtype="int64")

    return of(F.coalesce("text", F.lit("")))


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` per document, the fingerprint as a signed 64-bit number."""
    return docs.select("doc_id", _fingerprint_of(words).alias("fingerprint"))


def ball_masks(max_bits: int, segments: int) -> list[tuple[int, int, int]]:
    """``(offset, width, radius)`` of each segment.

    The radii are such that fingerprints within ``max_bits`` bits are within the
    radius of at least one segment: one bit more in every segment would exceed
    ``max_bits`` in total.
    """
    spare = max_bits + 1 - segments
    if spare < 0:
        raise ValueError("more segments than bits that may differ, plus one")
    edges = [64 * i // segments for i in range(segments + 1)]
    return [
        (edges[i], edges[i + 1] - edges[i], spare // segments + (i < spare % segments)) for i in range(segments)
    ]


def _segment_keys(prints: np.ndarray, max_bits: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Table entries and probes ``(key, fingerprint)`` of many fingerprints.

    Two segment values within radius r meet at their common one-bits, so clearing
    up to r ones on either side covers the whole ball with half its members.
    """
    keys, owners = [], []
    for number, (offset, width, radius) in enumerate(ball_masks(max_bits, segments)):
        value = (prints >> np.uint64(offset)) & np.uint64((1 << width) - 1)
        for cleared in range(radius + 1):
            for ones in combinations(range(width), cleared):
                mask = np.uint64(sum(1 << bit for bit in ones))
                has = (value & mask) == mask
                keys.append(((value[has] & ~mask) << np.uint64(4)) | np.uint64(number))
                owners.append(prints[has])
    return np.concatenate(keys), np.concatenate(owners)


def _tree(group: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all of a group that close pairs connect, one for each fingerprint at most."""
    links, rest, open_ends = [], group, []
    while rest.size:
        if not open_ends:
            open_ends, rest = [rest[0]], rest[1:]
            continue
        one = open_ends.pop()
        close = np.bitwise_count(rest ^ one) <= max_bits
        if close.any():
            found = rest[close]
            links.append((np.full(found.size, one), found))
            open_ends.extend(found)
            rest = rest[~close]
    return links


def _close_pairs(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal keys (rows come sorted by key)."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, keys.size))
    links = []
    for start, size in zip(starts[sizes > _SMALL], sizes[sizes > _SMALL], strict=True):
        links += _tree(prints[start : start + size], max_bits)
    left = np.repeat(sizes, sizes) - (np.arange(keys.size) - np.repeat(starts, sizes)) - 1
    left[np.repeat(sizes > _SMALL, sizes)] = 0
    for step in range(1, _SMALL):
        one = np.flatnonzero(left >= step)
        if not one.size:
            break
        close = np.bitwise_count(prints[one] ^ prints[one + step]) <= max_bits
        links.append((prints[one[close]], prints[one[close] + step]))
    if not links:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    return np.concatenate([a for a, _ in links]), np.concatenate([b for _, b in links])


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """``(a, b)``: links under which distinct fingerprints within ``max_bits`` bits are connected.

    More segments mean fewer table rows and more fingerprints per segment value;
    three suit up to some hundred million distinct fingerprints, two beyond.
    """

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, owners = _segment_keys(batch.iloc[:, 0].to_numpy(np.int64).view(np.uint64), max_bits, segments)
            yield pd.DataFrame({"key": keys.view(np.int64), "fingerprint": owners.view(np.int64)})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({"group": np.empty(0, np.int64), "fingerprint": np.empty(0, np.int64)})
        for batch in batches:
            rows = pd.concat([held, batch[["group", "fingerprint"]]], ignore_index=True)
            # The last group may go on in the next batch.
            groups = rows["group"].to_numpy()
            cut = int((groups == groups[-1]).argmax()) if groups.size else 0
            held = rows.iloc[cut:]
            yield links_of(rows.iloc[:cut])
        yield links_of(held)

    def links_of(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = np.empty(0, np.uint64), np.empty(0, np.uint64)
        if len(rows) > 1:
            a, b = _close_pairs(rows["group"].to_numpy(), rows["fingerprint"].to_numpy(np.int64).view(np.uint64), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    table = workspace.materialize(prints.mapInPandas(entries, "key long, fingerprint long"))
    crowded = table.groupBy("key").count().where(F.col("count") > _BLOCK)
    blocks = F.ceil(F.col("count") / _BLOCK)
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    # Each pair of blocks of a crowded key meets in a group of its own; other keys are one group.
    pairs = F.explode(
        F.when(F.col("count").isNull(), F.array(F.col("key"))).otherwise(
            F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda o: F.xxhash64("key", F.least(own, o), F.greatest(own, o)))
        )
    )
    dealt = table.join(crowded, "key", "left").select(pairs.alias("group"), "fingerprint")
    return dealt.repartition("group").sortWithinPartitions("group").mapInPandas(compare, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, segments: int = SEGMENTS
) -> DataFrame:
    """``(doc_id, fingerprint, component_id, root)`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; the component is the smallest ``doc_id`` that links lead to.  Texts
    without words (NULL included) have fingerprint zero and are linked like any
    other.  A row without an id takes part, but never names a component.  ``root``
    is a fingerprint that stands for the component.
    """
    rows = workspace.materialize(fingerprints(docs, words))
    smallest = workspace.materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")))
    roots = connected_components(fingerprint_links(smallest.select("fingerprint"), max_bits, segments))
    grouped = smallest.join(roots, smallest["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("root")
    )
    named = grouped.groupBy("root").agg(F.min("smallest").alias("component_id"))
    components = grouped.join(named, "root").select("fingerprint", "component_id", "root")
    return rows.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id", "root")


def one_per_group(docs: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with its own columns.

    ``segments`` is that of ``fingerprint_links``: it decides how links are found, not which.
    Of rows that repeat that id one stays.  A group of rows without ids keeps one of them.
    """
    groups = workspace.materialize(near_duplicates(docs, segments=segments))
    chosen = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where("doc_id IS NOT NULL").join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    nameless = groups.where("component_id IS NULL").select(F.col("root").alias("fingerprint")).distinct()
    rows = docs.where("doc_id IS NULL").select(_fingerprint_of(SHINGLE_WORDS).alias("fingerprint"), F.struct("*").alias("doc"))
    unnamed = rows.join(nameless, "fingerprint", "left_semi").dropDuplicates(["fingerprint"]).select("doc.*")
    return named.select(docs.columns).union(unnamed)


def near_duplicate_documents(spark: SparkSession, tables: str, segments: int = SEGMENTS) -> DataFrame:
    """Each document's fingerprint in hexadecimal and its near-duplicate group; ``segments`` as in ``one_per_group``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs, segments=segments).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


ship_by_value(__name__)
