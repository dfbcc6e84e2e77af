"""Find passwords, keys and tokens in documents.

All rules are compiled into one automaton, which reads each text once.  What it finds
is kept if its value is long enough for its kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.automaton import Scanner
from marquee.shipping import ship_by_value


class Rule(NamedTuple):
    """A kind of secret; ``least`` is the fewest characters of its value: the last group, or else the match."""

    kind: str
    pattern: str
    least: int


RULES = [
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    # Short runs of hexadecimal digits are everywhere: the automaton passes over those of under eight.
    Rule("hex", r"[0-9a-f]{8,}", 32),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 32),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("private_key", r"-----BEGIN\x20(?:[A-Z]+\x20){0,2}PRIVATE\x20KEY-----", 27),
]
BASE_KINDS = ("assign", "access", "hex")
_SPANS = "array<struct<start:int,rank:int,kind:string,stop:int>>"


@cache
def scanner_of(patterns: tuple[str, ...]) -> Scanner:
    """The automaton of some patterns, built once."""
    return Scanner(list(patterns))


def secrets_in(text: str, rules: list[Rule], scanner: Scanner) -> list[tuple[int, int, str, int]]:
    """``(start, rank, kind, stop)`` of a text's secrets in code points, by start and then rule."""
    data = text.encode()
    found = []
    for rank, start, stop in scanner.matches(data):
        match = re.fullmatch(rules[rank].pattern.encode(), data[start:stop])
        if len(match[match.lastindex or 0]) >= rules[rank].least:
            found.append((start, rank, rules[rank].kind, stop))
    if len(data) > len(text):
        # From bytes to code points, reading the text once.
        place, at, passed = {}, 0, 0
        for byte in sorted({byte for start, _, _, stop in found for byte in (start, stop)}):
            passed += len(data[at:byte].decode())
            place[byte], at = passed, byte
        found = [(place[start], rank, kind, place[stop]) for start, rank, kind, stop in found]
    return sorted(found)


def with_secrets(docs: DataFrame, *carry: str, rules: list[Rule] = RULES) -> DataFrame:
    """Carried columns and ``spans``: start, rule number, kind and stop (exclusive, in code points), by start.

    A NULL or empty text has no spans.  Spans of different kinds may overlap, those of
    one kind do not.  Rows are independent, so texts never leave the task that reads them.
    """
    scanner = scanner_of(tuple(rule.pattern for rule in rules))

    @F.pandas_udf(_SPANS)
    def spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            found = [secrets_in(text, rules, scanner) if text else [] for text in batch]
            yield pd.Series([[dict(zip(("start", "rank", "kind", "stop"), span, strict=True)) for span in row] for row in found], dtype=object)

    return docs.select(*carry, spans("text").alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, the number of secrets of each main kind, a digest of those, and all of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_KINDS))

    def count(rank: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")

    return with_secrets(docs, "doc_id").select(
        "doc_id",
        *(count(rank).alias(f"n_{kind}") for rank, kind in enumerate(BASE_KINDS)),
        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


ship_by_value(__name__)
