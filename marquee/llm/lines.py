"""Drop lines that many documents share.

Lines are compared by a 128-bit hash of their normalised form, so the counting
shuffle moves one short row per distinct line of a document.  Documents with
dropped lines get the hashes to drop and are put together again in line order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import workspace
from marquee.shipping import ship_by_value

MIN_CHARS = 20
MIN_DOCUMENTS = 3
#: A line is crowded if it has more than one in so many of the places where shared lines stand.
CROWDED_ONE_IN = 1000
#: Parts into which the documents of a crowded line are dealt.
LINE_PARTS = 64
_SPACE = b" \t\n\x0b\x0c\r"


def _line_key(line: bytes, min_chars: int) -> bytes | None:
    """Hash of a line without outer white space and in ASCII lower case; None if it is too short."""
    key = line.strip(_SPACE).lower()
    if len(key) < min_chars or (not key.isascii() and len(key.decode()) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key)


def line_keys(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``(doc_id, line_key)``: the distinct long lines of each document that has an id."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [{_line_key(line, min_chars) for line in text.encode().split(b"\n")} - {None} for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "line_key": [list(k) for k in found]}).explode("line_key").dropna()

    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    return rows.mapInPandas(keys, "doc_id long, line_key binary")


def shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``(doc_id, dropped)``: the hashes of the lines each document loses.

    A line found in ``min_documents`` documents stays only in the one with the
    largest id.  The distinct count is spread by line and document before it is
    summed by line, and the documents of a crowded line are dealt into parts before
    its verdict is joined to them, so a line that every document holds loads no
    single task.
    """
    keys = line_keys(docs, min_chars)
    shared = workspace.materialize(
        keys.groupBy("line_key")
        .agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper"))
        .where(F.col("n") >= min_documents)
    )
    places = shared.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    is_crowded = F.col("n") * CROWDED_ONE_IN > places
    # Fewer than CROWDED_ONE_IN lines can be crowded, however large the corpus.
    crowded = F.broadcast(shared.where(is_crowded).select("line_key", F.lit(LINE_PARTS).alias("parts")))
    dealt = keys.join(crowded, "line_key", "left").withColumn(
        "part", F.coalesce(F.pmod(F.xxhash64("doc_id"), "parts"), F.lit(0)).cast("int")
    )
    parts = F.when(is_crowded, F.sequence(F.lit(0), F.lit(LINE_PARTS - 1))).otherwise(F.array(F.lit(0)))
    verdicts = shared.select("line_key", "keeper", F.explode(parts).alias("part"))
    losing = dealt.join(verdicts, ["line_key", "part"]).where(F.col("doc_id") < F.col("keeper"))
    return losing.groupBy("doc_id").agg(F.collect_set("line_key").alias("dropped"))


def without_shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Documents with ``kept_text``, ``n_lines`` and ``n_dropped`` beside their own columns (in ``doc``).

    A NULL or empty text is one empty line.  Rows without a ``doc_id`` belong to no
    known document: they neither count towards a line nor lose any.  Rows that
    repeat an id count as one document and lose the same lines.
    """

    @F.pandas_udf("kept_text string, n_lines long, n_dropped long")
    def reassemble(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        out = []
        for text, dropped in zip(texts, drops, strict=True):
            lines = text.split("\n")
            if dropped is None or not len(dropped):
                out.append((text, len(lines), 0))
                continue
            drop = set(dropped)
            kept = [line for line in lines if _line_key(line.encode(), min_chars) not in drop]
            out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["kept_text", "n_lines", "n_dropped"])

    rows = docs.select(F.col("doc_id").cast("long").alias("key"), F.struct("*").alias("doc"))
    drops = shared_lines(docs, min_documents, min_chars).withColumnRenamed("doc_id", "key")
    joined = rows.join(drops, "key", "left")
    return joined.select(
        "doc", reassemble(F.coalesce("doc.text", F.lit("")), "dropped").alias("lines")
    ).select("doc", "lines.*")


def deduplicated(docs: DataFrame) -> DataFrame:
    """The documents with their own columns and without shared lines; ``n_chars``, if there, follows the text."""
    text = F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("doc.text"))
    changed = {"text": text.alias("text"), "n_chars": F.char_length(text).cast("long").alias("n_chars")}
    return without_shared_lines(docs).select(*(changed.get(c, F.col(f"doc.`{c}`")) for c in docs.columns))


def line_deduplication(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how many lines it has, how many it loses, and the hash of the text that stays."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return without_shared_lines(docs).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )


ship_by_value(__name__)
