"""Find benchmark passages in documents by winnowing.

Both sides keep, of every window of words, only the smallest hash of the short
word runs (grams) inside it.  Two texts that share a whole window of words choose
the same gram from it, so a join on the kept hashes misses no shared window.  The
windows of each match are then compared in full.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import workspace
from marquee.llm.quality import once

#: Words that a document must share with an item in one run.
WINDOW = 13
#: Words per gram.  Each window holds ``WINDOW - GRAM + 1`` of them.
GRAM = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WINDOWS = "array<struct<at:int,size:int,kept:long,whole:long>>"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Contaminated from this share of words that stand in benchmark passages, one in so many.
ONE_IN = 20


def words_of(text: Column) -> Column:
    """Words in ASCII lower case; NULL has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def _runs(words: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words, in order."""
    return F.when(
        F.size(words) >= length,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - length),
            lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(length))),
        ),
    ).otherwise(F.array().cast("array<long>"))


def windows(words: Column) -> Column:
    """``(at, size, kept, whole)`` of each full window: its start and length, its kept gram hash and the hash of all its words.

    A window's words are those of three of its grams, which overlap by a word.
    """
    inside = WINDOW - GRAM + 1

    def of(grams: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(grams) - inside),
            lambda i: F.struct(
                i.alias("at"),
                F.lit(WINDOW).alias("size"),
                F.array_min(F.slice(grams, i + 1, inside)).alias("kept"),
                F.xxhash64(F.get(grams, i), F.get(grams, i + GRAM - 1), F.get(grams, i + 2 * GRAM - 2)).alias("whole"),
            ),
        )

    return F.when(F.size(words) >= WINDOW, once(_runs(words, GRAM), of)).otherwise(F.array().cast(_WINDOWS))


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_key`` beside the document's columns: its id and a hash of its text.

    Rows that repeat both share a key and a result.
    """
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    return docs.select(F.concat_ws(":", F.col("doc_id"), text_hash).alias("doc_key"), F.struct("*").alias("doc"))


def _all_windows(words: Column, lengths: list[int]) -> Column:
    """All windows of a text, and all its runs as long as one of the short items, which are kept whole."""

    def short(n: int) -> Column:
        return F.transform(
            _runs(words, n), lambda h, i: F.struct(i.alias("at"), F.lit(n).alias("size"), h.alias("kept"), h.alias("whole"))
        )

    return F.concat(windows(words), *(short(n) for n in lengths))


def _covered(runs: Column) -> Column:
    """Words covered by ``(at, size)`` runs, sorted by start."""
    state = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total"))

    def add(s: Column, run: Column) -> Column:
        end = F.greatest(s["end"], run["at"] + run["size"])
        new = end - F.greatest(s["end"], run["at"])
        return F.struct(end.alias("end"), (s["total"] + F.greatest(new, F.lit(0))).alias("total"))

    return F.aggregate(runs, state, add, lambda s: s["total"])


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_key, doc_id, n_words, n_hit, items, contaminated)`` for every document.

    A document word is hit if it lies in a run of ``WINDOW`` words that an item has
    too; an item of fewer words must occur whole.  ``items`` are the ids of the
    items with such runs, sorted as text.  A NULL text has no words, and an item
    without words is never found.
    """
    items = workspace.materialize(
        benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words")).where(
            F.size("words") > 0
        )
    )
    # At most WINDOW - 1 numbers.  An item shorter than a window is looked up by the hash of all its words.
    lengths = sorted(r[0] for r in items.where(F.size("words") < WINDOW).select(F.size("words")).distinct().collect())
    own = F.filter(
        once(F.col("words"), lambda w: _all_windows(w, lengths)),
        lambda run: run["size"] == F.least(F.size("words"), F.lit(WINDOW)),
    )
    passages = workspace.materialize(
        items.select("item", F.explode(own).alias("run")).select("item", "run.size", "run.kept", "run.whole").distinct()
    )
    # The benchmark does not grow with the documents, so every executor can hold its kept hashes.
    wanted = F.broadcast(passages.select("kept", F.lit(True).alias("known")).distinct())

    # Windows are looked up where a text is read, so that no text is moved.  A NULL window stands for the document itself.
    prints = keyed(docs).select(
        "doc_key",
        "doc.doc_id",
        once(
            words_of(F.col("doc.text")),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.concat(F.array(F.lit(None)).cast(_WINDOWS), _all_windows(w, lengths)).alias("windows"),
            ),
        ).alias("print"),
    )
    found = workspace.materialize(
        prints.select("doc_key", "doc_id", "print.n_words", F.explode("print.windows").alias("run"))
        .select("doc_key", "doc_id", "n_words", "run.*")
        .join(wanted, "kept", "left")
        .where("at IS NULL OR known")
        .select("doc_key", "doc_id", "n_words", "at", "size", "whole")
    )
    near = found.where("at IS NOT NULL").select("doc_key", "at", "size", "whole")
    hits = workspace.materialize(near.join(passages.select("size", "whole").distinct(), ["size", "whole"], "left_semi"))
    words_hit = hits.groupBy("doc_key").agg(
        _covered(F.array_sort(F.collect_set(F.struct("at", "size")))).alias("n_hit")
    )
    named = (
        hits.select("doc_key", "size", "whole").distinct().join(passages.drop("kept"), ["size", "whole"])
        .groupBy("doc_key").agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    return (
        found.where("at IS NULL").select("doc_key", "doc_id", "n_words")
        .join(words_hit.join(named, "doc_key"), "doc_key", "left")
        .select(
            "doc_key", "doc_id", "n_words",
            F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            F.coalesce(F.col("n_hit") * ONE_IN >= F.col("n_words"), F.lit(False)).alias("contaminated"),
        )
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    dirty = contamination(docs, benchmark).where("contaminated").select("doc_key").distinct()
    return keyed(docs).join(dirty, "doc_key", "left_anti").select("doc.*")


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, its words inside benchmark passages and a digest of the items they come from."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = contamination(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )
