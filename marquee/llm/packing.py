"""Pack tokenized documents into training sequences of a fixed length.

Only lengths decide how documents fit together, and there are no more distinct
lengths than a sequence has tokens.  So the bins are worked out once on the
counts per length, as patterns with a number of repeats, whatever the number of
documents; the tasks then look up each document's sequence by its rank among the
documents of its length.

A pattern is filled greedily, longest fitting piece first.  If room is left, its
smallest piece makes way for two others that fill the widened gap more tightly
(best-two-fit).
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee import workspace
from marquee.shipping import ship_by_value

SEQUENCE_TOKENS = 2048
END_ID = 0
_PLAIN_WORD = re.compile(r"([A-Za-z]+)([.,;:!?*#$%&]*)")


class WordEncoder:
    """Token ids of texts under a tokenizer that never joins text across spaces.

    Words repeat, so their ids are kept, up to ``memory`` words, for as long as the
    Python worker lives.  The ids equal those of encoding the whole text.
    """

    def __init__(self, tokenizer: Tokenizer, memory: int = 1_000_000):
        self.tokenizer, self.memory, self.known = tokenizer, memory, {}

    def _encode(self, word: str) -> bytes:
        plain = _PLAIN_WORD.fullmatch(word)
        if plain and plain[2]:
            return self._word(plain[1]) + self._word(plain[2])
        if plain:
            # Lower-case letters need none of the tokenizer's text clean-up.
            ids = [token.id for token in self.tokenizer.model.tokenize(word.lower())]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _word(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            ids = self.known[word] = self._encode(word)
        return ids

    def ids(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of a text."""
        words = text.replace("\n", " ").split(" ")
        if len(self.known) > self.memory:
            self.known.clear()
        for word in set(words).difference(self.known):
            self._word(word)
        return b"".join(map(self.known.__getitem__, words))


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``, and ``ids`` on request, per piece of each document.

    Each document ends with the end id 0, so an empty or NULL text is one token.
    Documents longer than ``capacity`` are cut into pieces of that many tokens and
    a shorter last one.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = docs.sparkSession.sparkContext.broadcast(WordEncoder(Tokenizer.from_str(file.read())))
    end = array("I", [END_ID]).tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder.value.ids(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), *[part] * with_ids))
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(
        pieces, "doc_id long, piece int, start long, length int, ids_crc32 long" + ", ids binary" * with_ids
    )


def bin_patterns(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[list[int], int]]:
    """Best-two-fit bins for ``counts`` pieces per length: ``(lengths in the bin, number of such bins)``."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    sizes = np.arange(capacity + 1)
    patterns = []
    while left.any():
        free, inside, room = left.copy(), [], capacity
        while room:
            fitting = np.flatnonzero(free[1 : room + 1])
            if not fitting.size:
                break
            inside.append(int(fitting[-1]) + 1)
            free[inside[-1]] -= 1
            room -= inside[-1]
        if room and len(inside) > 1:
            smallest = inside[-1]
            gap = room + smallest
            # The longest free piece of at most each size, to pair with every free first piece.
            longest = np.maximum.accumulate(np.where(free > 0, sizes, 0))
            first = np.flatnonzero(free[: gap + 1])
            second = np.minimum(longest[gap - first], first)
            second = np.where((second == first) & (free[first] < 2), longest[np.maximum(second - 1, 0)], second)
            both = np.where(second > 0, first + second, 0)
            if both.size and both.max() > smallest:
                best = int(both.argmax())
                inside[-1:] = [int(first[best]), int(second[best])]
        used, each = np.unique(inside, return_counts=True)
        times = int((left[used] // each).min())
        left[used] -= times * each
        patterns.append((inside, times))
    return patterns


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, spread so that no length is ranked by one task."""
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(256)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    firsts = salted.groupBy("length", "salt").count().select(
        "length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")
    )
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    ranked = salted.withColumn("row", F.row_number().over(within) - 1)
    return ranked.join(firsts, ["length", "salt"]).withColumn("rank", F.col("first") + F.col("row")).drop("salt", "row", "first")


def packed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces with the ``sequence_id`` they go to and their ``offset`` in it, gapless from 0.

    ``pieces`` need ``doc_id``, ``piece``, ``length`` (1 to ``capacity``) and
    ``ids_crc32``; other columns stay.  The driver sees one count per length.
    """
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    runs, taken, sequence = [], dict.fromkeys(counts, 0), 0
    for inside, times in bin_patterns(counts, capacity):
        offsets: dict[int, list[int]] = {}
        at = 0
        for length in inside:
            offsets.setdefault(length, []).append(at)
            at += length
        for length, places in offsets.items():
            runs.append((length, taken[length], sequence, places))
            taken[length] += times * len(places)
        sequence += times
    runs.sort(key=lambda run: run[:2])
    first = np.array([(length << 48) + rank for length, rank, _, _ in runs], dtype=np.int64)
    start = np.array([s for _, _, s, _ in runs], dtype=np.int64)
    width = np.array([len(places) for *_, places in runs], dtype=np.int64)
    where = np.concatenate([[0], np.cumsum(width)]).astype(np.int64)
    places = np.array([p for *_, ps in runs for p in ps], dtype=np.int64)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = (length.to_numpy(np.int64) << 48) + rank.to_numpy(np.int64)
        run = np.searchsorted(first, key, side="right") - 1
        bins, slot = np.divmod(key - first[run], width[run])
        return pd.DataFrame({"sequence_id": start[run] + bins, "offset": places[where[run] + slot]})

    return _ranked(pieces).withColumn("at", place("length", "rank")).select("*", "at.*").drop("at", "rank")


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False
) -> DataFrame:
    """Tokenize, cut and pack documents, with each piece's token ids on request.

    Repeated rows are packed each for itself.
    """
    return packed(workspace.materialize(tokenized_pieces(docs, tokenizer_file, capacity, with_ids)), capacity)


def default_tokenizer_file() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens; the tokenizer file defaults to one in ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    out = pack_documents(docs, tokenizer_file or default_tokenizer_file())
    return out.select(
        "doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32", "sequence_id", "offset"
    )


ship_by_value(__name__)
