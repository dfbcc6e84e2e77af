"""Score documents with an online logistic mix of context models.

Every word has a binary code: frequent words one by their counts, all others the
code of the rest and then bits of their hash, more of them the more words there are.
Each bit of a code is predicted from the place in the code alone, from what followed
the last word, and from what followed the last two.  The predictions are mixed in the
logistic domain with weights that depend on how often the longest context was seen,
and a table corrects the result by what came of earlier predictions like it.

Tokens are dealt by the word before them, so one task has all that ever followed its
contexts, and counts and scores them there.  What it holds does not grow with the
corpus; the number of such parts does.  Very frequent words are dealt in slices by
the words before them, and very frequent phrases by their document as well; a slice is
part of the context.  Words too rare to be counted in advance are dealt by themselves
and counted where they meet.

Tokens travel packed: one row holds all that a stretch of documents has for a part, and
one row brings back the sums for those documents.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import workspace
from marquee.shipping import ship_by_value

#: Words whose counts and codes every task holds; all others are counted in parts and coded by their hash.
HELD_WORDS = 1 << 17
#: Bytes of text whose tokens make up one part, and tokens after one word that make up a slice.
PART_BYTES, SLICE_TOKENS = 3_000_000, 100_000
_END = b""
#: Words that are not held are numbered from here, in contexts by 31 bits of their hash.
_HASHED = 1 << 31
_GATES, _STEPS = 12, 33
#: Tokens and documents that are dealt together, and tokens of one text that are dealt as one piece.
_DEALT, _DEALT_DOCS, _STRETCH = 1_000_000, 50_000, 100_000
#: Decisions predicted together before any of them is learned.
_BLOCK = 50_000
_RATE = 0.5


def tokens_of(text: str) -> list[bytes]:
    """Words in ASCII lower case and one end."""
    return [*text.encode().lower().split(), _END]


class Numbers(dict):
    """Numbers of the held words; any other word gets one from its hash."""

    def __missing__(self, word: bytes) -> int:
        return _HASHED | xxhash.xxh3_64_intdigest(word) >> 1


def narrow(words: np.ndarray) -> np.ndarray:
    """Word numbers in 32 bits."""
    return np.where(words < _HASHED, words, words & (_HASHED - 1) | _HASHED)


def mixed(*columns: np.ndarray) -> np.ndarray:
    """One hash of several columns of whole numbers."""
    out = np.zeros(len(columns[0]), dtype=np.uint64)
    for column in columns:
        out = (out ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


class Codes:
    """Huffman codes of the held words; symbol 0 is the rest, followed by ``rest_bits`` bits of a word's hash."""

    def __init__(self, counts: list[int], rest_bits: int):
        heap = [(count, symbol) for symbol, count in enumerate(counts)]
        heapq.heapify(heap)
        weight, children = list(counts), {}
        while len(heap) > 1:
            (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
            children[len(weight)] = left, right
            heapq.heappush(heap, (a + b, len(weight)))
            weight.append(a + b)
        self.bits, self.lengths = np.zeros((2, len(weight)), dtype=np.int64)
        for node in range(len(weight) - 1, len(counts) - 1, -1):
            for bit, child in enumerate(children[node]):
                self.lengths[child] = self.lengths[node] + 1
                self.bits[child] = self.bits[node] | bit << int(self.lengths[node])
        # Counts under each node that a code passes, from all words down to the word itself.
        self.under = np.repeat(np.array(weight, dtype=np.float32)[:, None], self.lengths.max() + 1, axis=1)
        for node in range(len(weight) - 1, len(counts) - 1, -1):
            for child in children[node]:
                self.under[child, : self.lengths[child]] = self.under[node, : self.lengths[child]]
        self.bits, self.lengths, self.under = (x[: len(counts)].copy() for x in (self.bits, self.lengths, self.under))
        # What the place alone says for a one-bit; after the end of a code nothing, as bits of a hash are even.
        self.alone = np.zeros_like(self.under)
        for depth in range(self.under.shape[1] - 1):
            on = np.flatnonzero(self.lengths > depth)
            here, below = self.under[on, depth], self.under[on, depth + 1]
            self.alone[on, depth] = np.log(below / np.maximum(here - below, 1e-3)) * (2 * (self.bits[on] >> depth & 1) - 1)
        # By place first, as all tokens are at the same place at a time.
        self.alone = np.ascontiguousarray(self.alone.T)
        self.rest_bits = rest_bits

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(symbol, bits, length)`` per word number; the first bit is the lowest."""
        symbol = np.where(words < _HASHED, words, 0)
        own = words & ((1 << self.rest_bits) - 1)
        rest = symbol == 0
        return symbol, self.bits[symbol] | np.where(rest, own << self.lengths[0], 0), self.lengths[symbol] + rest * self.rest_bits


class Mixer:
    """Mixing weights and corrections, learned from decisions in order."""

    def __init__(self):
        self.weights = np.full((3, _GATES), 0.4, dtype=np.float32)
        self.outcomes = np.zeros((2, _GATES * _STEPS))

    def mix(self, inputs: list[np.ndarray], seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First chance of a one-bit, the gates used and the place in the corrections."""
        gates = np.clip(np.log2(seen + np.float32(0.2)), 0, _GATES - 1).astype(np.int32)
        mix = sum(weights.take(gates) * values for weights, values in zip(self.weights, inputs, strict=True))
        np.clip(mix, -8, 8, out=mix)
        return 1 / (1 + np.exp(-mix)), gates, gates * _STEPS + np.rint(2 * mix + 16).astype(np.int32)

    def learn(self, inputs: list[np.ndarray], seen: np.ndarray, bit: np.ndarray, times: np.ndarray) -> None:
        """Move weights and corrections towards what the bits were, block by block."""
        blocks = -(-bit.size // _BLOCK)
        for block in range(blocks):
            # Every block takes its share of all contexts.
            own = slice(block, None, blocks)
            part, ones, often = [values[own] for values in inputs], bit[own], times[own]
            first, gates, steps = self.mix(part, seen[own])
            met = np.bincount(gates, often, _GATES) + 1000
            missed = (ones - first) * often
            for weights, values in zip(self.weights, part, strict=True):
                weights += _RATE * np.bincount(gates, missed * values, _GATES) / met
            self.outcomes += np.bincount(2 * steps + ones, often, self.outcomes.size).reshape(-1, 2).T

    def predict(self, inputs: list[np.ndarray], seen: np.ndarray) -> np.ndarray:
        """Chance of a one-bit."""
        first, _, steps = self.mix(inputs, seen)
        # The correction starts as the chance itself and gives way to what was observed.
        ones, both = (x.astype(np.float32) for x in (self.outcomes[1], self.outcomes.sum(axis=0) + 20))
        corrected = (ones.take(steps) + 20 * first) / both.take(steps)
        return np.clip((first + corrected) / 2, 1e-6, 1 - 1e-6)


def context_scores(codes: Codes, words: np.ndarray, contexts: list[np.ndarray], trained: np.ndarray) -> np.ndarray:
    """Log10 chance of each token's code after its contexts, the shorter context first.

    ``trained`` marks the tokens to learn from.  While learning, a token's own count
    is left out of what it is predicted from.
    """
    # Tokens with the same contexts stand together; equal ones are scored once, by how often they came.
    high = np.uint64(32)
    both = contexts[0] >> high << high | contexts[1] >> high
    order = np.lexsort((words, both))
    words, both = words[order], both[order]
    first = np.flatnonzero((np.diff(words, prepend=-1) != 0) | (np.diff(both, prepend=both[:1]) != 0))
    of = np.empty(words.size, dtype=np.int64)
    of[order] = np.repeat(np.arange(first.size), np.diff(first, append=words.size))
    times = np.bincount(of, trained, first.size).astype(np.float32)
    words, both = words[first], both[first]
    groups = [np.cumsum(np.diff(key, prepend=key[:1]) != 0, dtype=np.int32) for key in (both >> high, both)]

    symbol, bits, length = codes.of(words)
    symbol, length = symbol.astype(np.int32), length.astype(np.int32)
    spent, mixer = np.zeros(words.size), Mixer()
    at, depth = np.arange(words.size, dtype=np.int32), 0
    while at.size:
        symbols, lengths = symbol.take(at), length.take(at)
        bit = (bits.take(at) >> depth & 1).astype(np.int32)
        side = (2 * bit - 1).astype(np.float32)
        inputs = [codes.alone[min(depth, len(codes.alone) - 1)].take(symbols)]
        learning, nexts, pairs = np.flatnonzero(times), [], []
        shown = [inputs[0].take(learning)]
        for group in groups:
            key = 2 * group + bit
            count = np.bincount(key, times, 2 * int(group.max()) + 2).astype(np.float32)
            own, other = count.take(key), count.take(key ^ 1)
            pairs.append((own, other))
            logs = np.log(other + np.float32(0.4))
            inputs.append((np.log(own + np.float32(0.4)) - logs) * side)
            shown.append((np.log(own.take(learning) - np.float32(0.6)) - logs.take(learning)) * side.take(learning))
            # Branches that nothing was learned from share one number after all others.
            number = np.cumsum(count > 0, dtype=np.int32) - 1
            number[count == 0] = number[-1] + 1
            nexts.append(number.take(key))
        seen = pairs[1][0] + pairs[1][1]
        mixer.learn(shown, seen.take(learning) - 1, bit.take(learning), times.take(learning))
        chance = mixer.predict(inputs, seen)
        spent[at] += np.log10(np.abs(1 - bit - chance))
        depth += 1
        # Where the last word's context ends, the rest of the code costs its share of all words.
        more = lengths > depth
        ends = more & (pairs[0][0] == 0)
        left = at[ends]
        node = np.minimum(depth, codes.lengths[symbol[left]])
        share = codes.under[symbol[left], codes.lengths[symbol[left]]] / codes.under[symbol[left], node]
        hash_bits = length[left] - np.maximum(depth, codes.lengths[symbol[left]])
        spent[left] += np.log10(share) - hash_bits * np.log10(2)
        stay = np.flatnonzero(more & ~ends)
        at, times, groups = at.take(stay), times.take(stay), [group.take(stay) for group in nexts]
    return spent.take(of)


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, n)`` over all tokens of a table's ``text`` column."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter()
            for text in batch["text"]:
                found.update(tokens_of(text))
            yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    return texts.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of equal length, compressed in planes of bytes, as most numbers are small."""
    planes = [np.ascontiguousarray(c).view(np.uint8).reshape(c.size, -1).T.tobytes() for c in columns]
    return pa.compress(b"".join(planes), codec="zstd", asbytes=True)


def _unpacked(blobs: Iterable[bytes], sizes: Iterable[int], *types: type) -> list[np.ndarray]:
    """The columns of several packed blobs, one blob after the other."""
    found: list[list[np.ndarray]] = [[] for _ in types]
    widths = [np.dtype(t).itemsize for t in types]
    for blob, size in zip(blobs, sizes, strict=True):
        planes = np.frombuffer(pa.decompress(blob, size * sum(widths), codec="zstd"), dtype=np.uint8)
        for column, width, part in zip(found, widths, np.split(planes, np.cumsum(widths)[:-1] * size), strict=True):
            column.append(part.reshape(width, size).T)
    return [np.concatenate(column).copy().view(t).ravel() for column, t in zip(found, types, strict=True)]


def _cut(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each key and where it stands, in order."""
    order = np.argsort(keys, kind="stable")
    found, first = np.unique(keys[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, first[1:]) if found.size else [], strict=True)


#: What a packed row holds: documents, tokens after a context, tokens of rare words, sums of either.
_ABOUT, _CONTEXTS, _RARE, _SUMS = range(4)
_TOKENS = np.uint32, np.uint32, np.uint32, np.uint32, np.uint32
_RARE_TOKENS = np.int64, np.uint32
_HEAD = np.int64, np.int64, np.int64, np.int64, np.float64, np.int8
_SENT = "part long, stretch long, kind int, size int, blob binary"


def scored(docs: DataFrame, trains: str) -> DataFrame:
    """``(doc_id, n_bytes, trained_on, n_tokens, n_known, train_tokens, base_score, score)`` per document.

    ``trains`` is an SQL condition on ``doc_id``: the documents to learn from.  Scores
    are log10 probabilities of the tokens: ``base_score`` by smoothed word counts,
    ``score`` by the mixed model.  A NULL text has only its end.  Without anything
    to learn from, all words are unseen.

    The driver sees the ``HELD_WORDS`` most frequent words.  Word counts, codes and
    contexts cover all documents given.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
        F.coalesce(F.expr(trains), F.lit(False)).alias("trained_on"), F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("n_bytes", F.octet_length("text").cast("long"))
    vocabulary = workspace.materialize(word_counts(rows.where("trained_on")))
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    size, learned, ends = rows.agg(
        F.sum("n_bytes"), F.sum(F.when(F.col("trained_on"), F.col("n_bytes"))), F.count_if("trained_on")
    ).first()
    words = vocabulary.where(F.col("word") != F.lit(_END))
    frequent = words.orderBy(F.desc("n"), "word").limit(HELD_WORDS).toArrow()
    number = Numbers({_END: 1} | {word: i + 2 for i, word in enumerate(frequent["word"].to_pylist())})
    known = np.array([0, ends, *frequent["n"].to_pylist()])
    mass = total + distinct + 1
    rest_bits = min(max(distinct - len(frequent), 0).bit_length(), 31)
    places = (1 << rest_bits) - 1
    codes = Codes([max(mass - int((known[1:] + 1).sum()), 1), *(known[1:] + 1).tolist()], rest_bits)
    parts = (size or 0) // PART_BYTES + 1
    slices = 1 + (known * ((size or 0) / max(learned or 0, 1)) / SLICE_TOKENS).astype(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((number, known, codes, slices))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, counts, _, sliced = shared.value

        def dealt(heads: list[tuple], texts: list[np.ndarray]) -> pd.DataFrame:
            sizes = np.array([text.size for text in texts])
            # Three ends before each text stand for the words it has not had yet.
            flat = np.concatenate([part for text in texts for part in ([1, 1, 1], text)])
            at = np.arange(sizes.sum()) + np.repeat(3 * np.arange(1, sizes.size + 1), sizes)
            full, doc = flat[at], np.repeat(np.arange(sizes.size), sizes)
            word, one, two, three = (narrow(flat[at - k]) for k in range(4))
            often, before, first = (sliced[np.where(w < _HASHED, w, 0)] for w in (one, two, three))
            ids, trained = np.array([[head[1] or 0, head[3]] for head in heads]).T
            # After two very frequent words the one before them decides too, after three the document does.
            pair = np.minimum(often, before)
            stretch = (at - np.repeat(np.cumsum(sizes) - sizes, sizes)) // _STRETCH
            whole = mixed(ids[doc], stretch) % np.minimum(pair, first).astype(np.uint64)
            piece = (mixed(two, mixed(three, whole) % pair.astype(np.uint64)) % often.astype(np.uint64)).astype(np.int64)
            piece += often * whole.astype(np.int64)
            part = (mixed(one, piece) % np.uint64(parts)).astype(np.int64)
            doc_and_use = 2 * doc + trained[doc]
            sent = []
            for key, cut in _cut(part):
                blob = _packed(*(c[cut].astype(t) for c, t in zip((word, one, two, piece, doc_and_use), _TOKENS, strict=True)))
                sent.append((key, _CONTEXTS, cut.size, blob))
            rare = full >= _HASHED
            unheld, its_doc = full[rare], doc_and_use[rare]
            for key, cut in _cut((mixed(unheld & places) % np.uint64(parts)).astype(np.int64)):
                sent.append((-1 - key, _RARE, cut.size, _packed(unheld[cut], its_doc[cut].astype(np.uint32))))
            seen = np.where(rare, 0, counts[np.where(rare, 0, full)])
            about = (
                ids, np.array([head[2] for head in heads]), sizes, np.bincount(doc, ~rare & (seen > 0), sizes.size).astype(np.int64),
                np.bincount(doc, np.log10(seen + 1), sizes.size), np.array([2 * (head[1] is None) + head[3] for head in heads], dtype=np.int8),
            )
            sent.append((sent[0][0], _ABOUT, sizes.size, _packed(*about)))
            part, kind, size, blob = zip(*sent, strict=True)
            return pd.DataFrame({"part": part, "stretch": heads[0][0], "kind": kind, "size": size, "blob": blob})

        heads, texts, waiting = [], [], 0
        for batch in batches:
            ids = [None if pd.isna(d) else int(d) for d in batch["doc_id"]]
            for *head, text in zip(batch["row"], ids, batch["n_bytes"], batch["trained_on"], batch["text"], strict=True):
                heads.append(tuple(head))
                texts.append(np.array([numbers[word] for word in tokens_of(text)], dtype=np.int64))
                waiting += texts[-1].size
                if waiting >= _DEALT or len(heads) >= _DEALT_DOCS:
                    yield dealt(heads, texts)
                    heads, texts, waiting = [], [], 0
        if heads:
            yield dealt(heads, texts)

    def after_contexts(sent: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Documents of the tokens, and the log10 chance of each token's code."""
        word, one, two, piece, doc = (c.astype(np.int64) for c in _unpacked(sent["blob"], sent["size"], *_TOKENS))
        contexts = [mixed(one, piece), mixed(one, two, piece)]
        return doc >> 1, context_scores(shared.value[2], word, contexts, doc & 1 == 1)[:, None]

    def of_rare_words(sent: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Documents of the tokens, and what each adds to the score, to the logarithms of counts and to the known tokens."""
        word, doc = _unpacked(sent["blob"], sent["size"], *_RARE_TOKENS)
        own, of = np.unique(word, return_inverse=True)
        n = np.bincount(of, doc & 1, own.size)
        # Words in the same place of the code share its chance by their counts.
        _, place = np.unique(own & places, return_inverse=True)
        room = np.log10(np.bincount(place, np.where(n > 0, n + 1, 0)) + 1)[place]
        logs = np.log10(n + 1)
        return (doc >> 1).astype(np.int64), np.stack([logs - room, logs, n > 0], axis=1)[of]

    def score(sent: pd.DataFrame) -> pd.DataFrame:
        about = sent["kind"] == _ABOUT
        tokens = sent[~about].reset_index(drop=True)
        doc, values = (of_rare_words if tokens["kind"].iloc[0] == _RARE else after_contexts)(tokens)
        blob = np.repeat(np.arange(len(tokens)), tokens["size"])
        pairs, of = np.unique(blob << 32 | doc, return_inverse=True)
        sums = [np.bincount(of, column) for column in values.T]
        if len(sums) == 1:
            sums = [sums[0].astype(np.float32)]
        cuts = np.searchsorted(pairs, np.arange(len(tokens) + 1) << 32)
        back = [
            _packed((pairs[low:high] & 0xFFFFFFFF).astype(np.uint32), *(s[low:high] for s in sums))
            for low, high in zip(cuts[:-1], cuts[1:], strict=True)
        ]
        # A row of sums has as many columns as its kind says.
        summed = tokens.assign(kind=_SUMS + len(sums), size=np.diff(cuts), blob=back)
        return pd.concat([sent[about], summed])

    def gathered(sent: pd.DataFrame) -> pd.DataFrame:
        about = sent[sent["kind"] == _ABOUT]
        doc_id, n_bytes, n_tokens, n_known, logs, flags = _unpacked(about["blob"], about["size"], *_HEAD)
        spent, known = np.zeros((2, doc_id.size))
        for columns, (given, base, seen) in ((1, (spent, None, None)), (3, (spent, logs, known))):
            back = sent[sent["kind"] == _SUMS + columns]
            if len(back):
                doc, *values = _unpacked(back["blob"], back["size"], np.uint32, *[np.float32 if columns == 1 else np.float64] * columns)
                for total, value in zip((given, base, seen), values, strict=False):
                    total += np.bincount(doc, value, doc_id.size)
        return pd.DataFrame({
            "doc_id": pd.array(doc_id, dtype="Int64"), "n_bytes": n_bytes, "trained_on": flags & 1 == 1, "n_tokens": n_tokens,
            "n_known": n_known + known.astype(np.int64), "logs": logs, "score": spent,
        }).assign(doc_id=lambda out: out["doc_id"].mask(flags > 1))

    dealt = rows.select("row", "doc_id", "n_bytes", "trained_on", "text").mapInPandas(deal, _SENT)
    sums = dealt.groupBy("part").applyInPandas(score, _SENT)
    found = sums.groupBy("stretch").applyInPandas(
        gathered, "doc_id long, n_bytes long, trained_on boolean, n_tokens long, n_known long, logs double, score double"
    )
    return found.select(
        "doc_id", "n_bytes", "trained_on", "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(mass))).alias("base_score"), "score",
    )


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all documents under a model of six sevenths of them; the others are held out."""
    out = scored(spark.read.parquet(f"{tables}/documents.parquet"), "crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 7 <> 2")
    bits = -F.col("score") * float(np.log2(10))
    return out.select(
        "doc_id", (~F.col("trained_on")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
        F.when(F.col("n_bytes") > 0, bits / F.col("n_bytes")).alias("bits_per_byte"),
    )


ship_by_value(__name__)
