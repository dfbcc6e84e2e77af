"""Compress vectors to a few bytes: each part of a vector becomes the number of the nearest entry in its codebook.

Codebooks are learned over all vectors in whole numbers, so every cluster gives the
same result.  The nearest entry is found by walking lists: every entry has a list of
all entries by distance from it, and the walk moves to another entry's list as soon
as that entry is nearer.  By the triangle inequality nothing nearer lies further than
twice the current distance from the current entry, so the walk ends there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import workspace
from marquee.shipping import ship_by_value

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Scaled components are held within this, so that squared distances stay exact.
LIMIT = 1 << 27
#: Entries of a list that are compared at once, and vectors that are searched for together.
_STRIDE, _TOGETHER = 16, 4096


class Codebook:
    """Entries of one part, and for each a list of all entries, the nearest first."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = np.square(entries[:, None] - entries[None]).sum(axis=2)
        order = np.argsort(apart, axis=1, kind="stable")
        # Lists are filled up to whole strides with places that are too far for any search.
        fill = ((0, 0), (0, -len(entries) % _STRIDE))
        self.lists = np.pad(order, fill)
        self.apart = np.pad(np.take_along_axis(apart, order, axis=1), fill, constant_values=np.iinfo(np.int64).max)

    def nearest(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry to each row, the lowest of equals, and its squared distance."""
        found = [self._walked(wanted[at : at + _TOGETHER]) for at in range(0, len(wanted), _TOGETHER)]
        return tuple(np.concatenate(column) for column in zip(*found, strict=True))

    def _walked(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        entry = np.zeros(len(wanted), dtype=np.int64)
        distance = np.square(wanted - self.entries[0]).sum(axis=1)
        place = np.zeros_like(entry)
        visited = np.zeros((len(wanted), len(self.entries)), dtype=bool)
        visited[:, 0] = True
        walking = np.arange(len(wanted))
        while walking.size:
            here = entry[walking, None], place[walking, None] + np.arange(_STRIDE)
            others = self.lists[here]
            # Squared distances: four times as much is twice as far.
            close = self.apart[here] <= 4 * distance[walking, None]
            row, column = np.nonzero(close & ~visited[walking[:, None], others])
            other, who = others[row, column], walking[row]
            visited[who, other] = True
            measured = np.full(others.shape, np.iinfo(np.int64).max)
            measured[row, column] = np.square(wanted[who] - self.entries[other]).sum(axis=1)
            least = measured.min(axis=1)
            best = np.where(measured == least[:, None], others, len(self.entries)).min(axis=1)
            jumps = (least < distance[walking]) | ((least == distance[walking]) & (best < entry[walking]))
            moved = walking[jumps]
            entry[moved], distance[moved], place[moved] = best[jumps], least[jumps], 0
            place[walking[~jumps]] += _STRIDE
            walking = walking[jumps | (close[:, -1] & (place[walking] < self.lists.shape[1]))]
        return entry, distance


def _filled(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, short ones filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(lengths), width), dtype=np.int64)
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return rows


def kept(vectors: DataFrame, vector: str, scale: int = SCALE) -> DataFrame:
    """Rows whose vector has no NULL and no NaN or infinite component, with it as whole numbers in ``scaled``."""
    x = F.col(vector)
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    scaled = F.transform(x, lambda c: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(c.cast("double") * scale))).cast("int"))
    return vectors.where(x.isNotNull() & finite).withColumn("scaled", scaled)


def learned(scaled: DataFrame, first: Column, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks over the ``scaled`` vectors, as an array of parts, entries and components.

    They start as the parts of the first vectors by ``first`` (equal ones by their
    components) and move to the mean of what is nearest to them.  The driver sees the
    codebooks and sums for them, whose size is fixed by the parameters.
    """
    longest = scaled.agg(F.max(F.size("scaled"))).first()[0] or 0
    width = max(-(-longest // parts), 1)
    start = scaled.orderBy(first, "scaled").limit(entries).select("scaled").toArrow()["scaled"].combine_chunks()
    books = _filled(start, parts * width).reshape(-1, parts, width).transpose(1, 0, 2)
    totals = [f"total_{i}" for i in range(width)]
    for _ in range(rounds if len(start) else 0):
        sums = scaled.select("scaled").mapInArrow(_summing(books), f"part int, entry int, n long, {' long, '.join(totals)} long")
        rows = sums.groupBy("part", "entry").agg(F.sum("n"), *(F.sum(total) for total in totals)).toArrow()
        part, entry, n, *total = (column.to_numpy() for column in rows.columns)
        books = books.copy()
        books[part, entry] = np.stack(total, axis=1) // n[:, None]
    return books


def _summing(books: np.ndarray) -> Callable:
    """Task that sums what is nearest to each entry, in one row per entry."""
    parts, entries, width = books.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = [Codebook(book) for book in books]
        sums = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for batch in batches:
            rows = _filled(batch.column(0), parts * width).reshape(-1, parts, width)
            for k, book in enumerate(ready):
                if len(rows):
                    np.add.at(sums[k], book.nearest(rows[:, k])[0], np.pad(rows[:, k], ((0, 0), (1, 0)), constant_values=1))
        part, entry = np.nonzero(sums[:, :, 0])
        columns = [part.astype(np.int32), entry.astype(np.int32), *sums[part, entry].T]
        names = ["part", "entry", "n", *(f"total_{i}" for i in range(width))]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(column)) for column in columns], names)

    return summed


def coded(scaled: DataFrame, books: np.ndarray, *carry: str) -> DataFrame:
    """Carried columns, ``code`` (two hexadecimal digits per part) and ``error``, the squared distance it leaves."""
    parts, _, width = books.shape

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = [Codebook(book) for book in books] if books.size else []
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _filled(batch.column(len(carry)), parts * width).reshape(-1, parts, width)
            found = [book.nearest(rows[:, k]) for k, book in enumerate(ready)]
            codes = [row.tobytes().hex() for row in np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)]
            errors = np.sum([distance for _, distance in found], axis=0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(carry)], pa.array(codes), pa.array(errors)], [*carry, "code", "error"]
            )

    rows = scaled.select(*carry, "scaled")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]]
    return rows.mapInArrow(code, ", ".join([*fields, "code string", "error long"]))


def compressed_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Codes of all embeddings, with the error summed over each label and a digest of the codebooks.

    Vectors that are NULL or hold a NULL, NaN or infinite component are left out.
    Where lengths differ, or four does not divide them, vectors are filled up with
    zeros.  Repeated rows count as often as they stand; rows without an id are the
    last to start a codebook.
    """
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    scaled = workspace.materialize(kept(vectors, "embedding").select("vec_id", "label", "scaled"))
    books = learned(scaled, F.col("vec_id").asc_nulls_last())
    codes = workspace.materialize(coded(scaled, books, "vec_id", "label"))
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


ship_by_value(__name__)
