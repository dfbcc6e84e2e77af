import hashlib
import math

import numpy as np

from marquee.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, scaled string"


def plain_codes(rows, entries=256):
    """The same codes by comparing every part with every entry, row by row."""
    rows = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = [[math.floor(1024 * float(np.float32(x))) for x in r[1]] for r in rows]
    width = -(-max(map(len, whole)) // 4)
    whole = [[*v, *[0] * (4 * width - len(v))] for v in whole]
    first = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0, whole[i]))[:entries]
    parts = [[tuple(v[k * width : (k + 1) * width]) for v in whole] for k in range(4)]
    books = [[part[i] for i in first] for part in parts]

    def assigned(part, book):
        return [min((sum((a - b) ** 2 for a, b in zip(p, e, strict=True)), i) for i, e in enumerate(book)) for p in part]

    for _ in range(4):
        for part, book in zip(parts, books, strict=True):
            members = {}
            for p, (_, i) in zip(part, assigned(part, book), strict=True):
                members.setdefault(i, []).append(p)
            for i, own in members.items():
                book[i] = tuple(sum(column) // len(own) for column in zip(*own, strict=True))
    last = [assigned(part, book) for part, book in zip(parts, books, strict=True)]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    codes = [("".join(f"{i:02x}" for _, i in of_parts), sum(d for d, _ in of_parts)) for of_parts in zip(*last, strict=True)]
    errors = {}
    for row, (_, error) in zip(rows, codes, strict=True):
        errors[row[2]] = errors.get(row[2], 0) + error
    return sorted(((r[0], *c, errors[r[2]], digest) for r, c in zip(rows, codes, strict=True)), key=str)


def codes_of(spark, folder, rows):
    spark.createDataFrame([(*r, "c", "s") for r in rows], SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    return sorted((tuple(r) for r in vector_codes.compressed_embeddings(spark, str(folder)).collect()), key=str)


def made_up(count, length, seed=0):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(12, length))
    return [
        (i, (centres[i % 12] + 0.3 * draw.normal(size=length)).astype(np.float32).tolist(), None if i % 5 == 0 else i % 3)
        for i in range(count)
    ]


def test_codes_equal_a_full_comparison(spark, tmp_path):
    odd = [
        (1, None, 1), (2, [1.0, None] * 4, 1), (3, [float("nan")] * 8, 1), (4, [float("inf")] * 8, 2),
        (None, [0.5] * 8, None), (7, [0.5] * 8, None), (7, [0.5] * 8, None), (9, [-0.0001] * 8, 2), (11, [1e30] * 8, 2),
    ]
    rows = made_up(400, 8) + odd[:-1]
    assert codes_of(spark, tmp_path, rows) == plain_codes(rows)
    assert len(codes_of(spark, tmp_path / "far", odd)) == 5


def test_few_vectors_of_different_lengths(spark, tmp_path):
    rows = [(i, [0.1 * i] * (5 + i % 3), i % 2) for i in range(9)] + [(20, [], 1)]
    assert codes_of(spark, tmp_path, rows) == plain_codes(rows)


def test_no_vectors(spark, tmp_path):
    assert codes_of(spark, tmp_path, []) == []


def test_walk_finds_the_lowest_of_equal_entries():
    draw = np.random.default_rng(3)
    # Few different values, so that many entries are equally near.
    entries, wanted = draw.integers(0, 4, size=(200, 3)), draw.integers(0, 4, size=(5000, 3))
    distances = np.square(wanted[:, None] - entries[None]).sum(axis=2)
    entry, distance = vector_codes.Codebook(entries).nearest(wanted)
    assert (entry == distances.argmin(axis=1)).all()
    assert (distance == distances.min(axis=1)).all()
