import hashlib
import random

import numpy as np
from made_up import ODD_TEXTS, documents, prose, write_documents

from marquee.llm import suffixes


def expected(texts):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        runs = sum(g and not gone[k - 1] if k else g for k, g in enumerate(gone))
        out[i] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def overlapping_texts(count=70, seed=11):
    """Made-up texts cut from a few sources at random places, so that repeats start and end anywhere."""
    rng = random.Random(seed)
    sources = [prose(i, 200) for i in range(4)] + ["ab" * 400, "é日" * 150]
    texts = []
    for _ in range(count):
        parts = []
        for _ in range(rng.randint(1, 5)):
            source = rng.choice(sources)
            start = rng.randrange(len(source) - 50)
            parts.append(source[start : start + rng.choice([40, 99, 100, 101, 160, 400])])
        texts.append(rng.choice(["", " ", "|"]).join(parts))
    return texts


def test_matches_plain_python(spark, tmp_path, monkeypatch):
    texts = [*ODD_TEXTS[:6], "x" * 3000, *ODD_TEXTS[8:], *overlapping_texts()]
    folder = write_documents(spark, tmp_path, texts)
    for part, crowd in ((1 << 20, 20_000), (150, 7)):
        monkeypatch.setattr(suffixes, "_PART", part)
        monkeypatch.setattr(suffixes, "_CROWD", crowd)
        rows = suffixes.document_repeats(spark, folder).collect()
        assert {r.doc_id: tuple(r)[1:] for r in rows} == expected(texts)


def test_multikey_order_sorts_by_all_columns():
    rng = np.random.default_rng(1)
    columns = [rng.integers(0, high, 5000) for high in (3, 20, 1000)]
    order = suffixes.multikey_order(columns, small=50)
    rows = list(zip(*(c[order].tolist() for c in columns), strict=True))
    assert rows == sorted(rows)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = prose(1, 100)
    docs = documents(spark, [text, text, text, text, None], [1, 1, 2, None, None])
    rows = sorted((r.doc_id or 0, r.n_removed) for r in suffixes.without_repeats(docs).collect())
    assert rows == [(0, 0), (0, 0), (1, 0), (1, 0), (2, len(text))]
    assert suffixes.without_repeats(documents(spark, [])).count() == 0
