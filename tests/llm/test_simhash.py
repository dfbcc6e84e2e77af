import random

import numpy as np
import xxhash
from made_up import ODD_TEXTS, documents, prose, write_documents

from marquee.llm import simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    ones = [sum(xxhash.xxh64_intdigest(s, 42) >> bit & 1 for s in shingles) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * ones[bit] > len(shingles))


def components(ids, prints, max_bits=4):
    """Smallest reachable id, by comparing every pair."""
    root = list(range(len(ids)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits:
                root[find(i)] = find(j)
    smallest = {}
    for i, doc in enumerate(ids):
        smallest[find(i)] = min(doc, smallest.get(find(i), doc))
    return [smallest[find(i)] for i in range(len(ids))]


def test_matches_plain_python(spark, tmp_path):
    texts = [*ODD_TEXTS]
    for i in range(60):
        words = prose(i % 9, 150).split()
        if i % 2:
            words[i] = "changed"
        texts.append(" ".join(words))
    folder = write_documents(spark, tmp_path, texts)
    prints = [plain_fingerprint(t) for t in texts]
    groups = components(range(len(texts)), prints)
    for segments in (3, 2):
        rows = simhash.near_duplicate_documents(spark, folder, segments).collect()
        assert {r[0]: tuple(r)[1:] for r in rows} == {i: (f"{prints[i]:016x}", groups[i]) for i in range(len(texts))}


def near_crowds(count, seed=5):
    """Made-up fingerprints: chains and crowds around a few centres, and some alone."""
    rng = random.Random(seed)
    prints = set()
    for _ in range(6):
        centre = rng.getrandbits(64)
        for _ in range(count):
            flipped = centre
            for bit in rng.sample(range(64), rng.randint(0, 7)):
                flipped ^= 1 << bit
            prints.add(flipped)
    return sorted(prints | {rng.getrandbits(64) for _ in range(count)})


def test_links_connect_all_close_fingerprints(spark, monkeypatch):
    prints = near_crowds(60)
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    expected = components(signed, prints)
    for segments, block in ((3, 4096), (3, 25), (2, 4096), (5, 40)):
        monkeypatch.setattr(simhash, "_BLOCK", block)
        table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
        links = simhash.fingerprint_links(table, 4, segments)
        found = {r.node: r.component for r in simhash.connected_components(links).collect()}
        assert [found.get(p, p) for p in signed] == expected


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, [prose(1, 60)] * 3 + [prose(2, 60)], [4, 4, None, None])
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect() if r.component_id)
    assert got == [(0, 4), (4, 4), (4, 4)]
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
