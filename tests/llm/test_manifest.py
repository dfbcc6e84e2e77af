import hashlib
import zlib

import pytest
from made_up import ODD_TEXTS, prose

from marquee.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, digest string, rank string"
LOWER = {c: c + 32 for c in range(65, 91)}


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def levels(nodes):
    """All levels of a tree held in one list, the leaves first."""
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i : i + 16]) for i in range(0, len(out[-1]), 16)])
    return out


def way_up(tree, index):
    """``(siblings before, siblings after)`` per level."""
    way = []
    for level in tree[:-1]:
        run = index // 16 * 16
        way.append(("".join(level[run:index]), "".join(level[index + 1 : run + 16])))
        index //= 16
    return way


def plain_manifest(rows):
    sources = {}
    for row in rows:
        sources.setdefault((row[3] is not None, (row[3] or "").encode()), []).append((row[0] is not None, row[0] or 0, leaf(*row), row))
    trees = [levels([r[2] for r in sorted(group, key=lambda r: r[:3])]) for _, group in sorted(sources.items())]
    top = levels([tree[-1][0] for tree in trees])
    out = []
    for place, ((_, group), tree) in enumerate(zip(sorted(sources.items()), trees, strict=True)):
        for index, (_, _, own, row) in enumerate(sorted(group, key=lambda r: r[:3])):
            way = way_up(tree, index) + way_up(top, place)
            node = own
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[1] is not None:
                node = leaf(row[0], row[1].translate(LOWER), *row[2:])
            for before, after in way:
                node = digest(before, node, after)
            proof = digest(*(side for step in way for side in step))
            out.append((row[0], own, tree[-1][0], top[-1][0], proof, node, node == top[-1][0]))
    return sorted(out, key=str)


def result(spark, folder, rows, **options):
    spark.createDataFrame([(*r, "t", "d", "r") for r in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return sorted((tuple(r) for r in manifest.verified_documents(spark, str(folder), **options).collect()), key=str)


ODD = [(i, t, "en", None if i % 3 else "é", None) for i, t in enumerate(ODD_TEXTS)]
ODD += [(None, "No id", None, "z", 5), (None, "No id", None, "z", 5), (3, "Again", "en", "é", 5), (3, "Again", "en", "é", 5), (10, "ABC", "en", "é", 3)]


# Builders of one level make blocks of 16, so these trees have up to three strata.
@pytest.mark.parametrize("height", [1, 3])
def test_proofs_equal_those_of_whole_trees(spark, tmp_path, height):
    rows = [(i * 3 % 1009, prose(i, 4).title(), "en", f"s{i % 20 if i % 2 else 0}", i) for i in range(1009)] + ODD
    found = result(spark, tmp_path, rows, height=height)
    assert found == plain_manifest(rows)
    assert 0 < sum(not r[-1] for r in found) < 300


@pytest.mark.parametrize("rows", [[], [(5, "Only", "en", "s", 4)], [(i, "x", None, f"s{i}", 1) for i in range(40)]])
def test_small_tables(spark, tmp_path, rows):
    assert result(spark, tmp_path, rows) == (plain_manifest(rows) if rows else [])


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 255, 256, 257, 300])
def test_closed_form_positions_follow_the_log(leaves):
    height = manifest._levels(leaves, 3)
    names = [digest(str(i)) for i in range(leaves)]
    log = manifest.postorder(names, height)
    tree = levels(names)
    places = [manifest.position(k, i, leaves, height) for k, level in enumerate(tree) for i in range(len(level))]
    assert sorted(places) == list(range(len(log)))
    assert [log[place] for place in places] == [node for level in tree for node in level]
