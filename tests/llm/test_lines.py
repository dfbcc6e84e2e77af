import hashlib
from collections import defaultdict

import pytest
from made_up import ODD_TEXTS, documents, prose, write_documents

from marquee.llm import lines

SPACE = " \t\n\x0b\x0c\r"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(texts):
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[line.strip(SPACE).translate(UPPER)].add(i)
    out = {}
    for i, text in enumerate(texts):
        all_lines = (text or "").split("\n")
        kept = []
        for line in all_lines:
            key = line.strip(SPACE).translate(UPPER)
            if len(key) < 20 or len(holders[key]) < 3 or max(holders[key]) == i:
                kept.append(line)
        digest = hashlib.sha256("\n".join(kept).encode()).hexdigest()
        out[i] = (i, len(all_lines), len(all_lines) - len(kept), digest)
    return out


@pytest.mark.parametrize("crowded_one_in", [1000, 4, 1])
def test_matches_plain_python(spark, tmp_path, monkeypatch, crowded_one_in):
    """Whether all, some or none of the shared lines count as crowded."""
    monkeypatch.setattr(lines, "CROWDED_ONE_IN", crowded_one_in)
    shared = ["All rights reserved by nobody.", "  all RIGHTS reserved by nobody.\t", "äöüäöüäöüäöüäöüäöüä", "äöüäöüäöüäöüäöüäöüäöÜ"]
    texts = [*ODD_TEXTS]
    for i in range(12):
        texts.append("\n".join([prose(i, 9), shared[i % 4], prose(i % 5, 6), shared[3], shared[i % 2], ""]))
    rows = lines.line_deduplication(spark, write_documents(spark, tmp_path, texts)).collect()
    assert {r[0]: tuple(r) for r in rows} == expected(texts)


def test_rows_without_id_and_repeated_ids(spark):
    line = "a line that is long enough to count"
    docs = documents(spark, [line, line, line, line, line], [1, 1, 2, None, None])
    assert {r.n_dropped for r in lines.without_shared_lines(docs).collect()} == {0}
    docs = documents(spark, [line, line, line, line, line], [1, 1, 2, 3, None])
    got = sorted((r.doc.doc_id or 0, r.kept_text) for r in lines.without_shared_lines(docs).collect())
    assert got == [(0, line), (1, ""), (1, ""), (2, ""), (3, line)]
    assert lines.without_shared_lines(documents(spark, [])).count() == 0
