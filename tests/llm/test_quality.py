import re
from collections import Counter

from made_up import ODD_TEXTS, documents, prose, write_documents

from marquee.llm import quality


def expected(text):
    text = text or ""
    words = [w for w in re.split(r"[ \t-\r]+", text) if w]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    count = Counter(windows)
    marked = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    repeats = len(lines) - len(set(lines))
    symbols = sum(c in "#*$%&|<>" for c in text)
    failed = len(words) < 50 or 100 * len(marked) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, repeats, len(marked), failed


def test_matches_plain_python(spark, tmp_path):
    texts = [*ODD_TEXTS, "a b c x a b c a b c a", "a a a a a", "a b c", "a b c a b c", "é#* <x>\n \nq\nq\n q\nq"]
    texts += ["\n".join([prose(i, 40), prose(i % 3, 9), prose(i, 12 * (i % 4))]) for i in range(30)]
    rows = quality.document_quality(spark, write_documents(spark, tmp_path, texts)).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in rows} == {i: expected(t) for i, t in enumerate(texts)}
    assert all(r.kept == (not r.base_failed) for r in rows)


def hosts(spark, counts):
    """Made-up hosts with a number of good and of failing documents each."""
    rows = [(host, good) for host, (n_good, n_bad) in counts.items() for good in [True] * n_good + [False] * n_bad]
    return spark.createDataFrame(
        [(i, prose(i, 60) if good else "short", host) for i, (host, good) in enumerate(rows)],
        "doc_id long, text string, source string",
    )


def test_bad_hosts_lose_their_good_documents(spark):
    counts = {f"clean{i}": (20 + i, i % 3) for i in range(12)} | {"junk": (2, 60), "tiny": (0, 1), None: (3, 40)}
    docs = hosts(spark, counts)
    kept = Counter(r.source for r in quality.good_documents(docs).collect())
    assert kept == {host: good for host, (good, _) in counts.items() if good and host != "junk"}
    rates = {r.host: r for r in quality.host_verdicts(quality.measured(docs)).collect()}
    assert rates["junk"].host_rejected
    assert not rates["tiny"].host_rejected


def test_documents_keep_their_columns(spark):
    docs = documents(spark, [prose(3, 70), None, prose(3, 70)], [5, None, 5])
    assert quality.good_documents(docs).columns == docs.columns
    assert quality.good_documents(docs).count() == 2
    assert quality.good_documents(documents(spark, [])).count() == 0


def test_hosts_full_of_noise_are_rejected_and_clean_ones_stay(spark):
    menu = "\n".join(["home about contact help"] * 3 + [prose(2, 60)])
    kinds = {
        "symbols": lambda i: prose(i, 60) + " <b>" * 6, "menus": lambda i: f"{menu} {i}", "clean": lambda i: prose(i, 60),
        "mixed": lambda i: prose(i, 60) + " ###" * (5 * (i % 2)),
    }
    rows = [(i, text(i), host) for host, text in kinds.items() for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert not quality.measured(docs).where("base_failed").count()
    assert Counter(r.source for r in quality.good_documents(docs).collect()) == {"clean": 40, "mixed": 40}
