import hashlib
import re

from made_up import ODD_TEXTS, documents, prose, write_documents

from marquee import workspace
from marquee.llm import decontaminate

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ITEMS = [
    (1, prose(50, 40)),
    (2, prose(51, 13)),
    (3, "short Item here"),
    (4, None),
    (5, "..."),
    (10, prose(50, 40)),
    (11, "echo " * 20),
    (12, "word"),
]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))


def expected(text, items=ITEMS):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(13, len(item))
        runs = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(doc) - size + 1):
            if tuple(doc[i : i + size]) in runs:
                hit |= set(range(i, i + size))
                found.add(str(item_id))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(doc), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(doc)


def benchmark(spark, items=ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def passages():
    """Texts around made-up benchmark passages of many lengths and offsets."""
    item = prose(50, 40).split()
    texts = [*ODD_TEXTS, "a SHORT item, HERE: yes", "echo " * 13, "echo " * 12, prose(51, 13).upper()]
    for i in range(40):
        part = item[i % 20 : i % 20 + 10 + i % 9]
        texts.append(" ".join([prose(i, 7 * i), *part, prose(i + 3, 5), *part[:13]]))
    return texts


def test_matches_plain_python(spark, tmp_path):
    texts = passages()
    benchmark(spark).write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = decontaminate.document_contamination(spark, write_documents(spark, tmp_path, texts)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == {i: expected(t) for i, t in enumerate(texts)}


def test_texts_are_read_without_being_shuffled(spark, tmp_path, monkeypatch):
    plans, write = [], workspace.materialize

    def recorded(df):
        if any("documents.parquet" in file for file in df.inputFiles()):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df)

    monkeypatch.setattr(workspace, "materialize", recorded)
    benchmark(spark).write.parquet(f"{tmp_path}/benchmark.parquet")
    tables = write_documents(spark, tmp_path, passages())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # No table counts as small here, as with many documents.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert decontaminate.document_contamination(spark, tables).where("contaminated").count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(plans) == 1 and "SortMergeJoin" not in plans[0]


def test_clean_documents_keep_their_columns_and_repeats(spark):
    dirty, clean = prose(50, 40), prose(7, 90)
    docs = documents(spark, [dirty, dirty, clean, clean, None, clean], [1, 1, 2, 2, None, None])
    kept = decontaminate.clean_documents(docs, benchmark(spark))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, ""), (0, clean), (2, clean), (2, clean)]
    assert decontaminate.clean_documents(docs, benchmark(spark, [])).count() == 6
    assert decontaminate.contamination(documents(spark, []), benchmark(spark)).count() == 0
