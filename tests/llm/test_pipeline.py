from array import array

import pytest
from made_up import ODD_TEXTS, documents, prose, write_documents
from tokenizers import Tokenizer

from marquee.llm import packing

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def made_up_corpus():
    """Good texts, a copy in capitals, a shared line, a short text and a copied benchmark passage."""
    line = "this made-up notice stands in many documents"
    texts = [f"{prose(i, 90)}\n{line}" for i in range(6)]
    return [*texts, prose(0, 90).upper(), "short", f"{prose(20, 60)} {prose(50, 40)}", *ODD_TEXTS]


def test_each_stage_does_its_part(spark, tmp_path):
    folder = write_documents(spark, tmp_path, made_up_corpus())
    items = spark.createDataFrame([(1, prose(50, 40))], "item_id long, text string")
    items.write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder))
        assert docs.columns == columns
        ids[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert ids["quality_rules"] == {*range(7), 8, 17, 18}
    assert ids["line_deduplication"] == ids["quality_rules"]
    assert ids["near_deduplication"] == {*range(6), 8, 17}
    assert ids["benchmark_decontamination"] == {*range(6), 17}
    tokenizer = Tokenizer.from_file(packing.default_tokenizer_file())
    texts = {r.doc_id: tokenizer.encode(r.text, add_special_tokens=False).ids for r in docs.collect()}
    found = {doc_id: [] for doc_id in {*range(6), 17}}
    for r in sorted(corpus_pipeline.run(spark, folder).collect(), key=lambda r: (r.doc_id, r.piece)):
        ids = array("I", bytes(r.ids)).tolist()
        assert (r.start, r.length) == (len(found[r.doc_id]), len(ids))
        found[r.doc_id] += ids
    assert found == {doc_id: [*ids, packing.END_ID] for doc_id, ids in texts.items()}


def test_stages_take_empty_tables_and_missing_ids(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for rows, left in (([], 0), ([prose(3, 80)] * 2, 1)):
        docs = documents(spark, rows, [None] * len(rows))
        for _, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.materialize(stage(spark, docs, str(tmp_path)))
        assert docs.count() == left
