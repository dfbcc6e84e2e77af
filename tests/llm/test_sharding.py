import zlib

import pytest
from made_up import ODD_TEXTS, documents, prose, write_documents

from marquee.llm import sharding


def test_every_row_gets_one_gapless_place(spark, tmp_path):
    rows = sharding.document_shards(spark, write_documents(spark, tmp_path)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(ODD_TEXTS)))
    for r in rows:
        text = (ODD_TEXTS[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(text) + 1, zlib.crc32(text), "bytes")
    for shard in {r.shard for r in rows}:
        places = sorted(r.slot for r in rows if r.shard == shard)
        assert places == list(range(len(places)))


def test_shards_hold_nearly_equal_bytes(spark, tmp_path):
    docs = documents(spark, [prose(i, 20 + i % 50) for i in range(800)])
    totals = [r[1] for r in sharding.sharded(docs, 8, f"{tmp_path}/map").groupBy("shard").sum("size").collect()]
    assert len(totals) == 8
    assert max(totals) - min(totals) < 0.01 * sum(totals) / 8


def test_rebalancing_moves_few_slots_and_keeps_versions(spark, tmp_path):
    folder = f"{tmp_path}/map"
    docs = documents(spark, [prose(i, 30) for i in range(600)])
    before = {r.doc_id: r.shard for r in sharding.sharded(docs, 4, folder).collect()}
    after = {r.doc_id: r.shard for r in sharding.sharded(docs, 5, folder).collect()}
    moved = [i for i in before if before[i] != after[i]]
    assert 0.1 < len(moved) / 600 < 0.3
    assert sharding.latest_map(spark, folder)[0] == 2
    assert spark.read.parquet(folder).select("version").distinct().count() == 2


def test_repeated_rows_missing_ids_and_empty_tables(spark, tmp_path):
    docs = documents(spark, ["same", "same", "x", "y", None], [7, 7, None, None, None])
    rows = sharding.sharded(docs, 2, f"{tmp_path}/map").collect()
    assert len({(r.shard, r.place) for r in rows}) == 5
    assert sharding.sharded(documents(spark, []), 2, f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("shards", [1, 3])
def test_assignment_covers_all_slots(shards):
    sizes = {slot: 1 + slot % 5 for slot in range(50)}
    placed = sharding.assign(sizes, shards)
    assert placed.keys() == sizes.keys()
    assert set(placed.values()) == set(range(shards))
