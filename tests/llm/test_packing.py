import os
import zlib
from array import array
from collections import defaultdict

import pytest
from made_up import ODD_TEXTS, documents, prose, write_documents
from tokenizers import Tokenizer

from marquee.llm import packing


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_ids_equal_whole_text_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoder = packing.WordEncoder(tokenizer, memory=50)
    texts = [*ODD_TEXTS, "A.b 12,5 we've o'clock ΣΑΣ é ́x a b c\x1cd don't. stop... end.'s"]
    for text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert array("I", encoder.ids(text or "")).tolist() == ids


def test_pieces_fill_sequences_without_gaps(spark, tmp_path, tokenizer_file):
    texts = [*ODD_TEXTS, *(prose(i, 5 + 13 * (i % 40)) for i in range(300))]
    rows = packing.packed_documents(spark, write_documents(spark, tmp_path, texts), tokenizer_file).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        mine = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        cuts = [ids[at : at + 2048] for at in range(0, len(ids), 2048)]
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in mine] == [
            (k, 2048 * k, len(cut), zlib.crc32(array("I", cut).tobytes())) for k, cut in enumerate(cuts)
        ]
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for inside in sequences.values():
        at = 0
        for offset, length in sorted(inside):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= 1.03 * sum(r.length for r in rows) / 2048


def test_two_pieces_replace_the_smallest_when_they_fit_more_tightly():
    assert packing.bin_patterns({6: 1, 3: 1, 2: 2}, 10)[0] == ([6, 2, 2], 1)


def test_patterns_use_every_piece_once():
    counts = {length: 1 + (length * 7919) % 13 for length in range(1, 200, 3)}
    used = defaultdict(int)
    for inside, times in packing.bin_patterns(counts, 256):
        assert sum(inside) <= 256
        for length in inside:
            used[length] += times
    assert used == counts


def test_repeated_rows_and_empty_tables(spark, tokenizer_file):
    docs = documents(spark, ["same text"] * 5 + [None], [1, 1, 1, None, None, None])
    rows = packing.pack_documents(docs, tokenizer_file).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 6
    assert packing.pack_documents(documents(spark, []), tokenizer_file).count() == 0
