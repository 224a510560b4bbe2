"""Packing round trips, and the files against encoding whole texts."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from usagelake.llm import simple8b
from usagelake.llm.token_files import read_token_ids, token_index, write_token_files


@pytest.mark.parametrize("top", [1, 2, 200, 50_000, 2**33, 2**64])
@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 5000])
def test_packing_round_trip(n, top):
    values = np.random.default_rng(n).integers(0, top, n, dtype=np.uint64, endpoint=False) if top < 2**64 else \
        np.random.default_rng(n).integers(0, 2**64 - 1, n, dtype=np.uint64)
    values[::3] >>= np.uint64(9)
    assert np.array_equal(simple8b.unpack(simple8b.pack(values)), values)


def test_files_hold_the_ids_of_whole_texts(odd_documents, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    files = write_token_files(odd_documents, str(tmp_path / "ids"), path, 2)
    found = {r.doc_id: r.ids for r in read_token_ids(files).collect()}
    index = {r.doc_id: r for r in token_index(files).collect()}
    start = 0
    for row in odd_documents.orderBy("doc_id").collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2]
        assert found[row.doc_id] == ids, row.doc_id
        assert tuple(index[row.doc_id])[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_empty_table(odd_documents, tmp_path):
    files = write_token_files(odd_documents.limit(0), str(tmp_path / "ids"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2)
    assert token_index(files).count() == 0
