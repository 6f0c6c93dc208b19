"""Packed token ids against plain lists, and files against the tokenizer itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from relkit.llm.token_ids import (BLOCK, WordEncoder, pack, read_token_ids, section, sections, unpack,
                                  write_token_ids)


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("most", [1, 2, 9, 300, 49_407, 2**32 - 1, 2**60 - 1, 2**64 - 1])
@pytest.mark.parametrize("count", [0, 1, 59, 60, 61, BLOCK, 5 * BLOCK + 7])
def test_packed_ids_come_back(most, count):
    pick = np.random.default_rng(count)
    ids = np.minimum(pick.integers(0, most, count, np.uint64, endpoint=True) >> pick.integers(0, 60, count).astype(np.uint64), most)
    ids[::7] = most
    words, large, blocks = pack(ids)
    assert (unpack(words, large) == ids).all()
    assert len(blocks) == -(-count // BLOCK)


def test_narrow_ids_share_words():
    assert [len(pack(np.full(BLOCK, 2**bits - 1, np.uint64))[0]) for bits in (1, 10, 15)] == [6, 43, 64]


def test_any_stretch_of_a_section_can_be_read():
    ids = np.random.default_rng(3).integers(0, 50_000, 3 * BLOCK + 11).astype(np.uint64)
    ids[BLOCK + 1] = 2**63
    content = section(4, np.array([5, 6]), np.array([10, len(ids)]), ids) + b"-ids-end"
    first, second = sections(content * 2)
    assert (first.part, first.doc_ids.tolist(), second.ends.tolist()) == (4, [5, 6], [10, len(ids)])
    for a, b in ((0, None), (0, 1), (BLOCK - 1, BLOCK + 2), (2 * BLOCK, 3 * BLOCK), (3 * BLOCK + 1, 3 * BLOCK + 11), (5, 5)):
        assert second.ids(a, b).tolist() == ids[a:b].tolist()


ODD_TEXTS = ["", None, "  \t\n ", "The cat's mat. (Don't!) 3,5 км… fin", "a.b,c x.y's ...», é. É.́ o'll", "<|endoftext|> A<|startoftext|>B",
             "　東京 タワー!?", "é.x 9's 'S", "word " * 3000, "\x85x y\x1cz.\x1f"]


def test_words_are_encoded_as_in_their_texts(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoder = WordEncoder(tokenizer)
    for _ in range(2):  # the second time from memory
        ids, starts = encoder.encode(pa.array(ODD_TEXTS))
        for k, text in enumerate(ODD_TEXTS):
            assert ids[starts[k]:starts[k + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("words_apart", [True, False])
def test_files_hold_every_text_in_order(spark, tmp_path, tokenizer_file, words_apart):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = [(3 * k % 11, text, "kept out") for k, text in enumerate(ODD_TEXTS)] + [(None, "no id", "x")]
    documents = spark.createDataFrame(texts, "doc_id long, text string, start string").repartition(5)
    folder = write_token_ids(documents, str(tmp_path / "ids"), tokenizer_file, end_id=2, words_apart=words_apart)
    expected, start = [], 0
    for doc_id, text, _ in sorted(texts, key=lambda row: (row[0] is not None, row[0] or 0)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_token_ids(spark, folder).collect()), key=lambda row: row[1]) == expected


def test_no_documents_give_no_ids(spark, tmp_path, tokenizer_file):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_ids(spark, write_token_ids(none, str(tmp_path / "none"), tokenizer_file, end_id=2)).count() == 0
