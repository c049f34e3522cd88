"""The token store: planes, the word-wise encoder and a round trip through the files."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from navpanel.llm import token_store
from navpanel.llm.token_store import _WordEncoder, from_planes, stored_documents, to_planes, write_tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Made up to reach every rule by which a text is cut before it is encoded.
PARTS = ["a", "B", "é", "É", "×", "÷", "'", "'s", "s", "-", ",", "<", ".", "1", "½", "²", "ŉ", "€", "…", " ", "\n", "\t", "\x1c", "\x85",
         "\xa0", "́", "̸", "Σ", "ς", "İ", "ß", "中", "ɏ", "ɐ", "’", "`", "_", "'ll", "LL", "😀", "​", "ᄀ", "ᅡ"]


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_planes_give_back_the_ids(plane_bits):
    for ids in ([], [0], [7], [2**32 - 1, 0, 5], np.random.default_rng(1).integers(0, 49_408, 999)):
        ids = np.array(ids, np.uint32)
        assert from_planes(to_planes(ids, plane_bits), len(ids), plane_bits).tolist() == ids.tolist()


def test_word_by_word_encoding_equals_that_of_whole_texts():
    chance, tokenizer = random.Random(3), Tokenizer.from_file(VOCABULARY)
    with open(VOCABULARY, encoding="utf-8") as file:
        encoder = _WordEncoder(file.read())
    for parts in (PARTS, [*PARTS, "<|endoftext|>"]):
        texts = ["".join(chance.choice(parts) for _ in range(chance.randrange(12))) for _ in range(4000)]
        ids, edges = encoder.encode(pa.array(texts))
        found = [ids[a:b].tolist() for a, b in zip(edges, edges[1:])]
        assert found == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("block, piece", [(1 << 16, 1 << 21), (7, 40)])
def test_documents_come_back_in_order(spark, tmp_path, monkeypatch, block, piece):
    monkeypatch.setattr(token_store, "BLOCK", block)
    monkeypatch.setattr(token_store, "PIECE", piece)
    chance = random.Random(block)
    rows = [(i, " ".join(chance.choice(["one", "two,", "Three", "éa", "<|endoftext|>"]) for _ in range(chance.randrange(60)))) for i in range(80)]
    rows += [(90, None), (91, ""), (92, " \n"), (93, "x" * 300), (94, "same"), (94, "same"), (None, "no id")]
    chance.shuffle(rows)
    documents = spark.createDataFrame([(*row, "z") for row in rows], "doc_id long, text string, start string")
    write_tokens(documents.repartition(3), VOCABULARY, 2, str(tmp_path / "store"))
    found = [tuple(row) for row in stored_documents(spark, str(tmp_path / "store")).collect()]

    tokenizer, expected, at = Tokenizer.from_file(VOCABULARY), [], 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    key = lambda row: row[1]
    assert sorted(found, key=key) == expected


def test_an_empty_table_gives_an_empty_store(spark, tmp_path):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY, 2, str(tmp_path / "none"))
    assert stored_documents(spark, str(tmp_path / "none")).count() == 0
