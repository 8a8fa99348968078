"""Word-by-word encoding against the tiktoken library on whole texts."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken

from tablelearn.llm import word_encoding
from tablelearn.llm.packing import SPLIT_PATTERN
from tablelearn.llm.textkernel import byte_rows
from tablelearn.llm.word_encoding import WordSplitter, decode_ids, encode_texts_by_word, encoded_documents, pack, read_ranks, unpack

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
LETTERS = "  abtheing\n\t.é中字T 　\u0085\x1c'sll😀12²½́,<|endoftext|>"


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})


def made_up_rows():
    rng = random.Random(11)
    texts = ["".join(rng.choice(LETTERS) for _ in range(rng.randint(0, 80))) for _ in range(400)]
    texts += [None, "", " ", "the the the", "we'll  see\n\n it's", " " * 3000 + "x", "ab" * 4000, "word and  more\n" * 20_000]
    return list(enumerate(texts))


@pytest.mark.parametrize("block_bytes", [32 << 20, 500])
def test_equals_the_library(spark, library, monkeypatch, block_bytes):
    monkeypatch.setattr(word_encoding, "BLOCK_BYTES", block_bytes)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    found = decode_ids(encode_texts_by_word(docs, RANKS), RANKS).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in found} == {i: library.encode_ordinary(text or "") for i, text in rows}
    assert {r.doc_id: bytes(r.decoded).decode() for r in found} == {i: text or "" for i, text in rows}


def test_words_are_the_matches_of_the_pattern():
    rng = random.Random(12)
    texts = ["".join(rng.choice(LETTERS + "relvdm") for _ in range(rng.randint(0, 30))) for _ in range(20_000)]
    texts += ["'s", "'", "'l", "'ll", "a'", "'", "s", " ", "", "'r", "e", "x\n", "\n'd", " 'd", "\u3000", "a", "\u3000\u3000a"]
    body, offsets = byte_rows(pa.array(texts))
    starts = WordSplitter().starts(body, offsets)
    found = [body[a:b].tobytes().decode() for a, b in zip(starts, [*starts[1:], len(body)], strict=True)]
    assert found == [word for text in texts for word in regex.findall(SPLIT_PATTERN, text)]


def test_odd_tables(spark):
    table = "doc_id long, text string, block string, ids string"
    assert encode_texts_by_word(spark.createDataFrame([], table), RANKS).count() == 0
    rows = [(None, "a b", "x", "y"), (7, "same", "x", "y"), (7, "same", "x", "y"), (8, None, None, None)]
    found = encode_texts_by_word(spark.createDataFrame(rows, table), RANKS).collect()
    assert sorted((r.doc_id or 0, len(r.ids) // 4) for r in found) == [(0, 2), (7, 1), (7, 1), (8, 0)]
    assert decode_ids(spark.createDataFrame([(None,)], "ids binary"), RANKS).first().decoded is None


def test_documents(spark, sf001, library):
    found = {r.doc_id: r for r in encoded_documents(spark, sf001).collect()}
    documents = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    assert len(found) == len(documents)
    for doc in documents:
        ids = np.array(library.encode_ordinary(doc.text or ""), "<u4")
        row = found[doc.doc_id]
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256((doc.text or "").encode()).hexdigest()


def test_numbers_of_words_move_packed():
    numbers = np.minimum(np.random.default_rng(5).zipf(1.3, 50_000), 400_000).astype(np.int32)
    for values in (numbers, numbers[:1], numbers[:0]):
        assert unpack(pack(values)).tolist() == values.tolist()
    assert len(pack(numbers)) < 2 * len(numbers)
