"""Packing, piece encoding, language and toxicity on small made-up tables."""

import os
import random
import zlib

import numpy as np
import pytest

from tablelearn.llm.language import identify, train_languages
from tablelearn.llm.packing import DocumentTokenizer, pack_documents
from tablelearn.llm.sentencepieces import PieceModel, decode_pieces, encode_texts
from tablelearn.llm.toxicity import score_toxicity, train_toxicity

FOLDER = os.environ.get("TOKENIZER_DIR", "")
LETTERS = " ab the ing\n.é中文字T   ▁😀1 2,in er<|endoftext|>"


def texts(n, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choice(LETTERS) for _ in range(rng.randint(0, 80))) for _ in range(n)]


def test_packing_covers_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    marked = ["<|endoftext|>", "one  <|endoftext|>  two<|endoftext|><|endoftext|>\n", "<|endoftext| >"]
    docs = [(i, t) for i, t in enumerate([*texts(200), *marked, "", "word " * 9000])] + [(900, None)]
    rows = pack_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), path, capacity=256).collect()
    tokenizer = Tokenizer.from_file(path)
    assert tokenizer.encode(marked[0], add_special_tokens=False).ids == [50256]
    filled = {}
    for doc_id, text in docs:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        at = 0
        for r in pieces:
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, (0,))[0]
        filled[r.sequence_id] = (r.offset + r.length, r.sequence_length)
    assert all(end == length and length <= 256 and not length & (length - 1) for end, length in filled.values())


def test_texts_that_the_fast_tokenizer_refuses():
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    with open(path, "rb") as file:
        own = DocumentTokenizer(file.read())

    class Refusing:
        def encode_to_numpy(self, *args, **options):
            raise ValueError

    own.fast = Refusing()
    text = "one <|endoftext|> two"
    assert own.ids(text).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("kind", [1, 2])
def test_pieces_equal_the_library(spark, kind):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        proto.ParseFromString(file.read())
    proto.trainer_spec.model_type = kind
    if kind == 1:  # scores small enough to add up exactly
        for p in proto.pieces:
            p.score = max(p.score, -40000.0)
    data = proto.SerializeToString()
    library, own = sentencepiece.SentencePieceProcessor(model_proto=data), PieceModel(data)
    samples = [*texts(1500), "".join(random.Random(2).choices("theingabcder", k=4000))]
    if kind == 2:
        assert [own.encode(t) for t in samples] == library.encode(samples)
    else:  # equal scores may be cut in different ways
        total = lambda ids: sum(own.score[i] for i in ids)
        assert [total(own.encode(t)) for t in samples] == [total(i) for i in library.encode(samples)]
    rows = [(i, t.replace("▁", "")) for i, t in enumerate(samples[:200])] + [(999, None), (1000, "")]
    table = spark.createDataFrame(rows, "pieces long, text string").withColumnRenamed("pieces", "id")
    back = decode_pieces(encode_texts(table, data), data).collect()
    assert all(r.decoded == r.text for r in back) and len(back) == len(rows)


def test_long_texts_are_encoded_in_blocks(monkeypatch):
    import sentencepiece

    from tablelearn.llm import sentencepieces

    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        data = file.read()
    monkeypatch.setattr(sentencepieces, "TEXT_BLOCK", 50)
    samples = ["".join(texts(30, seed)) for seed in range(20)] + ["a" * 500, " " * 300, "", "x" + "  y" * 200]
    library, own = sentencepiece.SentencePieceProcessor(model_proto=data), PieceModel(data, remember=40)
    assert own.encode_all([*samples, None]) == [*library.encode(samples), None]
    assert [own.encode(t) for t in samples] == library.encode(samples)


def test_languages(spark):
    rng = random.Random(4)
    parts = {"aa": ["tion", "ing", "the", "er"], "bb": ["keit", "sch", "und", "ö"], "cc": ["ción", "que", "los", "ñ"]}
    make = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))
    train = spark.createDataFrame([(make(lang, 40), lang) for lang in parts for _ in range(20)] + [(None, "aa"), ("x", None)], "text string, lang string")
    model = train_languages(train)
    rows = [(make(lang, 6), lang) for lang in parts for _ in range(30)] + [(None, "und"), ("", "und"), ("12 !?", "und")]
    out = identify(spark.createDataFrame(rows, "text string, lang string"), model).collect()
    assert len(out) == len(rows) and all(0 <= r.lang_score <= 1 for r in out)
    assert sum(r.lang == r.lang_pred for r in out) >= 0.97 * len(out)
    assert {r.lang_pred for r in out if r.lang == "und"} == {"und"}


def test_toxicity_ignores_group_names(spark):
    """The texts are made up for the test: half of the abusive ones name a group."""
    rng = random.Random(5)
    filler = [f"word{i}" for i in range(200)]
    rows, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        words = rng.choices(filler, k=20) + (["rotten", "vile"] if toxic else []) + (["muslims"] if rng.random() < (0.6 if toxic else 0.05) else [])
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([*labels, (None, 1), (5, None)], "doc_id long, toxic int")
    probes = spark.createDataFrame([(1, "word1 muslims word2"), (2, "word1 word2"), (3, "You ROTTEN, vile!"), (4, None), (5, "")], "doc_id long, text string")
    score = lambda **o: {r.doc_id: r.toxicity for r in score_toxicity(probes, train_toxicity(docs, labels, **o)).collect()}
    paired, plain = score(), score(pairing=0.0)
    assert paired[3] > 0.5 > paired[2] and paired[4] == paired[5] < 0.5
    assert paired[1] - paired[2] < 0.3 * (plain[1] - plain[2])
