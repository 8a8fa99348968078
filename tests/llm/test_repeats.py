"""Repeated-substring removal against a brute-force version."""

import random

import pytest

from tablelearn.llm.repeats import remove_repeats


def brute_force(docs, width):
    """Kept bytes and removed bytes of each document, window by window."""
    seen, out = {}, {}
    for doc_id, text in sorted(docs):
        body = (text or "").encode()
        gone = [False] * len(body)
        for i in range(len(body) - width + 1):
            window = body[i : i + width]
            if window in seen:
                gone[i : i + width] = [True] * width
            else:
                seen[window] = (doc_id, i)
        out[doc_id] = (bytes(b for b, g in zip(body, gone) if not g), sum(gone))
    return out


def corpus(seed):
    rng = random.Random(seed)
    words = ["the", "of", "tion", "é", "語", "a", "ing", "\n"]
    passages = [" ".join(rng.choices(words, k=rng.randint(3, 60))) for _ in range(6)]
    docs = [(1, None), (2, ""), (3, "ab" * 80), (4, "ab" * 90), (5, "x" * 30)]
    for i in range(6, 90):
        parts = [rng.choice(passages) if rng.random() < 0.4 else " ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(rng.randint(1, 5))]
        text = " ".join(parts)
        if rng.random() < 0.3 and len(text) > 10:
            at = rng.randrange(len(text))
            text = text[:at] + "Z" + text[at + 1 :]
        docs.append((i, text))
        if rng.random() < 0.2:
            docs.append((i + 1000, text))
    return docs


@pytest.mark.parametrize(("seed", "width"), [(1, 12), (2, 30), (3, 31)])
def test_equals_brute_force(spark, seed, width):
    docs = corpus(seed)
    rows = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), width).collect()
    wanted = brute_force(docs, width)
    assert len(rows) == len(docs)
    for r in rows:
        assert (bytes(r.kept), sum(s.stop - s.start for s in r.spans)) == wanted[r.doc_id], r.doc_id


def test_odd_rows(spark):
    long = "word " * 40
    rows = [(None, long, 1), (None, long, 2), (7, long, 3), (7, long, 3), (8, None, 4)]
    out = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, start long"), 150).collect()
    kept = sorted((r.doc_id or 0, len(r.kept)) for r in out)
    assert kept[:2] == [(0, 200), (0, 200)] and kept[2] == kept[3] and kept[4] == (8, 0)
    empty = remove_repeats(spark.createDataFrame([], "doc_id long, text string"))
    assert empty.count() == 0
