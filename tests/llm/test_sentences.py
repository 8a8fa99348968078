"""Removal of repeated passages on small made-up texts."""

import random

import pytest

from tablelearn.llm.sentences import remove_repeated_passages


def sentence(rng, n):
    return " ".join(f"w{rng.randrange(10**9)}" for _ in range(n)) + "."


def cleaned(spark, docs):
    rows = remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)).collect()
    return {r.doc_id: r.text.split() for r in rows}


@pytest.mark.parametrize("lengths", [(20, 8, 6), (30,), (6, 8, 20), (40, 3), (3, 40, 2, 2), (12, 13), (9, 9, 9, 9, 9, 1)])
def test_repeated_passages_go_whole(spark, lengths):
    rng = random.Random(3)
    passage = " ".join(sentence(rng, n) for n in lengths)
    own = [sentence(rng, 7) for _ in range(6)]
    docs = [(1, f"{own[0]} {passage} {own[1]}"), (2, f"{own[2]} {passage} {own[3]}"), (3, f"{own[4]}\n{passage}\n{own[5]}")]
    out = cleaned(spark, docs)
    assert out[1] == docs[0][1].split()
    assert out[2] == f"{own[2]} {own[3]}".split() and out[3] == f"{own[4]} {own[5]}".split()


def test_short_repeats_stay(spark):
    rng = random.Random(4)
    short = f"{sentence(rng, 12)} {sentence(rng, 12)}"
    docs = [(i, f"{sentence(rng, 30)} {short} {sentence(rng, 30)}") for i in range(3)] + [(8, ""), (9, short)]
    assert cleaned(spark, docs) == {i: t.split() for i, t in docs}


def test_equals_comparing_all_runs(spark):
    """Every run of two sentences or more, and every sentence, of 25 words or more is compared."""
    rng = random.Random(5)
    pool = [sentence(rng, rng.choice([1, 3, 8, 14, 26])) for _ in range(12)]
    docs = [[rng.choice(pool) for _ in range(rng.randint(1, 9))] for _ in range(60)]
    seen, wanted = set(), {}
    for i, doc in enumerate(docs):
        gone = set()
        for a in range(len(doc)):
            for b in range(a + 1, len(doc) + 1):
                run = " ".join(doc[a:b])
                if len(run.split()) >= 25:
                    if run in seen:
                        gone |= set(range(a, b))
                    seen.add(run)
        wanted[i] = " ".join(s for j, s in enumerate(doc) if j not in gone).split()
    assert cleaned(spark, [(i, " ".join(doc)) for i, doc in enumerate(docs)]) == wanted
