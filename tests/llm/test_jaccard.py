"""Near-duplicate groups against all pairs of brute-force shingle sets."""

import random
import re

from tablelearn.llm import jaccard
from tablelearn.llm.components import components
from tablelearn.llm.jaccard import near_duplicate_groups
from tablelearn.session import using


def brute_force(docs, size=5, threshold=80):
    sets = {}
    for doc_id, text in docs:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= threshold * len(x | y):
                a_root, b_root = sorted((find(a), find(b)))
                root[b_root] = a_root
    return {d: (len(s), find(d)) for d, s in sets.items()}


def corpus(seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["The", "the", "É", "é", "a b"]
    passage = rng.choices(words, k=60)
    docs = [(1, None), (2, ""), (3, " \t\n\r"), (4, "one two"), (5, "ONE\x0btwo"), (6, "two one"), (7, "x " * 3000)]
    next_id = 8
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([3, 5, 8, 30, 80, 300]))
        if rng.random() < 0.5:
            base += passage
        for _ in range(rng.choice([1, 1, 3, 25])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            if rng.random() < 0.3:
                copy = copy[rng.randint(0, len(copy) // 8) :]
            docs.append((next_id, rng.choice([" ", "\n"]).join(copy)))
            next_id += 1
    rng.shuffle(docs)
    return docs


def test_equals_brute_force(spark):
    for seed in (1,):
        docs = corpus(seed)
        table = spark.createDataFrame([(t, d, "x") for d, t in docs], "text string, doc_id long, n string").repartition(6)
        rows = near_duplicate_groups(table).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(docs)
        assert len(rows) == len(docs)


def test_odd_rows(spark):
    rows = [(None, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (3, "a b c d e f")]
    out = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in out) == [(2, 2, 2), (3, 2, 2)]
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_only_texts_of_candidates_are_shuffled(spark, tmp_path, monkeypatch, capsys):
    docs, plans, write = corpus(2), [], jaccard.materialize

    def planned(df, name):
        df.explain()
        plans.append(capsys.readouterr().out)
        return write(df, name)

    monkeypatch.setattr(jaccard, "materialize", planned)
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    with using(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):  # as for large tables
        rows = near_duplicate_groups(spark.read.parquet(f"{tmp_path}/docs")).collect()
    joined = [plan for plan in plans if "text#" in plan and "Join" in plan]
    assert joined and all("might_contain" in plan for plan in joined)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(docs)


def test_components_of_chain_and_star(spark):
    chain = [(i, i + 1) for i in range(100, 110)]
    star = [(50, i) for i in (7, 60, 61, 62, 63)]
    out = components(spark.createDataFrame(chain + star, "a long, b long")).collect()
    assert {r.id: r.component for r in out} == {i: 100 for i in range(100, 111)} | {i: 7 for i in (7, 50, 60, 61, 62, 63)}
