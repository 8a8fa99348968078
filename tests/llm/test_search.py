"""Top-k searches and repeated passages against brute force."""

import collections
import math
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tablelearn.llm.hamming import nearest_vectors
from tablelearn.llm.nearest import BestMatches
from tablelearn.llm.search import Shard, bm25_search, term_counts
from tablelearn.llm.sentences import remove_repeated_passages


def test_bm25_equals_full_scoring(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(80)]
    docs = [(i, " ".join(rng.choices(vocabulary, weights=range(1, 81), k=rng.randint(0, 60)))) for i in range(700)]
    docs += [(700, None), (800, ""), (801, docs[0][1]), (802, docs[0][1])]
    words = {d: collections.Counter(re.findall(r"\w+", t or "")) for d, t in docs}
    df = collections.Counter(w for c in words.values() for w in c)
    mean = sum(sum(c.values()) for c in words.values()) / len(docs)
    out = collections.defaultdict(list)
    rows = bm25_search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), F.col("doc_id") % 100 == 0, 7)
    for r in rows.orderBy("query_id", "rank").collect():
        out[r.query_id].append((r.doc_id, round(r.score, 9)))
    for q in range(0, 801, 100):
        scores = {}
        for d, c in words.items():
            s = sum(math.log(1 + (len(docs) - df[w] + 0.5) / (df[w] + 0.5)) * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)) for w in words[q] if w in c)
            if s and d != q:
                scores[d] = s
        best = sorted(scores.items(), key=lambda x: (-round(x[1], 9), x[0]))[:7]
        assert out[q] == [(d, round(s, 9)) for d, s in best]


def test_few_documents_are_scored(monkeypatch):
    rng = random.Random(4)
    common, rare = [f"c{i}" for i in range(600)], [f"r{i}" for i in range(5000)]
    texts = pa.array([" ".join(rng.choices(common, k=60) + rng.sample(rare, 20)) for _ in range(3000)])
    sets = [np.unique(words[i:j]) for _, words, at, _ in term_counts(texts) for i, j in zip(at[:-1], at[1:], strict=True)]
    vocabulary, frequency = np.unique(np.concatenate(sets), return_counts=True)
    shard = Shard(texts, vocabulary, np.log(1 + (3000 - frequency + 0.5) / (frequency + 0.5)), 80)
    queries, scored, full_scores = [np.searchsorted(vocabulary, s) for s in sets[:50]], [], shard.full_scores
    monkeypatch.setattr(shard, "full_scores", lambda rows: scored.append(len(rows)) or full_scores(rows))
    best = BestMatches(50, 3)
    for q, (terms, bound) in enumerate(zip(queries, shard.bounds(queries), strict=True)):
        shard.search(terms, bound, np.array([q]), np.arange(3000), best, q)
        shard.wanted[terms] = True
        scores = full_scores(np.arange(3000))
        shard.wanted[terms] = False
        scores[q] = 0
        assert best.ids[q].tolist() == np.lexsort((np.arange(3000), -scores))[:3].tolist()
    assert sum(scored) < 0.2 * 50 * 3000


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 24)).astype(np.float32)
    vectors[100:400] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2050, [0.0] * 24), (2100, [float("nan")] * 24), (2150, [1.0, None]), (2200, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(4)
    found = nearest_vectors(table, F.col("vec_id") % 50 == 0).collect()
    exact = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        score = exact @ exact[q]
        score[q] = -2
        best = np.lexsort((np.arange(1500), -score.round(12)))[:5]
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert len(mine) == 5
        assert np.allclose([r.score for r in mine], score[[r.vec_id for r in mine]])
        hits += len(set(best.tolist()) & {r.vec_id for r in mine})
    assert hits >= 0.9 * 5 * 30
    assert {r.query_id for r in found} == set(range(0, 1500, 50))
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_repeated_passages(spark):
    passage = "It was a long and rather cold day in the north. Nobody had seen the ship return to the small harbour. So they all waited by the fire until the night was over."
    docs = [(1, f"Own start here. {passage} Own end."), (2, f"Another text.\n{passage}\nMore of it."), (3, passage), (4, None), (5, "Short. Short. Short."), (6, "Short. Short. Short."), (None, passage)]
    rows = remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    text = {r.doc_id: r.text for r in rows}
    assert text == {1: docs[0][1], 2: "Another text.\n\nMore of it.", 3: "", 4: "", 5: docs[4][1], 6: docs[5][1], None: passage}
