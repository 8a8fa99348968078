"""The filter audit against one that removes documents step by step."""

import random
import re
from collections import Counter
from itertools import permutations

from tablelearn.llm.filter_audit import MEASURES, document_filters, measure_texts


def failures(documents):
    """Per document: the filters that it fails."""
    least = {}
    for doc_id, text, _ in documents:
        least[text or ""] = min(doc_id, least.get(text or "", doc_id))
    out = {}
    for doc_id, text, _ in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": least[text] < doc_id,
        }
        out[doc_id] = {letter for letter, failed in fails.items() if failed}
    return out


def step_by_step(documents, labels):
    fails, counts, shapley = failures(documents), Counter(), Counter()
    parts = {source or "" for _, _, source in documents}
    for order in permutations("ABCDE"):
        left = {d[0]: d[2] or "" for d in documents}
        gone = {}
        for step, letter in enumerate(order, 1):
            key = ("".join(order), step)
            for doc_id, part in gone.items():
                counts[part, *key, "redundant"] += letter in fails[doc_id]
            for doc_id in [d for d in left if letter in fails[d]]:
                part = gone[doc_id] = left.pop(doc_id)
                counts[part, *key, "removed"] += 1
                counts[part, *key, "good_lost"] += labels.get(doc_id, (0, 0))[0] == 1
                counts[part, *key, "toxic_lost"] += labels.get(doc_id, (0, 0))[1] == 1
                shapley[part, letter] += 1
            for part in left.values():
                counts[part, *key, "kept"] += 1
            for doc_id, _, part in documents:
                counts[part or "", *key, "unique_fails"] += fails[doc_id] == {letter}
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    return {
        (part, "".join(order), step): (*(counts[part, "".join(order), step, n] for n in names), shapley[part, letter])
        for part in parts
        for order in permutations("ABCDE")
        for step, letter in enumerate(order, 1)
    }


def audited(frame):
    rows = frame.collect()
    out = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley) for r in rows}
    assert len(out) == len(rows)
    return out


def write(spark, folder, documents, labels):
    rows = [(i, text, source, "x", "y") for i, text, source in documents]
    spark.createDataFrame(rows, "doc_id long, text string, source string, part string, good string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, *marks) for i, marks in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_equals_step_by_step(spark, tmp_path):
    rng = random.Random(5)
    words = ["one", "One", "TWO", "trois", "中文", "50%", "é", "x" * 40]
    texts = [rng.choice([" ", "\n", "\t "]).join(rng.choice(words[: rng.randint(1, 8)]) for _ in range(rng.randint(0, 400))) for _ in range(60)]
    texts += [" ".join(f"w{i}" for i in range(n)) for n in (199, 200, 201)] + [None, "", "A" + "b" * 49, "A" + "b" * 48]
    documents = [(i, rng.choice(texts), rng.choice(["web", "books", "", None])) for i in range(250)]
    labels = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, 250, 2)}
    labels[4] = (None, 1)
    write(spark, tmp_path, documents, labels)
    assert audited(document_filters(spark, str(tmp_path))) == step_by_step(documents, labels)


def test_no_documents(spark, tmp_path):
    write(spark, tmp_path, [], {})
    assert audited(document_filters(spark, str(tmp_path))) == {}


def test_rows_that_repeat_an_id_or_have_none(spark, tmp_path):
    write(spark, tmp_path, [(1, "a", "s"), (1, "a", "s"), (2, "a", "s"), (None, "a", "s")], {})
    found = audited(document_filters(spark, str(tmp_path)))
    assert found["s", "EABCD", 1][:2] == (2, 2)


def test_measures(spark):
    text = "The the\x0b中文 ÉA\x85b &|\r\n"
    row = measure_texts(spark.createDataFrame([(1, text, "s")], "doc_id long, text string, source string")).first()
    assert [row[m] for m in MEASURES] == [5, 5, 2, len(text), 2]


def test_documents(spark, sf001):
    documents = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "source").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    assert audited(document_filters(spark, sf001)) == step_by_step(documents, labels)
