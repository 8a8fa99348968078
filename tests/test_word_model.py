"""Segmentation with a statistical model, against trying every cut."""

import random
from itertools import product

import pytest

from tablelearn.functions.word_model import WordModel, load_word_model, segment_with_weights
from tablelearn.plans.indexing import segment_with_dictionary, segment_with_model

CHARS = "甲乙丙丁"


def weight_of(cut, weights, words):
    """Total weight of a run cut into words, feature by feature."""
    run = "".join(cut)
    begins = [i == 0 for word in cut for i in range(len(word))]
    total = 0
    for i, char in enumerate(run):
        found = ["c0=" + char]
        if i > 0:
            found += ["c-1=" + run[i - 1], "c-1c0=" + run[i - 1] + char]
            if len(begins) > 1:
                found.append("t-1=begin" if begins[i - 1] else "t-1=inside")
        if i < len(run) - 1:
            found.append("c+1=" + run[i + 1])
        if any(run.startswith(w, i) for w in words):
            found.append("dict=begin")
        if any(run.startswith(w, j) and j + len(w) > i for w in words for j in range(i)):
            found.append("dict=inside")
        total += sum(weights.get(f, (0, 0))[0 if begins[i] else 1] for f in found)
    # The first character begins a word whatever its weights say.
    return total


def every_cut(run):
    for marks in product([False, True], repeat=len(run) - 1):
        cut = [run[0]]
        for char, begins in zip(run[1:], marks, strict=True):
            if begins:
                cut.append(char)
            else:
                cut[-1] += char
        yield cut


def test_best_of_all_cuts():
    rng = random.Random(4)
    names = ["t-1=begin", "t-1=inside", "dict=begin", "dict=inside"]
    names += [f"{kind}={c}" for kind in ("c0", "c-1", "c+1") for c in CHARS] + [f"c-1c0={a}{b}" for a in CHARS for b in CHARS]
    for _ in range(300):
        weights = {f: (rng.randint(-3, 5), rng.randint(-3, 5)) for f in names if rng.random() < 0.7}
        words = frozenset("".join(rng.choices(CHARS, k=rng.randint(2, 3))) for _ in range(3))
        run = "".join(rng.choices(CHARS, k=rng.randint(1, 9)))
        cut = WordModel(weights, words).cut(run)
        assert "".join(cut) == run and all(cut)
        assert weight_of(cut, weights, words) == max(weight_of(c, weights, words) for c in every_cut(run))


def test_texts(spark):
    features = spark.createDataFrame([("c0=乙", 0, 9), ("c0=丙", 1, 0)], "feature string, begin_weight int, inside_weight int")
    words = spark.createDataFrame([("丙丁 ",), ("丙丁",)], "word string")
    model = load_word_model(features, words)
    texts = [("a", "ab1 甲乙丙，甲"), ("b", None), ("c", "　 "), ("d", "甲乙" * 5000)]
    found = {r.id: r.tokens for r in segment_with_weights(spark.createDataFrame(texts, "id string, text string"), ["id"], "text", model).collect()}
    assert found == {"a": ["ab1", "甲乙", "丙", "甲"], "b": None, "c": [], "d": ["甲乙"] * 5000}
    with pytest.raises(ValueError, match="more than 1 rows"):
        load_word_model(features, words, limit=1)


def test_same_characters_as_the_dictionary_cut(spark, sf001):
    by_model = {r.text_id: r.tokens for r in segment_with_model(spark, sf001).collect()}
    by_words = {r.text_id: r.tokens for r in segment_with_dictionary(spark, sf001).collect()}
    joined = {k: v and "".join(v) for k, v in by_words.items()}
    assert {k: v and "".join(v) for k, v in by_model.items()} == joined
    assert any(by_model[k] != by_words[k] for k in by_model)
