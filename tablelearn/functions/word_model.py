"""Word segmentation of Chinese with a user's statistical model.

Every character of a run either begins a word or lies inside one. The model
gives both labels a weight for each feature that holds at a character: the
character itself, its neighbours, the pair with the one before, whether a
dictionary word starts there or covers it, and the label before. The cut with
the greatest total weight is found in one pass, keeping for each label the
best way to reach it.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.tokens import load_dictionary, segment_runs

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Largest model and dictionary that are sent to every executor.
MAX_FEATURES = 5_000_000
NO_WEIGHT = (0, 0)


class WordModel:
    """Feature weights (begin, inside) and a dictionary."""

    def __init__(self, weights: dict[str, tuple[int, int]], words: frozenset[str]):
        self.weights = weights
        self.words = words
        self.sizes = sorted({len(w) for w in words})

    def character_weights(self, run: str) -> list[tuple[int, int]]:
        """(begin, inside) of every character, without the label before it."""
        weights, n, covered, out = self.weights, len(run), 0, []
        for i, char in enumerate(run):
            features = [f"c0={char}"]
            if i:
                features += [f"c-1={run[i - 1]}", f"c-1c0={run[i - 1 : i + 1]}"]
            if i + 1 < n:
                features.append(f"c+1={run[i + 1]}")
            if i < covered:
                features.append("dict=inside")
            reach = max((i + size for size in self.sizes if i + size <= n and run[i : i + size] in self.words), default=0)
            if reach:
                features.append("dict=begin")
                covered = max(covered, reach)
            found = [weights.get(f, NO_WEIGHT) for f in features]
            out.append((sum(w[0] for w in found), sum(w[1] for w in found)))
        return out

    def cut(self, run: str) -> list[str]:
        """The words of a run of characters; its first character begins one.

        Of cuts with equal weight, the one whose last difference begins a word wins.
        """
        after_begin, after_inside = (self.weights.get(f"t-1={label}", NO_WEIGHT) for label in ("begin", "inside"))
        begin, inside = 0, -float("inf")
        before = []  # per character: whether the best label before it is 'begin', if it begins or is inside
        for i, (b, s) in enumerate(self.character_weights(run)):
            if i:
                to_begin = begin + after_begin[0], inside + after_inside[0]
                to_inside = begin + after_begin[1], inside + after_inside[1]
                before.append((to_begin[0] >= to_begin[1], to_inside[0] >= to_inside[1]))
                begin, inside = max(to_begin) + b, max(to_inside) + s
        starts, begins = [], begin >= inside
        for i in range(len(run) - 1, 0, -1):
            if begins:
                starts.append(i)
            begins = before[i - 1][0 if begins else 1]
        starts = [0, *reversed(starts), len(run)]
        return [run[a:b] for a, b in zip(starts, starts[1:])]


def load_word_model(features: DataFrame, words: DataFrame, limit: int = MAX_FEATURES) -> WordModel:
    """The model of (feature, begin_weight, inside_weight) rows and a table of words.

    Both go to every executor, so more than ``limit`` rows of either are refused.
    """
    rows = features.select("feature", "begin_weight", "inside_weight").limit(limit + 1).collect()
    dictionary = load_dictionary(words, limit=limit)
    if len(rows) > limit or dictionary is None:
        raise ValueError(f"the segmentation model or its dictionary has more than {limit} rows")
    return WordModel({r.feature: (r.begin_weight, r.inside_weight) for r in rows}, dictionary)


def segment_with_weights(df: DataFrame, keys: list[str], text: str, model: WordModel, out: str = "tokens") -> DataFrame:
    """``keys`` plus ``out``: the tokens of each text, Chinese runs cut by the model; a null text has null tokens."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    return segment_runs(df, keys, F.col(text), lambda run: shared.value.cut(run), out)
