"""Word discovery, against plain counting over every string."""

from __future__ import annotations

import math
from collections import Counter

import pytest
import regex

from tablelearn.operators.new_words import discover_words
from tablelearn.plans import indexing
from tablelearn.session import read_table


def plain(texts, dictionary, longest, least, least_cohesion, least_freedom):
    runs = [run for text in texts if text for run in regex.findall(r"\p{Han}+", text)]
    counts, sides = Counter(), {}
    for run in runs:
        for i in range(len(run)):
            for n in range(1, min(longest, len(run) - i) + 1):
                word = run[i : i + n]
                counts[word] += 1
                before, after = sides.setdefault(word, (Counter(), Counter()))
                before[run[i - 1] if i else ""] += 1
                after[run[i + n : i + n + 1]] += 1
    total, found = sum(map(len, runs)), {}
    for word, n in counts.items():
        if len(word) > 1 and n >= least and word not in dictionary:
            cohesion = min(n * total / (counts[word[:k]] * counts[word[k:]]) for k in range(1, len(word)))
            freedom = min(-sum(c / n * math.log(c / n) for c in side.values()) for side in sides[word])
            if cohesion >= least_cohesion and freedom >= least_freedom:
                found[word] = (n, pytest.approx(cohesion), pytest.approx(freedom))
    return found


def found_words(df):
    rows = df.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: tuple(r)[1:] for r in rows}


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_equals_plain_counting(spark, request, tables):
    folder = request.getfixturevalue(tables)
    texts = [r.text for r in read_table(spark, folder, "segment_texts").collect()]
    words = {r.word.strip() for r in read_table(spark, folder, "seg_words").collect() if r.word}
    assert found_words(indexing.discover_words(spark, folder)) == plain(texts, words, 4, 5, 20.0, 1.0)


def test_small_texts(spark):
    # Made up for the test; 𠀀 lies beyond 16 bits.
    texts = ["天地人𠀀山", "水天地火", "天地", None, "", "no Han", "木天地\n天地,𠀀山土", "天地天地", "𠀀山", "金𠀀山"] * 2
    frame, words = spark.createDataFrame([(t,) for t in texts], "text string"), spark.createDataFrame([(" 山水 ",), ("",)], "word string")
    expected = plain(texts, {"山水"}, 3, 2, 1.5, 0.5)
    assert {"天地", "𠀀山"} <= set(expected)
    assert found_words(discover_words(frame, words, 3, 2, 1.5, 0.5)) == expected
    known = spark.createDataFrame([(" 天地 ",)], "word string")
    assert "天地" not in found_words(discover_words(frame, known, 3, 2, 1.5, 0.5))
    assert discover_words(frame.limit(0), words).count() == 0
