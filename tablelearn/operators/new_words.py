"""Finding Chinese words that a dictionary lacks.

A string of Han characters is taken for a word when its parts occur together
far more often than by chance (cohesion), and when many different characters
stand before and after it (freedom). Both come from counts of short strings,
which are combined before they are shuffled, so the most frequent characters
don't gather in one task. Only strings that pass on cohesion have their
neighbours counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.tokens import HAN_PATTERN, clean_dictionary
from tablelearn.session import evaluate_once, materialize


def han_strings(texts: DataFrame, longest: int, shortest: int = 1) -> DataFrame:
    """(string, before, after): every place of every string of Han characters
    with the characters next to it; null stands for the edge of a run."""
    parts = F.regexp_extract_all("text", F.lit(rf"{HAN_PATTERN}|[^{HAN_PATTERN}]+"), 0)
    chars = evaluate_once(texts.where("text is not null").select(F.transform(parts, lambda c: F.when(c.rlike(HAN_PATTERN), c)).alias("chars")))
    near = F.transform("chars", lambda c, i: F.struct(*[F.get("chars", i + k).alias(f"c{k + 1}") for k in range(-1, longest + 1)]))
    strings = [
        F.struct(F.concat(*[f"c{k}" for k in range(1, n + 1)]).alias("string"), F.col("c0").alias("before"), F.col(f"c{n + 1}").alias("after"))
        for n in range(shortest, longest + 1)
    ]
    return chars.select(F.inline(near)).where("c1 is not null").select(F.inline(F.array(*strings))).where("string is not null")


def cohesion(counts: DataFrame, words: DataFrame, characters: int) -> DataFrame:
    """(string, n, cohesion) of ``words``: how much more often the string occurs
    than its two parts would by chance, for the cut where that is least."""
    cuts = words.select("string", "n", F.explode(F.sequence(F.lit(1), F.length("string") - 1)).alias("cut"))
    cuts = cuts.select("string", "n", F.expr("substring(string, 1, cut)").alias("a"), F.expr("substring(string, cut + 1)").alias("b"))
    both = cuts.join(counts.toDF("a", "n_a"), "a").join(counts.toDF("b", "n_b"), "b")
    ratio = F.col("n").cast("double") * characters / (F.col("n_a").cast("double") * F.col("n_b"))
    return both.groupBy("string", "n").agg(F.min(ratio).alias("cohesion"))


def freedom(places: DataFrame) -> DataFrame:
    """(string, freedom): the lesser entropy of the characters before and after each string."""
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(side).alias("char")) for side in ("before", "after")])
    chars = places.select("string", F.inline(sides)).groupBy("string", "side", "char").agg(F.count("*").alias("n"))
    entropy = F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")
    return chars.groupBy("string", "side").agg(entropy.alias("entropy")).groupBy("string").agg(F.min("entropy").alias("freedom"))


def discover_words(
    texts: DataFrame, dictionary: DataFrame, longest: int = 4, least: int = 5, least_cohesion: float = 20.0, least_freedom: float = 1.0
) -> DataFrame:
    """(word, occurrences, cohesion, freedom) of strings of 2 to ``longest`` Han
    characters in ``texts`` (text) that look like words and aren't in ``dictionary`` (word).

    Overlapping places all count, and so does every copy of a text.
    """
    characters = texts.agg(F.sum(F.regexp_count("text", F.lit(HAN_PATTERN)))).first()[0] or 0
    # The parts of a frequent string are at least as frequent.
    counts = materialize(han_strings(texts, longest).groupBy("string").agg(F.count("*").alias("n")).where(F.col("n") >= least), "string-counts")
    words = counts.where(F.length("string") > 1).join(clean_dictionary(dictionary).toDF("string"), "string", "left_anti")
    firm = materialize(cohesion(counts, words, characters).where(F.col("cohesion") >= least_cohesion), "firm-strings")
    free = freedom(han_strings(texts, longest, 2).join(firm.select("string"), "string", "left_semi")).where(F.col("freedom") >= least_freedom)
    return firm.join(free, "string").select(F.col("string").alias("word"), F.col("n").alias("occurrences"), "cohesion", "freedom")
