"""Word tokens for indexing: runs of letters and digits, and Chinese words.

Rules, case kept, no stop list:

* a maximal run of letters or digits (Unicode L and N) that are not Han is
  one token;
* Han characters are cut one per token, or, with a dictionary, each maximal
  Han run is cut left to right taking the longest dictionary word that
  starts at the current character, else one character;
* every other character separates and is dropped.

Without a dictionary everything is one JVM regular expression. The
dictionary cut is an inherently sequential scan of each Han run, so it runs
in Arrow batches through ``mapInPandas`` with a broadcast word set; the
regex split into runs stays in the JVM.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import regex
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.functions.text import trim_ws

# Ship this module's functions to Python workers by value, so the UDF runs
# on executors where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One Han character, or a run of other letters and digits.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"
# A run of Han characters, or a run of other letters and digits.
RUN_PATTERN = r"\p{IsHan}+|[\p{L}\p{N}&&[^\p{IsHan}]]+"
HAN_PATTERN = r"\p{IsHan}"

# Largest dictionary accepted for broadcasting to every task.
MAX_DICTIONARY_WORDS = 5_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def simple_tokens(text) -> Column:
    """Tokens with each Han character on its own; null text gives null."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def token_runs(text) -> Column:
    return F.regexp_extract_all(_col(text), F.lit(RUN_PATTERN), 0)


def clean_dictionary(words: DataFrame, column: str = "word") -> DataFrame:
    """Trimmed, distinct, non-empty words as a one-column DataFrame ``w``."""
    return words.select(trim_ws(column).alias("w")).where(F.col("w") != "").distinct()


def load_dictionary(words: DataFrame, column: str = "word", limit: int = MAX_DICTIONARY_WORDS) -> frozenset[str] | None:
    """The word set, or None when it has more than ``limit`` words.

    Only ``limit + 1`` words are ever brought to the driver, so the check
    itself is bounded. A None result means: segment with
    :func:`segment_rows_by_join`, which never ships the dictionary.
    """
    probe = clean_dictionary(words, column).limit(limit + 1).collect()
    if len(probe) > limit:
        return None
    return frozenset(r["w"] for r in probe)


_HAN = regex.compile(r"\p{Han}")


def _is_han(ch: str) -> bool:
    return _HAN.match(ch) is not None


def cut_run(run: str, words: frozenset[str], sizes: list[int]) -> list[str]:
    """Greedy longest match of one Han run against the dictionary.

    ``sizes`` are the lengths that words have, longest first; others need no look.
    """
    out = []
    i, n = 0, len(run)
    while i < n:
        step = next((size for size in sizes if size <= n - i and run[i : i + size] in words), 1)
        out.append(run[i : i + step])
        i += step
    return out


def segment_rows(df: DataFrame, keys: list[str], text, words, out: str = "tokens") -> DataFrame:
    """``keys`` plus ``out``: the text's tokens, Han runs cut by dictionary.

    ``words`` is a word set small enough to broadcast (see
    :func:`load_dictionary`), or a DataFrame of words of any size, which is
    handled by :func:`segment_rows_by_join`.

    The text is split into runs in the JVM; ``mapInPandas`` then cuts the
    Han runs batch by batch, a narrow step that keeps the partitioning. The
    word set travels once per executor as a broadcast. A null text gives
    null tokens.
    """
    if isinstance(words, DataFrame):
        return segment_rows_by_join(df, keys, text, words, out)
    shared = df.sparkSession.sparkContext.broadcast(words)
    sizes = sorted({len(w) for w in words if len(w) > 1}, reverse=True)
    return segment_runs(df, keys, text, lambda run: cut_run(run, shared.value, sizes), out)


def segment_runs(df: DataFrame, keys: list[str], text, cut: Callable[[str], list[str]], out: str = "tokens") -> DataFrame:
    """``keys`` plus ``out``: the text's tokens, every Han run cut by ``cut``."""
    runs = df.select(*keys, token_runs(text).alias("_runs"))
    fields = [f for f in runs.schema.fields if f.name in keys]
    schema = T.StructType(fields + [T.StructField(out, T.ArrayType(T.StringType()))])

    def cut_batches(batches):
        def one(rs):
            if rs is None:
                return None
            tokens = []
            for r in rs:
                if r and _is_han(r[0]):
                    tokens.extend(cut(r))
                else:
                    tokens.append(r)
            return tokens

        for batch in batches:
            result = batch[keys].copy()
            result[out] = batch["_runs"].map(one)
            yield result

    return runs.mapInPandas(cut_batches, schema)


def segment_rows_by_join(
    df: DataFrame, keys: list[str], text, words: DataFrame, out: str = "tokens", column: str = "word"
) -> DataFrame:
    """Dictionary segmentation for a dictionary of any size.

    For every Han run, each substring of length 2..(longest word) is looked
    up with a join, giving the longest match starting at each character.
    The left-to-right greedy walk then only needs those lengths, and it is
    an array fold inside the run's row. Runs are cut independently and put
    back in text order per row. Same result as :func:`segment_rows`.
    """
    dictionary = clean_dictionary(words, column)
    longest = dictionary.agg(F.max(F.length("w"))).first()[0] or 1
    runs = df.select(*keys, token_runs(text).alias("_runs"))
    parts = runs.select(*keys, F.posexplode_outer("_runs").alias("r", "run"))
    han = parts.where(F.col("run").rlike(f"^{HAN_PATTERN}"))
    candidates = han.select(
        *keys,
        "r",
        F.explode(F.sequence(F.lit(0), F.length("run") - 1)).alias("i"),
        "run",
    ).select(
        *keys,
        "r",
        "i",
        F.explode(F.sequence(F.lit(2), F.lit(max(longest, 2)))).alias("n"),
        "run",
    ).where(F.col("i") + F.col("n") <= F.length("run"))
    hits = candidates.join(
        dictionary, F.expr("substring(run, i + 1, n)") == dictionary["w"], "left_semi"
    ).groupBy(*keys, "r", "i").agg(F.max("n").alias("n"))
    lengths = hits.groupBy(*keys, "r").agg(F.map_from_entries(F.collect_list(F.struct("i", "n"))).alias("m"))
    walked = han.join(lengths, [*keys, "r"], "left").select(
        *keys,
        "r",
        "run",
        F.aggregate(
            F.sequence(F.lit(0), F.length("run") - 1),
            F.struct(F.lit(0).alias("next"), F.array().cast("array<int>").alias("starts")),
            lambda acc, i: F.when(
                i == acc["next"],
                F.struct(
                    (i + F.coalesce(F.try_element_at(F.col("m"), i), F.lit(1))).alias("next"),
                    F.array_append(acc["starts"], i).alias("starts"),
                ),
            ).otherwise(acc),
        )["starts"].alias("starts"),
    )
    cut = walked.select(
        *keys,
        "r",
        F.transform(
            "starts",
            lambda s, k: F.substring(
                F.col("run"), s + 1, F.coalesce(F.get(F.col("starts"), k + 1), F.length("run")) - s
            ),
        ).alias("pieces"),
    )
    pieces = parts.join(cut, [*keys, "r"], "left").select(
        *keys, "r", F.when(F.col("run").isNull(), F.lit(None)).otherwise(
            F.coalesce(F.col("pieces"), F.array(F.col("run")))
        ).alias("pieces")
    )
    ordered = pieces.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.when(F.col("r").isNotNull(), F.struct("r", "pieces")))).alias("_p")
    )
    empty = F.array().cast(ordered.schema["_p"].dataType)
    return runs.select(*keys, "_runs").join(ordered, keys, "left").select(
        *keys,
        F.when(F.col("_runs").isNull(), F.lit(None).cast("array<string>"))
        .otherwise(F.flatten(F.transform(F.coalesce(F.col("_p"), empty), lambda x: x["pieces"])))
        .alias(out),
    )
