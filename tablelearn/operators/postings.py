"""Inverted-index postings: (token, document, term count, positions).

Each document is one row holding its token array, so its postings are built
inside the row with array functions: sort the (token, position) pairs, cut
at token changes, and emit one posting per run. No token row is shuffled,
and a token common to every document costs no more than a rare one. Only
the corpus-wide statistics (document frequency) shuffle, and they do so
after a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSTING_COLUMNS = ["token", "row_key", "tf", "positions"]
SHARDS = 3


def with_row_postings(docs: DataFrame, tokens: str = "tokens", out: str = "postings") -> DataFrame:
    """Replace ``tokens`` with ``out``: an array of (token, tf, positions).

    Each intermediate array is its own projection, so later steps refer to
    it as an attribute instead of recomputing it inside every lambda call.
    """
    rest = [c for c in docs.columns if c != tokens]
    pairs = docs.select(
        *rest,
        F.array_sort(F.transform(F.col(tokens), lambda t, i: F.struct(t.alias("token"), i.alias("pos")))).alias(
            "_pairs"
        ),
    )
    n = F.size("_pairs")
    starts = pairs.select(
        *rest,
        "_pairs",
        F.filter(
            F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
            lambda i: (n > 0) & ((i == 0) | (F.get(F.col("_pairs"), i)["token"] != F.get(F.col("_pairs"), i - 1)["token"])),
        ).alias("_starts"),
    )
    ends = starts.select(
        *rest,
        "_pairs",
        "_starts",
        F.transform("_starts", lambda s, k: F.coalesce(F.get(F.col("_starts"), k + 1), n)).alias("_ends"),
    )
    runs = F.transform(
        F.arrays_zip(F.col("_starts").alias("s"), F.col("_ends").alias("e")),
        lambda r: F.struct(
            F.get(F.col("_pairs"), r["s"])["token"].alias("token"),
            (r["e"] - r["s"]).cast("long").alias("tf"),
            F.transform(F.slice(F.col("_pairs"), r["s"] + 1, r["e"] - r["s"]), lambda p: p["pos"]).alias("positions"),
        ),
    )
    return ends.select(*rest, runs.alias(out))


def postings(docs: DataFrame, key: str = "row_key", tokens: str = "tokens") -> DataFrame:
    """One row per (token, document): tf and ascending positions."""
    p = with_row_postings(docs.select(F.col(key).alias("row_key"), F.col(tokens).alias("tokens")))
    return explode_postings(p, "row_key")


def explode_postings(df: DataFrame, key: str, column: str = "postings") -> DataFrame:
    """One row per posting of the array column.

    The outer form keeps Spark from inferring a ``size(...) > 0`` filter and
    pushing a copy of the whole array expression below the projections; the
    empty documents it emits as a null row are dropped after the generator.
    """
    out = df.select(key, F.inline_outer(column)).where(F.col("token").isNotNull())
    return out.select(*POSTING_COLUMNS) if key == "row_key" else out


def shard_of(key: Column, shards: int = SHARDS) -> Column:
    """Shard number, a function of the document key alone."""
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")


def document_frequency(postings_df: DataFrame) -> DataFrame:
    """Per token: documents containing it (df) and total occurrences (cf)."""
    return postings_df.groupBy("token").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").cast("long").alias("cf")
    )
