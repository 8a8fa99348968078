"""How the filters of a corpus interact.

A cleaning pipeline drops a document at the first filter that it fails, so
what a filter seems to remove depends on its place. This audit counts, for
every order of the filters, what each of them removes, what others had
removed before, and which good or toxic documents go.

Each text is read once. A table gives every byte its kind, and the change of
kind from one byte to the next marks where words begin and end. Documents
that fail the same filters are then counted together, so all orders are
worked out from a few rows per part of the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.llm.textkernel import WORD_BREAKS, byte_rows, row_blocks

#: Kinds of a byte; one may be of several.
IN_WORD, CAPITAL, CHARACTER, SYMBOL = 1, 2, 4, 8
SYMBOLS = b"#$%&*|"
MEASURES = ("n_words", "n_distinct", "n_capitals", "n_chars", "n_symbols")
NO_ID = (1 << 63) - 1


def byte_kinds() -> np.ndarray:
    kinds = np.full(256, IN_WORD | CHARACTER, np.uint8)
    kinds[0x80:0xC0] = IN_WORD  # later bytes of a character
    kinds[np.frombuffer(WORD_BREAKS, np.uint8)] = CHARACTER
    kinds[65:91] |= CAPITAL
    kinds[np.frombuffer(SYMBOLS, np.uint8)] |= SYMBOL
    return kinds


def measure_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, source, digest) and the measures of each row of ``docs`` (doc_id, source, text).

    Words are runs of bytes other than white space; ``n_distinct`` tells them
    apart by their bytes. ``digest`` is the SHA-256 of the text. A null text
    counts as empty.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = byte_kinds()
        for batch in batches:
            body, offsets = byte_rows(batch.column(2))
            for a, b in row_blocks(offsets):
                at = offsets[a : b + 1] - offsets[a]
                block = body[offsets[a] : offsets[b]]
                kinds = table[block]
                edge = np.zeros(len(block) + 1, bool)
                edge[at] = True
                word = np.concatenate([[False], (kinds & IN_WORD) > 0, [False]])
                starts = np.flatnonzero(word[1:] & (~word[:-1] | edge))
                ends = np.flatnonzero(word[:-1] & (~word[1:] | edge))
                first = np.searchsorted(starts, at)
                raw, distinct, digests = block.tobytes(), [], []
                spans = list(zip(starts.tolist(), ends.tolist(), strict=True))
                for i, j, s, e in zip(at[:-1].tolist(), at[1:].tolist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
                    distinct.append(len({raw[x:y] for x, y in spans[s:e]}))
                    digests.append(hashlib.sha256(raw[i:j]).digest())

                def total(kind: int) -> pa.Array:
                    return pa.array(np.diff(np.concatenate([[0], np.cumsum((kinds & kind) > 0)])[at]))

                counts = [pa.array(np.diff(first)), pa.array(distinct, pa.int64()), total(CAPITAL), total(CHARACTER), total(SYMBOL)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], batch.column(1)[a:b], pa.array(digests, pa.binary()), *counts], ["doc_id", "source", "digest", *MEASURES])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"))
    return rows.mapInArrow(measure, "doc_id long, source string, digest binary, " + ", ".join(f"{m} long" for m in MEASURES))


def counted_failures(measured: DataFrame, labels: DataFrame, failing: Column, copy_bit: int) -> DataFrame:
    """(part, fails, n, good, toxic): documents of each part by the filters that they fail.

    A document is a copy if a smaller doc_id has its digest. Copies are
    counted, never gathered: of each text, only one row per part, set of
    filters and label meets the others.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic"))
    rows = measured.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"), "digest", failing.alias("fails"))
    kind = ["digest", "part", "fails", "good", "toxic"]
    alike = rows.join(marks, "doc_id", "left").groupBy("doc_id", *kind).agg(F.count("*").alias("n")).groupBy(*kind)
    alike = alike.agg(F.min(F.struct("doc_id", "n")).alias("least"), F.sum("n").alias("n"))
    first = F.min("least.doc_id").over(Window.partitionBy("digest"))
    split = alike.withColumn("own", F.when(F.col("least.doc_id") == first, F.col("least.n")).otherwise(0))
    counted = split.groupBy("part", "fails", "good", "toxic").agg(F.sum("own").alias("own"), F.sum(F.col("n") - F.col("own")).alias("copies"))
    both = F.inline(F.array(F.struct(F.col("fails"), F.col("own").alias("n")), F.struct((F.col("fails") + copy_bit).alias("fails"), F.col("copies").alias("n"))))
    n = F.col("n")
    return (
        counted.select("part", "good", "toxic", both)
        .groupBy("part", "fails")
        .agg(F.sum(n).alias("n"), F.sum(F.when(F.col("good"), n).otherwise(0)).alias("good"), F.sum(F.when(F.col("toxic"), n).otherwise(0)).alias("toxic"))
    )


def audit_filters(measured: DataFrame, labels: DataFrame, conditions: Mapping[str, Column], copies: str) -> DataFrame:
    """What each filter removes, in every order of the filters and for every part.

    ``measured`` comes from ``measure_texts``. ``conditions`` maps the letter
    of a filter to the condition on the measures under which a document fails;
    ``copies`` is the letter of the filter that removes copies of texts with a
    smaller doc_id. ``labels`` (doc_id, quality, toxic) may cover any share of
    the documents. A part is a value of ``source``, null read as empty. Rows
    without a doc_id come after all others; rows that repeat the smallest
    doc_id of a text are no copies of each other. Without documents there are
    no parts and no rows.

    Per part, ``filter_order`` and ``step``: documents ``kept`` after the
    step, ``removed`` by it, ``redundant`` (they fail it but were removed
    before), ``unique_fails`` (they fail no other filter), ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``, the filter's removals
    summed over all orders.
    """
    letters = sorted([*conditions, copies])
    bit = {letter: 1 << i for i, letter in enumerate(letters)}
    failing = sum((F.when(c, bit[letter]).otherwise(0) for letter, c in conditions.items()), F.lit(0))
    steps = [("".join(order), i + 1, bit[x], sum(bit[y] for y in order[:i])) for order in permutations(letters) for i, x in enumerate(order)]
    steps = measured.sparkSession.createDataFrame(steps, "filter_order string, step int, own int, earlier int")

    fails, own, earlier = F.col("fails"), F.col("own"), F.col("earlier")
    hit, gone = fails.bitwiseAND(own) > 0, fails.bitwiseAND(earlier) > 0
    sums = {"kept": ("n", ~hit & ~gone), "removed": ("n", hit & ~gone), "redundant": ("n", hit & gone), "unique_fails": ("n", fails == own), "good_lost": ("good", hit & ~gone), "toxic_lost": ("toxic", hit & ~gone)}
    cases = (
        counted_failures(measured, labels, failing, bit[copies])
        .withColumn("own", F.explode(F.array(*[F.lit(b) for b in bit.values()])))
        .withColumn("earlier", F.explode(F.sequence(F.lit(0), F.lit((1 << len(letters)) - 1))))
        .where(own.bitwiseAND(earlier) == 0)
        .groupBy("part", "own", "earlier")
        .agg(*[F.sum(F.when(where, F.col(what)).otherwise(0)).alias(name) for name, (what, where) in sums.items()])
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", "own"))
    return cases.join(F.broadcast(steps), ["own", "earlier"]).select("part", "filter_order", "step", *sums, shapley.alias("shapley"))


def document_filters(spark, folder: str) -> DataFrame:
    """Audit of five filters over all documents: short texts (A), few distinct words (B), many capitals (C), symbols (D), copies (E)."""
    words, distinct, capitals, chars, symbols = (F.col(m) for m in MEASURES)
    conditions = {"A": words < 200, "B": 100 * distinct < 50 * words, "C": 100 * capitals > 2 * chars, "D": symbols > 0}
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return audit_filters(measure_texts(documents), labels, conditions, copies="E")
