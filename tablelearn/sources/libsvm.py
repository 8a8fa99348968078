"""Reader for LIBSVM text: ``label index:value index:value ...``.

Indices are 1-based and strictly ascending in the text and become 0-based.
Vectors stay sparse (indices and values arrays, or ``SparseVector`` at the
MLlib boundary); they are never densified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.text import NUMBER_PATTERN, trim_ws
from tablelearn.session import evaluate_once

PAIR_PATTERN = r"^[0-9]+:[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def parse_libsvm_lines(lines: DataFrame, integer_label: bool = False) -> DataFrame:
    """Sparse examples with a ``reason`` column (null when valid).

    Blank lines and ``#`` comments are skipped. Reasons: ``bad_label``,
    ``bad_pair``, ``bad_index`` (below 1) and ``not_ascending``. ``size`` is
    left to :func:`with_common_size`, which needs all valid rows.
    """
    t = trim_ws("line")
    p = lines.select("line_no", "line", t.alias("_t")).where((F.col("_t") != "") & ~F.col("_t").startswith("#"))
    parts = F.split("_t", r"\s+", -1)
    p = p.select(
        "line_no",
        "line",
        F.get(parts, 0).alias("_label"),
        F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))).alias("_pairs"),
    )
    idx = F.transform("_pairs", lambda x: F.substring_index(x, ":", 1).try_cast("int"))
    label_ok = F.col("_label").rlike(r"^[+-]?[0-9]+$" if integer_label else NUMBER_PATTERN)
    reason = (
        F.when(~label_ok, F.lit("bad_label"))
        .when(~F.forall("_pairs", lambda x: x.rlike(PAIR_PATTERN)), F.lit("bad_pair"))
        .when(~F.forall(idx, lambda i: i.isNotNull() & (i >= 1)), F.lit("bad_index"))
        .when(idx != F.array_sort(F.array_distinct(idx)), F.lit("not_ascending"))
        .otherwise(F.lit(None).cast("string"))
    )
    valid = reason.isNull()
    return evaluate_once(p.select(
        "line_no",
        "line",
        reason.alias("reason"),
        F.when(valid, F.col("_label").try_cast("double")).alias("label"),
        F.when(valid, F.transform(idx, lambda i: i - 1)).alias("indices"),
        F.when(valid, F.transform("_pairs", lambda x: F.substring_index(x, ":", -1).try_cast("double"))).alias(
            "values"
        ),
    ))


def with_common_size(valid: DataFrame) -> DataFrame:
    """Add ``size``, the largest 1-based index over all valid rows.

    The width is a scalar subquery over the same rows, so it stays one lazy
    plan; Spark computes it once before the projection.
    """
    width = valid.select(F.coalesce(F.max(F.array_max("indices") + 1), F.lit(0)).cast("int")).scalar()
    return valid.select("line_no", "label", width.alias("size"), "indices", "values")
