"""Readers for headerless numeric CSV lines of flight data.

Input tables hold ``(line_no bigint, line string)``: one raw text line per row.
Each reader returns a DataFrame with a ``reason`` column that is null for a
valid line and names the first failed check otherwise, so one parse feeds both
the valid rows and the quarantine of rejected lines. ``valid_rows`` and
``rejected_rows`` split it.

Parsing is done with Spark expressions only: trim, drop trailing commas, split
on ',', check each field against a number pattern, cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.text import (
    INTEGER,
    NUMBER,
    clean_csv_line,
    fields_as_doubles,
    is_integer,
    is_whole_in_range,
    numeric_fields_pattern,
    split_fields,
    strip_trailing,
    to_doubles,
    trim_ws,
)
from tablelearn.session import evaluate_once

# Categorical features of flight history as (0-based feature index, arity):
# carrier, origin airport, destination airport.
HISTORY_CATEGORICAL = {6: 19, 7: 285, 8: 285}
# Categorical features of the delay-band history: carrier, origin, destination.
BANDS_CATEGORICAL = {8: 29, 9: 352, 10: 352}
HISTORY_WIDTH = 10
BANDS_WIDTH = 11
BANDS_CLASSES = 8


def _prepare(lines: DataFrame, key: str = "line_no") -> DataFrame:
    """Add the cleaned text, its fields and a blank-line flag.

    Blank lines are dropped here, so every reader skips them silently.
    """
    return (
        lines.select(F.col(key), F.col("line"), trim_ws("line").alias("_trimmed"))
        .where(F.col("_trimmed") != "")
        .select(key, "line", strip_trailing(F.col("_trimmed"), ",").alias("_clean"))
        .select(key, "line", "_clean", split_fields("_clean").alias("_fields"))
    )


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first check whose condition holds, else null."""
    expr = None
    for name, failed in reversed(checks):
        expr = F.when(failed, F.lit(name)).otherwise(expr if expr is not None else F.lit(None).cast("string"))
    return expr


def _staged(p: DataFrame, key: str, values: dict[str, Column], checks, outputs: dict[str, str]) -> DataFrame:
    """Project in stages so each expensive value is computed once per line.

    ``values`` are computed first; ``checks`` (name, condition) may refer to
    them by name and give ``reason``; each output ``name -> value`` is then
    the value where the line is valid, else null. Because every stage refers
    to the previous one by attribute, the optimizer keeps the stages apart
    instead of copying the checks into each output column.
    """
    with_values = p.select(key, "line", "_clean", "_fields", *[v.alias(k) for k, v in values.items()])
    with_reason = with_values.select("*", _first_failure(checks).alias("reason"))
    valid = F.col("reason").isNull()
    return evaluate_once(
        with_reason.select(
            key, "line", "reason", *[F.when(valid, F.col(src)).alias(name) for name, src in outputs.items()]
        )
    )


def _category_failure(features: Column, categorical: dict[int, int]) -> Column:
    bad = F.lit(False)
    for idx, arity in categorical.items():
        bad = bad | ~is_whole_in_range(F.get(features, idx), 0, arity)
    return bad


def valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).drop("reason")


def rejected_rows(parsed: DataFrame, key: str = "line_no") -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(key, "reason", "line")


def parse_numeric_lines(lines: DataFrame) -> DataFrame:
    """Any-width numeric CSV: field 0 is the label, the rest are features.

    Valid when there are at least two fields and all are numbers. Blank lines
    are dropped; no width or category is imposed.
    """
    return _staged(
        _prepare(lines),
        "line_no",
        {
            "_label": F.get(F.col("_fields"), 0).try_cast("double"),
            "_x": to_doubles(F.slice("_fields", 2, F.greatest(F.size("_fields") - 1, F.lit(0)))),
        },
        [
            ("field_count", F.size("_fields") < 2),
            ("not_a_number", ~F.col("_clean").rlike(f"^{NUMBER}(,{NUMBER})*$")),
        ],
        {"label": "_label", "features": "_x"},
    )


def parse_history_lines(lines: DataFrame, categorical: dict[int, int] | None = None) -> DataFrame:
    """Flight history for the tree jobs: exactly 11 numbers, label first.

    Features 6, 7 and 8 must be whole codes below their arities. Reasons, in
    order: ``field_count``, ``not_a_number``, ``bad_category``.
    """
    categorical = HISTORY_CATEGORICAL if categorical is None else categorical
    return _staged(
        _prepare(lines),
        "line_no",
        {
            "_label": F.get(F.col("_fields"), 0).try_cast("double"),
            "_x": fields_as_doubles("_fields", 1, HISTORY_WIDTH),
        },
        [
            ("field_count", F.size("_fields") != HISTORY_WIDTH + 1),
            ("not_a_number", ~F.col("_clean").rlike(numeric_fields_pattern(HISTORY_WIDTH + 1))),
            ("bad_category", _category_failure(F.col("_x"), categorical)),
        ],
        {"label": "_label", "features": "_x"},
    )


def parse_binary_lines(lines: DataFrame, require_nonnegative: bool = False) -> DataFrame:
    """Flight history as a one-versus-rest 'delayed' label and ten features.

    At least 11 fields; field 0 an integer flag (``1.0`` is not); fields 1-10
    numbers; later fields ignored. ``label`` is 1.0 when the flag equals 1.
    With ``require_nonnegative`` a negative feature is a ``negative_feature``
    rejection, as naive Bayes needs.
    """
    flag = F.get(F.col("_fields"), 0).try_cast("double")
    checks = [
        ("field_count", F.size("_fields") < HISTORY_WIDTH + 1),
        ("bad_flag", ~is_integer(F.get(F.col("_fields"), 0))),
        ("not_a_number", ~F.col("_clean").rlike(numeric_fields_pattern(HISTORY_WIDTH + 1, INTEGER, rest_any=True))),
    ]
    if require_nonnegative:
        nonneg = F.lit(True)
        for j in range(HISTORY_WIDTH):
            x = F.get(F.col("_x"), j)
            nonneg = nonneg & (x >= 0) & ~F.isnan(x)
        checks.append(("negative_feature", ~nonneg))
    return _staged(
        _prepare(lines),
        "line_no",
        {
            "_label": F.when(flag == 1, 1.0).otherwise(0.0),
            "_x": fields_as_doubles("_fields", 1, HISTORY_WIDTH),
        },
        checks,
        {"label": "_label", "features": "_x"},
    )


def binarize_flags(lines: DataFrame, positive: int = 1) -> DataFrame:
    """Integer outcome flag of each line and its one-versus-rest label.

    Only field 0 is read; a line whose flag is not an integer is skipped.
    """
    p = _prepare(lines)
    head = F.get(F.col("_fields"), 0)
    return p.where(is_integer(head)).select(
        "line_no",
        head.try_cast("int").alias("flag"),
        F.when(head.try_cast("double") == positive, 1.0).otherwise(0.0).alias("label"),
    )


def parse_band_lines(lines: DataFrame, categorical: dict[int, int] | None = None) -> DataFrame:
    """Delay-band history: exactly 12 numbers, a class 0-7, then 11 features."""
    categorical = BANDS_CATEGORICAL if categorical is None else categorical
    return _staged(
        _prepare(lines),
        "line_no",
        {
            "_label": F.get(F.col("_fields"), 0).try_cast("double"),
            "_x": fields_as_doubles("_fields", 1, BANDS_WIDTH),
        },
        [
            ("field_count", F.size("_fields") != BANDS_WIDTH + 1),
            ("not_a_number", ~F.col("_clean").rlike(numeric_fields_pattern(BANDS_WIDTH + 1))),
            ("bad_label", ~is_whole_in_range(F.col("_label"), 0, BANDS_CLASSES)),
            ("bad_category", _category_failure(F.col("_x"), categorical)),
        ],
        {"label": "_label", "features": "_x"},
    )


def parse_schedule_lines(lines: DataFrame) -> DataFrame:
    """Scheduled flights: a string id kept verbatim, then ten numbers."""
    return _staged(
        _prepare(lines),
        "line_no",
        {"_id": F.get(F.col("_fields"), 0), "_x": fields_as_doubles("_fields", 1, HISTORY_WIDTH)},
        [
            ("field_count", F.size("_fields") != HISTORY_WIDTH + 1),
            ("empty_id", F.col("_id") == ""),
            ("not_a_number", ~F.col("_clean").rlike(numeric_fields_pattern(HISTORY_WIDTH + 1, "[^,]*"))),
        ],
        {"id": "_id", "features": "_x"},
    )


def categorical_violations(lines: DataFrame, categorical: dict[int, int] | None = None) -> DataFrame:
    """Every (line, feature) whose value breaks a declared categorical arity.

    Only lines of exactly 11 numbers are checked; one output row per bad value.
    """
    categorical = HISTORY_CATEGORICAL if categorical is None else categorical
    p = _prepare(lines)
    p = p.where(F.col("_clean").rlike(numeric_fields_pattern(HISTORY_WIDTH + 1)))
    features = fields_as_doubles("_fields", 1, HISTORY_WIDTH)
    checks = F.array(
        *[
            F.struct(
                F.lit(idx).alias("feature"),
                F.get(features, idx).alias("value"),
                F.lit(arity).alias("arity"),
                is_whole_in_range(F.get(features, idx), 0, arity).alias("ok"),
            )
            for idx, arity in categorical.items()
        ]
    )
    return (
        p.select("line_no", F.inline(F.filter(checks, lambda c: ~c["ok"])))
        .select("line_no", "feature", "value", "arity")
    )
