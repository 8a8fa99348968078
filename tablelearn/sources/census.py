"""Reader for tab-separated census records.

A capital ``P`` marks a suppressed value. It is replaced by ``111`` wherever it
appears, also inside a field (``P5`` reads as 1115). Empty fields are dropped,
so later fields shift left; a width check before clustering catches that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.text import NUMBER, to_doubles
from tablelearn.session import evaluate_once

# Every tab-separated field empty or a number, checked on the whole line.
_ALL_FIELDS_NUMERIC = f"^({NUMBER})?(\t({NUMBER})?)*\\z"

CENSUS_WIDTH = 24


def _fields():
    replaced = F.regexp_replace("line", "P", "111")
    return F.filter(F.split(replaced, "\t", -1), lambda x: x != "")


def parse_census_lines(lines: DataFrame, width: int | None = None) -> DataFrame:
    """Numeric vectors with a ``reason`` column (null when valid).

    Lines with no fields are skipped. ``not_a_number`` marks any other field;
    with ``width`` set, ``width`` marks a line of another length.
    """
    replaced = F.regexp_replace("line", "P", "111")
    p = lines.select("line_no", "line", replaced.alias("_r"), _fields().alias("_f")).where(F.size("_f") > 0)
    reason = F.when(~F.col("_r").rlike(_ALL_FIELDS_NUMERIC), F.lit("not_a_number"))
    if width is not None:
        reason = reason.when(F.size("_f") != width, F.lit("width"))
    reason = reason.otherwise(F.lit(None).cast("string"))
    return evaluate_once(
        p.select(
            "line_no",
            "line",
            reason.alias("reason"),
            F.when(reason.isNull(), to_doubles("_f")).alias("features"),
            F.size("_f").alias("width"),
        )
    )


def width_profile(lines: DataFrame) -> DataFrame:
    """Lines counted by parsed width and validity, and how many held a ``P``."""
    f = _fields()
    return (
        lines.select(
            F.size(f).alias("width"),
            F.regexp_replace("line", "P", "111").rlike(_ALL_FIELDS_NUMERIC).alias("valid"),
            F.col("line").contains("P").alias("has_p"),
        )
        .groupBy("width", "valid")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if("has_p").alias("lines_with_p"))
    )
