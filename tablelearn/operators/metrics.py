"""Evaluation metrics over (label, prediction) rows.

Every metric is one aggregate, grouped by split where there are several, so a
report costs a single scan with a partial aggregate. Empty groups give null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.sequences import total_before
from tablelearn.session import materialize


def squared_error(label: str = "label", prediction: str = "prediction") -> Column:
    d = F.col(label) - F.col(prediction)
    return d * d


def miss(label: str = "label", prediction: str = "prediction") -> Column:
    return F.col(label) != F.col(prediction)


def off_by(tolerance: float = 0.5, label: str = "label", prediction: str = "prediction") -> Column:
    return F.abs(F.col(label) - F.col(prediction)) >= tolerance


def _rate(cond: Column) -> Column:
    n = F.count(F.lit(1))
    return F.when(n > 0, F.count_if(cond) / n)


def accuracy(scored: DataFrame) -> DataFrame:
    """One row: ``test_rows`` and the share predicted right (null if none)."""
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        _rate(F.col("label") == F.col("prediction")).alias("accuracy"),
    )


def outcome_counts(scored: DataFrame) -> DataFrame:
    """One row: rows, hits and misses."""
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == F.col("prediction")).alias("hits"),
        F.count_if(miss()).alias("misses"),
    )


def confusion_counts(scored: DataFrame) -> DataFrame:
    return scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("rows"))


def _per_split(scored: DataFrame, *aggs: Column, splits=("train", "test")) -> DataFrame:
    """Aggregate per split; a split with no rows still gets a row."""
    spark = scored.sparkSession
    names = spark.createDataFrame([(s,) for s in splits], "split string")
    got = scored.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), *aggs)
    # The split list has a fixed, tiny size, so broadcasting it is safe.
    return F.broadcast(names).join(got, "split", "left").fillna(0, subset=["rows"])


def misclassification_by_split(scored: DataFrame) -> DataFrame:
    return _per_split(scored, _rate(miss()).alias("rate")).select("split", "rows", "rate")


def mse_by_split(scored: DataFrame) -> DataFrame:
    return _per_split(scored, F.avg(squared_error()).alias("mse")).select("split", "rows", "mse")


def tolerance_by_split(scored: DataFrame, tolerance: float = 0.5) -> DataFrame:
    n = F.count(F.lit(1))
    return _per_split(
        scored,
        F.count_if(off_by(tolerance)).alias("off_rows"),
        F.when(n > 0, F.count_if(off_by(tolerance)) / n).alias("rate"),
    ).select("split", "rows", F.coalesce("off_rows", F.lit(0)).alias("off_rows"), "rate")


def holdout_report(scored: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Per split: rows, MSE and the share of rows off by at least ``tolerance``."""
    return _per_split(
        scored,
        F.avg(squared_error()).alias("mse"),
        _rate(off_by(tolerance)).alias("tolerance_error"),
    ).select("split", "rows", "mse", "tolerance_error")


def error_by_split(scored: DataFrame, tolerance: float = 0.5) -> DataFrame:
    return _per_split(scored, _rate(off_by(tolerance)).alias("error")).select("split", "rows", "error")


def threshold(prediction: Column, cutoff: float = 0.8) -> Column:
    """1.0 when the score is strictly above ``cutoff``; NaN and null give 0.0."""
    return F.when(~F.isnan(prediction) & (prediction > cutoff), 1.0).otherwise(0.0)


def filter_outcomes(scored: DataFrame, modes=("hit", "miss", "tolerance"), tolerance: float = 0.5) -> DataFrame:
    """One row per (row, mode) the row passes: hits, misses, or rows off by
    at least ``tolerance``."""
    conds = {
        "hit": F.col("label") == F.col("prediction"),
        "miss": miss(),
        "tolerance": off_by(tolerance),
    }
    tags = F.array(*[F.when(conds[m], F.lit(m)) for m in modes])
    return scored.select("*", F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("mode"))


def ranking_report(rows: DataFrame, scores: dict[str, tuple[Column, float]], label: str = "label", ranges: int = 256) -> DataFrame:
    """(name, rows, accuracy, auc) of several scores of the same rows.

    ``scores`` maps a name to a score and the cutoff above which it says 1.
    ``auc`` is the chance that a row of label 1 outscores one of label 0, ties
    counting half; null without rows of both. Rows of equal score are counted
    first, and the counts are then added up along the score in ``ranges``
    ranges of about equal size, so no task sorts all of them.
    """
    spark = rows.sparkSession
    each = F.array(*[F.struct(F.lit(name).alias("name"), score.alias("score"), F.lit(cutoff).alias("cutoff")) for name, (score, cutoff) in scores.items()])
    counts = rows.select(F.col(label).alias("label"), F.inline(each)).groupBy("name", "score", "cutoff")
    counts = materialize(counts.agg(F.count_if(F.col("label") == 1).alias("ones"), F.count_if(F.col("label") != 1).alias("zeros")), "score-counts")
    cuts = counts.groupBy("name").agg(F.percentile_approx("score", [i / ranges for i in range(1, ranges)], 10 * ranges).alias("cuts"))
    place = F.size(F.filter("cuts", lambda c: c <= F.col("score")))
    ranked = total_before(counts.join(cuts, "name"), ["name"], ["score"], place, F.col("zeros"), "below")
    won = F.sum(F.col("ones").cast("double") * (F.coalesce("below", F.lit(0)) + F.col("zeros") / 2))
    right = F.sum(F.when(F.col("score") > F.col("cutoff"), F.col("ones")).otherwise(F.col("zeros")))
    n = F.sum(F.col("ones") + F.col("zeros"))
    pairs = F.sum("ones").cast("double") * F.sum("zeros")
    found = ranked.groupBy("name").agg(n.alias("rows"), (right / n).alias("accuracy"), F.when(pairs > 0, won / pairs).alias("auc"))
    names = spark.createDataFrame([(name,) for name in scores], "name string")
    return names.join(found, "name", "left").fillna(0, subset=["rows"])
