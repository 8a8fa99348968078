"""Multinomial naive Bayes with additive smoothing.

For class ``c`` with ``n[c]`` training rows and feature sums ``s[c][j]``, with
``N`` rows, ``C`` classes, ``D`` features and smoothing ``lam``::

    pi[c]       = ln(n[c] + lam) - ln(N + C * lam)
    theta[c][j] = ln(s[c][j] + lam) - ln(sum_j s[c][j] + D * lam)
    score[c](x) = pi[c] + sum_j theta[c][j] * x[j]

Training is one scan with a partial (map-side) and a final hash aggregate
keyed by label: the shuffle carries one row per class per task, whatever the
data size or skew. The resulting model has C rows; it is brought to the driver
and applied as literal coefficients in a projection, so scoring is a narrow,
code-generated map with no join and no Python on the executors.

Classes are ordered by label and predictions are labels, never class indices.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("class_index", T.IntegerType(), False),
        T.StructField("label", T.DoubleType(), False),
        T.StructField("n", T.LongType(), False),
        T.StructField("log_prior", T.DoubleType(), False),
        T.StructField("log_theta", T.ArrayType(T.DoubleType(), False), False),
    ]
)


@dataclass(frozen=True)
class NaiveBayesModel:
    labels: list[float]
    counts: list[int]
    log_prior: list[float]
    log_theta: list[list[float]]

    @property
    def num_classes(self) -> int:
        return len(self.labels)

    @property
    def width(self) -> int:
        return len(self.log_theta[0])

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (i, self.labels[i], self.counts[i], self.log_prior[i], self.log_theta[i])
            for i in range(self.num_classes)
        ]
        return spark.createDataFrame(rows, MODEL_SCHEMA)

    @staticmethod
    def from_table(table: DataFrame) -> "NaiveBayesModel":
        rows = sorted(table.collect(), key=lambda r: r["class_index"])
        return NaiveBayesModel(
            labels=[r["label"] for r in rows],
            counts=[r["n"] for r in rows],
            log_prior=[r["log_prior"] for r in rows],
            log_theta=[list(r["log_theta"]) for r in rows],
        )


def nonnegative_check(features: Column, width: int) -> Column:
    """True when the vector has the expected width and every value is a
    non-negative number; null and NaN values fail (NaN >= 0 is true in SQL)."""
    ok = features.isNotNull() & (F.size(features) == width)
    # Unrolled over the known width so the check is code-generated.
    for j in range(width):
        x = F.get(features, j)
        ok = ok & x.isNotNull() & ~F.isnan(x) & (x >= 0)
    return F.coalesce(ok, F.lit(False))


def require_nonnegative(examples: DataFrame, features: str = "features", width: int = 10) -> DataFrame:
    """One row: rows checked, rows failing, and ``ok``."""
    bad = ~nonnegative_check(F.col(features), width)
    return examples.agg(
        F.count(F.lit(1)).alias("rows_checked"),
        F.count_if(bad).alias("bad_rows"),
    ).withColumn("ok", F.col("bad_rows") == 0)


def validated(examples: DataFrame, features: str = "features", width: int = 10) -> DataFrame:
    """The rows unchanged, but any task that meets an invalid row fails the job.

    The check sits in the same projection as the aggregation input, so
    validation costs no extra pass.
    """
    ok = nonnegative_check(F.col(features), width)
    msg = F.concat(
        F.lit("naive Bayes needs non-negative numeric features of width "),
        F.lit(str(width)),
        F.lit("; bad row: "),
        F.coalesce(F.to_json(F.col(features)), F.lit("null")),
    )
    return examples.withColumn(features, F.when(ok, F.col(features)).otherwise(F.raise_error(msg)))


def class_feature_sums(
    examples: DataFrame, label: str = "label", features: str = "features", width: int = 10
) -> DataFrame:
    """Per label: row count ``n`` and the element-wise feature sums.

    One ``sum`` per feature keeps the aggregate buffer flat and code-generated.
    """
    sums = [F.sum(F.get(F.col(features), j)).alias(f"_s{j}") for j in range(width)]
    return (
        examples.groupBy(label)
        .agg(F.count(F.lit(1)).alias("n"), *sums)
        .select(
            F.col(label).alias("label"),
            "n",
            F.array(*[F.col(f"_s{j}").cast("double") for j in range(width)]).alias("sums"),
        )
    )


def train(
    examples: DataFrame,
    label: str = "label",
    features: str = "features",
    width: int = 10,
    smoothing: float = 1.0,
) -> NaiveBayesModel:
    """Fit the model; fails on empty input, bad features or ``smoothing <= 0``."""
    if not smoothing > 0:
        raise ValueError(f"smoothing must be positive, got {smoothing}")
    stats = class_feature_sums(validated(examples, features, width), label, features, width).collect()
    if not stats:
        raise ValueError("naive Bayes training data is empty")
    stats.sort(key=lambda r: r["label"])
    total = sum(r["n"] for r in stats)
    num_classes = len(stats)
    denom_prior = math.log(total + num_classes * smoothing)
    labels, counts, log_prior, log_theta = [], [], [], []
    for r in stats:
        sums = list(r["sums"])
        denom = math.log(sum(sums) + width * smoothing)
        labels.append(float(r["label"]))
        counts.append(int(r["n"]))
        log_prior.append(math.log(r["n"] + smoothing) - denom_prior)
        log_theta.append([math.log(s + smoothing) - denom for s in sums])
    return NaiveBayesModel(labels, counts, log_prior, log_theta)


def class_scores(model: NaiveBayesModel, features: Column) -> Column:
    """Array of the joint log score of each class, in class-index order."""
    scores = []
    for c in range(model.num_classes):
        s = F.lit(model.log_prior[c])
        for j, t in enumerate(model.log_theta[c]):
            s = s + F.lit(t) * F.get(features, j)
        scores.append(s)
    return F.array(*scores)


def _label_of(model: NaiveBayesModel, index: Column) -> Column:
    expr = F.lit(None).cast("double")
    for c in reversed(range(model.num_classes)):
        expr = F.when(index == c, F.lit(model.labels[c])).otherwise(expr)
    return expr


def predict_detail(model: NaiveBayesModel, df: DataFrame, features: str = "features") -> DataFrame:
    """Append ``class_index`` (best score, ties to the lower index),
    ``prediction`` (its label), ``log_score`` and ``probability``.

    The posterior is ``exp(best - logsumexp(scores))``, computed around the
    maximum so it never overflows.
    """
    scored = df.select("*", class_scores(model, F.col(features)).alias("_scores"))
    best = F.array_max("_scores")
    lse = best + F.log(F.aggregate("_scores", F.lit(0.0), lambda acc, s: acc + F.exp(s - best)))
    idx = (F.array_position("_scores", best) - 1).cast("int")
    return scored.select(
        *df.columns,
        best.alias("log_score"),
        idx.alias("class_index"),
        _label_of(model, idx).alias("prediction"),
        F.exp(best - lse).alias("probability"),
    )


def predict(model: NaiveBayesModel, df: DataFrame, features: str = "features") -> DataFrame:
    """Append ``prediction``: the label of the best-scoring class."""
    scores = class_scores(model, F.col(features))
    best = F.array_max(scores)
    idx = F.array_position(scores, best) - 1
    return df.withColumn("prediction", _label_of(model, idx))


def scores_long(model: NaiveBayesModel, df: DataFrame, key: str = "line_no", features: str = "features") -> DataFrame:
    """One row per (key, class): the class label and its joint log score."""
    scores = class_scores(model, F.col(features))
    return df.select(key, F.posexplode(scores).alias("class_index", "score")).select(
        key,
        F.col("class_index").cast("int").alias("class_index"),
        _label_of(model, F.col("class_index")).alias("label"),
        "score",
    )


def model_long(model_table: DataFrame) -> DataFrame:
    """One row per (class, feature) with the prior and the log likelihood."""
    return model_table.select(
        "class_index", "label", "log_prior", F.posexplode("log_theta").alias("feature", "log_theta")
    ).select(
        "class_index", F.col("feature").cast("int").alias("feature"), "label", "log_prior", "log_theta"
    )
