"""Which model predicts delays best: a comparison on the same held-out flights."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators import naive_bayes as nb
from tablelearn.operators import trees
from tablelearn.operators.metrics import ranking_report
from tablelearn.operators.sampling import with_split
from tablelearn.plans.flight_trees import HISTORY_BINS, MAX_DEPTH, SEED, TRAIN_FRACTION
from tablelearn.session import fresh_path, read_lines
from tablelearn.sources.flights import HISTORY_CATEGORICAL, HISTORY_WIDTH, parse_history_lines, valid_rows
from tablelearn.sources.sinks import save_rejects


def bayes_margin(model: nb.NaiveBayesModel, features: Column) -> Column:
    """How much more likely class 1 is than class 0, as a difference of log scores.

    A class without training rows keeps what smoothing gives it.
    """
    unseen = [-math.log(HISTORY_WIDTH)] * HISTORY_WIDTH
    priors = {label: math.log(n + 1) for label, n in zip(model.labels, model.counts, strict=True)}
    weights = dict(zip(model.labels, model.log_theta, strict=True))
    margin = F.lit(priors.get(1.0, 0.0) - priors.get(0.0, 0.0))
    for j, (one, zero) in enumerate(zip(weights.get(1.0, unseen), weights.get(0.0, unseen), strict=True)):
        margin = margin + F.get(features, j) * (one - zero)
    return margin


def leaf_shares(tree: trees.Tree, train: DataFrame) -> trees.Tree:
    """The tree with each leaf predicting the mean label of its training rows."""
    for leaf in trees.predict_leaf(tree, train).groupBy("leaf_id").agg(F.avg("label").alias("share")).collect():
        tree.nodes[leaf["leaf_id"]].prediction = leaf["share"]
    return tree


def compare_delay_models(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """Test rows, accuracy and area under the ROC curve of naive Bayes, a
    decision tree and the majority guess. Rejected lines are saved."""
    parsed = parse_history_lines(read_lines(spark, folder, "flight_history"))
    negative = (F.col("label") < 0) | F.exists("features", lambda v: v < 0)
    parsed = parsed.withColumn("reason", F.coalesce("reason", F.when(negative, F.lit("negative_number"))))
    rows = valid_rows(save_rejects(parsed, "model-comparison", rejects_path)).drop("line")
    rows = with_split(rows, fraction=TRAIN_FRACTION, seed=SEED).withColumn("label", (F.col("label") == 1).cast("double"))
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")

    bayes = nb.train(train, width=HISTORY_WIDTH)
    tree = trees.fit_tree(train, "classifier", HISTORY_WIDTH, HISTORY_CATEGORICAL, fresh_path(spark, "compared-tree"), MAX_DEPTH, HISTORY_BINS, "gini", 2)
    share = dict(zip(bayes.labels, bayes.counts, strict=True)).get(1.0, 0) / sum(bayes.counts)
    scores = {
        "naive_bayes": (bayes_margin(bayes, F.col("features")), 0.0),
        "tree": (trees.route(leaf_shares(tree, train), F.col("features")), 0.5),
        "majority": (F.lit(share), 0.5),
    }
    return ranking_report(test, scores, "label").withColumnRenamed("name", "model")
