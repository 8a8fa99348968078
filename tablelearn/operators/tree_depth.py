"""Choosing the depth of a regression tree by cross-validation.

A tree is grown level by level, so the first levels of a deep tree are the
tree of that smaller depth. One deep tree per fold therefore gives the error
of every smaller depth too: a row passes one node per level, and the node's
mean label is what the tree cut off there would predict.
"""

from __future__ import annotations

import sys
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.trees import Tree, fit_tree
from tablelearn.session import fresh_path, spread

# Executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ERRORS = "fold int, depth int, held_out boolean, rows long, squared_error double"


class TreeLevels:
    """A fitted tree as arrays, to send many rows down level by level."""

    def __init__(self, tree: Tree):
        place = {node_id: i for i, node_id in enumerate(sorted(tree.nodes))}
        nodes = [tree.nodes[node_id] for node_id in sorted(tree.nodes)]
        self.prediction = np.array([n.prediction for n in nodes])
        self.feature = np.array([-1 if n.is_leaf else n.feature for n in nodes])
        self.threshold = np.array([np.nan if n.threshold is None else n.threshold for n in nodes])
        self.left = np.array([i if n.is_leaf else place[n.left] for i, n in enumerate(nodes)])
        self.right = np.array([i if n.is_leaf else place[n.right] for i, n in enumerate(nodes)])
        arity = int(max((c for n in nodes for c in n.left_categories or ()), default=-1)) + 1
        self.goes_left = np.zeros((len(nodes), arity + 1), bool)  # the last column stands for later codes
        self.categorical = np.array([n.left_categories is not None for n in nodes])
        for i, n in enumerate(nodes):
            self.goes_left[i, [int(c) for c in n.left_categories or ()]] = True

    def below(self, node: np.ndarray, x: np.ndarray) -> np.ndarray:
        """The next node of each row; a leaf stays."""
        value = x[np.arange(len(x)), self.feature[node]]
        known = self.categorical[node]
        code = np.where(known, np.clip(value, 0, self.goes_left.shape[1] - 1), 0).astype(int)
        left = np.where(known, self.goes_left[node, code], value <= self.threshold[node])
        return np.where(left, self.left[node], self.right[node])


def errors_by_depth(rows: DataFrame, trees: dict[int, Tree], max_depth: int) -> DataFrame:
    """Squared error of each fold's tree, cut off at every depth, on its own
    training rows and on those it never saw.

    ``rows`` hold (fold, label, features). One scan; each task sends on one row
    per fold, depth and side.
    """
    levels = {fold: TreeLevels(tree) for fold, tree in trees.items()}

    def measure(batches):
        total = {}
        for batch in batches:
            if batch.empty:
                continue
            x, label, own = np.stack(batch["features"]), batch["label"].to_numpy(), batch["fold"].to_numpy()
            for fold, tree in levels.items():
                node, held_out = np.zeros(len(x), int), own == fold
                for depth in range(max_depth + 1):
                    error = (tree.prediction[node] - label) ** 2
                    for side in (False, True):
                        n, e = total.get((fold, depth, side), (0, 0.0))
                        total[fold, depth, side] = n + int((held_out == side).sum()), e + float(error[held_out == side].sum())
                    node = tree.below(node, x)
        yield pd.DataFrame([(*key, *value) for key, value in total.items()], columns=["fold", "depth", "held_out", "rows", "squared_error"])

    sums = rows.select("fold", F.col("label").cast("double").alias("label"), "features").mapInPandas(measure, ERRORS)
    return sums.groupBy("fold", "depth", "held_out").agg(F.sum("rows").alias("rows"), F.sum("squared_error").alias("squared_error"))


def tune_depth(rows: DataFrame, width: int, categorical: dict[int, int], folds: int, max_depth: int, max_bins: int) -> DataFrame:
    """Per depth: rows scored, error on training and on held-out rows, and whether it is ``chosen``.

    ``rows`` hold (fold, label, features), with folds numbered from 0. The
    depth of lowest held-out error is chosen, the smaller one if errors tie.
    """
    spark = rows.sparkSession
    data = spread(rows).persist(StorageLevel.MEMORY_AND_DISK)

    def fit(fold: int) -> Tree:
        path = fresh_path(spark, f"depth-fold-{fold}")
        return fit_tree(data.where(F.col("fold") != fold), "regressor", width, categorical, path, max_depth, max_bins)

    try:
        with ThreadPoolExecutor(folds) as pool:
            trees = dict(enumerate(pool.map(fit, range(folds))))
        found = errors_by_depth(data, trees, max_depth).collect()
    finally:
        data.unpersist()
    out = []
    for depth in range(max_depth + 1):
        sides = [[r for r in found if r.depth == depth and r.held_out == side] for side in (False, True)]
        train, test = ((sum(r.rows for r in side), sum(r.squared_error for r in side)) for side in sides)
        out.append((depth, test[0], train[1] / train[0], test[1] / test[0]))
    best = min(out, key=lambda r: (r[3], r[0]))
    return spark.createDataFrame([(*r, r == best) for r in out], "depth int, rows long, train_mse double, cv_mse double, chosen boolean")
