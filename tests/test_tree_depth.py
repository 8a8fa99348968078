"""Depth choice: errors against trees fitted at each depth on their own."""

import math
import random

import pytest

from tablelearn.operators.tree_depth import tune_depth
from tablelearn.operators.trees import fit_tree, predict
from tablelearn.plans.flight_trees import delay_tune_tree


def test_errors_equal_separate_trees(spark, tmp_path):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        x = [float(rng.randint(0, 30)), float(rng.randint(0, 5)), rng.random()]
        rows.append((i % 3, float(x[0] > 12) + (x[1] in (1, 4)) + rng.random() / 2, x))
    data = spark.createDataFrame(rows, "fold int, label double, features array<double>")
    categorical = {1: 7}
    found = {r.depth: r for r in tune_depth(data, 3, categorical, folds=3, max_depth=4, max_bins=32).collect()}
    for depth in (0, 2, 4):
        errors = {True: [], False: []}
        for fold in range(3):
            tree = fit_tree(data.where(data.fold != fold), "regressor", 3, categorical, str(tmp_path / f"{depth}-{fold}"), depth, 32)
            for r in predict(tree, data).collect():
                errors[r.fold == fold].append((r.prediction - r.label) ** 2)
        assert found[depth].rows == len(errors[True]) == 600
        assert math.isclose(found[depth].cv_mse, sum(errors[True]) / 600, rel_tol=1e-9)
        assert math.isclose(found[depth].train_mse, sum(errors[False]) / 1200, rel_tol=1e-9)
    assert [d for d, r in found.items() if r.chosen] == [min(found, key=lambda d: (found[d].cv_mse, d))]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_flight_history(spark, request, tables):
    rows = delay_tune_tree(spark, request.getfixturevalue(tables)).orderBy("depth").collect()
    assert [r.depth for r in rows] == list(range(9))
    assert len({r.rows for r in rows}) == 1 and sum(r.chosen for r in rows) == 1
    assert all(a.train_mse >= b.train_mse - 1e-9 for a, b in zip(rows, rows[1:]))
