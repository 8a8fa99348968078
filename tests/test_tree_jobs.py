"""Tree and clustering jobs, recomputed in plain Python from the tables they return."""

from __future__ import annotations

import hashlib
import math
import re

import pytest

from tablelearn.operators.sampling import bernoulli_sample
from tablelearn.plans import census, flight_trees as jobs


def walk(nodes, features):
    """The prediction of a node table for one row."""
    node = next(n for n in nodes.values() if n.parent_id is None)
    while not node.is_leaf:
        value = features[node.feature]
        left = value in node.left_categories if node.left_categories is not None else value <= node.threshold
        children = sorted((n for n in nodes.values() if n.parent_id == node.node_id), key=lambda n: n.node_id)
        node = children[0 if left else 1]
    return node.prediction


def draw(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / 2**32


def in_train(line_no):
    return draw(f"11:{line_no}") < 0.8


@pytest.fixture(scope="module")
def nodes(spark, sf001):
    return {r.node_id: r for r in jobs.tree_train_regressor(spark, sf001).collect()}


@pytest.fixture(scope="module")
def history(spark, sf001):
    rejects = {r.line_no for r in jobs.flight_line_rejects(spark, sf001).collect()}
    return [r for r in jobs.parse_flight_history(spark, sf001).collect() if r.line_no not in rejects]


def test_scores_of_the_schedule(spark, sf001, nodes):
    flights = {r.line_no: r for r in jobs.parse_flight_schedule(spark, sf001).collect()}
    scored = jobs.tree_score_schedule(spark, sf001).collect()
    assert len(scored) == len(flights)
    expected = sorted((r.id, walk(nodes, r.features)) for r in flights.values())
    assert sorted((r.id, r.prediction) for r in scored) == expected
    forecast = jobs.delay_forecast(spark, sf001).collect()
    assert sorted((r.id, r.prediction) for r in forecast) == expected


def test_rules_lead_to_the_same_predictions(spark, sf001, nodes, history):
    rules = {r.node_id: r for r in jobs.tree_rules(spark, sf001).collect()}
    sides = {(r.parent_id, r.side): r.node_id for r in rules.values()}

    def follow(features, node_id):
        rule = rules[node_id].rule
        if rule.startswith("predict "):
            return float(rule.removeprefix("predict "))
        feature, number, codes = re.fullmatch(r"feature (\d+) (?:<= (\S+)|in \{(.*)\})", rule).groups()
        value = features[int(feature)]
        left = value <= float(number) if number else value in {float(c) for c in codes.split(",")}
        return follow(features, sides[node_id, "left" if left else "right"])

    root = next(r.node_id for r in rules.values() if r.parent_id is None)
    assert all(follow(r.features, root) == walk(nodes, r.features) for r in history)


def test_reports(spark, sf001, nodes, history):
    errors = {"train": [], "test": []}
    for r in history:
        errors["train" if in_train(r.line_no) else "test"].append(walk(nodes, r.features) - r.label)
    for r in jobs.delay_holdout_report(spark, sf001).collect():
        found = errors[r.split]
        assert math.isclose(r.mse, sum(e * e for e in found) / len(found), rel_tol=1e-9)
        assert math.isclose(r.tolerance_error, sum(abs(e) >= 0.5 for e in found) / len(found), rel_tol=1e-9)


def test_full_fit(spark, sf001, history):
    report = jobs.delay_full_fit(spark, sf001).first()
    rows = spark.createDataFrame([(r.label, r.features, "train") for r in history], "label double, features array<double>, split string")
    nodes = {r.node_id: r for r in jobs.fit_delay_tree(spark, rows).to_table(spark).collect()}
    mse = sum((walk(nodes, r.features) - r.label) ** 2 for r in history) / len(history)
    assert (report.rows, report.num_nodes) == (len(history), len(nodes))
    assert math.isclose(report.train_mse, mse, rel_tol=1e-9)


def test_band_errors(spark, sf001):
    nodes = {r.node_id: r for r in jobs.tree_train_classifier(spark, sf001).collect()}
    wrong = {"train": [], "test": []}
    for r in jobs.parse_flight_bands(spark, sf001).collect():
        wrong["train" if in_train(r.line_no) else "test"].append(walk(nodes, r.features) != r.label)
    found = {r.split: r for r in jobs.delay_multiclass(spark, sf001).collect()}
    assert {s: (r.rows, r.error) for s, r in found.items()} == {s: (len(w), pytest.approx(sum(w) / len(w))) for s, w in wrong.items()}


def test_samples(spark, sf001, nodes, history, monkeypatch):
    kept = {r.line_no for r in history if draw(f"sample:11:{r.line_no}") < 0.3}
    rows = spark.createDataFrame([(r.line_no,) for r in history], "line_no long")
    assert kept and {r.line_no for r in bernoulli_sample(rows, 0.3).collect()} == kept
    monkeypatch.setattr(jobs, "SAMPLE_FRACTION", 0.3)
    assert {r.line_no for r in jobs.bernoulli_sample_rows(spark, sf001).collect()} == kept
    expected = sorted((r.line_no, r.label, walk(nodes, r.features)) for r in history if r.line_no in kept and not in_train(r.line_no))
    assert sorted(tuple(r) for r in jobs.spot_check_predictions(spark, sf001).collect()) == expected[: jobs.SPOT_CHECK_ROWS]


def test_clusters_are_the_nearest_of_the_saved_centres(spark, sf001, tmp_path):
    found = {r.line_no: r for r in census.cluster_records(spark, sf001, centers_path=str(tmp_path / "centers")).collect()}
    centers = [r.center for r in spark.read.parquet(str(tmp_path / "centers")).orderBy("cluster").collect()]
    rows = [r for r in census.parse_census_records(spark, sf001).collect() if r.width == 24 and draw(f"11:{r.line_no}") >= 0.9]
    assert len(centers) == 5 and centers == sorted(centers) and found.keys() == {r.line_no for r in rows}
    for r in rows:
        distances = [sum((a - b) ** 2 for a, b in zip(r.features, c, strict=True)) for c in centers]
        assert found[r.line_no].cluster == distances.index(min(distances))
        assert math.isclose(found[r.line_no].sq_distance, min(distances), rel_tol=1e-9)
