"""Tree jobs: parsing against SQL statements of the results, hand-worked trees and tree laws."""

from __future__ import annotations

import pytest
from oracle_util import assert_matches
from pyspark.sql import functions as F

from tablelearn.operators import trees
from tablelearn.plans import flight_trees as jobs

CASES = [
    ("parse_flight_history", jobs.PARSE_FLIGHT_HISTORY_SQL),
    ("flight_line_rejects", jobs.FLIGHT_LINE_REJECTS_SQL),
    ("check_categorical_codes", jobs.CHECK_CATEGORICAL_CODES_SQL),
    ("seeded_split", jobs.SEEDED_SPLIT_SQL),
    ("bernoulli_sample_rows", jobs.BERNOULLI_SAMPLE_SQL),
    ("parse_flight_bands", jobs.PARSE_FLIGHT_BANDS_SQL),
    ("parse_flight_schedule", jobs.PARSE_FLIGHT_SCHEDULE_SQL),
    ("parse_libsvm", jobs.PARSE_LIBSVM_SQL),
    ("delay_rate_by_carrier", jobs.DELAY_RATE_BY_CARRIER_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, sql):
    assert_matches(getattr(jobs, name)(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, odd, name, sql):
    assert_matches(getattr(jobs, name)(spark, odd), odd, sql)


def _rows(spark, data):
    return spark.createDataFrame(
        [(i, float(y), [float(x)]) for i, (y, x) in enumerate(data)], "line_no bigint, label double, features array<double>"
    )


def _fit(spark, df, kind, categorical, tmp_path, name, **kw):
    return trees.fit_tree(df, kind, 1, categorical, str(tmp_path / name), max_depth=5, max_bins=32, **kw)


def test_continuous_split(spark, tmp_path):
    tree = _fit(spark, _rows(spark, [(0, 1), (0, 2), (1, 3), (1, 4)]), "regressor", {}, tmp_path, "c")
    assert tree.num_nodes == 3 and tree.depth == 1
    assert tree.root.feature == 0 and tree.root.threshold == pytest.approx(2.5)


def test_categorical_split_and_unseen_code(spark, tmp_path):
    df = _rows(spark, [(0, 0), (0, 0), (1, 1), (1, 1), (0, 2), (0, 2)])
    tree = _fit(spark, df, "regressor", {0: 3}, tmp_path, "k")
    assert tree.depth == 1 and tree.num_nodes == 3
    assert tree.root.left_categories == [0.0, 2.0]
    probe = spark.createDataFrame([(1, [9.0]), (2, [0.0]), (3, [1.0])], "line_no bigint, features array<double>")
    got = {r.line_no: r.prediction for r in trees.predict(tree, probe).collect()}
    assert got == {1: 1.0, 2: 0.0, 3: 1.0}
    assert trees.rules(tree)[0][3] == "feature 0 in {0,2}"


def test_classifier_on_fewer_rows_than_arity(spark, tmp_path):
    # Codes up to 300 with only 12 rows: MLlib alone would reject arity 352.
    data = [(i % 3, [0, 150, 300][i % 3]) for i in range(12)]
    df = _rows(spark, data)
    tree = _fit(spark, df, "classifier", {0: 352}, tmp_path, "m", num_classes=3, impurity="gini")
    got = trees.predict(tree, df).where(F.col("prediction") != F.col("label")).count()
    assert got == 0
    for n in tree.nodes.values():
        if n.left_categories:
            assert set(n.left_categories) <= {0.0, 150.0, 300.0}


def test_bad_impurity_rejected(spark, tmp_path):
    df = _rows(spark, [(0, 1), (1, 2)])
    with pytest.raises(ValueError):
        _fit(spark, df, "classifier", {}, tmp_path, "x", impurity="variance")
    with pytest.raises(ValueError):
        jobs.libsvm_classification(spark, "unused", impurity="variance")


def test_regressor_laws(spark, sf01):
    rows = jobs.history_rows(spark, sf01)
    tree = jobs.fit_delay_tree(spark, rows)
    nodes = tree.nodes
    assert tree.leaves == (tree.num_nodes + 1) // 2
    assert tree.depth <= 5
    for n in nodes.values():
        if not n.is_leaf:
            assert nodes[n.left].rows + nodes[n.right].rows == n.rows
            assert nodes[n.left].parent_id == n.node_id
    train = rows.where("split = 'train'")
    routed = trees.predict_leaf(tree, train).groupBy("leaf_id").agg(F.count("*").alias("n"), F.avg("label").alias("m"))
    for r in routed.collect():
        leaf = nodes[r.leaf_id]
        assert leaf.is_leaf
        assert r.n == leaf.rows
        assert r.m == pytest.approx(leaf.prediction, rel=1e-9)
    table = tree.to_table(spark)
    assert table.count() == tree.num_nodes
    summary = jobs.tree_summary(spark, sf01).first()
    assert summary.summary == f"DecisionTreeModel regressor of depth {summary.depth} with {summary.num_nodes} nodes"


def test_metric_reports_agree(spark, sf01):
    sq = jobs.squared_errors(spark, sf01)
    mse = {r.split: (r.rows, r.mse) for r in jobs.mse_by_split(spark, sf01).collect()}
    direct = {r.split: (r.n, r.m) for r in sq.groupBy("split").agg(F.count("*").alias("n"), F.avg("sq_error").alias("m")).collect()}
    for split in ("train", "test"):
        assert mse[split][0] == direct[split][0]
        assert mse[split][1] == pytest.approx(direct[split][1])
    var = sq.where("split = 'train'").agg(F.var_pop("label")).first()[0]
    assert mse["train"][1] <= var
    tol = {r.split: r for r in jobs.tolerance_error_rate(spark, sf01).collect()}
    for split in ("train", "test"):
        assert 0 <= tol[split].rate <= 1 and tol[split].off_rows <= tol[split].rows


def test_schedule_outputs(spark, sf01):
    lines = [r.out_line for r in jobs.write_schedule_predictions(spark, sf01).collect()]
    ids = sorted(r.id for r in jobs.parse_flight_schedule(spark, sf01).collect())
    assert sorted(line[3 : line.index(",", 3)] for line in lines) == ids
    assert all(line.startswith("(0,") and line.endswith(",0)") for line in lines)
    first = jobs.take_predictions(spark, sf01).collect()
    expected = sorted(((r.id, r.line_no) for r in jobs.parse_flight_schedule(spark, sf01).collect()))[:10]
    assert [(r.id, r.line_no) for r in first] == expected or sorted((r.id, r.line_no) for r in first) == expected


def test_threshold_decisions(spark, sf01):
    for r in jobs.threshold_predictions(spark, sf01).collect():
        assert r.decision == (1.0 if r.prediction > 0.8 else 0.0)


def test_band_classifier_and_libsvm(spark, sf01):
    table = jobs.tree_train_classifier(spark, sf01).collect()
    leaves = [r for r in table if r.is_leaf]
    assert len(leaves) == (len(table) + 1) // 2
    assert all(r.prediction in {float(c) for c in range(8)} for r in table)
    err = {r.split: r for r in jobs.delay_multiclass(spark, sf01).collect()}
    assert 0 <= err["train"].error <= 1
    report = jobs.libsvm_classification(spark, sf01).first()
    assert report.kind == "classification" and report.num_nodes % 2 == 1 and report.depth <= 5


def test_scan_text_feeds_the_parsers(spark, tmp_path):
    from tablelearn.sources.flights import parse_numeric_lines, valid_rows
    from tablelearn.sources.text import scan_text

    path = tmp_path / "history.csv"
    path.write_text("1,2.5,3\n1,2,,\n\n1,,3\n0,4,5\n")
    lines = scan_text(spark, str(path))
    got = lines.orderBy("line_no").collect()
    assert [r.line for r in got] == ["1,2.5,3", "1,2,,", "", "1,,3", "0,4,5"]
    assert len({r.line_no for r in got}) == 5
    parsed = {r.line: (r.label, list(r.features)) for r in valid_rows(parse_numeric_lines(lines)).collect()}
    assert parsed == {"1,2.5,3": (1.0, [2.5, 3.0]), "1,2,,": (1.0, [2.0]), "0,4,5": (0.0, [4.0, 5.0])}
