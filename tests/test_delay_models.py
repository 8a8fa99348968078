"""Recent delay records and the comparison of delay models."""

from __future__ import annotations

import math

import pytest
from oracle_util import assert_matches, duckdb_rows
from pyspark.sql import functions as F

from tablelearn.operators.metrics import ranking_report
from tablelearn.plans import delay_models, delay_records
from tablelearn.plans.flight_bayes import FLIGHT_FIELDS_SQL
from tablelearn.plans.flight_trees import HISTORY_ROWS_SQL, SEEDED_SPLIT_SQL


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_recent_record_matches_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert assert_matches(delay_records.delay_recent_record(spark, folder), folder, delay_records.DELAY_RECENT_RECORD_SQL)


def write_lines(spark, path, lines):
    spark.createDataFrame(list(enumerate(lines)), "line_no long, line string").write.parquet(str(path))


def test_recent_record_of_single_days(spark, tmp_path):
    # Made-up flights of carrier 7 between airports 1 and 2.
    past = ["1,2015,3,1,1,0,0,7,1,2,0", "0,2015,3,2,1,0,0,7.0,1,3,0", "0,2015,3,2,1,0,0,7,1,2,0,,", "1,2015,2,30,1,0,0,7,1,2,0", "", "1,2015,2,3.5,1,0,0,7,1,2,0"]
    write_lines(spark, tmp_path / "flight_history.parquet", past)
    write_lines(spark, tmp_path / "flight_schedule.parquet", ["x,2015,5,30,1,0,0,7,1,2,0", "y,2015,5,31,1,0,0,7,2,-2.5,0", "z,2015,13,1,1,0,0,7,1,2,0"])
    rejects = [str(tmp_path / "history"), str(tmp_path / "schedule")]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in delay_records.delay_recent_record(spark, str(tmp_path), *rejects).collect()}
    assert found == {
        ("history", 0): (0, None, 0, None, 0, None),
        ("history", 1): (1, 1.0, 1, 1.0, 0, None),
        ("history", 2): (1, 1.0, 1, 1.0, 1, 1.0),
        ("schedule", 0): (3, 1 / 3, 3, 1 / 3, 2, 0.5),
        ("schedule", 1): (2, 0.0, 0, None, 0, None),
    }
    assert [(r.line_no, r.reason) for path in rejects for r in spark.read.parquet(path).orderBy("line_no").collect()] == [(3, "bad_date"), (5, "bad_date"), (2, "bad_date")]


def plain_auc(pairs):
    ones, zeros = [s for s, y in pairs if y == 1], [s for s, y in pairs if y == 0]
    return sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / (len(ones) * len(zeros)) if ones and zeros else None


@pytest.mark.parametrize("ranges", [2, 5, 256])
def test_ranking_report(spark, ranges):
    rows = [(i * 37 % 101 % 23 - 5.0, float(i * i % 7 < 3)) for i in range(200)]
    frame = spark.createDataFrame(rows, "x double, label double")
    report = {r.name: tuple(r)[1:] for r in ranking_report(frame, {"x": (F.col("x"), 2.0), "same": (F.lit(0.4), 0.5)}, ranges=ranges).collect()}
    right = sum((x > 2) == (y == 1) for x, y in rows) / 200
    assert report == {"x": (200, pytest.approx(right), pytest.approx(plain_auc(rows))), "same": (200, pytest.approx(sum(y == 0 for _, y in rows) / 200), 0.5)}
    one_kind = ranking_report(frame.where("label = 1"), {"x": (F.col("x"), 2.0)}).first()
    assert one_kind.auc is None and one_kind.rows > 0
    assert tuple(ranking_report(frame.limit(0), {"x": (F.col("x"), 2.0)}).first()) == ("x", 0, None, None)


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_compare_delay_models(spark, request, tables):
    folder = request.getfixturevalue(tables)
    sql = f"""WITH {FLIGHT_FIELDS_SQL},{HISTORY_ROWS_SQL} SELECT split, (label = 1)::INTEGER, features FROM hv JOIN ({SEEDED_SPLIT_SQL}) USING (line_no)
              WHERE label >= 0 AND list_min(features) >= 0"""
    rows = duckdb_rows(folder, sql)[1]
    train, test = ([r[1:] for r in rows if r[0] == split] for split in ("train", "test"))

    def weights(c):
        own = [f for y, f in train if y == c]
        sums = [sum(f[j] for f in own) for j in range(10)]
        return math.log(len(own) + 1), [math.log((s + 1) / (sum(sums) + 10)) for s in sums]

    (p0, w0), (p1, w1) = weights(0), weights(1)
    scored = [(p1 - p0 + sum(v * (b - a) for v, a, b in zip(x, w0, w1, strict=True)), y) for y, x in test]
    found = {r.model: r for r in delay_models.compare_delay_models(spark, folder).collect()}
    assert set(found) == {"naive_bayes", "tree", "majority"} and {r.rows for r in found.values()} == {len(test)}
    assert found["naive_bayes"].auc == pytest.approx(plain_auc(scored))
    assert found["naive_bayes"].accuracy == pytest.approx(sum((s > 0) == (y == 1) for s, y in scored) / len(test))
    share = sum(y for y, _ in train) / len(train)
    assert found["majority"].auc == 0.5 and found["majority"].accuracy == pytest.approx(sum((share > 0.5) == (y == 1) for y, _ in test) / len(test))
    assert 0 <= found["tree"].auc <= 1


def test_tree_scores_are_leaf_shares(spark, sf01):
    from tablelearn.operators import trees
    from tablelearn.plans.flight_trees import history_rows
    from tablelearn.session import fresh_path

    rows = history_rows(spark, sf01).withColumn("label", (F.col("label") == 1).cast("double"))
    tree = trees.fit_tree(rows, "classifier", 10, {6: 19, 7: 285, 8: 285}, fresh_path(spark, "tree"), 3, 286, "gini", 2)
    scored = trees.predict_leaf(delay_models.leaf_shares(tree, rows), rows)
    for leaf in scored.groupBy("leaf_id").agg(F.avg("label").alias("share"), F.min("prediction").alias("low"), F.max("prediction").alias("high")).collect():
        assert leaf.low == leaf.high == pytest.approx(leaf.share)
