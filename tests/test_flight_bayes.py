"""Naive Bayes jobs against SQL statements of their results, plus hand-worked cases."""

from __future__ import annotations

import math

import pytest
from oracle_util import assert_matches
from pyspark.sql import functions as F

from tablelearn.operators import naive_bayes as nb
from tablelearn.plans import flight_bayes as jobs

CASES = [
    ("parse_binary_history", jobs.PARSE_BINARY_HISTORY_SQL),
    ("binarize_delay_flag", jobs.BINARIZE_DELAY_FLAG_SQL),
    ("require_nonnegative", jobs.REQUIRE_NONNEGATIVE_SQL),
    ("class_feature_sums", jobs.CLASS_FEATURE_SUMS_SQL),
    ("training_totals", jobs.TRAINING_TOTALS_SQL),
    ("nb_train", jobs.NB_TRAIN_SQL),
    ("nb_model_dump", jobs.NB_MODEL_DUMP_SQL),
    ("nb_class_scores", jobs.NB_CLASS_SCORES_SQL),
    ("nb_predict", jobs.NB_PREDICT_SQL),
    ("nb_predict_detail", jobs.NB_PREDICT_DETAIL_SQL),
    ("delay_naive_bayes", jobs.DELAY_NAIVE_BAYES_SQL),
    ("accuracy", jobs.ACCURACY_SQL),
    ("count_outcomes", jobs.COUNT_OUTCOMES_SQL),
    ("confusion_counts", jobs.CONFUSION_COUNTS_SQL),
    ("misclassification_rate", jobs.MISCLASSIFICATION_RATE_SQL),
    ("filter_outcomes", jobs.FILTER_OUTCOMES_SQL),
    ("pair_predictions", jobs.PAIR_PREDICTIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, sql):
    df = getattr(jobs, name)(spark, sf01)
    assert_matches(df, sf01, sql)


def _examples(spark, rows):
    return spark.createDataFrame(rows, "line_no bigint, label double, features array<double>")


def test_hand_worked_model(spark):
    # Labels 3 and 7 catch any mix-up of label and class index.
    ex = _examples(spark, [(1, 3.0, [2.0, 1.0, 0.0]), (2, 3.0, [1.0, 1.0, 0.0]), (3, 7.0, [0.0, 1.0, 3.0])])
    model = nb.train(ex, width=3)
    assert model.labels == [3.0, 7.0]
    assert [math.exp(p) for p in model.log_prior] == pytest.approx([3 / 5, 2 / 5])
    assert [math.exp(t) for t in model.log_theta[0]] == pytest.approx([4 / 8, 3 / 8, 1 / 8])
    assert [math.exp(t) for t in model.log_theta[1]] == pytest.approx([1 / 7, 2 / 7, 4 / 7])
    probe = _examples(spark, [(1, 0.0, [1.0, 0.0, 0.0]), (2, 0.0, [0.0, 0.0, 1.0]), (3, 0.0, [0.0, 0.0, 0.0])])
    got = {r["line_no"]: r for r in nb.predict_detail(model, probe).collect()}
    assert got[1]["prediction"] == 3.0 and got[1]["class_index"] == 0
    assert got[1]["log_score"] == pytest.approx(-1.2040, abs=1e-4)
    assert got[1]["probability"] == pytest.approx(0.8400, abs=1e-4)
    assert got[2]["prediction"] == 7.0 and got[2]["class_index"] == 1
    assert got[2]["log_score"] == pytest.approx(-1.4759, abs=1e-4)
    assert got[2]["probability"] == pytest.approx(0.7529, abs=1e-4)
    assert got[3]["prediction"] == 3.0
    assert got[3]["probability"] == pytest.approx(0.6, abs=1e-4)


def test_matches_pyspark_ml(spark):
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.functions import array_to_vector

    ex = _examples(
        spark,
        [(i, float(i % 3), [float((i * 7) % 5), float(i % 4), float((i * 3) % 7)]) for i in range(60)],
    )
    ours = nb.predict(nb.train(ex, width=3), ex).select("line_no", "prediction")
    ml = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(ex.withColumn("features", array_to_vector("features")))
    theirs = ml.transform(ex.withColumn("features", array_to_vector("features"))).select(
        "line_no", F.col("prediction").alias("ml")
    )
    # pyspark.ml predicts class indices; labels 0, 1, 2 coincide with them here.
    joined = ours.join(theirs, "line_no").where(F.col("prediction") != F.col("ml"))
    assert joined.count() == 0


@pytest.mark.parametrize(
    "bad",
    [[1.0, -1.0, 0.0], [1.0, float("nan"), 0.0], [1.0, None, 0.0], [1.0, 2.0]],
    ids=["negative", "nan", "null", "short"],
)
def test_training_rejects_bad_features(spark, bad):
    ex = _examples(spark, [(1, 0.0, [1.0, 1.0, 1.0]), (2, 1.0, bad)])
    with pytest.raises(Exception):
        nb.train(ex, width=3)


def test_training_rejects_empty_input_and_bad_smoothing(spark):
    ex = _examples(spark, [(1, 0.0, [1.0, 1.0, 1.0])])
    with pytest.raises(ValueError):
        nb.train(ex.where("false"), width=3)
    with pytest.raises(ValueError):
        nb.train(ex, width=3, smoothing=0.0)
