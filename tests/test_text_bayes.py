"""Naive Bayes on texts: against SQL, and against a direct calculation."""

import math
from collections import Counter

import pytest
from oracle_util import assert_matches

from tablelearn.operators import text_bayes
from tablelearn.plans.text_classes import NB_CLASSIFY_DOCUMENTS_SQL, nb_classify_documents

EXAMPLES = [("b", "x y y"), ("b", "x z"), ("a", "x é1 é1 q"), ("a", None), ("Z", "x,Y-y")]
TEXTS = ["y y z", "é1", "unseen words", "", None, "x", "Y q q z"]


def direct(text):
    docs = [(label, Counter((t or "").replace(",", " ").replace("-", " ").split())) for label, t in EXAMPLES]
    df = Counter(term for _, terms in docs for term in terms)
    x = {t: math.log((len(docs) + 1) / (df[t] + 1)) for t in df}
    labels = sorted({label for label, _ in docs})
    out = []
    for c in labels:
        sums = {t: sum(terms[t] for label, terms in docs if label == c) * x[t] for t in df}
        score = math.log(sum(label == c for label, _ in docs) + 1) - math.log(len(docs) + len(labels))
        for t, n in Counter((text or "").split()).items():
            if t in df:
                score += n * x[t] * (math.log(sums[t] + 1) - math.log(sum(sums.values()) + len(df)))
        out.append(score)
    return labels[out.index(max(out))], max(out)


@pytest.mark.parametrize("common_terms", [10_000, 2, 0])
def test_equals_a_direct_calculation(spark, tmp_path, common_terms):
    model = text_bayes.train(spark.createDataFrame(EXAMPLES, "label string, text string"), str(tmp_path / "model"))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string")
    for m in (model, text_bayes.read_model(spark, str(tmp_path / "model"))):
        found = {r.id: (r.prediction, r.log_score) for r in text_bayes.predict(m, docs, "id", common_terms=common_terms).collect()}
        assert len(found) == len(TEXTS)
        for i, text in enumerate(TEXTS):
            label, score = direct(text)
            assert found[i][0] == label and math.isclose(found[i][1], score, rel_tol=1e-12)


def test_common_terms_do_not_gather(spark, tmp_path):
    """Only terms beyond the commonest ones are shuffled to meet their weights."""
    rows = [("a", f"the the w{i}") for i in range(200)]
    model = text_bayes.train(spark.createDataFrame(rows, "label string, text string"), str(tmp_path / "model"))
    assert model.terms.orderBy("df", ascending=False).first().term == "the"
    plan = text_bayes.predict(model, spark.createDataFrame([(1, "the w1")], "id long, text string"), "id", common_terms=1)
    assert "BroadcastHashJoin" in plan._jdf.queryExecution().executedPlan().toString()


def test_scoring_reads_the_model_for_common_terms_once(spark, tmp_path):
    """Three reads of the terms: to find the common ones, for their weights and for those of the others."""
    model = text_bayes.train(spark.createDataFrame(EXAMPLES, "label string, text string"), str(tmp_path / "model"))
    scored = text_bayes.predict(model, spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string"), "id", common_terms=2)
    scored.collect()  # the plan is final once it has run
    plan = scored._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan parquet") == 3


def test_training_texts_without_terms(spark, tmp_path):
    """Only the number of texts in each class counts then."""
    model = text_bayes.train(spark.createDataFrame([("a", None), ("b", "-"), ("b", "")], "label string, text string"), str(tmp_path / "model"))
    found = text_bayes.predict(model, spark.createDataFrame([(1, "x"), (1, None)], "id long, text string"), "id").collect()
    assert [(r.prediction, round(r.log_score, 12)) for r in found] == [("b", round(math.log(3 / 5), 12))] * 2


def test_texts_that_share_a_key_are_scored_together(spark, tmp_path):
    model = text_bayes.train(spark.createDataFrame(EXAMPLES, "label string, text string"), str(tmp_path / "model"))
    score = lambda rows: [r.log_score for r in text_bayes.predict(model, spark.createDataFrame(rows, "id long, text string"), "id", common_terms=1).collect()]
    assert score([(1, "x y"), (1, "z")]) == pytest.approx(score([(2, "x y z")]) * 2)


def test_training_needs_rows(spark, tmp_path):
    with pytest.raises(ValueError, match="empty"):
        text_bayes.train(spark.createDataFrame([], "label string, text string"), str(tmp_path / "model"))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_documents_match_sql(spark, request, tables, capsys):
    folder = request.getfixturevalue(tables)
    assert_matches(nb_classify_documents(spark, folder), folder, NB_CLASSIFY_DOCUMENTS_SQL)
    assert "language accuracy" in capsys.readouterr().out
