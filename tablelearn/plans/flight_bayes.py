"""Naive Bayes jobs on flight history: will a flight be delayed?

The 'delayed' label is one-versus-rest on the outcome flag (1 = delayed;
0 on time and 2 cancelled are both negative). Features are the ten numeric
fields after the flag. Rows are split 80/20 by a seeded hash of ``line_no``.

Each function here takes ``(spark, folder)``, reads the tables it needs from
``folder`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators import metrics
from tablelearn.operators import naive_bayes as nb
from tablelearn.operators.sampling import with_split
from tablelearn.session import fresh_path, materialize, read_lines
from tablelearn.sources.flights import binarize_flags, parse_binary_lines, rejected_rows, valid_rows
from tablelearn.sources.sinks import save_rejects

WIDTH = 10
SMOOTHING = 1.0
TRAIN_FRACTION = 0.8
SEED = 11


def bayes_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows for naive Bayes (non-negative features) with their split."""
    parsed = parse_binary_lines(read_lines(spark, folder, "flight_history"), require_nonnegative=True)
    return with_split(valid_rows(parsed).drop("line"), fraction=TRAIN_FRACTION, seed=SEED)


def fit(spark: SparkSession, folder: str) -> tuple[DataFrame, nb.NaiveBayesModel]:
    """The naive Bayes rows and the model trained on their train split."""
    rows = bayes_rows(spark, folder)
    model = nb.train(rows.where(F.col("split") == "train"), width=WIDTH, smoothing=SMOOTHING)
    return rows, model


def scored_test_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows with their label and naive Bayes prediction."""
    rows, model = fit(spark, folder)
    return nb.predict(model, rows.where(F.col("split") == "test")).select("line_no", "label", "prediction")


def parse_binary_history(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """Flight history as a 0/1 'delayed' label and ten features. Rejected lines are saved."""
    parsed = save_rejects(parse_binary_lines(read_lines(spark, folder, "flight_history")), "binary-history", rejects_path)
    return valid_rows(parsed).select("line_no", "label", "features")


def binarize_delay_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's integer outcome flag and its 0/1 delayed label."""
    return binarize_flags(read_lines(spark, folder, "flight_history"))


def require_nonnegative(spark: SparkSession, folder: str) -> DataFrame:
    """How many parsed rows would make naive Bayes training fail."""
    parsed = parse_binary_lines(read_lines(spark, folder, "flight_history"))
    return nb.require_nonnegative(valid_rows(parsed), width=WIDTH)


def class_feature_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Per label: train rows and per-feature sums, the statistics of the model."""
    rows = bayes_rows(spark, folder).where(F.col("split") == "train")
    return nb.class_feature_sums(rows, width=WIDTH)


def training_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per label: rows and feature mass, plus the totals C, N and D."""
    sums = class_feature_sums(spark, folder).collect()
    if not sums:
        raise ValueError("naive Bayes training data is empty")
    total = sum(r["n"] for r in sums)
    rows = [(float(r["label"]), int(r["n"]), float(sum(r["sums"])), len(sums), total, WIDTH) for r in sums]
    return spark.createDataFrame(
        rows, "label double, n bigint, mass double, classes int, total_rows bigint, width int"
    )


def nb_train(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Fit the model and save it as a table (class_index, label, n, priors,
    log likelihoods)."""
    _, model = fit(spark, folder)
    table = model.to_table(spark)
    table.write.mode("errorifexists").parquet(model_path or fresh_path(spark, "nb-model"))
    return table


def nb_model_dump(spark: SparkSession, folder: str) -> DataFrame:
    """The model as one row per (class, feature): prior and log likelihood."""
    _, model = fit(spark, folder)
    return nb.model_long(model.to_table(spark))


def nb_class_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every test row's joint log score for each class."""
    rows, model = fit(spark, folder)
    return nb.scores_long(model, rows.where(F.col("split") == "test"))


def nb_predict(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted label of every valid row, with its split."""
    rows, model = fit(spark, folder)
    return nb.predict(model, rows).select("line_no", "split", "prediction")


def nb_predict_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid row's winning class index, its log score and its posterior."""
    rows, model = fit(spark, folder)
    return nb.predict_detail(model, rows).select("line_no", "class_index", "log_score", "probability")


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows and the share predicted right."""
    return metrics.accuracy(scored_test_rows(spark, folder))


def count_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows, hits and misses."""
    return metrics.outcome_counts(scored_test_rows(spark, folder))


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows counted by (label, prediction)."""
    return metrics.confusion_counts(scored_test_rows(spark, folder))


def misclassification_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per split: rows and the share predicted wrong."""
    rows, model = fit(spark, folder)
    return metrics.misclassification_by_split(nb.predict(model, rows))


def filter_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows tagged hit, miss or off by at least 0.5, one row per tag."""
    return metrics.filter_outcomes(scored_test_rows(spark, folder)).select("line_no", "label", "prediction", "mode")


def pair_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions made on features alone, joined back to labels by key.

    Both sides are keyed on ``line_no``, which is unique, so the join returns
    each test row exactly once even where line text repeats.
    """
    rows, model = fit(spark, folder)
    test = rows.where(F.col("split") == "test")
    predictions = nb.predict(model, test.select("line_no", "features")).select("line_no", "prediction")
    labels = test.select("line_no", "label")
    return labels.join(predictions, "line_no").select("line_no", "label", "prediction")


def delay_naive_bayes(
    spark: SparkSession,
    folder: str,
    model_path: str | None = None,
    rejects_path: str | None = None,
) -> DataFrame:
    """The full job: quarantine bad lines, train on 80%, save the model,
    score the test rows and report accuracy.

    Returns one row per test line with label, prediction, class index, log
    score and posterior probability. The accuracy is logged to stdout.
    """
    lines = read_lines(spark, folder, "flight_history")
    parsed = parse_binary_lines(lines, require_nonnegative=True)
    rejected_rows(parsed).write.mode("errorifexists").parquet(rejects_path or fresh_path(spark, "nb-rejects"))
    rows = with_split(valid_rows(parsed).drop("line"), fraction=TRAIN_FRACTION, seed=SEED)
    model = nb.train(rows.where(F.col("split") == "train"), width=WIDTH, smoothing=SMOOTHING)
    model.to_table(spark).select("class_index", "label", "log_prior", "log_theta").write.mode(
        "errorifexists"
    ).parquet(model_path or fresh_path(spark, "nb-model"))
    scored = materialize(
        nb.predict_detail(model, rows.where(F.col("split") == "test")).select(
            "line_no", "label", "prediction", "class_index", "log_score", "probability"
        ),
        "nb-scored",
    )
    report = metrics.accuracy(scored).first()
    print(f"naive Bayes test rows {report['test_rows']}, accuracy {report['accuracy']}")
    return scored


# --- The results stated in SQL (DuckDB dialect) ---------------------------
# Independent statements of what the jobs above return, run by the tests
# against views named after the tables.

NUMBER_RE = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

FLIGHT_FIELDS_SQL = rf"""
t AS (
  SELECT line_no, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS tl FROM flight_history
),
p AS (
  SELECT line_no, line, string_split(regexp_replace(tl, ',+$', ''), ',') AS f FROM t WHERE tl <> ''
)"""

BINARY_ROWS_SQL = rf"""
b AS (
  SELECT line_no, line, f,
         CASE WHEN TRY_CAST(f[1] AS DOUBLE) = 1 THEN 1.0 ELSE 0.0 END AS label,
         list_transform(f[2:11], lambda v: TRY_CAST(v AS DOUBLE)) AS x
  FROM p
  WHERE len(f) >= 11 AND regexp_full_match(f[1], '[+-]?[0-9]+')
    AND list_bool_and(list_transform(f[2:11], lambda v: regexp_full_match(v, '{NUMBER_RE}')))
)"""

BAYES_MODEL_SQL = rf"""WITH {FLIGHT_FIELDS_SQL},{BINARY_ROWS_SQL},
r AS (
  SELECT line_no, label, x,
         CASE WHEN ('0x' || substr(md5('11:' || CAST(line_no AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.8
              THEN 'train' ELSE 'test' END AS split
  FROM b WHERE list_bool_and(list_transform(x, lambda v: v >= 0 AND NOT isnan(v)))
),
s AS (
  SELECT label, count(*) AS n,
         sum(x[1]) s1, sum(x[2]) s2, sum(x[3]) s3, sum(x[4]) s4, sum(x[5]) s5,
         sum(x[6]) s6, sum(x[7]) s7, sum(x[8]) s8, sum(x[9]) s9, sum(x[10]) s10
  FROM r WHERE split = 'train' GROUP BY label
),
tot AS (SELECT sum(n) AS nn, count(*) AS cc FROM s),
m AS (
  SELECT (row_number() OVER (ORDER BY label) - 1)::INTEGER AS class_index, label, n,
         ln(n + 1) - ln(nn + cc) AS log_prior,
         s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 AS mass,
         s1, s2, s3, s4, s5, s6, s7, s8, s9, s10
  FROM s, tot
),
mt AS (
  SELECT class_index, label, n, log_prior,
         [ln(s1 + 1) - ln(mass + 10), ln(s2 + 1) - ln(mass + 10), ln(s3 + 1) - ln(mass + 10),
          ln(s4 + 1) - ln(mass + 10), ln(s5 + 1) - ln(mass + 10), ln(s6 + 1) - ln(mass + 10),
          ln(s7 + 1) - ln(mass + 10), ln(s8 + 1) - ln(mass + 10), ln(s9 + 1) - ln(mass + 10),
          ln(s10 + 1) - ln(mass + 10)] AS log_theta
  FROM m
),
sc AS (
  SELECT r.line_no, r.split, r.label AS true_label, mt.class_index, mt.label,
         mt.log_prior + mt.log_theta[1] * r.x[1] + mt.log_theta[2] * r.x[2] + mt.log_theta[3] * r.x[3]
           + mt.log_theta[4] * r.x[4] + mt.log_theta[5] * r.x[5] + mt.log_theta[6] * r.x[6]
           + mt.log_theta[7] * r.x[7] + mt.log_theta[8] * r.x[8] + mt.log_theta[9] * r.x[9]
           + mt.log_theta[10] * r.x[10] AS score
  FROM r CROSS JOIN mt
),
best AS (
  SELECT line_no, split, true_label, class_index, label AS prediction, score AS log_score,
         max(score) OVER (PARTITION BY line_no) AS mx,
         row_number() OVER (PARTITION BY line_no ORDER BY score DESC, class_index) AS rk
  FROM sc
),
lse AS (
  SELECT line_no, max(score) + ln(sum(exp(score - mx))) AS z
  FROM (SELECT line_no, score, max(score) OVER (PARTITION BY line_no) AS mx FROM sc) GROUP BY line_no
),
pred AS (
  SELECT best.line_no, split, true_label AS label, prediction, class_index, log_score,
         exp(log_score - lse.z) AS probability
  FROM best JOIN lse USING (line_no) WHERE rk = 1
)"""

PARSE_BINARY_HISTORY_SQL = f"""WITH {FLIGHT_FIELDS_SQL},{BINARY_ROWS_SQL}
SELECT line_no, label, x AS features FROM b"""

BINARIZE_DELAY_FLAG_SQL = f"""WITH {FLIGHT_FIELDS_SQL}
SELECT line_no, TRY_CAST(f[1] AS INTEGER) AS flag,
       CASE WHEN TRY_CAST(f[1] AS DOUBLE) = 1 THEN 1.0 ELSE 0.0 END AS label
FROM p WHERE regexp_full_match(f[1], '[+-]?[0-9]+')"""

REQUIRE_NONNEGATIVE_SQL = f"""WITH {FLIGHT_FIELDS_SQL},{BINARY_ROWS_SQL}
SELECT count(*) AS rows_checked,
       count(*) FILTER (WHERE NOT list_bool_and(list_transform(x, lambda v: v >= 0 AND NOT isnan(v)))) AS bad_rows,
       count(*) FILTER (WHERE NOT list_bool_and(list_transform(x, lambda v: v >= 0 AND NOT isnan(v)))) = 0 AS ok
FROM b"""

CLASS_FEATURE_SUMS_SQL = BAYES_MODEL_SQL + """
SELECT label, n, [s1, s2, s3, s4, s5, s6, s7, s8, s9, s10] AS sums FROM m"""

TRAINING_TOTALS_SQL = BAYES_MODEL_SQL + """
SELECT label, n, mass, (SELECT count(*) FROM m)::INTEGER AS classes,
       (SELECT sum(n) FROM m)::BIGINT AS total_rows, 10 AS width FROM m"""

NB_TRAIN_SQL = BAYES_MODEL_SQL + """
SELECT class_index, label, n, log_prior, log_theta FROM mt"""

NB_MODEL_DUMP_SQL = BAYES_MODEL_SQL + """
SELECT class_index, (j - 1)::INTEGER AS feature, label, log_prior, log_theta[j] AS log_theta
FROM mt CROSS JOIN range(1, 11) AS k(j)"""

NB_CLASS_SCORES_SQL = BAYES_MODEL_SQL + """
SELECT line_no, class_index, label, score FROM sc WHERE split = 'test'"""

NB_PREDICT_SQL = BAYES_MODEL_SQL + """
SELECT line_no, split, prediction FROM pred"""

NB_PREDICT_DETAIL_SQL = BAYES_MODEL_SQL + """
SELECT line_no, class_index, log_score, probability FROM pred"""

DELAY_NAIVE_BAYES_SQL = BAYES_MODEL_SQL + """
SELECT line_no, label, prediction, class_index, log_score, probability FROM pred WHERE split = 'test'"""

ACCURACY_SQL = BAYES_MODEL_SQL + """
SELECT count(*) AS test_rows,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE label = prediction) / count(*) END AS accuracy
FROM pred WHERE split = 'test'"""

COUNT_OUTCOMES_SQL = BAYES_MODEL_SQL + """
SELECT count(*) AS rows, count(*) FILTER (WHERE label = prediction) AS hits,
       count(*) FILTER (WHERE label <> prediction) AS misses
FROM pred WHERE split = 'test'"""

CONFUSION_COUNTS_SQL = BAYES_MODEL_SQL + """
SELECT label, prediction, count(*) AS rows FROM pred WHERE split = 'test' GROUP BY label, prediction"""

MISCLASSIFICATION_RATE_SQL = BAYES_MODEL_SQL + """
SELECT s.split, count(pred.line_no) AS rows,
       CASE WHEN count(pred.line_no) > 0
            THEN count(*) FILTER (WHERE pred.label <> pred.prediction) / count(pred.line_no) END AS rate
FROM (VALUES ('train'), ('test')) AS s(split) LEFT JOIN pred ON pred.split = s.split
GROUP BY s.split"""

FILTER_OUTCOMES_SQL = BAYES_MODEL_SQL + """
SELECT line_no, label, prediction, 'hit' AS mode FROM pred WHERE split = 'test' AND label = prediction
UNION ALL
SELECT line_no, label, prediction, 'miss' FROM pred WHERE split = 'test' AND label <> prediction
UNION ALL
SELECT line_no, label, prediction, 'tolerance' FROM pred WHERE split = 'test' AND abs(label - prediction) >= 0.5"""

PAIR_PREDICTIONS_SQL = BAYES_MODEL_SQL + """
SELECT line_no, label, prediction FROM pred WHERE split = 'test'"""
