"""Decision-tree jobs on flight data.

* Delay regression: a depth-5 variance tree on flight history (label = the
  outcome flag 0/1/2, features = ten fields, carrier and airports as
  unordered categories), scored on held-out rows and on the schedule.
* Delay bands: an 8-class gini tree on the delay-band history.
* Sparse examples: a classification tree on LIBSVM input.

Rows are split 80/20 by a seeded hash of ``line_no``. Each public function
takes ``(spark, folder)`` and returns a DataFrame; the tree is fitted once
per call and applied as a column expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.hashing import keyed_hex
from tablelearn.operators import metrics
from tablelearn.operators import trees
from tablelearn.operators.sampling import bernoulli_sample, split_draws, with_split
from tablelearn.operators.tree_depth import tune_depth
from tablelearn.plans.flight_bayes import FLIGHT_FIELDS_SQL, NUMBER_RE
from tablelearn.session import fresh_path, materialize, read_lines, read_table
from tablelearn.sources.flights import (
    BANDS_CATEGORICAL,
    BANDS_CLASSES,
    BANDS_WIDTH,
    HISTORY_CATEGORICAL,
    HISTORY_WIDTH,
    categorical_violations,
    parse_band_lines,
    parse_history_lines,
    parse_numeric_lines,
    parse_schedule_lines,
    rejected_rows,
    valid_rows,
)
from tablelearn.sources.libsvm import parse_libsvm_lines, with_common_size
from tablelearn.sources.sinks import read_text_lines, save_rejects, write_text_lines

SEED = 11
TRAIN_FRACTION = 0.8
MAX_DEPTH = 5
TUNING_FOLDS = 3
TUNING_DEPTH = 8
# Bins: the largest categorical arity plus one.
HISTORY_BINS = 286
BANDS_BINS = 353
SAMPLE_FRACTION = 0.00001
SPOT_CHECK_ROWS = 20
THRESHOLD = 0.8


def history_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid history rows (11 numbers, codes within arity) with their split.

    The text is parsed once and written; fitting and scoring read the rows many times.
    """
    parsed = parse_history_lines(read_lines(spark, folder, "flight_history"))
    return materialize(with_split(valid_rows(parsed).drop("line"), fraction=TRAIN_FRACTION, seed=SEED), "flight-rows")


def schedule_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid schedule rows: verbatim id and ten features."""
    return valid_rows(parse_schedule_lines(read_table(spark, folder, "flight_schedule"))).drop("line")


def fit_delay_tree(spark: SparkSession, rows: DataFrame, model_path: str | None = None) -> trees.Tree:
    """The depth-5 variance tree on the train split, carrier and airports categorical."""
    return trees.fit_tree(
        rows.where(F.col("split") == "train"),
        kind="regressor",
        width=HISTORY_WIDTH,
        categorical=HISTORY_CATEGORICAL,
        model_path=model_path or fresh_path(spark, "delay-tree"),
        max_depth=MAX_DEPTH,
        max_bins=HISTORY_BINS,
    )


def _fitted(spark: SparkSession, folder: str) -> tuple[DataFrame, trees.Tree]:
    rows = history_rows(spark, folder)
    return rows, fit_delay_tree(spark, rows)


def scored_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid history row with its split and tree prediction."""
    rows, tree = _fitted(spark, folder)
    return trees.predict(tree, rows)


# --- Parsing and checks --------------------------------------------------------


def parse_flight_history(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """Numeric history lines of any width: label and features. Rejected lines are saved."""
    parsed = save_rejects(parse_numeric_lines(read_lines(spark, folder, "flight_history")), "flight-history", rejects_path)
    return valid_rows(parsed).select("line_no", "label", "features")


def parse_flight_bands(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """Valid delay-band lines: class and eleven features. Rejected lines are saved."""
    parsed = save_rejects(parse_band_lines(read_lines(spark, folder, "flight_bands")), "flight-bands", rejects_path)
    return valid_rows(parsed).select("line_no", "label", "features")


def parse_flight_schedule(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """Valid schedule lines: id and ten features. Rejected lines are saved."""
    parsed = save_rejects(parse_schedule_lines(read_lines(spark, folder, "flight_schedule")), "flight-schedule", rejects_path)
    return valid_rows(parsed).select("line_no", "id", "features")


def flight_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """History lines the tree jobs reject, with the first failed check."""
    return rejected_rows(parse_history_lines(read_lines(spark, folder, "flight_history")))


def check_categorical_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every (line, feature) whose code breaks the declared arity."""
    return categorical_violations(read_lines(spark, folder, "flight_history"))


def seeded_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every history line's keyed draw and split."""
    return split_draws(read_lines(spark, folder, "flight_history"), fraction=TRAIN_FRACTION, seed=SEED)


def bernoulli_sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible sample of valid history rows, kept with a fixed probability."""
    rows = valid_rows(parse_history_lines(read_lines(spark, folder, "flight_history")))
    return bernoulli_sample(rows, SAMPLE_FRACTION, seed=SEED).select("line_no", "label", "features")


def delay_rate_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier code: valid history flights, how many were delayed (flag
    1), and the delayed share. A single grouped aggregate, combined map-side,
    so a dominant carrier costs no more than a rare one."""
    rows = valid_rows(parse_history_lines(read_lines(spark, folder, "flight_history")))
    carrier = F.get(F.col("features"), 6).cast("int")
    return (
        rows.groupBy(carrier.alias("carrier"))
        .agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.col("label") == 1).alias("delayed"))
        .select("carrier", "flights", "delayed", (F.col("delayed") / F.col("flights")).alias("delayed_share"))
    )


# --- The regression tree ----------------------------------------------------------


def tree_train_regressor(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """The fitted delay tree as a node table (the model is saved too)."""
    rows = history_rows(spark, folder)
    return fit_delay_tree(spark, rows, model_path).to_table(spark)


def tree_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Each held-out row's leaf and prediction."""
    rows, tree = _fitted(spark, folder)
    test = rows.where(F.col("split") == "test")
    return trees.predict_leaf(tree, test).select("line_no", F.col("leaf_id").cast("int").alias("leaf_id"), "prediction")


def delay_tune_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the delay tree at depths 0 to 8 by three-fold cross-validation, and the depth to choose."""
    rows = history_rows(spark, folder)
    fold = F.conv(F.substring(keyed_hex("fold:", F.col("line_no")), 1, 8), 16, 10).cast("long") % TUNING_FOLDS
    rows = rows.select(fold.cast("int").alias("fold"), "label", "features")
    return tune_depth(rows, HISTORY_WIDTH, HISTORY_CATEGORICAL, TUNING_FOLDS, TUNING_DEPTH, HISTORY_BINS)


def tree_score_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Each scheduled flight's predicted delay score, keyed by its id."""
    _, tree = _fitted(spark, folder)
    return trees.predict(tree, schedule_rows(spark, folder)).select("line_no", "id", "prediction")


def tree_num_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Node and leaf counts of the fitted delay tree."""
    _, tree = _fitted(spark, folder)
    return spark.createDataFrame([(tree.num_nodes, tree.leaves)], "num_nodes int, leaves int")


def tree_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Depth of the fitted delay tree."""
    _, tree = _fitted(spark, folder)
    return spark.createDataFrame([(tree.depth,)], "depth int")


def tree_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Kind, depth, node count and a one-line description of the delay tree."""
    _, tree = _fitted(spark, folder)
    return spark.createDataFrame(
        [(tree.kind, tree.depth, tree.num_nodes, tree.summary())],
        "kind string, depth int, num_nodes int, summary string",
    )


def tree_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every split and leaf of the delay tree as a readable rule."""
    _, tree = _fitted(spark, folder)
    return spark.createDataFrame(trees.rules(tree), "node_id int, parent_id int, side string, rule string")


def mse_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Mean squared error of the delay tree per split."""
    return metrics.mse_by_split(scored_history(spark, folder))


def tolerance_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per split: rows off by at least 0.5 and their share."""
    return metrics.tolerance_by_split(scored_history(spark, folder))


def squared_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every row's label, prediction and squared residual."""
    s = scored_history(spark, folder)
    return s.select("line_no", "split", "label", "prediction", metrics.squared_error().alias("sq_error"))


def threshold_predictions(spark: SparkSession, folder: str, cutoff: float = THRESHOLD) -> DataFrame:
    """Held-out scores turned into 0/1 decisions at a cutoff."""
    s = scored_history(spark, folder).where(F.col("split") == "test")
    return s.select("line_no", "prediction", metrics.threshold(F.col("prediction"), cutoff).alias("decision"))


def take_predictions(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` scored schedule rows in (id, line_no) order.

    The rows are chosen before scoring (``limit`` after a sort is a top-k,
    not a global sort), so only ``n`` rows are ever scored.
    """
    _, tree = _fitted(spark, folder)
    first = schedule_rows(spark, folder).orderBy("id", "line_no").limit(n)
    return trees.predict(tree, first).select("line_no", "id", "prediction")


def spot_check_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """A small reproducible sample of held-out rows with label and prediction."""
    rows, tree = _fitted(spark, folder)
    sample = bernoulli_sample(rows.where(F.col("split") == "test"), SAMPLE_FRACTION, seed=SEED)
    first = sample.orderBy("line_no").limit(SPOT_CHECK_ROWS)
    return trees.predict(tree, first).select("line_no", "label", "prediction")


def out_line(id_col: str = "id", prediction: str = "prediction"):
    """The saved text form of a scored flight: (0,<id>,<prediction>,0)."""
    return F.concat(F.lit("(0,"), F.col(id_col), F.lit(","), F.col(prediction).cast("string"), F.lit(",0)"))


def delay_forecast(
    spark: SparkSession,
    folder: str,
    output_path: str | None = None,
    rejects_path: str | None = None,
) -> DataFrame:
    """The full job: quarantine bad history and schedule lines, train on 80%
    of history, score the schedule, save the scores as text, and report
    train and test MSE (printed)."""
    history = materialize(parse_history_lines(read_lines(spark, folder, "flight_history")), "flight-history-parsed")
    schedule = materialize(parse_schedule_lines(read_table(spark, folder, "flight_schedule")), "flight-schedule-parsed")
    rejects = rejected_rows(history).withColumn("source", F.lit("flight_history")).unionByName(
        rejected_rows(schedule).withColumn("source", F.lit("flight_schedule"))
    )
    rejects.write.mode("errorifexists").parquet(rejects_path or fresh_path(spark, "forecast-rejects"))
    rows = with_split(valid_rows(history).drop("line"), fraction=TRAIN_FRACTION, seed=SEED)
    tree = fit_delay_tree(spark, rows)
    scored = materialize(
        trees.predict(tree, valid_rows(schedule).drop("line")).select(
            "line_no", "id", "prediction", out_line().alias("out_line")
        ),
        "schedule-scored",
    )
    write_text_lines(scored, "out_line", output_path or fresh_path(spark, "schedule-scores"))
    for r in metrics.mse_by_split(trees.predict(tree, rows)).collect():
        print(f"delay tree {r['split']} rows {r['rows']} MSE {r['mse']}")
    return scored


def write_schedule_predictions(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Save the scored schedule as '(0,<id>,<prediction>,0)' lines and read
    the file back."""
    path = output_path or fresh_path(spark, "schedule-scores")
    _, tree = _fitted(spark, folder)
    scored = trees.predict(tree, schedule_rows(spark, folder)).select(out_line().alias("out_line"))
    write_text_lines(scored, "out_line", path)
    return read_text_lines(spark, path, "out_line")


def delay_holdout_report(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """Per split: MSE and the share off by at least 0.5; bad lines quarantined."""
    history = save_rejects(parse_history_lines(read_lines(spark, folder, "flight_history")), "holdout", rejects_path)
    rows = with_split(valid_rows(history).drop("line"), fraction=TRAIN_FRACTION, seed=SEED)
    tree = fit_delay_tree(spark, rows)
    return metrics.holdout_report(trees.predict(tree, rows))


def delay_full_fit(spark: SparkSession, folder: str) -> DataFrame:
    """A tree fitted on every valid row: row count, training MSE and size."""
    rows = history_rows(spark, folder).withColumn("split", F.lit("train"))
    tree = fit_delay_tree(spark, rows)
    report = trees.predict(tree, rows).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(metrics.squared_error()).alias("train_mse")
    )
    return report.select(
        "rows", "train_mse", F.lit(tree.num_nodes).alias("num_nodes"), F.lit(tree.depth).alias("depth")
    )


# --- The delay-band classifier ---------------------------------------------------------


def band_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid delay-band rows with their split, parsed once and written."""
    parsed = parse_band_lines(read_lines(spark, folder, "flight_bands"))
    return materialize(with_split(valid_rows(parsed).drop("line"), fraction=TRAIN_FRACTION, seed=SEED), "band-rows")


def fit_band_tree(spark: SparkSession, rows: DataFrame) -> trees.Tree:
    """The 8-class gini tree on the band train split."""
    return trees.fit_tree(
        rows.where(F.col("split") == "train"),
        kind="classifier",
        width=BANDS_WIDTH,
        categorical=BANDS_CATEGORICAL,
        model_path=fresh_path(spark, "band-tree"),
        max_depth=MAX_DEPTH,
        max_bins=BANDS_BINS,
        impurity="gini",
        num_classes=BANDS_CLASSES,
    )


def tree_train_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted band classifier as a node table."""
    return fit_band_tree(spark, band_rows(spark, folder)).to_table(spark)


def delay_multiclass(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """Per split: the band classifier's error rate; bad lines quarantined."""
    parsed = save_rejects(parse_band_lines(read_lines(spark, folder, "flight_bands")), "band", rejects_path)
    rows = with_split(valid_rows(parsed).drop("line"), fraction=TRAIN_FRACTION, seed=SEED)
    tree = fit_band_tree(spark, rows)
    return metrics.error_by_split(trees.predict(tree, rows))


# --- Sparse examples --------------------------------------------------------------------

LIBSVM_CLASSES = 3
LIBSVM_BINS = 32


def libsvm_classification(
    spark: SparkSession,
    folder: str,
    num_classes: int = LIBSVM_CLASSES,
    impurity: str = "gini",
    max_depth: int = MAX_DEPTH,
    max_bins: int = LIBSVM_BINS,
    rejects_path: str | None = None,
) -> DataFrame:
    """Classification tree on sparse examples; training error and size.

    Valid lines are rewritten as LIBSVM text in the scratch folder and read
    back with Spark's ``libsvm`` source, so vectors stay sparse end to end.
    """
    from pyspark.ml.classification import DecisionTreeClassifier

    if impurity not in ("gini", "entropy"):
        raise ValueError(f"impurity must be 'gini' or 'entropy', not {impurity!r}")
    parsed = parse_libsvm_lines(read_lines(spark, folder, "libsvm_examples"), integer_label=True)
    rejected_rows(parsed).write.mode("errorifexists").parquet(rejects_path or fresh_path(spark, "libsvm-rejects"))
    valid = with_common_size(valid_rows(parsed))
    size = valid.select(F.max("size")).first()[0] or 0
    text = valid.select(
        F.concat_ws(
            " ",
            F.array_prepend(
                F.transform(
                    F.arrays_zip("indices", "values"),
                    lambda p: F.concat((p["indices"] + 1).cast("string"), F.lit(":"), p["values"].cast("string")),
                ),
                F.col("label").cast("long").cast("string"),
            ),
        ).alias("line")
    )
    path = fresh_path(spark, "libsvm-valid")
    write_text_lines(text, "line", path)
    data = spark.read.format("libsvm").option("numFeatures", str(max(size, 1))).load(path)
    data = data.withColumn("label", F.col("label").alias("label", metadata=trees.label_metadata(num_classes)))
    model = DecisionTreeClassifier(impurity=impurity, maxDepth=max_depth, maxBins=max_bins).fit(data)
    report = model.transform(data).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("prediction") != F.col("label")).cast("double")).alias("train_error"),
    )
    return report.select(
        "rows",
        "train_error",
        F.lit(model.numNodes).alias("num_nodes"),
        F.lit(model.depth).alias("depth"),
        F.lit("classification").alias("kind"),
    )


def parse_libsvm(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """Valid sparse examples with 0-based indices and the common width. Rejected lines are saved."""
    parsed = save_rejects(parse_libsvm_lines(read_lines(spark, folder, "libsvm_examples")), "libsvm", rejects_path)
    return with_common_size(valid_rows(parsed))


# --- The results stated in SQL (DuckDB dialect) ---------------------------

_ALL_NUMBERS = f"list_bool_and(list_transform(f, lambda v: regexp_full_match(v, '{NUMBER_RE}')))"


def _code_ok(field: str, arity: int) -> str:
    x = f"TRY_CAST({field} AS DOUBLE)"
    return f"({x} = floor({x}) AND {x} >= 0 AND {x} < {arity})"


HISTORY_ROWS_SQL = f"""
h AS (
  SELECT line_no, line, f,
         CASE WHEN len(f) <> 11 THEN 'field_count'
              WHEN NOT {_ALL_NUMBERS} THEN 'not_a_number'
              WHEN NOT ({_code_ok('f[8]', 19)} AND {_code_ok('f[9]', 285)} AND {_code_ok('f[10]', 285)})
                THEN 'bad_category'
         END AS reason
  FROM p
),
hv AS (
  SELECT line_no, TRY_CAST(f[1] AS DOUBLE) AS label,
         list_transform(f[2:11], lambda v: TRY_CAST(v AS DOUBLE)) AS features
  FROM h WHERE reason IS NULL
)"""

PARSE_FLIGHT_HISTORY_SQL = f"""WITH {FLIGHT_FIELDS_SQL}
SELECT line_no, TRY_CAST(f[1] AS DOUBLE) AS label,
       list_transform(f[2:], lambda v: TRY_CAST(v AS DOUBLE)) AS features
FROM p WHERE len(f) >= 2 AND {_ALL_NUMBERS}"""

FLIGHT_LINE_REJECTS_SQL = f"""WITH {FLIGHT_FIELDS_SQL},{HISTORY_ROWS_SQL}
SELECT line_no, reason, line FROM h WHERE reason IS NOT NULL"""

CHECK_CATEGORICAL_CODES_SQL = f"""WITH {FLIGHT_FIELDS_SQL},
n AS (SELECT line_no, f FROM p WHERE len(f) = 11 AND {_ALL_NUMBERS})
SELECT line_no, 6 AS feature, TRY_CAST(f[8] AS DOUBLE) AS value, 19 AS arity FROM n WHERE NOT {_code_ok('f[8]', 19)}
UNION ALL
SELECT line_no, 7, TRY_CAST(f[9] AS DOUBLE), 285 FROM n WHERE NOT {_code_ok('f[9]', 285)}
UNION ALL
SELECT line_no, 8, TRY_CAST(f[10] AS DOUBLE), 285 FROM n WHERE NOT {_code_ok('f[10]', 285)}"""

SEEDED_SPLIT_SQL = """SELECT line_no,
  ('0x' || substr(md5('11:' || CAST(line_no AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 AS u,
  CASE WHEN ('0x' || substr(md5('11:' || CAST(line_no AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.8
       THEN 'train' ELSE 'test' END AS split
FROM flight_history"""

BERNOULLI_SAMPLE_SQL = f"""WITH {FLIGHT_FIELDS_SQL},{HISTORY_ROWS_SQL}
SELECT line_no, label, features FROM hv
WHERE ('0x' || substr(md5('sample:11:' || CAST(line_no AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.00001"""

PARSE_FLIGHT_BANDS_SQL = f"""WITH {FLIGHT_FIELDS_SQL.replace('flight_history', 'flight_bands')}
SELECT line_no, TRY_CAST(f[1] AS DOUBLE) AS label,
       list_transform(f[2:12], lambda v: TRY_CAST(v AS DOUBLE)) AS features
FROM p
WHERE len(f) = 12 AND {_ALL_NUMBERS} AND {_code_ok('f[1]', 8)}
  AND {_code_ok('f[10]', 29)} AND {_code_ok('f[11]', 352)} AND {_code_ok('f[12]', 352)}"""

PARSE_FLIGHT_SCHEDULE_SQL = f"""WITH {FLIGHT_FIELDS_SQL.replace('flight_history', 'flight_schedule')}
SELECT line_no, f[1] AS id, list_transform(f[2:11], lambda v: TRY_CAST(v AS DOUBLE)) AS features
FROM p
WHERE len(f) = 11 AND f[1] <> ''
  AND list_bool_and(list_transform(f[2:11], lambda v: regexp_full_match(v, '{NUMBER_RE}')))"""

PARSE_LIBSVM_SQL = rf"""WITH t AS (
  SELECT line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS tl FROM libsvm_examples
),
s AS (
  SELECT line_no, regexp_split_to_array(tl, '\s+') AS parts FROM t WHERE tl <> '' AND NOT starts_with(tl, '#')
),
q AS (
  SELECT line_no, parts[1] AS lab, parts[2:] AS pairs,
         list_transform(parts[2:], lambda x: TRY_CAST(split_part(x, ':', 1) AS INTEGER)) AS idx
  FROM s
),
v AS (
  SELECT line_no, TRY_CAST(lab AS DOUBLE) AS label,
         list_transform(idx, lambda i: i - 1) AS indices,
         list_transform(pairs, lambda x: TRY_CAST(split_part(x, ':', 2) AS DOUBLE)) AS vals
  FROM q
  WHERE regexp_full_match(lab, '{NUMBER_RE}')
    AND list_bool_and(list_transform(pairs, lambda x: regexp_full_match(x, '[0-9]+:{NUMBER_RE}')))
    AND list_bool_and(list_transform(idx, lambda i: i IS NOT NULL AND i >= 1))
    AND idx = list_sort(list_distinct(idx))
)
SELECT line_no, label, (SELECT coalesce(max(list_max(indices) + 1), 0) FROM v)::INTEGER AS size,
       indices, vals AS "values"
FROM v"""

DELAY_RATE_BY_CARRIER_SQL = f"""WITH {FLIGHT_FIELDS_SQL},{HISTORY_ROWS_SQL}
SELECT CAST(features[7] AS INTEGER) AS carrier, count(*) AS flights,
       count(*) FILTER (WHERE label = 1) AS delayed,
       count(*) FILTER (WHERE label = 1) / count(*) AS delayed_share
FROM hv GROUP BY 1"""
