"""Census clustering jobs.

Census lines are tab-separated counts with a ``P`` suppression mark
(replaced by 111). Only lines of exactly 24 numbers are clustered; 90% of
them (by a seeded hash of ``line_no``) train k-means, the rest are assigned
to the nearest centre.

Each function takes ``(spark, folder)`` and returns a DataFrame.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators import kmeans as km
from tablelearn.operators.sampling import with_split
from tablelearn.session import fresh_path, read_lines, spread
from tablelearn.sources.census import CENSUS_WIDTH, parse_census_lines, width_profile
from tablelearn.sources.flights import rejected_rows, valid_rows
from tablelearn.sources.sinks import save_rejects

SEED = 11
TRAIN_FRACTION = 0.9
K = 5
MAX_ITER = 20
RUNS = 3
K_RANGE = range(2, 9)


def census_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Census lines of exactly 24 numbers with their 90/10 split."""
    parsed = parse_census_lines(read_lines(spark, folder, "census_records"), width=CENSUS_WIDTH)
    return with_split(valid_rows(parsed).drop("line", "width"), fraction=TRAIN_FRACTION, seed=SEED)


def _train(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    rows = census_rows(spark, folder)
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def parse_census_records(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """Every census line that parses to numbers: the vector and its width. Rejected lines are saved."""
    parsed = save_rejects(parse_census_lines(read_lines(spark, folder, "census_records")), "census", rejects_path)
    return valid_rows(parsed).select("line_no", "features", "width")


def census_width_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Lines counted by parsed width and validity, to catch shifted fields before clustering."""
    return width_profile(read_lines(spark, folder, "census_records"))


def _lloyd_centers(spark: SparkSession, folder: str, k: int = K) -> tuple[DataFrame, DataFrame, km.KMeansResult]:
    train, test = _train(spark, folder)
    return train, test, km.lloyd(train, k, MAX_ITER, SEED, width=CENSUS_WIDTH)


def kmeans_train(spark: SparkSession, folder: str) -> DataFrame:
    """Centres from the reproducible start, with each cluster's size and cost."""
    train, _, result = _lloyd_centers(spark, folder)
    centers = spark.createDataFrame(
        [(i, c) for i, c in enumerate(result.centers)], "cluster int, center array<double>"
    )
    stats = km.cluster_stats(train, result.centers)
    return (
        centers.join(F.broadcast(stats), "cluster", "left")
        .select(
            "cluster",
            "center",
            F.coalesce("size", F.lit(0)).cast("long").alias("size"),
            F.coalesce("cost", F.lit(0.0)).alias("cost"),
        )
    )


def kmeans_centers(spark: SparkSession, folder: str) -> DataFrame:
    """The reproducible-start centres as (cluster, feature, value) rows."""
    _, _, result = _lloyd_centers(spark, folder)
    rows = [(i, j, float(v)) for i, c in enumerate(result.centers) for j, v in enumerate(c)]
    return spark.createDataFrame(rows, "cluster int, feature int, value double")


def kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Each held-out record with its nearest reproducible-start centre and squared distance."""
    _, test, result = _lloyd_centers(spark, folder)
    return km.assign(test, result.centers).select("line_no", "cluster", "sq_distance")


def kmeans_cost_by_k(spark: SparkSession, folder: str) -> DataFrame:
    """Training cost and iterations for each k in 2..8, to choose k."""
    train, _ = _train(spark, folder)
    results = km.lloyd_many(train, K_RANGE, MAX_ITER, SEED, width=CENSUS_WIDTH)
    costs = km.costs_by_model(train, {k: r.centers for k, r in results.items()})
    out = [(k, costs[k], results[k].iterations) for k in K_RANGE]
    return spark.createDataFrame(out, "k int, cost double, iterations int")


def _parallel_centers(train: DataFrame, seed: int = SEED) -> list[list[float]]:
    return km.fit_kmeans_parallel(train, K, MAX_ITER, seed)


def cluster_records(
    spark: SparkSession, folder: str, centers_path: str | None = None, rejects_path: str | None = None
) -> DataFrame:
    """The full job: quarantine bad lines, fit 5 centres (k-means|| start)
    on 90% of rows, save the centre table, report the training cost
    (printed) and assign each held-out record."""
    parsed = parse_census_lines(read_lines(spark, folder, "census_records"), width=CENSUS_WIDTH)
    rejected_rows(parsed).write.mode("errorifexists").parquet(rejects_path or fresh_path(spark, "census-rejects"))
    rows = with_split(valid_rows(parsed).drop("line", "width"), fraction=TRAIN_FRACTION, seed=SEED)
    train = rows.where(F.col("split") == "train")
    centers = _parallel_centers(train)
    spark.createDataFrame([(i, c) for i, c in enumerate(centers)], "cluster int, center array<double>").write.mode(
        "errorifexists"
    ).parquet(centers_path or fresh_path(spark, "census-centers"))
    cost = km.total_cost(train, centers).first()
    print(f"k-means training rows {cost['train_rows']}, cost {cost['cost']}")
    return km.assign(rows.where(F.col("split") == "test"), centers).select("line_no", "cluster", "sq_distance")


def kmeans_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows and their summed squared distance to the k-means|| centres."""
    train, _ = _train(spark, folder)
    return km.total_cost(train, _parallel_centers(train))


def kmeans_best_of_runs(spark: SparkSession, folder: str, runs: int = RUNS) -> DataFrame:
    """Fit once per seed (seed + run) and mark the cheapest run."""
    train, _ = _train(spark, folder)
    train = spread(train.select("line_no", "features")).persist()

    def fit(run: int) -> float:
        centers = _parallel_centers(train, SEED + run)
        return float(km.total_cost(train, centers).first()["cost"])

    try:
        with ThreadPoolExecutor(max_workers=runs) as pool:
            costs = list(pool.map(fit, range(runs)))
    finally:
        train.unpersist()
    best = min(range(runs), key=lambda r: (costs[r], r))
    return spark.createDataFrame(
        [(r, costs[r], r == best) for r in range(runs)], "run int, cost double, chosen boolean"
    )


# --- The results stated in SQL (DuckDB dialect) ---------------------------

CENSUS_FIELDS_SQL = r"""
cf AS (
  SELECT line_no, line,
         list_filter(string_split(replace(line, 'P', '111'), chr(9)), lambda x: x <> '') AS f
  FROM census_records
)"""

PARSE_CENSUS_RECORDS_SQL = rf"""WITH {CENSUS_FIELDS_SQL}
SELECT line_no, list_transform(f, lambda v: TRY_CAST(v AS DOUBLE)) AS features, len(f)::INTEGER AS width
FROM cf
WHERE len(f) > 0
  AND list_bool_and(list_transform(f, lambda v: regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')))"""

CENSUS_WIDTH_PROFILE_SQL = rf"""WITH {CENSUS_FIELDS_SQL}
SELECT len(f)::INTEGER AS width,
       coalesce(list_bool_and(list_transform(f, lambda v: regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))), true)
         AS valid,
       count(*) AS lines, count(*) FILTER (WHERE contains(line, 'P')) AS lines_with_p
FROM cf GROUP BY ALL"""


_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_DISTANCES = "list_transform({cs}, lambda c: list_sum(list_transform(list_zip({x}, c), lambda z: (z[1] - z[2]) * (z[1] - z[2]))))"


def _lloyd_sql(ks_sql: str) -> str:
    """Lloyd iterations as a recursive CTE: each step carries the centres,
    the previous centres and how many rows changed cluster; it stops after
    20 steps or a step with no change. ``ordered`` numbers the final
    centres by sorted coordinates; ``near`` is every row's nearest one."""
    return rf"""WITH RECURSIVE {CENSUS_FIELDS_SQL},
pts AS (
  SELECT line_no, list_transform(f, lambda v: TRY_CAST(v AS DOUBLE)) AS x,
         ('0x' || substr(md5('11:' || CAST(line_no AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.9 AS train
  FROM cf
  WHERE len(f) = 24 AND list_bool_and(list_transform(f, lambda v: regexp_full_match(v, '{_NUMBER}')))
),
tr AS (SELECT line_no, x FROM pts WHERE train),
ks AS ({ks_sql}),
init AS (
  SELECT ks.k, (list(x ORDER BY md5('init:11:' || CAST(line_no AS VARCHAR)), line_no))[1:ks.k] AS cs
  FROM tr, ks GROUP BY ks.k
),
lloyd(k, it, cs, prev, changed) AS (
  SELECT k, 0, cs, NULL::DOUBLE[][], 1::BIGINT FROM init
  UNION ALL
  SELECT l.k, l.it + 1,
         (SELECT list(coalesce(m.c, l.cs[j + 1]) ORDER BY j)
            FROM range(0, l.k) r(j)
            LEFT JOIN (
              SELECT a, list(s / n ORDER BY d) AS c FROM (
                SELECT a, d, sum(x[d]) AS s, count(*) AS n FROM (
                  SELECT x, list_position(ds, list_min(ds)) - 1 AS a
                  FROM (SELECT x, {_DISTANCES.format(cs="l.cs", x="x")} AS ds FROM tr)
                ), range(1, 25) dd(d) GROUP BY a, d
              ) GROUP BY a
            ) m ON m.a = r.j),
         l.cs,
         (SELECT count(*) FROM (
            SELECT list_position(ds, list_min(ds)) AS a,
                   CASE WHEN l.prev IS NULL THEN NULL ELSE list_position(ps, list_min(ps)) END AS pa
            FROM (SELECT {_DISTANCES.format(cs="l.cs", x="x")} AS ds,
                         CASE WHEN l.prev IS NULL THEN NULL ELSE {_DISTANCES.format(cs="l.prev", x="x")} END AS ps
                  FROM tr)) WHERE pa IS NULL OR pa <> a)
  FROM lloyd l WHERE l.it < 20 AND l.changed > 0
),
fin AS (SELECT k, max(it) AS iterations, arg_max(cs, it) AS cs FROM lloyd GROUP BY k),
ordered AS (SELECT k, iterations, list_sort(cs) AS cs FROM fin),
near AS (
  SELECT line_no, train, k, (list_position(ds, list_min(ds)) - 1)::INTEGER AS cluster, list_min(ds) AS sq_distance
  FROM (SELECT p.line_no, p.train, o.k, {_DISTANCES.format(cs="o.cs", x="p.x")} AS ds FROM pts p, ordered o)
)"""


KMEANS_TRAIN_SQL = _lloyd_sql("SELECT 5 AS k") + """
SELECT n.cluster, o.cs[n.cluster + 1] AS center, count(*) AS size, sum(n.sq_distance) AS cost
FROM near n JOIN ordered o USING (k) WHERE n.train GROUP BY n.cluster, o.cs"""

KMEANS_CENTERS_SQL = _lloyd_sql("SELECT 5 AS k") + """
SELECT (i - 1)::INTEGER AS cluster, (j - 1)::INTEGER AS feature, cs[i][j] AS value
FROM ordered, range(1, 6) a(i), range(1, 25) b(j)"""

KMEANS_ASSIGN_SQL = _lloyd_sql("SELECT 5 AS k") + """
SELECT line_no, cluster, sq_distance FROM near WHERE NOT train"""

KMEANS_COST_BY_K_SQL = _lloyd_sql("SELECT * FROM range(2, 9) r(k)") + """
SELECT k::INTEGER AS k, sum(sq_distance) FILTER (WHERE train) AS cost, max(o.iterations)::INTEGER AS iterations
FROM near JOIN ordered o USING (k) GROUP BY k"""
