"""K-means clustering over numeric vectors by squared Euclidean distance.

Two starts are offered:

* ``lloyd``: a reproducible start (the k rows with the smallest keyed hash),
  then Lloyd iterations as Spark jobs over the cached training rows. Each
  iteration is one scan: every partition assigns its rows with a vectorised
  numpy kernel (``mapInPandas``) and emits per-cluster partial sums, which a
  final aggregate keyed by cluster adds up, so only k rows per model reach
  the driver. Several k can share each scan (``lloyd_many``).
* ``fit_kmeans_parallel``: MLlib's ``KMeans`` with the k-means|| start.

Centres are numbered by ascending lexicographic order of their coordinates,
so the numbering does not depend on the start. Ties in assignment go to the
lower centre number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.hashing import keyed_hex
from tablelearn.session import spread


@dataclass
class KMeansResult:
    centers: list[list[float]]
    iterations: int


def sq_distance(features: Column, center: list[float]) -> Column:
    """Squared distance to one centre, unrolled over the dimensions."""
    total = None
    for j, c in enumerate(center):
        d = F.get(features, j) - F.lit(float(c))
        term = d * d
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def distances(features: Column, centers: list[list[float]], unrolled: bool = True) -> Column:
    """Array of squared distances to each centre.

    Unrolled, the arithmetic is code-generated with the centres as literals:
    one compilation, then native speed per row, the right trade for a single
    pass over a large input. Otherwise the centres are one array literal and
    the distances are interpreted array lambdas.
    """
    if unrolled:
        return F.array(*[sq_distance(features, c) for c in centers])
    lit = F.lit([list(map(float, c)) for c in centers])
    return F.transform(
        lit,
        lambda c: F.aggregate(F.zip_with(features, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x),
    )


def nearest(features: Column, centers: list[list[float]], unrolled: bool = True) -> tuple[Column, Column]:
    """(index of the nearest centre, ties to the lower index; its distance)."""
    dists = distances(features, centers, unrolled)
    best = F.array_min(dists)
    return (F.array_position(dists, best) - 1).cast("int"), best


def order_centers(centers: list[list[float]]) -> list[list[float]]:
    return sorted([list(map(float, c)) for c in centers])


def initial_centers(train: DataFrame, k: int, seed: int = 11, key: str = "line_no", features: str = "features"):
    """The k rows with the smallest md5('init:<seed>:' || key), ties by key.

    ``orderBy(...).limit(k)`` runs as a distributed top-k: each task keeps
    its k best rows, so no sort of the whole input happens.
    """
    rows = train.orderBy(keyed_hex(f"init:{seed}:", F.col(key)), F.col(key)).limit(k).select(features).collect()
    if len(rows) < k:
        raise ValueError(f"need at least {k} training rows, found {len(rows)}")
    return [list(map(float, r[features])) for r in rows]


def lloyd(
    train: DataFrame,
    k: int,
    max_iter: int = 20,
    seed: int = 11,
    key: str = "line_no",
    features: str = "features",
    width: int | None = None,
) -> KMeansResult:
    """Lloyd iterations from the hashed start.

    Each iteration assigns every row to its nearest centre and moves each
    centre to the mean of its rows; an empty cluster keeps its centre. It
    stops after ``max_iter`` iterations, or after an iteration in which no
    assignment changed.
    """
    return lloyd_many(train, [k], max_iter, seed, key, features, width)[k]


def lloyd_many(
    train: DataFrame,
    ks,
    max_iter: int = 20,
    seed: int = 11,
    key: str = "line_no",
    features: str = "features",
    width: int | None = None,
) -> dict[int, KMeansResult]:
    """:func:`lloyd` for several k at once, sharing each scan.

    Every iteration is a single job: each row is assigned under every
    still-running centre set and the sums are grouped by (k, cluster), so
    comparing k values costs no more passes than one fit.
    """
    ks = list(ks)
    data = spread(train.select(key, features)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        start = initial_centers(data, max(ks), seed, key, features)
        return _lloyd_steps(data, {k: start[:k] for k in ks}, max_iter, features, width)
    finally:
        data.unpersist()


def best_lloyd(
    train: DataFrame,
    k: int,
    max_iter: int,
    seeds: list[int],
    key: str = "line_no",
    features: str = "features",
    width: int | None = None,
) -> tuple[KMeansResult, float]:
    """:func:`lloyd` from the start of each seed, all runs sharing each scan.

    Returns the run of lowest training cost (ties: the first seed) and that cost.
    """
    data = spread(train.select(key, features)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        starts = {run: initial_centers(data, k, seed, key, features) for run, seed in enumerate(seeds)}
        results = _lloyd_steps(data, starts, max_iter, features, width)
        costs = costs_by_model(data, {run: r.centers for run, r in results.items()}, features)
    finally:
        data.unpersist()
    best = min(costs, key=lambda run: (costs[run], run))
    return results[best], costs[best]


def _lloyd_steps(data: DataFrame, starts: dict[int, list], max_iter: int, features: str, width: int | None) -> dict[int, KMeansResult]:
    """Lloyd iterations of several models at once, each by its own number."""
    dim = width or len(next(iter(starts.values()))[0])
    centers = {m: [list(c) for c in start] for m, start in starts.items()}
    previous: dict[int, list[list[float]] | None] = {m: None for m in starts}
    iterations = {m: 0 for m in starts}
    running = set(starts)
    for it in range(1, max_iter + 1):
        models = {m: (centers[m], previous[m]) for m in sorted(running)}
        stats = (
            data.mapInPandas(_assignment_sums(models, features, dim), _sums_schema(dim))
            .groupBy("k", "cluster")
            .agg(
                F.sum("n").alias("n"),
                F.sum("changed").alias("changed"),
                *[F.sum(f"s{j}").alias(f"s{j}") for j in range(dim)],
            )
            .collect()
        )
        by_model: dict[int, list] = {m: [] for m in running}
        for r in stats:
            by_model[r["k"]].append(r)
        for m in sorted(running):
            iterations[m] = it
            moved = [list(c) for c in centers[m]]
            for r in by_model[m]:
                moved[r["cluster"]] = [r[f"s{j}"] / r["n"] for j in range(dim)]
            previous[m], centers[m] = centers[m], moved
            if sum(r["changed"] for r in by_model[m]) == 0:
                running.discard(m)
        if not running:
            break
    return {m: KMeansResult(order_centers(centers[m]), iterations[m]) for m in starts}


def _sums_schema(dim: int) -> str:
    cols = ", ".join(f"s{j} double" for j in range(dim))
    return f"k int, cluster int, n bigint, changed bigint, {cols}"


def _assignment_sums(models: dict, features: str, dim: int):
    """A ``mapInPandas`` step: for each model k, assign the partition's rows
    to their nearest centre (ties to the lower index) and emit, per
    cluster, the row count, how many rows changed cluster since the
    previous centres, and the coordinate sums. Spark adds these partial
    sums up across partitions."""
    import numpy as np
    import pandas as pd

    arrays = {
        k: (np.asarray(c, dtype=float), None if p is None else np.asarray(p, dtype=float))
        for k, (c, p) in models.items()
    }

    def nearest_index(x, c):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        return d.argmin(axis=1)

    def run(batches):
        totals = {k: (np.zeros(len(c)), np.zeros(len(c)), np.zeros((len(c), dim))) for k, (c, _) in arrays.items()}
        for batch in batches:
            if batch.empty:
                continue
            x = np.stack(batch[features].to_numpy()).astype(float)
            for k, (c, p) in arrays.items():
                a = nearest_index(x, c)
                moved = np.ones(len(x), dtype=bool) if p is None else nearest_index(x, p) != a
                n, ch, sums = totals[k]
                np.add.at(n, a, 1)
                np.add.at(ch, a, moved)
                np.add.at(sums, a, x)
        rows = []
        for k, (n, ch, sums) in totals.items():
            for cl in np.nonzero(n)[0]:
                rows.append([k, int(cl), int(n[cl]), int(ch[cl]), *sums[cl].tolist()])
        columns = ["k", "cluster", "n", "changed", *[f"s{j}" for j in range(dim)]]
        yield pd.DataFrame(rows, columns=columns)

    return run


def fit_kmeans_parallel(
    train: DataFrame, k: int, max_iter: int = 20, seed: int = 11, features: str = "features"
) -> list[list[float]]:
    """MLlib k-means with the k-means|| start; centres in canonical order."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vec = spread(train.select(array_to_vector(F.col(features)).alias("_vec")))
    model = KMeans(k=k, maxIter=max_iter, seed=seed, initMode="k-means||", featuresCol="_vec").fit(vec)
    return order_centers([c.tolist() for c in model.clusterCenters()])


def assign(df: DataFrame, centers: list[list[float]], features: str = "features") -> DataFrame:
    """Append ``cluster`` and ``sq_distance`` of each row's nearest centre."""
    cluster, dist = nearest(F.col(features), centers)
    return df.withColumn("cluster", cluster).withColumn("sq_distance", dist)


def cluster_stats(train: DataFrame, centers: list[list[float]], features: str = "features") -> DataFrame:
    """Per centre: rows assigned and their summed squared distance."""
    return (
        assign(train, centers, features)
        .groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("size"), F.sum("sq_distance").alias("cost"))
    )


def total_cost(train: DataFrame, centers: list[list[float]], features: str = "features") -> DataFrame:
    """One row: training rows and the sum of squared distances to the nearest centre."""
    return assign(train, centers, features).agg(
        F.count(F.lit(1)).alias("train_rows"), F.coalesce(F.sum("sq_distance"), F.lit(0.0)).alias("cost")
    )


def costs_by_model(train: DataFrame, models: dict, features: str = "features") -> dict:
    """Training cost of several centre sets in one pass: model -> cost.

    Like the Lloyd steps, a numpy kernel: with several models, unrolled
    expressions outgrow what the JVM compiles.
    """
    import numpy as np
    import pandas as pd

    arrays = {m: np.asarray(centers, dtype=float) for m, centers in models.items()}

    def run(batches):
        cost = dict.fromkeys(arrays, 0.0)
        for batch in batches:
            if batch.empty:
                continue
            x = np.stack(batch[features].to_numpy()).astype(float)
            for m, c in arrays.items():
                cost[m] += float(((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2).min(axis=1).sum())
        yield pd.DataFrame(list(cost.items()), columns=["model", "cost"])

    rows = train.select(features).mapInPandas(run, "model int, cost double").groupBy("model").agg(F.sum("cost").alias("cost")).collect()
    return dict.fromkeys(models, 0.0) | {r["model"]: r["cost"] for r in rows}
