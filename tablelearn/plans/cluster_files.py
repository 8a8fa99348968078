"""Clustering of a folder of tab-separated text files.

    python -m tablelearn.plans.cluster_files FOLDER --clusters 5 --iterations 20 --runs 3 --start random --output OUT

Lines of 24 numbers are clustered: 90% of them (by a seeded hash of the line
number) train the centres, the others are assigned to the nearest one.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tablelearn.operators import kmeans
from tablelearn.operators.sampling import with_split
from tablelearn.plans.census import SEED, TRAIN_FRACTION
from tablelearn.session import fresh_path, materialize
from tablelearn.sources.census import CENSUS_WIDTH, parse_census_lines
from tablelearn.sources.flights import valid_rows
from tablelearn.sources.sinks import save_rejects
from tablelearn.sources.text import scan_text

STARTS = ("random", "k-means||")


def cluster_text_files(
    spark: SparkSession,
    path: str,
    clusters: int = 5,
    iterations: int = 20,
    runs: int = 3,
    start: str = "random",
    centers_path: str | None = None,
    rejects_path: str | None = None,
) -> DataFrame:
    """Each held-out line's nearest centre and squared distance.

    ``start`` is ``random`` (the training rows with the smallest keyed hashes)
    or ``k-means||``. Of ``runs`` starts, the one of lowest training cost is
    kept. Its centres are saved, and they and their cost are printed; lines
    that don't hold 24 numbers are saved apart, with the reason. Numbers of
    lines count from 0 across all files.
    """
    if start not in STARTS:
        raise ValueError(f"start must be one of {STARTS}, not {start!r}")
    if min(clusters, iterations, runs) < 1:
        raise ValueError("clusters, iterations and runs must be positive")
    parsed = save_rejects(parse_census_lines(scan_text(spark, path), width=CENSUS_WIDTH), "census-files", rejects_path)
    rows = with_split(valid_rows(parsed).select("line_no", "features"), fraction=TRAIN_FRACTION, seed=SEED)
    train, seeds = rows.where("split = 'train'"), [SEED + run for run in range(runs)]
    if start == "random":
        result, cost = kmeans.best_lloyd(train, clusters, iterations, seeds, width=CENSUS_WIDTH)
        centers = result.centers
    else:
        fits = {run: kmeans.fit_kmeans_parallel(train, clusters, iterations, seed) for run, seed in enumerate(seeds)}
        costs = kmeans.costs_by_model(train, fits)
        best = min(costs, key=lambda run: (costs[run], run))
        centers, cost = fits[best], costs[best]
    table = spark.createDataFrame(list(enumerate(centers)), "cluster int, center array<double>")
    table.write.mode("errorifexists").parquet(centers_path or fresh_path(spark, "census-file-centers"))
    print(f"training cost {cost}")
    for i, center in enumerate(centers):
        print(f"centre {i}: {center}")
    return kmeans.assign(rows.where("split = 'test'"), centers).selectExpr("line_no AS line_index", "cluster", "sq_distance")


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Cluster the lines of tab-separated text files.")
    parser.add_argument("folder")
    parser.add_argument("--clusters", type=int, default=5)
    parser.add_argument("--iterations", type=int, default=20)
    parser.add_argument("--runs", type=int, default=3)
    parser.add_argument("--start", choices=STARTS, default="random")
    parser.add_argument("--output", help="new folder for the assigned lines, as Parquet")
    given = parser.parse_args(arguments)
    spark = SparkSession.builder.getOrCreate()
    found = cluster_text_files(spark, given.folder, given.clusters, given.iterations, given.runs, given.start)
    if given.output:
        found.write.mode("errorifexists").parquet(given.output)
    else:
        materialize(found, "clustered-lines").groupBy("cluster").count().orderBy("cluster").show()


if __name__ == "__main__":
    main()
