"""Census parsing against SQL statements of the results; k-means against a direct Lloyd loop."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from oracle_util import assert_matches, duckdb_rows

from tablelearn.operators import kmeans as km
from tablelearn.plans import census as jobs

CASES = [
    ("parse_census_records", jobs.PARSE_CENSUS_RECORDS_SQL),
    ("census_width_profile", jobs.CENSUS_WIDTH_PROFILE_SQL),
]
LLOYD_CASES = [
    ("kmeans_train", jobs.KMEANS_TRAIN_SQL),
    ("kmeans_centers", jobs.KMEANS_CENTERS_SQL),
    ("kmeans_assign", jobs.KMEANS_ASSIGN_SQL),
    ("kmeans_cost_by_k", jobs.KMEANS_COST_BY_K_SQL),
]


@pytest.mark.parametrize("name,sql", LLOYD_CASES, ids=[c[0] for c in LLOYD_CASES])
def test_lloyd_matches_sql(spark, sf01, name, sql):
    assert_matches(getattr(jobs, name)(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, sql):
    assert_matches(getattr(jobs, name)(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, odd, name, sql):
    assert_matches(getattr(jobs, name)(spark, odd), odd, sql)


def _census(folder):
    _, rows = duckdb_rows(folder, f"WITH {jobs.CENSUS_FIELDS_SQL[1:]} SELECT line_no, line FROM cf")
    out = []
    for line_no, line in rows:
        f = [x for x in line.replace("P", "111").split("\t") if x != ""]
        try:
            v = [float(x) for x in f]
        except ValueError:
            continue
        if len(v) == 24 and all(x.lstrip("+-").replace(".", "", 1).replace("e", "").replace("E", "").lstrip("+-").isdigit() for x in f):
            u = int(hashlib.md5(f"11:{line_no}".encode()).hexdigest()[:8], 16) / 2**32
            out.append((line_no, v, u < 0.9))
    return out


def _lloyd(rows, k):
    train = [(n, v) for n, v, t in rows if t]
    start = sorted(train, key=lambda r: (hashlib.md5(f"init:11:{r[0]}".encode()).hexdigest(), r[0]))[:k]
    x = np.array([v for _, v in train])
    c = np.array([v for _, v in start])
    prev = None
    it = 0
    for it in range(1, 21):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        a = d.argmin(axis=1)
        for j in range(k):
            if (a == j).any():
                c[j] = x[a == j].mean(axis=0)
        if prev is not None and (a == prev).all():
            break
        prev = a
    return sorted(c.tolist()), it, x


def test_lloyd_matches_direct_loop(spark, sf01):
    rows = _census(sf01)
    centers, iterations, x = _lloyd(rows, 5)
    got = {r.cluster: r for r in jobs.kmeans_train(spark, sf01).collect()}
    assert len(got) == 5
    for i, c in enumerate(centers):
        assert got[i].center == pytest.approx(c, rel=1e-9)
    assert sum(r.size for r in got.values()) == len(x)
    long = jobs.kmeans_centers(spark, sf01).collect()
    assert len(long) == 5 * 24
    for r in long:
        assert r.value == pytest.approx(centers[r.cluster][r.feature], rel=1e-9)
    assigned = {r.line_no: r for r in jobs.kmeans_assign(spark, sf01).collect()}
    cs = np.array(centers)
    test = [(n, v) for n, v, t in rows if not t]
    assert len(assigned) == len(test)
    for n, v in test:
        d = ((cs - np.array(v)) ** 2).sum(axis=1)
        assert assigned[n].cluster == int(d.argmin())
        assert assigned[n].sq_distance == pytest.approx(float(d.min()), rel=1e-9)


def test_cost_by_k_laws(spark, sf01):
    got = {r.k: r for r in jobs.kmeans_cost_by_k(spark, sf01).collect()}
    assert sorted(got) == list(range(2, 9))
    rows = _census(sf01)
    centers, iterations, x = _lloyd(rows, 3)
    cs = np.array(centers)
    cost = ((x[:, None, :] - cs[None, :, :]) ** 2).sum(axis=2).min(axis=1).sum()
    assert got[3].cost == pytest.approx(cost, rel=1e-9)
    assert got[3].iterations == iterations
    assert all(1 <= r.iterations <= 20 and r.cost >= 0 for r in got.values())


def test_small_fixture(spark):
    train = spark.createDataFrame(
        [(1, [0.0, 0.0]), (2, [0.0, 2.0]), (3, [10.0, 10.0]), (4, [10.0, 12.0])], "line_no bigint, features array<double>"
    )
    result = km.lloyd(train, 2, 20, 11)
    assert result.centers == [[0.0, 1.0], [10.0, 11.0]]
    assert km.total_cost(train, result.centers).first()["cost"] == pytest.approx(4.0)
    probe = spark.createDataFrame([(9, [5.0, 6.0])], "line_no bigint, features array<double>")
    assert km.assign(probe, result.centers).first()["cluster"] == 0


def test_parallel_start_jobs(spark, sf01):
    assigned = jobs.cluster_records(spark, sf01).collect()
    assert assigned and all(0 <= r.cluster < 5 and r.sq_distance >= 0 for r in assigned)
    cost = jobs.kmeans_cost(spark, sf01).first()
    assert cost.cost >= 0 and cost.train_rows > 0
    runs = jobs.kmeans_best_of_runs(spark, sf01).collect()
    assert len(runs) == 3 and sum(r.chosen for r in runs) == 1
    best = [r for r in runs if r.chosen][0]
    assert best.cost == min(r.cost for r in runs)
