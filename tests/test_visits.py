"""Reports on visits: against SQL, plain windows and hand-made logs."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from oracle_util import assert_matches
from pyspark.sql import functions as F

from tablelearn.functions.tokens import segment_rows
from tablelearn.operators.sequences import last_match
from tablelearn.plans import indexing, visits, weblog


@pytest.mark.parametrize("tables", ["sf01", "odd"])
@pytest.mark.parametrize("name,sql", [("campaign_conversions", visits.CAMPAIGN_CONVERSIONS_SQL), ("experiment_outcomes", visits.EXPERIMENT_OUTCOMES_SQL)])
def test_matches_sql(spark, request, tables, name, sql):
    folder = request.getfixturevalue(tables)
    assert_matches(getattr(visits, name)(spark, folder), folder, sql)


def test_totals(spark, sf01):
    clicks = weblog.events(spark, sf01).where("action = 'adclick'").count()
    assert visits.campaign_conversions(spark, sf01).agg(F.sum(F.col("clicks") + F.col("bot_clicks"))).first()[0] == clicks
    assert visits.experiment_outcomes(spark, sf01).select(F.col("visits") + F.col("other_visits")).distinct().count() == 1


def test_last_match_looks_back_over_buckets(spark):
    kinds = "cxxoxxxxoxcoxoxo" * 3
    rows = [(u, i, kind, None if i % 5 == 0 else i) for u in ("a", "b") for i, kind in enumerate(kinds[len(u) * 2 * (u == "b") :])]
    found = last_match(spark.createDataFrame(rows, "u string, i int, kind string, tag int"), ["u"], ["i"], F.floor(F.col("i") / 3), F.col("kind") == "c", ["tag"], "click")
    for r in found.collect():
        before = [x for x in rows if x[0] == r.u and x[1] < r.i and x[2] == "c"]
        assert (r.click and (r.click.tag,)) == ((before[-1][3],) if before else None)


def write_log(spark, folder, events):
    """A made-up log: (visit, user, second, action, experiments) per event."""
    lines = []
    for visit, uid, second, action, experiments in events:
        time = f"2026-03-01 {second // 3600:02}:{second // 60 % 60:02}:{second % 60:02}"
        lines.append(json.dumps({"visit_id": visit, "uid": uid, "tstamp": time, "action": action, "experiments": experiments}))
    spark.createDataFrame(list(enumerate(lines)), "seq long, line string").write.parquet(os.path.join(folder, "web_log.parquet"))


def test_elements_that_are_no_integers(spark, tmp_path):
    events = [("v1", "a", 0, "view", [1, "2", 2.5, None, [3], 1]), ("v1", "a", 60, "order", []), ("v2", "b", 0, "view", [1, 4]), ("v3", "c", 0, "order", "5")]
    write_log(spark, str(tmp_path), events)
    found = {r.experiment: tuple(r)[1:] for r in visits.experiment_outcomes(spark, str(tmp_path)).collect()}
    assert found == {1: (2, 1, 1, 1, -0.5), 4: (1, 0, 2, 2, -1.0)}


@pytest.mark.parametrize("words_at_once", [1_000_000, 40])
def test_search_coverage(spark, sf001, words_at_once):
    words = indexing.dictionary(spark, sf001)
    queries = weblog.events(spark, sf001).where("action = 'search' and query is not null")
    asked = Counter(t for r in segment_rows(queries, ["seq"], F.col("query"), words).collect() for t in set(r.tokens))
    table = Counter(r.token for r in indexing.index_table(spark, sf001).collect())
    found = {r.token: (r.searches, r.documents) for r in visits.search_coverage(spark, sf001, words_at_once).collect()}
    assert found == {t: (n, table[t]) for t, n in asked.items()}
    assert any(documents for _, documents in found.values())
