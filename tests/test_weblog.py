"""Web-log parsing and bot rules against SQL statements of the results and a hand-made log."""

from __future__ import annotations

import pytest
from oracle_util import assert_matches, duckdb_rows
from pyspark.sql import functions as F

from tablelearn.operators import bots
from tablelearn.plans import weblog as jobs
from tablelearn.sources.weblog import parse_event_lines, valid_events

CASES = [
    ("parse_web_log", jobs.PARSE_WEB_LOG_SQL),
    ("web_log_rejects", jobs.WEB_LOG_REJECTS_SQL),
    ("event_gaps", jobs.EVENT_GAPS_SQL),
    ("flag_bot_events", jobs.FLAG_BOT_EVENTS_SQL),
    ("sort_events_by_user", jobs.SORT_EVENTS_BY_USER_SQL),
    ("bot_flags_arrival_order", jobs.BOT_FLAGS_ARRIVAL_ORDER_SQL),
    ("bot_flags_adjacent", jobs.BOT_FLAGS_ADJACENT_SQL),
    ("gap_threshold_counts", jobs.GAP_THRESHOLD_COUNTS_SQL),
    ("bot_user_daily", jobs.BOT_USER_DAILY_SQL),
    ("detect_bots", jobs.DETECT_BOTS_SQL),
    ("write_flagged_events", jobs.WRITE_FLAGGED_EVENTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, sql):
    assert_matches(getattr(jobs, name)(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name,sql", CASES[:7], ids=[c[0] for c in CASES[:7]])
def test_odd_tables(spark, odd, name, sql):
    assert_matches(getattr(jobs, name)(spark, odd), odd, sql)


def _line(uid, second, action):
    # A made-up log line for the test.
    return (
        '{"visit_id":"v1","uid":"%s","tstamp":"2024-01-01 00:00:%02d","experiments":[1,3],"action":"%s"}'
        % (uid, second, action)
    )


def _log(spark):
    rows = [
        (1, _line("u1", 0, "adclick")),
        (2, _line("u2", 1, "landed")),
        (3, _line("u1", 2, "landed")),
        (4, _line("u1", 11, "signup")),
        (5, _line("u1", 21, "order")),
        (6, _line("u2", 1, "adclick")),
        (7, _line("u3", 40, "order")),
        (8, _line("u3", 5, "landed")),
    ]
    return spark.createDataFrame(rows, "seq bigint, line string")


@pytest.mark.parametrize("bucket_seconds", [1, 5, 3600])
def test_time_order_flags(spark, bucket_seconds):
    ev = valid_events(parse_event_lines(_log(spark)))
    got = bots.flag_events(ev, bucket_seconds=bucket_seconds).where("is_bot").select("seq").collect()
    assert sorted(r.seq for r in got) == [4, 6]


def test_arrival_and_adjacent_flags(spark):
    log = _log(spark)
    ev = valid_events(parse_event_lines(log))
    arrival = bots.flag_events_arrival(ev).where("is_bot").select("seq").collect()
    assert sorted(r.seq for r in arrival) == [4, 6, 8]
    adjacent = bots.flag_events_adjacent(log, ev).where("is_bot").select("seq").collect()
    assert sorted(r.seq for r in adjacent) == [4, 8]


def test_rank_spans_buckets(spark):
    ev = valid_events(parse_event_lines(_log(spark)))
    got = {r.seq: r.rn for r in bots.rank_events(ev, bucket_seconds=3).collect()}
    assert got == {1: 1, 3: 2, 4: 3, 5: 4, 2: 1, 6: 2, 8: 1, 7: 2}


def test_reject_reasons(spark):
    # Made-up malformed lines for the test.
    rows = [
        (1, '  {"visit_id":"v","uid":"u","tstamp":"2026-03-01 00:00:00","experiments":[1, 2],"action":7}\t'),
        (2, '{"visit_id":"v","uid":"u","tstamp":"2026-03-01 00:00:00","experiments":[]'),
        (3, '{"visit_id":"v","tstamp":"2026-03-01 00:00:00","experiments":[],"action":"x"}'),
        (4, '{"visit_id":"v","uid":"u","tstamp":"2026-02-30 00:00:00","experiments":[],"action":"x"}'),
        (5, '{"visit_id":"v","uid":"u","tstamp":"2026-3-1 00:00:00","experiments":[],"action":"x"}'),
        (6, '{"visit_id":"v","uid":"u","tstamp":"2026-03-01 00:00:00","experiments":[],"action":null}'),
        (7, '{"a":1} {"b":2}'),
        (8, ""),
        (9, "[1,2]"),
    ]
    parsed = parse_event_lines(spark.createDataFrame(rows, "seq bigint, line string"))
    got = {r.seq: r for r in parsed.collect()}
    assert got[1].reason is None and got[1].action == "7" and got[1].experiments == "[1,2]"
    assert got[1].ts is not None
    assert got[2].reason == "not_json"
    assert got[3].reason == "missing_field"
    assert got[4].reason == "bad_time"
    assert got[5].reason == "bad_time"
    assert got[6].reason == "missing_field"
    assert got[7].reason == "not_json"
    assert got[8].reason == "not_json"
    assert got[9].reason == "not_json"


def test_gap_quantiles_within_rank_tolerance(spark, sf01):
    got = jobs.approx_gap_quantiles(spark, sf01).collect()
    _, gaps = duckdb_rows(
        sf01,
        f"WITH {jobs.EVENTS_SQL} SELECT prev_action, action, list(gap_ms ORDER BY gap_ms) FROM g "
        "WHERE gap_ms IS NOT NULL GROUP BY ALL",
    )
    by_pair = {(a, b): v for a, b, v in gaps}
    assert len(got) == 3 * len(by_pair)
    for r in got:
        values = by_pair[(r.prev_action, r.action)]
        assert r.n == len(values)
        lo = sum(1 for v in values if v < r.gap_ms)
        hi = sum(1 for v in values if v <= r.gap_ms)
        target = r.q * r.n
        slack = 0.01 * r.n + 1
        assert lo - slack <= target <= hi + slack
