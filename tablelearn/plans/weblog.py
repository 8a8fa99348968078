"""Web-log jobs: parse the JSON log and flag bot-like activity.

Each function takes ``(spark, folder)``, reads ``web_log`` from the folder
and returns a DataFrame. The bot rule and its parameters live in
:mod:`tablelearn.operators.bots`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators import bots
from tablelearn.session import fresh_path, materialize, read_lines
from tablelearn.sources.sinks import read_text_lines, save_rejects, write_text_lines
from tablelearn.sources.weblog import parse_event_lines, rejected_events, valid_events


def events(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events of the log, parsed once and written: the rules read them more than once."""
    return materialize(valid_events(parse_event_lines(read_lines(spark, folder, "web_log"))), "weblog-events")


def parse_web_log(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """Typed events, one per valid line, with the raw line kept. Rejected lines are saved."""
    return valid_events(save_rejects(parse_event_lines(read_lines(spark, folder, "web_log")), "weblog", rejects_path, key="seq"))


def web_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that cannot become events, with the first reason."""
    return rejected_events(parse_event_lines(read_lines(spark, folder, "web_log")))


def event_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each event with its user's previous action, time and the gap."""
    g = bots.event_gaps(events(spark, folder))
    return g.select("seq", "uid", "ts", "action", "prev_action", "prev_ts", "gap_ms")


def flag_bot_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each event with its bot flag (time order, 10 s, exempt pairs)."""
    return bots.flag_events(events(spark, folder)).select("seq", "uid", "ts", "action", "is_bot")


def sort_events_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's position in its user's time order."""
    return bots.rank_events(events(spark, folder)).select("seq", "uid", "ts", "action", "rn")


def bot_flags_arrival_order(spark: SparkSession, folder: str) -> DataFrame:
    """Events flagged when compared in each user's arrival order."""
    f = bots.flag_events_arrival(events(spark, folder))
    return f.where("is_bot").select("seq", "uid", "ts", "action", "gap_ms")


def bot_flags_adjacent(spark: SparkSession, folder: str) -> DataFrame:
    """Events flagged when compared with the line just before in the log."""
    f = bots.flag_events_adjacent(read_lines(spark, folder, "web_log").select("seq"), events(spark, folder))
    return f.where("is_bot").select("seq", "uid", "ts", "action", "gap_ms")


def gap_threshold_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps, flags and users below each candidate threshold."""
    return bots.gap_threshold_counts(bots.event_gaps(events(spark, folder)))


def approx_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate gap quantiles per action pair, with exact counts."""
    return bots.gap_quantiles(bots.event_gaps(events(spark, folder)))


def bot_user_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and UTC day with a flag: events, flags, first and last times."""
    return bots.user_daily(bots.flag_events(events(spark, folder)))


def detect_bots(
    spark: SparkSession,
    folder: str,
    output_path: str | None = None,
    rejects_path: str | None = None,
) -> DataFrame:
    """The full job: quarantine bad lines, flag events, write the flagged
    lines as text (one per line) and return the flagged events."""
    # The log is parsed once; quarantine, flags and output read the copy.
    parsed = materialize(parse_event_lines(read_lines(spark, folder, "web_log")), "weblog-parsed")
    rejected_events(parsed).write.mode("errorifexists").parquet(rejects_path or fresh_path(spark, "weblog-rejects"))
    flagged = materialize(
        bots.flag_events(valid_events(parsed))
        .where("is_bot")
        .select("seq", "uid", "ts", "action", "prev_action", "gap_ms", "line"),
        "bot-events",
    )
    write_text_lines(flagged, "line", output_path or fresh_path(spark, "bot-lines"))
    return flagged


def write_flagged_events(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Write the original text of every flagged line and read it back."""
    path = output_path or fresh_path(spark, "bot-lines")
    flagged = bots.flag_events(events(spark, folder)).where("is_bot")
    write_text_lines(flagged, "line", path)
    return read_text_lines(spark, path, "line")


def detect_bots_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The bot filter run as a stream over the log, in micro-batches of files,
    with a 6-hour lateness allowance; returns the flagged events once the
    input is exhausted. Rerunning with the same ``root`` resumes from its
    checkpoint."""
    from tablelearn.streaming.bots import BotStream, log_stream

    root = root or fresh_path(spark, "bot-stream")
    stream = BotStream(spark, root)
    stream.start(log_stream(spark, folder), f"{root}/checkpoint").awaitTermination()
    stream.finish()
    return stream.result()


# --- The results stated in SQL (DuckDB dialect) ---------------------------

EVENTS_SQL = r"""
t AS (SELECT seq, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS tl FROM web_log),
j AS (
  SELECT seq, line,
         CASE WHEN json_valid(tl) AND json_type(tl) = 'OBJECT' THEN tl END AS js
  FROM t
),
k AS (
  SELECT seq, line, js,
         json_extract_string(js, '$.visit_id') AS visit_id,
         json_extract_string(js, '$.uid') AS uid,
         json_extract_string(js, '$.tstamp') AS tstamp,
         json_extract_string(js, '$.experiments') AS experiments,
         json_extract_string(js, '$.action') AS action,
         json_extract_string(js, '$.campaign') AS campaign,
         json_extract_string(js, '$.query') AS query
  FROM j
),
c AS (
  SELECT *,
         CASE WHEN regexp_full_match(tstamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(tstamp, '%Y-%m-%d %H:%M:%S') END AS ts,
         CASE WHEN js IS NULL THEN 'not_json'
              WHEN visit_id IS NULL OR uid IS NULL OR tstamp IS NULL OR experiments IS NULL OR action IS NULL
                THEN 'missing_field'
              WHEN NOT regexp_full_match(tstamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   OR try_strptime(tstamp, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
         END AS reason
  FROM k
),
ev AS (SELECT seq, visit_id, uid, campaign, ts, experiments, action, query, line FROM c WHERE reason IS NULL),
g AS (
  SELECT seq, uid, ts, action, line,
         lag(action) OVER w AS prev_action, lag(ts) OVER w AS prev_ts,
         epoch_ms(ts) - epoch_ms(lag(ts) OVER w) AS gap_ms,
         row_number() OVER w AS rn
  FROM ev WINDOW w AS (PARTITION BY uid ORDER BY ts, seq)
),
fl AS (
  SELECT *, coalesce(gap_ms < 10000 AND NOT (prev_action = 'adclick' AND action = 'landed'), false) AS is_bot
  FROM g
)"""

PARSE_WEB_LOG_SQL = f"WITH {EVENTS_SQL}\nSELECT * FROM ev"

WEB_LOG_REJECTS_SQL = f"WITH {EVENTS_SQL}\nSELECT seq, reason, line FROM c WHERE reason IS NOT NULL"

EVENT_GAPS_SQL = f"WITH {EVENTS_SQL}\nSELECT seq, uid, ts, action, prev_action, prev_ts, gap_ms FROM g"

FLAG_BOT_EVENTS_SQL = f"WITH {EVENTS_SQL}\nSELECT seq, uid, ts, action, is_bot FROM fl"

SORT_EVENTS_BY_USER_SQL = f"WITH {EVENTS_SQL}\nSELECT seq, uid, ts, action, rn FROM g"

DETECT_BOTS_SQL = f"""WITH {EVENTS_SQL}
SELECT seq, uid, ts, action, prev_action, gap_ms, line FROM fl WHERE is_bot"""

WRITE_FLAGGED_EVENTS_SQL = f"WITH {EVENTS_SQL}\nSELECT line FROM fl WHERE is_bot"

BOT_FLAGS_ARRIVAL_ORDER_SQL = f"""WITH {EVENTS_SQL},
a AS (
  SELECT seq, uid, ts, action, lag(action) OVER w AS prev_action,
         epoch_ms(ts) - epoch_ms(lag(ts) OVER w) AS gap_ms
  FROM ev WINDOW w AS (PARTITION BY uid ORDER BY seq)
)
SELECT seq, uid, ts, action, gap_ms FROM a
WHERE gap_ms < 10000 AND NOT coalesce(prev_action = 'adclick' AND action = 'landed', false)"""

BOT_FLAGS_ADJACENT_SQL = f"""WITH {EVENTS_SQL},
l AS (
  SELECT w.seq, ev.uid, ev.ts, ev.action, ev.seq IS NOT NULL AS valid,
         lag(ev.seq IS NOT NULL) OVER o AS prev_valid, lag(ev.uid) OVER o AS prev_uid,
         lag(ev.action) OVER o AS prev_action, lag(ev.ts) OVER o AS prev_ts
  FROM web_log w LEFT JOIN ev ON ev.seq = w.seq WINDOW o AS (ORDER BY w.seq)
)
SELECT seq, uid, ts, action, epoch_ms(ts) - epoch_ms(prev_ts) AS gap_ms FROM l
WHERE valid AND prev_valid AND prev_uid = uid AND epoch_ms(ts) - epoch_ms(prev_ts) < 10000
  AND NOT coalesce(prev_action = 'adclick' AND action = 'landed', false)"""

GAP_THRESHOLD_COUNTS_SQL = f"""WITH {EVENTS_SQL}
SELECT t.threshold_ms::BIGINT AS threshold_ms,
       count(g.gap_ms) FILTER (WHERE g.gap_ms < t.threshold_ms)::BIGINT AS pairs,
       count(g.gap_ms) FILTER (WHERE g.gap_ms < t.threshold_ms
                                AND NOT coalesce(g.prev_action = 'adclick' AND g.action = 'landed', false))::BIGINT
         AS flagged,
       count(DISTINCT g.uid) FILTER (WHERE g.gap_ms < t.threshold_ms
                                AND NOT coalesce(g.prev_action = 'adclick' AND g.action = 'landed', false))::BIGINT
         AS users
FROM (VALUES (1000), (10000), (60000), (3600000)) AS t(threshold_ms)
LEFT JOIN g ON g.gap_ms IS NOT NULL
GROUP BY t.threshold_ms"""

BOT_USER_DAILY_SQL = f"""WITH {EVENTS_SQL}
SELECT uid, CAST(ts AS DATE) AS day, count(*) AS events, count(*) FILTER (WHERE is_bot) AS flagged,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM fl GROUP BY uid, CAST(ts AS DATE) HAVING count(*) FILTER (WHERE is_bot) >= 1"""
