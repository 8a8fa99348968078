"""Bot detection in a web log from the gap between a user's events.

An event is bot-like when it follows the same user's previous event by less
than a threshold (10 s by default), unless the pair is exempt (an ad click
followed by landing on the page). A user's first event is never flagged.

Three orders define "previous":

* ``time``: per user by (ts, seq), the intended rule;
* ``arrival``: per user by seq, so late lines give negative gaps;
* ``adjacent``: the line just before in the whole log, if it is a valid
  event of the same user.

All three are built on :mod:`tablelearn.operators.sequences`, which spreads a
hot user over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.sequences import previous_row, rank_in_order

GAP_MS = 10_000
EXEMPT_PAIRS = [("adclick", "landed")]
# Width of the event-time buckets that split one user's history over tasks.
# A user holding a third of a month of 100 TB of log spreads over 44,640
# minute buckets (under 1 GB each); the per-bucket summary that stitches them
# together has one narrow row per (user, active minute).
TIME_BUCKET_SECONDS = 60
# Width of the sequence-number blocks used for arrival order. Their summaries are
# linked in blocks of blocks, so a task sees at most 65,536 of them up to 2^48 lines.
SEQ_BUCKET = 1 << 16


def time_bucket(ts: str = "ts", seconds: int = TIME_BUCKET_SECONDS) -> Column:
    return F.floor(F.unix_seconds(F.col(ts)) / seconds)


def seq_bucket(seq: str = "seq", width: int = SEQ_BUCKET) -> Column:
    return F.floor(F.col(seq) / width)


def gap_ms(ts: str = "ts", prev_ts: str = "prev_ts") -> Column:
    return F.unix_millis(F.col(ts)) - F.unix_millis(F.col(prev_ts))


def exempt(prev_action: Column, action: Column, pairs=EXEMPT_PAIRS) -> Column:
    cond = F.lit(False)
    for a, b in pairs:
        cond = cond | ((prev_action == a) & (action == b))
    return F.coalesce(cond, F.lit(False))


def is_fast(gap: Column, prev_action: Column, action: Column, threshold_ms: int = GAP_MS, pairs=EXEMPT_PAIRS) -> Column:
    """Never null: false for a first event (null gap)."""
    return F.coalesce((gap < threshold_ms) & ~exempt(prev_action, action, pairs), F.lit(False))


def event_gaps(events: DataFrame, bucket_seconds: int = TIME_BUCKET_SECONDS) -> DataFrame:
    """Each event with the same user's previous action and time, in (ts, seq)
    order, and the gap in milliseconds."""
    out = previous_row(
        events,
        keys=["uid"],
        order=["ts", "seq"],
        bucket=time_bucket("ts", bucket_seconds),
        carry=["action", "ts"],
    )
    return out.withColumn("gap_ms", gap_ms())


def flag_events(
    events: DataFrame,
    threshold_ms: int = GAP_MS,
    pairs=EXEMPT_PAIRS,
    bucket_seconds: int = TIME_BUCKET_SECONDS,
) -> DataFrame:
    """Every event with ``prev_action``, ``prev_ts``, ``gap_ms`` and ``is_bot``."""
    g = event_gaps(events, bucket_seconds)
    return g.withColumn("is_bot", is_fast(F.col("gap_ms"), F.col("prev_action"), F.col("action"), threshold_ms, pairs))


def flag_events_arrival(events: DataFrame, threshold_ms: int = GAP_MS, pairs=EXEMPT_PAIRS) -> DataFrame:
    """Flags in each user's arrival (seq) order; negative gaps count as fast."""
    g = previous_row(events, keys=["uid"], order=["seq"], bucket=seq_bucket(), carry=["action", "ts"], levels=2)
    g = g.withColumn("gap_ms", gap_ms())
    return g.withColumn("is_bot", is_fast(F.col("gap_ms"), F.col("prev_action"), F.col("action"), threshold_ms, pairs))


def flag_events_adjacent(
    log_seqs: DataFrame, events: DataFrame, threshold_ms: int = GAP_MS, pairs=EXEMPT_PAIRS
) -> DataFrame:
    """Flags by comparing each line with the line just before it in the log.

    ``log_seqs`` holds the ``seq`` of every line, valid or not; the
    predecessor is the next smaller seq. It counts only when it is a valid
    event of the same user.
    """
    valid = events.select("seq", F.lit(True).alias("valid"), "uid", "action", "ts")
    lines = log_seqs.select("seq").join(valid, "seq", "left")
    g = previous_row(
        lines,
        keys=[],
        order=["seq"],
        bucket=seq_bucket(),
        carry=["valid", "uid", "action", "ts"],
        levels=2,
    )
    g = g.where(F.col("valid")).withColumn("gap_ms", gap_ms())
    same_user = F.coalesce(F.col("prev_valid"), F.lit(False)) & (F.col("prev_uid") == F.col("uid"))
    fast = is_fast(F.col("gap_ms"), F.col("prev_action"), F.col("action"), threshold_ms, pairs)
    return g.withColumn("is_bot", F.coalesce(same_user & fast, F.lit(False)))


def rank_events(events: DataFrame, bucket_seconds: int = TIME_BUCKET_SECONDS) -> DataFrame:
    """Each event's 1-based position ``rn`` in its user's (ts, seq) order."""
    return rank_in_order(events, keys=["uid"], order=["ts", "seq"], bucket=time_bucket("ts", bucket_seconds))


def gap_threshold_counts(flagged: DataFrame, thresholds=(1000, 10_000, 60_000, 3_600_000), pairs=EXEMPT_PAIRS) -> DataFrame:
    """For each candidate threshold: gaps below it, those not exempt, and the
    users with at least one such event.

    A per-user partial aggregate first (counts and the smallest non-exempt
    gap), then a tiny global one: no distinct count over raw rows.
    """
    gaps = flagged.where(F.col("gap_ms").isNotNull())
    ex = exempt(F.col("prev_action"), F.col("action"), pairs)
    per_user = gaps.groupBy("uid").agg(
        *[F.count_if(F.col("gap_ms") < t).alias(f"p{i}") for i, t in enumerate(thresholds)],
        *[F.count_if((F.col("gap_ms") < t) & ~ex).alias(f"f{i}") for i, t in enumerate(thresholds)],
        F.min(F.when(~ex, F.col("gap_ms"))).alias("min_gap"),
    )
    totals = per_user.agg(
        *[F.sum(f"p{i}").alias(f"p{i}") for i in range(len(thresholds))],
        *[F.sum(f"f{i}").alias(f"f{i}") for i in range(len(thresholds))],
        *[F.count_if(F.col("min_gap") < t).alias(f"u{i}") for i, t in enumerate(thresholds)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(t).cast("long").alias("threshold_ms"),
                F.coalesce(F.col(f"p{i}"), F.lit(0)).cast("long").alias("pairs"),
                F.coalesce(F.col(f"f{i}"), F.lit(0)).cast("long").alias("flagged"),
                F.col(f"u{i}").cast("long").alias("users"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    return totals.select(F.inline(rows))


def gap_quantiles(flagged: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate gap quantiles per (prev_action, action) with exact counts.

    ``percentile_approx`` keeps a mergeable sketch per group, so the shuffle
    carries sketches, not gaps, and a hot pair costs no more than a rare one.
    Its rank error is at most ``1/accuracy`` of the group size.
    """
    gaps = flagged.where(F.col("gap_ms").isNotNull())
    agg = gaps.groupBy("prev_action", "action").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("gap_ms", list(quantiles), accuracy).alias("_qs"),
    )
    pairs_q = F.array(
        *[F.struct(F.lit(q).alias("q"), F.get(F.col("_qs"), i).alias("gap_ms")) for i, q in enumerate(quantiles)]
    )
    return agg.select("prev_action", "action", "n", F.inline(pairs_q)).select(
        "prev_action", "action", "q", "n", F.col("gap_ms").cast("long").alias("gap_ms")
    )


def utc_day(ts: str = "ts") -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def user_daily(flagged: DataFrame) -> DataFrame:
    """Per user and UTC day with at least one flag: event and flag counts and
    the first and last event times of that day."""
    return (
        flagged.groupBy("uid", utc_day("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if("is_bot").alias("flagged"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .where(F.col("flagged") >= 1)
    )
