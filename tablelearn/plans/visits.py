"""What visits lead to: reports on the web log with bots removed.

Bots are judged over all events (see :mod:`tablelearn.operators.bots`). The
log is parsed and judged once; the reports read the written result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.functions.tokens import segment_rows
from tablelearn.operators import bots
from tablelearn.operators.sequences import last_match
from tablelearn.plans.indexing import dictionary, document_text
from tablelearn.plans.weblog import EVENTS_SQL, events
from tablelearn.session import materialize, read_lines

#: Searched words that are sent to every task at a time.
WORDS_AT_ONCE = 2_000_000


def judged_events(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Valid events with ``is_bot``, written once."""
    return materialize(bots.flag_events(events(spark, folder)).select("seq", "uid", "ts", "action", "is_bot", *columns), "judged-events")


def campaign_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign: genuine and bot clicks, and the signups and orders that
    followed. Each is credited to its user's last genuine click before it.

    Clicks without a campaign have a row of their own.
    """
    judged = judged_events(spark, folder, "campaign")
    is_click, converts = F.col("action") == "adclick", F.col("action").isin("signup", "order")
    genuine = judged.where(~F.col("is_bot") & (is_click | converts))
    credited = last_match(genuine, ["uid"], ["ts", "seq"], bots.time_bucket(), is_click, ["campaign"], "click")
    credited = credited.where(converts & F.col("click").isNotNull()).select(F.col("click.campaign").alias("campaign"), "action", F.lit(False).alias("is_bot"))
    rows = judged.where(is_click).select("campaign", "action", "is_bot").union(credited)
    return rows.groupBy("campaign").agg(
        F.count_if(is_click & ~F.col("is_bot")).alias("clicks"),
        F.count_if("is_bot").alias("bot_clicks"),
        F.count_if(F.col("action") == "signup").alias("signups"),
        F.count_if(F.col("action") == "order").alias("orders"),
    )


def integers(json: str) -> F.Column:
    """The integers among the elements of a JSON array; null if it is none."""
    elements = F.from_json(json, "array<variant>")
    return F.transform(F.filter(elements, lambda v: F.schema_of_variant(v) == "BIGINT"), lambda v: F.variant_get(v, "$", "bigint"))


def experiment_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per experiment: visits with and without it, how many of each ended in an
    order, and the difference of the two rates.

    Each visit counts once per experiment, and once among all visits. Those
    without an experiment are what is left of all.
    """
    judged = judged_events(spark, folder, "visit_id", "experiments")
    rows = judged.where(~F.col("is_bot")).select("visit_id", "action", F.explode_outer(integers("experiments")).alias("experiment"))
    visits = rows.groupBy("visit_id").agg(F.max(F.col("action") == "order").alias("ordered"), F.collect_set("experiment").alias("experiments"))
    # The null experiment stands for all visits.
    each = visits.select("ordered", F.explode(F.array_append("experiments", F.lit(None).cast("bigint"))).alias("experiment"))
    counts = each.groupBy("experiment").agg(F.count("*").alias("visits"), F.count_if("ordered").alias("ordered_visits"))
    whole = Window.partitionBy(F.lit(0))
    others = {f"other_{c}": F.max(F.when(F.col("experiment").isNull(), F.col(c))).over(whole) - F.col(c) for c in ("visits", "ordered_visits")}
    lift = F.col("ordered_visits") / F.col("visits") - F.try_divide("other_ordered_visits", "other_visits")
    found = counts.select("*", *[c.alias(name) for name, c in others.items()]).where("experiment is not null")
    return found.withColumn("lift", lift)


def search_coverage(spark: SparkSession, folder: str, words_at_once: int = WORDS_AT_ONCE) -> DataFrame:
    """Per word that users search for: its searches, and the rows of the wide table that contain it.

    The searched words go to the table, up to ``words_at_once`` per pass, so
    words that nobody searches for never leave their task.
    """
    words = dictionary(spark, folder)
    queries = events(spark, folder).where("action = 'search' and query is not null").select("seq", "query")
    asked = segment_rows(queries, ["seq"], F.col("query"), words).select(F.explode(F.array_distinct("tokens")).alias("token"))
    asked = materialize(asked.groupBy("token").agg(F.count("*").alias("searches")), "searched-words")
    passes = max(1, -(-asked.count() // words_at_once))
    rows = segment_rows(read_lines(spark, folder, "wide_rows"), ["row_key"], document_text(), words).select(F.array_distinct("tokens").alias("tokens"))
    if passes > 1:
        rows = materialize(rows, "table-words")
    rows, found = rows.select(F.explode("tokens").alias("token")), None
    for i in range(passes):
        part = asked.select("token").where(F.pmod(F.xxhash64("token"), F.lit(passes)) == i)
        hits = rows.join(F.broadcast(part), "token", "left_semi")
        found = hits if found is None else found.union(hits)
    found = found.groupBy("token").agg(F.count("*").alias("documents"))
    return asked.join(found, "token", "left").select("token", "searches", F.coalesce("documents", F.lit(0)).alias("documents"))


# --- The results stated in SQL (DuckDB dialect) ---------------------------

CAMPAIGN_CONVERSIONS_SQL = f"""WITH {EVENTS_SQL},
judged AS (SELECT ev.*, fl.is_bot FROM ev JOIN fl USING (seq)),
credit AS (
  SELECT action, last_value(CASE WHEN action = 'adclick' THEN seq END IGNORE NULLS) OVER (
           PARTITION BY uid ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS click
  FROM judged WHERE NOT is_bot
),
results AS (
  SELECT click, count(*) FILTER (WHERE action = 'signup') AS signups, count(*) FILTER (WHERE action = 'order') AS orders
  FROM credit WHERE click IS NOT NULL GROUP BY click
)
SELECT campaign, count(*) FILTER (WHERE NOT is_bot) AS clicks, count(*) FILTER (WHERE is_bot) AS bot_clicks,
       coalesce(sum(signups), 0)::BIGINT AS signups, coalesce(sum(orders), 0)::BIGINT AS orders
FROM judged LEFT JOIN results ON click = seq WHERE action = 'adclick' GROUP BY campaign"""

EXPERIMENT_OUTCOMES_SQL = f"""WITH {EVENTS_SQL},
judged AS (SELECT ev.* FROM ev JOIN fl USING (seq) WHERE NOT is_bot),
visits AS (SELECT visit_id, bool_or(action = 'order') AS ordered FROM judged GROUP BY visit_id),
elements AS (
  SELECT visit_id, unnest(json_extract(CASE WHEN json_type(experiments) = 'ARRAY' THEN experiments ELSE '[]' END, '$[*]')) AS e
  FROM judged
),
held AS (SELECT DISTINCT visit_id, CAST(e AS BIGINT) AS experiment FROM elements WHERE json_type(e) IN ('BIGINT', 'UBIGINT')),
counts AS (
  SELECT experiment, count(*) AS visits, count(*) FILTER (WHERE ordered) AS ordered_visits
  FROM held JOIN visits USING (visit_id) GROUP BY experiment
),
whole AS (
  SELECT c.*, (SELECT count(*) FROM visits) - visits AS other_visits,
         (SELECT count(*) FILTER (WHERE ordered) FROM visits) - ordered_visits AS other_ordered_visits
  FROM counts c
)
SELECT *, ordered_visits / visits - CASE WHEN other_visits > 0 THEN other_ordered_visits / other_visits END AS lift FROM whole"""
