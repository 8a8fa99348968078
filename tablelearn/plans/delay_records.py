"""Recent delays of a flight's carrier and airports, as further features.

What counts is what was known before the day of the flight. Flights are first
added up per code and day, which leaves a small table however many there are;
the sums over past days are taken there and looked up by each flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.plans.flight_bayes import FLIGHT_FIELDS_SQL
from tablelearn.plans.flight_trees import HISTORY_ROWS_SQL, PARSE_FLIGHT_SCHEDULE_SQL
from tablelearn.session import materialize, read_lines
from tablelearn.sources.flights import parse_history_lines, parse_schedule_lines, valid_rows
from tablelearn.sources.sinks import save_rejects

#: Days before a flight that count.
DAYS = 90
#: Where a flight's features hold each code.
CODES = {"carrier": 6, "origin": 7, "dest": 8}


def with_date(parsed: DataFrame) -> DataFrame:
    """Append ``day``, the date in features 0 to 2 as a day number. Rows without
    a real date get the reason ``bad_date``."""
    parts = [F.get("features", i) for i in range(3)]
    whole = F.forall(F.slice("features", 1, 3), lambda v: (v == F.floor(v)) & v.between(1, 9999))
    date = F.when(whole, F.format_string("%04d-%02d-%02d", *[F.when(whole, p).cast("int") for p in parts]).try_cast("date"))
    dated = parsed.withColumn("day", F.unix_date(date))
    return dated.withColumn("reason", F.coalesce("reason", F.when(F.col("day").isNull(), F.lit("bad_date"))))


def past_records(flights: DataFrame, days: int = DAYS) -> DataFrame:
    """(field, code, day, flights, delayed): for every code and day that
    ``flights`` has, its past flights of the ``days`` before, and those delayed.

    A flight whose ``delayed`` is null is yet to come and counts for no other.
    """
    codes = F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).alias("code")) for name in CODES])
    daily = flights.select("day", "delayed", F.inline(codes)).groupBy("field", "code", "day")
    daily = daily.agg(F.count("delayed").alias("n"), F.count_if("delayed").alias("late"))
    before = Window.partitionBy("field", "code").orderBy("day").rangeBetween(-days, -1)
    return daily.select("field", "code", "day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("flights"), F.sum("late").over(before).alias("delayed"))


def delay_recent_record(spark: SparkSession, folder: str, history_rejects_path: str | None = None, schedule_rejects_path: str | None = None) -> DataFrame:
    """For every past and scheduled flight: how many flights its carrier, origin
    and destination had in the 90 days before, and the delayed share of them.

    Flights of the same day or later change nothing. Rejected lines are saved.
    """
    history = save_rejects(with_date(parse_history_lines(read_lines(spark, folder, "flight_history"))), "dated-history", history_rejects_path)
    schedule = save_rejects(with_date(parse_schedule_lines(read_lines(spark, folder, "flight_schedule"))), "dated-schedule", schedule_rejects_path)
    codes = [F.get("features", i).alias(name) for name, i in CODES.items()]
    past = valid_rows(history).select(F.lit("history").alias("source"), "line_no", "day", *codes, (F.col("label") == 1).alias("delayed"))
    planned = valid_rows(schedule).select(F.lit("schedule").alias("source"), "line_no", "day", *codes, F.lit(None).cast("boolean").alias("delayed"))
    flights = past.unionByName(planned)
    records = materialize(past_records(flights), "past-records")
    found = flights.drop("delayed")
    for name in CODES:
        share = F.when(F.col("flights") > 0, F.col("delayed") / F.col("flights"))
        record = records.where(F.col("field") == name).select(F.col("code").alias(name), "day", F.col("flights").alias(f"{name}_flights"), share.alias(f"{name}_delayed"))
        found = found.join(record, [name, "day"])
    return found.select("source", "line_no", *[f"{name}_{what}" for name in CODES for what in ("flights", "delayed")])


# --- The result stated in SQL (DuckDB dialect) ----------------------------

_DAY = "TRY_CAST(format('{:04d}-{:02d}-{:02d}', features[1]::INTEGER, features[2]::INTEGER, features[3]::INTEGER) AS DATE)"


def _record_sql(name: str, field: int) -> str:
    past = f"FROM past WHERE past.features[{field}] = f.features[{field}] AND past.day BETWEEN f.day - {DAYS} AND f.day - 1"
    return f"(SELECT count(*) {past}) AS {name}_flights, (SELECT avg((label = 1)::INTEGER) {past}) AS {name}_delayed"


DELAY_RECENT_RECORD_SQL = f"""WITH {FLIGHT_FIELDS_SQL},{HISTORY_ROWS_SQL},
past AS (SELECT 'history' AS source, line_no, features, label, {_DAY} AS day FROM hv WHERE {_DAY} IS NOT NULL),
planned AS (SELECT 'schedule' AS source, line_no, features, {_DAY} AS day FROM ({PARSE_FLIGHT_SCHEDULE_SQL}) WHERE {_DAY} IS NOT NULL),
flights AS (SELECT source, line_no, features, day FROM past UNION ALL SELECT * FROM planned)
SELECT source, line_no, {", ".join(_record_sql(name, i + 1) for name, i in CODES.items())} FROM flights f"""
