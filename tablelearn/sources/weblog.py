"""Reader for a JSON-lines web log.

Each valid line is one JSON object with string fields ``visit_id``, ``uid``,
``tstamp``, ``action``, an ``experiments`` value and optional ``campaign`` and
``query``. Parsing uses ``from_json`` with a fixed schema; a number or array
in a string field keeps its JSON text without white space, digits as written
(``7.10``, ``1e2``). Times must be written exactly
``yyyy-MM-dd HH:mm:ss`` and are read as UTC whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.functions.text import trim_ws
from tablelearn.session import evaluate_once

REQUIRED_FIELDS = ["visit_id", "uid", "tstamp", "experiments", "action"]
OPTIONAL_FIELDS = ["campaign", "query"]
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

EVENT_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in REQUIRED_FIELDS + OPTIONAL_FIELDS])
# The line is wrapped in brackets and read as an array: a second object or
# trailing text then shows up as a parse failure or a second element.
_WRAPPED_SCHEMA = T.ArrayType(EVENT_SCHEMA)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The parser rewrites fractions, exponents and -0. Such numbers are turned into
# strings that begin with the control character U+0001, and back after parsing.
# Where a text has that character itself, it is doubled in between.
_VALUE_ENDS = r"(?=\s*+[,\]}])"
_PLAIN_PART = rf"""[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+"|(?:-?[1-9][0-9]*+|0){_VALUE_ENDS}"""
_REWRITTEN_NUMBER = rf"(?s)\G((?:{_PLAIN_PART})*+)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?){_VALUE_ENDS}"
_OWN_MARK = r"(?<!\\)((?:\\\\)*+)\\u0001"
_MARKS = r'\x01(\x01?)|"\\u0001([-+.0-9eE]++)"|\\u0001(\\u0001)'


def protect_numbers(json: Column) -> Column:
    """JSON text in which every number that parsing would rewrite is a marked string."""
    json = F.when(json.contains("\\u0001"), F.regexp_replace(json, _OWN_MARK, r"$1\\u0001\\u0001")).otherwise(json)
    return F.regexp_replace(json, _REWRITTEN_NUMBER, r'$1"\\u0001$2"')


def number_text(value: Column) -> Column:
    """A parsed string field with its marked numbers as they were written."""
    return F.when(value.contains("\x01") | value.contains("\\u0001"), F.regexp_replace(value, _MARKS, "$1$2$3")).otherwise(value)


def parse_utc_time(c) -> "F.Column":
    """Strict 'yyyy-MM-dd HH:mm:ss' in UTC; anything else (Feb 30, unpadded,
    fractions, 'T...Z') is null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(
        c.rlike(TIME_PATTERN),
        F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
    )


def parse_event_lines(log: DataFrame) -> DataFrame:
    """Typed events with a ``reason`` column: null, ``not_json``,
    ``missing_field`` or ``bad_time``. The raw line is kept untrimmed."""
    t = trim_ws("line")
    wrapped = F.from_json(F.concat(F.lit("["), protect_numbers(t), F.lit("]")), _WRAPPED_SCHEMA, _STRICT_JSON)
    p = log.select("seq", "line", t.alias("_t"), wrapped.alias("_arr"))
    obj = F.get(F.col("_arr"), 0)
    is_object = (
        F.col("_t").startswith("{")
        & F.col("_t").endswith("}")
        & (F.coalesce(F.size("_arr"), F.lit(0)) == 1)
        & obj.isNotNull()
    )
    fields = F.struct(*[number_text(obj[name]).alias(name) for name in REQUIRED_FIELDS + OPTIONAL_FIELDS])
    p = p.select("seq", "line", "_t", is_object.alias("_ok"), fields.alias("j"))
    missing = F.lit(False)
    for name in REQUIRED_FIELDS:
        missing = missing | F.col("j")[name].isNull()
    # A malformed value reads as null, so the line is looked at again where a field is null.
    doubtful = missing
    for name in OPTIONAL_FIELDS:
        doubtful = doubtful | (F.col("j")[name].isNull() & F.col("_t").contains(f'"{name}"'))
    ts = parse_utc_time(F.col("j")["tstamp"])
    reason = (
        F.when(~F.col("_ok"), F.lit("not_json"))
        .when(doubtful & F.json_object_keys("_t").isNull(), F.lit("not_json"))
        .when(missing, F.lit("missing_field"))
        .when(ts.isNull(), F.lit("bad_time"))
        .otherwise(F.lit(None).cast("string"))
    )
    return evaluate_once(p.select(
        "seq",
        F.col("j.visit_id").alias("visit_id"),
        F.col("j.uid").alias("uid"),
        F.col("j.campaign").alias("campaign"),
        ts.alias("ts"),
        F.col("j.experiments").alias("experiments"),
        F.col("j.action").alias("action"),
        F.col("j.query").alias("query"),
        "line",
        reason.alias("reason"),
    ))


def valid_events(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).drop("reason")


def rejected_events(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("seq", "reason", "line")
