"""When each value of a wide-column table was current.

The table is a snapshot with a log of later changes (see
:mod:`tablelearn.operators.upsert`). A version lives from when it was written
until a delete of its row removes it; of a cell's live versions the one with the
latest ``ts`` is current, on a tie the one with the greater value.

A delete that removes the current version also removes every older one. So a
version that a newer one has covered never comes back, and each version is
current during one period at most: from when it was written until a newer one or
a delete. And the current version is the one that lives longest among all
written before, which a running maximum finds.

Rows without changes are worked out inside the row. The others are windowed by
hours, so one row that changes all the time is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.sequences import last_match, previous_row, total_before
from tablelearn.operators.upsert import dedupe_changes
from tablelearn.sources.wide import cell_periods

#: Microseconds per window bucket.
HOUR = 3_600_000_000
#: After every time and change; its complement is before all of them.
NEVER = (1 << 63) - 1
CELL = ["row_key", "family", "qualifier"]
PERIOD_COLUMNS = [*CELL, "valid_from", "valid_to", "value"]


def _point(at: Column, change: Column) -> Column:
    """A place in the order in which changes take effect."""
    return F.struct(at.alias("at"), change.alias("change"))


def _hour(column: str) -> Column:
    return F.floor(F.col(column) / HOUR)


def written_versions(rows: DataFrame, puts: DataFrame) -> DataFrame:
    """(row_key, family, qualifier, ts, value, at, change): every version and when it was written.

    Those of the snapshot are there from their own ``ts`` on, before any change of that time.
    """
    old = rows.select("row_key", F.explode("cells").alias("c"), F.unix_micros("c.ts").alias("at"), F.lit(~NEVER).alias("change"))
    new = puts.select("row_key", F.explode("cells").alias("c"), F.unix_micros("ts").alias("at"), F.col("change_id").alias("change"))
    found = old.unionByName(new).select("row_key", "c.family", "c.qualifier", F.unix_micros("c.ts").alias("ts"), "c.value", "at", "change")
    return found.dropna()


def with_removal(versions: DataFrame, deletes: DataFrame) -> DataFrame:
    """Append ``end``: the first delete that removes the version, or a point after all changes.

    That is the first one after it was written whose time reaches the version's ``ts``.
    """
    ts, at = F.col("ts"), F.col("at")
    start = F.when(ts > at, _point(ts, F.lit(~NEVER))).otherwise(_point(at, F.col("change")))
    waiting = versions.withColumn("_start", start).withColumn("_delete", F.lit(False))
    marks = deletes.select("row_key", _point(F.unix_micros("ts"), F.col("change_id")).alias("_start"), F.lit(True).alias("_delete"))
    # Complements turn the order round, so the next delete is the last one before.
    both = waiting.unionByName(marks, allowMissingColumns=True).withColumns({"_at": F.bitwise_not("_start.at"), "_change": F.bitwise_not("_start.change")})
    found = last_match(both, ["row_key"], ["_at", "_change"], _hour("_at"), F.col("_delete"), ["_start"], "_end").where(~F.col("_delete"))
    return found.select(*versions.columns, F.coalesce("_end._start", _point(F.lit(NEVER), F.lit(NEVER))).alias("end"))


def changed_periods(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """The periods of all cells of ``rows`` and ``changes``, which hold each change once."""
    versions = with_removal(written_versions(rows, changes.where("op = 'put'")), changes.where("op = 'delete'"))
    rank = F.struct("end", "ts", "value")
    seen = total_before(versions, CELL, ["at", "change", "ts", "value"], _hour("at"), rank, "current", F.max, F.greatest)
    newer = F.struct("current.ts", "current.value") < F.struct("ts", "value")
    takes_over = seen.where(F.col("current").isNull() | (F.col("current.end") < _point(F.col("at"), F.col("change"))) | newer)
    # What takes over last at one time is current after it.
    last = takes_over.groupBy(*CELL, "at").agg(F.max(F.struct("change", "ts", "value", "end")).alias("v"))
    last = last.select(*CELL, "at", "v.value", F.col("v.end.at").alias("removed"), F.bitwise_not("at").alias("_at"))
    followed = previous_row(last, CELL, ["_at"], _hour("_at"), ["at"], "next_")
    until = F.least("next_at", "removed")
    return followed.where(until > F.col("at")).select(
        *CELL, F.timestamp_micros("at").alias("valid_from"), F.when(until < NEVER, F.timestamp_micros(until)).alias("valid_to"), "value"
    )


def cell_history(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """(row_key, family, qualifier, valid_from, valid_to, value): one row per
    period in which one version of a cell was current.

    ``valid_to`` is exclusive, and null while the version is still current.
    Row keys of ``rows`` are unique. A change that was delivered again counts
    once; cells that are null or have a null field are ignored.
    """
    changes = dedupe_changes(changes)
    keys = changes.select("row_key").distinct()
    still = rows.join(keys, "row_key", "left_anti").select("row_key", F.inline_outer(cell_periods(F.col("cells")))).where("valid_from is not null")
    return still.select(*PERIOD_COLUMNS).unionByName(changed_periods(rows.join(keys, "row_key", "left_semi"), changes))
