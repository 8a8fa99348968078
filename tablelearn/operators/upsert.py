"""Applying a change log to a wide-column table, and the index built on it.

Changes are ``(change_id, row_key, op, ts, cells)`` with ``op`` 'put' (add
the cells as new versions) or 'delete' (remove the row and every cell with
``ts <=`` the delete's ts). Per row key they take effect in (ts, change_id)
order, whatever order they arrive in. A redelivered change (same row key,
op, ts and cells under a new id) changes nothing: it is folded into the
first copy.

Only the last delete of a key matters: a cell survives unless some delete
comes after the change that wrote it and has ``ts >=`` the cell's ts, and
the last delete (greatest (ts, change_id)) has both the greatest ts and
the latest position. So each key needs one aggregate, not a replay.

Everything is keyed by row key: rows are rebuilt only for keys that have
changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_changes(changes: DataFrame) -> DataFrame:
    """One row per distinct change, under the id of its first delivery."""
    return changes.groupBy("row_key", "op", "ts", "cells").agg(F.min("change_id").alias("change_id"))


def edited_rows(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """``(row_key, cells)`` after the changes, for every key that has any.

    Keys whose cells all disappear keep a row with an empty cell array.
    """
    ch = dedupe_changes(changes)
    last_delete = (
        ch.where(F.col("op") == "delete")
        .groupBy("row_key")
        .agg(F.max(F.struct("ts", "change_id")).alias("d"))
    )
    keys = ch.select("row_key").distinct()
    # Snapshot cells of changed keys; they precede every change.
    snap = rows.join(keys, "row_key", "left_semi").select(
        "row_key", F.explode("cells").alias("c"), F.lit(None).cast("struct<ts:timestamp,change_id:bigint>").alias("o")
    )
    puts = ch.where(F.col("op") == "put").select(
        "row_key", F.explode("cells").alias("c"), F.struct("ts", "change_id").alias("o")
    )
    cells = snap.unionByName(puts).join(last_delete, "row_key", "left")
    removed = F.col("d").isNotNull() & (F.col("d.ts") >= F.col("c.ts")) & (
        F.col("o").isNull() | (F.col("d") > F.col("o"))
    )
    kept = cells.where(~F.coalesce(removed, F.lit(False))).groupBy("row_key").agg(F.collect_list("c").alias("cells"))
    return keys.join(kept, "row_key", "left").select(
        "row_key", F.coalesce("cells", F.array().cast(rows.schema["cells"].dataType)).alias("cells")
    )


def apply_changes(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """The whole edited table: unchanged rows as they were, changed rows rebuilt."""
    changed = edited_rows(rows, changes)
    untouched = rows.join(changed.select("row_key"), "row_key", "left_anti")
    return untouched.unionByName(changed)
