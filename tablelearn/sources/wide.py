"""Reader for a snapshot of a wide-column table.

A row is ``(row_key, cells)`` where each cell is ``(family, qualifier, ts,
value)`` and a ``(family, qualifier)`` may hold several versions. The current
version is the one with the latest ``ts``; on a tie, the greater value in
binary order.

Row keys are unique, so every step here works inside one row with array
functions: no shuffle is needed, however many rows the table has.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _same_cell(a: Column, b: Column) -> Column:
    return a["family"].eqNullSafe(b["family"]) & a["qualifier"].eqNullSafe(b["qualifier"])


def current_cells(cells: Column) -> Column:
    """The current version of each (family, qualifier), in (family, qualifier)
    order, with ``versions`` = how many cells share that name."""
    sorted_cells = F.array_sort(
        F.transform(
            cells,
            lambda c: F.struct(
                c["family"].alias("family"),
                c["qualifier"].alias("qualifier"),
                c["ts"].alias("ts"),
                c["value"].alias("value"),
            ),
        )
    )
    return _bind(sorted_cells, _newest_of_runs)


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _newest_of_runs(cells: Column) -> Column:
    """After an ascending sort the last cell of each name's run is the current
    one, and the distance to the run before counts its versions."""

    def ends_run(i: Column) -> Column:
        return (i == F.size(cells) - 1) | ~_same_cell(F.get(cells, i), F.get(cells, i + 1))

    def newest(ends: Column) -> Column:
        return F.transform(
            ends,
            lambda end, k: F.struct(
                F.get(cells, end)["family"].alias("family"),
                F.get(cells, end)["qualifier"].alias("qualifier"),
                F.get(cells, end)["ts"].alias("ts"),
                F.get(cells, end)["value"].alias("value"),
                (end - F.coalesce(F.get(ends, k - 1), F.lit(-1))).alias("versions"),
            ),
        )

    return _bind(F.filter(F.transform(cells, lambda c, i: i), ends_run), newest)


def cell_periods(cells: Column) -> Column:
    """From when to when each version in the row was the current one.

    A version is current from its ``ts`` until the next one's. Cells that are
    null or have a null field are left out, and so are versions that another
    of the same ``ts`` replaces at once.
    """
    fields = ("family", "qualifier", "ts", "value")
    known = F.filter(cells, lambda c: reduce(and_, (c[f].isNotNull() for f in fields)))
    versions = F.array_sort(F.array_distinct(F.transform(known, lambda c: F.struct(*[c[f].alias(f) for f in fields]))))

    def periods(found: Column) -> Column:
        def period(c: Column, i: Column) -> Column:
            later = F.get(found, i + 1)
            end = F.when(_same_cell(c, later), later["ts"])
            return F.struct(c["family"].alias("family"), c["qualifier"].alias("qualifier"), c["ts"].alias("valid_from"), end.alias("valid_to"), c["value"].alias("value"))

        return F.filter(F.transform(found, period), lambda p: p["valid_to"].isNull() | (p["valid_to"] > p["valid_from"]))

    return _bind(versions, periods)


def scan_current_cells(rows: DataFrame) -> DataFrame:
    """One row per (row_key, family, qualifier) with its current ts and value."""
    cells = rows.select("row_key", current_cells(F.col("cells")).alias("_cells"))
    # The outer generator stops Spark from copying the cell expression into an
    # inferred ``size(...) > 0`` filter below the projection.
    return cells.select("row_key", F.inline_outer("_cells")).where(F.col("versions").isNotNull()).select(
        "row_key", "family", "qualifier", "ts", "value", F.col("versions").cast("int").alias("versions")
    )


def family_values(cells: Column, family: str = "f") -> Column:
    """Current values of one family's cells, ordered by qualifier."""
    fam = F.filter(cells, lambda c: c["family"] == F.lit(family))
    return F.transform(current_cells(fam), lambda c: c["value"])


def extract_family(rows: DataFrame, family: str = "f") -> DataFrame:
    """One row per row key: the multi-valued field of the family's values."""
    return rows.select("row_key", family_values(F.col("cells"), family).alias(family))
