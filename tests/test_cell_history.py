"""Periods of cells, against the table's state replayed at every moment."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tablelearn.operators.cell_history import cell_history
from tablelearn.plans import indexing

START = datetime(2026, 1, 1, tzinfo=timezone.utc)
CELLS = "array<struct<family string, qualifier string, ts timestamp, value string>>"


def state_at(rows, changes, t):
    """Every cell's current (ts, value) at ``t``, by replaying the changes."""
    table = {key: [c for c in cells if c and None not in c and c[2] <= t] for key, cells in rows}
    seen = []
    for _, key, op, ts, cells in sorted(changes):
        if (key, op, ts, cells) not in [s[1:] for s in seen]:
            seen.append((_, key, op, ts, cells))
    for _, key, op, ts, cells in sorted(seen, key=lambda c: (c[3], c[0])):
        if ts > t:
            continue
        if op == "put":
            table.setdefault(key, []).extend(c for c in cells if c and None not in c)
        else:
            table[key] = [c for c in table.get(key, []) if c[2] > ts]
    current = {}
    for key, cells in table.items():
        for family, qualifier, ts, value in cells:
            name = (key, family, qualifier)
            current[name] = max(current.get(name, (ts, value)), (ts, value))
    return current


@pytest.mark.parametrize("seed", range(4))
def test_equals_replay(spark, seed):
    draw = random.Random(seed)
    times = [START + timedelta(minutes=35 * i) for i in range(12)]

    def cells():
        found = [(draw.choice("fg"), draw.choice("qr"), draw.choice(times), draw.choice("abc")) for _ in range(draw.randrange(4))]
        return found + draw.choice([[], [], [None], [("f", "q", None, "a")], [("f", None, times[0], "a")]])

    rows = [(key, cells() + cells()) for key in "klmn"]
    changes = [(i, draw.choice("kloo"), draw.choice(["put", "put", "delete"]), draw.choice(times), cells()) for i in range(25)]
    changes = [c if c[2] == "put" else (*c[:4], []) for c in changes]
    changes += [(100 + i, *c[1:]) for i, c in enumerate(changes[:5])]
    found = cell_history(spark.createDataFrame(rows, f"row_key string, cells {CELLS}"), spark.createDataFrame(changes, f"change_id long, row_key string, op string, ts timestamp, cells {CELLS}"))
    micros = found.select("row_key", "family", "qualifier", F.unix_micros("valid_from").alias("a"), F.unix_micros("valid_to").alias("b"), "value").collect()
    assert all(r.b is None or r.a < r.b for r in micros)
    for t in times:
        now = int(t.timestamp()) * 1_000_000
        held = [((r.row_key, r.family, r.qualifier), r.value) for r in micros if r.a <= now and (r.b is None or now < r.b)]
        assert len(held) == len(dict(held))
        assert dict(held) == {name: value for name, (_, value) in state_at(rows, changes, t).items()}


def test_last_periods_are_the_edited_table(spark, sf01):
    from tablelearn.operators.upsert import apply_changes
    from tablelearn.session import read_table
    from tablelearn.sources.wide import scan_current_cells

    edited = scan_current_cells(apply_changes(read_table(spark, sf01, "wide_rows"), read_table(spark, sf01, "wide_changes")))
    names = ["row_key", "family", "qualifier", "value"]
    expected = sorted(map(tuple, edited.dropna(subset=names).select(names).collect()))
    found = indexing.cell_history(spark, sf01).where("valid_to is null").select(names)
    assert expected and sorted(map(tuple, found.collect())) == expected
