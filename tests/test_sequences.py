"""The bucketed predecessor and rank equal a plain per-key window."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablelearn.operators.sequences import previous_row, rank_in_order


def _events(spark, seed):
    rng = random.Random(seed)
    rows = []
    for seq in range(400):
        # One user holds most rows, as a bot would; times repeat and arrive out of order.
        uid = "hot" if rng.random() < 0.6 else f"u{rng.randrange(8)}"
        rows.append((seq, uid, rng.randrange(0, 5000), rng.choice(["a", "b", "c"])))
    return spark.createDataFrame(rows, "seq bigint, uid string, t bigint, action string")


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("width", [1, 7, 100, 10_000])
def test_previous_row_matches_plain_window(spark, seed, width):
    df = _events(spark, seed)
    got = previous_row(df, ["uid"], ["t", "seq"], F.floor(F.col("t") / width), ["action", "t"])
    w = Window.partitionBy("uid").orderBy("t", "seq")
    want = df.select("*", F.lag("action").over(w).alias("prev_action"), F.lag("t").over(w).alias("prev_t"))
    cols = ["seq", "uid", "t", "action", "prev_action", "prev_t"]
    assert got.select(cols).exceptAll(want.select(cols)).count() == 0
    assert want.select(cols).exceptAll(got.select(cols)).count() == 0


@pytest.mark.parametrize("width", [1, 50, 10_000])
def test_rank_matches_row_number(spark, width):
    df = _events(spark, 3)
    got = rank_in_order(df, ["uid"], ["t", "seq"], F.floor(F.col("t") / width))
    want = df.select("*", F.row_number().over(Window.partitionBy("uid").orderBy("t", "seq")).cast("long").alias("rn"))
    assert got.exceptAll(want.select(got.columns)).count() == 0


def test_global_order_without_keys(spark):
    df = _events(spark, 4)
    got = previous_row(df, [], ["seq"], F.floor(F.col("seq") / 16), ["uid"])
    want = df.select("*", F.lag("uid").over(Window.orderBy("seq")).alias("prev_uid"))
    assert got.exceptAll(want.select(got.columns)).count() == 0


@pytest.mark.parametrize("levels", [2, 3])
def test_blocks_linked_in_levels(spark, monkeypatch, levels):
    monkeypatch.setattr("tablelearn.operators.sequences.LEVEL_WIDTH", 4)
    df = _events(spark, 5).where("seq % 7 != 3 and (seq < 100 or seq > 180)")
    for keys in ([], ["uid"]):
        got = previous_row(df, keys, ["seq"], F.floor(F.col("seq") / 8), ["uid", "t"], levels=levels)
        w = Window.partitionBy(*keys).orderBy("seq")
        want = df.select("*", F.lag("uid").over(w).alias("prev_uid"), F.lag("t").over(w).alias("prev_t"))
        assert got.exceptAll(want.select(got.columns)).count() == 0 and got.count() == df.count()
