"""Reproducible splits and samples keyed on a row id.

Membership is a pure function of (seed, key), so it does not change with
partitioning, task retries or row order, and it is a plain filter that Spark
can push next to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.hashing import sample_draw, split_draw

DEFAULT_SEED = 11


def with_split(df: DataFrame, key: str = "line_no", fraction: float = 0.8, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``split`` = 'train' when the key's draw is below ``fraction``."""
    u = split_draw(seed, F.col(key))
    return df.withColumn("split", F.when(u < fraction, F.lit("train")).otherwise(F.lit("test")))


def split_draws(df: DataFrame, key: str = "line_no", fraction: float = 0.8, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each key with its draw ``u`` and split."""
    u = split_draw(seed, F.col(key))
    return df.select(
        key, u.alias("u"), F.when(u < fraction, F.lit("train")).otherwise(F.lit("test")).alias("split")
    )


def train_rows(df: DataFrame, key: str = "line_no", fraction: float = 0.8, seed: int = DEFAULT_SEED) -> DataFrame:
    return df.where(split_draw(seed, F.col(key)) < fraction)


def test_rows(df: DataFrame, key: str = "line_no", fraction: float = 0.8, seed: int = DEFAULT_SEED) -> DataFrame:
    return df.where(split_draw(seed, F.col(key)) >= fraction)


def bernoulli_sample(df: DataFrame, fraction: float, key: str = "line_no", seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return df.where(sample_draw(seed, F.col(key)) < fraction)
