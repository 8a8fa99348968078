"""Reproducible pseudo-random numbers from a seed and a row key.

A row's draw depends only on its key, never on partitioning or row order, so a
split or sample is the same on one core or a thousand executors, and on a
retried task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def keyed_hex(salt: str, key: Column) -> Column:
    """md5 hex digest of ``salt || key`` with the key written as decimal text."""
    return F.md5(F.concat(F.lit(salt), key.cast("string")))


def unit_draw(salt: str, key: Column) -> Column:
    """A number in [0, 1): the first 8 hex digits of the digest over 2^32."""
    return F.conv(F.substring(keyed_hex(salt, key), 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def split_draw(seed: int, key: Column) -> Column:
    """Draw used by train/test splits: md5('<seed>:<key>')."""
    return unit_draw(f"{seed}:", key)


def sample_draw(seed: int, key: Column) -> Column:
    """Draw used by samples: md5('sample:<seed>:<key>').

    The salt differs from the split's, so a small sample is not drawn almost
    entirely from the training rows.
    """
    return unit_draw(f"sample:{seed}:", key)
