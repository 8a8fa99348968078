"""Predecessor and rank within ordered groups, safe against hot keys.

``lag(...) OVER (PARTITION BY key ORDER BY ...)`` sends every row of a key to
one task. A single bot user can write a large share of a log, so that task
would hold a large share of the data. Here rows are windowed by
(key, bucket), where ``bucket`` is a coarse, monotone function of the order
(an hour of event time, or a block of sequence numbers). The first row of
each (key, bucket) then takes its predecessor from the last row of the
nearest earlier bucket of the same key, found in a summary with one row per
(key, bucket). The summary is small, and its own window is per key over
bucket numbers only.

The result equals the plain window exactly; only the partitioning differs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Buckets of one level that the next level's buckets hold.
LEVEL_WIDTH = 1 << 16


def previous_row(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    carry: list[str],
    prefix: str = "prev_",
    levels: int = 1,
) -> DataFrame:
    """Append ``prefix + c`` for each column in ``carry``: its value on the
    previous row of the same ``keys`` in ``order`` (null for the first row).

    ``bucket`` must not decrease along ``order`` within a key. With more than
    one of ``levels``, the buckets' last rows are themselves linked in buckets
    of ``LEVEL_WIDTH``, so no task holds all of a key's buckets.
    """
    b, first, last, carried = (f"_{name}{levels}" for name in ("bucket", "first", "last", "carried"))
    rows = df.withColumn(b, bucket)
    inner = Window.partitionBy(*keys, b).orderBy(*order)
    lagged = rows.select(
        "*",
        (F.row_number().over(inner) == 1).alias(first),
        *[F.lag(c).over(inner).alias(prefix + c) for c in carry],
    )

    # Last row of every (key, bucket), then the previous bucket's last row.
    order_struct = F.struct(*[F.col(c) for c in order])
    ends = rows.groupBy(*keys, b).agg(F.max_by(F.struct(*[F.col(c) for c in carry]), order_struct).alias(last))
    if levels > 1:
        linked = previous_row(ends, keys, [b], F.floor(F.col(b) / LEVEL_WIDTH), [last], "_before", levels - 1)
        ends = linked.select(*keys, b, F.col(f"_before{last}").alias(carried))
    else:
        ends = ends.select(*keys, b, F.lag(last).over(Window.partitionBy(*keys).orderBy(b)).alias(carried))

    joined = lagged.join(ends, on=[*keys, b], how="left")
    fixed = {prefix + c: F.when(F.col(first), F.col(carried)[c]).otherwise(F.col(prefix + c)) for c in carry}
    return joined.select(*[fixed.get(c, F.col(c)).alias(c) for c in lagged.columns if c not in (first, b)])


def last_match(df: DataFrame, keys: list[str], order: list[str], bucket: Column, condition: Column, carry: list[str], name: str) -> DataFrame:
    """Append ``name``: a struct of ``carry`` from the nearest earlier row of
    the same ``keys`` that meets ``condition``, however far back, or null.

    Like :func:`previous_row`, it looks within (key, bucket) first, and then at
    the last match of each earlier bucket.
    """
    rows = df.withColumn("_bucket", bucket).withColumn("_match", F.when(condition, F.struct(*carry)))
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    near = rows.select("*", F.last("_match", ignorenulls=True).over(inner).alias(name))
    last = rows.groupBy(*keys, "_bucket").agg(F.max_by("_match", F.when(condition, F.struct(*order))).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(*keys, "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    return near.join(carried, [*keys, "_bucket"], "left").select(*df.columns, F.coalesce(name, "_carried").alias(name))


def total_before(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    value: Column,
    name: str,
    total: Callable[[Column | str], Column] = F.sum,
    merge: Callable[[Column, Column], Column] = lambda a, b: a + b,
) -> DataFrame:
    """Append ``name``: the total of ``value`` over all earlier rows of the same
    ``keys``, or null if there are none.

    ``total`` may be any aggregate whose parts ``merge`` puts together, such as
    ``F.max`` with ``F.greatest``. Rows are totalled within (key, bucket), and
    earlier buckets are added as a whole.
    """
    rows = df.withColumn("_bucket", bucket).withColumn("_value", value)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    near = rows.select("*", total("_value").over(inner).alias("_near"))
    parts = rows.groupBy(*keys, "_bucket").agg(total("_value").alias("_part"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*keys, "_bucket", total("_part").over(earlier).alias("_far"))
    both = F.coalesce(F.when(F.col("_near").isNotNull() & F.col("_far").isNotNull(), merge(F.col("_near"), F.col("_far"))), "_near", "_far")
    return near.join(parts, [*keys, "_bucket"], "left").select(*df.columns, both.alias(name))


def rank_in_order(df: DataFrame, keys: list[str], order: list[str], bucket: Column, name: str = "rn") -> DataFrame:
    """Append ``name``: the 1-based position of each row within its key,
    counted as rank within (key, bucket) plus the rows of earlier buckets."""
    b = "_bucket"
    rows = df.withColumn(b, bucket)
    inner = Window.partitionBy(*keys, b).orderBy(*order)
    ranked = rows.withColumn(name, F.row_number().over(inner).cast("long"))
    counts = rows.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_n"))
    per_key = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, b, F.coalesce(F.sum("_n").over(per_key), F.lit(0)).alias("_offset"))
    return (
        ranked.join(offsets, on=[*keys, b], how="left")
        .withColumn(name, F.col(name) + F.col("_offset"))
        .drop("_offset", b)
    )
