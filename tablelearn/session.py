"""Session helpers: shared scratch folders and table loading."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Whether Spark removes shuffle files at the end of each execution.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write models, intermediate tables and outputs under it, so every
    executor sees them and a lost executor does not lose them. The setting is
    read from the session. When it is unset, a session on one machine uses a
    folder inside its warehouse; on a cluster that is an error, as executors
    would write to their own disks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse or not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        root = warehouse.rstrip("/") + "/_tablelearn_scratch"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the configured checkpoint folder with the SparkContext."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster when the input has fewer
    partitions than cores (a single-row-group file reads as one task).

    Used before iterative fits, which rescan their input many times. A
    large input already has many partitions and is returned unchanged, so
    the extra shuffle only happens where it is small.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw-text table for per-line parsing, spread over the cores
    when the file has fewer splits than the cluster has cores."""
    return spread(read_table(spark, folder, name))


def scale_settings(input_bytes: int, cores: int, partition_bytes: int = 128 << 20) -> dict[str, str]:
    """Spark settings for a job that reads ``input_bytes`` on ``cores`` cores.

    Scan splits and shuffle partitions target ``partition_bytes`` each, so a
    task's input fits comfortably in executor memory whatever the data size;
    adaptive execution then merges small shuffle partitions and splits
    skewed ones at run time. Broadcasts stay behind Spark's size check.
    """
    partitions = max(2 * cores, -(-int(input_bytes) // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.session.timeZone": "UTC",
    }


def apply_unset(spark: SparkSession, settings: dict[str, str]) -> dict[str, str]:
    """Set each setting the session has not set explicitly; return those set."""
    applied = {}
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
            applied[key] = value
    return applied


@contextmanager
def using(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Hold ``settings`` for what runs inside, then restore the session's own."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the checkpoint folder and
    return a reader of it.

    A full job that quarantines, reports on and returns the same rows would
    otherwise recompute them for every use; the written copy is computed
    once, survives the loss of executors and cuts the lineage. What was
    shuffled for it is of no more use then, and is removed from the executors'
    disks at once instead of when the driver next collects garbage.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    with using(spark, {SHUFFLE_CLEANUP: "true"}):
        df.write.parquet(path)
    return spark.read.parquet(path)


def evaluate_once(df: DataFrame) -> DataFrame:
    """The same rows, with every column computed once per row.

    Spark pushes a filter on a derived column (such as "the line is valid")
    below the projection that derives it by copying the expression, so an
    expensive parse would run in the filter and again in the projection.
    Filters are never pushed below a generator's output, so the row is
    passed through a one-element ``inline``.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
