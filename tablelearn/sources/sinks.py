"""Writers for job outputs.

Outputs go to a caller-given folder. Text outputs refuse an existing folder,
so a rerun never mixes old and new part files. Writes go through Spark's
commit protocol, so a lost executor's partial files never become visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.session import fresh_path, materialize


def save_rejects(parsed: DataFrame, name: str, path: str | None = None, key: str = "line_no") -> DataFrame:
    """Write the rejected lines (key, reason, line) to ``path``, by default a
    new folder under the checkpoint folder, and return the parsed rows.

    The rows are written once and read again, so lines are parsed only once.
    """
    parsed = materialize(parsed, f"{name}-parsed")
    rejects = parsed.where(F.col("reason").isNotNull()).select(key, "reason", "line")
    rejects.write.mode("errorifexists").parquet(path or fresh_path(parsed.sparkSession, f"{name}-rejects"))
    return parsed


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one string column as plain text, one value per line.

    Fails if ``path`` already exists.
    """
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def read_text_lines(spark: SparkSession, path: str, column: str = "value") -> DataFrame:
    """The lines as written: only a newline ends one, so a trailing carriage return stays."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", column)


def write_sharded(df: DataFrame, path: str, shard_col: str, sort_cols: list[str]) -> None:
    """Write one folder per shard, each sorted by ``sort_cols``; an existing
    ``path`` is refused, never replaced.

    Rows are range-partitioned on (shard, sort keys) and sorted within each
    partition, so the part files of a shard folder, taken in name order, hold
    its rows in sorted order, and a hot key is spread over several tasks. The
    ranges come from a sample, so the rows are written once before that and
    not computed twice. Their number follows the session's shuffle settings.
    """
    (
        materialize(df, "unsorted-shards")
        .repartitionByRange(shard_col, *sort_cols)
        .sortWithinPartitions(shard_col, *sort_cols)
        .write.mode("errorifexists")
        .partitionBy(shard_col)
        .parquet(path)
    )
