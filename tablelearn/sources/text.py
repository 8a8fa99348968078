"""Raw text files as line tables.

Every parser in :mod:`tablelearn.sources` reads ``(line_no, line)`` rows.
:func:`scan_text` turns text files (CSV, TSV, LIBSVM, JSON lines) into that
shape, so the same jobs run on files as on line tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.session import materialize


def scan_text(spark: SparkSession, path: str, key: str = "line_no") -> DataFrame:
    """One row per line of the text files at ``path``: its number, counted
    from 0 across the files in the order of their paths, and the line without
    its newline.

    Spark reads files in splits, in any order. So the lines are written once
    with their split and their place in it; the lines of each split are
    counted, and running totals over the splits (one row per split) give the
    number that each begins with. The result is the same however the files
    are split or the lines dealt over files.
    """
    places = {"_file": F.col("_metadata.file_path"), "_split": F.col("_metadata.file_block_start"), "_place": F.monotonically_increasing_id()}
    lines = spark.read.text(path, lineSep="\n").select(*[c.alias(name) for name, c in places.items()], F.col("value").alias("line"))
    lines = materialize(lines, "text-lines")
    splits = lines.groupBy("_file", "_split").agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.orderBy("_file", "_split").rowsBetween(Window.unboundedPreceding, -1)
    begins = splits.select("_file", "_split", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return lines.join(begins, ["_file", "_split"]).select((F.col("_place") + F.col("_shift")).alias(key), "line")
