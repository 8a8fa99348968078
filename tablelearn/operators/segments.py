"""A search index that is updated in place, segment by segment.

The index starts as one whole segment. Each update adds a segment with the
postings of the row keys that changed and with those keys themselves, which
mark everything that earlier segments hold of them as deleted. Readers merge:
a posting counts if no later segment lists its key. So an update writes what
changed and nothing else. :meth:`SegmentedIndex.compact` turns the segments
back into one.

Segments are commits of a :class:`~tablelearn.streaming.state.BatchState`:
nothing is overwritten or deleted, and a repeated batch takes the place of its
first attempt.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.postings import POSTING_COLUMNS, shard_of
from tablelearn.operators.upsert import edited_rows
from tablelearn.sources.sinks import write_sharded
from tablelearn.streaming.state import BatchState

BASE_BATCH = -1
POSTING_SCHEMA = "token string, row_key string, tf bigint, positions array<int>, shard int"
CHANGE_COLUMNS = ["change_id", "row_key", "op", "ts", "cells"]


class SegmentedIndex:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.state = BatchState(spark, root)

    def exists(self) -> bool:
        return self.state.last_commit() is not None

    def segments(self) -> list[dict]:
        """The commits that readers merge: the last whole segment and those after it."""
        found = []
        for commit in reversed(self.state.commits()):
            found.append(commit)
            if "keys" not in commit["paths"]:
                break
        return found[::-1]

    def _write(self, postings: DataFrame, batch_id: int) -> None:
        path = self.state.new_path("index", batch_id)
        write_sharded(postings.select(*POSTING_COLUMNS, shard_of(F.col("row_key")).alias("shard")), path, "shard", ["token", "row_key"])

    def write_whole(self, postings: DataFrame) -> None:
        """Make ``postings`` the whole index; what was there is no longer read."""
        last = self.state.last_commit()
        batch_id = last["batch_id"] if last else BASE_BATCH
        self._write(postings, batch_id)
        self.state.commit(batch_id, None, keep={"changes": last["paths"]["changes"]} if last and "changes" in last["paths"] else {})

    def compact(self) -> None:
        """Merge all segments into one."""
        self.write_whole(self.read())

    def read(self) -> DataFrame:
        """The postings of all segments, without those that a later one replaces."""
        segments = self.segments()
        parts = [self.spark.read.schema(POSTING_SCHEMA).parquet(s["paths"]["index"]).withColumn("_segment", F.lit(s["batch_id"])) for s in segments]
        if len(parts) == 1:
            return parts[0].drop("_segment")
        keys = [self.spark.read.parquet(s["paths"]["keys"]).withColumn("_latest", F.lit(s["batch_id"])) for s in segments[1:]]
        latest = reduce(DataFrame.union, keys).groupBy("row_key").agg(F.max("_latest").alias("_latest"))
        merged = reduce(DataFrame.union, parts).join(latest, "row_key", "left")
        return merged.where("_latest is null or _latest = _segment").select(*parts[0].drop("_segment").columns)

    def apply_changes(self, rows: DataFrame, changes: DataFrame, index_rows: Callable[[DataFrame], DataFrame], batch_id: int | None = None) -> bool:
        """Add a segment for the keys of ``changes``; False if all of them were applied before.

        ``rows`` is the table that the index was first built from, and
        ``index_rows`` gives the postings of such rows. Changes may arrive in
        any order: each key is rebuilt from its row and every change it had.
        """
        if batch_id is None:
            batch_id = self.state.last_commit()["batch_id"] + 1
        new, logged = changes.select(*CHANGE_COLUMNS), self.state.read_all("changes", before=batch_id)
        if logged is not None:
            new = new.join(logged.select("change_id"), "change_id", "left_anti").select(*CHANGE_COLUMNS)
        new = self.spark.read.parquet(self.state.write(new, "changes", batch_id))
        if new.isEmpty():
            self.state.forget()
            return False
        keys = self.spark.read.parquet(self.state.write(new.select("row_key").distinct(), "keys", batch_id))
        log = new if logged is None else logged.select(*CHANGE_COLUMNS).union(new)
        self._write(index_rows(edited_rows(rows, log.join(keys, "row_key", "left_semi"))), batch_id)
        self.state.commit(batch_id, None)
        return True
