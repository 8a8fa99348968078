"""Versioned state tables for ``foreachBatch`` streaming jobs.

Each micro-batch writes its outputs and its new state into new folders (one
per batch and attempt) and then records a commit row naming them. Readers
follow only committed folders, and when a batch was committed twice (a
replay after a failure between our commit and the stream's own), they take
the latest commit. Nothing is ever deleted or overwritten: a replayed batch
writes fresh folders, and the folders of a failed attempt are simply never
named by a commit. So every output counts exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = "batch_id bigint, max_ts bigint, committed_at timestamp, paths map<string,string>"


class BatchState:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._pending: dict[str, str] = {}

    def write(self, df: DataFrame, name: str, batch_id) -> str:
        """Write one table of this batch into a new folder; it becomes
        visible with :meth:`commit`."""
        path = self.new_path(name, batch_id)
        df.write.mode("errorifexists").parquet(path)
        return path

    def new_path(self, name: str, batch_id) -> str:
        """A new folder for one table of this batch, for the caller to write."""
        path = f"{self.root}/{name}/batch={batch_id}/{uuid.uuid4().hex}"
        self._pending[name] = path
        return path

    def forget(self) -> None:
        """Leave what was written since the last commit out of the next one."""
        self._pending = {}

    def commit(self, batch_id: int, max_ts: int | None, keep: dict[str, str] | None = None) -> None:
        """Record the batch's folders; ``max_ts`` is the largest event time
        seen. ``keep`` names folders of earlier commits that still count."""
        paths, self._pending = self._pending | (keep or {}), {}
        row = [(int(batch_id), None if max_ts is None else int(max_ts), None, paths)]
        df = self.spark.createDataFrame(row, COMMIT_SCHEMA).withColumn("committed_at", F.current_timestamp())
        df.write.mode("errorifexists").parquet(f"{self.root}/commits/{uuid.uuid4().hex}")

    def _commits(self) -> DataFrame | None:
        try:
            commits = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/commits/*")
        except AnalysisException:
            return None
        latest = Window.partitionBy("batch_id").orderBy(F.col("committed_at").desc())
        return commits.withColumn("_rank", F.row_number().over(latest)).where("_rank = 1").drop("_rank")

    def commits(self) -> list[dict]:
        """The commit of every batch, in the order of batches."""
        commits = self._commits()
        return [] if commits is None else [r.asDict() for r in commits.orderBy("batch_id").collect()]

    def last_commit(self, before: int | None = None) -> dict | None:
        """The commit of the latest committed batch (before ``before``)."""
        commits = self._commits()
        if commits is None:
            return None
        if before is not None:
            commits = commits.where(F.col("batch_id") < before)
        row = commits.orderBy(F.col("batch_id").desc()).limit(1).collect()
        return row[0].asDict() if row else None

    def read(self, name: str, commit: dict) -> DataFrame:
        return self.spark.read.parquet(commit["paths"][name])

    def read_all(self, name: str, extra: list[str] = (), before: int | None = None) -> DataFrame | None:
        """The union of one table over every committed batch (before
        ``before``), plus ``extra`` folders written by this run."""
        commits = self._commits()
        paths = []
        if commits is not None:
            if before is not None:
                commits = commits.where(F.col("batch_id") < before)
            paths = [r["p"] for r in commits.select(F.col("paths")[name].alias("p")).collect() if r["p"]]
        paths += list(extra)
        return self.spark.read.parquet(*paths) if paths else None


def fresh_folder(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"
