"""Bounded lists of the best matches of each query."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MATCHES = "query_id long, id long, score double"


class BestMatches:
    """The ``k`` best (id, score) of each query seen by a task; ties go to smaller ids."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.ids = [np.zeros(0, np.int64) for _ in range(queries)]
        self.scores = [np.zeros(0) for _ in range(queries)]

    def floor(self, query: int) -> float:
        """The score that a new match must reach."""
        return float(self.scores[query][-1]) if len(self.scores[query]) == self.k else -np.inf

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.floor(query)
        ids, scores = np.concatenate([self.ids[query], ids[good]]), np.concatenate([self.scores[query], scores[good]])
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids[query], self.scores[query] = ids[order], scores[order]

    def rows(self, query_ids: np.ndarray) -> pa.RecordBatch:
        owner = np.repeat(query_ids, [len(i) for i in self.ids])
        ids = np.concatenate(self.ids) if self.ids else np.zeros(0, np.int64)
        scores = np.concatenate(self.scores) if self.scores else np.zeros(0)
        return pa.RecordBatch.from_arrays([pa.array(owner, pa.int64()), pa.array(ids), pa.array(scores)], ["query_id", "id", "score"])


def merge_matches(found: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, id, score): the tasks' lists merged exactly."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
