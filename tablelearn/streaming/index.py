"""Keeping the search index current from a stream of table changes.

The index starts as the postings of the table snapshot. Each micro-batch of
changes adds a segment to it (:mod:`tablelearn.operators.segments`) with the
row keys it touches, rebuilt from the snapshot plus every change of those
keys, so the order in which changes arrive does not matter. Segments are keyed
by batch id, so a replayed batch takes the place of its first attempt and a
restart from the checkpoint loses or doubles nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelearn.operators.postings import POSTING_COLUMNS, postings
from tablelearn.operators.segments import SegmentedIndex


class IndexStream:
    def __init__(self, spark: SparkSession, root: str, rows: DataFrame, words: frozenset[str] | None):
        from tablelearn.plans.indexing import documents_of

        self.index = SegmentedIndex(spark, root)
        self.rows = rows
        self.index_rows = lambda changed: postings(documents_of(changed, words))

    def process(self, changes: DataFrame, batch_id: int) -> None:
        self.index.apply_changes(self.rows, changes, self.index_rows, batch_id)

    def start(self, source: DataFrame, checkpoint: str):
        if not self.index.exists():
            self.index.write_whole(self.index_rows(self.rows))
        return (
            source.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def result(self) -> DataFrame:
        return self.index.read().select(*POSTING_COLUMNS)
