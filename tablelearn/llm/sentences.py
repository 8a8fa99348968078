"""Removal of passages that repeat across documents, by sliding sentence spans.

For every sentence, the shortest runs of at least two sentences and 25 words
that begin and that end there are hashed, and so is the sentence itself if it
has 25 words. Equal runs meet in one join over the whole corpus, and the
sentences of every run but the first, in the order of document ids and
places, are removed. Any longer repeated run is covered whole: a sentence too
near its end for a run that begins there lies in the run that ends with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.llm.repeats import cut_out
from tablelearn.llm.textkernel import WORD_STEP, WordHasher, byte_rows, mix, powers, row_blocks

ENDS = np.frombuffer(b".!?", np.uint8)


def sentence_runs(hasher: WordHasher, body: np.ndarray, offsets: np.ndarray, sentences: int, words: int) -> tuple[np.ndarray, ...]:
    """(hash, row, first byte, end byte) of the shortest runs that begin or end at a sentence, and of long sentences.

    A sentence ends after a word that closes with ``.``, ``!`` or ``?``, at a
    line break, and with the text.
    """
    starts, ends = hasher.bounds(body, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3
    hashes = hasher.hashes(body, starts, ends)
    row = np.searchsorted(offsets, starts, "right") - 1
    lines = np.concatenate([[0], np.cumsum(body == 10)])
    last = np.isin(body[ends - 1], ENDS)
    last[-1] = True
    last[:-1] |= (row[1:] != row[:-1]) | (lines[starts[1:]] > lines[ends[:-1]])
    stop = np.flatnonzero(last) + 1  # in words
    first = np.concatenate([[0], stop[:-1]])
    n = len(first)
    each = np.arange(n)
    to = np.maximum(each + sentences - 1, np.searchsorted(stop, first + words))
    since = np.minimum(each - sentences + 1, np.searchsorted(first, stop - words, "right") - 1)
    begins, ends_here, alone = to < n, since >= 0, stop - first >= words
    pairs = np.concatenate([each[begins] * n + to[begins], since[ends_here] * n + each[ends_here], each[alone] * (n + 1)])
    since, to = np.divmod(np.unique(pairs), n)
    same = row[first[since]] == row[stop[to] - 1]
    first, after = first[since[same]], stop[to[same]]
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(WORD_STEP, len(hashes)), out=total[1:])
    down = powers(pow(WORD_STEP, -1, 1 << 64), len(hashes))
    run = mix((total[after] - total[first]) * down[first] + (after - first).astype(np.uint64))
    return run, row[first], starts[first] - offsets[row[first]], ends[after - 1] - offsets[row[first]]


def repeated_runs(docs: DataFrame, sentences: int, words: int) -> DataFrame:
    """(doc_id, start, stop) of every run that also begins earlier.

    Of equal runs in one batch only the first is sent on; the others are
    known repeats, so a common passage doesn't gather in one task.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            ids = batch.column(0).to_numpy()
            body, offsets = byte_rows(batch.column(1))
            parts = []
            for a, b in row_blocks(offsets):
                run, row, start, stop = sentence_runs(hasher, body[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], sentences, words)
                parts.append((run, ids[a:b][row], start, stop))
            if not parts:
                continue
            run, doc, start, stop = map(np.concatenate, zip(*parts, strict=True))
            order = np.lexsort((start, doc, run))
            run, doc, start, stop = run[order], doc[order], start[order], stop[order]
            head = np.ones(len(run), bool)
            head[1:] = run[1:] != run[:-1]
            lead = np.maximum.accumulate(np.where(head, np.arange(len(run)), 0)) if len(run) else order
            later = (doc != doc[lead]) | (start != start[lead])
            key = np.where(later, -1 - (mix(doc.view(np.uint64)) >> np.uint64(1)).view(np.int64), (run >> np.uint64(1)).view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(doc), pa.array(start), pa.array(stop)], ["run", "doc_id", "start", "stop"])

    runs = docs.where("doc_id is not null and text is not null").mapInArrow(find, "run long, doc_id long, start long, stop long")
    place = F.struct("doc_id", "start")
    first = F.first(place).over(Window.partitionBy("run").orderBy("doc_id", "start"))
    return runs.withColumn("first", first).where((F.col("run") < 0) | (F.col("first") != place)).select("doc_id", "start", "stop")


def remove_repeated_passages(docs: DataFrame, sentences: int = 2, words: int = 25) -> DataFrame:
    """doc_id, text without repeated passages, n_bytes, and the removed byte spans.

    A passage is a run of at least ``sentences`` sentences, or a single
    sentence or line, of at least ``words`` words.
    A null text counts as empty. Rows without a doc_id are returned whole and
    take no part. Rows that repeat a doc_id count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    cut = cut_out(docs, repeated_runs(docs, sentences, words))
    return cut.select("doc_id", F.col("kept").cast("string").alias("text"), "n_bytes", "spans")


def passages_removed(spark, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
