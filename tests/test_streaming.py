"""Streaming jobs: restartable, and equal to their batch counterparts."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from tablelearn.plans import weblog
from tablelearn.streaming.bots import BotStream, log_stream


def _split_into_files(spark, folder, table, key, parts, out):
    """Write the table as ``parts`` files in key order, to arrive one by one."""
    df = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
    bounds = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(key) > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(key) <= edges[i + 1])
        df.where(cond).coalesce(1).write.parquet(os.path.join(out, f"part{i:03d}"))
    return df.schema


def _stream_from(spark, src, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(src)


def test_bot_stream_equals_batch_across_restart(spark, sf01):
    work = tempfile.mkdtemp(prefix="bot-stream-")
    staged = os.path.join(work, "staged")
    schema = _split_into_files(spark, sf01, "web_log", "seq", 4, staged)
    src = os.path.join(work, "src")
    os.makedirs(src)
    root = os.path.join(work, "state")
    # The first run sees two files and takes them for the whole log; the second run resumes.
    for i in (0, 1):
        shutil.copytree(os.path.join(staged, f"part{i:03d}"), os.path.join(src, f"part{i:03d}"))
    stream = BotStream(spark, root)
    stream.start(_stream_from(spark, src, schema), os.path.join(root, "ck")).awaitTermination()
    stream.finish()
    for i in (2, 3):
        shutil.copytree(os.path.join(staged, f"part{i:03d}"), os.path.join(src, f"part{i:03d}"))
    stream = BotStream(spark, root)
    stream.start(_stream_from(spark, src, schema), os.path.join(root, "ck")).awaitTermination()
    stream.finish()
    stream.finish()
    got = BotStream(spark, root).result()  # a reader that knows only what is committed
    expected = weblog.detect_bots(spark, sf01)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_detect_bots_stream_query(spark, sf001):
    got = weblog.detect_bots_stream(spark, sf001)
    expected = weblog.detect_bots(spark, sf001)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def _log_lines(spark, events):
    """Made-up log lines for (seq, uid, time of day, action)."""
    line = '{{"visit_id":"v1","uid":"{}","tstamp":"2026-03-08 {}","experiments":[],"action":"{}"}}'
    return spark.createDataFrame([(seq, line.format(*event)) for seq, *event in events], "seq long, line string")


def test_lines_that_come_again_count_once(spark, tmp_path):
    stream = BotStream(spark, str(tmp_path / "state"))
    first = [(1, "a", "10:00:00", "view"), (2, "a", "10:00:04", "search"), (2, "a", "10:00:04", "search"), (3, "b", "10:00:05", "view")]
    stream.process(_log_lines(spark, first), 0)
    stream.process(_log_lines(spark, [first[1], (4, "b", "10:00:59", "view"), (4, "b", "10:00:59", "search"), (5, "b", "10:01:01", "view")]), 1)
    # The lines of the evening decide those of the morning.
    stream.process(_log_lines(spark, [(6, "b", "23:00:00", "view")]), 2)
    stream.process(_log_lines(spark, [(7, "b", "23:00:03", "view")]), 3)
    stream.finish()
    assert sorted((r.seq, r.gap_ms) for r in stream.result().collect()) == [(2, 4000), (5, 2000), (7, 3000)]


def test_batch_lays_out_its_lines_once(spark, tmp_path):
    """What a batch derives from its events reads one kept copy, without shuffling or sorting the lines again."""
    stream, plans = BotStream(spark, str(tmp_path / "state")), {}
    write = stream.state.write

    def watched(df, name, batch_id):
        df.collect()  # the plan is final once it has run
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, name, batch_id)

    stream.state.write = watched
    stream.process(_log_lines(spark, [(1, "a", "10:00:00", "view"), (2, "a", "10:00:04", "view")]), 0)
    lines = plans["flagged"].split("InMemoryTableScan")[0]  # from the output down to the first read
    assert "Window" in lines and "Exchange" not in lines and "Sort " not in lines


def test_index_stream_equals_upsert_across_restart(spark, sf01):
    from tablelearn.plans import indexing
    from tablelearn.session import read_table
    from tablelearn.streaming.index import IndexStream

    work = tempfile.mkdtemp(prefix="index-stream-")
    staged = os.path.join(work, "staged")
    schema = _split_into_files(spark, sf01, "wide_changes", "change_id", 3, staged)
    src = os.path.join(work, "src")
    os.makedirs(src)
    root = os.path.join(work, "state")
    rows = read_table(spark, sf01, "wide_rows")
    words = indexing.dictionary(spark, sf01)
    shutil.copytree(os.path.join(staged, "part000"), os.path.join(src, "part000"))
    IndexStream(spark, root, rows, words).start(_stream_from(spark, src, schema), os.path.join(root, "ck")).awaitTermination()
    for i in (1, 2):
        shutil.copytree(os.path.join(staged, f"part{i:03d}"), os.path.join(src, f"part{i:03d}"))
    stream = IndexStream(spark, root, rows, words)
    stream.start(_stream_from(spark, src, schema), os.path.join(root, "ck")).awaitTermination()
    got = stream.result()
    expected = indexing.index_upsert(spark, sf01)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_index_live_updates_query(spark, sf001):
    from tablelearn.plans import indexing

    got = indexing.index_live_updates(spark, sf001)
    expected = indexing.index_upsert(spark, sf001)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_batches_follow_size_and_not_the_number_of_files(spark, sf001, tmp_path):
    table = spark.read.parquet(os.path.join(sf001, "web_log.parquet"))
    table.repartition(6).write.parquet(str(tmp_path / "web_log.parquet"))
    for size, batches in ((None, 1), (1, 6)):
        source = log_stream(spark, str(tmp_path), **({"bytes_per_batch": size} if size else {}))
        rows = []
        query = source.writeStream.foreachBatch(lambda df, _, rows=rows: rows.append(df.count())).trigger(availableNow=True).start()
        query.awaitTermination()
        assert len(rows) == batches and sum(rows) == table.count()


def test_changes_in_many_files_make_one_segment(spark, sf001, tmp_path):
    from tablelearn.operators.segments import SegmentedIndex
    from tablelearn.plans import indexing

    for name in ("wide_rows", "seg_words"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), tmp_path)
    spark.read.parquet(os.path.join(sf001, "wide_changes.parquet")).repartition(5).write.parquet(str(tmp_path / "wide_changes.parquet"))
    root = str(tmp_path / "index")
    got, expected = indexing.index_live_updates(spark, str(tmp_path), root), indexing.index_upsert(spark, sf001)
    assert len(SegmentedIndex(spark, root).segments()) == 2  # the snapshot and the changes
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
