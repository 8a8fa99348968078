"""Wide-table cells, tokens, segmentation and postings."""

from __future__ import annotations

import collections
import os

import pyarrow.parquet as pq
import pytest
import regex
from oracle_util import assert_matches
from pyspark.sql import functions as F

from tablelearn.functions.tokens import cut_run, segment_rows, simple_tokens
from tablelearn.operators.postings import postings
from tablelearn.operators.segments import SegmentedIndex
from tablelearn.plans import indexing as jobs
from tablelearn.sources.wide import extract_family

CASES = [
    ("scan_wide_cells", jobs.SCAN_WIDE_CELLS_SQL),
    ("extract_family_cells", jobs.EXTRACT_FAMILY_CELLS_SQL),
    ("build_postings", jobs.BUILD_POSTINGS_SQL),
    ("segment_texts", jobs.SEGMENT_TEXTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, sql):
    assert_matches(getattr(jobs, name)(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, odd, name, sql):
    assert_matches(getattr(jobs, name)(spark, odd), odd, sql)


def test_write_index_shards_round_trip(spark, sf01):
    back = jobs.write_index_shards(spark, sf01)
    assert_matches(back.drop("shard"), sf01, jobs.BUILD_POSTINGS_SQL)
    per_key = back.groupBy("row_key").agg(F.countDistinct("shard").alias("n"), F.min("shard"), F.max("shard"))
    assert per_key.where("n != 1").count() == 0
    assert back.where("shard < 0 or shard > 2").count() == 0


def test_family_cells_and_positions(spark):
    rows = spark.createDataFrame(
        [
            ("r1", [("f", "q2", 1, "b a"), ("f", "q1", 1, "a"), ("g", "q1", 1, "z")]),
            ("r2", [("g", "q1", 1, "z")]),
            ("r3", [("f", "q1", 1, "old"), ("f", "q1", 2, "new"), ("f", "q1", 2, "neu")]),
        ],
        "row_key string, cells array<struct<family:string,qualifier:string,ts:long,value:string>>",
    )
    got = {r.row_key: r.f for r in extract_family(rows).collect()}
    assert got == {"r1": ["a", "b a"], "r2": [], "r3": ["new"]}
    docs = rows.select("row_key", simple_tokens(F.concat_ws(" ", F.col("cells.value"))).alias("tokens"))
    docs = extract_family(rows).select("row_key", simple_tokens(F.concat_ws(" ", "f")).alias("tokens"))
    got = {(r.token, r.row_key): (r.tf, list(r.positions)) for r in postings(docs).collect()}
    assert got == {("a", "r1"): (2, [0, 2]), ("b", "r1"): (1, [1]), ("new", "r3"): (1, [0])}


def test_segmentation_examples(spark):
    df = spark.createDataFrame(
        [("a", "我住在美国。"), ("b", "ab12 c-d"), ("c", None), ("d", " 　\t\n"), ("e", "")],
        "id string, text string",
    )
    plain = {r.id: r.t for r in df.select("id", simple_tokens("text").alias("t")).collect()}
    assert plain["a"] == ["我", "住", "在", "美", "国"]
    assert plain["b"] == ["ab12", "c", "d"]
    assert plain["c"] is None and plain["d"] == [] and plain["e"] == []
    words = frozenset({"住在", "美国"})
    cut = {r.id: r.tokens for r in segment_rows(df, ["id"], F.col("text"), words).collect()}
    assert cut["a"] == ["我", "住在", "美国"]
    assert cut["b"] == ["ab12", "c", "d"]
    assert cut["c"] is None and cut["d"] == [] and cut["e"] == []


def _brute_force(text, words):
    if text is None:
        return None
    out = []
    for run in regex.findall(r"\p{Han}+|[\p{L}\p{N}--\p{Han}]+", text, flags=regex.V1):
        if regex.match(r"\p{Han}", run):
            i = 0
            while i < len(run):
                best = 1
                for w in words:
                    if len(w) > best and run.startswith(w, i):
                        best = len(w)
                out.append(run[i : i + best])
                i += best
        else:
            out.append(run)
    return out


def test_dictionary_segmentation_matches_brute_force(spark, sf01):
    got = {r.text_id: r.tokens for r in jobs.segment_with_dictionary(spark, sf01).collect()}
    texts = pq.read_table(os.path.join(sf01, "segment_texts.parquet")).to_pylist()
    words = {w["word"].strip() for w in pq.read_table(os.path.join(sf01, "seg_words.parquet")).to_pylist()}
    words.discard("")
    assert len(got) == len(texts)
    mismatched = [t["text_id"] for t in texts if got[t["text_id"]] != _brute_force(t["text"], words)]
    assert not mismatched, mismatched[:5]


def test_token_counts_and_emit_tokens_agree(spark, sf01):
    seg = {r.text_id: r.tokens for r in jobs.segment_with_dictionary(spark, sf01).collect()}
    occ = collections.Counter()
    texts = collections.Counter()
    for toks in seg.values():
        if toks:
            occ.update(toks)
            texts.update(set(toks))
    got = {r.token: (r.occurrences, r.texts) for r in jobs.token_counts(spark, sf01).collect()}
    assert got == {t: (occ[t], texts[t]) for t in occ}
    emitted = jobs.emit_tokens(spark, sf01).collect()
    assert len(emitted) == sum(occ.values())
    by_text = collections.defaultdict(list)
    for r in emitted:
        by_text[r.text_id].append((r.pos, r.token))
    for tid, items in by_text.items():
        assert [t for _, t in sorted(items)] == seg[tid]


def test_index_table_and_frequencies(spark, sf01):
    idx = jobs.index_table(spark, sf01)
    assert idx.where("shard < 0 or shard > 2").count() == 0
    freq = {r.token: (r.df, r.cf) for r in jobs.term_document_frequency(spark, sf01).collect()}
    agg = idx.groupBy("token").agg(F.count("*").alias("df"), F.sum("tf").alias("cf")).collect()
    assert freq == {r.token: (r.df, r.cf) for r in agg}


def test_cut_run_prefers_longest():
    assert cut_run("甲乙丙丁", frozenset({"甲乙", "甲乙丙", "丙丁"}), [3, 2]) == ["甲乙丙", "丁"]


def test_index_upsert_equals_rebuild(spark, sf01):
    from tablelearn.operators.upsert import apply_changes
    from tablelearn.session import fresh_path, read_table

    path = fresh_path(spark, "upsert-twice")
    got = jobs.index_upsert(spark, sf01, path)
    words = jobs.dictionary(spark, sf01)
    edited = apply_changes(read_table(spark, sf01, "wide_rows"), read_table(spark, sf01, "wide_changes"))
    rebuilt = postings(jobs.documents_of(edited, words))
    assert got.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(got).count() == 0
    # Applying the same changes again to the updated index changes nothing.
    index = SegmentedIndex(spark, path)
    segments = index.segments()
    again = jobs.index_upsert(spark, sf01, path)
    assert again.exceptAll(got).count() == 0 and got.exceptAll(again).count() == 0
    assert index.segments() == segments and len(segments) == 2
    index.compact()
    assert len(index.segments()) == 1
    merged = index.read().select(*got.columns)
    assert merged.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(merged).count() == 0


def test_a_change_writes_only_its_own_key(spark, tmp_path):
    cells = "cells array<struct<family:string,qualifier:string,ts:timestamp,value:string>>"
    rows = spark.createDataFrame([(k, [("f", "q1", dt(1), f"{k} old")]) for k in "abc"], f"row_key string, {cells}")

    def change(number, key, op, second, *values):
        row = (number, key, op, dt(second), [("f", "q1", dt(second), v) for v in values])
        return spark.createDataFrame([row], f"change_id bigint, row_key string, op string, ts timestamp, {cells}")

    def index_rows(some):
        return postings(jobs.documents_of(some))

    index = SegmentedIndex(spark, str(tmp_path / "index"))
    index.write_whole(index_rows(rows))
    assert index.apply_changes(rows, change(1, "b", "put", 5, "b new"), index_rows)
    written = spark.read.parquet(index.segments()[-1]["paths"]["index"])
    assert {(r.token, r.row_key) for r in written.collect()} == {("b", "b"), ("new", "b")}
    assert not index.apply_changes(rows, change(1, "b", "put", 5, "b new"), index_rows)
    index.compact()
    # An earlier change that arrives late, and a row that goes for good.
    assert index.apply_changes(rows, change(2, "b", "put", 3, "late"), index_rows)
    assert index.apply_changes(rows, change(3, "c", "delete", 9), index_rows)
    assert {(r.token, r.row_key) for r in index.read().collect()} == {("a", "a"), ("old", "a"), ("b", "b"), ("new", "b")}


def test_an_index_is_only_replaced_when_asked(spark, sf001, odd, tmp_path):
    path = str(tmp_path / "index")
    jobs.write_index_shards(spark, odd, path)
    with pytest.raises(FileExistsError):
        jobs.write_index_shards(spark, sf001, path)
    assert_matches(jobs.write_index_shards(spark, sf001, path, overwrite=True).drop("shard"), sf001, jobs.BUILD_POSTINGS_SQL)


def test_change_rules(spark):
    from tablelearn.operators.upsert import apply_changes

    schema = "row_key string, cells array<struct<family:string,qualifier:string,ts:timestamp,value:string>>"
    rows = spark.createDataFrame(
        [("a", [("f", "q1", dt(1), "old")]), ("b", [("f", "q1", dt(1), "keep")])], schema
    )
    changes = spark.createDataFrame(
        [
            (1, "a", "put", dt(5), [("f", "q1", dt(5), "p5")]),
            (2, "a", "delete", dt(7), []),
            (3, "a", "put", dt(6), [("f", "q2", dt(6), "p6")]),
            (4, "a", "put", dt(8), [("f", "q3", dt(8), "p8")]),
            (5, "a", "put", dt(5), [("f", "q1", dt(5), "p5")]),
            (6, "c", "put", dt(9), [("f", "q1", dt(9), "new")]),
        ],
        "change_id bigint, row_key string, op string, ts timestamp, "
        "cells array<struct<family:string,qualifier:string,ts:timestamp,value:string>>",
    )
    got = {r.row_key: sorted(c.value for c in r.cells) for r in apply_changes(rows, changes).collect()}
    assert got == {"a": ["p8"], "b": ["keep"], "c": ["new"]}


def dt(second):
    import datetime

    return datetime.datetime(2026, 3, 1, 0, 0, second)


def test_join_segmentation_matches_broadcast(spark, sf01):
    from tablelearn.functions.tokens import segment_rows_by_join
    from tablelearn.session import read_table

    texts = read_table(spark, sf01, "segment_texts")
    words = read_table(spark, sf01, "seg_words")
    by_join = {r.text_id: r.tokens for r in segment_rows_by_join(texts, ["text_id"], F.col("text"), words).collect()}
    by_set = {r.text_id: r.tokens for r in jobs.segment_with_dictionary(spark, sf01).collect()}
    assert by_join == by_set
    df = spark.createDataFrame(
        [("a", "我住在美国。"), ("b", "ab12 c-d"), ("c", None), ("d", " 　"), ("e", "")], "id string, text string"
    )
    small = spark.createDataFrame([("住在",), ("美国 ",), ("美国",)], "word string")
    got = {r.id: r.tokens for r in segment_rows_by_join(df, ["id"], F.col("text"), small).collect()}
    assert got == {"a": ["我", "住在", "美国"], "b": ["ab12", "c", "d"], "c": None, "d": [], "e": []}


def test_scale_settings_keep_explicit_values(spark):
    from tablelearn.session import apply_unset, scale_settings

    settings = scale_settings(100 * 2**40, 8000)
    assert int(settings["spark.sql.shuffle.partitions"]) == 819200
    applied = apply_unset(spark, {"spark.sql.shuffle.partitions": "3", "tablelearn.test.unset": "x"})
    assert "spark.sql.shuffle.partitions" not in applied and applied == {"tablelearn.test.unset": "x"}
