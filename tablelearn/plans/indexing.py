"""Search-indexing jobs over a wide-column table, and text segmentation.

The documents are the current values of each row's ``f``-family cells,
ordered by qualifier; positions run on across a row's values. Postings are
built per row without a shuffle (see :mod:`tablelearn.operators.postings`)
and stored in three shards chosen by row key.

Each function takes ``(spark, folder)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.tokens import load_dictionary, segment_rows, simple_tokens
from tablelearn.functions.word_model import load_word_model, segment_with_weights
from tablelearn.operators import cell_history as history
from tablelearn.operators import new_words
from tablelearn.operators.postings import (
    POSTING_COLUMNS,
    document_frequency,
    explode_postings,
    postings,
    with_row_postings,
    shard_of,
)
from tablelearn.operators.segments import SegmentedIndex
from tablelearn.session import fresh_path, read_lines, read_table
from tablelearn.sources.sinks import write_sharded
from tablelearn.sources.wide import extract_family, family_values, scan_current_cells

FAMILY = "f"


def document_text(cells_col: str = "cells", family: str = FAMILY):
    """A row's family values joined by a separator that is never a token."""
    return F.concat_ws(" ", family_values(F.col(cells_col), family))


def scan_wide_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The current value of every (row, family, qualifier) and its version count."""
    return scan_current_cells(read_lines(spark, folder, "wide_rows"))


def cell_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each value of the wide table was current, from its snapshot and its later changes."""
    return history.cell_history(read_lines(spark, folder, "wide_rows"), read_table(spark, folder, "wide_changes"))


def extract_family_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's f-family values in qualifier order."""
    return extract_family(read_lines(spark, folder, "wide_rows"), FAMILY)


def segment_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every text, one Han character per token."""
    texts = read_lines(spark, folder, "segment_texts")
    return texts.select("text_id", simple_tokens("text").alias("tokens"))


def dictionary(spark: SparkSession, folder: str):
    """The segmentation words: a set to broadcast when it is small enough,
    else the word table itself, to be matched by joins."""
    words = read_table(spark, folder, "seg_words")
    small = load_dictionary(words)
    return small if small is not None else words


def segment_with_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every text, Chinese cut by longest dictionary match."""
    words = dictionary(spark, folder)
    texts = read_lines(spark, folder, "segment_texts")
    return segment_rows(texts, ["text_id"], F.col("text"), words)


def segment_with_model(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every text, Chinese cut by the statistical model and the dictionary."""
    model = load_word_model(read_table(spark, folder, "seg_model"), read_table(spark, folder, "seg_words"))
    return segment_with_weights(read_lines(spark, folder, "segment_texts"), ["text_id"], "text", model)


def discover_words(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent Chinese words of the texts that the dictionary lacks, for its owner to add."""
    return new_words.discover_words(read_lines(spark, folder, "segment_texts"), read_table(spark, folder, "seg_words"))


def emit_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token occurrence with its 0-based position in the text."""
    seg = segment_with_dictionary(spark, folder)
    return (
        seg.select("text_id", F.posexplode_outer("tokens").alias("pos", "token"))
        .where(F.col("pos").isNotNull())
        .select("text_id", F.col("pos").cast("int").alias("pos"), "token")
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct token: occurrences and the number of texts containing it.

    Term counts are first grouped inside each text (no shuffle), so the
    corpus-wide aggregate sees one row per (text, token) and combines them
    map-side before the shuffle.
    """
    seg = segment_with_dictionary(spark, folder)
    per_text = explode_postings(with_row_postings(seg), "text_id")
    return per_text.groupBy("token").agg(
        F.sum("tf").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("texts")
    )


def documents(spark: SparkSession, folder: str, words: frozenset[str] | None = None) -> DataFrame:
    """(row_key, tokens) of every row of the wide table."""
    return documents_of(read_lines(spark, folder, "wide_rows"), words)


def documents_of(rows: DataFrame, words: frozenset[str] | None = None) -> DataFrame:
    """(row_key, tokens) of ``(row_key, cells)`` rows."""
    if words is None:
        return rows.select("row_key", simple_tokens(document_text()).alias("tokens"))
    return segment_rows(rows, ["row_key"], document_text(), words)


def build_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings of the f-family text, one Han character per token."""
    return postings(documents(spark, folder))


def write_index_shards(spark: SparkSession, folder: str, index_path: str | None = None, overwrite: bool = False) -> DataFrame:
    """Store the postings in three shard folders, sorted by token, then read
    them back. An existing index is refused unless ``overwrite`` is set; then
    readers follow the new one, and nothing is deleted."""
    index = SegmentedIndex(spark, index_path or fresh_path(spark, "index"))
    if not overwrite and index.exists():
        raise FileExistsError(f"there is an index at {index_path}; set overwrite to replace it")
    index.write_whole(build_postings(spark, folder))
    return index.read()


def index_table(spark: SparkSession, folder: str, index_path: str | None = None) -> DataFrame:
    """The indexing job: dictionary-segmented postings in three shards."""
    path = index_path or fresh_path(spark, "index")
    words = dictionary(spark, folder)
    p = postings(documents(spark, folder, words)).withColumn("shard", shard_of(F.col("row_key")))
    write_sharded(p, path, "shard", ["token", "row_key"])
    return spark.read.parquet(path).select(*POSTING_COLUMNS, "shard")


def index_upsert(spark: SparkSession, folder: str, index_path: str | None = None) -> DataFrame:
    """Build the index of the snapshot unless there is one, then apply the change log to it.

    Only row keys with new changes are tokenized and written; running the job
    again on the same index and changes writes nothing.
    """
    index = SegmentedIndex(spark, index_path or fresh_path(spark, "index"))
    words, rows = dictionary(spark, folder), read_lines(spark, folder, "wide_rows")
    if not index.exists():
        index.write_whole(postings(documents_of(rows, words)))
    index.apply_changes(rows, read_table(spark, folder, "wide_changes"), lambda changed: postings(documents_of(changed, words)))
    return index.read().select(*POSTING_COLUMNS)


def index_live_updates(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Index the snapshot, then consume the change table as a stream (in
    micro-batches of files) and return the index once the stream has caught
    up. Rerunning with the same ``root`` resumes from its checkpoint."""
    from tablelearn.streaming.bots import log_stream
    from tablelearn.streaming.index import IndexStream

    root = root or fresh_path(spark, "index-stream")
    stream = IndexStream(spark, root, read_lines(spark, folder, "wide_rows"), dictionary(spark, folder))
    stream.start(log_stream(spark, folder, "wide_changes"), f"{root}/checkpoint").awaitTermination()
    return stream.result()


def term_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per token of the dictionary-segmented index: documents and occurrences."""
    words = dictionary(spark, folder)
    return document_frequency(postings(documents(spark, folder, words)))


# --- The results stated in SQL (DuckDB dialect) ---------------------------

CURRENT_CELLS_SQL = r"""
cl AS (
  SELECT row_key, c.family AS family, c.qualifier AS qualifier, c.ts AS ts, c.value AS value
  FROM (SELECT row_key, unnest(cells) AS c FROM wide_rows)
),
cur AS (
  SELECT row_key, family, qualifier, ts, value,
         count(*) OVER (PARTITION BY row_key, family, qualifier) AS versions,
         row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rk
  FROM cl
),
fv AS (
  SELECT row_key, list(value ORDER BY qualifier) AS f
  FROM cur WHERE rk = 1 AND family = 'f' GROUP BY row_key
),
docs AS (
  SELECT w.row_key, coalesce(fv.f, []) AS f,
         regexp_extract_all(regexp_replace(array_to_string(coalesce(fv.f, []), ' '), '(\p{Han})', ' \1 ', 'g'),
                            '[\p{L}\p{N}]+') AS tokens
  FROM wide_rows w LEFT JOIN fv USING (row_key)
),
tok AS (
  SELECT row_key, (generate_subscripts(tokens, 1) - 1)::INTEGER AS pos, unnest(tokens) AS token FROM docs
),
post AS (
  SELECT token, row_key, count(*) AS tf, list(pos ORDER BY pos) AS positions FROM tok GROUP BY token, row_key
)"""

SCAN_WIDE_CELLS_SQL = f"""WITH {CURRENT_CELLS_SQL}
SELECT row_key, family, qualifier, ts, value, versions::INTEGER AS versions FROM cur WHERE rk = 1"""

EXTRACT_FAMILY_CELLS_SQL = f"WITH {CURRENT_CELLS_SQL}\nSELECT row_key, f FROM docs"

BUILD_POSTINGS_SQL = f"WITH {CURRENT_CELLS_SQL}\nSELECT token, row_key, tf, positions FROM post"

SEGMENT_TEXTS_SQL = r"""SELECT text_id,
  regexp_extract_all(regexp_replace(text, '(\p{Han})', ' \1 ', 'g'), '[\p{L}\p{N}]+') AS tokens
FROM segment_texts"""
