"""Exact BM25 top-k search with block-max WAND, shard by shard.

Each batch of documents is a shard with an inverted index. Common terms hold
most of the postings and weigh little, so they are not read for every query:
documents lie in small blocks, and every (common term, block) keeps its largest
score contribution. The sum of these over a query's terms, together with the
exact scores of its rare terms, bounds every document of the block. Documents
that can't reach the query's k-th best score are never scored. The score uses
document frequencies and lengths of the whole corpus, so the shards' lists merge
exactly. Queries go against all shards in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.nearest import MATCHES, BestMatches, merge_matches
from tablelearn.llm.textkernel import WordHasher, byte_rows, row_blocks
from tablelearn.llm.toxicity import BREAKS

#: Queries searched at once, at most. Each block of queries reads all documents again.
QUERY_BLOCK = 32_768
QUERY_GROUP = 512  #: queries whose bounds are held at once
BLOCK_ROWS = 2
SATURATION, LENGTH_SHARE = 1.2, 0.75  #: k1 and b of BM25
FIRST_ROWS = 16  #: scored before the others of a batch
COMMON_TERMS = 512
#: More than single precision can lose in the sum of as many scores.
ROUNDING = 1e-4


def term_counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of rows: (first row, hashed words, offsets of the rows, words of each row)."""
    hasher, (body, offsets) = WordHasher(BREAKS), byte_rows(column)
    for a, b in row_blocks(offsets):
        words, at = hasher.words(body[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        yield a, words, at, np.diff(at)


def postings(column: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(term, row, frequency) of the vocabulary's terms, sorted; words of each row."""
    found, lengths, rows = [], [], len(column)
    for first, words, at, counts in term_counts(column):
        lengths.append(counts)
        term = np.searchsorted(vocabulary, words).clip(0, max(len(vocabulary) - 1, 0))
        known = np.flatnonzero(vocabulary[term] == words) if len(vocabulary) else np.zeros(0, int)
        found.append(term[known] * rows + first + np.searchsorted(at, known, "right") - 1)
    keys, frequency = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, int),) * 2
    return keys // max(rows, 1), keys % max(rows, 1), frequency, np.concatenate(lengths) if lengths else np.zeros(0, int)


@dataclass
class QueryBlock:
    ids: np.ndarray
    vocabulary: np.ndarray  #: hashed words, ascending
    terms: list[np.ndarray]  #: of each query: places in the vocabulary


def read_queries(queries: DataFrame) -> QueryBlock:
    table = queries.select("doc_id", "text").toArrow()
    texts = pa.array(table.column("text").to_pylist(), pa.string())
    sets = [np.unique(words[i:j]) for _, words, at, _ in term_counts(texts) for i, j in zip(at[:-1], at[1:], strict=True)]
    vocabulary = np.unique(np.concatenate(sets)) if sets else np.zeros(0, np.uint64)
    return QueryBlock(table.column("doc_id").to_numpy(), vocabulary, [np.searchsorted(vocabulary, s) for s in sets])


def document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """In how many rows of ``docs`` each term of the vocabulary occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            total += np.bincount(postings(batch.column(1), vocabulary)[0], minlength=len(vocabulary))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "n"])

    rows = docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(vocabulary), np.int64)
    out[rows.column("term").to_numpy()] = rows.column("n").to_numpy()
    return out


def expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers of many ranges, one after the other."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))


class Shard:
    """The inverted index of one batch, with the largest score per common term and block."""

    def __init__(self, column: pa.Array, vocabulary: np.ndarray, weight: np.ndarray, mean_length: float):
        term, self.row, frequency, lengths = postings(column, vocabulary)
        norm = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * lengths / mean_length)
        self.score = weight[term] * frequency * (SATURATION + 1) / (frequency + norm[self.row])
        self.rows = len(column)
        self.first = np.searchsorted(term, np.arange(len(vocabulary) + 1))
        common = np.argsort(-np.diff(self.first), kind="stable")[:COMMON_TERMS]
        self.place = np.full(len(vocabulary), -1)  #: of each common term among them
        self.place[common] = np.arange(len(common))
        held = np.flatnonzero(self.place[term] >= 0)
        block = self.row[held] // BLOCK_ROWS
        start = np.flatnonzero(np.diff(term[held], prepend=-1) | np.diff(block, prepend=-1))
        self.most = np.zeros((-(-self.rows // BLOCK_ROWS), len(common)), np.float32)
        if len(held):
            self.most[block[start], self.place[term[held[start]]]] = np.maximum.reduceat(self.score[held], start)
        # The same postings row by row, to score single rows.
        by_row = np.argsort(self.row.astype(np.min_scalar_type(self.rows)), kind="stable")
        self.row_term, self.row_score = term[by_row], self.score[by_row]
        self.row_size = np.bincount(self.row, minlength=self.rows)
        self.row_start = np.cumsum(self.row_size) - self.row_size
        self.wanted = np.zeros(len(vocabulary), bool)

    def bounds(self, queries: list[np.ndarray]) -> np.ndarray:
        """What each query's common terms add at most to a document, by block."""
        place = self.place[np.concatenate(queries)]
        owner = np.repeat(np.arange(len(queries)), [len(terms) for terms in queries])
        chosen = np.zeros((len(queries), self.most.shape[1]), np.float32)
        chosen[owner[place >= 0], place[place >= 0]] = 1
        return chosen @ self.most.T

    def full_scores(self, rows: np.ndarray) -> np.ndarray:
        """The scores of ``rows`` for the wanted terms."""
        size = self.row_size[rows]
        at = expand(self.row_start[rows], size)
        return np.bincount(np.repeat(np.arange(len(rows)), size), self.row_score[at] * self.wanted[self.row_term[at]], len(rows))

    def search(self, terms: np.ndarray, bound: np.ndarray, own: np.ndarray, ids: np.ndarray, best: BestMatches, query: int) -> None:
        rare = terms[self.place[terms] < 0]
        at = expand(self.first[rare], self.first[rare + 1] - self.first[rare])
        most = np.bincount(self.row[at], self.score[at], self.rows) + np.repeat(bound, BLOCK_ROWS)[: self.rows]
        most *= 1 + ROUNDING
        most[own] = 0
        self.wanted[terms] = True
        for first in (True, False):  # the most promising rows first: they raise the floor
            rows = np.flatnonzero((most > 0) & (most >= best.floor(query)))
            if first and len(rows) > FIRST_ROWS:
                rows = rows[np.argpartition(most[rows], -FIRST_ROWS)[-FIRST_ROWS:]]
            scores = self.full_scores(rows)
            hits = np.flatnonzero((scores > 0) & (scores >= best.floor(query)))
            best.add(query, ids[rows[hits]], scores[hits])
            most[rows] = 0
        self.wanted[terms] = False


def search_block(docs: DataFrame, queries: QueryBlock, k: int, rows: int, mean_length: float) -> DataFrame:
    frequency = document_frequencies(docs, queries.vocabulary)
    weight = np.log(1 + (rows - frequency + 0.5) / (frequency + 0.5))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestMatches(len(queries.ids), k)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            shard = Shard(batch.column(1), queries.vocabulary, weight, mean_length)
            for a in range(0, len(queries.ids), QUERY_GROUP):
                group = queries.terms[a : a + QUERY_GROUP]
                for q, (terms, bound) in enumerate(zip(group, shard.bounds(group), strict=True), a):
                    shard.search(terms, bound, np.flatnonzero(ids == queries.ids[q]), ids, best, q)
        yield best.rows(queries.ids)

    return docs.mapInArrow(search, MATCHES)


def word_total(docs: DataFrame) -> tuple[int, int]:
    """(rows, words) of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = sum(int(n.sum()) for *_, n in term_counts(batch.column(1)))
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([words])], ["n", "words"])

    row = docs.mapInArrow(count, "n long, words long").agg(F.sum("n"), F.sum("words")).first()
    return row[0] or 0, row[1] or 0


def bm25_search(docs: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, doc_id, score) of the ``k`` best documents for each query row.

    A query is the set of words of a row's whole text; a document is no match
    of itself, and only documents that share a word are matches. Ties go to
    the smaller id. Rows without an id take no part; null texts are empty.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    rows, words = word_total(docs)
    queries = docs.where(is_query)
    blocks = -(-queries.count() // (QUERY_BLOCK // 2)) or 1
    found = None
    for block in range(blocks):
        read = read_queries(queries.where(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)) == block))
        part = search_block(docs, read, k, rows, max(words / max(rows, 1), 1e-9))
        found = part if found is None else found.unionByName(part)
    return merge_matches(found, k).withColumnRenamed("id", "doc_id")


def related_documents(spark, folder: str) -> DataFrame:
    """The ten best BM25 matches of every hundredth document."""
    return bm25_search(spark.read.parquet(f"{folder}/documents.parquet"), F.col("doc_id") % 100 == 0)
