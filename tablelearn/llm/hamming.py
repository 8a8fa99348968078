"""Approximate nearest neighbours by multi-index hashing of binary codes.

Vectors become binary codes: the signs of their coordinates after a learned
rotation (principal axes, then iterative quantisation). A code is split into
8-bit substrings, each an index of its own. Two codes that differ in at most
r bits differ in at most r // m bits of one of the m substrings, so probing
every bucket that near finds all codes within r. Those are ranked by the
cosine of the original vectors.

The radius is learned too: within it lie nearly all true neighbours of a
bounded sample. Queries go against all rows in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.nearest import MATCHES, BestMatches, merge_matches

QUERY_BLOCK = 8192


@dataclass
class CodeModel:
    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, unit: np.ndarray) -> np.ndarray:
        """Packed codes, one byte per substring."""
        return np.packbits((unit - self.mean) @ self.rotation > 0, axis=1)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_codes(vectors: np.ndarray, k: int, within: float = 0.98, steps: int = 30, seed: int = 5) -> CodeModel:
    """Fit the rotation, and the radius that holds ``within`` of the true neighbours."""
    unit = unit_rows(vectors)
    mean, width = unit.mean(axis=0), unit.shape[1]
    axes = np.linalg.eigh(np.atleast_2d(np.cov((unit - mean).T)))[1] if len(unit) > 1 else np.eye(width)
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, width)))[0]
    flat = (unit - mean) @ axes
    for _ in range(steps):
        left, _, right = np.linalg.svd(np.where(flat @ rotation > 0, 1.0, -1.0).T @ flat)
        rotation = (left @ right).T
    model = CodeModel(mean, axes @ rotation, width)
    codes = model.codes(unit)
    distances = []
    for i in range(0, len(unit), max(1, len(unit) // 500)):
        score = unit @ unit[i]
        score[i] = -2
        near = np.argsort(-score)[: min(k, len(unit) - 1)]
        distances += np.bitwise_count(codes[near] ^ codes[i]).sum(axis=1).tolist()
    model.radius = int(np.quantile(distances, within)) if distances else width
    return model


def usable(vector: Column) -> Column:
    """Vectors with a length: no null or non-finite component, and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def search_block(rows: DataFrame, query_ids: np.ndarray, queries: np.ndarray, model: CodeModel, k: int) -> DataFrame:
    """The best matches of one block of queries in each task's share of ``rows``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestMatches(len(queries), k)
        norms = np.sqrt((queries * queries).sum(axis=1))
        codes = model.codes(queries / norms[:, None])
        substrings = codes.shape[1]
        byte = np.arange(256, dtype=np.uint8)
        near = np.bitwise_count(byte[:, None] ^ byte) <= model.radius // substrings
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(0).to_numpy()
            vectors = batch.column(1).flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
            lengths = np.sqrt((vectors * vectors).sum(axis=1))
            index = model.codes(vectors / lengths[:, None])
            buckets = [index[:, j].copy() for j in range(substrings)]
            for q, code in enumerate(codes):
                probed = near[code[0]][buckets[0]]
                for j in range(1, substrings):
                    probed |= near[code[j]][buckets[j]]
                found = np.flatnonzero(probed)
                found = found[np.bitwise_count(index[found] ^ code).sum(axis=1) <= model.radius]
                if len(found) <= k:  # too few in the radius: all rows are candidates
                    found = np.arange(len(ids))
                found = found[ids[found] != query_ids[q]]
                # a row's sum doesn't depend on its place, so equal vectors tie exactly
                best.add(q, ids[found], (vectors[found] * queries[q]).sum(axis=1) / (lengths[found] * norms[q]))
        yield best.rows(query_ids)

    return rows.mapInArrow(search, MATCHES)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, sample: int = 10_000) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest rows of each query row.

    ``vectors`` has vec_id and embedding. Nearness is the cosine in double
    precision, ties go to the smaller id, and a row is no neighbour of itself.
    Rows without an id, and vectors that are null, zero, or hold a null or
    non-finite component, take no part; nor do those of another length than
    most. The code is fitted on ``sample`` rows; every row is indexed.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == width["width"])

    def collect(part: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        table = part.toArrow()
        values = table.column("vector").combine_chunks()
        flat = (values if isinstance(values, pa.Array) else pa.concat_arrays(values.chunks)).flatten().to_numpy()
        return table.column("vec_id").to_numpy(), flat.reshape(-1, width["width"])

    model = learn_codes(collect(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample))[1], k)
    queries = rows.where(is_query)
    blocks = -(-queries.count() // (QUERY_BLOCK // 2)) or 1
    found = None
    for block in range(blocks):
        ids, values = collect(queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block))
        part = search_block(rows, ids, values, model, k)
        found = part if found is None else found.unionByName(part)
    return merge_matches(found, k).withColumnRenamed("id", "vec_id")


def embedding_neighbours(spark, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
