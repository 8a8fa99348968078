"""Exact repeated substrings across a corpus, by window anchors.

A byte is removed if a string of ``min_bytes`` bytes that covers it also
starts earlier: in a document with a smaller id, or earlier in the same one.

Ranking every position would shuffle many times the text, so only anchors are
ranked: among the prefixes (a third of ``min_bytes``) inside each window of
``min_bytes`` bytes, the one of smallest hash. Windows with equal text have
equal anchors, so nothing is missed.

1. Neighbouring windows with one anchor form a run. Runs are sorted by
   (rank of the anchor, rank of the run's whole text). An anchor that occurs
   once is dropped. Of runs with equal text all but the first are repeats.
2. The first runs of an anchor with several texts (around edits and the ends
   of repeated passages) are ranked again at the full length, window by window.

Ranks are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablelearn.llm.textkernel import BASE, byte_rows, mix, powers, row_blocks
from tablelearn.session import materialize

RUNS = "anchor long, variant long, doc_id long, start long, stop long, open boolean"
#: Runs of one anchor that a task compares; more are shared out by window hash.
GROUP_RUNS = 20_000
#: Bytes hashed at once within one text.
PART_BYTES = 4 << 20


class WindowRanks:
    """Hashes of substrings from prefix sums over a byte buffer."""

    def __init__(self, width: int):
        self.width, self.prefix = width, max(1, width // 3)
        self.symbol = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
        self.up = self.down = np.ones(1, np.uint64)

    def sums(self, body: np.ndarray) -> np.ndarray:
        if len(self.up) <= len(body):
            self.up, self.down = powers(BASE, len(body) + 1), powers(pow(BASE, -1, 1 << 64), len(body) + 1)
        total = np.zeros(len(body) + 1, np.uint64)
        np.cumsum(self.symbol[body] * self.up[: len(body)], out=total[1:])
        return total

    def ranks(self, total: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((total[stops] - total[starts]) * self.down[starts] + (stops - starts).astype(np.uint64))

    def windows(self, body: np.ndarray) -> np.ndarray:
        """The rank of every window of a short buffer."""
        at = np.arange(len(body) - self.width + 1)
        return self.ranks(self.sums(body), at, at + self.width)

    def runs(self, body: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """(anchor, variant, row, first window, end of the last window, repeats itself) of all runs."""
        w, k, n = self.width, self.prefix, len(body)
        if n < w:
            return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3 + (np.zeros(0, bool),)
        total = self.sums(body)
        prefixes = mix((total[k:] - total[:-k]) * self.down[: n - k + 1])
        span = w - k + 1
        least, size = prefixes, 1
        while size * 2 <= span:
            least, size = np.minimum(least[:-size], least[size:]), size * 2
        if span > size:
            least = np.minimum(least[: size - span], least[span - size :])
        windows = n - w + 1
        whole = np.zeros(windows + 1, np.int8)  # windows that lie inside one row
        lengths = np.diff(offsets)
        fits = lengths >= w
        np.add.at(whole, offsets[:-1][fits], 1)
        np.add.at(whole, offsets[:-1][fits] + lengths[fits] - w + 1, -1)
        inside = np.cumsum(whole[:windows], dtype=np.int8) > 0
        new = np.ones(windows, bool)
        new[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
        new[offsets[:-1][fits]] = True
        first = np.flatnonzero(new)
        last = np.append(first[1:], windows) - 1
        kept = inside[first]
        first, last = first[kept], last[kept]
        view = np.lib.stride_tricks.sliding_window_view(prefixes, span)
        twice = np.zeros(len(first), bool)
        for i in range(0, len(first), 1 << 15):
            a, b = first[i : i + (1 << 15)], last[i : i + (1 << 15)]
            twice[i : i + (1 << 15)] = a + view[a].argmin(axis=1) != b + span - 1 - view[b][:, ::-1].argmin(axis=1)
        row = np.searchsorted(offsets, first, "right") - 1
        return least[first], self.ranks(total, first, last + w), row, first - offsets[row], last + w - offsets[row], twice


def text_runs(ranks: WindowRanks, ids: np.ndarray, column: pa.Array) -> Iterator[list[np.ndarray]]:
    """Runs of each block of texts; a very long text is read in overlapping parts."""
    body, offsets = byte_rows(column)
    for a, b in row_blocks(offsets):
        size, step = int(offsets[b] - offsets[a]), PART_BYTES - ranks.width + 1
        for part in range(0, max(1, size - ranks.width + 1), step if b - a == 1 else max(size, 1)):
            low, high = offsets[a] + part, offsets[b] if b - a > 1 else min(offsets[b], offsets[a] + part + PART_BYTES)
            at = offsets[a : b + 1] - offsets[a] if b - a > 1 else np.array([0, high - low])
            anchor, variant, row, start, stop, twice = ranks.runs(body[low:high], at)
            yield [anchor, variant, ids[a:b][row], start + part, stop + part, twice]


def find_runs(docs: DataFrame, width: int) -> DataFrame:
    """Runs of equal anchor. Within a batch only the first of equal runs keeps
    its anchor; the others are known repeats (null anchor), so a passage that
    a third of all documents share reaches the shuffle a few times per task."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = WindowRanks(width)
        for batch in batches:
            parts = list(text_runs(ranks, batch.column(0).to_numpy(), batch.column(1)))
            if not parts:
                continue
            anchor, variant, doc, start, stop, twice = map(np.concatenate, zip(*parts, strict=True))
            order = np.lexsort((start, doc, variant, anchor))
            a, v, d, s = anchor[order], variant[order], doc[order], start[order]
            head = np.ones(len(order), bool)
            head[1:] = (a[1:] != a[:-1]) | (v[1:] != v[:-1])
            lead = np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))
            later = (d != d[lead]) | (s != s[lead])
            yield pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64), mask=later), pa.array(np.where(later, 0, v.view(np.int64))), pa.array(d), pa.array(s), pa.array(stop[order]), pa.array(twice[order])],
                ["anchor", "variant", "doc_id", "start", "stop", "open"],
            )

    return docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, RUNS)


def resolve_runs(runs: DataFrame) -> DataFrame:
    """(doc_id, start, stop, anchor, shares): repeats have a null anchor, runs
    still to be compared window by window keep theirs."""
    from pyspark.sql import Window

    known = runs.where("anchor is null").select("doc_id", "start", "stop", F.lit(None).cast("long").alias("anchor"), F.lit(1).alias("shares"))
    by_anchor = Window.partitionBy("anchor")
    texts = Window.partitionBy("anchor").orderBy("variant", "doc_id", "start")
    place = F.struct("doc_id", "start")
    ranked = (
        runs.where("anchor is not null")
        .withColumn("before", F.lag("variant").over(texts))
        .withColumn("lead", F.when(F.col("before").isNull() | (F.col("before") != F.col("variant")), place))
        .withColumn("lead", F.last("lead", ignorenulls=True).over(texts.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("first", F.col("lead") == place)
        .withColumn("texts", F.sum(F.when(F.col("before").isNull() | (F.col("before") != F.col("variant")), 1).otherwise(0)).over(by_anchor))
    )
    kept = ranked.where("not first or texts > 1 or open")
    return known.unionByName(
        kept.select("doc_id", "start", "stop", F.when(F.col("first"), F.col("anchor")).alias("anchor"), F.ceil(F.col("texts") / GROUP_RUNS).cast("int").alias("shares"))
    )


def compare_windows(docs: DataFrame, open_runs: DataFrame, width: int) -> DataFrame:
    """(doc_id, start, stop) of windows of open runs that occur earlier in another or the same run."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                body = text.as_py().encode()
                rows += [(r["anchor"], doc, r["start"], body[r["start"] : r["stop"]], r["shares"], share) for r in runs for share in range(r["shares"])]
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["anchor", "doc_id", "start", "body", "shares", "share"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, group, seen = WindowRanks(width), None, np.zeros(0, np.uint64)
        for batch in batches:  # sorted by group, then by place
            body, offsets = byte_rows(batch.column(3))
            if not batch.num_rows:
                continue
            anchor, doc, start, shares, share = (batch.column(i).to_numpy() for i in (0, 1, 2, 4, 5))
            total = ranks.sums(body)
            counts = np.diff(offsets) - width + 1
            row = np.repeat(np.arange(len(counts)), counts)
            at = np.arange(len(row)) - (np.cumsum(counts) - counts)[row]
            rank = ranks.ranks(total, offsets[row] + at, offsets[row] + at + width)
            mine = (rank >> np.uint64(8)) % shares[row].astype(np.uint64) == share[row].astype(np.uint64)
            row, at, rank = row[mine], at[mine], rank[mine]
            new = np.ones(len(anchor), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (share[1:] != share[:-1])
            of = np.cumsum(new)
            order = np.lexsort((start[row] + at, doc[row], rank, of[row]))
            r, o, a, d, s = rank[order], of[row][order], at[order], doc[row][order], (start[row] + at)[order]
            head = np.ones(len(order), bool)
            head[1:] = (r[1:] != r[:-1]) | (o[1:] != o[:-1])
            lead = np.maximum.accumulate(np.where(head, np.arange(len(order)), 0)) if len(order) else order
            later = (d != d[lead]) | (s != s[lead])
            if group == (anchor[0], share[0]):
                later |= (o == of[0]) & np.isin(r, seen)
            else:
                seen = np.zeros(0, np.uint64)
            tail = o == of[-1]
            seen = np.union1d(seen, r[tail]) if of[-1] == of[0] else np.unique(r[tail])
            group = (anchor[-1], share[-1])
            d, s = d[later], s[later]
            order = np.lexsort((s, d))
            d, s = d[order], s[order]
            cut_here = np.ones(len(d), bool)
            cut_here[1:] = (d[1:] != d[:-1]) | (s[1:] > s[:-1] + 1)
            head = np.flatnonzero(cut_here)
            end = np.append(head[1:], len(d))[: len(head)] - 1
            yield pa.RecordBatch.from_arrays([pa.array(d[head]), pa.array(s[head]), pa.array(s[end] + width)], ["doc_id", "start", "stop"])

    wanted = open_runs.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "stop", "shares")).alias("runs"))
    pieces = docs.join(wanted, "doc_id").select("doc_id", "text", "runs").mapInArrow(cut, "anchor long, doc_id long, start long, body binary, shares int, share int")
    return pieces.repartition("anchor", "share").sortWithinPartitions("anchor", "share", "doc_id", "start").mapInArrow(compare, "doc_id long, start long, stop long")


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def cut_out(docs: DataFrame, spans: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` (doc_id, text) without the byte ranges of ``spans`` (doc_id, start,
    stop), which may overlap: doc_id, kept, n_bytes, the merged spans, and the columns to ``keep``."""
    joined = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                body = (text.as_py() or "").encode()
                gone = merge_spans([(s["start"], s["stop"]) for s in spans or []])
                edges = [0, *(x for span in gone for x in span), len(body)]
                kept.append(b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                sizes.append(len(body))
                removed.append([{"start": a, "stop": min(b, len(body))} for a, b in gone])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, kind), *batch.columns[3:]], ["doc_id", "kept", "n_bytes", "spans", *keep])

    schema = StructType.fromDDL("doc_id long, kept binary, n_bytes long, spans array<struct<start: long, stop: long>>")
    schema = StructType(schema.fields + docs.select(*keep).schema.fields)
    return docs.join(joined, "doc_id", "left").select("doc_id", "text", "spans", *keep).mapInArrow(cut, schema)


def remove_repeats(docs: DataFrame, min_bytes: int = 100, keep: tuple[str, ...] = ()) -> DataFrame:
    """Remove every byte covered by a repeat of at least ``min_bytes`` bytes.

    ``docs`` has doc_id and text; other columns come along if ``keep`` names
    them (``kept``, ``n_bytes`` and ``spans`` can't). Returns doc_id,
    kept (binary: the bytes that stay, which may begin or end inside a
    character), n_bytes, and spans (the removed byte ranges, disjoint, in
    order). A null text counts as empty. Rows without a doc_id are returned
    whole and take no part. Rows that repeat a doc_id count as one document:
    they don't remove each other, and what is found in one is removed from all.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *keep)
    found = materialize(resolve_runs(find_runs(docs, min_bytes)), "repeated-runs")
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    more = compare_windows(texts, found.where("anchor is not null"), min_bytes)
    spans = found.where("anchor is null").select("doc_id", "start", "stop").unionByName(more)
    return cut_out(docs, spans, keep)


def repeated_bytes(spark, folder: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed as repeats, and the SHA-256 of the rest."""
    cleaned = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
