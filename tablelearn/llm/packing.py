"""Harmonic packing of tokenised documents into fixed-length sequences.

Every document's ids are cut into pieces whose lengths are reciprocal shares
of the capacity: 1, 1/2, 1/4, ... A bin of the class 1/k always takes k
pieces, so each task fills its own bins without knowing the others' and
without a shuffle. The last bin of a class may hold fewer pieces; it is split
into runs of 2^j pieces, whose lengths are powers of two and need no padding.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern of the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, sequence_length long"


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, for the characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class DocumentTokenizer:
    """Ids of a byte-level BPE vocabulary file (``tokenizers`` JSON).

    The ids are those of the ``tokenizers`` library: the string of an added
    token becomes that token's id. ``tiktoken`` computes them from the
    same vocabulary in a quarter of the time; a text it can't split (such as
    millions of spaces) goes through ``tokenizers``.
    """

    def __init__(self, vocabulary: bytes):
        import tiktoken

        self.vocabulary = vocabulary
        self.slow = None
        model = json.loads(vocabulary)
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        byte = byte_symbols()
        ranks = {bytes(byte[c] for c in piece): i for piece, i in model["model"]["vocab"].items() if piece not in special}
        self.fast = tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except BaseException as error:  # the splitter's own panics are no Exception
            if isinstance(error, (KeyboardInterrupt, SystemExit, MemoryError)):
                raise
            if self.slow is None:
                from tokenizers import Tokenizer

                self.slow = Tokenizer.from_buffer(self.vocabulary)
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)


def cut_lengths(tokens: int, capacity: int) -> list[int]:
    """Full sequences first, then the binary parts of the rest, longest first."""
    rest = tokens % capacity
    return [capacity] * (tokens // capacity) + [1 << j for j in range(rest.bit_length() - 1, -1, -1) if rest >> j & 1]


def place(lengths: np.ndarray, capacity: int, first_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence id, offset, sequence length) of each piece of one task."""
    sequence, offset, filled = (np.zeros(len(lengths), np.int64) for _ in range(3))
    for size in np.unique(lengths).tolist():
        mine = np.flatnonzero(lengths == size)
        per_bin = capacity // size
        full = len(mine) // per_bin
        runs = [per_bin] * full + [1 << j for j in range(per_bin.bit_length() - 1, -1, -1) if (len(mine) - full * per_bin) >> j & 1]
        runs = np.array(runs, np.int64)
        of = np.repeat(np.arange(len(runs)), runs)
        sequence[mine] = first_id + of
        offset[mine] = (np.arange(len(mine)) - (np.cumsum(runs) - runs)[of]) * size
        filled[mine] = runs[of] * size
        first_id += len(runs)
    return sequence, offset, filled


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = 2048,
    end_id: int = 1,
    bin_group: int = 1 << 18,
) -> DataFrame:
    """Cut the tokens of ``docs`` (doc_id, text) into sequences.

    ``vocabulary`` is the path of the vocabulary file, read where the job
    starts. A null or empty text is the end id alone; repeated rows are packed
    as often as they occur; an empty table gives no rows. Other columns are
    ignored. ``capacity`` is a power of two. A task places ``bin_group``
    pieces at a time, which bounds its memory.

    Returns one row per piece: its document, start, length, CRC-32 of its ids,
    the document's token count, the sequence, the offset there, and that
    sequence's length (``capacity`` or another power of two: no padding).
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    with open(vocabulary, "rb") as file:
        model = file.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = DocumentTokenizer(model)
        next_id = TaskContext.get().partitionId() << 40
        held: list[tuple] = []

        def placed() -> pa.RecordBatch:
            nonlocal next_id
            table = np.array([h[1:] for h in held], np.int64).reshape(-1, 4)
            sequence, offset, filled = place(table[:, 1], capacity, next_id)
            next_id = int(sequence.max()) + 1
            ids = pa.array([h[0] for h in held], pa.int64())
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "sequence_length"]
            held.clear()
            return pa.RecordBatch.from_arrays([ids, *(pa.array(x) for x in (*table.T, sequence, offset, filled))], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(tokenizer.ids(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                start, body = 0, memoryview(ids).cast("B")
                for length in cut_lengths(len(ids), capacity):
                    held.append((doc_id, start, length, zlib.crc32(body[4 * start : 4 * (start + length)]), len(ids)))
                    start += length
                if len(held) >= bin_group:
                    yield placed()
        if held:
            yield placed()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


def documents_packed(spark, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Every document of ``<folder>/documents.parquet`` packed into 2048-token sequences."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary)
