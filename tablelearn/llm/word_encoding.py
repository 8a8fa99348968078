"""Byte-level BPE encoding in which every distinct word is encoded once.

The split pattern cuts a text into words that are encoded on their own, and a
corpus repeats its words endlessly. So texts are turned into numbers of words
by position, block by block; the distinct words of all blocks meet in one
shuffle, where each is encoded once; and the ids go back to the blocks, which
put them in place of the numbers.

No row stands for a single occurrence: a frequent word has one row per block,
whatever its count, so it never fills a task.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.packing import SPLIT_PATTERN
from tablelearn.llm.textkernel import byte_rows, list_column, row_blocks

#: Bytes of text whose distinct words are sent on together.
BLOCK_BYTES = 32 << 20
#: Encoded words that are packed by block together on their way back.
PACKED_WORDS = 500_000
TEXTS = pa.schema({"block": pa.int64(), "doc_ids": pa.list_(pa.int64()), "sizes": pa.list_(pa.int32()), "numbers": pa.binary()})
WORDS = pa.schema({"block": pa.int64(), "steps": pa.binary(), "sizes": pa.binary(), "ids": pa.binary()})
OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTED = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte string of every id, from a file of base64 strings and ids."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class WordSplitter:
    """Where the matches of ``SPLIT_PATTERN`` begin, for many texts at once.

    The pattern takes runs of characters of one kind (letters, numbers, other
    signs, white space) with these exceptions: a space belongs to the run
    after it, any other last character of white space before a run stands
    alone, and an apostrophe that begins a match takes ``CONTRACTED`` letters.
    """

    def __init__(self):
        every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        kinds = np.full(len(every), OTHER, np.uint8)
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
            for run in regex.finditer(pattern, every):
                kinds[run.start() : run.end()] = kind
        self.kinds = np.insert(kinds, 0xD800, np.full(0x800, OTHER, np.uint8))

    def kind_of_bytes(self, body: np.ndarray) -> np.ndarray:
        """The kind of the character that each byte belongs to."""
        kinds = self.kinds[body]
        for size, lead in ((2, 0xC0), (3, 0xE0), (4, 0xF0)):
            at = np.flatnonzero((body >= lead) & (body < lead + (0x100 >> size)))
            point = body[at].astype(np.int64) - lead
            for i in range(1, size):
                point = (point << 6) + (body[at + i] & 0x3F)
            for i in range(size):
                kinds[at + i] = self.kinds[point]
        return kinds

    def starts(self, body: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """First byte of every match; matches leave no gaps and end with their text."""
        if not len(body):
            return np.zeros(0, np.int64)
        kinds = self.kind_of_bytes(body)
        edge = np.zeros(len(body) + 1, bool)
        edge[offsets] = True
        start = edge[:-1].copy()
        start[1:] |= (kinds[1:] != kinds[:-1]) & ((body[:-1] != 0x20) | (kinds[1:] == SPACE))
        last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~edge[1:-1])
        while (inner := (body[last] & 0xC0) == 0x80).any():
            last = last - inner
        start[last] = True
        quote = np.flatnonzero(start & (body == 0x27))
        for letters in CONTRACTED:
            stop = quote + 1 + len(letters)
            at = quote[stop <= len(body)]
            for i, letter in enumerate(letters, 1):
                at = at[(body[at + i] == letter) & ~edge[at + i]]
            start[at + 1] = False
            stop = at + 1 + len(letters)
            start[stop[stop < len(body)]] = True
        return np.flatnonzero(start)


def word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list, list[np.ndarray], pa.Array]]:
    """(block id, doc ids, the numbers of each document's words by position, the distinct words by number).

    The block id holds a digest of the distinct words, so blocks of two reads
    have the same id only if their words have the same numbers.
    """
    splitter, blocks = WordSplitter(), 0
    none = pa.array([], pa.string())
    doc_ids, numbers, names, held = [], [], none, 0

    def block() -> tuple:
        digest = hashlib.sha256(repr((TaskContext.get().partitionId(), blocks)).encode())
        for buffer in names.buffers()[1:]:
            digest.update(buffer or b"")
        return int.from_bytes(digest.digest()[:8], "little", signed=True), doc_ids, numbers, names

    for batch in batches:
        body, offsets = byte_rows(batch.column(1))
        doc_ids += batch.column(0).to_pylist()
        held += len(body)
        parts, cuts = [pa.DictionaryArray.from_arrays(pa.array([], pa.int32()), names)], []
        for a, b in row_blocks(offsets):
            at = offsets[a : b + 1] - offsets[a]
            text = body[offsets[a] : offsets[b]]
            starts = splitter.starts(text, at)
            bounds = np.append(starts, len(text)).astype(np.int32)
            parts.append(pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(text)).dictionary_encode())
            cuts.append(np.searchsorted(starts, at[1:-1]))
        known, *found = pa.chunked_array(parts).unify_dictionaries().chunks
        names = known.dictionary
        for part, cut in zip(found, cuts, strict=True):
            numbers += np.split(part.indices.to_numpy().copy(), cut)
        if held >= BLOCK_BYTES:
            yield block()
            doc_ids, numbers, names, held, blocks = [], [], none, 0, blocks + 1
    if doc_ids:
        yield block()
    # The worker process lives on beside those of later stages.
    doc_ids, numbers, names = [], [], none
    pa.default_memory_pool().release_unused()


def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, _, _, names in word_blocks(batches):
        n = len(names)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(n, block)), pa.array(np.arange(n, dtype=np.int32)), names], ["block", "number", "word"])


def pack(values: np.ndarray) -> bytes:
    """Small whole numbers compressed: byte by byte, as their high bytes are mostly zero."""
    planes = np.ascontiguousarray(values, "<i4").view(np.uint8).reshape(-1, 4).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    count = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 4 * count, "zstd", asbytes=True), np.uint8).reshape(4, count)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


def numbered_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, doc_ids, numbers, _ in word_blocks(batches):
        for i in range(0, len(doc_ids), 500):
            part = numbers[i : i + 500]
            row = {"block": block, "doc_ids": doc_ids[i : i + 500], "sizes": [len(n) for n in part], "numbers": pack(np.concatenate(part))}
            yield pa.RecordBatch.from_pylist([row], TEXTS)


def packed_words(found: pa.Table) -> pa.RecordBatch:
    """One row per block of ``found`` (block, number, ids)."""
    found = found.take(pa.array(np.lexsort((found["number"], found["block"]))))
    blocks, first = np.unique(found["block"].to_numpy(), return_index=True)
    rows = []
    for block, a, b in zip(blocks.tolist(), first, [*first[1:], len(found)], strict=True):
        part = found.slice(a, b - a)
        steps = np.diff(part["number"].to_numpy(), prepend=0)
        rows.append({"block": block, "steps": pack(steps), "sizes": pack(pc.list_value_length(part["ids"]).to_numpy()), "ids": pack(pc.list_flatten(part["ids"]).to_numpy())})
    return pa.RecordBatch.from_pylist(rows, WORDS)


def put_ids(texts: pa.Table, words: pa.Table) -> pa.Table:
    """The ids of every text of a block, in place of the numbers of its words."""
    none = [np.zeros(0, np.int32)]
    order = np.argsort(np.concatenate(none + [np.cumsum(unpack(p)) for p in words["steps"].to_pylist()]))
    size = np.concatenate(none + [unpack(p) for p in words["sizes"].to_pylist()])
    values = np.concatenate(none + [unpack(p) for p in words["ids"].to_pylist()])
    first = (np.cumsum(size, dtype=np.int64) - size)[order]
    size = size[order]
    most, parts = -1, []
    for row in texts.select(["doc_ids", "sizes", "numbers"]).to_batches(max_chunksize=1):
        numbers = unpack(row["numbers"][0].as_py())
        most = max(most, int(numbers.max(initial=-1)))
        if most >= len(order):
            break
        sizes = size[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        found = values[np.arange(ends[-1]) + np.repeat(first[numbers] - ends[:-1], sizes)].astype("<u4")
        cuts = np.concatenate([[0], np.cumsum(row["sizes"].flatten().to_numpy())])
        offsets, doc_ids = pa.py_buffer((4 * ends[cuts]).astype(np.int32)), row["doc_ids"].flatten()
        parts.append(pa.RecordBatch.from_arrays([doc_ids, pa.BinaryArray.from_buffers(pa.binary(), len(doc_ids), [None, offsets, pa.py_buffer(found)])], ["doc_id", "ids"]))
    if most + 1 != len(order):
        raise RuntimeError("the documents came in another order when read again; write them to a table first")
    return pa.Table.from_batches(parts, pa.schema({"doc_id": pa.int64(), "ids": pa.binary()}))


def encode_texts_by_word(docs: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text), without special tokens.

    ``ids`` holds the ids one after another as little-endian unsigned 32-bit
    integers, as token files do.

    ``ranks`` is the path of the vocabulary's rank file, read where the job
    starts. A null or empty text has no ids; repeated rows each have theirs;
    an empty table gives no rows; other columns are ignored.

    ``docs`` is read twice and must give the same rows in the same order, as
    files do; the job fails if it doesn't.
    """
    table = read_ranks(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        last, last_ids, held = None, None, []
        for batch in batches:
            words = batch.column(2).dictionary_encode()
            ids = []
            for word in words.dictionary.to_pylist():
                if word != last:
                    last, last_ids = word, np.array(encoding._encode_single_piece(word), np.int32)
                ids.append(last_ids)
            held.append(pa.table({"block": batch.column(0), "number": batch.column(1), "ids": list_column(ids, pa.int32()).take(words.indices)}))
            if sum(map(len, held)) >= PACKED_WORDS:
                yield packed_words(pa.concat_tables(held))
                held = []
        if held:
            yield packed_words(pa.concat_tables(held))

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    words = docs.mapInArrow(distinct_words, "block long, number int, word string").repartition("word").sortWithinPartitions("word")
    encoded = words.mapInArrow(encode, "block long, steps binary, sizes binary, ids binary")
    texts = docs.mapInArrow(numbered_texts, "block long, doc_ids array<long>, sizes array<int>, numbers binary")
    return texts.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(put_ids, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` (with ``ids`` as encoding returns them) and the bytes that they stand for, as ``decoded``.

    The ids are joined with the table of byte strings, one per id of the
    vocabulary, which every task holds. Null ids have null bytes. An id that
    the vocabulary lacks fails the job. A column named ``decoded`` is replaced.
    """
    strings = {rank: token for token, rank in read_ranks(ranks).items()}
    plain = [c for c in encoded.columns if c != "decoded"]
    column = plain.index("ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if not ids.is_valid else b"".join([strings[i] for i in np.frombuffer(ids.as_buffer(), "<u4").tolist()]) for ids in batch.column(column)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*plain, "decoded"])

    return encoded.select(*plain).mapInArrow(decode, encoded.select(*plain).schema.add("decoded", "binary"))


def encoded_documents(spark, folder: str, ranks: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: its token count and digests of the ids and of the decoded bytes."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = decode_ids(encode_texts_by_word(spark.read.parquet(f"{folder}/documents.parquet"), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
