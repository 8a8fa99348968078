"""Fill-in-middle training texts.

A text is cut at two random places, and its middle is moved to the end, so
that a model learns to write what lies between a given beginning and ending.

Cuts are made in the bytes of the text but counted in characters. Most
characters take one byte, so only the exceptions are recorded: where each
longer character lies, and how many bytes longer all of them so far are. A
binary search among them turns one count into the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.textkernel import byte_rows, row_blocks

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
INFILLED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class CharacterIndex:
    """Places of characters in UTF-8 bytes, by the characters longer than one byte."""

    def __init__(self, body: np.ndarray):
        self.first_byte = np.flatnonzero(body >= 0xC0)
        lead = body[self.first_byte]
        self.excess = np.zeros(len(lead) + 1, np.int64)
        np.cumsum(1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0), out=self.excess[1:])
        self.place = self.first_byte - self.excess[:-1]

    def characters(self, places: np.ndarray) -> np.ndarray:
        """Characters that begin before each of these bytes, which begin characters themselves."""
        return places - self.excess[np.searchsorted(self.first_byte, places)]

    def bytes(self, places: np.ndarray) -> np.ndarray:
        """Bytes before each of these characters."""
        return places + self.excess[np.searchsorted(self.place, places)]


def cut_places(body: np.ndarray, offsets: np.ndarray, draws: np.ndarray, unit: str) -> tuple[np.ndarray, ...]:
    """Per row: its units, the two cuts in bytes, and the characters before and between them."""
    index = CharacterIndex(body)
    begins = index.characters(offsets)
    if unit == "word":
        letter = LETTER[body]
        start = (body & 0xC0) != 0x80
        start[1:] &= ~(letter[1:] & letter[:-1])
        start[offsets[:-1][np.diff(offsets) > 0]] = True
        units = np.append(np.flatnonzero(start), len(body))
        base = np.searchsorted(units, offsets)
    else:
        base = begins
    n = np.diff(base)
    cuts = base[:-1] + np.sort(draws.T[:2] % (n + 1), axis=0)
    cuts = units[cuts] if unit == "word" else index.bytes(cuts)
    before = index.characters(cuts)
    return n, cuts[0], cuts[1], before[0] - begins[:-1], before[1] - before[0]


def fill_in_middle(docs: DataFrame, seed: int = 1, unit: str = "word", plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """One fill-in-middle text per row of ``docs`` (doc_id, text).

    Cuts lie between units: with ``word``, runs of the letters A-Z and a-z and
    single other characters; with ``char``, characters. ``form`` is ``plain``
    for a text left as it is (``plain_percent`` of them, empty ones, and those
    that contain a marker), ``spm`` where the suffix comes first
    (``suffix_first_percent`` of the others), else ``psm``.

    The draws depend on ``seed`` and doc_id alone, so rows that repeat an id
    are cut by the same draws, as are those without one. A null text counts as
    empty; an empty table gives no rows; other columns are ignored.

    Returns doc_id, the number of units ``n``, ``form``, the characters of
    prefix and middle (null if plain), and the ``output``.
    """
    if unit not in ("word", "char"):
        raise ValueError(f"unknown unit {unit!r}")
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            body, offsets = byte_rows(batch.column(2))
            draws = byte_rows(batch.column(1))[0].view(">u4").reshape(-1, 8).astype(np.int64)
            for a, b in row_blocks(offsets):
                at = offsets[a : b + 1] - offsets[a]
                block = body[offsets[a] : offsets[b]]
                n, first, second, before, between = cut_places(block, at, draws[a:b], unit)
                raw, forms, outputs = block.tobytes(), [], []
                for i, j, p, m, (plain, order) in zip(*(x.tolist() for x in (at[:-1], at[1:], first, second, draws[a:b, 2:4] % 100)), strict=True):
                    text = raw[i:j]
                    if not text or plain >= 100 - plain_percent or any(mark in text for mark in marks):
                        forms.append("plain")
                        outputs.append(text)
                        continue
                    prefix, middle, suffix = marks[0] + raw[i:p], marks[2] + raw[p:m], marks[1] + raw[m:j]
                    forms.append("spm" if order < suffix_first_percent else "psm")
                    outputs.append(suffix + prefix + middle if order < suffix_first_percent else prefix + suffix + middle)
                plain = np.array([f == "plain" for f in forms], bool)
                columns = [batch.column(0)[a:b], pa.array(n), pa.array(forms), pa.array(before, mask=plain), pa.array(between, mask=plain), pa.array(outputs, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    doc_id = F.col("doc_id").cast("long")
    draw = F.unhex(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256))
    return docs.select(doc_id.alias("doc_id"), draw.alias("draw"), F.col("text").cast("string").alias("text")).mapInArrow(move, INFILLED)


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    in_order = F.when(form == "psm", F.concat(part[1], part[3], part[2])).otherwise(F.concat(part[2], part[3], part[1]))
    return F.when(form == "plain", output).otherwise(in_order)


def infilled_documents(spark, folder: str) -> DataFrame:
    """Every document as a fill-in-middle text: its form, lengths, and digests of the output and of the text restored from it."""
    made = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    digests = {"output_sha256": F.col("output"), "restored_sha256": restored_text(F.col("output"), F.col("form"))}
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *[F.sha2(text.cast("binary"), 256).alias(name) for name, text in digests.items()])
