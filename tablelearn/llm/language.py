"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. A letter trigram is the
product of its letters' vectors, the first rotated twice and the second once,
so order matters. A text or a language is the sum (bundle) of its trigrams'
vectors, and a text gets the language of the nearest bundle by cosine.

Bundling is linear: the dot product of a text with a language is the sum of
its trigrams' dot products, which are tabled once per model. The length of a
text's bundle follows from its trigram counts, as the vectors of different
trigrams are almost orthogonal (an error of about one over the square root of
the dimension).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Letter slots: a-z have their own, other letters share the rest by code point.
SLOTS = 128
NOT_LETTER = 0
BLOCK_CHARS = 2 << 20


class LetterReader:
    """Letter slots of texts, looked up per code point and learned as they appear."""

    def __init__(self):
        self.slot = np.full(0x110000, -1, np.int16)

    def trigrams(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(trigram around every letter, offsets of the texts in that array).

        A neighbour that is no letter, or lies outside the text, reads as a gap.
        """
        lengths = np.array([len(t) + 1 for t in texts], np.int64)
        points = np.frombuffer((" " + " ".join(texts) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
        slots = self.slot[points]
        if (slots < 0).any():
            for p in np.unique(points[slots < 0]).tolist():
                low = ord(chr(p).lower()[0])
                self.slot[p] = NOT_LETTER if not chr(p).isalpha() else low - 96 if 97 <= low <= 122 else 27 + low % (SLOTS - 27)
            slots = self.slot[points]
        slots = slots.astype(np.int32)
        at = np.flatnonzero(slots)
        grams = (slots[at - 1] * SLOTS + slots[at]) * SLOTS + slots[at + 1] if len(at) else np.zeros(0, np.int32)
        return grams, np.searchsorted(at, np.concatenate([[0], np.cumsum(lengths)]))


def text_blocks(texts: list[str]) -> Iterator[tuple[int, int]]:
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BLOCK_CHARS:
            yield first, i
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)


@dataclass
class LanguageModel:
    languages: list[str]
    grams: np.ndarray  #: trigrams seen in training, ascending
    scores: np.ndarray  #: dot product of each trigram with each unit-length language bundle
    dimension: int


def gram_counts(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """(lang, gram, n) over all rows of ``docs``, added up within each batch first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = LetterReader()
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            langs = batch.column(0).dictionary_encode()
            code = langs.indices.to_numpy()
            totals: dict[int, np.ndarray] = {}
            for a, b in text_blocks(texts):
                grams, at = reader.trigrams(texts[a:b])
                owner = np.repeat(code[a:b], np.diff(at))
                for k in np.unique(owner).tolist():
                    totals[k] = totals.get(k, 0) + np.bincount(grams[owner == k], minlength=SLOTS**3)
            for k, total in totals.items():
                seen = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array([langs.dictionary[k].as_py()] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(total[seen].astype(np.int64))], ["lang", "gram", "n"])

    rows = docs.select(F.col(lang).cast("string"), F.col(text).cast("string")).where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    return rows.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def train_languages(docs: DataFrame, text: str = "text", lang: str = "lang", dimension: int = 4096, seed: int = 7) -> LanguageModel:
    """Bundle the trigrams of every labelled row into one vector per language.

    What reaches the driver is bounded by languages times possible trigrams.
    Rows without text or language take no part.
    """
    rows = gram_counts(docs, text, lang).toPandas()
    languages = sorted(rows["lang"].unique())
    grams = np.sort(rows["gram"].unique()).astype(np.int64)
    counts = np.zeros((len(grams), len(languages)), np.float32)
    counts[np.searchsorted(grams, rows["gram"]), np.searchsorted(np.array(languages, object), rows["lang"].to_numpy(object))] = rows["n"]
    letters = np.random.default_rng(seed).integers(0, 2, (SLOTS, dimension), dtype=np.int8) * 2 - 1
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)

    def bound(part: np.ndarray) -> np.ndarray:
        return (first[part // SLOTS**2] * second[part // SLOTS % SLOTS] * letters[part % SLOTS]).astype(np.float32)

    parts = np.array_split(np.arange(len(grams)), max(1, len(grams) // 2048))
    bundles = sum((bound(grams[p]).T @ counts[p] for p in parts), np.zeros((dimension, len(languages)), np.float32))
    bundles /= np.maximum(np.linalg.norm(bundles, axis=0), 1e-9)
    scores = np.concatenate([bound(grams[p]) @ bundles for p in parts]) if len(grams) else np.zeros((0, len(languages)))
    return LanguageModel([str(x) for x in languages], grams.astype(np.int32), scores.astype(np.float32), dimension)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with (lang_pred string, lang_score double) added.

    ``und`` with score 0 marks a text that is null or has no letter, and every
    text if the model has no language. Ties go to the first language by name.
    """
    plain = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    schema = docs.select(*plain).schema.add("lang_pred", "string").add("lang_score", "double")
    column = plain.index(text)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, row = LetterReader(), np.zeros(SLOTS**3, np.int32)
        row[model.grams] = np.arange(1, len(model.grams) + 1)
        table = np.vstack([np.zeros((1, len(model.languages)), np.float32), model.scores])
        for batch in batches:
            texts = [t or "" for t in batch.column(column).to_pylist()]
            names: list[str] = []
            scores: list[float] = []
            for a, b in text_blocks(texts):
                grams, at = reader.trigrams(texts[a:b])
                known = row[grams]
                for i, j in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
                    if i == j or not model.languages:
                        names.append("und")
                        scores.append(0.0)
                        continue
                    counts = np.unique(grams[i:j], return_counts=True)[1].astype(np.float64)
                    near = table[known[i:j]].sum(axis=0, dtype=np.float64) / np.sqrt(model.dimension * (counts @ counts))
                    best = int(near.argmax())
                    names.append(model.languages[best])
                    scores.append(float(min(max(near[best], 0.0), 1.0)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*batch.schema.names, "lang_pred", "lang_score"])

    return docs.select(*plain).mapInArrow(predict, schema)


def drop_unknown_languages(found: DataFrame, text: str = "text", lang: str = "lang", share: float = 0.4) -> DataFrame:
    """Rows of ``found`` (from ``identify``) whose text fits the predicted language.

    Texts in a language that no labelled row has score far lower than those of
    the nearest known one. A text stays if its score is at least ``share`` of
    what 99% of the rows labelled with that language reach. Scores grow with
    length, so texts are compared with those of equal length (letters, to a
    power of two), or of the next shorter one that labelled rows have; texts
    shorter than all of them stay. ``und`` goes.
    """
    size = F.floor(F.log2(F.length(F.regexp_replace(text, r"\P{L}+", "")) + F.lit(0.5)))
    scored = found.where("lang_pred != 'und'").withColumn("_size", size)
    least = (
        scored.where(F.col(lang) == F.col("lang_pred"))
        .groupBy(F.col("lang_pred").alias("_known"), F.col("_size").alias("_since"))
        .agg((F.percentile_approx("lang_score", 0.01) * share).alias("_least"))
        .withColumn("_until", F.lead("_since").over(Window.partitionBy("_known").orderBy("_since")))
    )
    fits = (F.col("lang_pred") == F.col("_known")) & (F.col("_size") >= F.col("_since")) & (F.col("_until").isNull() | (F.col("_size") < F.col("_until")))
    return scored.join(F.broadcast(least), fits, "left").where("_least is null or lang_score >= _least").select(*found.columns)


def learns_language(doc_id: Column) -> Column:
    """Rows a language may be learned from: crc32 of the id as text, modulo 3, is not 1."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1


def document_languages(spark, folder: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_languages(docs.where(learns_language(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (~learns_language(F.col("doc_id"))).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
