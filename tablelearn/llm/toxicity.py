"""Toxicity classifier that mentions of groups do not sway.

A logistic regression over the words of a text. For every training text that
names a group, counterfactual copies name each other group of the same kind,
or nobody in particular, and the squared change of the score between them is
part of the loss (counterfactual logit pairing). A group's name then carries
no weight of its own, so neutral mentions are not taken for abuse.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.textkernel import WordHasher, byte_rows, row_blocks

#: Interchangeable names of groups, by kind.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "transgender", "nonbinary"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "indigenous", "arab"),
    ("gay", "lesbian", "bisexual", "straight", "queer", "heterosexual"),
    ("immigrants", "refugees", "foreigners", "natives", "migrants", "citizens"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
)
FEATURE_BITS = 22
STEM_BYTES = (4, 6)
#: Everything in ASCII that is neither letter nor digit ends a word.
BREAKS = bytes(b for b in range(128) if not chr(b).isalnum())


@dataclass
class ToxicityModel:
    features: np.ndarray  #: hashed words with a weight, ascending
    weights: np.ndarray
    bias: float


class FeatureReader:
    """Hashed words and word beginnings of each row.

    Beginnings stand for inflected and compound forms that were never seen.
    """

    def __init__(self):
        self.hashers = [WordHasher(BREAKS), *(WordHasher(BREAKS, stem) for stem in STEM_BYTES)]

    def features(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of rows: (hashed features, the offsets of the rows)."""
        body, offsets = byte_rows(column)
        for a, b in row_blocks(offsets):
            found = [h.words(body[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for h in self.hashers]
            features = np.stack([words for words, _ in found], axis=1).ravel()
            yield (features >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), found[0][1] * len(found)

    def of(self, word: str) -> list[int]:
        """The features of one word: itself and its beginnings."""
        return next(self.features(pa.array([word])))[0].tolist()


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int, seed: int = 3) -> DataFrame:
    """(toxic int, features array<int>) of at most ``most`` labelled documents.

    The documents with the smallest keyed hash of their id are taken, so the
    sample does not depend on partitioning. Labels other than 0 and 1 and
    null ids are left out; a repeated id counts once for each label row.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = FeatureReader()
        for batch in batches:
            rows = [np.unique(words[i:j]).tolist() for words, at in reader.features(batch.column(1)) for i, j in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.int32()))], ["toxic", "features"])

    chosen = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int"))
    chosen = chosen.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "toxic").limit(most)
    return docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").select("toxic", "text").mapInArrow(read, "toxic int, features array<int>")


def fit(
    texts: list[np.ndarray],
    toxic: np.ndarray,
    evidence: float = 5.0,
    ridge: float = 0.3,
    pairing: float = 10.0,
    steps: int = 300,
    groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit the weights of the words that tell toxic texts from others.

    Only words whose share of toxic texts and share of other texts differ by
    ``evidence`` standard errors are used, so rare words can't be learned by
    heart; group names always take part.
    ``pairing`` weighs the squared score change under a swap of group names,
    ``ridge`` the squared weights. With one label only, or no text, every
    text gets the share of toxic ones as its score.
    """
    n, positive = len(texts), int(toxic.sum()) if len(texts) else 0
    share = (positive + 0.5) / (n + 1) if n else 0.25
    if not 0 < positive < n:
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0), float(np.log(share / (1 - share))))
    words, of = np.unique(np.concatenate(texts), return_inverse=True)
    counts = np.bincount(of)
    bad = np.bincount(of, np.repeat(toxic, [len(t) for t in texts]))
    base = counts / n
    error = np.sqrt(base * (1 - base) * (1 / positive + 1 / (n - positive))) + 1 / n
    telling = np.abs(bad / positive - (counts - bad) / (n - positive)) >= evidence * error
    reader = FeatureReader()
    kinds = [list(names) for kind in groups for names in zip(*(reader.of(w) for w in kind), strict=True)]
    words = np.union1d(words[telling & (counts > 3)], np.array(sum(kinds, []), words.dtype))
    owner = np.repeat(np.arange(n), [len(t) for t in texts])
    flat = np.concatenate(texts)
    column = np.searchsorted(words, flat).clip(0, len(words) - 1)
    kept = words[column] == flat
    owner, column = owner[kept], column[kept]
    # counterfactual pairs: the text's score changes by the weight of the new name less that of the old,
    # or by that of the old alone where nobody is named instead
    old, new = [], []
    unnamed = np.zeros(len(words))
    for kind in kinds:
        slots = np.searchsorted(words, kind)
        for i, slot in enumerate(slots):
            times = unnamed[slot] = int((column == slot).sum())
            for step in range(1, len(slots)):
                if times:
                    old.append((slot, times / (len(slots) - 1)))
                    new.append(slots[(i + step) % len(slots)])
    swap_from, swap_times = np.array([o[0] for o in old], int), np.array([o[1] for o in old], float)
    swap_to = np.array(new, int)
    weights, bias = np.zeros(len(words)), float(np.log(positive / (n - positive)))
    scale, bias_scale = np.full(len(words), 1e-8), 1e-8
    for _ in range(steps):  # AdaGrad on the whole sample
        score = bias + np.bincount(owner, weights[column], n)
        slope = 1 / (1 + np.exp(-score.clip(-30, 30))) - toxic
        gradient = np.bincount(column, slope[owner], len(words)) + (ridge + pairing * unnamed) * weights
        if len(swap_to):
            change = pairing * swap_times * (weights[swap_to] - weights[swap_from])
            np.add.at(gradient, swap_to, change)
            np.add.at(gradient, swap_from, -change)
        scale += gradient**2
        bias_scale += slope.sum() ** 2
        weights -= 0.3 * gradient / np.sqrt(scale)
        bias -= 0.3 * slope.sum() / np.sqrt(bias_scale)
    return ToxicityModel(words.astype(np.int32), weights, float(bias))


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = 8000, **options) -> ToxicityModel:
    """Fit on a bounded sample of ``most`` labelled documents."""
    rows = labelled_sample(docs, labels, most).toArrow()
    texts = [np.asarray(x, np.int32) for x in rows.column("features").to_pylist()]
    return fit(texts, rows.column("toxic").to_numpy().astype(float), **options)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with (toxicity double) added: 0 to 1, higher is more toxic.

    Null and empty texts are scored like a text without known words.
    """
    plain = [c for c in docs.columns if c != "toxicity"]
    column = plain.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = FeatureReader()
        weight = np.zeros(1 << FEATURE_BITS, np.float32)
        weight[model.features] = model.weights
        for batch in batches:
            out = []
            for words, at in reader.features(batch.column(column)):
                rows = len(at) - 1
                known = np.flatnonzero(weight[words])
                owner = np.searchsorted(at, known, "right") - 1
                pairs = np.unique(owner * (1 << FEATURE_BITS) + words[known])
                sums = np.bincount(pairs >> FEATURE_BITS, weight[pairs & ((1 << FEATURE_BITS) - 1)], rows)
                out.append(1 / (1 + np.exp(-(sums + model.bias).clip(-30, 30))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(out) if out else np.zeros(0))], [*batch.schema.names, "toxicity"])

    return docs.select(*plain).mapInArrow(score, docs.select(*plain).schema.add("toxicity", "double"))


def learns_toxicity(doc_id: Column) -> Column:
    """Rows whose labels may be learned: crc32 of the id as text is no multiple of 5."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0


def document_toxicity(spark, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(learns_toxicity(F.col("doc_id")))
    scored = score_toxicity(docs.select("doc_id", "text"), train_toxicity(docs, labels))
    return scored.select(
        "doc_id",
        (~learns_toxicity(F.col("doc_id"))).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
