"""Multinomial naive Bayes on texts, with TF-IDF weights.

The model is the one of :mod:`.naive_bayes`, but a text has as many features
as the vocabulary has terms, nearly all of them zero. So nothing is a vector:
the model is a table with one row per term, and a text is scored by joining
the terms that it contains with that table.

With ``N`` training texts, a term in ``df`` of them weighs
``ln((N + 1) / (df + 1))`` each time it occurs. A class's weight for a term it
never had follows from the class alone, so only sums above zero matter.

The commonest terms make up most of any text. They are few by construction,
so they are broadcast; every other term has at most ``1 / COMMON_TERMS`` of
all (term, text) pairs, which bounds what one key brings to a task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

COMMON_TERMS = 10_000
TERM_PATTERN = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class TextClass:
    label: str
    texts: int
    log_prior: float
    log_total: float  #: what a term costs that the class never had


@dataclass(frozen=True)
class TextModel:
    classes: list[TextClass]
    terms: DataFrame  #: (term, df, idf, sums array<double>), sums in the order of classes


def text_terms(text: str | Column) -> Column:
    """Runs of letters or digits, case kept; none for a null text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TERM_PATTERN), 0)


def term_statistics(examples: DataFrame, labels: list[str], text: str = "text", label: str = "label") -> DataFrame:
    """Per term: the texts that contain it (``df``) and its occurrences in each class.

    One pass and one shuffle, after partial sums. Every text emits its terms
    as they come, and after them each distinct one, to count texts.
    """
    terms = examples.select(label, text_terms(text).alias("_terms"))
    # The outer generator keeps Spark from computing the arrays a second time in a filter.
    emitted = F.posexplode_outer(F.concat("_terms", F.array_distinct("_terms"))).alias("_at", "term")
    rows = terms.select(label, F.size("_terms").alias("_size"), emitted).where("term is not null")
    occurs = F.col("_at") < F.col("_size")
    counts = F.array(*[F.count_if(occurs & (F.col(label) == c)) for c in labels])
    return rows.groupBy("term").agg(F.count_if(~occurs).alias("df"), counts.alias("counts"))


def train(examples: DataFrame, model_path: str, smoothing: float = 1.0, text: str = "text", label: str = "label") -> TextModel:
    """Fit the model on (label, text) rows and save it as two tables under ``model_path``.

    Classes are ordered by their label's bytes. Fails on empty input.
    """
    if not smoothing > 0:
        raise ValueError(f"smoothing must be positive, got {smoothing}")
    spark = examples.sparkSession
    texts = {r[0]: r[1] for r in examples.groupBy(label).count().collect()}
    if not texts:
        raise ValueError("naive Bayes training data is empty")
    labels, rows = sorted(texts, key=str.encode), sum(texts.values())
    idf = F.log(F.lit(rows + 1.0) / (F.col("df") + 1))
    terms = term_statistics(examples, labels, text, label).select("term", "df", idf.alias("idf"), F.transform("counts", lambda n: n * idf).alias("sums"))
    # The totals are taken while the table is written, which saves reading it for them.
    written = Observation()
    totals = [F.coalesce(F.sum(F.get("sums", i)), F.lit(0.0)).alias(f"total{i}") for i in range(len(labels))]
    terms.observe(written, F.count("*").alias("size"), *totals).write.mode("errorifexists").parquet(f"{model_path}/terms")
    terms = spark.read.parquet(f"{model_path}/terms")
    size, totals = written.get["size"], [written.get[f"total{i}"] for i in range(len(labels))]
    classes = [
        TextClass(c, texts[c], math.log(texts[c] + smoothing) - math.log(rows + len(labels) * smoothing), math.log(total + size * smoothing) if size else 0.0)
        for c, total in zip(labels, totals, strict=True)
    ]
    logs = F.transform("sums", lambda s: F.log(s + smoothing))
    table = spark.createDataFrame([(i, c.label, c.texts, c.log_prior, c.log_total) for i, c in enumerate(classes)], "class_index int, label string, texts long, log_prior double, log_total double")
    table.write.mode("errorifexists").parquet(f"{model_path}/classes")
    return TextModel(classes, terms.withColumn("weights", logs))


def read_model(spark: SparkSession, model_path: str, smoothing: float = 1.0) -> TextModel:
    """A model that :func:`train` saved."""
    rows = spark.read.parquet(f"{model_path}/classes").orderBy("class_index").collect()
    terms = spark.read.parquet(f"{model_path}/terms").withColumn("weights", F.transform("sums", lambda s: F.log(s + smoothing)))
    return TextModel([TextClass(r.label, r.texts, r.log_prior, r.log_total) for r in rows], terms)


def predict(model: TextModel, docs: DataFrame, key: str, text: str = "text", common_terms: int = COMMON_TERMS) -> DataFrame:
    """``docs`` with the class of the top score as ``prediction`` and that score as ``log_score``.

    Ties go to the first class. Terms that training never saw are ignored.
    ``key`` must be unique.
    """
    n = len(model.classes)
    weights = model.terms.select("term", "idf", *[(F.col("idf") * F.get("weights", i)).alias(f"_w{i}") for i in range(n)])
    common = model.terms.orderBy(F.desc("df"), "term").limit(common_terms).select("term")
    found = docs.select(key, F.explode_outer(text_terms(text)).alias("term")).where("term is not null")
    near = found.join(F.broadcast(weights.join(F.broadcast(common), "term")), "term")
    far = found.join(F.broadcast(common), "term", "left_anti").join(weights, "term")
    sums = ["idf", *[f"_w{i}" for i in range(n)]]
    totals = near.select(key, *sums).union(far.select(key, *sums)).groupBy(key).agg(*[F.sum(s).alias(s) for s in sums])
    mass = F.coalesce("idf", F.lit(0.0))
    scores = F.array(*[F.lit(c.log_prior) + F.coalesce(f"_w{i}", F.lit(0.0)) - mass * c.log_total for i, c in enumerate(model.classes)])
    scored = docs.join(totals, key, "left").withColumn("_scores", scores)
    best = F.array_max("_scores")
    label = F.get(F.array(*[F.lit(c.label) for c in model.classes]), (F.array_position("_scores", best) - 1).cast("int"))
    return scored.select(*docs.columns, label.alias("prediction"), best.alias("log_score"))
