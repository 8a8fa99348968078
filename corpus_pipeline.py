"""Cleaning a corpus for language-model training, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents it keeps,
with the columns of ``docs``; the last returns packed sequences. ``folder``
holds the tables that stages learn from. ``run`` writes every stage's result
to the shared folder and reads it again, so a lost executor or a restart
repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.jaccard import near_duplicate_groups
from tablelearn.llm.language import drop_unknown_languages, identify, train_languages
from tablelearn.llm.packing import pack_documents
from tablelearn.llm.repeats import remove_repeats
from tablelearn.llm.toxicity import score_toxicity, train_toxicity
from tablelearn.session import materialize


def folded(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with all columns but ``used`` in one, ``rest``, so that no stage's own columns meet theirs."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, (F.struct(*rest) if rest else F.lit(0)).alias("rest"))


def unfolded(found: DataFrame, docs: DataFrame, values: dict[str, Column | str]) -> DataFrame:
    """The columns of ``docs`` again: ``values``, and the others out of ``rest``."""
    own = {c: F.col(v) if isinstance(v, str) else v for c, v in values.items()}
    return found.select(*[own.get(c, F.col("rest").getField(c)).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the classifier, fitted on all labels, scores below 0.5."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = train_toxicity(docs.select("doc_id", "text"), labels)
    return unfolded(score_toxicity(folded(docs, "text"), model).where("toxicity < 0.5"), docs, {"text": "text"})


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a known language, and correct ``lang`` to it.

    Known are the languages of labelled rows. Texts that are null or have no
    letter are in none.
    """
    found = drop_unknown_languages(identify(folded(docs, "text", "lang"), train_languages(docs)))
    return unfolded(found, docs, {"text": "text", "lang": "lang_pred"})


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique long ``row_key`` in the order of doc_id, nulls last.

    It is the doc_id if every row has its own. Otherwise rows are numbered and
    written once, so that all later reads see the same keys.
    """
    keyed = docs.withColumn("row_key", F.col("doc_id").cast("long"))
    if keyed.groupBy("row_key").count().where("row_key is null or count > 1").isEmpty():
        return keyed
    ordered = keyed.withColumn("place", F.monotonically_increasing_id()).orderBy(F.col("row_key").asc_nulls_last(), "place")
    return materialize(ordered.drop("place").withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows that repeat an id are compared like others; those without one come last.
    """
    keyed = with_row_keys(folded(docs, "doc_id", "text"))
    groups = near_duplicate_groups(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    later = groups.where("component_id != doc_id").select(F.col("doc_id").alias("row_key"))
    return unfolded(keyed.join(later, "row_key", "left_anti"), docs, {"doc_id": "doc_id", "text": "text"})


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut strings of 100 bytes or more that an earlier row has, by id; rows without one come last.

    Characters cut in half (and replacement characters) go too, and so do
    documents of which only white space is left.
    """
    used = [c for c in ("doc_id", "text", "n_chars") if c in docs.columns]
    keyed = with_row_keys(folded(docs, *used)).withColumn("without", F.col("text").isNull())
    row = F.struct(*[c for c in keyed.columns if c not in ("row_key", "text")])
    found = remove_repeats(keyed.select(F.col("row_key").alias("doc_id"), "text", row.alias("row")), keep=("row",))
    whole, changed = F.col("kept").cast("string"), F.size("spans") > 0
    text = F.when(changed, F.replace(F.make_valid_utf8(whole), F.lit("\ufffd"), F.lit(""))).when(~F.col("row.without"), whole)
    found = found.select("row.*", text.alias("text"), changed.alias("changed")).where(~F.col("changed") | (F.trim("text") != ""))
    values = {"doc_id": "doc_id", "text": "text"}
    if "n_chars" in used:
        values["n_chars"] = F.when(F.col("changed"), F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return unfolded(found, docs, values)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_substrings", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name}")
    return docs
