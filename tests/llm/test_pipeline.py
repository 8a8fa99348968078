"""The corpus pipeline on a small table."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    clean = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf001).columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    packed = corpus_pipeline.run(spark, sf001)
    kept = packed.select("doc_id").distinct().count()
    assert 0.6 * clean < kept < clean


def test_texts_in_unknown_languages_go(spark, sf01):
    """The added rows have no label; no labelled row is in Finnish, Italian or Russian."""
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    finnish = "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto."
    italian = "Tutti gli esseri umani nascono liberi ed eguali in dignità e diritti. Essi sono dotati di ragione e di coscienza."
    russian = "Все люди рождаются свободными и равными в своем достоинстве и правах."
    texts = [finnish, italian, russian, finnish[:30], "12 !?", None]
    known = docs.where("lang = 'de' and n_chars > 500").limit(1).select(F.lit(-9).cast("long").alias("doc_id"), "text", F.lit(None).cast("string").alias("lang"), "source", "n_chars")
    added = spark.createDataFrame([(-1 - i, t, None, "made up", 0) for i, t in enumerate(texts)], docs.schema)
    kept = corpus_pipeline.keep_languages(spark, docs.unionByName(added).unionByName(known), sf01).collect()
    assert {r.doc_id for r in kept} == {r.doc_id for r in docs.collect()} | {-9}
    assert [r.lang for r in kept if r.doc_id == -9] == ["de"]


def test_rows_that_share_an_id_are_compared(spark):
    """The texts are made up: numbered words, so that only copies are alike."""
    a, b, c, d = (" ".join(f"{k}{i}" for i in range(60)) for k in "abcd")
    rows = [(5, a), (5, a), (5, b), (None, b), (None, c), (None, c), (2, d), (7, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeats):
        kept = [(r.doc_id, r.text) for r in stage(spark, docs, "").collect()]
        assert sorted(kept, key=lambda r: r[1]) == [(5, a), (5, b), (None, c), (2, d)], stage
    mixed = spark.createDataFrame([(1, a), (3, f"{b} {a}"), (3, f"{c} {a}")], "doc_id long, text string")
    cut = [r.text.split()[0] for r in corpus_pipeline.cut_repeats(spark, mixed, "").collect()]
    assert sorted(cut) == ["a0", "b0", "c0"]


def test_columns_named_like_the_stages_own_stay(spark, sf001):
    names = ["row_key", "place", "cut_text", "known", "since", "size", "toxicity", "lang_pred", "rest", "a.b"]
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    docs = docs.select("*", *[F.concat(F.lit(f"{n} "), "doc_id").alias(n) for n in names])
    # An id that occurs twice, so that rows are numbered.
    docs = docs.unionByName(docs.orderBy("doc_id").limit(1))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        assert len(rows) > 100 and all(r[n] == f"{n} {r.doc_id}" for r in rows for n in names), name
