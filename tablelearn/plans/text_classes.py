"""Classification of documents by language, with naive Bayes on their words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.hashing import split_draw
from tablelearn.operators import text_bayes
from tablelearn.session import fresh_path, materialize, read_lines

SEED = 11
TRAIN_FRACTION = 0.8


def nb_classify_documents(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Train on 80% of the documents whose language is known, save the model,
    predict the language of all others and report (print) the accuracy over
    those that have one."""
    docs = read_lines(spark, folder, "documents").select("doc_id", "lang", "text")
    in_train = F.col("lang").isNotNull() & (split_draw(SEED, F.col("doc_id")) < TRAIN_FRACTION)
    model = text_bayes.train(docs.where(in_train), model_path or fresh_path(spark, "language-bayes"), label="lang")
    scored = text_bayes.predict(model, docs.where(~in_train), "doc_id").select("doc_id", "lang", "prediction", "log_score")
    scored = materialize(scored, "document-languages")
    report = scored.where("lang is not null").agg(F.count("*").alias("rows"), F.avg((F.col("lang") == F.col("prediction")).cast("int")).alias("accuracy")).first()
    print(f"language accuracy {report.accuracy} over {report.rows} documents")
    return scored


# --- The result stated in SQL (DuckDB dialect) -----------------------------

NB_CLASSIFY_DOCUMENTS_SQL = r"""WITH docs AS (
  SELECT doc_id, lang, regexp_extract_all(coalesce(text, ''), '[\p{L}\p{N}]+') AS terms,
         lang IS NOT NULL AND ('0x' || substr(md5('11:' || CAST(doc_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.8 AS train
  FROM documents
),
tf AS (SELECT doc_id, lang, train, term, count(*) AS n FROM (SELECT doc_id, lang, train, unnest(terms) AS term FROM docs) GROUP BY ALL),
classes AS (SELECT lang AS class, count(*) AS n, sum(count(*)) OVER () AS rows, count(*) OVER () AS classes FROM docs WHERE train GROUP BY lang),
vocabulary AS (
  SELECT term, ln(((SELECT any_value(rows) FROM classes) + 1) / (count(*) + 1)) AS idf FROM tf WHERE train GROUP BY term
),
sums AS (SELECT lang AS class, term, sum(n) * any_value(idf) AS s FROM tf JOIN vocabulary USING (term) WHERE train GROUP BY ALL),
totals AS (SELECT class, sum(s) AS total, (SELECT count(*) FROM vocabulary) AS size FROM sums GROUP BY class),
scores AS (
  SELECT d.doc_id, d.lang, c.class,
         ln(c.n + 1) - ln(c.rows + c.classes)
         + coalesce(sum(t.n * v.idf * (ln(coalesce(s.s, 0) + 1) - ln(coalesce(o.total, 0) + o.size))), 0) AS score
  FROM docs d CROSS JOIN classes c LEFT JOIN totals o ON o.class = c.class
  LEFT JOIN tf t ON t.doc_id = d.doc_id LEFT JOIN vocabulary v ON v.term = t.term
  LEFT JOIN sums s ON s.class = c.class AND s.term = t.term
  WHERE NOT d.train GROUP BY d.doc_id, d.lang, c.class, c.n, c.rows, c.classes
)
SELECT doc_id, lang, first(class ORDER BY score DESC, class) AS prediction, max(score) AS log_score FROM scores GROUP BY doc_id, lang"""
