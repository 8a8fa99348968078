"""Fill-in-middle texts against a plain version on characters."""

import hashlib
import random
import re

import pytest

from tablelearn.llm.infill import fill_in_middle, infilled_documents, restored_text

LETTERS = "aZ b\n1é中😀ß.xyz"


def plain_version(doc_id, text):
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text or "")
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    a, b = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(tokens), "plain", None, None, text or ""
    if h4 % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = ["".join(rng.choice(LETTERS) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts += ["", None, "a", "中", "one <P> two", "<S", "ends <", "P> begins", "<<M>", "word é " * 90_000, "a" * 5000]
    return list(enumerate(texts))


def test_equals_the_plain_version(spark, rows):
    made = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    made = made.withColumn("restored", restored_text(made.output, made.form)).collect()
    expected = {i: plain_version(i, text) for i, text in rows}
    assert {r.doc_id: (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in made} == expected
    assert {r.doc_id: r.restored for r in made} == {i: text or "" for i, text in rows}
    assert {r.form for r in made} == {"plain", "psm", "spm"}


def test_cuts_between_characters(spark, rows):
    made = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string"), unit="char")
    made = made.withColumn("restored", restored_text(made.output, made.form)).collect()
    assert {r.doc_id: r.restored for r in made} == {i: text or "" for i, text in rows}
    assert {r.doc_id: r.n for r in made} == {i: len(text or "") for i, text in rows}
    for r in made:
        if r.form == "psm":
            prefix, middle = r.output[3:].split("<S>")[0], r.output.split("<M>")[1]
            assert (r.prefix_chars, r.middle_chars) == (len(prefix), len(middle))


def test_odd_tables(spark):
    table = "doc_id long, text string, n string, form string"
    assert fill_in_middle(spark.createDataFrame([], table)).count() == 0
    made = fill_in_middle(spark.createDataFrame([(None, "a b c", "x", "y"), (7, "same", "x", "y"), (7, "same", "x", "y")], table)).collect()
    assert sorted(r.n for r in made) == [1, 1, 5]
    with pytest.raises(ValueError):
        fill_in_middle(spark.createDataFrame([], table), unit="line")


def test_documents(spark, sf001):
    documents = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    made = infilled_documents(spark, sf001).collect()
    assert len(made) == len(documents)
    for r in made:
        n, form, prefix, middle, output = plain_version(r.doc_id, documents[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((documents[r.doc_id] or "").encode()).hexdigest()
