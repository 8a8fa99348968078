"""Archives: exact round trip, revisits, and equal bytes on any partitioning."""

import base64
import hashlib
import uuid

from pyspark.sql import functions as F

from tablelearn.llm.archives import read_archives, write_archives
from tablelearn.session import checkpoint_root

PAGES = [
    (1, "http://a.example/", "<p>one</p>"),
    (2, "http://b.example/", "<p>one</p>"),
    (3, None, None),
    (9, "http://c.example/\nx", ""),
    (-5, "http://d.example/é", "é" * 3000),
    (5000, "http://e.example/", "<p>one</p>"),
    (None, "http://f.example/", "<p>two</p>"),
    *[(i, f"http://g.example/{i}", f"<b>{i}</b>" * 50) for i in range(10, 300)],
]


def write(spark, parts, **options):
    folder = f"{checkpoint_root(spark)}/archive-test-{uuid.uuid4().hex}"
    table = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("shard", F.lit("x")).repartition(parts)
    return folder, write_archives(table, folder, **options)


def test_round_trip(spark):
    folder, _ = write(spark, 3)
    rows = {r.page_id: r for r in read_archives(spark, folder).collect()}
    assert len(rows) == len(PAGES)
    last = {}
    for page_id, _, html in PAGES:
        last[html or ""] = max(page_id or -99, last.get(html or "", -99))
    for page_id, url, html in PAGES:
        row, body = rows[page_id], (html or "").encode()
        target = last[html or ""] if page_id is not None and last[html or ""] != page_id else None
        assert (row.record_type, row.refers_to) == (("revisit", target) if target is not None else ("response", None))
        assert row.payload_bytes == len(body) and row.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert row.url == (url.replace("\n", "%0A") if url else None)
        assert row.payload is None if target is not None else bytes(row.payload) == body


def test_same_bytes_and_rolling(spark):
    one = sorted(map(tuple, write(spark, 1, file_bytes=5000)[1].collect()), key=str)
    two = sorted(map(tuple, write(spark, 7, file_bytes=5000)[1].collect()), key=str)
    assert one == two and len(one) > 5
    folder, manifest = write(spark, 2, least_revisit_bytes=11)
    assert manifest.agg(F.sum("records")).first()[0] == len(PAGES)
    assert read_archives(spark, folder).where("record_type = 'revisit'").count() == 0
