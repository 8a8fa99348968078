"""Raw lines are read to the letter, and results don't depend on table size or layout."""

import time

import pytest
from pyspark.sql import functions as F

from tablelearn.operators.trees import fit_tree, read_saved_tree
from tablelearn.plans import census, flight_bayes, flight_trees, weblog
from tablelearn.plans.weblog import detect_bots
from tablelearn.sources.census import parse_census_lines
from tablelearn.sources.sinks import read_text_lines, write_text_lines
from tablelearn.sources.weblog import parse_event_lines
from tablelearn.sources.wide import scan_current_cells
from tablelearn.streaming.bots import log_stream


def test_only_json_counts_as_json(spark):
    line = '{"visit_id": "v", "uid": "u", "tstamp": "2026-03-01 00:00:00", "experiments": %s, "action": "view"}'
    lines = [line % "[1]", (line % "[1]").replace('"', "'"), line % "NaN"]
    log = spark.createDataFrame(list(enumerate(lines)), "seq long, line string")
    assert [r.reason for r in parse_event_lines(log).orderBy("seq").collect()] == [None, "not_json", "not_json"]


def test_numbers_keep_their_text(spark):
    # Made-up log lines for the test.
    line = '{"visit_id": %s, "uid": "a: 7.10, b", "tstamp": "2026-03-01 00:00:00", "experiments": %s, "action": "x\\" 1.50]", "query": {"k": -0}}'
    cases = [("7.10", "[1.50, 2]"), ("1e2", "[0, -3 ,1E+2]"), ("12", "[]"), ("01", "[1]"), ("1.", "[1]"), ("7", "[1.5 2]")]
    lines = [*(line % c for c in cases), (line % cases[0]).replace("-0", "[1 2]")]
    log = spark.createDataFrame(list(enumerate(lines)), "seq long, line string")
    rows = parse_event_lines(log).orderBy("seq").collect()
    assert [r.reason for r in rows] == [None] * 3 + ["not_json"] * 4
    assert [(r.visit_id, r.experiments) for r in rows[:3]] == [("7.10", "[1.50,2]"), ("1e2", "[0,-3,1E+2]"), ("12", "[]")]
    assert {(r.uid, r.action, r.query) for r in rows[:3]} == {("a: 7.10, b", 'x" 1.50]', '{"k":-0}')}


def test_long_lines_parse(spark):
    # A made-up log line with many escapes.
    line = '{"visit_id": 7.0, "uid": "u", "tstamp": "2026-03-01 00:00:00", "experiments": [1], "action": "view", "query": "%s"}' % ("\\u4e2d" * 50000)
    row = parse_event_lines(spark.createDataFrame([(1, line)], "seq long, line string")).first()
    assert (row.reason, row.visit_id, len(row.query)) == (None, "7.0", 50000)


@pytest.mark.parametrize(
    "job, table",
    [
        (flight_trees.parse_flight_history, "flight_history"),
        (flight_trees.parse_flight_bands, "flight_bands"),
        (flight_trees.parse_flight_schedule, "flight_schedule"),
        (flight_trees.parse_libsvm, "libsvm_examples"),
        (flight_bayes.parse_binary_history, "flight_history"),
        (census.parse_census_records, "census_records"),
        (weblog.parse_web_log, "web_log"),
    ],
)
def test_rejected_lines_are_saved(spark, sf001, tmp_path, job, table):
    lines = spark.read.parquet(f"{sf001}/{table}.parquet")
    broken = spark.createDataFrame([(-5, "1,broken:line")], lines.schema)  # made up for the test
    lines.union(broken).write.parquet(str(tmp_path / f"{table}.parquet"))
    kept = job(spark, str(tmp_path), rejects_path=str(tmp_path / "rejects"))
    rejects, key = spark.read.parquet(str(tmp_path / "rejects")), kept.columns[0]
    assert rejects.columns == [key, "reason", "line"]
    assert [r.line for r in rejects.where(f"{key} = -5").collect()] == ["1,broken:line"]
    assert rejects.where("reason is null").count() == 0 and rejects.join(kept, key).count() == 0


def test_carriage_return_is_no_number(spark):
    lines = spark.createDataFrame([(1, "1\t2"), (2, "1\t2\r"), (3, "\r"), (4, "1\t\r")], "line_no long, line string")
    assert {r.line_no: r.reason for r in parse_census_lines(lines).collect()} == {1: None, 2: "not_a_number", 3: "not_a_number", 4: "not_a_number"}


def test_text_lines_come_back_unchanged(spark, tmp_path):
    lines = ["plain", "ends with return\r", " spaces ", ""]
    write_text_lines(spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1), "line", str(tmp_path / "out"))
    assert sorted(r.value for r in read_text_lines(spark, str(tmp_path / "out")).collect()) == sorted(lines)


def test_row_with_many_cells(spark):
    cell = F.struct(F.lit("f").alias("family"), F.concat(F.lit("q"), (F.col("i") % 10000).cast("string")).alias("qualifier"), F.timestamp_seconds("i").alias("ts"), F.col("i").cast("string").alias("value"))
    rows = spark.range(20000).toDF("i").select(cell.alias("c")).agg(F.collect_list("c").alias("cells")).withColumn("row_key", F.lit("k"))
    start = time.monotonic()
    out = scan_current_cells(rows).agg(F.count(F.lit(1)), F.sum("versions"), F.min(F.col("value").cast("int"))).first()
    assert tuple(out) == (10000, 20000, 10000)
    assert time.monotonic() - start < 60


def test_stream_reads_folders_and_files(spark, sf001, tmp_path):
    table = spark.read.parquet(f"{sf001}/web_log.parquet")
    table.repartition(3).write.parquet(str(tmp_path / "web_log.parquet"))
    for folder in (sf001, str(tmp_path)):
        name = f"lines_{abs(hash(folder))}"
        log_stream(spark, folder).writeStream.format("memory").queryName(name).trigger(availableNow=True).start().awaitTermination()
        assert spark.table(name).count() == table.count()
    assert detect_bots(spark, sf001).count() > 0


def test_tree_does_not_depend_on_row_count(spark, tmp_path):
    rows = [([float(i * 7 % 40), float(i % 13)], float((i * 7 % 40) % 4 if i % 5 else i % 4)) for i in range(50)]
    table = spark.createDataFrame(rows, "features array<double>, label double")
    trees = []
    for times in (1, 2, 4):
        data = table.withColumn("x", F.explode(F.array_repeat(F.lit(0), times))).drop("x")
        path = str(tmp_path / str(times))
        tree = fit_tree(data, "classifier", 2, {0: 40}, path, max_depth=3, max_bins=60, num_classes=4)
        saved = read_saved_tree(spark, path, "classifier")
        shape = {i: (n.feature, n.threshold, n.left_categories, n.prediction) for i, n in tree.nodes.items()}
        assert shape == {i: (n.feature, n.threshold, n.left_categories, n.prediction) for i, n in saved.nodes.items()}
        assert tree.nodes[0].rows == 50 * times
        trees.append(shape)
    assert trees[0] == trees[1] == trees[2]


def test_control_characters_in_log_fields_stay(spark):
    """Made-up lines whose fields hold the character that marks numbers while a line is parsed."""
    from tablelearn.sources.weblog import parse_event_lines

    fields = '"visit_id": "v", "tstamp": "2026-03-01 00:00:00", "action": "view"'
    values = {"\\u0001a": "\x01a", "\\u00015": "\x015", "a\\u0001\\u0001": "a\x01\x01", "a": "a", "\\\\u0001": "\\u0001"}
    lines = [(i, '{%s, "experiments": [1.50, "\\u00017"], "uid": "%s"}' % (fields, v)) for i, v in enumerate(values)]
    rows = parse_event_lines(spark.createDataFrame(lines, "seq long, line string")).orderBy("seq").collect()
    assert [r.uid for r in rows] == list(values.values())
    assert {r.experiments for r in rows} == {'[1.50,"\\u00017"]'}
    number = spark.createDataFrame([(1, '{%s, "experiments": [], "uid": 1.50}' % fields)], "seq long, line string")
    assert parse_event_lines(number).first().uid == "1.50"
