"""Line numbers across text files, and clustering of such files."""

import hashlib
import math
import random

import numpy as np
import pytest

from tablelearn.plans.cluster_files import cluster_text_files, main
from tablelearn.sources.text import scan_text


def draw(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / 2**32


def write_files(folder, lines, files):
    """``lines`` dealt over ``files`` files in order, some of them empty."""
    folder.mkdir()
    cuts = sorted(random.Random(files).choices(range(len(lines) + 1), k=files - 1))
    for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(lines)], strict=True)):
        (folder / f"part-{i:03}.txt").write_text("".join(line + "\n" for line in lines[a:b]))
    return str(folder)


@pytest.fixture(scope="module")
def lines():
    rng = random.Random(8)
    made = ["\t".join(str(rng.randint(0, 9) + 20 * (i % 7)) for _ in range(24)) for i in range(900)]
    made[5], made[17], made[40] = "", "1\t2", made[40].replace("\t", "\t\t", 1)
    made[41] = "P\t" + made[41].split("\t", 1)[1]
    return made


@pytest.fixture
def small_splits(spark):
    for key, value in {"maxPartitionBytes": "5000", "openCostInBytes": "100"}.items():
        spark.conf.set(f"spark.sql.files.{key}", value)
    yield
    for key in ("maxPartitionBytes", "openCostInBytes"):
        spark.conf.unset(f"spark.sql.files.{key}")


@pytest.mark.parametrize("files", [1, 3, 20])
def test_lines_are_numbered_in_file_order(spark, tmp_path, small_splits, lines, files):
    found = scan_text(spark, write_files(tmp_path / "in", lines, files)).collect()
    assert sorted((r.line_no, r.line) for r in found) == list(enumerate(lines))


def direct(lines, k=5, iterations=20, runs=3):
    fields = [[float(f) for f in line.replace("P", "111").split("\t") if f] for line in lines]
    rows = {i: np.array(f) for i, f in enumerate(fields) if len(f) == 24}
    train = [i for i in rows if draw(f"11:{i}") < 0.9]
    x, best = np.stack([rows[i] for i in train]), None
    for run in range(runs):
        first = sorted(train, key=lambda i: hashlib.md5(f"init:{11 + run}:{i}".encode()).hexdigest())[:k]
        centers, before = np.stack([rows[i] for i in first]), None
        for _ in range(iterations):
            near = ((x[:, None] - centers) ** 2).sum(2).argmin(1)
            if before is not None and (near == before).all():
                break
            centers = np.stack([x[near == c].mean(0) if (near == c).any() else centers[c] for c in range(k)])
            before = near
        cost = ((x[:, None] - centers) ** 2).sum(2).min(1).sum()
        if best is None or cost < best[0] - 1e-6:
            best = cost, np.array(sorted(centers.tolist()))
    distances = {i: ((best[1] - rows[i]) ** 2).sum(1) for i in rows if i not in set(train)}
    return {i: (int(d.argmin()), float(d.min())) for i, d in distances.items()}


@pytest.mark.parametrize("files", [1, 20])
def test_clusters_equal_a_direct_calculation(spark, tmp_path, lines, files, capsys):
    rejects = str(tmp_path / "rejects")
    found = cluster_text_files(spark, write_files(tmp_path / "in", lines, files), rejects_path=rejects)
    found = {r.line_index: (r.cluster, r.sq_distance) for r in found.collect()}
    expected = direct(lines)
    assert found.keys() == expected.keys()
    assert all(found[i][0] == c and math.isclose(found[i][1], d, rel_tol=1e-9) for i, (c, d) in expected.items())
    assert "training cost" in capsys.readouterr().out
    assert {r.line_no: r.reason for r in spark.read.parquet(rejects).collect()} == {17: "width"}


def test_arguments(spark, tmp_path, lines):
    path = write_files(tmp_path / "in", lines, 4)
    main([path, "--clusters", "2", "--iterations", "3", "--runs", "2", "--start", "k-means||", "--output", str(tmp_path / "out")])
    found = spark.read.parquet(str(tmp_path / "out"))
    assert {r.cluster for r in found.collect()} == {0, 1}
    for wrong in ({"start": "first"}, {"clusters": 0}, {"runs": 0}):
        with pytest.raises(ValueError):
            cluster_text_files(spark, path, **wrong)
