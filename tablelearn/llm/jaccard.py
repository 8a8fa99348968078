"""Groups of near-duplicate documents by the Jaccard similarity of word shingles.

Two documents link when their sets of distinct shingles overlap by at least
``threshold`` percent of their union; groups are the connected components.
The result is exact up to 64-bit hashes of shingles. Steps:

1. Screening. Similar sets share several of their smallest shingle hashes.
   Documents that don't are set aside before anything larger moves.
2. Equal sets are folded into one, kept under the smallest id. Screening gives
   every set a key, so only the texts of distinct sets are read on.
3. Rare-first prefixes. Shingles are ordered by document frequency; two
   similar sets share one within the first ``n - ceil(t * n) + 1``. Shingles
   that occur once come first and need no partner, so most sets drop out.
4. Candidates that share a prefix shingle pass a length filter, a positional
   filter and a suffix filter on 16 hash ranges, and are verified once.
   First each set meets only the most central set of each shingle. Groups of
   thousands of copies are joined up by that, and the remaining candidates are
   pairs across groups, so no group is expanded into all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.llm.components import components
from tablelearn.llm.textkernel import WordHasher, byte_rows, list_column, mix, row_blocks, shingles
from tablelearn.session import evaluate_once, materialize, using

SUFFIX_RANGES = 16
#: Spark drops most texts that a join on doc_id would drop before it shuffles
#: them, by a Bloom filter of at most 4 MB. By default only scans of 10 GB get one.
FILTER_BEFORE_JOIN = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(1 << 25),
}


def least_overlap(n, threshold: int):
    """ceil(threshold% of n): what a similar set shares with a set of n."""
    return -(-n * threshold // 100)


def extra_matches(n, threshold: int):
    """How many shared shingles screening counts on, for a set of n."""
    return 1 + n // 8


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    hasher, (body, offsets), out = WordHasher(), byte_rows(column), []
    for a, b in row_blocks(offsets):
        words, at = hasher.words(body[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        out += shingles(words, at, size)
    return out


def set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """Two sums of hashes for every set; sets with equal ones are equal."""
    keys = [(int(s.sum()), int(mix(s ^ np.uint64(77)).sum())) for s in sets]
    return np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)


def screen(docs: DataFrame, size: int, threshold: int) -> DataFrame:
    """(doc_id, n_shingles, similar, key, key2): whether a document can have a
    partner, and if so the keys of its set.

    A set's ``n - ceil(t * n) + k`` smallest hashes hold at least k that a
    similar set has among its own smallest. A hash that several documents of a
    batch hold is sent on once, so common passages don't gather in one task.
    """
    own_type = pa.struct([(name, pa.int64()) for name in ("sure", "wanted", "n", "key", "key2")])

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(1), size)
            counts = np.array([len(s) for s in sets], np.int64)
            taken = np.minimum(counts, counts - least_overlap(counts, threshold) + extra_matches(counts, threshold))
            grams = np.concatenate([s[:m] for s, m in zip(sets, taken.tolist(), strict=True)] or [np.zeros(0, np.uint64)]) >> np.uint64(16)
            owner = np.repeat(np.arange(len(sets)), taken)
            order = np.argsort(grams, kind="stable")
            grams, owner = grams[order].view(np.int64), owner[order]
            head = np.ones(len(grams), bool)
            head[1:] = grams[1:] != grams[:-1]
            several = np.bincount(np.cumsum(head) - 1, minlength=0)[np.cumsum(head) - 1] > 1 if len(grams) else head
            sure = np.bincount(owner[several], minlength=len(sets))
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            sent = pa.array(ids[owner[head]], pa.int64(), mask=several[head])
            yield pa.RecordBatch.from_arrays([pa.array(grams[head]), sent, pa.nulls(int(head.sum()), own_type)], ["gram", "doc_id", "own"])
            # a document's own row has a negative key
            place = -1 - (mix(ids.astype(np.int64).view(np.uint64)) >> np.uint64(1)).view(np.int64)
            wanted = extra_matches(least_overlap(counts, threshold), threshold)
            own = [pa.array(x, pa.int64()) for x in (sure, wanted, counts, *set_keys(sets).T)]
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(ids, pa.int64()), pa.StructArray.from_arrays(own, fields=list(own_type))], ["gram", "doc_id", "own"])

    rows = docs.where("doc_id is not null").mapInArrow(sample, "gram long, doc_id long, own struct<sure: long, wanted: long, n: long, key: long, key2: long>")
    matched = rows.withColumn("times", F.count(F.lit(1)).over(Window.partitionBy("gram"))).where("gram < 0 or (times > 1 and doc_id is not null)")
    found = F.sum(F.when(F.col("gram") >= 0, 1).otherwise(F.col("own.sure"))).alias("found")
    counted = matched.groupBy("doc_id").agg(found, *(F.max(f"own.{name}").alias(name) for name in ("wanted", "n", "key", "key2")))
    judged = counted.withColumn("similar", F.expr("n > 0 and found >= wanted"))
    return judged.select("doc_id", F.col("n").alias("n_shingles"), "similar", *(F.when(F.col("similar"), F.col(key)).alias(key) for key in ("key", "key2")))


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """(id, n, shingles): the whole set of every document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(1), size)
            counts = pa.array([len(s) for s in sets], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts, list_column(sets, pa.int64())], ["id", "n", "shingles"])

    return docs.mapInArrow(read, "id long, n int, shingles array<long>")


def distinct_sets(docs: DataFrame, members: DataFrame, size: int) -> DataFrame:
    """(id, n, shingles) of the documents that stand for their equal sets in ``members`` (doc_id, id)."""
    kept = members.where("doc_id = id").select("doc_id")
    texts = docs.select("doc_id", "text").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    with using(docs.sparkSession, FILTER_BEFORE_JOIN):
        return materialize(full_sets(texts, size), "distinct-sets")


def prefix_length(n: Column, shared: Column, threshold: int) -> Column:
    """How many of its ``shared`` rarest-first shingles are in a set's prefix.

    Those that no other set holds come before them.
    """
    return (shared + 1 - F.ceil(n * threshold / 100)).cast("int")


def shared_shingles(classes: DataFrame, threshold: int) -> DataFrame:
    """(id, n, shared): the shingles that other sets hold too, rarest first, of
    every set that has enough of them to have a similar one."""
    grams = classes.select("id", "n", F.explode("shingles").alias("gram"))
    frequency = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    ordered = evaluate_once(grams.join(frequency, "gram").groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("df", "gram"))).alias("shared")))
    return ordered.where(prefix_length(F.col("n"), F.size("shared"), threshold) > 0).select("id", "n", F.col("shared.gram").alias("shared"))


def rare_first_prefixes(sets: DataFrame, threshold: int) -> DataFrame:
    """(gram, id, n, place, single, ranges): the prefix shingles that other sets hold too.

    ``single`` counts the set's shingles that no other set holds, ``ranges``
    the others by hash range.
    """
    single = F.col("n") - F.size("shared")
    ranges = F.transform(F.sequence(F.lit(0), F.lit(SUFFIX_RANGES - 1)), lambda r: F.size(F.filter("shared", lambda s: s.bitwiseAND(SUFFIX_RANGES - 1) == r)))
    prefix = F.slice("shared", F.lit(1), prefix_length(F.col("n"), F.size("shared"), threshold))
    found = evaluate_once(sets.select("id", "n", single.cast("int").alias("single"), ranges.alias("ranges"), prefix.alias("prefix")))
    return found.select("id", "n", "single", "ranges", F.posexplode("prefix").alias("at", "gram")).select(
        "gram", "id", "n", (F.col("single") + F.col("at")).alias("place"), "single", "ranges"
    )


def similar(shared: Column, n: Column, n2: Column, threshold: int) -> Column:
    """Whether sets of n and n2 that share so many are similar enough."""
    return shared * (100 + threshold) >= (n + n2) * threshold


def may_link(x: str, y: str, threshold: int) -> Column:
    """Length, positional and suffix filter for two sets (column prefixes) that share one shingle.

    Before the shared shingle, only shingles that some other set holds can
    match; and in no hash range more than the smaller count of those.
    """
    n, place, single, n2, place2, single2 = (F.col(side + c) for side in (x, y) for c in ("n", "place", "single"))
    most = F.least(place - single, place2 - single2) + F.least(n - place, n2 - place2)
    ranges = reduce(add, (F.least(F.get(x + "ranges", F.lit(r)), F.get(y + "ranges", F.lit(r))) for r in range(SUFFIX_RANGES)))
    return (F.least(n, n2) * 100 >= F.greatest(n, n2) * threshold) & similar(most, n, n2, threshold) & similar(ranges, n, n2, threshold)


def verify(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar. Only sets in a pair move, with
    only the shingles that several sets hold."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    paired = sets.join(ends, "id", "left_semi").select("id", "n", "shared")
    common = F.size(F.array_intersect("set_a", "set_b"))
    both = pairs.join(paired.toDF("a", "n_a", "set_a"), "a").join(paired.toDF("b", "n_b", "set_b"), "b")
    return both.where(similar(common, F.col("n_a"), F.col("n_b"), threshold)).select("a", "b")


def group_sets(classes: DataFrame, threshold: int) -> DataFrame:
    """(id, component) of every distinct set that has a similar one."""
    sets = materialize(shared_shingles(classes, threshold), "shared-shingles")
    prefixes = materialize(rare_first_prefixes(sets, threshold), "prefixes")
    centre = prefixes.groupBy("gram").agg(F.min(F.struct("place", "id", "n", "single", "ranges")).alias("c"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    met = prefixes.join(centre, "gram").where((F.col("id") != F.col("c.id")) & may_link("", "c.", threshold))
    star = materialize(met.select(F.least("id", "c.id").alias("a"), F.greatest("id", "c.id").alias("b")).distinct(), "central-pairs")
    group = materialize(components(verify(star, sets, threshold)), "central-groups")

    placed = prefixes.join(group.withColumnRenamed("component", "group"), "id", "left").withColumn("group", F.coalesce("group", "id"))
    placed = materialize(placed.select("gram", F.struct("id", "n", "place", "single", "ranges", "group").alias("y")), "grouped-prefixes")
    mixed = placed.groupBy("gram").agg(F.min_by("y.group", F.struct("y.place", "y.id")).alias("main"), F.min("y.group").alias("low"), F.max("y.group").alias("high")).where("low != high")
    apart = placed.join(mixed.select("gram", "main"), "gram").where("y.group != main").withColumnRenamed("y", "x")
    across = (F.col("x.group") != F.col("y.group")) & ((F.col("y.group") == F.col("main")) | (F.col("x.id") < F.col("y.id")))
    rest = apart.join(placed, (apart["gram"] == placed["gram"]) & across & may_link("x.", "y.", threshold))
    rest = rest.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct().join(star, ["a", "b"], "left_anti")
    links = verify(materialize(rest, "remaining-pairs"), sets, threshold)
    for end in ("a", "b"):  # between the groups found first
        links = links.join(group.toDF(end, "group"), end, "left").withColumn(end, F.coalesce("group", end)).drop("group")
    joined = components(links)
    return group.join(joined.toDF("component", "joined"), "component", "full").select(F.coalesce("id", "component").alias("id"), F.coalesce("joined", "component").alias("component"))


def near_duplicate_groups(docs: DataFrame, threshold: int = 80, size: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every distinct id in ``docs`` (doc_id, text).

    Words are runs without white space, A-Z read as a-z; a text of fewer than
    ``size`` words is one shingle. Null, empty and blank texts have an empty
    set and link with nothing. Rows without a doc_id are left out; rows that
    repeat one should repeat the text, and count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    profile = materialize(screen(docs, size, threshold), "shingle-profile")
    keyed = profile.where("similar").select("doc_id", "key", "key2")
    first = keyed.groupBy("key", "key2").agg(F.min("doc_id").alias("id"))
    members = materialize(keyed.join(first, ["key", "key2"]).select("doc_id", "id"), "set-members")
    groups = group_sets(distinct_sets(docs, members, size), threshold)
    found = members.join(groups, "id", "left").select("doc_id", F.coalesce("component", "id").alias("component_id"))
    return profile.join(found, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, similarity 0.8."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
