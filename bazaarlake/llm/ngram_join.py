"""Near-duplicate documents: an exact Jaccard join over word shingles.

Two documents link when their sets of distinct word shingles have a Jaccard
similarity of at least ``percent`` / 100. The join finds every linked class of
documents without comparing all pairs:

* documents with equal sets are one class, compared once;
* shingles are ordered rare first. Two sets that are similar enough share a
  shingle within their first few (the prefix), so only prefixes are joined;
* the sizes of both sets, the places of the shared shingle and two histograms
  of each set, a short one and one that grows with the set, bound the intersection from above, which drops most
  candidates before any set is read;
* each remaining pair is compared once, on its whole sets.

Shingles that very many classes share are first handled in linear time: each
class is compared with its neighbour by size, then with a few neighbours in
random orders and with the classes that have the fewest rare shingles of their own. The links found join classes into groups, and only pairs across
two groups are left to compare, so that a large group of near copies does not
expand into all its pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bazaarlake.llm.hashing import shingle_sets, text_slices
from bazaarlake.llm.tables import Shelf, bitmap, components, in_bitmap

COUNTERS = 1 << 23  # counters for the frequency order; any order gives the same links
COUNTER_ROWS = 32  # rows that hold them
NEIGHBOURS = 8  # classes that each one is compared with in a turn of linear cost
HUBS = 4  # classes of a shingle that all its others are compared with as well
RANGES = 16  # bars of a set's histogram by hash
BAR = 16  # most shingles that a bar of the fine histogram stands for on average, in long sets


def _frequency_levels(docs: DataFrame, width: int) -> np.ndarray:
    """Four times log2 of the number of documents behind each shingle counter (8 MB, whatever the corpus).

    Each task returns all counters, so there are only as many tasks as the cluster runs at once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint32)
        for part in text_slices(batches, "text"):
            sets = list(shingle_sets(part.column("text"), width))
            np.add.at(total, (np.concatenate(sets) % np.uint64(COUNTERS)).astype(np.int64), np.uint32(1))
        salt = int(np.random.default_rng(total.sum()).integers(64))
        for row, counts in enumerate(np.split(total, COUNTER_ROWS)):
            yield pa.RecordBatch.from_pydict({"row": pa.array([row], pa.int32()), "salt": pa.array([salt], pa.int32()), "counts": pa.array([counts.tobytes()], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, counts in zip(batch.column("row").to_pylist(), batch.column("counts")):
                values = np.frombuffer(counts.as_buffer(), np.uint32).astype(np.uint64)
                totals[row] = totals[row] + values if row in totals else values
        clipped = [np.minimum(x, 2**32 - 1).astype(np.uint32).tobytes() for x in totals.values()]
        yield pa.RecordBatch.from_pydict({"row": pa.array(totals, pa.int32()), "counts": pa.array(clipped, pa.binary())})

    def level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in add(batches):
            levels = [(4 * np.log2(np.maximum(np.frombuffer(x.as_buffer(), np.uint32), 1))).astype(np.uint8).tobytes() for x in batch.column("counts")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(levels, pa.binary())], ["row", "levels"])

    counted = docs.select("text").coalesce(docs.sparkSession.sparkContext.defaultParallelism).mapInArrow(count, "row int, salt int, counts binary")
    summed = counted.repartition("row", "salt").mapInArrow(add, "row int, counts binary").repartition("row").mapInArrow(level, "row int, levels binary")
    levels = np.zeros((COUNTER_ROWS, COUNTERS // COUNTER_ROWS), np.uint8)
    for row, part in summed.collect():
        levels[row] = np.frombuffer(part, np.uint8)
    return levels.reshape(-1)


def _fine_bars(found: np.ndarray) -> bytes:
    """Histogram of a set by hash, with a number of bars (a power of two) that grows with the set."""
    bits = max(4, (found.size // BAR).bit_length())
    return np.bincount((found >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype(np.uint32).tobytes()


def _prefixes(docs: DataFrame, width: int, percent: int, levels: np.ndarray) -> DataFrame:
    """The columns of ``docs`` but text, and the key of each text's set, the set's size, prefix and histogram."""
    shared = docs.sparkSession.sparkContext.broadcast(levels)
    kept = [c for c in docs.columns if c != "text"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            keys, sizes, prefixes, bars, fine = [], [], [], [], []
            for found in shingle_sets(part.column("text"), width):
                n = found.size
                keep = n + (-percent * n // 100) + 1 if n else 0
                level = shared.value[(found % np.uint64(COUNTERS)).astype(np.int64)]
                keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                sizes.append(n)
                prefixes.append(found[np.argsort(level, kind="stable")[:keep]].view(np.int64))
                bars.append(np.bincount((found >> np.uint64(60)).astype(np.int64), minlength=RANGES))
                fine.append(_fine_bars(found))
            ends = np.cumsum([0, *map(len, prefixes)])
            yield pa.RecordBatch.from_pydict({c: part.column(c) for c in kept} | {
                "key": pa.array(keys, pa.binary()),
                "n": pa.array(sizes, pa.int64()),
                "prefix": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(prefixes))),
                "bars": pa.ListArray.from_arrays(pa.array(np.arange(len(bars) + 1) * RANGES, pa.int32()), pa.array(np.concatenate(bars).astype(np.int32))),
                "fine": pa.array(fine, pa.binary()),
            })

    added = StructType.fromDDL("key binary, n long, prefix array<long>, bars array<int>, fine binary")
    return docs.mapInArrow(rows, StructType([*docs.select(*kept).schema, *added]))


def _sets(docs: DataFrame, width: int, wanted: DataFrame) -> DataFrame:
    """The whole shingle sets of all documents in ``wanted`` (and of few others), with their keys."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap(wanted.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id")), "doc_id"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pc.fill_null(batch.column("doc_id"), 0).to_numpy()
            for part in text_slices(iter([batch.filter(pa.array(in_bitmap(shared.value, ids)))]), "text"):
                sets = [x.tobytes() for x in shingle_sets(part.column("text"), width)]
                keys = [hashlib.blake2b(x, digest_size=16).digest() for x in sets]
                yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.binary()), "shingles": pa.array(sets, pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(rows, "key binary, shingles binary")


def _least_overlap(n_a: Column, n_b: Column, percent: int) -> Column:
    """Smallest intersection with which sets of these sizes link."""
    return F.ceil(percent * (n_a + n_b) / (100 + percent) - 1e-9)


def _verify(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                common = np.intersect1d(x, y, assume_unique=True).size
                keep.append(100 * common >= percent * (x.size + y.size - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = _sets(docs, width, pairs.select(F.explode(F.array("a_doc", "b_doc")).alias("doc_id")))
    joined = pairs.join(sets.select(F.col("key").alias("a_key"), F.col("shingles").alias("left")), "a_key")
    joined = joined.join(sets.select(F.col("key").alias("b_key"), F.col("shingles").alias("right")), "b_key")
    return joined.select("a", "b", "left", "right").mapInArrow(rows, "a long, b long").distinct()


def _alike_in_detail(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose fine histograms leave room for a large enough intersection.

    A few bars cannot tell long sets apart, and those are the costly ones to compare whole.
    """
    columns = pairs.columns

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = (np.frombuffer(bars.as_buffer(), np.uint32).astype(np.int64) for bars in (left, right))
                size = min(x.size, y.size)
                x, y = x.reshape(size, -1).sum(axis=1), y.reshape(size, -1).sum(axis=1)
                keep.append(np.minimum(x, y).sum() * (100 + percent) >= percent * (x.sum() + y.sum()))
            yield batch.select(columns).filter(pa.array(keep, pa.bool_()))

    joined = pairs.join(classes.select(F.col("class").alias("a"), F.col("fine").alias("left")), "a")
    joined = joined.join(classes.select(F.col("class").alias("b"), F.col("fine").alias("right")), "b")
    return joined.select(*columns, "left", "right").mapInArrow(rows, pairs.schema)


def _plausible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs of postings (x, y) that pass the size, place and histogram bounds."""
    need = _least_overlap(F.col("x.n"), F.col("y.n"), percent)
    rest = F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at"))
    near = pairs.where((F.col("x.class") != F.col("y.class")) & (rest >= need) & (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")))
    near = near.select(F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b")).distinct()
    known = classes.select("class", "key", "doc_id", "n", "bars")
    near = near.join(known.toDF("a", "a_key", "a_doc", "a_n", "a_bars"), "a").join(known.toDF("b", "b_key", "b_doc", "b_n", "b_bars"), "b")
    apart = F.aggregate(F.zip_with("a_bars", "b_bars", lambda p, q: F.abs(p - q)), F.lit(0), lambda s, v: s + v)
    near = near.where((F.col("a_n") + F.col("b_n") - apart) / 2 >= _least_overlap(F.col("a_n"), F.col("b_n"), percent)).select("a", "b", "a_key", "b_key", "a_doc", "b_doc")
    return _alike_in_detail(near, classes, percent)


def _across_groups(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Postings of the shingles that more than one group holds, with their group's root."""
    rooted = postings.join(groups, F.col("posting.class") == F.col("node"), "left").select("shingle", "posting", F.coalesce("root", "posting.class").alias("root"))
    shared = rooted.groupBy("shingle").agg(F.min("root").alias("p"), F.max("root").alias("q")).where("p <> q")
    return rooted.join(shared, "shingle", "left_semi")


def _neighbours(held: DataFrame, turn: int) -> DataFrame:
    """Pairs of postings (x, y) from two groups, a bounded number for each x.

    Each class meets a few at random, and those that hold the shingle earliest: they have
    the fewest rare shingles of their own, so that most near copies of one text link with them.
    """
    posting, shuffled = F.struct("posting", "root"), F.xxhash64("posting.class", F.lit(turn))
    mixed = Window.partitionBy("shingle").orderBy(shuffled, "posting.class")
    first = Window.partitionBy("shingle").orderBy("posting.at", F.xxhash64("posting.class", "shingle", F.lit(turn))).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    others = [F.lag(posting, k).over(mixed) for k in range(1, NEIGHBOURS + 1)] + [F.nth_value(posting, k).over(first) for k in range(1, HUBS + 1)]
    near = held.withColumn("others", F.array(*others)).select(F.col("posting").alias("x"), "root", F.explode("others").alias("o"))
    return near.where("root <> o.root").select("x", F.col("o.posting").alias("y"))


def near_duplicates(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` with the group of near copies it belongs to.

    ``docs`` has columns doc_id and text, and possibly row_id, which is passed on.
    The result has doc_id, n_shingles (size of the document's set) and component_id, the
    smallest doc_id reachable over links, itself included, and group_key, which
    names the group (null for texts without words). Words are runs of
    non-space characters with A-Z lower-cased; a text of fewer than ``width``
    words has one shingle, its whole sequence. A null text or one without words
    has none and links with nothing. Repeated rows each keep a row. A row with a
    null doc_id takes part, but gives its group no id.
    """
    shelf = Shelf(spark, "near-duplicates")
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    rows = shelf.put(_prefixes(docs, width, percent, _frequency_levels(docs, width)))
    classes = rows.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first(F.struct("n", "prefix", "bars", "fine")).alias("s"))
    classes = shelf.put(classes.select(F.monotonically_increasing_id().alias("class"), "key", "doc_id", "s.*"))

    by_size = Window.partitionBy("shingle").orderBy("posting")
    postings = classes.select("class", F.col("n").cast("int").alias("n"), F.posexplode("prefix").alias("at", "shingle"))
    postings = postings.select("shingle", F.struct("n", "class", "at").alias("posting"))
    postings = postings.select("*", F.lag("posting").over(by_size).alias("before"), F.lead("posting").over(by_size).alias("after"))
    postings = shelf.put(postings.where("before is not null or after is not null").drop("after"))

    tried = shelf.put(_plausible(postings.select(F.col("posting").alias("x"), F.col("before").alias("y")), classes, percent))
    groups = components(shelf, _verify(tried, docs, width, percent))
    held = _across_groups(postings.select("shingle", "posting"), groups)
    for turn in range(2):
        held = shelf.put(held)
        pairs = _plausible(_neighbours(held, turn), classes, percent)
        new = shelf.put(pairs.join(tried, ["a", "b"], "left_anti"))
        groups = components(shelf, groups.toDF("a", "b").unionByName(_verify(new, docs, width, percent)))
        tried = tried.unionByName(new)
        held = _across_groups(held.select("shingle", "posting"), groups)

    held = shelf.put(held)
    # Sets that link differ in size by one band at most, so only near bands of two groups meet.
    held = held.withColumn("band", F.floor(F.log(F.col("posting.n")) / math.log(100 / percent) + 1e-9) if percent < 100 else F.col("posting.n"))
    # The smaller set of a pair must have the shared shingle even earlier than its prefix ends.
    early = held.where(F.col("posting.at") <= F.col("posting.n") - _least_overlap(F.col("posting.n"), F.col("posting.n"), percent))
    early = early.select("shingle", F.col("root").alias("other"), F.col("band").alias("other_band"), F.col("posting").alias("y"))
    others = early.select("shingle", "other", "other_band").distinct().withColumn("band", F.explode(F.array(F.col("other_band"), F.col("other_band") + 1)))
    # The later the larger set has it, the smaller the other one must be; the smallest ones at hand rule out most.
    smallest = early.select("shingle", F.explode(F.array("other_band", F.col("other_band") + 1)).alias("band"), "y.n").groupBy("shingle", "band").agg(F.min("n").alias("smallest"))
    room = F.col("posting.n") - F.col("posting.at")
    late = held.join(smallest, ["shingle", "band"]).where(percent * (F.col("posting.n") + F.col("smallest")) <= (100 + percent) * room)
    late = late.select("shingle", "root", "band", F.col("posting").alias("x"))
    across = late.select("shingle", "root", "band").distinct().join(others, ["shingle", "band"]).where("root <> other")
    across = across.join(late, ["shingle", "root", "band"])
    across = across.join(early, ["shingle", "other", "other_band"]).where("y.n <= x.n")
    rest = shelf.put(_plausible(across.select("x", "y"), classes, percent).join(tried, ["a", "b"], "left_anti"))
    groups = components(shelf, groups.toDF("a", "b").unionByName(_verify(rest, docs, width, percent)))

    named = classes.select("class", "key", "doc_id").join(groups.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    named = named.join(named.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root").select("key", "component_id", F.col("root").alias("group_key"))
    passed = [c for c in docs.columns if c == "row_id"]
    return rows.join(named, "key", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), "group_key", *passed)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest doc_id.

    Documents without words all stay, but rows that repeat both doc_id and text
    become one.
    """
    row_id = F.md5(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text"))
    groups = near_duplicates(spark, docs.select("doc_id", "text", row_id.alias("row_id")), width, percent)
    first = groups.where("group_key is not null").groupBy("group_key").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id"))["row_id"].alias("row_id"))
    kept = first.select("row_id").unionByName(groups.where("group_key is null").select("row_id"))
    return docs.withColumn("_row_id", row_id).join(kept.withColumnRenamed("row_id", "_row_id"), "_row_id", "left_semi").dropDuplicates(["_row_id"]).select(*docs.columns)


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents: four-word shingles, similarity 0.85."""
    return near_duplicates(spark, spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), width=4, percent=85).drop("group_key")
