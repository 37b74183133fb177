"""A manifest of a dataset that proves each row's content against one root digest.

Every row becomes a leaf, the SHA-256 of its values. The leaves of a group, in
order, are hashed in pairs, level by level, until one digest is left; the groups'
digests are combined the same way into the root. An odd last node is hashed alone.

The manifest stores records by content: a node's digest leads to the digests
below it, down to DEPTH levels. To prove a leaf, its request starts at the root
and follows the binary digits of its rank from record to record, collecting the
child that it does not take at each node; reversed, these form the leaf's proof.
Whoever has a leaf, its proof and the root can check the leaf without the dataset.

Requests that pass the same record travel together until they part, so a record
is read once, however many leaves lie below it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bazaarlake.llm.tables import Shelf, numbered

DEPTH = 6  # levels of a tree that one record spans
TOP = -1  # number of the tree whose leaves are the groups' digests


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each preceded by its length in bytes; a null is a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def combined(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


@dataclass
class Manifest:
    """``root`` is null for an empty dataset.

    ``records`` has digest and levels (the digests below it, lowest level first);
    ``top`` tree, size and digest of the tree of groups; ``trees`` a row for each group
    with the same columns and group; ``leaves`` all leaves with their place: tree, size, rank
    and row, which holds their columns.
    """

    root: str | None
    records: DataFrame
    top: DataFrame
    trees: DataFrame
    leaves: DataFrame


def _grow(shelf: Shelf, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records above the given nodes (tree, size, rank, digest), and each tree's top digest."""
    largest = nodes.agg(F.max("size")).first()[0] or 1
    records, tops = [], []
    for height in range(0, max((largest - 1).bit_length(), 1), DEPTH):

        def fold(batches: Iterator[pa.RecordBatch], height: int = height) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                digests, levels = [], []
                for size, below in zip(batch.column("size").to_pylist(), batch.column("below")):
                    level, spanned = below.as_py(), []
                    for _ in range(min(DEPTH, (size - 1).bit_length() - height)):
                        spanned.append(level)
                        level = [combined(level[i : i + 2]) for i in range(0, len(level), 2)]
                    digests.append(level[0])
                    levels.append(spanned)
                found = [pa.array(digests, pa.string()), pa.array(levels, pa.list_(pa.list_(pa.string())))]
                yield pa.RecordBatch.from_arrays([*batch.select(["tree", "size", "rank"]).columns, *found], ["tree", "size", "rank", "digest", "levels"])

        below = F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"].alias("below")
        blocks = nodes.groupBy("tree", "size", F.shiftright("rank", DEPTH).alias("block")).agg(below).withColumnRenamed("block", "rank")
        made = shelf.put(blocks.mapInArrow(fold, "tree long, size long, rank long, digest string, levels array<array<string>>"))
        records.append(made.select("digest", "levels"))
        done = F.col("size") <= 1 << (height + DEPTH)
        tops.append(made.where(done).select("tree", "size", "digest"))
        nodes = made.where(~done)
    return _union(records), _union(tops)


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def build_manifest(shelf: Shelf, leaves: DataFrame, group: str, order: str) -> Manifest:
    """Build the manifest of leaves, which have a column leaf with their digest.

    ``group`` and ``order`` name columns; null groups and keys come first. Rows with
    equal keys are ordered by digest, so that repeated rows give the same root in
    any order. Other columns are passed on.
    """
    row = shelf.put(leaves.select(F.struct(*leaves.columns).alias("row")))
    groups = row.groupBy(F.col(f"row.{group}").alias("group")).agg(F.count("*").alias("size"))
    groups = shelf.put(numbered(shelf, groups, order=["group"]).withColumnRenamed("rank", "tree"))
    placed = row.join(groups, F.col(f"row.{group}").eqNullSafe(F.col("group"))).select("tree", "size", F.col(f"row.{order}").alias("key"), F.col("row.leaf").alias("digest"), "row")
    placed = shelf.put(numbered(shelf, placed, ["tree"], ["key", "digest"]).drop("key"))
    records, tops = _grow(shelf, placed.select("tree", "size", "rank", "digest"))
    trees = shelf.put(groups.select("tree", "group").join(tops, "tree"))
    top_records, root = _grow(shelf, trees.select(F.lit(TOP).cast("long").alias("tree"), F.lit(trees.count()).cast("long").alias("size"), F.col("tree").alias("rank"), "digest"))
    root = shelf.put(root)
    found = root.first()
    stored = shelf.put(records.unionByName(top_records).where(F.size("levels") > 0).dropDuplicates(["digest"]))
    return Manifest(found and found.digest, stored, root, trees, placed.select("tree", "size", "rank", "row"))


def _follow(found: DataFrame, asks: DataFrame) -> DataFrame:
    """Lead each ask from the record above it to its node: adds digest and path.

    ``found`` has tree, rank (of the record's node among its level), levels and path.
    Each record is followed by its asks in the same task, which answers them in passing.
    """
    kept = asks.columns

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = above = None
        for batch in batches:
            asked, digests, paths = [], [], []
            for i, rank in enumerate(batch.column("rank").to_pylist()):
                if rank is None:
                    levels, above = batch.column("levels")[i].as_py(), batch.column("above")[i].as_py()
                    continue
                segment, node, at = [], None, rank % (1 << DEPTH)
                for height in reversed(range(len(levels))):
                    taken = at >> height
                    children = levels[height][taken - taken % 2 : taken - taken % 2 + 2]
                    node, children[taken % 2] = children[taken % 2], "+"
                    segment.append("".join(children))
                asked.append(i)
                digests.append(node)
                paths.append(segment[::-1] + above)
            rows = batch.select(kept).take(pa.array(asked, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(digests, pa.string()), pa.array(paths, pa.list_(pa.string()))], [*kept, "digest", "path"])

    records = found.select("tree", F.col("rank").alias("block"), "levels", F.col("path").alias("above"))
    both = records.unionByName(asks.withColumn("block", F.shiftright("rank", DEPTH)), allowMissingColumns=True)
    both = both.repartition("tree", "block").sortWithinPartitions("tree", "block", F.col("rank").asc_nulls_first())
    schema = StructType([*asks.schema, *StructType.fromDDL("digest string, path array<string>")])
    return both.select(*kept, "levels", "above").mapInArrow(walk, schema)


def _descend(records: DataFrame, tops: DataFrame, asks: DataFrame, largest: int) -> DataFrame:
    """Lead asks (tree, size, rank and others) from their trees' tops (tree, size, digest, path) down."""
    at = None
    for height in reversed(range(0, max((largest - 1).bit_length(), 1), DEPTH)):
        first = F.col("size") <= 1 << (height + DEPTH)
        entering = tops.where(first if height == 0 else first & (F.col("size") > 1 << height)).select("tree", F.lit(0).cast("long").alias("rank"), "digest", "path", (F.col("size") == 1).alias("lone"))
        at = entering if at is None else at.select("tree", "rank", "digest", "path", F.lit(False).alias("lone")).unionByName(entering)
        wanted = asks if height == 0 else asks.where(F.col("size") > 1 << height).select("tree", F.shiftright("rank", height).alias("rank")).distinct()
        # The top of a tree with one leaf is the leaf itself, below which nothing is followed.
        stored = at.join(records, "digest", "left").withColumn("levels", F.when(F.col("lone"), F.array()).otherwise(F.col("levels")))
        at = _follow(stored, wanted)
    return at


def prove(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """``requests`` (tree, size and rank of leaves, and others) with group digest, and path.

    ``path`` has a step for each level from the leaf to the root: the text whose
    digest is the parent, with a plus sign in place of the node's own digest.
    """
    trees = manifest.trees.agg(F.count("*"), F.max("size")).first()
    top = manifest.top.withColumn("path", F.array().cast("array<string>"))
    groups = requests.select("tree", "size").distinct().select(F.lit(TOP).cast("long").alias("tree"), F.lit(trees[0]).cast("long").alias("size"), F.col("tree").alias("rank"), F.col("size").alias("leaves"))
    found = _descend(manifest.records, top, groups, trees[0])
    tops = found.select(F.col("rank").alias("tree"), F.col("leaves").alias("size"), F.coalesce("digest", F.lit(manifest.root)).alias("digest"), "path")
    return _descend(manifest.records, tops, requests, trees[1] or 1)


def siblings_digest(path: Column) -> Column:
    """One digest for all digests that a proof holds."""
    return F.sha2(F.replace(F.array_join(path, ""), F.lit("+"), F.lit("")), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.replace(step, F.lit("+"), digest), 256))


def audit_copy(spark: SparkSession, docs: DataFrame, received: dict[str, Column]) -> DataFrame:
    """Check a received copy of documents against the manifest of the original.

    ``received`` gives the columns that may differ in the copy, as expressions over
    ``docs``. One row per row of ``docs``: doc_id, leaf, subroot (digest of all
    documents in its language), root, proof_sha256 (digest of the proof), folded_root (what
    the received row and the original proof lead to) and verified. Nulls in any
    column and empty texts count as values of their own; repeated rows each get a
    proof; other columns are ignored. An empty table gives no rows.
    """
    shelf = Shelf(spark, "manifest")
    columns = {c: F.col(c) for c in ["doc_id", "source", "lang", "n_chars", "text"]}
    leaves = docs.select("doc_id", "lang", row_digest(*columns.values()).alias("leaf"), row_digest(*(columns | received).values()).alias("received"))
    manifest = build_manifest(shelf, leaves, "lang", "doc_id")
    proven = prove(manifest, manifest.leaves).join(manifest.trees.select("tree", F.col("digest").alias("subroot")), "tree")
    root = F.lit(manifest.root).cast("string")
    result = proven.select("row.doc_id", "row.leaf", "subroot", root.alias("root"), siblings_digest(F.col("path")).alias("proof_sha256"), folded(F.col("row.received"), F.col("path")).alias("folded_root"))
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))
