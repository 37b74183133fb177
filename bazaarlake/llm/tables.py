"""Intermediate tables and connected components, shared by the operators here."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarlake.session import work_dir

BITS = 1 << 24  # size of a bitmap: 2 MB, whatever it is made from


class Shelf:
    """Writes intermediate results of one run into the cluster's shared folder.

    A written table cuts the lineage, survives lost executors, and tells the
    optimizer its real size, so that it picks broadcast joins by fact.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = work_dir(spark, name)
        self.count = 0

    def put(self, table: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)


def numbered(shelf: Shelf, rows: DataFrame, group: list[str] | None = None, order: list[str] | None = None) -> DataFrame:
    """``rows`` with a column rank: each row's place among those of its group, from 0.

    Rows are dealt to tasks by ranges of group and order, so that a large group
    spreads over many tasks. Without an order they keep the places they have.
    Ties get different ranks. The group columns must not be null.
    """
    group, keys = group or [], [*(group or []), *(order or [])]
    if order:
        rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = shelf.put(rows.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33).alias("_part")
    runs = rows.groupBy(*group, part).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(*group, "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    placed = rows.select("*", part).join(runs, [*group, "_part"])
    return placed.select(*(c for c in rows.columns if c != "_at"), (F.col("_at") + F.col("_shift")).alias("rank"))


def bitmap(values: DataFrame, column: str) -> np.ndarray:
    """BITS bits, set where a value of the long column falls.

    A filter to use inside a scan: it passes all these values and some others,
    which a later join removes.
    """
    bit = F.pmod(F.col(column), F.lit(BITS)) + 1
    found = values.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros((BITS // 32768, 4096), np.uint8)
    for bucket, part in found.collect():
        bits[bucket - 1] = np.frombuffer(part, np.uint8)
    return bits.reshape(-1)


def in_bitmap(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each 64-bit integer whether its bit is set."""
    at = values % BITS
    return ((bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(bool)


def components(shelf: Shelf, links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node but itself the smallest: columns node, root.

    ``links`` has columns a and b. Each turn points all neighbours of a node,
    and the node itself, at the smallest of them, first for the larger
    neighbours and then for the smaller ones, until all links lead straight to
    a root; the number of turns grows with the logarithm of the longest chain.
    Nodes of any comparable type work; repeated links and self-links do no harm.
    To add links to components already found, pass those as links too: they take no
    further turns.
    """
    def settled(edges: DataFrame) -> bool:
        """Whether each node has one link down, to a node that has none."""
        ends = edges.selectExpr("a as node", "1 as down", "0 as up").union(edges.selectExpr("b", "0", "1"))
        nodes = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
        return nodes.where("down > 1 or down = 1 and up = 1").count() == 0

    edges = shelf.put(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not settled(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = shelf.put(large.unionByName(least.where("m < a").select("a", F.col("m").alias("b"))))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        edges = shelf.put(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
