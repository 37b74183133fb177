"""Draw documents that resemble a target text collection.

Texts are bags of hashed words and word pairs. A bucket's gain is the logarithm of how
much more frequent it is in the target than in the corpus; a document's weight is the
mean gain of its features. Adding Gumbel noise to the weights and taking the highest
sums draws without replacement, with chances that follow the weights.

The sums are ranked by a radix sort over the whole cluster: for each digit of the
sort key, from the last to the first, every block of rows counts its digits, prefix
sums over these counts give each row its new position, and the rows are dealt to
blocks by position. Rows with equal digits keep their order, so after the first digit
the rows are in order. A block has a fixed number of rows, however the keys are spread.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bazaarlake.llm.hashing import text_slices
from bazaarlake.llm.tables import Shelf, numbered

DIGIT = 12  # bits of the sort key that one pass handles
BLOCK = 1 << 17  # rows that one task sorts at a time
SLICE_BYTES = 2 << 20  # text whose features are hashed at a time

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _passed_by_zeros() -> np.ndarray:
    """For each power of two, what that many further zero bytes make of a CRC-32, by its four bytes."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    state = np.arange(256, dtype=np.uint32)[None, :] << (np.arange(4, dtype=np.uint32) * 8)[:, None]
    powers = [(state >> 8) ^ table[state & 255]]
    for _ in range(31):
        powers.append(_lookup(powers[-1], powers[-1]))
    return np.stack(powers)


def _lookup(tables: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return tables[0][sums & 255] ^ tables[1][(sums >> 8) & 255] ^ tables[2][(sums >> 16) & 255] ^ tables[3][sums >> 24]


_ZEROS = _passed_by_zeros()


def joined_sums(first: np.ndarray, second: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings put together, from their own ones and the second's size in bytes."""
    first = first.copy()
    for bit in range(int(sizes.max(initial=0)).bit_length()):
        longer = np.flatnonzero((sizes >> bit) & 1)
        first[longer] = _lookup(_ZEROS[bit], first[longer])
    return first ^ second


def text_features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, the text that each belongs to, and each text's number of words.

    Words are runs of digits, letters a-z and all characters beyond ASCII, A-Z in lower case.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    # Lowered here: Arrow's ascii_lower misreads the text of a sliced and cast column.
    data = _LOWER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]]
    offsets = offsets - offsets[0]
    solid = _LETTER[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    begins = offsets[offsets < data.size]
    first[begins] = solid[begins]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    kept = np.cumsum(solid)[starts] - 1 if starts.size else np.zeros(0, np.int64)
    ends = np.append(kept, solid.sum()).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), starts.size, [None, pa.py_buffer(ends), pa.py_buffer(data[solid])]).dictionary_encode()
    known, codes = words.dictionary.to_pylist(), words.indices.to_numpy()
    alone = np.array([zlib.crc32(w) for w in known], np.uint32)[codes] if known else np.zeros(0, np.uint32)
    spaced = np.array([zlib.crc32(b" ", zlib.crc32(w)) for w in known], np.uint32)[codes] if known else alone
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    pair = np.flatnonzero(owner[1:] == owner[:-1])
    pairs = joined_sums(spaced[pair], alone[pair + 1], np.diff(ends)[pair + 1])
    return np.concatenate([alone, pairs]) % np.uint32(buckets), np.concatenate([owner, owner[pair]]), np.diff(bounds)


def feature_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in text_slices(batches, "text", SLICE_BYTES):
            total += np.bincount(text_features(part.column("text"), buckets)[0], minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares, rounded down."""
    n = len(corpus)
    return np.floor(1000 * np.log((target + 1.0) * (corpus.sum() + n) / ((corpus + 1.0) * (target.sum() + n)))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """The columns of ``docs`` but text, and n_words, n_features and weight, the mean gain rounded down."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)
    kept = [c for c in docs.columns if c != "text"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            found, owner, words = text_features(part.column("text"), len(shared.value))
            n = np.bincount(owner, minlength=part.num_rows)
            gained = np.zeros(part.num_rows, np.int64)
            np.add.at(gained, owner, shared.value[found])
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(words), pa.array(n), pa.array(gained // np.maximum(n, 1))], [*kept, "n_words", "n_features", "weight"])

    added = StructType.fromDDL("n_words long, n_features long, weight long")
    return docs.mapInArrow(rows, StructType([*docs.select(*kept).schema, *added]))


def noise(key: Column, seed: int) -> Column:
    """A thousand times a Gumbel draw, fixed by seed and key and rounded down."""
    part = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((part + 0.5) / 4294967296)))


@dataclass
class SortKey:
    """A whole number to sort by, from 0 on, with its number of bits."""

    column: Column
    bits: int


def sort_keys(rows: DataFrame, *columns: Column) -> list[SortKey]:
    """Keys for whole-number columns, most important first; nulls come last."""
    named = rows.select(*(c.alias(f"k{i}") for i, c in enumerate(columns)))
    ranges = named.agg(*(f(f"k{i}").cast("decimal(38,0)") for i in range(len(columns)) for f in (F.min, F.max))).first()
    keys = []
    for column, low, high in zip(columns, ranges[::2], ranges[1::2]):
        span = int(high - low) + 1 if low is not None else 0
        keys.append(SortKey(F.coalesce(column.cast("decimal(38,0)") - F.lit(low or Decimal(0)), F.lit(Decimal(span))), span.bit_length()))
    return keys


def _counting_pass(turn: int, block: int) -> Callable[[pa.Table], pa.Table]:
    """Function that adds to each row of a block its digit and its place among those of the block with the same one."""

    def count(table: pa.Table) -> pa.Table:
        position = table.column("rank").to_numpy()
        start = position.min() // block * block
        order = np.empty(len(position), np.int64)
        order[position - start] = np.arange(len(position))
        digit = pc.list_element(table.column("digits"), turn).to_numpy()[order].astype(np.uint16)
        by_digit = np.argsort(digit, kind="stable")
        sizes = np.bincount(digit, minlength=1 << DIGIT)
        place = np.arange(len(digit)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        moved = table.take(pa.array(order[by_digit]))
        for name, values in (("digit", digit[by_digit].astype(np.int32)), ("block", np.full(len(digit), start // block)), ("place", place)):
            moved = moved.append_column(name, pa.array(values))
        return moved

    return count


def radix_sort(shelf: Shelf, rows: DataFrame, keys: list[SortKey], block: int = BLOCK) -> DataFrame:
    """``rows`` with a column rank, their place from 0 in the order of the keys, most important first."""
    columns = F.struct(*rows.columns).alias("row")
    digits = []
    for key in reversed(keys):
        for shift in range(0, key.bits, DIGIT):
            unit = F.lit(Decimal(1 << shift))
            whole = (key.column - key.column % unit) / unit  # exact, where a plain division would round
            digits.append((whole % (1 << DIGIT)).cast("int"))
    placed = numbered(shelf, rows.select(columns, F.array(*digits).alias("digits")))
    schema = StructType([*placed.schema, *StructType.fromDDL("digit int, block long, place long")])

    for turn in range(len(digits)):
        counted = shelf.put(placed.groupBy(F.floor(F.col("rank") / block)).applyInArrow(_counting_pass(turn, block), schema))
        sizes = counted.groupBy("digit", "block").agg(F.count("*").alias("n"))
        sizes = shelf.put(sizes)
        earlier = Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)  # one row for each digit
        smaller = sizes.groupBy("digit").agg(F.sum("n").alias("n")).select("digit", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("smaller"))
        before = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        starts = sizes.select("digit", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")).join(smaller, "digit")
        placed = counted.join(starts, ["digit", "block"]).select("row", "digits", (F.col("smaller") + F.col("before") + F.col("place")).alias("rank"))
    return placed.select("row.*", "rank")


def resample(spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_words``, preferring those like ``target``.

    Returns doc_id, n_features, weight, score and rank for every row of ``docs``, of
    which only doc_id and text are read; ``target`` needs a column text. ``rank`` counts the
    drawn documents from 1, highest score first, equal scores by doc_id, and is null for
    the others. A null text has no features and weight 0, as has an empty one. A null
    doc_id is a key of its own and comes last among equal scores; repeated rows are
    drawn one by one. With an empty corpus or target the result is empty or all gains
    follow from the smoothing alone.
    """
    shelf = Shelf(spark, "resampling")
    gains = bucket_gains(feature_counts(docs, buckets), feature_counts(target, buckets))
    weighed = shelf.put(weigh(docs.select("doc_id", "text"), gains).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)))
    long_enough = F.col("n_words") >= least_words
    running = weighed.where(long_enough)
    drawn = percent * running.count() // 100
    ranked = radix_sort(shelf, running, sort_keys(running, -F.col("score"), F.col("doc_id")))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") < drawn, F.col("rank") + 1))
    return ranked.unionByName(weighed.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))).drop("n_words")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of all documents, drawn to resemble the benchmark."""
    return resample(spark, spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
