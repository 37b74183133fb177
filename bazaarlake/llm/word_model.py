"""A language model of words that scores whole texts by their log probability.

The words that occur most often have leaves in a tree with WAYS branches at each of
three levels; all other words share one branch of the first level, within which
their counts decide. A word's probability is the product of the choices on the way to
it. Each choice is a maximum-entropy distribution over the branches: how often they
are taken in all, times one factor for the word before and one for the word before that, with the word between
skipped. These factors lie in a table that grows with the corpus, at rows found by hashing.

Training passes over all texts once, in rounds over separate parts of them. In a
round every task adds up, for its texts, how often each weight's branch was taken and
how often the model expected it. The difference is the gradient; the weights move along
it by the logarithm of the ratio of both counts, as in iterative scaling.

Word counts cover the whole corpus. Tasks hold those of the most frequent words, up to a
fixed number; the others, rare by definition, are looked up in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from bazaarlake.llm.hashing import text_slices, word_hashes
from bazaarlake.llm.tables import Shelf

WAYS = 32  # branches of a node
RARE = WAYS - 1  # first branch of all words without a leaf
LEAVES = RARE * WAYS * WAYS
HELD = 1 << 19  # word counts that a task holds at most
ROWS_FOR = 1 << 10  # training words for each row of weights, so that the model grows with the corpus
MOST_ROWS = 1 << 18  # so that weights and both tables of a round take 100 MB at most in a task
ROUNDS = 3
STEP = 0.5  # part of the way to each weight's own optimum; several weights share the work
DOUBT = 0.5  # count added to both observed and expected ones
SLICES = 32  # parts in which the tables of a round are added up
AT_ONCE = 1 << 13  # words scored at a time, so that their numbers stay in the processor's cache
END = -1  # stands for the end of a text

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_TOO = np.uint64(0xC2B2AE3D27D4EB4F)
_ONES = np.ones(WAYS, np.float32)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and of its end, and where the texts begin."""
    words, bounds = word_hashes(texts)
    return np.insert(words.view(np.int64), bounds[1:], END), bounds[:-1] + np.arange(len(texts))


def count_words(texts: DataFrame) -> DataFrame:
    """Columns word (a hash) and n, the end of a text included."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 4 << 20):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(tokens(part.column("text"))[0], return_counts=True)], ["word", "n"])

    return texts.select("text").mapInArrow(rows, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class WordModel:
    """``words`` (sorted hashes) have ``counts`` and ``leaves`` (-1: none); rarer words have none of these.

    ``total`` counts all words, ``different`` the different ones; ``rare`` is the number
    by which a rare word's count is divided. ``usual`` holds the logarithm of each branch's share.
    """

    words: np.ndarray
    counts: np.ndarray
    leaves: np.ndarray
    total: int
    different: int
    rare: float
    usual: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, words: np.ndarray, counts: np.ndarray, total: int, different: int) -> WordModel:
        """A model that knows how often each word occurs, but nothing about its surroundings."""
        order = np.argsort(words)
        words, counts = words[order], counts[order]
        frequent = np.lexsort((words, -counts))[:LEAVES]
        leaves = np.full(len(words), -1)
        leaves[frequent] = np.arange(len(frequent))
        taken = np.zeros(WAYS**3)
        taken[: len(frequent)] = counts[frequent]
        left = total - taken.sum()
        first = taken.reshape(WAYS, -1).sum(1)
        first[RARE] = left + 1
        branches = np.concatenate([first, taken.reshape(WAYS * WAYS, WAYS).sum(1), taken]).reshape(-1, WAYS)
        usual = np.log(np.maximum(branches, 1e-9) / np.maximum(branches.sum(1, keepdims=True), 1e-9))
        return cls(words, counts, leaves, total, different, left + different - len(frequent) + 1, usual.astype(np.float32), np.zeros((min(total // ROWS_FOR + SLICES, MOST_ROWS) // SLICES * SLICES, WAYS), np.float32))

    def look_up(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and leaf of each word, -1 where the model holds none."""
        if not len(self.words):
            return np.full(len(found), -1), np.full(len(found), -1)
        different, which = np.unique(found, return_inverse=True)
        at = np.minimum(np.searchsorted(self.words, different), len(self.words) - 1)
        held = self.words[at] == different
        return np.where(held, self.counts[at], -1)[which], np.where(held, self.leaves[at], -1)[which]

    def choices(self, found: np.ndarray, begins: np.ndarray, leaves: np.ndarray) -> Iterator[tuple]:
        """All choices on the way to each word: their words' places, hashed rows, nodes and branches."""
        before = np.zeros((2, len(found)), np.uint64)
        before[0, 1:] = found[:-1].view(np.uint64)
        before[0, begins] = 1
        before[1, 1:] = before[0, :-1]
        before[1, begins] = 2
        surroundings = np.stack([before[0] * _ODD, before[1] * _ODD_TOO + np.uint64(1)])
        first, common = np.where(leaves < 0, RARE, leaves // WAYS**2), np.flatnonzero(leaves >= 0)
        known = leaves[common]
        levels = [(np.arange(len(found)), np.zeros(len(found), np.int64), first), (common, 1 + known // WAYS**2, known // WAYS % WAYS), (common, 1 + WAYS + known // WAYS, known % WAYS)]
        for places, nodes, branches in levels:
            for a in range(0, len(places), AT_ONCE):
                some, node = places[a : a + AT_ONCE], nodes[a : a + AT_ONCE]
                mixed = ((surroundings[:, some] + node.astype(np.uint64) * _ODD_TOO) * _ODD) >> np.uint64(32)
                rows = (mixed * np.uint64(len(self.weights))) >> np.uint64(32)
                yield some, rows.astype(np.min_scalar_type(len(self.weights))), node, branches[a : a + AT_ONCE]

    def chances(self, rows: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All branches' scores and their exponentials, whose sum makes probabilities of them."""
        logs = self.usual.take(nodes, axis=0)
        for of_feature in rows:
            logs += self.weights.take(of_feature, axis=0)
        shares = np.exp(logs)
        return logs, shares

    def score(self, found: np.ndarray, begins: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Natural log probability of each word, up to the choice among rare words."""
        scores = np.zeros(len(found))
        for places, rows, nodes, branches in self.choices(found, begins, leaves):
            logs, shares = self.chances(rows, nodes)
            scores[places] += logs[np.arange(len(branches)), branches] - np.log(shares @ _ONES)
        return scores

    def add_up(self, found: np.ndarray, begins: np.ndarray, seen: np.ndarray, expected: np.ndarray) -> None:
        """Add to each weight's counts how often its branch was taken and how often the model expected it."""
        taken = []
        for _, rows, nodes, branches in self.choices(found, begins, self.look_up(found)[1]):
            shares = self.chances(rows, nodes)[1]
            shares *= (1 / (shares @ _ONES))[:, None]
            taken.append((rows.astype(np.int32) * WAYS + branches.astype(np.int32)).reshape(-1))
            for of_feature in rows:
                order = np.argsort(of_feature, kind="stable")
                sorted_rows = of_feature[order]
                starts = np.flatnonzero(np.diff(sorted_rows, prepend=~sorted_rows[0]))
                expected[sorted_rows[starts]] += np.add.reduceat(shares.take(order, axis=0), starts)
        if taken:
            seen += np.bincount(np.concatenate(taken), minlength=seen.size).reshape(seen.shape)

    def improve(self, seen: np.ndarray, expected: np.ndarray) -> None:
        self.weights = np.clip(self.weights + STEP * np.log((seen + DOUBT) / (expected + DOUBT)), -8, 8).astype(np.float32)


def learn_shares(counted: DataFrame) -> WordModel:
    """A model of the counted words that is not trained yet; it holds the most frequent ones.

    A limit on the counts, found from their distribution, keeps them to HELD at most.
    """
    level = F.floor(8 * F.log2("n")).cast("int")
    levels = counted.groupBy(level.alias("level")).agg(F.count("*"), F.sum("n")).orderBy(F.desc("level")).collect()
    room = np.cumsum([r[1] for r in levels]) <= HELD
    least = min((r[0] for r, fits in zip(levels, room) if fits), default=None)
    held = counted.where(level >= least if least is not None else F.lit(False)).toArrow()
    words, counts = (held.column(c).to_numpy() for c in ("word", "n"))
    return WordModel.untrained(words, counts, sum(r[2] for r in levels), sum(r[1] for r in levels))


def train_round(texts: DataFrame, model: WordModel) -> None:
    """Improve the model by one pass over the texts.

    Each task returns two tables of the weights' size, so there are only as many tasks
    as the cluster runs at once.
    """
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = np.zeros((2, *shared.value.weights.shape), np.float32)
        for part in text_slices(batches, "text", 1 << 20):
            shared.value.add_up(*tokens(part.column("text")), *tables)
        parts = np.split(tables, SLICES, axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array([x.tobytes() for x in parts], pa.binary())], ["part", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(batch.column("part").to_pylist(), batch.column("sums")):
                totals[part] = totals.get(part, 0) + np.frombuffer(sums.as_buffer(), np.float32).astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array([x.astype(np.float32).tobytes() for x in totals.values()], pa.binary())], ["part", "sums"])

    schema = "part int, sums binary"
    found = texts.select("text").coalesce(spark.sparkContext.defaultParallelism).mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect()
    if found:
        model.improve(*np.concatenate([np.frombuffer(r.sums, np.float32).reshape(2, -1, WAYS) for r in sorted(found)], axis=1))
    shared.destroy()


def score_texts(spark: SparkSession, docs: DataFrame, training: DataFrame) -> DataFrame:
    """The columns of ``docs`` but text, and how probable each text is to a model of the training texts.

    Added are n_tokens (words and the text's end), n_known (those that the training texts
    have), train_tokens, base_score (log10 probability by word counts alone, each
    raised by one) and score (the model's log10 probability). Columns of these names are
    replaced. A null or empty text consists of its end. Repeated rows each keep a row.
    Without training texts nothing is known, and scores are 0.
    """
    shelf = Shelf(spark, "word-model")
    counted = shelf.put(count_words(training))
    model = learn_shares(counted)
    for turn in range(ROUNDS):
        train_round(training.where(F.pmod(F.hash("text"), F.lit(ROUNDS)) == turn), model)
    shared = spark.sparkContext.broadcast(model)
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    docs = docs.drop(*added)
    kept = [c for c in docs.columns if c != "text"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        for part in text_slices(batches, "text", 1 << 20):
            found, begins = tokens(part.column("text"))
            counts, leaves = learned.look_up(found)
            by_count = np.log(np.maximum(counts, 0) + 1.0)
            by_model = learned.score(found, begins, leaves) + np.where(leaves < 0, by_count - np.log(learned.rare), 0)
            away = np.flatnonzero(counts < 0)
            ends = np.searchsorted(away, np.append(begins, len(found)))
            sums = [np.add.reduceat(x, begins) / np.log(10) for x in (by_count, by_model)]
            n = np.diff(np.append(begins, len(found)))
            others = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found[away]))
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(n), pa.array(n - np.diff(ends)), *map(pa.array, sums), others], names)

    names = ["row", "n_tokens", "n_known", "by_count", "by_model", "others"]
    schema = StructType([StructField("row", docs.select(F.struct(*kept)).schema[0].dataType), *StructType.fromDDL("n_tokens long, n_known long, by_count double, by_model double, others array<long>")])
    scored = shelf.put(docs.select(F.struct(*kept).alias("row"), "text").mapInArrow(rows, schema).withColumn("id", F.monotonically_increasing_id()))
    others = scored.select("id", F.explode("others").alias("word")).join(counted, "word")
    others = others.groupBy("id").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("gain"))
    more, gain = F.coalesce("more", F.lit(0)), F.coalesce("gain", F.lit(0.0))
    return scored.join(others, "id", "left").select(
        "row.*", "n_tokens", (F.col("n_known") + more).alias("n_known"), F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("by_count") + gain - F.col("n_tokens") * F.lit(float(np.log10(model.total + model.different + 1)))).alias("base_score"),
        (F.col("by_model") + gain).alias("score"),
    )


def held_out(doc_id: Column) -> Column:
    """True for the seventh of the documents that is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of all documents under a model of those that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("held_out", held_out(F.col("doc_id")))
    return score_texts(spark, docs, docs.where("not held_out"))
