"""Training documents that contain passages of a benchmark.

The search tolerates replaced words. Fixed masks pick some of the words in a
window and ignore the others; a window of a document and one of a benchmark
item that agree on the picked words give the same hash. Every window of every
document is hashed. A bitmap of fixed size, made from all benchmark hashes,
tells inside the scan which windows may match, so that only these leave it;
the join on the hash itself then removes the bitmap's false alarms. Around
each hit the words of both texts are laid side by side, and the best stretch
counts: a matching word adds 1, a different one takes 3 away.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlake.llm.hashing import text_slices, windows, word_hashes
from bazaarlake.llm.tables import Shelf, bitmap, in_bitmap

MASKS = ["11101110101", "11011010111", "10110111011"]  # 1: the word counts, 0: any word will do
SPAN = len(MASKS[0])
CONTEXT = 40  # words kept on both sides of a hit


def _masked(words: np.ndarray) -> Iterator[np.ndarray]:
    """For each mask the hash of every window of SPAN words."""
    for k, mask in enumerate(MASKS):
        hashes = windows(words, [i for i, bit in enumerate(mask) if bit == "1"])
        yield hashes[: max(words.size - SPAN + 1, 0)] ^ np.uint64(k)


def _benchmark_windows(items: DataFrame) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words, bounds = word_hashes(part.column("text"))
            texts = [words[a:b] for a, b in zip(bounds, bounds[1:])]
            hashes = [list(_masked(x)) for x in texts]
            yield pa.RecordBatch.from_pydict({
                "item_id": part.column("item_id"),
                "item": pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in texts], pa.binary()),
                "item_words": pa.array([x.tobytes() for x in texts], pa.binary()),
                "windows": pa.array([[{"hash": h, "item_at": at} for of in x for at, h in enumerate(of.view(np.int64).tolist())] for x in hashes], pa.list_(pa.struct({"hash": pa.int64(), "item_at": pa.int64()}))),
            })

    return items.select(F.col("item_id").cast("long"), "text").mapInArrow(rows, "item_id long, item binary, item_words binary, windows array<struct<hash:long,item_at:long>>")


def _suspect_regions(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """Stretches of documents around windows that the bitmap knows."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for part in text_slices(batches, "text"):
            words, bounds = word_hashes(part.column("text"))
            ids, out = part.column("doc_id").to_pylist(), []
            places, hashes = [], []
            for of in _masked(words):
                hit = np.flatnonzero(in_bitmap(known, of.view(np.int64)))
                places.append(hit)
                hashes.append(of[hit])
            at, found = np.concatenate(places), np.concatenate(hashes).view(np.int64)
            order = np.argsort(at, kind="stable")
            at, found = at[order], found[order]
            text = np.searchsorted(bounds, at, side="right") - 1
            inside = at + SPAN <= bounds[text + 1]
            at, found, text = at[inside], found[inside], text[inside]
            if not at.size:
                continue
            cuts = np.flatnonzero((np.diff(at) > SPAN + 2 * CONTEXT) | (np.diff(text) > 0)) + 1
            for a, h, t in zip(np.split(at, cuts), np.split(found, cuts), text[[0, *cuts]]):
                start, end = max(a[0] - CONTEXT, bounds[t]), min(a[-1] + SPAN + CONTEXT, bounds[t + 1])
                kept = words[start:end].tobytes()
                out.append({"doc_id": ids[t], "start": int(start - bounds[t]), "region": hashlib.blake2b(kept, digest_size=16).digest(), "words": kept, "hits": [{"hash": x, "at": y} for x, y in zip(h.tolist(), (a - start).tolist())]})
            yield pa.RecordBatch.from_pylist(out, pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "region": pa.binary(), "words": pa.binary(), "hits": pa.list_(pa.struct({"hash": pa.int64(), "at": pa.int64()}))}))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, start long, region binary, words binary, hits array<struct<hash:long,at:long>>")


def best_stretch(same: np.ndarray) -> tuple[int, int, int]:
    """Start, end and number of matches of the best stretch of a word-by-word comparison."""
    total = np.concatenate([[0], np.cumsum(np.where(same, 1, -3))])
    lowest = np.minimum.accumulate(total)
    end = int(np.argmax(total - lowest))
    start = int(np.argmin(total[: end + 1]))
    return start, end, int(same[start:end].sum())


def _verify(pairs: DataFrame, min_words: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for region, item, words, item_words, shift in zip(*(batch.column(c).to_pylist() for c in ("region", "item", "words", "item_words", "shift"))):
                x, y = np.frombuffer(words, np.uint64), np.frombuffer(item_words, np.uint64)
                low, high = max(shift, 0), min(x.size, y.size + shift)
                start, end, n = best_stretch(x[low:high] == y[low - shift : high - shift])
                if n >= min_words:
                    found.append({"region": region, "item": item, "from": low + start, "to": low + end, "n_matched": n})
            yield pa.RecordBatch.from_pylist(found, pa.schema({"region": pa.binary(), "item": pa.binary(), "from": pa.int64(), "to": pa.int64(), "n_matched": pa.int64()}))

    return pairs.select("region", "item", "words", "item_words", "shift").mapInArrow(rows, "region binary, item binary, from long, to long, n_matched long")


def contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, min_words: int = 12) -> DataFrame:
    """Documents that share a passage with a benchmark item, one row per pair.

    Columns: doc_id, item_id, n_matched (equal words in the longest shared
    passage), start_word and end_word (where it lies in the document, counted
    in words, end exclusive). ``min_words`` equal words make a shared passage.
    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored. Null and empty texts share nothing, and neither do
    items of fewer than 11 words, the width of a mask. Repeated rows count once.
    """
    shelf = Shelf(spark, "decontamination")
    items = shelf.put(_benchmark_windows(benchmark))
    item_windows = items.select("item", F.inline("windows")).distinct()
    regions = shelf.put(_suspect_regions(docs, bitmap(item_windows, "hash")))
    contents = regions.select("region", "words").dropDuplicates(["region"])
    hits = regions.dropDuplicates(["region"]).select("region", F.inline("hits")).distinct()
    pairs = hits.join(item_windows, "hash").select("region", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    pairs = pairs.join(contents, "region").join(items.select("item", "item_words").dropDuplicates(["item"]), "item")
    shared = _verify(pairs, min_words).join(items.select("item", "item_id").distinct(), "item")
    found = regions.select("doc_id", "start", "region").join(shared, "region")
    best = F.max(F.struct("n_matched", (F.col("start") + F.col("from")).alias("start_word"), (F.col("start") + F.col("to")).alias("end_word")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents against the whole benchmark."""
    return contaminated(spark, spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
