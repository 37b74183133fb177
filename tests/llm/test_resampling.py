"""Importance resampling and its distributed sort against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bazaarlake.llm import resampling
from bazaarlake.llm.hashing import text_slices
from bazaarlake.llm.tables import Shelf


def features(text: str | None) -> tuple[list[str], int]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])], len(words)


def expected(docs: list[tuple], items: list[str | None], percent: int, least: int) -> list[tuple]:
    def buckets(text):
        return [zlib.crc32(x.encode()) % 10_000 for x in features(text)[0]]

    corpus, target = (Counter(b for t in texts for b in buckets(t)) for texts in ([t for _, t in docs], items))
    total, wanted = corpus.total() + 10_000, target.total() + 10_000
    rows = []
    for doc_id, text in docs:
        gains = [math.floor(1000 * math.log((target[b] + 1) * total / ((corpus[b] + 1) * wanted))) for b in buckets(text)]
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // max(len(gains), 1)
        rows.append([doc_id, len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    running = sorted((r for r, (_, t) in zip(rows, docs) if features(t)[1] >= least), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for i, row in enumerate(running[: percent * len(running) // 100]):
        row[4] = i + 1
    return sorted(map(tuple, rows), key=str)


def test_draw_equals_plain_version(spark):
    rng = random.Random(4)
    words = ["the", "The", "a1", "naïve", "漢字", "x", "won't", "e-mail", "w" * 300, "ß\x7fz", "\x00"]
    docs = [(i * 7 - 500, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(400)]
    docs += [(5000, None), (5001, ""), (5002, "word " * 50_000), (None, " ".join(["the"] * 30)), docs[3], docs[3]]
    items = ["the a1 x the a1", None, "", "naïve 漢字"]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, rank string, weight long").repartition(7)
    found = resampling.resample(spark, table, spark.createDataFrame([(t,) for t in items], "text string"))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    got = [tuple(r) for r in found.collect()]
    assert sorted(got, key=str) == expected(docs, items, 25, 20)


def test_features_of_later_slices():
    """Texts without nulls that are too long together to be hashed at once."""
    texts = ["The a1 x", "Naïve B c D", "", "y Z"] * 50
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    parts = list(text_slices([batch], "text", 100))
    assert len(parts) > 10
    got = [resampling.text_features(part.column("text"), 10_000) for part in parts]
    assert [n for _, _, words in got for n in words] == [features(t)[1] for t in texts]
    assert Counter(b for found, _, _ in got for b in found.tolist()) == Counter(zlib.crc32(x.encode()) % 10_000 for t in texts for x in features(t)[0])


@pytest.mark.parametrize("block", [16, 1 << 17])
def test_radix_sort(spark, block):
    """Many blocks, equal keys, negative and very large numbers, nulls."""
    rng = random.Random(9)
    rows = [(rng.choice([0, 0, 0, -5, 10**6, None]), rng.choice([None, -(2**63), 2**63 - 1, rng.randrange(10**5)]), i) for i in range(300)]
    table = spark.createDataFrame(rows, "a long, b long, i long").repartition(3)
    found = resampling.radix_sort(Shelf(spark, "test"), table, resampling.sort_keys(table, F.col("a"), F.col("b")), block).orderBy("rank").collect()
    assert [r.rank for r in found] == list(range(300))
    assert [(r.a, r.b) for r in found] == sorted(((a, b) for a, b, _ in rows), key=lambda r: (r[0] is None, r[0] or 0, r[1] is None, r[1] or 0))
    assert {r.i for r in found} == set(range(300))


def test_nothing_to_draw(spark):
    empty, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert resampling.resample(spark, empty, some).collect() == []
    assert [(r.n_features, r.rank) for r in resampling.resample(spark, some, empty).collect()] == [(3, None)]
