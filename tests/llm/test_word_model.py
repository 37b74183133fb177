"""The word model: exact counts, a proper distribution, and better scores for unseen texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from bazaarlake.llm import word_model

SCHEMA = "doc_id long, text string, score string, row string"


def made_up_texts(n: int, seed: int) -> list[str]:
    """Each word has two usual followers."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        word = rng.randrange(60)
        words = []
        for _ in range(rng.randrange(5, 60)):
            words.append(f"W{word}")
            word = (word * 7 + rng.randrange(2)) % 60 if rng.random() < 0.9 else rng.randrange(60)
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("held", [10, word_model.HELD])
def test_scores_of_unseen_texts(spark, monkeypatch, held):
    """With few counts held in tasks, the join finds the others."""
    monkeypatch.setattr(word_model, "HELD", held)
    known = [*made_up_texts(300, 1), None, "", "rare word", "rare"]
    new = [*made_up_texts(50, 2), None, "", "unseen W1", "rare\vWORD x", "w1 " * 30_000]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(new)] + [(0, new[0], "x", "y")], SCHEMA)
    found = word_model.score_texts(spark, docs, spark.createDataFrame([(t,) for t in known], "text string").repartition(5)).collect()
    assert len(found) == len(new) + 1

    def tokens(text):
        return [*"".join(" " if c in "\t\n\v\f\r" else c for c in text or "").lower().split(" "), None]

    def words(text):
        return [t for t in tokens(text) if t != ""]

    counts = Counter(w for t in known for w in words(t))
    for r in found:
        text = words(new[r.doc_id])
        base = sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in text)
        assert (r.n_tokens, r.n_known, r.train_tokens, r.row) == (len(text), sum(counts[w] > 0 for w in text), counts.total(), "y")
        assert r.base_score == pytest.approx(base, abs=1e-6)
    if held > 10:
        usual = [r for r in found if r.doc_id < 50]
        assert sum(r.score for r in usual) > 0.7 * sum(r.base_score for r in usual)


def test_probabilities_add_up_to_one():
    rng = np.random.default_rng(3)
    words = np.unique(rng.integers(-(2**62), 2**62, 5000))
    counts = rng.integers(1, 100, len(words))
    model = word_model.WordModel.untrained(words, counts, int(counts.sum()), len(words))
    model.weights[:] = rng.normal(size=model.weights.shape)
    before = words[:2]
    found = np.concatenate([np.stack([np.full(len(words), w) for w in before] + [words], 1).reshape(-1), [*before, 1]])
    begins = np.arange(0, len(found), 3)
    count, leaves = model.look_up(found)
    scores = model.score(found, begins, leaves) + np.where(leaves < 0, np.log((np.maximum(count, 0) + 1) / model.rare), 0)
    assert np.exp(scores[2::3]).sum() == pytest.approx(1, abs=1e-3)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", "", "")], SCHEMA)
    found = word_model.score_texts(spark, docs, docs.where("false")).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in found] == [(3, 0, 0, 0.0)]
    assert found[0].score == pytest.approx(0, abs=1e-6)
    assert word_model.score_texts(spark, docs.where("false"), docs).collect() == []
