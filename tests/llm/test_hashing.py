"""Reading texts in slices."""

from __future__ import annotations

from types import SimpleNamespace

import pyarrow as pa

from bazaarlake.llm import hashing


def test_slices_keep_all_texts_and_give_memory_back(monkeypatch):
    returned = []
    monkeypatch.setattr(hashing.pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: returned.append(True)))
    texts = ["a" * 30, None, "b", "c" * 50, ""]
    slices = hashing.text_slices(iter([pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})]), "text", 20)
    first = next(slices)
    assert not returned
    assert first.column("text").to_pylist() + [x for part in slices for x in part.column("text").to_pylist()] == texts
    assert returned
