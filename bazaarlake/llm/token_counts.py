"""Token counts of whole texts under a byte-pair vocabulary, without encoding them.

A word starts as its characters. The adjacent pair with the lowest rank is
merged again and again, with a heap of pairs and a linked list of symbols; the
count is the number of symbols less the merges. No token ids are made. Counts of
words are kept from text to text, as most words repeat.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlake.llm.hashing import text_slices
from bazaarlake.llm.vocabulary import read_model

KEPT_WORDS = 1_000_000  # words whose counts are kept in a task before it starts anew


class PairMerger:
    """Counts the tokens of words under a sentencepiece byte-pair model."""

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        usual = [i for i in range(vocabulary.get_piece_size()) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
        self.ranks = {vocabulary.id_to_piece(i).replace("▁", " "): -vocabulary.get_score(i) for i in usual}
        # Characters that no piece holds side by side never merge across.
        self.joined = {piece[i : i + 2] for piece in self.ranks for i in range(len(piece) - 1)}
        self.counts: dict[str, int] = {}

    def count(self, word: str) -> int:
        known = self.counts.get(word)
        if known is None:
            if len(self.counts) >= KEPT_WORDS:
                self.counts.clear()
            cuts = [0, *(i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.joined), len(word)]
            if len(cuts) > 2:
                known = sum(self.count(word[a:b]) for a, b in zip(cuts, cuts[1:]))
            else:
                known = self.merged(word)
            self.counts[word] = known
        return known

    def merged(self, word: str) -> int:
        """Merge one word; a symbol outside the vocabulary counts as its UTF-8 bytes."""
        ranks, end = self.ranks, len(word)
        if word in ranks and end < 2:
            return 1
        symbols: list[str] = list(word)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        pairs = [(ranks[pair], i, pair) for i in range(end - 1) if (pair := word[i : i + 2]) in ranks]
        heapify(pairs)
        while pairs:
            _, left, merged = heappop(pairs)
            right = after[left]
            if right >= end or not symbols[left] or symbols[left] + symbols[right] != merged:
                continue  # one of the two has been merged meanwhile
            symbols[left], symbols[right] = merged, ""
            after[left] = following = after[right]
            if following < end:
                before[following] = left
                if (pair := merged + symbols[following]) in ranks:
                    heappush(pairs, (ranks[pair], left, pair))
            if (previous := before[left]) >= 0 and (pair := symbols[previous] + merged) in ranks:
                heappush(pairs, (ranks[pair], previous, pair))
        return sum(1 if x in ranks else len(x.encode()) for x in symbols if x)

    def texts(self, texts: pa.Array) -> np.ndarray:
        """Token counts of many texts; null counts as empty."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), "▁", " ")
        words = pc.split_pattern(texts, " ")
        flat = words.flatten().dictionary_encode()
        each = np.array([self.count(" " + x) for x in flat.dictionary.to_pylist()], np.int64)
        total = np.concatenate([[0], np.cumsum(each[flat.indices.to_numpy()])])
        bounds = words.offsets.to_numpy()
        counts = total[bounds[1:]] - total[bounds[:-1]]
        # Runs of spaces merge among themselves, so texts with any are cut before each run instead.
        spaced = pc.or_(pc.starts_with(texts, " "), pc.match_substring(texts, "  ")).to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(spaced):
            counts[i] = sum(map(self.count, re.findall(" *[^ ]+| +", " " + texts[i].as_py())))
        counts[pc.equal(texts, "").to_numpy(zero_copy_only=False)] = 0
        return counts


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """Size of each row of ``docs`` in tokens: doc_id, n_bytes, n_tokens, over_limit.

    ``model`` is the content of a sentencepiece BPE model file with its usual
    settings (a space put before the text, spaces kept, unknown characters as
    bytes); the counts equal those of the sentencepiece library. ``docs`` needs
    doc_id and text; other columns are ignored. Null and empty texts have 0 bytes
    and tokens. Repeated rows each keep a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = PairMerger(shared.value)
        for part in text_slices(batches, "text", 4 << 20):
            sizes = pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), sizes, pa.array(merger.texts(part.column("text")))], ["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Token counts of all documents; ``model_file`` defaults to the 32k vocabulary in TOKENIZER_DIR."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), read_model(model_file))
