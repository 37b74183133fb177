"""Language of a text, from word pieces whose boundaries are not fixed.

Each language gives every piece of a fixed public vocabulary a probability. A
word can be cut into pieces in many ways; its probability is the sum over all
of them, which a forward pass over the word's letters gives. The piece
probabilities are learned by expectation maximisation from a bounded sample of
labelled texts. A text's score for a language is the sum over its words.

The score only compares the learned languages. Whether a text is in any of them
shows in its fit, the log probability per letter, next to that of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarlake.llm.hashing import text_slices
from bazaarlake.llm.vocabulary import read_model

LONGEST = 30  # letters handled at once; longer words are cut into parts of this length
WORDS_AT_ONCE = 4000  # words whose cuts are held at once
KEPT_WORDS = 1_000_000  # words whose scores are kept in a task before it starts anew
STEADY_WORDS = 100  # up to this length the fit of texts varies less with each word
LEAST_SPREAD = 1.25  # smallest spread of the fit assumed, so that uniform texts do not shut out slightly odd ones
LARGEST_GAP = 8.0  # spreads below the usual fit at which a text is in none of the languages


def letter_pieces(model: bytes) -> dict[str, int]:
    """The pieces of a sentencepiece model that consist of letters, in lower case; a space marks a word's start."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = {vocabulary.id_to_piece(i).replace("▁", " ").lower() for i in range(vocabulary.get_piece_size())}
    return {x: i for i, x in enumerate(sorted(x for x in pieces if x.strip().isalpha()))}


class Lattice:
    """All ways to cut the given words into pieces, as edges between letter positions."""

    def __init__(self, words: list[str], pieces: dict[str, int]):
        longest, unknown = max(map(len, pieces)), len(pieces)
        starts, ends, ids, self.last = [], [], [], np.cumsum([len(w) + 2 for w in words]) - 1
        places, first = [], 0
        for word in words:
            word = " " + word
            size = len(word)
            for a in range(size):
                for b in range(a + 1, min(size, a + longest) + 1):
                    piece = pieces.get(word[a:b])
                    if piece is None:
                        if b > a + 1:
                            continue
                        piece = unknown
                    starts.append(first + a)
                    ends.append(first + b)
                    places.append(b)
                    ids.append(piece)
            first += size + 1
        order = np.lexsort((ends, places))
        self.size = first
        self.start, self.end, self.piece = (np.array(x, np.int64)[order] for x in (starts, ends, ids))
        self.cuts = np.searchsorted(np.array(places)[order], np.arange(1, max(places, default=0) + 2))

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Probability of reaching each position from its word's start, per language."""
        reach = np.zeros((self.size, chances.shape[1]))
        reach[np.concatenate([[0], self.last[:-1] + 1])] = 1
        for a, b in zip(self.cuts, self.cuts[1:]):
            ends = self.end[a:b]
            first = np.flatnonzero(np.diff(ends, prepend=-1))
            reach[ends[first]] = np.add.reduceat(reach[self.start[a:b]] * chances[self.piece[a:b]], first)
        return reach

    def backward(self, chances: np.ndarray) -> np.ndarray:
        """Probability of reaching the word's end from each position, per language."""
        reach = np.zeros((self.size, chances.shape[1]))
        reach[self.last] = 1
        for a, b in zip(self.cuts[-2::-1], self.cuts[:0:-1]):
            np.add.at(reach, self.start[a:b], reach[self.end[a:b]] * chances[self.piece[a:b]])
        return reach


def learn_pieces(words: list[str], counts: np.ndarray, pieces: dict[str, int], turns: int = 4) -> np.ndarray:
    """Piece probabilities, one column per language, from word counts of the same shape.

    Words are handled WORDS_AT_ONCE at a time, as all their cuts together take much memory.
    """
    chances = np.full((len(pieces) + 1, counts.shape[1]), 1 / (len(pieces) + 1))
    for _ in range(turns):
        sums = np.full(chances.shape, 0.01)
        for first in range(0, len(words), WORDS_AT_ONCE):
            lattice = Lattice(words[first : first + WORDS_AT_ONCE], pieces)
            owner = np.searchsorted(lattice.last, lattice.start)
            ahead, behind = lattice.forward(chances), lattice.backward(chances)
            used = ahead[lattice.start] * chances[lattice.piece] * behind[lattice.end] * (counts[first : first + WORDS_AT_ONCE] / ahead[lattice.last])[owner]
            sums += np.stack([np.bincount(lattice.piece, x, minlength=len(chances)) for x in used.T], 1)
        chances = sums / sums.sum(0)
    return chances


class LanguageModel:
    """Languages with their piece probabilities; scores texts with ``predict``."""

    def __init__(self, languages: list[str], pieces: dict[str, int], chances: np.ndarray):
        self.languages, self.pieces, self.chances = languages, pieces, chances
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.languages)))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language; words seen for the first time are cut WORDS_AT_ONCE at a time."""
        new = [x for x in words if x not in self.rows]
        if len(self.rows) + len(new) > KEPT_WORDS:
            self.forget()
            new = words
        if new:
            parts = [x[i : i + LONGEST] for x in new for i in range(0, len(x), LONGEST)]
            lattices = (Lattice(parts[i : i + WORDS_AT_ONCE], self.pieces) for i in range(0, len(parts), WORDS_AT_ONCE))
            scores = np.log(np.concatenate([x.forward(self.chances)[x.last] for x in lattices]))
            firsts = np.cumsum([0, *(-(-len(x) // LONGEST) for x in new[:-1])])
            self.rows.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
            self.scores = np.concatenate([self.scores, np.add.reduceat(scores, firsts)])
        return self.scores[[self.rows[x] for x in words]]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Language, its posterior probability, fit and number of words for each text; ``und`` and zeros without letters."""
        words = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")), r"\PL+")
        flat = words.flatten().dictionary_encode()
        known = flat.dictionary.to_pylist()
        scores = np.zeros((len(known), len(self.languages)))
        real = [i for i, x in enumerate(known) if x]
        if real:
            scores[real] = self.word_scores([known[i] for i in real])
        codes, bounds = flat.indices.to_numpy(), words.offsets.to_numpy()
        filled = np.array([bool(x) for x in known], bool)[codes] if known else np.zeros(0, bool)
        n = np.diff(np.concatenate([[0], np.cumsum(filled)])[bounds])
        total = np.add.reduceat(np.concatenate([scores[codes], np.zeros((1, scores.shape[1]))]), bounds[:-1]) if len(words) else scores[:0]
        sizes = np.array([len(x) + 1 if x else 0 for x in known], np.int64)[codes] if known else np.zeros(0, np.int64)
        letters = np.diff(np.concatenate([[0], np.cumsum(sizes)])[bounds])
        fit = total.max(1) / np.maximum(letters, 1)
        total = np.exp(total - total.max(1, keepdims=True))
        best = total.argmax(1)
        names = [self.languages[b] if k else "und" for b, k in zip(best, n)]
        return names, np.where(n > 0, 1 / total.sum(1), 0.0), np.where(n > 0, fit, 0.0), n


def different_texts(labelled: DataFrame, rows_per_language: int) -> DataFrame:
    """At most so many different texts of each language, chosen by a hash: lang, text and k, their place.

    Copies are dropped by hash before the choice, so that only hashes are shuffled.
    """
    texts = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("at"))
    chosen = texts.select("lang", "at").distinct().withColumn("k", F.row_number().over(Window.partitionBy("lang").orderBy("at"))).where(f"k <= {rows_per_language}")
    return texts.join(F.broadcast(chosen), ["lang", "at"]).groupBy("lang", "k").agg(F.min("text").alias("text"))


def train(labelled: DataFrame, model: bytes, rows_per_language: int = 200, words_per_language: int = 30_000) -> LanguageModel:
    """Learn a model from columns text and lang.

    At most ``rows_per_language`` different texts of each language are read, chosen
    by a hash of the text, and of their words the ``words_per_language`` most frequent;
    both bounds keep the sample small enough for one machine.
    """
    texts = different_texts(labelled, rows_per_language)
    words = texts.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word")).groupBy("lang", "word").count()
    frequent = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    counted = words.withColumn("k", F.row_number().over(frequent)).where(f"k <= {words_per_language} and length(word) <= {LONGEST}").select("lang", "word", "count").collect()
    languages = sorted({r[0] for r in counted})
    known = sorted({r[1] for r in counted})
    counts = np.zeros((len(known), len(languages)))
    at, to = {x: i for i, x in enumerate(known)}, {x: i for i, x in enumerate(languages)}
    for lang, word, n in counted:
        counts[at[word], to[lang]] = n
    pieces = letter_pieces(model)
    chances = learn_pieces(known, counts, pieces) if known else np.zeros((len(pieces) + 1, 0))
    return LanguageModel(languages, pieces, chances)


def identify(docs: DataFrame, model: LanguageModel, keep_text: bool = False) -> DataFrame:
    """The columns of ``docs``, text only if wanted, and lang_pred, score, fit and fit_words.

    ``score`` is the posterior probability of the predicted language among the
    learned ones, ``fit`` the text's log probability per letter in it and
    ``fit_words`` the number of words. Null texts, texts without letters and all
    texts under a model without languages are ``und`` with zeros. Repeated rows
    each keep a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.pieces, model.chances))
    docs = docs.drop("lang_pred", "score", "fit", "fit_words")
    kept = [c for c in docs.columns if keep_text or c != "text"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = LanguageModel(*shared.value)
        for part in text_slices(batches, "text", 2 << 20):
            none = np.zeros(part.num_rows)
            names, scores, fit, n = learned.predict(part.column("text")) if learned.languages else (["und"] * part.num_rows, none, none, none)
            found = [pa.array(names, pa.string()), pa.array(scores), pa.array(fit), pa.array(n.astype(np.int64))]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *found], [*kept, "lang_pred", "score", "fit", "fit_words"])

    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double").add("fit", "double").add("fit_words", "long")
    return docs.mapInArrow(rows, schema)


def usual_fit(scored: DataFrame) -> dict[str, tuple[float, float]]:
    """Median fit of each language's labelled texts and the spread around it, for a text of one word.

    ``scored`` has a row per text as ``identify`` returns them, with two more columns:
    lang, and text_hash, by which copies count once. Fits are rounded, so that a
    median holds few different values however many texts there are.
    """
    texts = scored.where("fit_words > 0 and lang = lang_pred").select("lang", "text_hash", F.round("fit", 4).alias("fit"), "fit_words").distinct()
    middles = texts.groupBy("lang").agg(F.median("fit").alias("middle"))
    away = F.abs(F.col("fit") - F.col("middle")) * F.sqrt(F.least("fit_words", F.lit(STEADY_WORDS)))
    found = texts.join(F.broadcast(middles), "lang").groupBy("lang", "middle").agg(F.median(F.round(away, 3)).alias("spread"))
    return {r["lang"]: (r["middle"], max(1.4826 * r["spread"], LEAST_SPREAD)) for r in found.collect()}


def fits(usual: dict[str, tuple[float, float]]) -> Column:
    """Whether a row of ``identify`` fits its predicted language about as well as labelled texts do.

    The fewer words a text has, the more its fit may differ; a short text whose
    language is merely ambiguous passes.
    """
    room = F.sqrt(F.least("fit_words", F.lit(STEADY_WORDS)))
    passes = F.lit(True)
    for lang, (middle, spread) in usual.items():
        passes = F.when(F.col("lang_pred") == lang, (F.col("fit") - middle) * room >= -LARGEST_GAP * spread).otherwise(passes)
    return (F.col("fit_words") > 0) & passes


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Language of all documents, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs.where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1), read_model(model_file))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
