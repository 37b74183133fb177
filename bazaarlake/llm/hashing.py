"""64-bit hashes of words and word shingles, for whole Arrow text columns.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; the letters A-Z count as a-z. The hashes of a
column's words are computed with numpy over its raw bytes, without a Python
object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = [9, 10, 11, 12, 13, 32]
SLICE_BYTES = 256 << 10  # text hashed at a time; a longer single text goes alone

_BYTE = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_BYTE[WHITE_SPACE] = 0
_SOLID = _BYTE != 0
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text.

    Python workers outlive their tasks, so memory that Arrow no longer uses is given back at the end.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin and end.

    The words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``; a null
    text has none.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    solid = _SOLID[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    begins = offsets[offsets < data.size]
    first[begins] = solid[begins]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    if not starts.size:
        return np.empty(0, np.uint64), bounds
    place = np.arange(starts[0], data.size) - np.repeat(starts, np.diff(starts, append=data.size))
    power = np.cumprod(np.full(place.max() + 1, _STEP))
    return mix(np.add.reduceat(_BYTE[data[starts[0] :]] * power[place], starts - starts[0])), bounds


def windows(words: np.ndarray, offsets: list[int]) -> np.ndarray:
    """Hash of the words at the given offsets from each start, for all starts that have them."""
    n = max(words.size - offsets[-1], 0)
    total = np.zeros(n, np.uint64)
    for at in offsets:
        total = total * _STEP + words[at : at + n]
    return mix(total)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``width`` words, sorted.

    A text with fewer words has its whole word sequence as one shingle, a
    text without words none.
    """
    words, bounds = word_hashes(texts)
    rolled = windows(words, list(range(width)))
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= width:
            yield np.unique(rolled[start : end - width + 1])
        elif end > start:
            yield windows(words[start:end], list(range(end - start))) ^ np.uint64(end - start)
        else:
            yield rolled[:0]
