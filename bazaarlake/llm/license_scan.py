"""License notices in documents, found by aligning texts with templates.

Texts and templates are compared word by word in the manner of a patience
diff: words that occur once in both are anchors, the longest series of anchors
in the same order is kept, and the gaps between them are aligned the same way.
The share of the template's words that find a partner is its coverage. Words that
tell licenses apart, such as "Lesser" or the number of a version, must all find one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlake.llm.hashing import text_slices
from bazaarlake.llm.license_texts import templates as common_licenses

WORD_GAPS = r"[^\pL\pN]+"
# Words that tell a license from its relatives.
QUALIFIERS = {"affero", "lesser", "nc", "nd", "noncommercial", "noderivatives", "noderivs", "sa", "sharealike"}
LONG = 60  # words from which a template is a license's text, whose numbers are mostly those of sections
RUN = 4  # words in a row by which long templates are looked up


def patience_matches(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs (place in text, place in template) of aligned equal words, in order."""
    found, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(template[c:d], c) if there[w] == 1 and here[w] == 1}
        anchors = [(i, place[w]) for i, w in enumerate(text[a:b], a) if w in place]
        if chain := increasing(anchors):
            found += chain
            edges = [(a - 1, c - 1), *chain, (b, d)]
            gaps += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:]) if p + 1 < r and q + 1 < s]
    return sorted(found)


def increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest run of pairs, given by first place, whose second places rise."""
    ends: list[int] = []
    tops: list[int] = []
    before: list[int] = []
    for i, (_, value) in enumerate(pairs):
        k = bisect_left(ends, value)
        before.append(tops[k - 1] if k else -1)
        ends[k : k + 1], tops[k : k + 1] = [value], [i]
    chain, i = [], tops[-1] if tops else -1
    while i >= 0:
        chain.append(pairs[i])
        i = before[i]
    return chain[::-1]


def telling(words: list[str], long: bool) -> set[int]:
    """Places of the words that tell licenses apart: qualifiers and numbers, in long texts only numbers of versions."""
    found, version = set(), False
    for i, word in enumerate(words):
        number = word.isdigit() and (version or not long)
        if number or word in QUALIFIERS or word == "library" and words[i + 1 : i + 2] == ["general"]:
            found.add(i)
        version = word in ("version", "v") or number
    return found


def same_license(text: list[str], template: list[str], pairs: list[tuple[int, int]]) -> bool:
    """Whether all telling words of the template, and of the text between its first and last pair, have a partner."""
    first, last, long = pairs[0][0], pairs[-1][0], len(template) >= LONG
    ours, theirs = {p - first for p, _ in pairs}, {q for _, q in pairs}
    return telling(text[first : last + 1], long) <= ours and telling(template, long) <= theirs


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, coverage: float = 0.9) -> DataFrame:
    """License notices of each row of ``docs``: doc_id and licenses.

    ``licenses`` is an array of (license, coverage, start_word, end_word), in order
    of place; words are runs of letters and digits in lower case, and ends are
    exclusive. A notice counts if at least the share ``coverage`` of its words
    occurs in order within a stretch at most a quarter longer than the template
    (two words more, for short ones), and if no word that tells licenses apart is
    missing or added. Long templates are looked for only where the text has
    RUN words in a row from them. Without ``templates``, common licenses are
    looked for. Where notices overlap, the one with more
    matched words stays, then the first by name. Null and empty texts have no
    licenses. Only doc_id and text are read; repeated rows each keep a row.
    """
    templates = common_licenses() if templates is None else templates
    cut = {name: [w for w in pc.split_pattern_regex(pa.array([text.lower()]), WORD_GAPS)[0].as_py() if w] for name, text in sorted(templates.items())}
    number = {w: i for i, w in enumerate(sorted({w for template in cut.values() for w in template}), 1)}

    def runs(ids: np.ndarray) -> np.ndarray:
        """A number for each RUN words in a row; 0 if one of them is in no template."""
        parts = [ids[i : len(ids) - RUN + 1 + i] for i in range(RUN)] if len(ids) >= RUN else [ids[:0]]
        keys = np.zeros(len(parts[0]), np.int64)
        for part in parts:
            keys = keys * (len(number) + 1) + part
        return np.where(np.all(parts, axis=0), keys, 0)

    places: dict[str, dict[int, int]] = {}
    for name, template in cut.items():
        if len(template) >= LONG:
            keys = runs(np.array([number[w] for w in template], np.int64)).tolist()
            once = Counter(keys)
            places[name] = {k: i for i, k in enumerate(keys) if once[k] == 1}
    known_runs = np.array(sorted({k for of in places.values() for k in of}), np.int64)

    def notices(codes: np.ndarray, bounds: np.ndarray, words: list[str]) -> list[list[dict]]:
        found: list[list[dict]] = [[] for _ in bounds[1:]]
        ids = np.fromiter((number.get(w, 0) for w in words), np.int64, len(words))[codes]
        present, known = set(words), np.flatnonzero(ids)
        known_ids = ids[known]

        def compare(name: str, start: int, i: int) -> int:
            """Align a template with the text from ``start`` on; where the notice ends, or 0."""
            template = cut[name]
            part = [words[c] for c in codes[start : min(start + max(len(template) * 5 // 4, len(template) + 2), bounds[i + 1])]]
            pairs = patience_matches(part, template)
            if len(pairs) < -int(-coverage * len(template) // 1) or not pairs or not same_license(part, template, pairs):
                return 0
            at = start - int(bounds[i])
            found[i].append({"license": name, "coverage": len(pairs) / len(template), "start_word": at + pairs[0][0], "end_word": at + pairs[-1][0] + 1, "n": len(pairs)})
            return start + pairs[-1][0] + 1

        for name, template in cut.items():
            need, room = -int(-coverage * len(template) // 1), max(len(template) * 5 // 4, len(template) + 2)
            if name in places or sum(w in present for w in template) < need:
                continue
            member = np.zeros(len(number) + 1, bool)
            member[[number[w] for w in template]] = True
            at = known[member[known_ids]]
            if at.size < need:
                continue
            first, last = at[: at.size - need + 1], at[need - 1 :]
            close = np.flatnonzero(last - first < room)
            doc = np.searchsorted(bounds, first[close], side="right") - 1
            inside = last[close] < bounds[doc + 1]
            for start, i in zip(first[close][inside].tolist(), doc[inside].tolist()):
                compare(name, start, i)

        keys = runs(ids)
        hits = np.flatnonzero(keys)
        hits = hits[np.isin(keys[hits], known_runs)]
        doc = np.searchsorted(bounds, hits, side="right") - 1
        for name, of in places.items():
            end, tried = 0, -1
            for at, key, i in zip(hits.tolist(), keys[hits].tolist(), doc.tolist()):
                if at < end or key not in of:
                    continue
                # Some words earlier, as the text may have more words in its title.
                start = max(at - of[key] - RUN, int(bounds[i]), end)
                if start != tried:
                    end = compare(name, start, i) or end
                    tried = start
        return [apart(x) for x in found]

    def apart(found: list[dict]) -> list[dict]:
        kept: list[dict] = []
        for x in sorted(found, key=lambda x: (-x["n"], x["license"], x["start_word"])):
            if all(x["end_word"] <= y["start_word"] or y["end_word"] <= x["start_word"] for y in kept):
                kept.append(x)
        return sorted(kept, key=lambda x: x["start_word"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct({"license": pa.string(), "coverage": pa.float64(), "start_word": pa.int64(), "end_word": pa.int64()}))
        for part in text_slices(batches, "text", 2 << 20):
            texts = pc.fill_null(part.column("text").cast(pa.large_string()), "")
            # A gap before the first word would make an empty word there.
            texts = pc.replace_substring_regex(pc.utf8_lower(texts), "^" + WORD_GAPS, "")
            split = pc.split_pattern_regex(texts, WORD_GAPS)
            flat = split.flatten().dictionary_encode()
            found = notices(flat.indices.to_numpy(), split.offsets.to_numpy(), flat.dictionary.to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([[{k: v for k, v in x.items() if k != "n"} for x in of] for of in found], kind)], ["doc_id", "licenses"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, licenses array<struct<license:string,coverage:double,start_word:long,end_word:long>>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of all documents."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
