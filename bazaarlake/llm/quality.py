"""Documents whose shape is unusual for their language and source.

Each document is described by a few counts (words, symbols, repeated lines and
word sequences). Per language and source, a minimum-covariance-determinant
estimate learns what is usual: it repeatedly fits mean and covariance to the
half of the documents that lie closest, so that junk, even much of it, does not
move the estimate. Documents at a large Mahalanobis distance are rejected.

All statistics, distances and estimates are SQL expressions and aggregates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlake.llm.tables import Shelf

FEATURES = ["word_length", "symbols", "dup_lines", "repeats"]
# Smallest spread assumed for each feature, so that constant ones reject nobody for a trifle.
LEAST_SPREAD = {"word_length": 0.05, "symbols": 0.5, "dup_lines": 0.5, "repeats": 0.5}
CORE = 0.5  # share of each group that the estimate is fitted to
CORE_DISTANCE = 3.357  # median of the chi-squared distribution with four degrees of freedom


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over a value that is computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur more than once."""
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(hashes: Column) -> Column:
        order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s, x, at: F.coalesce(F.get(s, at)["h"] == x["h"], F.lit(False))
        places = bind(order, lambda s: F.sort_array(F.filter(F.transform(s, lambda x, k: F.when(same(s, x, k - 1) | same(s, x, k + 1), x["i"])), lambda i: i.isNotNull())))
        new = bind(places, lambda p: F.transform(p, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - i, F.lit(3)))))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    return bind(windows, lambda hashes: F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(0))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of each row's whole text, beside its doc_id, lang and source; a null text counts as empty.

    n_words, word_chars (characters in words), n_symbols (``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line) and
    n_repeat_words (see ``repeated_words``).
    """
    text = F.coalesce("text", F.lit(""))
    cut = docs.select("doc_id", "lang", "source", text.alias("text"))
    lines = F.filter(F.split("text", "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    of_words = bind(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)), lambda w: F.struct(F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), repeated_words(w).alias("n_repeat_words")))
    counted = cut.select(
        "doc_id", "lang", "source",
        of_words.alias("w"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
    )
    return counted.select("doc_id", "lang", "source", *(F.col(x).cast("long").alias(x.removeprefix("w.")) for x in ("w.n_words", "w.word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words")))


def _features(stats: DataFrame) -> DataFrame:
    per_word = lambda column: F.log1p(100 * F.col(column) / F.greatest("n_words", F.lit(1)))
    return stats.withColumns({
        "word_length": F.log1p(F.col("word_chars") / F.greatest("n_words", F.lit(1))),
        "symbols": per_word("n_symbols"),
        "dup_lines": per_word("n_dup_lines"),
        "repeats": per_word("n_repeat_words"),
    })


def _distance(estimate: Column) -> Column:
    """Squared Mahalanobis distance, by forward substitution in the Cholesky factor."""
    solved: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - estimate[f"m{i}"]
        for j, y in enumerate(solved):
            rest = rest - estimate[f"l{i}{j}"] * y
        solved.append(rest / estimate[f"l{i}{i}"])
    return sum((y * y for y in solved), F.lit(0.0))


def _fit(rows: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group, as struct ``estimate``."""
    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]
    fitted = rows.groupBy("group").agg(*(F.avg(x).alias(f"m{i}") for i, x in enumerate(FEATURES)), *(F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c{i}{j}") for i, j in pairs))
    for i, j in pairs:
        rest = F.col(f"c{i}{j}")
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        floor = LEAST_SPREAD[FEATURES[i]] ** 2
        fitted = fitted.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + floor) if i == j else rest / F.col(f"l{j}{j}"))
    return fitted.select("group", F.struct(*(f"m{i}" for i in range(len(FEATURES))), *(f"l{i}{j}" for i, j in pairs)).alias("estimate"))


def judge_quality(spark: SparkSession, docs: DataFrame, limit: float = 50.0, least_rows: int = 200, turns: int = 3) -> DataFrame:
    """Statistics and a verdict for each row of ``docs``.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (fewer than 50 words, or more than half of them
    in repeated sequences), distance and kept. ``kept`` is false if base_failed
    or if the squared distance from the core of the document's group exceeds
    ``limit``. A group is a language and source; where these have fewer than
    ``least_rows`` sound documents, the language, and failing that all documents.
    What is usual in a group is learned from all its sound documents, also those
    that are judged by a smaller group.
    Nulls in lang and source are values of their own, a null text is empty and
    fails. ``docs`` needs doc_id, text, lang and source; others are ignored.
    Repeated rows each keep a row.
    """
    shelf = Shelf(spark, "quality")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    groups = {"of_lang": F.to_json(F.struct("lang")), "of_source": F.to_json(F.struct("lang", "source"))}
    stats = shelf.put(_features(text_statistics(docs)).withColumns({"base_failed": failed, **groups}))

    sound = stats.where("not base_failed").groupBy("of_source", "of_lang").count()
    sizes = sound.join(sound.groupBy("of_lang").agg(F.sum("count").alias("all_sources")), "of_lang")
    name = F.when(F.col("count") >= least_rows, F.col("of_source")).when(F.col("all_sources") >= least_rows, F.col("of_lang")).otherwise("all")
    names = shelf.put(sizes.select("of_source", name.alias("group")))
    # Each document counts in all groups it belongs to that some document is judged by.
    levels = F.explode(F.array("of_source", "of_lang", F.lit("all"))).alias("group")
    usual = shelf.put(stats.where("not base_failed").select(levels, *FEATURES).join(F.broadcast(names.select("group").distinct()), "group"))

    middle = usual.groupBy("group").agg(*(F.percentile_approx(x, 0.5, 1000).alias(f"m{i}") for i, x in enumerate(FEATURES)))
    spread = {f"l{i}{j}": F.lit(LEAST_SPREAD[FEATURES[i]] if i == j else 0.0) for i in range(len(FEATURES)) for j in range(i + 1)}
    estimates = shelf.put(middle.withColumns(spread).select("group", F.struct(*(f"m{i}" for i in range(len(FEATURES))), *spread).alias("estimate")))
    for _ in range(turns):
        apart = usual.join(estimates, "group").withColumn("distance", _distance(F.col("estimate"))).drop("estimate")
        core = apart.groupBy("group").agg(F.percentile_approx("distance", CORE, 1000).alias("edge"))
        estimates = shelf.put(_fit(apart.join(core, "group").where("distance <= edge")))
    apart = usual.join(estimates, "group").withColumn("distance", _distance(F.col("estimate")))
    scale = apart.groupBy("group").agg(F.greatest(F.percentile_approx("distance", CORE, 1000) / CORE_DISTANCE, F.lit(1.0)).alias("scale"))
    estimates = shelf.put(estimates.join(scale, "group"))

    judged = stats.join(names, "of_source", "left").join(estimates, "group", "left")
    judged = judged.withColumn("distance", _distance(F.col("estimate")) / F.col("scale"))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= limit, F.lit(False))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", kept.alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdicts for all documents."""
    return judge_quality(spark, spark.read.parquet(f"{folder}/documents.parquet"))
