"""Mix the sources of a corpus to target weights.

A source's share of all tokens is raised to an exponent between 0 (all sources
alike) and 1 (as they are), and the results are scaled to weights. The exponent
is found by bisection: as large as a target entropy of the weights allows, but no
smaller than a limit on repetition demands. Each source then gets its weight's
part of a token budget, taken from its documents in random order, over again in
a new order where the budget exceeds the source. The output falls into blocks of
equal token budget that all hold the sources at their weights.

Everything is SQL expressions and aggregates. A source of any size is split by
ranges of its random order, so that no task has to hold it.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarlake.llm.tables import Shelf

HALVINGS_AT_ONCE = 5  # one query evaluates all exponents that the next halvings may need


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def _last_true(low: float, high: float, evaluate, rounds: int = 5) -> float:
    """Bisect for the largest exponent where a condition holds that turns false only once.

    ``evaluate`` takes a list of exponents and returns whether it holds for each.
    """
    for _ in range(rounds):
        n = 2**HALVINGS_AT_ONCE
        inner = [low + (high - low) * k / n for k in range(1, n)]
        good = sum(evaluate(inner))
        low, high = [low, *inner][good], [*inner, high][good]
    return low


def source_weights(sources: DataFrame, budget: float, entropy: float, max_repeats: float) -> tuple[float, DataFrame]:
    """The exponent, and ``sources`` with a column weight.

    ``sources`` has one row per source with n_tokens above 0; it is only ever
    aggregated.
    """
    total, count = sources.agg(F.sum("n_tokens"), F.count("*")).first()
    if not count:
        return 1.0, sources.withColumn("weight", F.lit(0.0))
    if budget > max_repeats * total:
        raise ValueError(f"a budget of {budget:.0f} tokens repeats {total} tokens more than {max_repeats} times")
    log_share = F.log(F.col("n_tokens") / F.lit(float(total)))

    def measures(exponents: list[float]) -> list[tuple[float, float]]:
        """Entropy of the weights and most repetitions of a source, for each exponent."""
        sums = [f(F.exp(a * log_share)) for a in exponents for f in (F.sum, lambda x: F.sum(x * log_share), lambda x: F.max(x / F.exp(log_share)))]
        row = sources.agg(*(x.alias(f"s{i}") for i, x in enumerate(sums))).first()
        return [(float(log(z) - a * zl / z), most / z * budget / total) for a, z, zl, most in zip(exponents, row[::3], row[1::3], row[2::3])]

    target = entropy * log(count)
    as_they_are = measures([1.0])[0]
    exponent = 1.0 if as_they_are[0] >= target else _last_true(0.0, 1.0, lambda x: [h >= target for h, _ in measures(x)])
    if measures([exponent])[0][1] > max_repeats:
        exponent = 1 - _last_true(0.0, 1 - exponent, lambda x: [r <= max_repeats for _, r in measures([1 - y for y in x])])
    z = sources.agg(F.sum(F.exp(exponent * log_share))).first()[0]
    return exponent, sources.withColumn("weight", F.exp(exponent * log_share) / z)


def mix_sources(spark: SparkSession, docs: DataFrame, budget: int | None = None, entropy: float = 0.95, max_repeats: float = 4.0, block_tokens: int = 100_000, seed: int = 0) -> DataFrame:
    """The training order: the columns of ``docs`` and block, place, epoch, n_tokens.

    ``budget`` is the number of tokens (words) to fill, by default as many as
    ``docs`` has; ``entropy`` the share of the largest possible entropy that the
    weights should reach, and no document is used more than ``max_repeats`` times,
    rounded up. Sort by block and place to read in order; ``epoch`` counts a
    document's uses from 0. Sources reach their budget to within one document.

    ``docs`` needs doc_id, text and source. A null source is a source of its own.
    A document without words costs nothing and comes along with its source; a
    source without any words has no weight and is left out. Repeated rows are
    documents of their own.
    """
    shelf = Shelf(spark, "mixing")
    taken = {"block", "place", "epoch", "n_tokens"}
    docs = docs.drop(*taken)
    counted = docs.withColumn("n_tokens", word_count(F.col("text")))
    sizes = shelf.put(counted.select("doc_id", F.to_json(F.struct("source")).alias("_source"), "n_tokens"))
    sources = shelf.put(sizes.groupBy("_source").agg(F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n_docs")).where("n_tokens > 0").coalesce(1))
    total = sources.agg(F.sum("n_tokens")).first()[0] or 0
    budget = total if budget is None else budget
    _, weighted = source_weights(sources, budget, entropy, max_repeats)
    plan = shelf.put(weighted.select(
        "_source",
        F.col("n_tokens").alias("_size"),
        (F.col("weight") * budget).alias("_budget"),
        F.greatest(F.col("weight") * block_tokens, F.lit(1e-9)).alias("_quota"),
        F.ceil(F.sqrt("n_docs")).alias("_ranges"),
    ))

    def dealt(rows: DataFrame) -> DataFrame:
        """Each use of each document, with its random place among its source's documents."""
        uses = rows.join(plan, "_source").where("_budget > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), (F.ceil(F.col("_budget") / F.col("_size")) - 1).cast("int"))))
        uses = uses.withColumn("place", F.xxhash64(F.lit(seed), "epoch", "doc_id", "n_tokens"))
        return uses.withColumn("_range", F.floor((F.col("place") / 2.0**64 + 0.5) * F.col("_ranges")))

    keys = ["_source", "epoch", "_range"]
    ranges = dealt(sizes).groupBy(*keys).agg(F.sum("n_tokens").alias("_tokens"))
    earlier = Window.partitionBy("_source", "epoch").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = shelf.put(ranges.select(*keys, F.coalesce(F.sum("_tokens").over(earlier), F.lit(0)).alias("_before")))
    within = Window.partitionBy(*keys).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    uses = dealt(counted.withColumn("_source", F.to_json(F.struct("source")))).withColumn("_within", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    start = F.col("epoch") * F.col("_size") + F.col("_before") + F.col("_within")
    uses = uses.join(ranges, keys).withColumn("_start", start).where("_start < _budget")
    return uses.select(*docs.columns, F.floor(F.col("_start") / F.col("_quota")).alias("block"), "place", "epoch", "n_tokens")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Training order of all documents, their sources mixed to 95 % of the largest entropy."""
    mixed = mix_sources(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("block", "place", "doc_id", "source", "epoch", "n_tokens")
