"""Turn raw documents into a training mix, stage by stage.

Each stage takes what the one before kept, and is written as Parquet before the
next one starts, so that a stopped run loses one stage at most:

1. drop documents in none of the corpus's languages;
2. keep one document of each group of near copies;
3. drop documents that hold passages of the benchmark;
4. redact personal data;
5. order the rest for training, sources mixed to their target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlake.llm import language_id, personal_data
from bazaarlake.llm.decontamination import contaminated
from bazaarlake.llm.mixing import mix_sources
from bazaarlake.llm.ngram_join import drop_near_duplicates
from bazaarlake.llm.tables import Shelf
from bazaarlake.llm.vocabulary import read_model


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that fit none of the languages learned from the labelled ones.

    Where no document has a label, all those with letters stay.
    """
    model = language_id.train(docs, read_model())
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("doc")
    texts = docs.select(others, "text", "lang", F.xxhash64("text").alias("text_hash"))
    scored = Shelf(spark, "languages").put(language_id.identify(texts, model, keep_text=True))
    return scored.where(language_id.fits(language_id.usual_fit(scored))).select("doc.*", "text").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(spark, docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop all rows of a doc_id that shares a passage with the benchmark."""
    found = contaminated(spark, docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("_found")), "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind, such as [EMAIL]; n_chars follows the new text."""
    found = personal_data.find_personal_data(docs, personal_data.train(spark, docs))
    clean = found.withColumn("text", personal_data.redact(F.col("text"), F.col("spans")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mix_sources(spark, docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_copy),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; returns the training mix."""
    shelf = Shelf(spark, "pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = shelf.put(stage(spark, docs, folder))
    return docs
