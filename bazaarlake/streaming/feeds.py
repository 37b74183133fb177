"""Structured Streaming over bronze folders.

A file stream over a bronze folder picks up each newly arrived file once,
whether the folder is partitioned by ``_load_id`` (as ``sources.loads``
writes it) or holds plain files with the load id as a column.
Every job here runs with ``trigger(availableNow=True)``: it takes what
arrived since the last run, then stops. Progress lives in the checkpoint,
so stopping and restarting neither loses nor repeats input.

Copies of one key delivered in different loads may differ, and the copy of
the latest load must win, also when it arrives late. The deduplicating jobs
therefore keep no keys in streaming state: each micro-batch appends its typed
rows to a log, one partition per batch, written with a per-batch overwrite so
that a replayed batch replaces itself. The deduplicated table is the latest
copy per key in the log. Totals are kept up to date with changes: a batch adds
what the new latest copies count for and takes back what the copies they
replace counted for.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarlake.functions.expressions import to_day
from bazaarlake.operators.latest import latest_per_key
from bazaarlake.plans.staging import typed_events, typed_listings, typed_transactions
from bazaarlake.schemas import FEED_KEYS, LISTING_COLUMNS, bronze_schema
from bazaarlake.sources import loads

_TYPERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "events": typed_events,
    "transactions": typed_transactions,
    "listings": typed_listings,
}


def feed_stream(spark: SparkSession, source_dir: str, feed: str, max_files: int | None = None) -> DataFrame:
    """A file stream over a bronze folder with the feed's declared schema."""
    reader = spark.readStream.schema(bronze_schema(feed))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _run(writer) -> None:
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def stream_to_bronze(
    spark: SparkSession, source_dir: str, feed: str, sink_dir: str, checkpoint_dir: str,
    max_files: int | None = None,
) -> None:
    """Append newly arrived bronze files to an append-only sink. The file
    sink's commit log makes each input file land exactly once; readers of
    the sink see only committed files."""
    stream = feed_stream(spark, source_dir, feed, max_files)
    _run(
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", sink_dir)
        .outputMode("append")
    )


def _write_batch(rows: DataFrame, batch_id: int, table_dir: str) -> None:
    (
        rows.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_batch")
        .parquet(table_dir)
    )


def stream_dedupe(
    spark: SparkSession, source_dir: str, feed: str, log_dir: str, checkpoint_dir: str,
    max_files: int | None = None,
) -> None:
    """Append the typed rows of a feed to the log as files arrive;
    ``deduplicated`` reads the latest copy per key from it."""
    _run(
        feed_stream(spark, source_dir, feed, max_files)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: _write_batch(_TYPERS[feed](batch), batch_id, log_dir))
    )


def deduplicated(spark: SparkSession, log_dir: str, key: str, schema_of: DataFrame) -> DataFrame:
    """The deduplicated table: the latest log entry per key."""
    log = spark.read.parquet(log_dir)
    latest = latest_per_key(log, [key], ["_load_id", "_batch"])
    return latest.select(*schema_of.columns)


def deduplicated_events(spark: SparkSession, log_dir: str) -> DataFrame:
    shape = typed_events(spark.createDataFrame([], bronze_schema("events")))
    return deduplicated(spark, log_dir, "event_id", shape)


@dataclass(frozen=True)
class Totals:
    """Sums per group over the latest copy of each key of a feed.

    ``entries`` turns typed rows into the ``groups`` columns, the numbers to
    sum and ``rows``, which each row has already and which counts the rows per group.
    """

    feed: str
    groups: list[str]
    entries: Callable[[DataFrame], DataFrame]


HOURLY_EVENTS = Totals(
    "events", ["window_start", "event_type"],
    lambda events: events.filter("occurred_at is not null").select(
        F.date_trunc("hour", "occurred_at").alias("window_start"), "event_type", "rows"
    ),
)
DAILY_SALES = Totals(
    "transactions", ["sold_date"],
    lambda sales: sales.select(
        to_day("created_at").alias("sold_date"), "amount_eur",
        F.col("amount_eur").isNotNull().cast("int").alias("priced"), "rows",
    ),
)


def batch_changes(log: DataFrame, totals: Totals, batch_id: int) -> DataFrame:
    """What the last batch of the log adds to each group, in one pass over the log.

    For each key in that batch, its latest copy of all counts once more, and its latest
    one before the batch once less.
    """
    key, _ = FEED_KEYS[totals.feed]
    new = F.col("_batch") == batch_id
    latest_first = Window.partitionBy(key).orderBy(F.desc_nulls_last("_load_id"), F.desc("_batch"))
    so_far = latest_first.rowsBetween(Window.unboundedPreceding, 0)
    ranked = log.select(
        "*", F.max("_batch").over(Window.partitionBy(key)).alias("__newest"),
        F.row_number().over(latest_first).alias("__place"), F.count_if(~new).over(so_far).alias("__old_place"),
    )
    before = ~new & (F.col("__old_place") == 1)
    sign = (F.col("__place") == 1).cast("int") - before.cast("int")
    signed = totals.entries(ranked.filter(F.col("__newest") == batch_id).withColumn("rows", sign).filter("rows <> 0"))
    sums = [F.sum(F.col(c) * F.col("rows")).alias(c) for c in signed.columns if c not in [*totals.groups, "rows"]]
    return signed.groupBy(*totals.groups).agg(F.sum("rows").alias("rows"), *sums)


def stream_totals(
    spark: SparkSession, source_dir: str, totals: Totals, store_dir: str, max_files: int | None = None
) -> None:
    """Keep ``totals`` up to date under ``store_dir`` as files arrive.

    After every micro-batch the stored changes add up to the totals over all
    rows seen so far. The checkpoint lives in the same folder, as the stored
    batches are only valid together with it.
    """
    log_dir = f"{store_dir}/log"

    def apply(batch: DataFrame, batch_id: int) -> None:
        _write_batch(_TYPERS[totals.feed](batch), batch_id, log_dir)
        log = spark.read.parquet(log_dir).filter(F.col("_batch") <= batch_id)
        changes = batch_changes(log, totals, batch_id)
        _write_batch(changes, batch_id, f"{store_dir}/changes")

    _run(
        feed_stream(spark, source_dir, totals.feed, max_files)
        .writeStream.option("checkpointLocation", f"{store_dir}/checkpoint")
        .foreachBatch(apply)
    )


def current_totals(spark: SparkSession, store_dir: str, totals: Totals) -> DataFrame:
    """The groups that have rows, with their sums."""
    changes = spark.read.parquet(f"{store_dir}/changes").drop("_batch")
    sums = [F.sum(c).alias(c) for c in changes.columns if c not in totals.groups]
    return changes.groupBy(*totals.groups).agg(*sums).filter("rows > 0")


def hourly_event_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Events per UTC hour window and exact event type."""
    return current_totals(spark, store_dir, HOURLY_EVENTS).select(
        "window_start", (F.col("window_start") + F.expr("interval 1 hour")).alias("window_end"),
        "event_type", F.col("rows").alias("events"),
    )


def gmv_by_sale_date(spark: SparkSession, store_dir: str) -> DataFrame:
    """GMV and number of sales per UTC sale date."""
    gmv = F.when(F.col("priced") > 0, F.col("amount_eur")).cast("decimal(20,2)")
    return current_totals(spark, store_dir, DAILY_SALES).select(
        "sold_date", gmv.alias("gmv_eur"), F.col("rows").alias("sales_count")
    )


def upsert_listings(
    spark: SparkSession, source_dir: str, table_root: str, checkpoint_dir: str,
    max_files: int | None = None,
) -> None:
    """Merge each micro-batch of the listings change feed into a stored
    current-listings table keyed by listing_id.

    A row replaces the stored one only if its ``updated_at`` is larger, or
    equal with a larger ``_load_id``; an older version arriving late never
    overwrites a newer one. Each merge is written as a new committed
    version; merging a micro-batch again after a restart changes nothing.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        incoming = typed_listings(batch)
        cur = loads.current_version(spark, table_root)
        if cur is not None:
            incoming = spark.read.parquet(cur[1]).unionByName(incoming)
        merged = latest_per_key(incoming, ["listing_id"], ["updated_at", "_load_id"])
        loads.commit_version(spark, merged, table_root)

    _run(
        feed_stream(spark, source_dir, "listings", max_files)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(merge)
    )


def current_listings(spark: SparkSession, table_root: str) -> DataFrame:
    return loads.read_current(spark, table_root).select(*LISTING_COLUMNS)
