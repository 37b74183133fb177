"""Writing bronze: append loads, replace extracts, watermark loads, and the
hourly ingest of raw API pages.

Bronze tables are Parquet folders partitioned by ``_load_id``. Appending a
batch overwrites only the load partitions present in the batch (dynamic
partition overwrite), so retrying a load replaces that load and nothing
else, and a batch may carry several loads at once.

Tables that are replaced in full are versioned: each write goes to a new
folder, and a small manifest names the committed version, so readers never
see a half-written table and a write never overwrites what it reads.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarlake.functions.expressions import parse_timestamp
from bazaarlake.schemas import FEED_KEYS, WIRE_FIELDS, bronze_schema
from bazaarlake.sources import pages as P


def append_load(batch: DataFrame, table_path: str, load_id: int | None = None, by: str = "_load_id") -> None:
    """Append ``batch`` to the bronze table at ``table_path``, stamped with
    ``load_id`` (or carrying its own ``_load_id`` column). Duplicates are
    kept; a load id already present is replaced as a whole. Rows are gathered
    by load first, so that a load is few files; a large load is split. A table of
    many small loads may have a folder for each value of another column, ``by``."""
    df = batch if load_id is None else batch.withColumn("_load_id", F.lit(load_id).cast("bigint"))
    (
        df.hint("rebalance", F.col(by)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(by)
        .parquet(table_path)
    )


def read_bronze(spark: SparkSession, table_path: str, feed: str) -> DataFrame:
    return spark.read.schema(bronze_schema(feed)).parquet(table_path)


# Versioned tables.

_MANIFEST = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def current_version(spark: SparkSession, table_root: str) -> tuple[int, str] | None:
    """The committed (version, path) of a versioned table, or None."""
    try:
        m = spark.read.schema(_MANIFEST).parquet(f"{table_root}/_manifest")
        row = m.orderBy(F.col("version").desc()).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return (row.version, row.path) if row else None


def commit_version(spark: SparkSession, df: DataFrame, table_root: str, version: int | None = None) -> str:
    """Write ``df`` as the next version of ``table_root`` and commit it.

    The data is written to a fresh folder first; the manifest row that
    makes it current is appended only after the write succeeded. A caller
    that commits several versions in a row may pass the next ``version``. Each
    attempt writes its own folder, so an attempt that died before
    committing is ignored and a retry does not collide with it.
    """
    if version is None:
        cur = current_version(spark, table_root)
        version = 0 if cur is None else cur[0] + 1
    path = f"{table_root}/v{version:06d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    row = [(version, path, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    spark.createDataFrame(row, _MANIFEST).coalesce(1).write.mode("append").parquet(
        f"{table_root}/_manifest"
    )
    return path


def read_current(spark: SparkSession, table_root: str, schema: T.StructType | None = None) -> DataFrame:
    cur = current_version(spark, table_root)
    if cur is None:
        raise FileNotFoundError(f"no committed version under {table_root}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(cur[1])


def replace_load(
    spark: SparkSession, extract: DataFrame, table_root: str, version: int | None = None
) -> str:
    """Replace the whole table with ``extract`` as a new committed version."""
    return commit_version(spark, extract, table_root, version)


# Watermark loads.

_WATERMARKS = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("watermark", T.TimestampType()),
        T.StructField("last_load", T.LongType()),
        T.StructField("run", T.LongType()),
    ]
)


def stored_watermark(spark: SparkSession, state_dir: str, feed: str) -> Row | None:
    """The feed's watermark after its last finished run, and the last load that run took."""
    try:
        s = spark.read.schema(_WATERMARKS).parquet(state_dir)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return s.filter(F.col("feed") == feed).orderBy(F.col("run").desc()).first()


_ACCOUNT = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("offered", T.LongType()),
        T.StructField("kept", T.LongType()),
        T.StructField("watermark", T.TimestampType()),
        T.StructField("run", T.LongType()),
    ]
)


def watermark_load(
    spark: SparkSession,
    batches: DataFrame,
    feed: str,
    table_dir: str,
    state_dir: str,
    initial: str,
    lookback_seconds: int = 0,
) -> DataFrame:
    """Append the rows of each new load whose cursor is strictly past the
    watermark as it stood before that load; returns the rows appended.

    Loads are applied in load-id order, and those of earlier runs are left
    alone. The watermark before load L is the largest cursor kept before it,
    which equals the running maximum of every earlier load's largest cursor (a
    row past the watermark is kept, so a load's maximum either is kept or does
    not move the mark). That running maximum is a window over one row per load,
    so any number of loads is handled in one pass instead of one job per load.
    ``lookback_seconds`` re-admits rows that far behind the mark, for late
    data; staging's latest-per-key makes the overlap harmless.

    The table has a folder for each run of this job, however many loads it took.
    What each load offered and what was kept is stored with it (``load_account``). The new
    watermark is stored last. A run that stops before that is repeated by the next
    one, which replaces its folder.
    """
    _, cursor = FEED_KEYS[feed]
    last = stored_watermark(spark, state_dir, feed)
    run = 0 if last is None else last.run + 1
    w0 = parse_timestamp(F.lit(initial)) if last is None else F.lit(last.watermark)
    new = F.lit(True) if last is None else F.col("_load_id") > last.last_load
    rows = batches.filter(new).withColumn("__c", parse_timestamp(cursor))
    per_load = rows.groupBy("_load_id").agg(F.max("__c").alias("__m"), F.count(F.lit(1)).alias("offered"))
    w = Window.orderBy("_load_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_load.select("*", F.greatest(w0, F.max("__m").over(w)).alias("__mark"))
    mark = F.col("__mark") - F.make_dt_interval(secs=F.lit(lookback_seconds))
    kept = rows.join(marks.select("_load_id", "__mark"), "_load_id").filter(F.col("__c") > mark)
    append_load(kept.select(*batches.columns, F.lit(run).alias("run")), table_dir, None, "run")

    stored = spark.read.schema(bronze_schema(feed).add("run", "long")).parquet(table_dir)
    stored = stored.filter(F.col("run") == run).select(*batches.columns)
    account = marks.join(stored.groupBy("_load_id").agg(F.count(F.lit(1)).alias("kept")), "_load_id", "left")
    account = account.select(F.col("_load_id").alias("load_id"), "offered", F.coalesce("kept", F.lit(0)).alias("kept"),
                             F.greatest("__mark", "__m").alias("watermark"), F.lit(run).alias("run"))
    append_load(account, f"{table_dir}_account", None, "run")
    end = load_account(spark, table_dir).filter(F.col("run") == run).agg(
        F.max("watermark").alias("watermark"), F.max("load_id").alias("last_load")).first()
    if end.last_load is not None:
        state = [(feed, end.watermark, end.last_load, run)]
        spark.createDataFrame(state, _WATERMARKS).coalesce(1).write.mode("append").parquet(state_dir)
    return stored


def load_account(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per load taken into the table: rows offered and kept, and the watermark after it."""
    return spark.read.schema(_ACCOUNT).parquet(f"{table_dir}_account")


def incremental_feed_load(spark: SparkSession, feeds: dict[str, DataFrame], root: str, initial: dict[str, str]) -> DataFrame:
    """Take the new loads of several feeds into the lake at ``root``, each past its own watermark.

    Returns the account of all loads taken so far. Stopping at any point and starting
    again gives the same tables and the same account.
    """
    accounts = []
    for feed, batches in feeds.items():
        table = f"{root}/bronze_{feed}.parquet"
        watermark_load(spark, batches, feed, table, f"{root}/state", initial[feed])
        accounts.append(load_account(spark, table).select(F.lit(feed).alias("feed"), "load_id", "offered", "kept", "watermark"))
    out = accounts[0]
    for account in accounts[1:]:
        out = out.unionByName(account)
    return out


# The hourly ingest of raw pages.

_PROGRESS = T.StructType(
    [T.StructField("feed", T.StringType()), T.StructField("load_id", T.LongType())]
)


def _finished_runs(spark: SparkSession, progress_dir: str) -> DataFrame:
    try:
        return spark.read.schema(_PROGRESS).parquet(progress_dir)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], _PROGRESS)
        raise


def hourly_feed_ingest(spark: SparkSession, pages: DataFrame, lake_dir: str) -> DataFrame:
    """Turn raw API pages into bronze rows, one load per run.

    For each feed, the runs not yet recorded as finished are parsed with
    the feed's declared item schema; their items are appended to
    ``<lake_dir>/bronze_<feed>.parquet`` under the run's load id, and their
    unreadable pages are written to ``<lake_dir>/quarantine``. A run is
    recorded as finished only after both writes, and the per-load overwrite
    makes a repeated or resumed run add nothing twice.

    Returns per (feed, load_id): pages, bad pages, items loaded and the
    feed's watermark after that run.
    """
    parsed = P.parse_envelopes(pages)
    progress_dir = f"{lake_dir}/_ingest_progress"
    done = _finished_runs(spark, progress_dir)
    pending = parsed.join(done, ["feed", "load_id"], "left_anti")
    for feed in WIRE_FIELDS:
        todo = pending.filter(F.col("feed") == feed)
        items = P.page_items(todo.select(*pages.columns), feed).drop("page_no", "pos")
        append_load(items.withColumnRenamed("load_id", "_load_id"), f"{lake_dir}/bronze_{feed}.parquet")
    bad = pending.filter(~F.col("readable")).select(
        "feed", "load_id", "page_no", "request_cursor", "fetched_at", "body"
    )
    (
        bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("feed", "load_id").parquet(f"{lake_dir}/quarantine")
    )
    pending.select("feed", "load_id").distinct().write.mode("append").parquet(progress_dir)

    per_run = parsed.groupBy("feed", "load_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(~F.col("readable")).alias("bad_pages"),
        F.sum(F.when(F.col("readable"), F.size("items")).otherwise(0)).cast("bigint").alias("rows_loaded"),
    )
    loaded = []
    for feed, (_, cursor) in FEED_KEYS.items():
        b = read_bronze(spark, f"{lake_dir}/bronze_{feed}.parquet", feed)
        loaded.append(b.groupBy(F.col("_load_id").alias("load_id")).agg(
            F.max(parse_timestamp(cursor)).alias("run_max")
        ).select(F.lit(feed).alias("feed"), "load_id", "run_max"))
    maxima = loaded[0]
    for x in loaded[1:]:
        maxima = maxima.unionByName(x)
    # Runs whose pages are gone still count towards the watermark.
    out = P.running_watermarks(per_run.join(maxima, ["feed", "load_id"], "full"), "run_max").filter("pages is not null")
    return out.select("feed", "load_id", "pages", "bad_pages", "rows_loaded", "watermark")


REPLACE_LOAD_SQL = """
select * from listing_extracts where _load_id = (select max(_load_id) from listing_extracts)
"""

# The naive replay, one load after the other, as a recursive query.
WATERMARK_LOAD_SQL = """
with recursive l as (
  select _load_id, row_number() over (order by _load_id) as rn,
         max(cast(updated_at as timestamp)) as mx
  from bronze_listings group by 1),
w as (
  select 1 as rn, cast('2026-08-15T00:00:00Z' as timestamp) as mark
  union all
  select w.rn + 1, case when l.mx > w.mark then l.mx else w.mark end
  from w join l on l.rn = w.rn)
select b.* from bronze_listings b join l using (_load_id) join w using (rn)
where cast(b.updated_at as timestamp) > w.mark
"""


def _ingest_sql() -> str:
    readable = "case when json_valid(body) then json_type(json_extract(body, '$.items')) = 'ARRAY' else false end"
    cursors = {"users": "updated_at", "listings": "updated_at", "transactions": "updated_at",
               "events": "occurred_at"}
    maxima = " union all ".join(
        f"""select feed, load_id, max(cast(json_extract_string(item, '$.{c}') as timestamp)) as run_max
            from (select feed, load_id, unnest(json_extract(body, '$.items[*]')) as item
                  from p where ok and feed = '{f}') i group by 1, 2"""
        for f, c in cursors.items()
    )
    return f"""
with p as (select *, coalesce({readable}, false) as ok from feed_pages),
runs as (select feed, load_id, count(*) as pages, count(*) filter (where not ok) as bad_pages,
                cast(coalesce(sum(case when ok then json_array_length(json_extract(body, '$.items')) end), 0)
                     as bigint) as rows_loaded
         from p group by 1, 2),
m as ({maxima})
select r.feed, r.load_id, r.pages, r.bad_pages, r.rows_loaded,
       max(m.run_max) over (partition by r.feed order by r.load_id
                            rows between unbounded preceding and current row) as watermark
from runs r left join m using (feed, load_id)
"""


HOURLY_FEED_INGEST_SQL = _ingest_sql()
