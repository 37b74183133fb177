"""Load-by-load maintenance of the facts, and the hourly cycle replay.

``refresh_facts`` keeps the sales and events facts current as loads arrive.
It stores the latest copy of every transaction, event and listing state seen
so far, and per step applies a range of consecutive load ids: only facts
whose transaction or event appears in those loads, or whose listing changed
in them, are recomputed; the rest are carried over. Latest-wins is
order-independent, so the stored facts after the last load equal a full
rebuild whatever the step size. The last applied load id is recorded after
each step together with the new folders of all stores, so a stopped
refresh resumes from the next load.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarlake.lake import Lake
from bazaarlake.operators.latest import latest_per_key
from bazaarlake.plans import dashboard, gold
from bazaarlake.plans.model import Model
from bazaarlake.plans.staging import typed_events, typed_listings, typed_transactions
from bazaarlake.schemas import LISTING_COLUMNS
from bazaarlake.sources import loads

_STORES = ["listings", "transactions", "events", "fct_transactions", "fct_events"]

# One row per applied step: the last load id it covers and the folder of
# each store after it. Appending the row commits all five stores at once.
_STEPS = T.StructType(
    [T.StructField("step", T.LongType()), T.StructField("last_load_id", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in _STORES]
)


def _last_step(spark: SparkSession, root: str):
    try:
        return spark.read.schema(_STEPS).parquet(f"{root}/_steps").orderBy(F.col("step").desc()).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def _stored(spark: SparkSession, step, name: str, empty: DataFrame) -> DataFrame:
    return empty if step is None else spark.read.schema(empty.schema).parquet(step[name])


def _load_ids(lake: Lake) -> list[int]:
    ids = (
        lake.listings().select("_load_id")
        .union(lake.transactions().select("_load_id"))
        .union(lake.events().select("_load_id"))
        .distinct().orderBy("_load_id")
    )
    return [r._load_id for r in ids.collect()]


def _refresh_step(spark: SparkSession, lake: Lake, root: str, prev, lo: int, hi: int):
    def batch(df: DataFrame) -> DataFrame:
        return df.filter(F.col("_load_id").between(lo, hi))

    bl = typed_listings(batch(lake.listings()))
    bt = typed_transactions(batch(lake.transactions()))
    be = typed_events(batch(lake.events()))

    listings = latest_per_key(
        _stored(spark, prev, "listings", bl.limit(0)).unionByName(bl), ["listing_id"], ["updated_at", "_load_id"]
    )
    sales = latest_per_key(
        _stored(spark, prev, "transactions", bt.limit(0)).unionByName(bt), ["transaction_id"], ["_load_id"]
    )
    events = latest_per_key(
        _stored(spark, prev, "events", be.limit(0)).unionByName(be), ["event_id"], ["_load_id"]
    )
    current = listings.select(*LISTING_COLUMNS)
    changed = bl.select("listing_id").distinct()

    def touched(rows: DataFrame, key: str, batch_rows: DataFrame) -> DataFrame:
        by_key = rows.join(batch_rows.select(key).distinct(), key, "left_semi")
        by_listing = rows.join(changed, "listing_id", "left_semi")
        return by_key.unionByName(by_listing).dropDuplicates([key])

    t_new = gold.fct_transactions(touched(sales, "transaction_id", bt).drop("_load_id"), current)
    e_new = gold.fct_events(touched(events, "event_id", be).drop("_load_id"), current)
    old_t = _stored(spark, prev, "fct_transactions", t_new.limit(0))
    old_e = _stored(spark, prev, "fct_events", e_new.limit(0))
    fct_t = old_t.join(t_new.select("transaction_id"), "transaction_id", "left_anti").unionByName(t_new)
    fct_e = old_e.join(e_new.select("event_id"), "event_id", "left_anti").unionByName(e_new)

    step = 0 if prev is None else prev.step + 1
    paths = {}
    for name, df in [("listings", listings), ("transactions", sales), ("events", events),
                     ("fct_transactions", fct_t), ("fct_events", fct_e)]:
        paths[name] = f"{root}/{name}/s{step:06d}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(paths[name])
    row = (step, hi, *[paths[n] for n in _STORES])
    spark.createDataFrame([row], _STEPS).coalesce(1).write.mode("append").parquet(f"{root}/_steps")
    return Row(**dict(zip(_STEPS.fieldNames(), row)))


def refresh_facts(spark: SparkSession, lake: Lake, root: str, loads_per_step: int = 512) -> None:
    """Apply every load not yet applied, in load order, ``loads_per_step``
    consecutive load ids at a time. Each step writes new folders for the five
    stores and commits them together with one manifest row, so a step that
    stops half-way is simply applied again."""
    prev = _last_step(spark, root)
    last = -1 if prev is None else prev.last_load_id
    pending = [i for i in _load_ids(lake) if i > last]
    for i in range(0, len(pending), loads_per_step):
        chunk = pending[i:i + loads_per_step]
        prev = _refresh_step(spark, lake, root, prev, chunk[0], chunk[-1])


def stored_fct_transactions(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(_last_step(spark, root)["fct_transactions"])


def stored_fct_events(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(_last_step(spark, root)["fct_events"])


def hourly_cycle_replay(spark: SparkSession, source: Lake, work: str, runs_per_cycle: int = 1024) -> DataFrame:
    """Replay ingest and build one cycle at a time: each cycle appends the
    next consecutive load runs of the four feeds to a bronze lake under
    ``work``, then rebuilds silver and gold from that lake and stores gold.
    Returns the KPI totals over the gold stored by the last cycle.

    Each cycle's runs are new to the replay lake and appended once, so they
    are added as plain files with the load id as a column rather than one
    folder per hourly run."""
    ids = sorted(
        {r._load_id for f in ("users", "listings", "transactions", "events")
         for r in source.feed(f).select("_load_id").distinct().collect()}
    )
    lake_dir = f"{work}/lake"
    gold_dir = f"{work}/gold"
    for i in range(0, len(ids), runs_per_cycle):
        lo, hi = ids[i], ids[min(i + runs_per_cycle, len(ids)) - 1]
        for feed, table in [("users", "bronze_users"), ("listings", "bronze_listings"),
                            ("transactions", "bronze_transactions"), ("events", "bronze_events")]:
            rows = source.feed(feed).filter(F.col("_load_id").between(lo, hi))
            rows.write.mode("append").parquet(f"{lake_dir}/{table}.parquet")
        m = Model(Lake(spark, lake_dir))
        for name in ("dim_users", "dim_listings", "fct_transactions", "fct_events"):
            loads.commit_version(spark, getattr(m, name), f"{gold_dir}/{name}")
    final = _GoldModel(spark, gold_dir)
    return dashboard.kpi_totals(final)


class _GoldModel:
    """The metric views over stored gold tables."""

    def __init__(self, spark: SparkSession, gold_dir: str):
        from bazaarlake.plans.views import listings_view, sales_view

        def read(name):
            return loads.read_current(spark, f"{gold_dir}/{name}")

        self.sales = sales_view(lambda: read("fct_transactions"), lambda: read("dim_users"))
        self.listings = listings_view(lambda: read("dim_listings"))

