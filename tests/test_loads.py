"""Loads and stored history: oracles where SQL states the result, laws
and brute-force replays where it does not."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bazaarlake import jobs
from bazaarlake.lake import Lake
from bazaarlake.plans import gold
from bazaarlake.sources import loads, pages
from tests.compare import assert_same
from tests.conftest import data_dir, duck_for


def test_ingest_matches_sql_and_reruns_add_nothing(spark, odd, tmp_path):
    out = str(tmp_path / "lake")
    first = jobs.hourly_feed_ingest(spark, odd, out)
    assert_same(first, duck_for(odd), loads.HOURLY_FEED_INGEST_SQL)
    counts = {f: loads.read_bronze(spark, f"{out}/bronze_{f}.parquet", f).count()
              for f in ("users", "listings", "transactions", "events")}
    again = jobs.hourly_feed_ingest(spark, odd, out)
    assert_same(again, duck_for(odd), loads.HOURLY_FEED_INGEST_SQL)
    for f, n in counts.items():
        assert loads.read_bronze(spark, f"{out}/bronze_{f}.parquet", f).count() == n
    assert sum(counts.values()) == sum(r.rows_loaded for r in first.collect())


def test_inferred_schema_matches_sql(spark, odd, tmp_path):
    df = pages.inferred_schema_load(spark, Lake(spark, odd).pages(), "listings", str(tmp_path))
    assert_same(df, duck_for(odd), pages.INFERRED_SCHEMA_LOAD_SQL)


def test_watermark_replay_equals_load_by_load(spark, odd, tmp_path):
    """Brute force: apply each load in turn with the mark kept in Python."""
    rows = Lake(spark, odd).listings().collect()
    mark = dt.datetime(2026, 8, 15)
    by_load: dict = {}
    for r in rows:
        by_load.setdefault(r._load_id, []).append(r)
    expected = []
    for load in sorted(by_load):
        kept = [r for r in by_load[load]
                if dt.datetime.strptime(r.updated_at, "%Y-%m-%dT%H:%M:%SZ") > mark]
        expected += kept
        if kept:
            mark = max(mark, max(dt.datetime.strptime(r.updated_at, "%Y-%m-%dT%H:%M:%SZ") for r in kept))
    state = str(tmp_path / "state")
    half = sorted(by_load)[len(by_load) // 2]
    src = Lake(spark, odd).listings()
    table = str(tmp_path / "table")
    a = loads.watermark_load(spark, src.filter(F.col("_load_id") < half), "listings", table, state,
                             "2026-08-15T00:00:00Z").collect()
    b = loads.watermark_load(spark, src, "listings", table, state, "2026-08-15T00:00:00Z").collect()
    assert loads.watermark_load(spark, src, "listings", table, state, "2026-08-15T00:00:00Z").isEmpty()
    assert loads.read_bronze(spark, table, "listings").count() == len(a + b)
    assert sorted(map(tuple, a + b), key=repr) == sorted(map(tuple, expected), key=repr)


def test_column_statistics(spark, odd):
    stats = {(r.table_name, r.column_name): r for r in jobs.column_statistics(spark, odd).collect()}
    con = duck_for(odd)
    exact = {"dim_users": gold.DIM_USERS_SQL, "dim_listings": gold.DIM_LISTINGS_SQL,
             "fct_transactions": gold.FCT_TRANSACTIONS_SQL, "fct_events": gold.FCT_EVENTS_SQL}
    for table, sql in exact.items():
        columns = [d[0] for d in con.execute(f"select * from ({sql}) t limit 0").description]
        for col in columns:
            r = stats[(table, col)]
            nulls, distinct = con.execute(
                f'select count(*) filter (where "{col}" is null), count(distinct "{col}") from ({sql}) t'
            ).fetchone()
            assert r.null_count == nulls
            assert abs(r.distinct_count - distinct) <= 0.1 * distinct
        assert len([k for k in stats if k[0] == table]) == len(columns)
    lo, hi = con.execute(f"select min(amount_eur)::varchar, max(amount_eur)::varchar from ({gold.FCT_TRANSACTIONS_SQL}) t").fetchone()
    assert (stats[("fct_transactions", "amount_eur")].min_value, stats[("fct_transactions", "amount_eur")].max_value) == (lo, hi)
    assert stats[("dim_listings", "is_sold")].min_value is None


def test_snapshot_laws(spark, tmp_path):
    sf = data_dir("sf0.01")
    hist = jobs.listings_scd2(spark, sf, str(tmp_path / "scd2")).collect()
    per_key: dict = {}
    for r in hist:
        per_key.setdefault(r.listing_id, []).append((r.valid_from, r.valid_to))
    for spans in per_key.values():
        spans.sort()
        assert sum(1 for _, e in spans if e is None) <= 1
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 is not None and e1 <= s2
        assert all(e is None or s < e for s, e in spans)
    extracts = Lake(spark, sf).extracts()
    last = extracts.agg(F.max("_load_id")).first()[0]
    last_keys = {r.listing_id for r in extracts.filter(F.col("_load_id") == last).select("listing_id").collect()}
    assert {k for k, spans in per_key.items() if any(e is None for _, e in spans)} == last_keys
    # At an extract's run time the stored history shows exactly that extract's keys.
    first = extracts.agg(F.min("_load_id")).first()[0]
    when = dt.datetime.strptime(str(first), "%Y%m%d%H").strftime("%Y-%m-%dT%H:%M:%SZ")
    snap = jobs.listings_as_of_snapshot(spark, sf, when, str(tmp_path / "scd2"))
    keys = {r.listing_id for r in snap.collect()}
    assert keys == {r.listing_id for r in extracts.filter(F.col("_load_id") == first).select("listing_id").collect()}


def test_ingest_resumes_after_a_stop(spark, odd, tmp_path):
    """A first run that saw only the earliest runs, then a run over all
    pages, gives the same bronze rows as one run over all pages."""
    all_pages = Lake(spark, odd).pages()
    first_runs = all_pages.agg(F.min("load_id")).first()[0]
    resumed, clean = str(tmp_path / "resumed"), str(tmp_path / "clean")
    loads.hourly_feed_ingest(spark, all_pages.filter(F.col("load_id") == first_runs), resumed)
    loads.hourly_feed_ingest(spark, all_pages, resumed)
    loads.hourly_feed_ingest(spark, all_pages, clean)
    for f in ("users", "listings", "transactions", "events"):
        a = loads.read_bronze(spark, f"{resumed}/bronze_{f}.parquet", f).collect()
        b = loads.read_bronze(spark, f"{clean}/bronze_{f}.parquet", f).collect()
        assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_watermark_lookback_readmits_late_rows(spark, odd, tmp_path):
    src = Lake(spark, odd).listings()
    strict = loads.watermark_load(spark, src, "listings", str(tmp_path / "a"), str(tmp_path / "a_state"),
                                  "2026-08-15T00:00:00Z").count()
    wide = loads.watermark_load(spark, src, "listings", str(tmp_path / "b"), str(tmp_path / "b_state"), "2026-08-15T00:00:00Z",
                                lookback_seconds=10 ** 9).count()
    assert strict < wide == src.filter(F.col("updated_at") > "2026-08-15T00:00:00Z").count()


def test_watermark_is_stored_after_the_rows(spark, odd, tmp_path, monkeypatch):
    """A run that stops while writing leaves the mark alone, and the next run loads everything."""
    src, table, state = Lake(spark, odd).listings(), str(tmp_path / "table"), str(tmp_path / "state")
    with monkeypatch.context() as broken:
        broken.setattr(loads, "append_load", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            loads.watermark_load(spark, src, "listings", table, state, "2026-08-15T00:00:00Z")
    assert loads.stored_watermark(spark, state, "listings") is None
    assert not loads.watermark_load(spark, src, "listings", table, state, "2026-08-15T00:00:00Z").isEmpty()


def test_watermark_never_falls_below_its_start(spark, odd, tmp_path):
    src, table, state = Lake(spark, odd).events(), str(tmp_path / "table"), str(tmp_path / "state")
    assert loads.watermark_load(spark, src, "events", table, state, "2099-01-01T00:00:00Z").isEmpty()
    assert loads.stored_watermark(spark, state, "events").watermark == dt.datetime(2099, 1, 1)
