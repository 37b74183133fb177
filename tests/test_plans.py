"""Plan shape: no Python UDFs, joins only where a requested field needs
them, columns pruned down to the scans, windows keyed by their keys."""

from __future__ import annotations

import contextlib
import io

import pytest

from bazaarlake import jobs
from bazaarlake.streaming import feeds

LAZY_JOBS = [
    "stg_users", "stg_listings", "stg_transactions", "stg_events", "stg_listings_full",
    "listings_current", "listing_price_history", "silver_users", "silver_transactions",
    "silver_events", "dim_listings", "dim_users", "fct_transactions", "fct_events", "mv_sales",
    "mv_listings", "mv_engagement", "kpi_totals", "gmv_by_day", "gmv_by_category",
    "conversion_by_category", "engagement_funnel", "gmv_by_kyc", "seller_scorecard",
    "gmv_by_day_category", "rolling_7day_gmv", "price_drop_effect", "listing_engagement_funnel",
    "top_sellers_by_gmv", "top_viewed_listings", "approx_top_viewed_listings", "repeat_buyers",
    "hourly_sessions", "session_summary", "conversion_by_city_brand", "scraper_traffic_share",
    "approx_unique_users_by_day", "approx_median_hours_to_sell", "sample_listings_by_category",
    "listing_state_as_of", "active_extract", "entity_counts_as_of", "changed_since",
    "events_in_window", "sales_from_listings", "fee_audit", "keyset_page", "source_freshness",
    "check_unique", "check_not_null", "check_accepted_values", "check_relationships",
    "orphan_report", "duplicate_delivery_report", "late_arrival_report", "bad_page_quarantine",
    "feed_page_scan", "column_statistics", "metric_query", "daily_active_listings", "conversion_by_price_band",
    "relisted_items", "state_at_event",
]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_udf(spark, small, name):
    text = plan(getattr(jobs, name)(spark, small))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_seller_join_only_when_needed(spark, small):
    assert "bronze_users" not in plan(jobs.gmv_by_category(spark, small))
    assert "bronze_users" not in plan(jobs.gmv_by_day(spark, small))
    assert "bronze_users" in plan(jobs.gmv_by_kyc(spark, small))


@pytest.mark.parametrize("name", ["gmv_by_day", "engagement_funnel"])
def test_listing_join_only_when_needed(spark, small, name):
    assert "bronze_listings" not in plan(getattr(jobs, name)(spark, small))


def test_old_versions_dropped_before_the_shuffle(spark, small):
    text = plan(jobs.changed_since(spark, small)).split("\n\n\n")[0]
    assert text.rindex("Filter") > text.rindex("Exchange")


def test_states_at_instants_need_no_nested_loop(spark, small):
    assert "NestedLoop" not in plan(jobs.extract_feed_reconciliation(spark, small))


def test_columns_pruned_to_the_scan(spark, small):
    text = plan(jobs.gmv_by_category(spark, small))
    listing_scan = [line for line in text.splitlines() if line.startswith("ReadSchema") and "listing_id" in line
                    and "category" in line]
    assert listing_scan and all("title" not in line for line in listing_scan)


def test_dedupe_windows_are_keyed(spark, small):
    assert "hashpartitioning(event_id" in plan(jobs.stg_events(spark, small))
    text = plan(jobs.listing_price_history(spark, small))
    # One shuffle serves both the version dedupe and the validity window.
    assert text.count("hashpartitioning(") == 1 and "hashpartitioning(listing_id" in text


def test_sales_and_events_are_sorted_after_the_shuffle(spark, small):
    """Sorting in the scan would hold a whole input split in memory."""
    jobs.publish_view(spark, small)
    tables = [jobs.stg_events(spark, small), jobs.stg_transactions(spark, small), spark.table("silver.stg_events"), spark.table("silver.stg_transactions")]
    for table in tables:
        text = plan(table).split("\n\n\n")[0]
        assert text.count("Exchange") == 1 and text.rindex("Sort") < text.index("Exchange")


def test_stored_events_are_looked_up(spark, small):
    """The lookups read stored rows, instead of deduplicating the feeds again for each use."""
    assert "bronze_" not in plan(jobs.state_at_event(spark, small))


def test_one_pass_over_the_log_for_new_totals(spark, tmp_path):
    log = "select 'e1' as event_id, 'view' as event_type, timestamp'2026-08-21' as occurred_at, 10 as _load_id, 0 as _batch"
    spark.sql(log).write.parquet(str(tmp_path / "log"))
    changes = feeds.batch_changes(spark.read.parquet(str(tmp_path / "log")), feeds.HOURLY_EVENTS, 0)
    assert plan(changes).count("Location: ") == 1
    assert [(r.event_type, r.rows) for r in changes.collect()] == [("view", 1)]
