"""Reports, lookups and audits equal their plain SQL form run by DuckDB."""

from __future__ import annotations

import pytest

from bazaarlake import jobs
from bazaarlake.plans import audits, follow_ups, lookups, reports
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = {
    "seller_scorecard": reports.SELLER_SCORECARD_SQL,
    "gmv_by_day_category": reports.GMV_BY_DAY_CATEGORY_SQL,
    "rolling_7day_gmv": reports.ROLLING_7DAY_GMV_SQL,
    "price_drop_effect": reports.PRICE_DROP_EFFECT_SQL,
    "listing_engagement_funnel": reports.LISTING_ENGAGEMENT_FUNNEL_SQL,
    "top_sellers_by_gmv": reports.TOP_SELLERS_BY_GMV_SQL,
    "top_viewed_listings": reports.TOP_VIEWED_LISTINGS_SQL,
    "repeat_buyers": reports.REPEAT_BUYERS_SQL,
    "hourly_sessions": reports.HOURLY_SESSIONS_SQL,
    "session_summary": reports.SESSION_SUMMARY_SQL,
    "conversion_by_city_brand": reports.CONVERSION_BY_CITY_BRAND_SQL,
    "scraper_traffic_share": reports.SCRAPER_TRAFFIC_SHARE_SQL,
    "daily_active_listings": reports.DAILY_ACTIVE_LISTINGS_SQL,
    "conversion_by_price_band": reports.CONVERSION_BY_PRICE_BAND_SQL,
    "listing_state_as_of": lookups.LISTING_STATE_AS_OF_SQL,
    "active_extract": lookups.ACTIVE_EXTRACT_SQL,
    "entity_counts_as_of": lookups.ENTITY_COUNTS_AS_OF_SQL,
    "changed_since": lookups.CHANGED_SINCE_SQL,
    "events_in_window": lookups.EVENTS_IN_WINDOW_SQL,
    "sales_from_listings": lookups.SALES_FROM_LISTINGS_SQL,
    "fee_audit": lookups.FEE_AUDIT_SQL,
    "keyset_page": lookups.KEYSET_FIRST_PAGE_SQL,
    "source_freshness": lookups.SOURCE_FRESHNESS_SQL,
    "check_unique": audits.CHECK_UNIQUE_SQL,
    "check_not_null": audits.CHECK_NOT_NULL_SQL,
    "check_accepted_values": audits.CHECK_ACCEPTED_VALUES_SQL,
    "check_relationships": audits.CHECK_RELATIONSHIPS_SQL,
    "orphan_report": audits.ORPHAN_REPORT_SQL,
    "duplicate_delivery_report": audits.DUPLICATE_DELIVERY_REPORT_SQL,
    "late_arrival_report": audits.LATE_ARRIVAL_REPORT_SQL,
    "relisted_items": follow_ups.RELISTED_ITEMS_SQL,
    "state_at_event": lookups.STATE_AT_EVENT_SQL,
    "extract_feed_reconciliation": audits.EXTRACT_FEED_RECONCILIATION_SQL,
}


@pytest.mark.parametrize("name", list(CASES))
def test_matches_sql(spark, name, odd):
    df = getattr(jobs, name)(spark, odd)
    assert_same(df, duck_for(odd), CASES[name])
