"""A hand-sized lake with orphans, a user without listings, a stale
version loaded late and exact boundaries; expected values worked out by
hand. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from bazaarlake import jobs
from bazaarlake.plans import lookups
from bazaarlake.plans.model import Model
from bazaarlake.schemas import bronze_schema

L1, L2, L3 = 2026081514, 2026081522, 2026081614


def t(day: int, hm: str, s: str = "00") -> str:
    return f"2026-08-{day:02d}T{hm}:{s}Z"


def ts(day: int, hm: str, s: int = 0) -> dt.datetime:
    h, m = map(int, hm.split(":"))
    return dt.datetime(2026, 8, day, h, m, s)


USERS = [
    ("u1", "new_name", "Delft", "NL", True, t(1, "00:00"), t(2, "00:00"), L1),
    ("u1", "old_name", "Delft", "NL", True, t(1, "00:00"), t(1, "00:00"), L2),
    ("u2", "second", "Delft", "NL", False, t(1, "00:00"), t(1, "00:00"), L1),
    ("u3", "third", "Delft", "NL", True, t(1, "00:00"), t(1, "00:00"), L1),
]


def listing(lid, seller, cat, price, status, created, updated, load):
    return (lid, seller, "title", cat, "sub", "brand", "good", price, "Delft", status, created, updated, load)


LISTINGS = [
    listing("l1", "u1", "bikes", 100.5, "active", t(15, "10:59"), t(15, "10:59"), L1),
    listing("l1", "u1", "bikes", 90.5, "active", t(15, "10:59"), t(15, "20:00"), L2),
    listing("l1", "u1", "bikes", 90.5, "active", t(15, "10:59"), t(15, "20:00"), L3),
    listing("l1", "u1", "bikes", 90.5, "sold", t(15, "10:59"), t(16, "11:01"), L3),
    listing("l2", "u1", "bikes", 50.0, "active", t(15, "12:00"), t(15, "12:00"), L1),
    listing("l2", "u1", "bikes", 50.0, "sold", t(15, "12:00"), t(15, "15:30"), L2),
    listing("l3", "u2", "audio", 20.5, "active", t(15, "13:00"), t(15, "13:00"), L1),
    listing("l3", "u2", "audio", 20.5, "removed", t(15, "13:00"), t(16, "13:00"), L3),
    listing("l4", "u1", "audio", 75.5, "active", t(15, "21:00"), t(15, "21:00"), L2),
]

TRANSACTIONS = [
    ("t1", "l1", "u1", "u2", 90.5, 1.81, "card", t(16, "11:01"), t(16, "11:01"), L3),
    ("t2", "l2", "u1", "u3", 50.0, 0.0, "card", t(15, "15:30"), t(15, "15:30"), L2),
    ("t2", "l2", "u1", "u3", 50.0, 0.0, "card", t(15, "15:30"), t(15, "15:30"), L3),
    ("t9", "l9", "u9", "u2", 10.5, 0.0, "card", t(16, "12:00"), t(16, "12:00"), L3),
]

EVENTS = [
    ("e1", "view", "l1", "u2", "s2-2026081511", t(15, "11:10"), L1),
    ("e2", "bid", "l1", "u2", "s2-2026081511", t(15, "11:59", "59"), L1),
    ("e2", "bid", "l1", "u2", "s2-2026081511", t(15, "11:59", "59"), L2),
    ("e3", "message", "l1", "u2", "s2-2026081512", t(15, "12:00"), L1),
    ("e4", "view", "l9", "u3", "s3-2026081600", t(16, "00:00"), L3),
]


@pytest.fixture(scope="module")
def lake(spark):
    root = tempfile.mkdtemp(prefix="hand-lake-")
    for name, feed, rows in [
        ("bronze_users", "users", USERS), ("bronze_listings", "listings", LISTINGS),
        ("bronze_transactions", "transactions", TRANSACTIONS), ("bronze_events", "events", EVENTS),
    ]:
        spark.createDataFrame(rows, bronze_schema(feed)).write.parquet(f"{root}/{name}.parquet")
    # The full extracts at the three load times are what the feed implies then.
    m = Model.at(spark, root)
    extracts = None
    for load, when in [(L1, t(15, "14:00")), (L2, t(15, "22:00")), (L3, t(16, "14:00"))]:
        e = lookups.active_extract(m, when)
        e = spark.createDataFrame(
            [tuple(r) for r in e.collect()], e.schema
        ).selectExpr(
            "listing_id", "seller_id", "title", "category", "subcategory", "brand", "condition",
            "cast(price_eur as double) as price_eur", "city", "status",
            "date_format(created_at, \"yyyy-MM-dd'T'HH:mm:ss'Z'\") as created_at",
            "date_format(updated_at, \"yyyy-MM-dd'T'HH:mm:ss'Z'\") as updated_at",
            f"cast({load} as bigint) as _load_id",
        )
        extracts = e if extracts is None else extracts.unionByName(e)
    extracts.write.parquet(f"{root}/listing_extracts.parquet")
    return root


def test_newest_user_version_wins(spark, lake):
    rows = {r.user_id: r.username for r in jobs.stg_users(spark, lake).collect()}
    assert rows == {"u1": "new_name", "u2": "second", "u3": "third"}


def test_keyset_pages_in_order(spark, lake):
    seen, after = [], None
    while True:
        page = jobs.keyset_page(spark, lake, after=after, limit=1).collect()
        if not page:
            break
        seen.append((page[0].user_id, page[0].has_more))
        after = (page[0].updated_at.strftime("%Y-%m-%dT%H:%M:%SZ"), page[0].user_id)
    assert seen == [("u2", True), ("u3", True), ("u1", False)]


def test_versions_and_price_history(spark, lake):
    assert jobs.stg_listings(spark, lake).count() == 8
    h = jobs.listing_price_history(spark, lake).collect()
    assert len(h) == 8 and sum(r.valid_to is None for r in h) == 4


def test_hours_and_lifetime_counts(spark, lake):
    hours = {r.listing_id: r.hours_on_market for r in jobs.dim_listings(spark, lake).collect()}
    assert hours == {"l1": 24, "l2": 3, "l3": 24, "l4": 0}
    sell = {r.transaction_id: r.hours_to_sell for r in jobs.fct_transactions(spark, lake).collect()}
    assert sell == {"t1": 24, "t2": 3, "t9": None}
    users = {r.user_id: (r.lifetime_listings, r.lifetime_sales) for r in jobs.dim_users(spark, lake).collect()}
    assert users == {"u1": (3, 2), "u2": (1, 0), "u3": (0, 0)}


def test_dashboard_values(spark, lake):
    k = jobs.kpi_totals(spark, lake).first()
    assert (k.gmv_eur, k.sales_count, k.fee_revenue_eur) == (Decimal("151.00"), 3, Decimal("1.81"))
    assert k.median_hours_to_sell == 13.5 and k.conversion_pct == 50.0
    days = {r.sold_date.day: (r.gmv_eur, r.sales_count) for r in jobs.gmv_by_day(spark, lake).collect()}
    assert days == {15: (Decimal("50.00"), 1), 16: (Decimal("101.00"), 2)}
    cats = {r.category: (r.gmv_eur, r.sales_count) for r in jobs.gmv_by_category(spark, lake).collect()}
    assert cats == {"bikes": (Decimal("140.50"), 2), None: (Decimal("10.50"), 1)}
    conv = {r.category: (r.conversion_pct, r.listing_count) for r in jobs.conversion_by_category(spark, lake).collect()}
    assert conv == {"bikes": (100.0, 2), "audio": (0.0, 2)}
    funnel = {r.event_type: r.events for r in jobs.engagement_funnel(spark, lake).collect()}
    assert funnel == {"view": 2, "bid": 1, "message": 1}
    kyc = {r.kyc_status: r.gmv_eur for r in jobs.gmv_by_kyc(spark, lake).collect()}
    assert kyc == {"verified": Decimal("140.50"), "not verified": Decimal("10.50")}


def test_engagement_and_sessions(spark, lake):
    m = Model.at(spark, lake)
    e = m.engagement.query([], ["event_count", "unique_users", "unique_listings"]).first()
    assert (e.event_count, e.unique_users, e.unique_listings) == (4, 2, 2)
    sessions = jobs.hourly_sessions(spark, lake).collect()
    assert sorted(r.session_id for r in sessions) == ["s2-2026081511", "s2-2026081512", "s3-2026081600"]


def test_active_extracts(spark, lake):
    m = Model.at(spark, lake)
    got = [
        sorted(r.listing_id for r in lookups.active_extract(m, when).collect())
        for when in [t(15, "14:00"), t(15, "22:00"), t(16, "14:00")]
    ]
    assert got == [["l1", "l2", "l3"], ["l1", "l3", "l4"], ["l4"]]


def test_snapshot_history(spark, lake):
    root = tempfile.mkdtemp(prefix="hand-scd2-")
    rows = jobs.listings_scd2(spark, lake, root).collect()
    got = sorted((r.listing_id, r.valid_from, r.valid_to) for r in rows)
    assert got == [
        ("l1", ts(15, "10:59"), ts(15, "20:00")),
        ("l1", ts(15, "20:00"), ts(16, "14:00")),
        ("l2", ts(15, "12:00"), ts(15, "22:00")),
        ("l3", ts(15, "13:00"), ts(16, "14:00")),
        ("l4", ts(15, "21:00"), None),
    ]
    again = jobs.listings_scd2(spark, lake, root).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, rows), key=repr)
    gone = sorted((r.listing_id, r.valid_to) for r in jobs.scd2_hard_deletes(spark, lake, root).collect())
    assert gone == [("l1", ts(16, "14:00")), ("l2", ts(15, "22:00")), ("l3", ts(16, "14:00"))]


def test_freshness_boundaries(spark, lake):
    def grade(now):
        return {r.source: r.grade for r in jobs.source_freshness(spark, lake, now).collect()}["listings"]

    assert grade(t(17, "01:00")) == "pass"
    assert grade(t(17, "01:00", "01")) == "warn"
    assert grade(t(18, "13:00", "01")) == "error"


def test_only_the_orphan_sale_fails(spark, lake):
    failed = [r.check for r in jobs.checked_build(spark, lake).collect() if not r.passed]
    assert failed == ["relationships:fct_transactions.listing_id"]
    rel = [(r.relationship, r.value, r.n) for r in jobs.check_relationships(spark, lake).collect()]
    assert rel == [("fct_transactions.listing_id", "l9", 1)]
