"""Staging, silver and gold tables against plain Python over the bronze rows;
metric views and dashboard datasets against SQL over those tables."""

from __future__ import annotations

import pytest

from bazaarlake import jobs
from bazaarlake.plans import dashboard, gold
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = {
    "mv_sales": dashboard.MV_SALES_SQL,
    "mv_listings": dashboard.MV_LISTINGS_SQL,
    "mv_engagement": dashboard.MV_ENGAGEMENT_SQL,
    "kpi_totals": dashboard.KPI_TOTALS_SQL,
    "gmv_by_day": dashboard.GMV_BY_DAY_SQL,
    "gmv_by_category": dashboard.GMV_BY_CATEGORY_SQL,
    "conversion_by_category": dashboard.CONVERSION_BY_CATEGORY_SQL,
    "engagement_funnel": dashboard.ENGAGEMENT_FUNNEL_SQL,
    "gmv_by_kyc": dashboard.GMV_BY_KYC_SQL,
    "dashboard_refresh": dashboard.DASHBOARD_REFRESH_SQL,
}


@pytest.mark.parametrize("folder", ["odd"])
@pytest.mark.parametrize("name", list(CASES))
def test_matches_sql(spark, name, folder, request):
    lake = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, lake)
    assert_same(df, duck_for(lake), CASES[name])


def test_fact_refresh_matches_full_rebuild_for_any_step(spark, odd, tmp_path):
    from bazaarlake.lake import Lake
    from bazaarlake.plans import incremental

    for step in (400, 5000):
        root = str(tmp_path / f"step{step}")
        incremental.refresh_facts(spark, Lake(spark, odd), root, step)
        con = duck_for(odd)
        assert_same(incremental.stored_fct_transactions(spark, root), con, gold.FCT_TRANSACTIONS_SQL)
        assert_same(incremental.stored_fct_events(spark, root), con, gold.FCT_EVENTS_SQL)
    # A second run finds nothing new to apply.
    incremental.refresh_facts(spark, Lake(spark, odd), root, 5000)
    assert_same(incremental.stored_fct_transactions(spark, root), duck_for(odd), gold.FCT_TRANSACTIONS_SQL)


def newest(con, feed, key, cursor="updated_at"):
    """Per key the row of the latest version, and of its copies the one loaded last."""
    rows = con.execute(f"select * from bronze_{feed}")
    names = [d[0] for d in rows.description]
    best = {}
    for row in (dict(zip(names, r)) for r in rows.fetchall()):
        if row[key] is not None:
            old = best.get(row[key])
            order = lambda r: (r[cursor] or "", r["_load_id"] or 0)
            if old is None or order(row) > order(old):
                best[row[key]] = row
    return best


def test_current_state_and_sales_from_bronze(spark, small):
    con = duck_for(small)
    listings, sales = newest(con, "listings", "listing_id"), newest(con, "transactions", "transaction_id")
    got = {r.listing_id: (r.status, r.price_eur) for r in jobs.listings_current(spark, small).collect()}
    assert got == {k: (r["status"], r["price_eur"]) for k, r in listings.items()}
    facts = {r.transaction_id: (r.listing_id, r.amount_eur, r.category) for r in jobs.fct_transactions(spark, small).collect()}
    assert facts == {k: (r["listing_id"], r["amount_eur"], listings.get(r["listing_id"], {}).get("category")) for k, r in sales.items()}
