"""Approximate and sampled results stay within their stated bounds of the
exact answer computed by DuckDB."""

from __future__ import annotations

import math

from bazaarlake import jobs
from bazaarlake.plans.gold import DIM_LISTINGS_SQL, FCT_TRANSACTIONS_SQL
from bazaarlake.plans.silver import SILVER_EVENTS_SQL
from tests.conftest import duck_for


def test_unique_users_within_five_percent(spark, odd):
    got = {(r.event_date, r.event_type): r.users_approx for r in jobs.approx_unique_users_by_day(spark, odd).collect()}
    exact = duck_for(odd).execute(f"""
        select cast(occurred_at as date), event_type, count(distinct user_id)
        from ({SILVER_EVENTS_SQL}) e where user_id is not null group by 1, 2""").fetchall()
    assert set(got) == {(d, t) for d, t, _ in exact}
    for d, t, n in exact:
        assert abs(got[(d, t)] - n) <= 0.05 * n


def test_median_rank_within_one_percent(spark, odd):
    got = {r.category: (r.sales, r.median_hours_approx) for r in jobs.approx_median_hours_to_sell(spark, odd).collect()}
    con = duck_for(odd)
    rows = con.execute(f"""select category, list(hours_to_sell order by hours_to_sell)
        from ({FCT_TRANSACTIONS_SQL}) f where hours_to_sell is not null group by 1""").fetchall()
    assert set(got) == {c for c, _ in rows}
    for cat, values in rows:
        n = len(values)
        sales, med = got[cat]
        assert sales == n
        tol = math.ceil(0.01 * n)
        mid = (n - 1) / 2
        ranks = [i for i, v in enumerate(values) if v == med]
        assert ranks and min(abs(r - mid) for r in ranks) <= tol + 0.5


def test_heavy_hitters(spark, odd):
    got = {r.listing_id: r.views_approx for r in jobs.approx_top_viewed_listings(spark, odd).collect()}
    exact = dict(duck_for(odd).execute(f"""select listing_id, count(*) from ({SILVER_EVENTS_SQL}) e
        where event_type = 'view' group by 1""").fetchall())
    n = sum(exact.values())
    counts = sorted(exact.values(), reverse=True)
    twentieth = counts[19] if len(counts) >= 20 else 0
    assert len(got) <= 20
    for lid, c in exact.items():
        if c > twentieth + 0.001 * n:
            assert lid in got
    for lid, v in got.items():
        assert abs(v - exact[lid]) <= 0.001 * n


def test_stratified_sample(spark, odd):
    a = jobs.sample_listings_by_category(spark, odd).collect()
    b = jobs.sample_listings_by_category(spark, odd).collect()
    assert sorted(a) == sorted(b)
    ids = [r.listing_id for r in a]
    assert len(ids) == len(set(ids))
    con = duck_for(odd)
    dims = {r[0]: r for r in con.execute(
        f"select listing_id, category, status, current_price_eur from ({DIM_LISTINGS_SQL}) d").fetchall()}
    per_cat: dict = {}
    for r in a:
        assert tuple(dims[r.listing_id]) == (r.listing_id, r.category, r.status, r.current_price_eur)
        per_cat[r.category] = per_cat.get(r.category, 0) + 1
    sizes: dict = {}
    for _, cat, _, _ in dims.values():
        sizes[cat] = sizes.get(cat, 0) + 1
    for cat, n in sizes.items():
        assert abs(per_cat.get(cat, 0) - 0.01 * n) <= 4 * math.sqrt(n * 0.01) + 1
