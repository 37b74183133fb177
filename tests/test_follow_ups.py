"""Follow-up reports against plain Python over the collected silver rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from bazaarlake import jobs
from bazaarlake.lake import Lake


def monday(t):
    return (t - dt.timedelta(days=t.weekday())).date()


@pytest.fixture(scope="module")
def events(spark, odd):
    return jobs.silver_events(spark, odd).collect()


def test_price_drop_alerts(spark, odd, events):
    saves = defaultdict(list)
    for e in events:
        if e.event_type == "favorite" and e.user_id is not None:
            saves[e.listing_id].append((e.occurred_at, e.user_id))
    versions = defaultdict(list)
    for v in jobs.listing_price_history(spark, odd).collect():
        versions[v.listing_id].append(v)
    expected = {}
    for listing, found in versions.items():
        found.sort(key=lambda v: v.valid_from)
        for old, new in zip(found, found[1:]):
            if new.status == "active" and None not in (old.price_eur, new.price_eur) and new.price_eur < old.price_eur:
                for saved_at, user in sorted(saves[listing], reverse=True):
                    if saved_at < new.valid_from:
                        expected[listing, new.valid_from, user] = (old.price_eur, new.price_eur, saved_at)
    alerts = jobs.price_drop_alerts(spark, odd).collect()
    assert len(alerts) == len(expected) > 0
    assert {tuple(r)[:3]: tuple(r)[3:] for r in alerts} == expected


def test_user_cohort_retention(spark, odd, events):
    cohort = {u.user_id: monday(u.created_at) for u in jobs.silver_users(spark, odd).collect()}
    last = max(monday(e.occurred_at) for e in events)
    active = {(cohort[e.user_id], (monday(e.occurred_at) - cohort[e.user_id]).days // 7, e.user_id) for e in events if e.user_id in cohort}
    counts, sizes = Counter(x[:2] for x in active), Counter(cohort.values())
    expected = {(c, w): (n, counts[c, w], 100 * counts[c, w] / n) for c, n in sizes.items() for w in range((last - c).days // 7 + 1)}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.user_cohort_retention(spark, odd).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k]) for k in expected)


def test_sales_reconciliation(spark, odd):
    sales = jobs.silver_transactions(spark, odd).collect()
    implied = {s.listing_id: s for s in jobs.sales_from_listings(spark, odd).collect()}
    known = {x.listing_id for x in jobs.listings_current(spark, odd).collect()}
    times = Counter(s.listing_id for s in sales)
    expected = [("missing", k, None, None, s.amount_eur) for k, s in implied.items() if k not in times]
    for s in sales:
        other = implied.get(s.listing_id)
        names = ["repeated"] if times[s.listing_id] > 1 else []
        if other is None:
            names.append("not_sold" if s.listing_id in known else "unknown_listing")
        else:
            pairs = {"amount": (s.amount_eur, other.amount_eur), "seller": (s.seller_id, other.seller_id), "time": (s.created_at, other.sold_at)}
            names += [name for name, (a, b) in pairs.items() if a != b]
        expected += [(name, s.listing_id, s.transaction_id, s.amount_eur, other and other.amount_eur) for name in names]
    assert Counter(map(tuple, jobs.sales_reconciliation(spark, odd).collect())) == Counter(expected)


def test_gmv_restatement_equals_a_report_per_day(spark, odd):
    rows = sorted(Lake(spark, odd).transactions().collect(), key=lambda r: r._load_id)
    by_day = defaultdict(list)
    for r in rows:
        by_day[dt.datetime.strptime(str(r._load_id)[:8], "%Y%m%d").date()].append(r)
    latest, before, expected = {}, {}, {}
    for day in sorted(by_day):
        latest |= {r.transaction_id: r for r in by_day[day]}
        report = defaultdict(lambda: (Decimal(0), 0))
        for r in latest.values():
            sold = dt.date.fromisoformat(r.created_at[:10])
            eur, n = report[sold]
            report[sold] = (eur + Decimal(f"{r.amount_eur:.2f}"), n + 1)
        for sold in report.keys() | before.keys():
            new, old = report.get(sold, (Decimal(0), 0)), before.get(sold, (Decimal(0), 0))
            if new != old:
                expected[sold, day] = (*new, new[0] - old[0])
        before = dict(report)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jobs.gmv_restatement(spark, odd).collect()} == expected
