"""Raw page handling: chains of several pages, broken chains, and the law
that page items equal the bronze rows of their load. Page bodies are made
up for the test."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from bazaarlake.lake import Lake
from bazaarlake.schemas import PAGES_SCHEMA
from bazaarlake.sources import pages as P
from tests.conftest import data_dir


def _tx(i: int) -> dict:
    return {"transaction_id": f"t{i:08d}", "listing_id": f"l{i:08d}", "seller_id": "u0000001",
            "buyer_id": "u0000002", "amount_eur": 10.5, "fee_eur": 0.0, "payment_method": "card",
            "created_at": f"2026-08-15T00:00:{i:02d}Z", "updated_at": f"2026-08-15T00:00:{i:02d}Z"}


def _page(load, no, req, items, nxt):
    body = json.dumps({"items": items, "next_cursor": nxt, "has_more": nxt is not None})
    return ("transactions", load, no, req, dt.datetime(2026, 8, 15, 1), body)


def test_chains(spark):
    rows = []
    # Run 1: five pages, stored out of order, chained by cursors.
    chain = [(0, None, [0, 1], "c1"), (1, "c1", [2], "c2"), (2, "c2", [3, 4, 5], "c3"),
             (3, "c3", [], "c4"), (4, "c4", [6], None)]
    for no, req, ids, nxt in reversed(chain):
        rows.append(_page(1, no, req, [_tx(i) for i in ids], nxt))
    # Run 2: the second page is cut off.
    rows.append(_page(2, 0, None, [_tx(10)], "d1"))
    rows.append(("transactions", 2, 1, "d1", dt.datetime(2026, 8, 15, 1), '{"items": [{"transa'))
    # Run 3: the second page is missing.
    rows.append(_page(3, 0, None, [_tx(20)], "m1"))
    # Run 4: a cycle.
    rows.append(_page(4, 0, None, [_tx(30)], "y1"))
    rows.append(_page(4, 1, "y1", [_tx(31)], "y2"))
    rows.append(_page(4, 2, "y2", [_tx(32)], "y1"))
    # Run 5: one empty page.
    rows.append(_page(5, 0, None, [], None))
    # Run 1 again: two pages that lead into the chain, but that no page leads to.
    rows.append(_page(1, 8, "x0", [_tx(50)], "x1"))
    rows.append(_page(1, 9, "x1", [_tx(51)], "c2"))
    pages = spark.createDataFrame(rows, PAGES_SCHEMA)
    got = sorted((r.load_id, r.seq, r.transaction_id) for r in P.paged_feed_source(pages).collect())
    assert got == [(1, i, f"t{i:08d}") for i in range(7)]
    bad = [(r.load_id, r.page_no) for r in P.bad_pages(pages).collect()]
    assert bad == [(2, 1)]


def test_items_equal_bronze_rows(spark):
    lake = Lake(spark, data_dir("sf0.01"))
    pages = lake.pages()
    items = P.feed_page_scan(pages, "events")
    bad_runs = P.bad_pages(pages).filter(F.col("feed") == "events").select("load_id").distinct()
    runs = pages.filter(F.col("feed") == "events").select("load_id").distinct()
    ok_runs = runs.join(bad_runs, "load_id", "left_anti")
    bronze = lake.events().join(ok_runs.withColumnRenamed("load_id", "_load_id"), "_load_id", "left_semi")
    cols = ["event_id", "event_type", "listing_id", "user_id", "session_id", "occurred_at"]
    a = sorted(tuple(r) for r in items.join(ok_runs, "load_id", "left_semi").select(*cols, "load_id").collect())
    b = sorted(tuple(r) for r in bronze.select(*cols, F.col("_load_id")).collect())
    assert a == b


def test_inferred_schema_adds_late_field(spark, odd, tmp_path):
    out = P.inferred_schema_load(spark, Lake(spark, odd).pages(), "listings", str(tmp_path))
    assert out.columns[-2:] == ["shipping_option", "load_id"]
    assert dict(out.dtypes)["price_eur"] == "double"
    first = out.agg(F.min("load_id")).first()[0]
    assert out.filter((F.col("load_id") == first) & F.col("shipping_option").isNotNull()).count() == 0


def test_inferred_schema_widens_numbers_and_keeps_empty_fields(spark, tmp_path):
    """Whole-number prices in one load, decimals in a later one, and a field that never has a value."""

    def load(load_id, *prices):
        items = [{"listing_id": f"l{i}", "price_eur": p, "brand": None} for i, p in enumerate(prices)]
        return ("listings", *_page(load_id, 0, None, items, None)[1:])

    def taken(*loads):
        out = P.inferred_schema_load(spark, spark.createDataFrame(loads, PAGES_SCHEMA), "listings", str(tmp_path))
        return dict(out.dtypes), sorted((r.load_id, r.price_eur, r.brand) for r in out.collect())

    assert taken(load(1, 5, 7)) == ({"listing_id": "string", "price_eur": "bigint", "brand": "string", "load_id": "bigint"}, [(1, 5, None), (1, 7, None)])
    types, rows = taken(load(2, 2.5))
    assert types["price_eur"] == "double" and rows == [(1, 5.0, None), (1, 7.0, None), (2, 2.5, None)]
    assert taken(load(2, 3.5), load(3, 1))[1] == [(1, 5.0, None), (1, 7.0, None), (2, 3.5, None), (3, 1.0, None)]


def test_keyset_pages_concatenate_to_the_ordered_feed(spark, small):
    from bazaarlake import jobs
    from bazaarlake.plans.staging import STG_USERS_SQL
    from tests.conftest import duck_for

    seen, after = [], None
    while True:
        page = jobs.keyset_page(spark, small, after=after, limit=25).collect()
        seen += [(r.user_id, r.updated_at) for r in page]
        if not page or not page[-1].has_more:
            break
        after = (page[-1].updated_at.strftime("%Y-%m-%dT%H:%M:%SZ"), page[-1].user_id)
    want = duck_for(small).execute(
        f"select user_id, updated_at from ({STG_USERS_SQL}) u order by updated_at, user_id").fetchall()
    assert seen == [tuple(w) for w in want]


def test_readable_bodies(spark):
    good = '{"items": [{"transaction_id": "t1"}], "next_cursor": null, "has_more": "no"}'
    bodies = {good: True, f" {good} \n": True, good + " x": False, good + "}": False, good + "]": False, f"{good}, {good}": False,
              '{"items": "t1"}': False, "{}": False, "[]": False, "": False, None: False}
    rows = [("transactions", 1, i, None, dt.datetime(2026, 8, 15, 1), body) for i, body in enumerate(bodies)]
    parsed = P.parse_envelopes(spark.createDataFrame(rows, PAGES_SCHEMA))
    assert {r.body: r.readable for r in parsed.collect()} == bodies
