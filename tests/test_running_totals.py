"""Totals kept over a stream are right after every batch, however late or
changed the copies of an event arrive. The rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from bazaarlake.schemas import bronze_schema
from bazaarlake.streaming import feeds


def _event(key: str | None, kind: str | None, hour: int, load: int) -> dict:
    return {"event_id": key, "event_type": kind, "listing_id": "l1", "user_id": "u1", "session_id": "s1",
            "occurred_at": f"2026-08-21T{hour:02d}:10:00Z", "_load_id": load}


def _sale(key: str, amount: float | None, day: int, load: int) -> dict:
    at = f"2026-08-{day:02d}T12:00:00Z"
    return {"transaction_id": key, "listing_id": "l1", "seller_id": "u1", "buyer_id": "u2", "amount_eur": amount,
            "fee_eur": 0.0, "payment_method": "card", "created_at": at, "updated_at": at, "_load_id": load}


def _arrive(spark, rows: list[dict], feed: str, folder: str) -> None:
    schema = bronze_schema(feed)
    spark.createDataFrame([tuple(r[f] for f in schema.fieldNames()) for r in rows], schema).write.mode("append").parquet(folder)


def test_hourly_counts_follow_changed_copies(spark, tmp_path):
    source, store = str(tmp_path / "source"), str(tmp_path / "store")
    waves = [
        [_event("e1", "view", 1, 10), _event("e2", "view", 1, 10), _event("e2", "view", 1, 10), _event(None, None, 2, 10)],
        # e1 becomes a save in another hour; an older copy of e2 arrives late and counts for nothing.
        [_event("e1", "save", 3, 12), _event("e2", "offer", 5, 9), _event("e3", "view", 1, 12)],
        [_event("e1", "save", 3, 13)],
    ]
    latest: dict = {}
    for wave in waves:
        _arrive(spark, wave, "events", source)
        feeds.stream_totals(spark, source, feeds.HOURLY_EVENTS, store)
        for row in wave:
            if row["event_id"] not in latest or row["_load_id"] > latest[row["event_id"]]["_load_id"]:
                latest[row["event_id"]] = row
        expected = Counter((int(r["occurred_at"][11:13]), r["event_type"]) for r in latest.values())
        got = feeds.hourly_event_counts(spark, store).collect()
        assert {(r.window_start.hour, r.event_type): r.events for r in got} == dict(expected)
        assert all(r.window_end - r.window_start == dt.timedelta(hours=1) for r in got)


def test_daily_sales_follow_changed_amounts(spark, tmp_path):
    source, store = str(tmp_path / "source"), str(tmp_path / "store")
    _arrive(spark, [_sale("t1", 10.5, 20, 1), _sale("t2", 4.25, 20, 1), _sale("t3", 7.0, 21, 1)], "transactions", source)
    feeds.stream_totals(spark, source, feeds.DAILY_SALES, store)
    _arrive(spark, [_sale("t1", 11.0, 20, 2), _sale("t3", None, 21, 2)], "transactions", source)
    feeds.stream_totals(spark, source, feeds.DAILY_SALES, store)
    got = {r.sold_date.day: (r.gmv_eur and float(r.gmv_eur), r.sales_count) for r in feeds.gmv_by_sale_date(spark, store).collect()}
    assert got == {20: (15.25, 2), 21: (None, 1)}
