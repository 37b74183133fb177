"""The incremental load of all feeds against a plain replay, with stops in between."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from bazaarlake import jobs
from bazaarlake.lake import Lake
from bazaarlake.schemas import FEED_KEYS
from bazaarlake.sources import loads


def replay(rows: list, feed: str) -> tuple[list[tuple], Counter]:
    """Account and kept rows of one feed, load after load."""
    mark = dt.datetime.strptime(jobs.INITIAL_WATERMARKS[feed], "%Y-%m-%dT%H:%M:%SZ")
    by_load = defaultdict(list)
    for row in rows:
        by_load[row._load_id].append((dt.datetime.strptime(row[FEED_KEYS[feed][1]], "%Y-%m-%dT%H:%M:%SZ"), row))
    account, table = [], Counter()
    for load in sorted(by_load):
        kept = [(at, row) for at, row in by_load[load] if at > mark]
        table.update(tuple(row) for _, row in kept)
        mark = max([mark, *(at for at, _ in kept)])
        account.append((feed, load, len(by_load[load]), len(kept), mark))
    return account, table


def test_stops_change_neither_tables_nor_account(spark, odd, tmp_path, monkeypatch):
    lake, root = Lake(spark, odd), str(tmp_path / "lake")
    feeds = {feed: lake.feed(feed) for feed in FEED_KEYS}
    middle = lake.events().agg(F.percentile_approx("_load_id", 0.5)).first()[0]
    loads.incremental_feed_load(spark, {f: x.filter(F.col("_load_id") <= middle) for f, x in feeds.items()}, root, jobs.INITIAL_WATERMARKS)
    write, calls = loads.append_load, []

    def stops_in_between(*args):
        calls.append(args)
        if len(calls) == 6:  # after the rows of the third feed, before their account
            raise InterruptedError
        write(*args)

    with monkeypatch.context() as broken:
        broken.setattr(loads, "append_load", stops_in_between)
        with pytest.raises(InterruptedError):
            jobs.incremental_feed_load(spark, odd, root)
    found = jobs.incremental_feed_load(spark, odd, root).collect()
    again = jobs.incremental_feed_load(spark, odd, root).collect()
    expected = {feed: replay(rows.collect(), feed) for feed, rows in feeds.items()}
    account = sorted(row for rows, _ in expected.values() for row in rows)
    assert sorted(map(tuple, found)) == sorted(map(tuple, again)) == account
    for feed, (_, table) in expected.items():
        stored = loads.read_bronze(spark, f"{root}/bronze_{feed}.parquet", feed).select(feeds[feed].columns)
        assert Counter(map(tuple, stored.collect())) == table
