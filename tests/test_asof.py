"""As-of lookups against a plain loop over made-up versions."""

from __future__ import annotations

import datetime as dt
import random

from bazaarlake.operators.asof import state_at_instants, state_at_rows

START = dt.datetime(2026, 3, 1)


def made_up(seed: int, n: int, keys: int, hours: int) -> list[tuple[str, dt.datetime]]:
    """Distinct (key, time) pairs; few hours, so that many times are equal."""
    rng = random.Random(seed)
    return sorted({(f"k{rng.randrange(keys)}", START + dt.timedelta(hours=rng.randrange(hours))) for _ in range(n)})


def state(versions, key, at):
    held = [v for v in versions if v[0] == key and v[1] <= at]
    return max(held, key=lambda v: v[1])[2] if held else None


def test_state_at_instants(spark):
    versions = [(k, t, i if i % 5 else None) for i, (k, t) in enumerate(made_up(1, 60, 7, 200))]
    times = [START + dt.timedelta(hours=h) for h in (-30, 0, 1, 1, 50, 51, 90, 199, 400)]
    instants = list(enumerate(times))
    found = state_at_instants(
        spark.createDataFrame(versions, "key string, ts timestamp, value int"), "key", "ts",
        spark.createDataFrame([*instants, (99, None)], "run int, as_of timestamp"),
    )
    expected = {(run, k): state(versions, k, t) for run, t in instants for k in {v[0] for v in versions} if any(v[0] == k and v[1] <= t for v in versions)}
    rows = found.collect()
    assert len(rows) == len(expected) > 0
    assert {(r.run, r.key): r.value for r in rows} == expected


def test_state_at_no_instants(spark):
    versions = spark.createDataFrame([("a", START, 1)], "key string, ts timestamp, value int")
    assert state_at_instants(versions, "key", "ts", spark.createDataFrame([], "run int, as_of timestamp")).count() == 0


def test_state_at_rows(spark):
    versions = [(k, t, i if i % 5 else None) for i, (k, t) in enumerate(made_up(2, 60, 7, 200))]
    rng = random.Random(3)
    rows = [(i, f"k{rng.randrange(9)}", START + dt.timedelta(hours=rng.randrange(-20, 260))) for i in range(300)]
    odd = [(1000, None, START), (1001, "k1", None), (1002, None, None)]
    found = state_at_rows(
        spark.createDataFrame([*rows, rows[0], *odd], "id int, key string, at timestamp"), "at",
        spark.createDataFrame([*versions, (None, START, 5)], "key string, ts timestamp, value int"), "key", "ts",
    ).collect()
    assert len(found) == len(rows) + 1 + len(odd)
    assert {r.id: r.value for r in found} == {i: state(versions, k, t) for i, k, t in rows} | {i: None for i, _, _ in odd}
