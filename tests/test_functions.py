"""Scalar expressions at their boundaries."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bazaarlake.functions import expressions as X


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first().v


def test_fee_rule(spark):
    def fee(x):
        return one(spark, X.platform_fee(F.lit(x).cast("decimal(10,2)") if x is not None else F.lit(None).cast("decimal(10,2)")))

    assert fee(Decimal("50.00")) == Decimal("0.00")
    assert fee(Decimal("50.01")) == Decimal("1.00")
    assert fee(Decimal("256.50")) == Decimal("5.13")
    assert fee(Decimal("50.25")) == Decimal("1.01")
    assert fee(None) is None


def test_elapsed_hours_truncate(spark):
    a, b = F.lit("2026-08-15T10:59:00Z"), F.lit("2026-08-15T11:01:00Z")
    assert one(spark, X.elapsed_hours(X.parse_timestamp(a), X.parse_timestamp(b))) == 0
    c = F.lit("2026-08-16T11:01:00Z")
    assert one(spark, X.elapsed_hours(X.parse_timestamp(a), X.parse_timestamp(c))) == 24


def test_bad_timestamp_is_an_error(spark):
    # Made-up malformed wire text.
    with pytest.raises(Exception):
        one(spark, X.parse_timestamp(F.lit("15/08/2026 10:59")))


def test_money_and_percent(spark):
    assert one(spark, X.to_money(F.lit(413.5))) == Decimal("413.50")
    assert one(spark, X.rounded_percent(F.lit(1), F.lit(3))) == 33.3
    assert one(spark, X.percent(F.lit(1), F.lit(0))) is None


def test_keys_and_sessions(spark):
    assert one(spark, X.prefixed_id("u", F.lit(42), 7)) == "u0000042"
    assert one(spark, X.prefixed_id("u", F.lit(123456789), 7)) == "u123456789"
    ts = X.parse_timestamp(F.lit("2026-08-15T11:59:59Z"))
    assert one(spark, X.iso_text(ts)) == "2026-08-15T11:59:59Z"
    assert one(spark, X.hourly_session_id(F.lit("u0000145"), ts)) == "s0000145-2026081511"
    assert one(spark, X.kyc_label(F.lit(None).cast("boolean"))) == "not verified"
    assert one(spark, X.status_flag(F.lit("Sold"), "sold")) is False
