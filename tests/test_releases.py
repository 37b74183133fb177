"""Successive builds, trial builds, descriptions and the release of checked tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bazaarlake import jobs


def test_every_column_is_described(spark, odd):
    jobs.data_dictionary(spark, odd)
    rows = jobs.data_dictionary(spark, odd).collect()  # descriptions survive a rebuild
    assert len(rows) == 83
    tables = {r.table_name: spark.table(r.table_name) for r in rows}
    filled = {t: x.agg(*(F.count(c).alias(c) for c in x.columns)).first() for t, x in tables.items()}
    for r in rows:
        assert len(r.column_description) > len(r.column_name) + 5 and r.table_description
        assert (r.filled_rows, r.position) == (filled[r.table_name][r.column_name], tables[r.table_name].columns.index(r.column_name) + 1)
    types = {(r.table_name, r.column_name): r.data_type for r in rows}
    assert types[("gold.fct_transactions", "amount_eur")] == "decimal(10,2)"


def test_clean_data_is_released(spark, tmp_path):
    """All checks pass on a small made-up lake, so gold shows the files that were checked."""
    lake, at = tmp_path / "lake", "2026-08-20T10:00:00Z"
    tables = {
        "bronze_users": "'u1' user_id, 'ann' username, 'Gent' city, 'OV' province, true kyc_verified",
        "bronze_listings": "'l1' listing_id, 'u1' seller_id, 'Chair' title, 'home' category, 'chairs' subcategory, 'x' brand, 'used' condition, 60D price_eur, 'Gent' city, 'sold' status",
        "bronze_transactions": "'t1' transaction_id, 'l1' listing_id, 'u1' seller_id, 'u1' buyer_id, 60D amount_eur, 1.2D fee_eur, 'card' payment_method",
        "bronze_events": "'e1' event_id, 'view' event_type, 'l1' listing_id, 'u1' user_id, 's1' session_id",
    }
    for name, values in tables.items():
        times = ["occurred_at"] if name == "bronze_events" else ["created_at", "updated_at"]
        rows = spark.sql(f"select {values}").select("*", *(F.lit(at).alias(t) for t in times), F.lit(2026082010).cast("long").alias("_load_id"))
        rows.write.parquet(f"{lake}/{name}.parquet")
        if name == "bronze_listings":
            rows.write.parquet(f"{lake}/listing_extracts.parquet")
    history = str(tmp_path / "history")
    for _ in range(2):
        assert all(r.passed for r in jobs.checked_build(spark, str(lake), history).collect())
    assert [r.amount_eur for r in spark.table("gold.fct_transactions").collect()] == [60]
    assert spark.table("gold.mv_sales").count() == 1
