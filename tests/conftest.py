"""Shared fixtures: one local Spark session, DuckDB over the same tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import functools
import os
import tempfile
import time

import duckdb
import pytest
from pyspark.sql import SparkSession

from bazaarlake import jobs

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = [
    "bronze_users", "bronze_listings", "bronze_transactions", "bronze_events",
    "listing_extracts", "feed_pages",
]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[8]")
        .appName("bazaarlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


MODELS = [
    "stg_users", "stg_listings", "stg_transactions", "stg_events", "stg_listings_full",
    "listings_current", "listing_price_history", "silver_users", "silver_transactions", "silver_events",
    "dim_listings", "dim_users", "fct_transactions", "fct_events",
]


@functools.cache
def built_models(folder: str) -> str:
    """The staging, silver and gold tables of a lake as Parquet, for SQL on top of them."""
    spark, out = SparkSession.getActiveSession(), tempfile.mkdtemp(prefix="models-")
    for name in MODELS:
        getattr(jobs, name)(spark, folder).write.parquet(f"{out}/{name}")
    return out


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB over the bronze tables of a lake and the models built from them."""
    con = duckdb.connect()
    con.execute("set timezone='UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"create view {t} as select * from read_parquet('{p}')")
    models = built_models(folder)
    for name in MODELS:
        source = f"read_parquet('{models}/{name}/*.parquet')"
        times = [c for c, kind in con.execute(f"select column_name, column_type from (describe from {source})").fetchall() if kind == "TIMESTAMP WITH TIME ZONE"]
        replaced = f"replace ({', '.join(f'{c}::timestamp as {c}' for c in times)})" if times else ""
        con.execute(f"create view {name} as select * {replaced} from {source}")
    return con


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
