"""A lake folder: one Parquet dataset per bronze table.

``<root>/bronze_users.parquet``, ``bronze_listings``, ``bronze_transactions``,
``bronze_events``, ``listing_extracts`` (weekly full extracts of active
listings, one ``_load_id`` per extract) and ``feed_pages`` (raw API pages).
Tables are read with their declared schema, so column pruning and filter
pushdown reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlake.schemas import PAGES_SCHEMA, bronze_schema
from bazaarlake.session import ensure_utc

BRONZE_TABLES = {
    "users": "bronze_users",
    "listings": "bronze_listings",
    "transactions": "bronze_transactions",
    "events": "bronze_events",
}


@dataclass
class Lake:
    spark: SparkSession
    root: str
    until: int | None = None  # later load runs are not seen

    def __post_init__(self) -> None:
        ensure_utc(self.spark)
        self.root = self.root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def feed(self, feed: str) -> DataFrame:
        """Bronze rows of one feed (users, listings, transactions, events)."""
        return self._seen(self.spark.read.schema(bronze_schema(feed)).parquet(
            self.path(BRONZE_TABLES[feed])
        ))

    def _seen(self, rows: DataFrame) -> DataFrame:
        return rows if self.until is None else rows.filter(F.col("_load_id") <= self.until)

    def users(self) -> DataFrame:
        return self.feed("users")

    def listings(self) -> DataFrame:
        return self.feed("listings")

    def transactions(self) -> DataFrame:
        return self.feed("transactions")

    def events(self) -> DataFrame:
        return self.feed("events")

    def extracts(self) -> DataFrame:
        """All full extracts; each ``_load_id`` is one extract."""
        return self._seen(self.spark.read.schema(bronze_schema("listings")).parquet(
            self.path("listing_extracts")
        ))

    def pages(self) -> DataFrame:
        return self.spark.read.schema(PAGES_SCHEMA).parquet(self.path("feed_pages"))
