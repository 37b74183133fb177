"""The whole transform, bronze to gold, as lazily built DataFrames.

``Model(lake)`` exposes every staging, silver and gold table as a property.
Nothing runs until an action; each property builds its plan once, so tables
that several gold models read (``listings_current``) are one subplan, and
Spark reuses its shuffle within a query.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bazaarlake.lake import Lake
from bazaarlake.plans import gold, silver, staging


class Model:
    def __init__(self, lake: Lake):
        self.lake = lake
        self.spark = lake.spark

    @classmethod
    def at(cls, spark: SparkSession, lake_dir: str) -> Model:
        return cls(Lake(spark, lake_dir))

    # staging
    @cached_property
    def stg_users(self) -> DataFrame:
        return staging.stg_users(self.lake.users())

    @cached_property
    def stg_listings(self) -> DataFrame:
        return staging.stg_listings(self.lake.listings())

    @cached_property
    def stg_transactions(self) -> DataFrame:
        return staging.stg_transactions(self.lake.transactions())

    @cached_property
    def stg_events(self) -> DataFrame:
        return staging.stg_events(self.lake.events())

    @cached_property
    def stg_listings_full(self) -> DataFrame:
        return staging.stg_listings_full(self.lake.extracts())

    # silver
    @cached_property
    def listings_current(self) -> DataFrame:
        return silver.listings_current(self.lake.listings())

    @cached_property
    def listing_price_history(self) -> DataFrame:
        return silver.listing_price_history(self.stg_listings)

    @cached_property
    def users(self) -> DataFrame:
        return silver.silver_users(self.stg_users)

    @cached_property
    def transactions(self) -> DataFrame:
        return silver.silver_transactions(self.stg_transactions)

    @cached_property
    def events(self) -> DataFrame:
        return silver.silver_events(self.stg_events)

    # gold
    @cached_property
    def dim_listings(self) -> DataFrame:
        return gold.dim_listings(self.listings_current)

    @cached_property
    def dim_users(self) -> DataFrame:
        return gold.dim_users(self.users, self.listings_current, self.transactions)

    @cached_property
    def fct_transactions(self) -> DataFrame:
        return gold.fct_transactions(self.transactions, self.listings_current)

    @cached_property
    def fct_events(self) -> DataFrame:
        return gold.fct_events(self.events, self.listings_current)

    # metric views
    @cached_property
    def sales(self):
        from bazaarlake.plans.views import sales_view

        return sales_view(lambda: gold.sales(self.transactions), lambda: self.dim_users, lambda: self.listings_current)

    @cached_property
    def listings(self):
        from bazaarlake.plans.views import listings_view

        return listings_view(lambda: self.dim_listings)

    @cached_property
    def engagement(self):
        from bazaarlake.plans.views import engagement_view

        return engagement_view(lambda: gold.engagement(self.events), lambda: self.listings_current)


# Names of the tables by layer, as they are published.
STAGING_TABLES = ["stg_users", "stg_listings", "stg_transactions", "stg_events", "stg_listings_full"]
SILVER_TABLES = {
    "users": "users",
    "transactions": "transactions",
    "events": "events",
    "listings_current": "listings_current",
    "listing_price_history": "listing_price_history",
}
GOLD_TABLES = ["dim_users", "dim_listings", "fct_transactions", "fct_events"]
