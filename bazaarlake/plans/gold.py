"""Gold: the star schema (two dimensions, two facts).

Facts keep every silver row: the listing join is a left join, so sales and
events of unknown listings stay with null attributes. No side is broadcast
by hint, since listings and users grow with the data; adaptive execution
converts a join to broadcast at run time when a side turns out small, and
splits skewed join partitions (a dealer account or a scraper can own a large
share of one key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlake.functions.expressions import elapsed_hours, status_flag, to_day
from bazaarlake.plans.silver import (
    LISTINGS_CURRENT_SQL,
    SILVER_EVENTS_SQL,
    SILVER_TRANSACTIONS_SQL,
    SILVER_USERS_SQL,
)


def dim_listings(listings_current: DataFrame) -> DataFrame:
    """Current listing state, price renamed, with whole hours on market
    (creation to the last change of any kind) and an exact sold flag."""
    return listings_current.select(
        "listing_id", "seller_id", "title", "category", "subcategory", "brand",
        "condition",
        F.col("price_eur").alias("current_price_eur"),
        "city", "status", "created_at", "updated_at",
        elapsed_hours("created_at", "updated_at").alias("hours_on_market"),
        status_flag("status", "sold").alias("is_sold"),
    )


def dim_users(
    silver_users: DataFrame, listings_current: DataFrame, silver_transactions: DataFrame
) -> DataFrame:
    """Users with lifetime listing and sale counts as seller.

    Each side is aggregated per seller before joining, instead of joining
    listings and sales per seller and undoing the fan-out with distinct
    counts. Both inputs are unique on their own keys (one row per listing,
    one per transaction), so a row count per seller equals the distinct
    count, with partial aggregation before the shuffle.
    """
    listings = listings_current.groupBy(F.col("seller_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("lifetime_listings")
    )
    sales = silver_transactions.groupBy(F.col("seller_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("lifetime_sales")
    )
    return (
        silver_users.join(listings, "user_id", "left")
        .join(sales, "user_id", "left")
        .select(
            "user_id", "username", "city", "province", "kyc_verified",
            F.col("created_at").alias("registered_at"),
            F.coalesce("lifetime_listings", F.lit(0)).alias("lifetime_listings"),
            F.coalesce("lifetime_sales", F.lit(0)).alias("lifetime_sales"),
        )
    )


def sales(silver_transactions: DataFrame) -> DataFrame:
    """The columns of the sales fact that need no listing."""
    return silver_transactions.select(
        "transaction_id", "listing_id", "seller_id", "buyer_id", "amount_eur", "fee_eur", "payment_method",
        F.col("created_at").alias("sold_at"), to_day("created_at").alias("sold_date"),
    )


def engagement(silver_events: DataFrame) -> DataFrame:
    """The columns of the events fact that need no listing."""
    return silver_events.withColumn("event_date", to_day("occurred_at"))


def fct_transactions(silver_transactions: DataFrame, listings_current: DataFrame) -> DataFrame:
    """Each sale with the current listing's attributes, sale date and whole
    hours from listing creation to sale."""
    listing = listings_current.select(
        "listing_id", "category", "subcategory", "brand", "city",
        F.col("created_at").alias("listed_at"),
    )
    own = sales(silver_transactions)
    return own.join(listing, "listing_id", "left").select(
        *own.columns, "category", "subcategory", "brand", "city",
        elapsed_hours("listed_at", "sold_at").alias("hours_to_sell"),
    )


def fct_events(silver_events: DataFrame, listings_current: DataFrame) -> DataFrame:
    """Each event with its UTC date and the current listing's category,
    brand and city."""
    listing = listings_current.select("listing_id", "category", "brand", "city")
    own = engagement(silver_events)
    return own.join(listing, "listing_id", "left").select(*own.columns, "category", "brand", "city")


DIM_LISTINGS_SQL = "select * from dim_listings"

# The plain form with its fan-out and distinct counts.
DIM_USERS_SQL = "select * from dim_users"

FCT_TRANSACTIONS_SQL = "select * from fct_transactions"

FCT_EVENTS_SQL = "select * from fct_events"
