"""Silver: current state and derived history, without load bookkeeping."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlake.operators.latest import latest_per_key
from bazaarlake.plans.staging import (
    STG_EVENTS_SQL,
    STG_LISTINGS_SQL,
    STG_TRANSACTIONS_SQL,
    STG_USERS_SQL,
    typed_listings,
)
from bazaarlake.schemas import LISTING_COLUMNS


def listings_current(bronze_listings: DataFrame) -> DataFrame:
    """Latest known state of every listing ever seen: the version with the
    largest ``updated_at``, then the largest load id.

    Applied straight to typed bronze: taking the latest load per version
    first and then the latest version gives the same row, so one window (one
    shuffle) does both.
    """
    typed = typed_listings(bronze_listings)
    return latest_per_key(typed, ["listing_id"], ["updated_at", "_load_id"]).select(
        *LISTING_COLUMNS
    )


def listing_price_history(stg_listings: DataFrame) -> DataFrame:
    """Validity interval of every observed version: from its ``updated_at``
    to the next version's, open for the last one.

    ``stg_listings`` is hash-partitioned on ``listing_id``, so this window
    adds no shuffle.
    """
    w = Window.partitionBy("listing_id").orderBy("updated_at")
    return stg_listings.select(
        "listing_id",
        "price_eur",
        "status",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"),
    )


def silver_users(stg_users: DataFrame) -> DataFrame:
    return stg_users.drop("_load_id", "updated_at")


def silver_transactions(stg_transactions: DataFrame) -> DataFrame:
    return stg_transactions.drop("_load_id")


def silver_events(stg_events: DataFrame) -> DataFrame:
    return stg_events.drop("_load_id")


LISTINGS_CURRENT_SQL = "select * from listings_current"

LISTING_PRICE_HISTORY_SQL = "select * from listing_price_history"

SILVER_USERS_SQL = "select * from silver_users"

SILVER_TRANSACTIONS_SQL = "select * from silver_transactions"

SILVER_EVENTS_SQL = "select * from silver_events"
