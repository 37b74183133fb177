"""Staging: type the bronze feeds and drop redelivered copies.

Typing is the same everywhere: ISO text to UTC timestamps (bad text is an
error), wire doubles to ``decimal(10,2)`` money, text kept exactly as
delivered. Which copy wins differs per feed:

* listings keep every distinct version ``(listing_id, updated_at)``, taking
  the copy of the latest load;
* users keep only the newest version, so a stale version loaded late never
  wins;
* transactions and events keep the copy of the latest load. Few of their rows are
  copies, so they are shuffled first and sorted afterwards, in parts of bounded size:
  sorting them in the scan as well would hold a whole input split in memory to drop
  hardly any row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlake.functions.expressions import parse_timestamp, to_money
from bazaarlake.operators.latest import latest_per_key
from bazaarlake.schemas import LISTING_COLUMNS


def typed_listings(bronze: DataFrame) -> DataFrame:
    """The 12 listing columns typed, plus ``_load_id`` when present."""
    cols = [
        to_money("price_eur").alias("price_eur") if c == "price_eur"
        else parse_timestamp(c).alias(c) if c in ("created_at", "updated_at")
        else F.col(c)
        for c in LISTING_COLUMNS
    ]
    if "_load_id" in bronze.columns:
        cols.append(F.col("_load_id"))
    return bronze.select(*cols)


def typed_users(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        "user_id", "username", "city", "province", "kyc_verified",
        parse_timestamp("created_at").alias("created_at"),
        parse_timestamp("updated_at").alias("updated_at"),
        "_load_id",
    )


def typed_transactions(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        "transaction_id", "listing_id", "seller_id", "buyer_id",
        to_money("amount_eur").alias("amount_eur"),
        to_money("fee_eur").alias("fee_eur"),
        "payment_method",
        parse_timestamp("created_at").alias("created_at"),
        "_load_id",
    )


def typed_events(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        "event_id", "event_type", "listing_id", "user_id", "session_id",
        parse_timestamp("occurred_at").alias("occurred_at"),
        "_load_id",
    )


def stg_listings(bronze_listings: DataFrame) -> DataFrame:
    """Every distinct listing version, the copy of its latest load.

    Hash-partitioning on ``listing_id`` alone satisfies the window's
    ``(listing_id, updated_at)`` clustering, so later windows per listing
    (price history, current state) reuse this one shuffle.
    """
    typed = typed_listings(bronze_listings).repartition("listing_id")
    return latest_per_key(typed, ["listing_id", "updated_at"], ["_load_id"])


def stg_users(bronze_users: DataFrame) -> DataFrame:
    """Newest version per user; among equal versions the latest load."""
    return latest_per_key(typed_users(bronze_users), ["user_id"], ["updated_at", "_load_id"])


def stg_transactions(bronze_transactions: DataFrame) -> DataFrame:
    """One row per transaction, from its latest load; ``updated_at`` dropped."""
    typed = typed_transactions(bronze_transactions).repartition("transaction_id")
    return latest_per_key(typed, ["transaction_id"], ["_load_id"])


def stg_events(bronze_events: DataFrame) -> DataFrame:
    """One row per event, from its latest load."""
    return latest_per_key(typed_events(bronze_events).repartition("event_id"), ["event_id"], ["_load_id"])


def latest_extract(extracts: DataFrame) -> DataFrame:
    """Rows of the newest extract (largest ``_load_id``), repeats kept."""
    newest = extracts.agg(F.max("_load_id").alias("_load_id"))
    return extracts.join(newest, "_load_id", "left_semi")


def stg_listings_full(extracts: DataFrame) -> DataFrame:
    """The latest full extract typed; no deduplication, no load id."""
    return typed_listings(latest_extract(extracts)).drop("_load_id")


# DuckDB over the bronze tables, in the plain form, as a cross-check.
TYPED_LISTINGS_SQL = """
select listing_id, seller_id, title, category, subcategory, brand, condition,
       cast(price_eur as decimal(10,2)) as price_eur, city, status,
       cast(created_at as timestamp) as created_at,
       cast(updated_at as timestamp) as updated_at, _load_id
from bronze_listings
"""

STG_LISTINGS_SQL = "select * from stg_listings"

STG_USERS_SQL = "select * from stg_users"

STG_TRANSACTIONS_SQL = "select * from stg_transactions"

STG_EVENTS_SQL = "select * from stg_events"

STG_LISTINGS_FULL_SQL = "select * from stg_listings_full"
