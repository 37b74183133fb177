"""What the published tables and columns mean, and the data dictionary read back from the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# What one row of each relation stands for.
TABLES = {
    "stg_users": "One row per user, typed, with the load that delivered it.",
    "stg_listings": "One row per version of a listing seen in the change feed, typed.",
    "stg_transactions": "One row per sale, typed, from the latest load that delivered it.",
    "stg_events": "One row per behaviour event, typed, from the latest load that delivered it.",
    "stg_listings_full": "One row per listing in the newest full extract of active listings.",
    "users": "One row per user with the current profile.",
    "transactions": "One row per sale, each counted once however often it was delivered.",
    "events": "One row per view, favorite, message or bid on a listing.",
    "listings_current": "One row per listing ever offered, in its latest known state, sold and removed ones included.",
    "listing_price_history": "One row per version of a listing, with the time during which it was valid.",
    "listings_scd2": "One row per version of a listing seen in the full extracts, with the time during which it was valid.",
    "dim_users": "One row per user, with the number of listings and sales as seller so far.",
    "dim_listings": "One row per listing ever offered, in its latest known state, with time on the market.",
    "fct_transactions": "One row per sale, with the current attributes of the listing sold.",
    "fct_events": "One row per behaviour event, with the current attributes of the listing concerned.",
}

# Columns mean the same wherever they appear, but for those in PARTICULAR.
COLUMNS = {
    "user_id": "Identifies the user: u and seven digits.",
    "username": "Name that the user chose, as typed.",
    "city": "City where the item is offered; empty if not given.",
    "province": "Province of the user's home; empty if not given.",
    "kyc_verified": "Whether the user's identity was verified; empty if unknown.",
    "created_at": "When the listing was first offered (UTC).",
    "updated_at": "When this version of the listing began (UTC).",
    "transaction_id": "Identifies the sale: t and eight digits.",
    "listing_id": "Identifies the listing: l and eight digits.",
    "seller_id": "The user who offers the item.",
    "buyer_id": "The user who bought the item; empty if unknown.",
    "amount_eur": "Price paid, in euros.",
    "fee_eur": "Platform fee charged on the sale, in euros.",
    "payment_method": "How the buyer paid: card, wallet, bank_transfer or cash_on_pickup.",
    "event_id": "Identifies the event: e, eight digits and a number.",
    "event_type": "What the user did: view, favorite, message or bid.",
    "session_id": "The user's visit: all events of one user in one clock hour (UTC).",
    "occurred_at": "When the event happened (UTC).",
    "title": "Headline of the listing as the seller wrote it.",
    "category": "Main category of the item.",
    "subcategory": "Category within the main one.",
    "brand": "Brand of the item; empty if not given.",
    "condition": "State of the item according to the seller, such as new or used.",
    "price_eur": "Asking price, in euros.",
    "status": "Whether the listing is active, sold or removed.",
    "valid_from": "When this version of the listing became valid (UTC).",
    "valid_to": "When the next version replaced this one (UTC); empty while it is valid.",
    "registered_at": "When the user opened the account (UTC).",
    "lifetime_listings": "Number of listings that the user ever offered.",
    "lifetime_sales": "Number of sales that the user made as seller.",
    "current_price_eur": "Latest asking price, in euros.",
    "hours_on_market": "Whole hours from the first offer to the last change of the listing.",
    "is_sold": "Whether the listing ended in a sale.",
    "sold_at": "When the sale took place (UTC).",
    "sold_date": "Day of the sale (UTC).",
    "hours_to_sell": "Whole hours from the first offer to the sale; empty if the listing is unknown.",
    "event_date": "Day of the event (UTC).",
    "_load_id": "Hourly load that delivered the row, as yyyymmddhh.",
}
PARTICULAR = {
    **{(t, "city"): "City where the user lives; empty if not given." for t in ("stg_users", "users", "dim_users")},
    **{(t, "created_at"): "When the user opened the account (UTC)." for t in ("stg_users", "users")},
    **{(t, "created_at"): "When the sale took place (UTC)." for t in ("stg_transactions", "transactions")},
    **{(t, "user_id"): "The user who acted; empty if not signed in." for t in ("stg_events", "events", "fct_events")},
    ("stg_users", "updated_at"): "When the user's profile last changed (UTC).",
}


def column_descriptions(table: str, columns: list[str]) -> dict[str, str]:
    return {c: PARTICULAR.get((table, c), COLUMNS[c]) for c in columns}


def data_dictionary(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per column of the named tables and views: its place, type, filled rows and descriptions as the catalog has them."""
    parts = []
    for name in names:
        table = spark.table(name)
        about = spark.catalog.getTable(name).description
        columns = [
            F.struct(
                F.lit(i).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                F.count(f"`{f.name}`").alias("filled_rows"), F.lit(about).alias("table_description"),
                F.lit(f.metadata.get("comment")).alias("column_description"),
            )
            for i, f in enumerate(table.schema.fields, 1)
        ]
        parts.append(table.agg(F.array(*columns).alias("c")).select(F.lit(name).alias("table_name"), F.inline("c")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
