"""Declared schemas of the five feeds, as they arrive on the wire.

Times are ISO-8601 UTC text and money is a double on the wire; staging types
them. Bronze tables carry the wire columns plus the loader's ``_load_id``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()

USER_FIELDS = [
    T.StructField("user_id", S),
    T.StructField("username", S),
    T.StructField("city", S),
    T.StructField("province", S),
    T.StructField("kyc_verified", T.BooleanType()),
    T.StructField("created_at", S),
    T.StructField("updated_at", S),
]

LISTING_FIELDS = [
    T.StructField("listing_id", S),
    T.StructField("seller_id", S),
    T.StructField("title", S),
    T.StructField("category", S),
    T.StructField("subcategory", S),
    T.StructField("brand", S),
    T.StructField("condition", S),
    T.StructField("price_eur", D),
    T.StructField("city", S),
    T.StructField("status", S),
    T.StructField("created_at", S),
    T.StructField("updated_at", S),
]

TRANSACTION_FIELDS = [
    T.StructField("transaction_id", S),
    T.StructField("listing_id", S),
    T.StructField("seller_id", S),
    T.StructField("buyer_id", S),
    T.StructField("amount_eur", D),
    T.StructField("fee_eur", D),
    T.StructField("payment_method", S),
    T.StructField("created_at", S),
    T.StructField("updated_at", S),
]

EVENT_FIELDS = [
    T.StructField("event_id", S),
    T.StructField("event_type", S),
    T.StructField("listing_id", S),
    T.StructField("user_id", S),
    T.StructField("session_id", S),
    T.StructField("occurred_at", S),
]

LOAD_ID = T.StructField("_load_id", T.LongType())

WIRE_FIELDS = {
    "users": USER_FIELDS,
    "listings": LISTING_FIELDS,
    "transactions": TRANSACTION_FIELDS,
    "events": EVENT_FIELDS,
}

# Key and cursor column of each feed: the cursor is what incremental loads
# and the source's pagination order by.
FEED_KEYS = {
    "users": ("user_id", "updated_at"),
    "listings": ("listing_id", "updated_at"),
    "transactions": ("transaction_id", "updated_at"),
    "events": ("event_id", "occurred_at"),
}


def wire_schema(feed: str) -> T.StructType:
    """Item schema of a feed as the API serves it."""
    return T.StructType(list(WIRE_FIELDS[feed]))


def bronze_schema(feed: str) -> T.StructType:
    """Bronze table schema: the wire columns plus ``_load_id``."""
    return T.StructType(list(WIRE_FIELDS[feed]) + [LOAD_ID])


def envelope_schema(feed: str) -> T.StructType:
    """One API page: ``{items: [...], next_cursor, has_more}``."""
    return T.StructType(
        [
            T.StructField("items", T.ArrayType(wire_schema(feed))),
            T.StructField("next_cursor", S),
            T.StructField("has_more", T.BooleanType()),
        ]
    )


PAGES_SCHEMA = T.StructType(
    [
        T.StructField("feed", S),
        T.StructField("load_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("request_cursor", S),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", S),
    ]
)

# The 12 typed listing columns shared by stg_listings, listings_current,
# the full extract and the snapshot history.
LISTING_COLUMNS = [f.name for f in LISTING_FIELDS]
