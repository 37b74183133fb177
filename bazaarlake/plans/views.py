"""The three metric views of the marketplace: sales, listings, engagement.

The sales and engagement views read either the stored facts, which hold the
listing's attributes, or bare sales and events with the current listings beside
them. In the second case the listings are joined only for queries that
ask for one of their attributes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlake.functions.expressions import elapsed_hours, percent, to_day
from bazaarlake.operators.metrics import Dimension, Join, Measure, MetricView

Frame = Callable[[], DataFrame]


def _listing_join(listings_current: Frame, *columns: str, **derived) -> Join:
    return Join("listing", listings_current, "listing_id", "listing_id", {c: c for c in columns}, derived)


def sales_view(sales: Frame, dim_users: Frame, listings_current: Frame | None = None) -> MetricView:
    """Sales: one source row per sale; the seller joins from dim_users.

    ``sales`` is the sales fact, or its own columns only if
    ``listings_current`` is given.
    """
    seller = Join(
        name="seller",
        frame=dim_users,
        left_on="seller_id",
        right_on="user_id",
        columns={"kyc_verified": "seller__kyc_verified"},
    )
    return MetricView(
        name="sales",
        source=sales,
        joins=[seller] if listings_current is None else [seller, _listing_join(
            lambda: listings_current().withColumnRenamed("created_at", "listed_at"), "category", "brand", "city", "listed_at",
            hours_to_sell=lambda: elapsed_hours("listed_at", "sold_at"),
        )],
        dimensions=[
            Dimension("sold_date", lambda: F.col("sold_date"), "UTC date of the sale"),
            Dimension("seller_kyc", lambda: F.col("seller__kyc_verified"),
                      "whether the seller is identity-verified", join="seller"),
            Dimension("category", lambda: F.col("category"), "listing category", join="listing"),
            Dimension("brand", lambda: F.col("brand"), "listing brand", join="listing"),
            Dimension("city", lambda: F.col("city"), "listing city (not the seller's)", join="listing"),
            Dimension("payment_method", lambda: F.col("payment_method")),
        ],
        measures=[
            Measure("gmv_eur", lambda: F.sum("amount_eur"), "gross merchandise value"),
            Measure("fee_revenue_eur", lambda: F.sum("fee_eur"), "platform fees"),
            Measure("sales_count", lambda: F.count(F.lit(1)), "number of sales"),
            Measure("avg_sale_price", lambda: F.avg("amount_eur")),
            Measure("avg_hours_to_sell", lambda: F.avg("hours_to_sell"), join="listing"),
            Measure("median_hours_to_sell", lambda: F.median("hours_to_sell"),
                    "exact median, interpolated; its buffer holds one count per "
                    "distinct whole hour, so it stays small at any volume", join="listing"),
        ],
    )


def listings_view(dim_listings: Frame) -> MetricView:
    """Listings: one source row per listing in its current state."""

    def sold():
        return F.count_if(F.col("status") == "sold")

    return MetricView(
        name="listings",
        source=dim_listings,
        dimensions=[
            Dimension("category", lambda: F.col("category")),
            Dimension("brand", lambda: F.col("brand")),
            Dimension("city", lambda: F.col("city")),
            Dimension("status", lambda: F.col("status")),
            Dimension("listed_date", lambda: to_day("created_at"), "UTC date of creation"),
        ],
        measures=[
            Measure("listing_count", lambda: F.count(F.lit(1))),
            Measure("active_listings", lambda: F.count_if(F.col("status") == "active")),
            Measure("sold_listings", sold),
            Measure("conversion_pct", lambda: percent(sold(), F.count(F.lit(1))),
                    "share sold; active, removed and unknown statuses count in the denominator"),
            Measure("avg_asking_price", lambda: F.avg("current_price_eur")),
            Measure("avg_hours_on_market", lambda: F.avg("hours_on_market")),
        ],
    )


def engagement_view(events: Frame, listings_current: Frame | None = None) -> MetricView:
    """Engagement: one source row per behaviour event.

    ``events`` is the events fact, or its own columns only if
    ``listings_current`` is given.
    """
    return MetricView(
        name="engagement",
        source=events,
        joins=[] if listings_current is None else [_listing_join(listings_current, "category", "city")],
        dimensions=[
            Dimension("event_date", lambda: F.col("event_date")),
            Dimension("event_type", lambda: F.col("event_type")),
            Dimension("category", lambda: F.col("category"), join="listing"),
            Dimension("city", lambda: F.col("city"), join="listing"),
        ],
        measures=[
            Measure("event_count", lambda: F.count(F.lit(1))),
            Measure("unique_users", lambda: F.count_distinct("user_id")),
            Measure("unique_listings", lambda: F.count_distinct("listing_id"),
                    "listings with any event, not only views"),
            Measure("bids", lambda: F.count_if(F.col("event_type") == "bid")),
            Measure("messages", lambda: F.count_if(F.col("event_type") == "message")),
        ],
    )
