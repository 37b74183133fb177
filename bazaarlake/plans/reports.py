"""Analytics reports over silver and gold: sellers, buyers, prices, sessions
and engagement.

Rankings use ``orderBy().limit()``, which Spark runs as a distributed top-k
(``TakeOrderedAndProject``); the rank is numbered on the k rows that remain.
Per-key aggregates use partial aggregation, so hot keys (a dealer account,
a scraper) are combined map-side before the shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlake.functions.expressions import hour_start, hourly_session_id, percent, to_day
from bazaarlake.plans.gold import DIM_LISTINGS_SQL, DIM_USERS_SQL, FCT_EVENTS_SQL, FCT_TRANSACTIONS_SQL
from bazaarlake.plans.model import Model
from bazaarlake.plans.silver import LISTING_PRICE_HISTORY_SQL, LISTINGS_CURRENT_SQL, SILVER_EVENTS_SQL, SILVER_TRANSACTIONS_SQL
from bazaarlake.plans.staging import STG_LISTINGS_SQL


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """Top ``k`` rows under ``order`` with a 1-based ``rank`` column. The
    window runs over the k rows left after the distributed top-k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def seller_scorecard(m: Model) -> DataFrame:
    """Per seller (known or not): listings, sales, conversion, GMV and median
    hours to sell. Both sides are aggregated per seller before the join."""
    listings = m.dim_listings.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("status") == "sold").alias("sold_listings"),
    )
    sales = m.fct_transactions.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("amount_eur").alias("gmv_eur"),
        F.median("hours_to_sell").alias("median_hours_to_sell"),
    )
    kyc = m.users.select(F.col("user_id").alias("seller_id"), "kyc_verified")
    n = F.coalesce("listings", F.lit(0))
    return (
        listings.join(sales, "seller_id", "full")
        .join(kyc, "seller_id", "left")
        .select(
            "seller_id", "kyc_verified",
            n.alias("listings"),
            F.coalesce("sold_listings", F.lit(0)).alias("sold_listings"),
            percent(F.coalesce("sold_listings", F.lit(0)), n).alias("conversion_pct"),
            F.coalesce("sales", F.lit(0)).alias("sales"),
            "gmv_eur", "median_hours_to_sell",
        )
    )


def gmv_by_day_category(m: Model) -> DataFrame:
    return m.sales.query(["sold_date", "category"], ["gmv_eur", "sales_count", "fee_revenue_eur"])


def rolling_7day_gmv(m: Model) -> DataFrame:
    """Daily GMV and sales with a trailing seven-day sum, every calendar day
    from the first to the last sale date.

    Sales are aggregated per day first; the calendar and the moving window
    then run over one row per day, which is small whatever the sales volume.
    """
    daily = m.transactions.groupBy(to_day("created_at").alias("day")).agg(
        F.sum("amount_eur").alias("gmv"), F.count(F.lit(1)).alias("n")
    )
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    zero = F.lit(Decimal("0.00")).cast("decimal(20,2)")
    filled = calendar.join(daily, "day", "left").select(
        "day",
        F.coalesce("gmv", zero).alias("gmv_eur"),
        F.coalesce("n", F.lit(0)).alias("sales_count"),
    )
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return filled.select(
        "day", "gmv_eur", "sales_count",
        F.sum("gmv_eur").over(w).cast("decimal(20,2)").alias("gmv_7d_eur"),
        F.sum("sales_count").over(w).alias("sales_7d"),
    )


def price_drop_effect(m: Model) -> DataFrame:
    """Conversion by number of observed price drops per listing.

    One pass over the listing versions (already partitioned by listing):
    consecutive pairs give the drops, the last version gives the final
    status, which is the status of ``listings_current``.
    """
    w = Window.partitionBy("listing_id").orderBy("updated_at")
    prev = F.lag("price_eur").over(w)
    versions = m.stg_listings.select(
        "listing_id", "updated_at", "status",
        (F.col("price_eur") < prev).alias("dropped"),
    )
    per_listing = versions.groupBy("listing_id").agg(
        F.count_if("dropped").alias("price_drops"),
        F.max_by("status", "updated_at").alias("status"),
    )
    return per_listing.groupBy("price_drops").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("status") == "sold").alias("sold_listings"),
    ).withColumn("conversion_pct", percent("sold_listings", "listings"))


def listing_engagement_funnel(m: Model) -> DataFrame:
    """Per listing, events received by type and distinct users, next to its
    outcome. Events are counted per listing before the join; events of
    unknown listings fall out of the left join from the listings."""
    counts = m.events.groupBy("listing_id").agg(
        F.count_if(F.col("event_type") == "view").alias("views"),
        F.count_if(F.col("event_type") == "favorite").alias("favorites"),
        F.count_if(F.col("event_type") == "message").alias("messages"),
        F.count_if(F.col("event_type") == "bid").alias("bids"),
        F.count_distinct("user_id").alias("unique_users"),
    )
    out = m.dim_listings.select("listing_id", "category", "is_sold").join(counts, "listing_id", "left")
    return out.select(
        "listing_id", "category", "is_sold",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ["views", "favorites", "messages", "bids", "unique_users"]],
    )


def top_sellers_by_gmv(m: Model, k: int = 10) -> DataFrame:
    per_seller = m.transactions.filter(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(
        F.sum("amount_eur").alias("gmv_eur"), F.count(F.lit(1)).alias("sales")
    )
    top = _ranked(per_seller, [F.col("gmv_eur").desc_nulls_last(), F.col("seller_id").asc()], k)
    return top.select("rank", "seller_id", "gmv_eur", "sales")


def _views(m: Model) -> DataFrame:
    return m.events.filter(F.col("event_type") == "view")


def top_viewed_listings(m: Model, k: int = 20) -> DataFrame:
    per_listing = _views(m).groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("viewers")
    )
    top = _ranked(per_listing, [F.col("views").desc(), F.col("listing_id").asc()], k)
    return top.select("rank", "listing_id", "views", "viewers")


def approx_top_viewed_listings(m: Model, k: int = 20) -> DataFrame:
    """Heavy hitters among viewed listings. The per-listing counts are
    combined map-side, so they are exact at the cost of one shuffle of
    (listing, partial count) pairs; exact counts meet any error bound."""
    per_listing = _views(m).groupBy("listing_id").agg(F.count(F.lit(1)).alias("views_approx"))
    return per_listing.orderBy(F.col("views_approx").desc(), "listing_id").limit(k)


def repeat_buyers(m: Model) -> DataFrame:
    per_buyer = m.transactions.filter(F.col("buyer_id").isNotNull()).groupBy("buyer_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("seller_id").alias("sellers"),
        F.sum("amount_eur").alias("spend_eur"),
        F.min("created_at").alias("first_purchase"),
        F.max("created_at").alias("last_purchase"),
    )
    return per_buyer.filter(F.col("purchases") >= 2)


def hourly_sessions(m: Model) -> DataFrame:
    """Sessions as a user plus the UTC clock hour of the event."""
    ev = m.events.filter(F.col("user_id").isNotNull())
    return ev.groupBy("user_id", hour_start("occurred_at").alias("session_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("listing_id").alias("listings"),
    ).select(
        hourly_session_id("user_id", "session_start").alias("session_id"),
        "user_id", "session_start", "events", "listings",
    )


def session_summary(m: Model) -> DataFrame:
    ev = m.events.filter(F.col("user_id").isNotNull())
    sessions = ev.groupBy("user_id", hour_start("occurred_at").alias("session_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.max(F.col("event_type") == "bid").alias("has_bid"),
    )
    return sessions.groupBy(to_day("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.sum("events").alias("events"),
        F.count_if("has_bid").alias("bid_sessions"),
    ).withColumn("avg_events_per_session", F.col("events") / F.col("sessions"))


def conversion_by_city_brand(m: Model) -> DataFrame:
    return m.listings.query(
        ["city", "brand"], ["listing_count", "sold_listings", "conversion_pct", "avg_asking_price"]
    )


def scraper_traffic_share(m: Model, k: int = 10) -> DataFrame:
    """The accounts with most events and their share of all events with a
    known user; a scraper shows as many views over many listings and hours.
    The total is a one-row aggregate joined to the k ranked rows."""
    ev = m.events.filter(F.col("user_id").isNotNull())
    per_user = ev.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "view").alias("views"),
        F.count_distinct("listing_id").alias("listings"),
        F.count_distinct(hour_start("occurred_at")).alias("active_hours"),
    )
    top = _ranked(per_user, [F.col("events").desc(), F.col("user_id").asc()], k)
    total = ev.agg(F.count(F.lit(1)).alias("total"))
    return top.crossJoin(total).select(
        "rank", "user_id", "events", "views", "listings", "active_hours",
        percent("events", "total").alias("share_pct"),
    )


def approx_unique_users_by_day(m: Model, lg_k: int = 14) -> DataFrame:
    """Distinct active users per day and event type from HLL sketches: one
    fixed-size, mergeable sketch per group (about 0.8% standard error at
    the default size) instead of a shuffle of distinct (group, user) pairs."""
    ev = m.events.filter(F.col("user_id").isNotNull())
    return ev.groupBy(to_day("occurred_at").alias("event_date"), "event_type").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("users_approx")
    )


def approx_median_hours_to_sell(m: Model, accuracy: int = 10000) -> DataFrame:
    """Median hours to sell per category from a quantile sketch (rank error
    about 1/accuracy of the group size), with the exact sale count."""
    f = m.fct_transactions.filter(F.col("hours_to_sell").isNotNull())
    return f.groupBy("category").agg(
        F.count(F.lit(1)).alias("sales"),
        F.percentile_approx("hours_to_sell", 0.5, accuracy).cast("bigint").alias("median_hours_approx"),
    )


def sample_listings_by_category(m: Model, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each listing kept independently with probability ``fraction``, which
    samples every category (null included) at that rate.

    The draw is a hash of the seed and the listing id rather than
    ``rand()``, so it does not depend on partitioning or row order: the
    same seed and input give the same rows, also when a lost partition is
    recomputed.
    """
    u = F.xxhash64(F.lit(seed), F.col("listing_id")).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return m.dim_listings.filter(u < F.lit(fraction)).select(
        "listing_id", "category", "status", "current_price_eur"
    )


SELLER_SCORECARD_SQL = f"""
with d as ({DIM_LISTINGS_SQL}), f as ({FCT_TRANSACTIONS_SQL}),
     u as (select user_id, kyc_verified from ({DIM_USERS_SQL}) x),
     s as (select seller_id from d union select seller_id from f)
select s.seller_id, u.kyc_verified,
       (select count(*) from d where d.seller_id = s.seller_id) as listings,
       (select count(*) from d where d.seller_id = s.seller_id and d.status = 'sold') as sold_listings,
       100.0 * (select count(*) from d where d.seller_id = s.seller_id and d.status = 'sold')
         / nullif((select count(*) from d where d.seller_id = s.seller_id), 0) as conversion_pct,
       (select count(*) from f where f.seller_id = s.seller_id) as sales,
       (select sum(amount_eur) from f where f.seller_id = s.seller_id) as gmv_eur,
       (select quantile_cont(hours_to_sell, 0.5) from f where f.seller_id = s.seller_id) as median_hours_to_sell
from s left join u on u.user_id = s.seller_id
"""

GMV_BY_DAY_CATEGORY_SQL = f"""
select sold_date, category, sum(amount_eur) as gmv_eur, count(*) as sales_count,
       sum(fee_eur) as fee_revenue_eur
from ({FCT_TRANSACTIONS_SQL}) f group by all
"""

ROLLING_7DAY_GMV_SQL = f"""
with t as ({SILVER_TRANSACTIONS_SQL}),
d as (select cast(created_at as date) as day, sum(amount_eur) as gmv, count(*) as n from t group by 1),
c as (select cast(unnest(generate_series(min(day), max(day), interval 1 day)) as date) as day from d),
f as (select c.day, coalesce(d.gmv, 0)::decimal(20,2) as gmv_eur, coalesce(d.n, 0) as sales_count
      from c left join d using (day))
select a.day, a.gmv_eur, a.sales_count,
       (select sum(b.gmv_eur) from f b where b.day between a.day - 6 and a.day)::decimal(20,2) as gmv_7d_eur,
       (select sum(b.sales_count) from f b where b.day between a.day - 6 and a.day)::bigint as sales_7d
from f a
"""

PRICE_DROP_EFFECT_SQL = f"""
with h as ({LISTING_PRICE_HISTORY_SQL}),
p as (select listing_id, price_eur < lag(price_eur) over (partition by listing_id order by valid_from) as dropped from h),
n as (select listing_id, count(*) filter (where dropped) as price_drops from p group by 1),
l as ({LISTINGS_CURRENT_SQL})
select n.price_drops, count(*) as listings,
       count(*) filter (where l.status = 'sold') as sold_listings,
       100.0 * count(*) filter (where l.status = 'sold') / count(*) as conversion_pct
from n join l using (listing_id) group by 1
"""

LISTING_ENGAGEMENT_FUNNEL_SQL = f"""
with d as ({DIM_LISTINGS_SQL}), e as ({FCT_EVENTS_SQL})
select d.listing_id, d.category, d.is_sold,
       count(e.event_id) filter (where e.event_type = 'view') as views,
       count(e.event_id) filter (where e.event_type = 'favorite') as favorites,
       count(e.event_id) filter (where e.event_type = 'message') as messages,
       count(e.event_id) filter (where e.event_type = 'bid') as bids,
       count(distinct e.user_id) as unique_users
from d left join e on e.listing_id = d.listing_id
group by d.listing_id, d.category, d.is_sold
"""

TOP_SELLERS_BY_GMV_SQL = f"""
with s as (select seller_id, sum(amount_eur) as gmv_eur, count(*) as sales
           from ({SILVER_TRANSACTIONS_SQL}) t where seller_id is not null group by 1)
select cast(row_number() over (order by gmv_eur desc nulls last, seller_id) as integer) as rank,
       seller_id, gmv_eur, sales
from s order by rank limit 10
"""

TOP_VIEWED_LISTINGS_SQL = f"""
with v as (select listing_id, count(*) as views, count(distinct user_id) as viewers
           from ({SILVER_EVENTS_SQL}) e where event_type = 'view' group by 1)
select cast(row_number() over (order by views desc, listing_id) as integer) as rank,
       listing_id, views, viewers
from v order by rank limit 20
"""

REPEAT_BUYERS_SQL = f"""
select buyer_id, count(*) as purchases, count(distinct seller_id) as sellers,
       sum(amount_eur) as spend_eur, min(created_at) as first_purchase, max(created_at) as last_purchase
from ({SILVER_TRANSACTIONS_SQL}) t where buyer_id is not null
group by 1 having count(*) >= 2
"""

HOURLY_SESSIONS_SQL = f"""
select 's' || substr(user_id, 2) || '-' || strftime(date_trunc('hour', occurred_at), '%Y%m%d%H') as session_id,
       user_id, date_trunc('hour', occurred_at) as session_start,
       count(*) as events, count(distinct listing_id) as listings
from ({SILVER_EVENTS_SQL}) e where user_id is not null
group by user_id, date_trunc('hour', occurred_at)
"""

SESSION_SUMMARY_SQL = f"""
with s as (select user_id, date_trunc('hour', occurred_at) as session_start, count(*) as events,
                  bool_or(event_type = 'bid') as has_bid
           from ({SILVER_EVENTS_SQL}) e where user_id is not null group by 1, 2)
select cast(session_start as date) as day, count(*) as sessions, count(distinct user_id) as users,
       sum(events)::bigint as events, count(*) filter (where has_bid) as bid_sessions,
       sum(events) / count(*) as avg_events_per_session
from s group by 1
"""

CONVERSION_BY_CITY_BRAND_SQL = f"""
select city, brand, count(*) as listing_count,
       count(*) filter (where status = 'sold') as sold_listings,
       100.0 * count(*) filter (where status = 'sold') / count(*) as conversion_pct,
       cast(avg(current_price_eur) as decimal(14,6)) as avg_asking_price
from ({DIM_LISTINGS_SQL}) d group by all
"""

SCRAPER_TRAFFIC_SHARE_SQL = f"""
with e as (select * from ({SILVER_EVENTS_SQL}) x where user_id is not null),
u as (select user_id, count(*) as events, count(*) filter (where event_type = 'view') as views,
             count(distinct listing_id) as listings,
             count(distinct date_trunc('hour', occurred_at)) as active_hours
      from e group by 1)
select cast(row_number() over (order by events desc, user_id) as integer) as rank,
       user_id, events, views, listings, active_hours,
       100.0 * events / (select count(*) from e) as share_pct
from u order by rank limit 10
"""


def daily_active_listings(m: Model) -> DataFrame:
    """Listings active at the end of each calendar day (their state as of
    the following midnight is exactly 'active'), every day from the first
    to the last listing change.

    Each active validity interval adds +1 on its first day and -1 on the
    day after its last; the deltas are summed per day (map-side first) and a
    running sum over one row per day gives the level. The work grows with
    the number of versions, not with listings times days.
    """
    h = m.listing_price_history
    day_of = to_day("valid_from")
    bounds = h.agg(F.min(day_of).alias("lo"), F.max(day_of).alias("hi"))
    act = h.filter(F.col("status") == "active").crossJoin(bounds)

    def at_midnight(c):
        return F.col(c) == F.date_trunc("day", F.col(c))

    first = F.when(at_midnight("valid_from"), F.date_sub(to_day("valid_from"), 1)).otherwise(to_day("valid_from"))
    last = F.when(F.col("valid_to").isNull(), F.col("hi")).when(
        at_midnight("valid_to"), F.date_sub(to_day("valid_to"), 2)
    ).otherwise(F.date_sub(to_day("valid_to"), 1))
    spans = act.select(F.greatest(first, F.col("lo")).alias("d0"), F.least(last, F.col("hi")).alias("d1"), "hi")
    spans = spans.filter(F.col("d0") <= F.col("d1"))
    deltas = spans.select(F.col("d0").alias("day"), F.lit(1).alias("delta")).unionByName(
        spans.filter(F.col("d1") < F.col("hi")).select(F.date_add("d1", 1).alias("day"), F.lit(-1).alias("delta"))
    ).groupBy("day").agg(F.sum("delta").alias("delta"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(deltas, "day", "left").select(
        "day", F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("bigint").alias("active_listings")
    )


DAILY_ACTIVE_LISTINGS_SQL = f"""
with v as ({STG_LISTINGS_SQL}),
cal as (select cast(unnest(generate_series(min(cast(updated_at as date)), max(cast(updated_at as date)),
                                            interval 1 day)) as date) as day from v),
s as (select c.day, v.listing_id, v.status from cal c join v on v.updated_at <= c.day + interval 1 day
      qualify row_number() over (partition by c.day, v.listing_id order by v.updated_at desc, v._load_id desc) = 1)
select cal.day, count(s.listing_id) filter (where s.status = 'active') as active_listings
from cal left join s on s.day = cal.day group by cal.day
"""


# Asking-price bands in euro: lower bounds, each band running to the next.
PRICE_BAND_BOUNDS = [0, 10, 25, 50, 100, 250]


def price_band(price) -> Column:
    """Band label of an asking price, such as '25-50' or '250+'; null for a
    null price."""
    c = F.col(price) if isinstance(price, str) else price
    expr = F.lit(None).cast("string")
    bounds = PRICE_BAND_BOUNDS
    for lo, hi in reversed(list(zip(bounds, bounds[1:] + [None]))):
        label = f"{lo}+" if hi is None else f"{lo}-{hi}"
        expr = F.when(c >= F.lit(lo), F.lit(label)).otherwise(expr) if hi is None else F.when(
            (c >= F.lit(lo)) & (c < F.lit(hi)), F.lit(label)
        ).otherwise(expr)
    return expr


def conversion_by_price_band(m: Model) -> DataFrame:
    """Listings, sales conversion and time on market per category and
    asking-price band of the current price."""
    d = m.dim_listings
    return d.groupBy("category", price_band("current_price_eur").alias("price_band")).agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.count_if(F.col("status") == "sold").alias("sold_listings"),
        percent(F.count_if(F.col("status") == "sold"), F.count(F.lit(1))).alias("conversion_pct"),
        F.avg("hours_on_market").alias("avg_hours_on_market"),
    )


CONVERSION_BY_PRICE_BAND_SQL = f"""
select category,
       case when current_price_eur is null then null
            when current_price_eur >= 250 then '250+'
            when current_price_eur >= 100 then '100-250'
            when current_price_eur >= 50 then '50-100'
            when current_price_eur >= 25 then '25-50'
            when current_price_eur >= 10 then '10-25'
            when current_price_eur >= 0 then '0-10' end as price_band,
       count(*) as listing_count,
       count(*) filter (where status = 'sold') as sold_listings,
       100.0 * count(*) filter (where status = 'sold') / count(*) as conversion_pct,
       avg(hours_on_market) as avg_hours_on_market
from ({DIM_LISTINGS_SQL}) d group by all
"""
