"""Point-in-time lookups, windows, paging and freshness over the feeds.

These are the source API's filters expressed as table operators: the state
of every listing at an instant, the active set at an instant, what changed
after a bound, events in a half-open window, one keyset page, and how stale
a feed is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlake.functions.expressions import parse_timestamp, platform_fee
from bazaarlake.operators.asof import state_at_rows
from bazaarlake.operators.latest import latest_per_key
from bazaarlake.plans.model import Model
from bazaarlake.plans.silver import LISTINGS_CURRENT_SQL, SILVER_EVENTS_SQL, SILVER_TRANSACTIONS_SQL
from bazaarlake.plans.staging import STG_LISTINGS_SQL, STG_USERS_SQL, typed_listings, typed_users
from bazaarlake.schemas import LISTING_COLUMNS
from bazaarlake.session import work_dir


# Default instants for the lookup jobs. They sit inside the period the sample
# lake covers (mid-August to mid-October 2026); pass your own for other data.
DEFAULT_AS_OF = "2026-09-15T12:00:00Z"
DEFAULT_SINCE = "2026-10-01T00:00:00Z"
DEFAULT_NOW = "2026-10-10T12:00:00Z"


def ts(value: str | Column) -> Column:
    """An instant given as ISO text (or a column) as a timestamp literal."""
    return parse_timestamp(F.lit(value)) if isinstance(value, str) else value


def listing_state_as_of(m: Model, as_of: str, columns: list[str] | None = None) -> DataFrame:
    """Each listing's latest version at or before ``as_of`` (ties: latest
    load); listings created later are absent.

    Runs on typed bronze with one keyed window: the latest load per
    version, then the latest version, is the same row as the latest
    (updated_at, load) pair.
    """
    typed = typed_listings(m.lake.listings()).filter(F.col("updated_at") <= ts(as_of))
    latest = latest_per_key(typed, ["listing_id"], ["updated_at", "_load_id"])
    return latest.select(*(columns or ["listing_id", "price_eur", "status", "updated_at"]))


def active_extract(m: Model, as_of: str) -> DataFrame:
    """The full extract the feed implies at ``as_of``: listings whose state
    then is exactly 'active'. Exact only as far as the feed holds every
    change."""
    state = listing_state_as_of(m, as_of, LISTING_COLUMNS)
    return state.filter(F.col("status") == "active")


def entity_counts_as_of(m: Model, as_of: str) -> DataFrame:
    """Listings and users created at or before ``as_of``. Two one-row
    aggregates joined into one row."""
    t = ts(as_of)
    listings = m.stg_listings.filter(F.col("created_at") <= t).agg(
        F.count_distinct("listing_id").alias("listings")
    )
    users = m.stg_users.filter(F.col("created_at") <= t).agg(
        F.count_distinct("user_id").alias("users")
    )
    return listings.crossJoin(users)


def changed_since(m: Model, since: str | None) -> DataFrame:
    """Current listings whose last change is strictly after ``since``; sold
    and removed ones stay in as tombstones. No bound keeps all.

    A listing's last change is after the bound exactly if any of its versions is, and
    then the last one is among those, so older versions are dropped before the shuffle.
    """
    if since is None:
        return m.listings_current
    newer = typed_listings(m.lake.listings()).filter(F.col("updated_at") > ts(since))
    return latest_per_key(newer, ["listing_id"], ["updated_at", "_load_id"]).select(*LISTING_COLUMNS)


def events_in_window(m: Model, until: str, since: str | None = None) -> DataFrame:
    """Events in ``(since, until]``; ``since`` defaults to 24 hours earlier."""
    hi = ts(until)
    lo = ts(since) if since is not None else hi - F.expr("INTERVAL 24 HOURS")
    ev = m.events
    return ev.filter((F.col("occurred_at") > lo) & (F.col("occurred_at") <= hi))


def state_at_event(m: Model) -> DataFrame:
    """Each event with the listing's price and status, its seller's
    verification and the user's profile as they stood at that moment.

    Changes made after an event never show in its row, so that models and reports
    built on it use no hindsight. What was unknown then is null.
    """
    work = work_dir(m.spark, "event-states")

    def stored(name: str, table: DataFrame) -> DataFrame:
        """Each lookup reads its rows and versions twice; stored ones are not computed again."""
        table.write.parquet(f"{work}/{name}")
        return m.spark.read.schema(table.schema).parquet(f"{work}/{name}")

    listings = stored("listings", m.stg_listings.select("listing_id", "updated_at", "price_eur", "status", "seller_id"))
    users = latest_per_key(typed_users(m.lake.users()), ["user_id", "updated_at"], ["_load_id"])
    users = stored("users", users.select("user_id", "updated_at", "city", "kyc_verified"))
    sellers = users.select(F.col("user_id").alias("seller_id"), "updated_at", F.col("kyc_verified").alias("seller_verified"))
    users = users.select("user_id", "updated_at", F.col("city").alias("user_city"), F.col("kyc_verified").alias("user_verified"))
    events = stored("events", m.events.select("event_id", "event_type", "listing_id", "user_id", "occurred_at"))
    events = stored("with_listings", state_at_rows(events, "occurred_at", listings, "listing_id", "updated_at"))
    events = stored("with_sellers", state_at_rows(events, "occurred_at", sellers, "seller_id", "updated_at"))
    events = state_at_rows(events, "occurred_at", users, "user_id", "updated_at")
    return events.select(
        "event_id", "event_type", "listing_id", "user_id", "occurred_at",
        "price_eur", "status", "seller_verified", "user_city", "user_verified",
    )


def sales_from_listings(m: Model) -> DataFrame:
    """One sale per listing whose current status is exactly 'sold': the
    final price, the end time and the platform fee."""
    sold = m.listings_current.filter(F.col("status") == "sold")
    return sold.select(
        F.concat(F.lit("t"), F.substring("listing_id", 2, 1 << 30)).alias("transaction_id"),
        "listing_id", "seller_id",
        F.col("price_eur").alias("amount_eur"),
        platform_fee("price_eur").alias("fee_eur"),
        F.col("updated_at").alias("sold_at"),
    )


def fee_audit(m: Model) -> DataFrame:
    """Sales whose recorded fee differs from the fee rule, in decimal
    arithmetic; a null amount or fee is reported with a null difference."""
    t = m.transactions.select(
        "transaction_id", "amount_eur", "fee_eur", platform_fee("amount_eur").alias("expected_fee")
    )
    bad = F.col("amount_eur").isNull() | F.col("fee_eur").isNull() | (F.col("fee_eur") != F.col("expected_fee"))
    return t.filter(bad).withColumn("diff", F.col("fee_eur") - F.col("expected_fee"))


def keyset_page(
    rows: DataFrame, ts_col: str, id_col: str, after: tuple[str, str] | None, limit: int,
    columns: list[str],
) -> DataFrame:
    """The first ``limit`` rows in ``(ts_col, id_col)`` order strictly after
    ``after``, numbered from 1, with ``has_more`` when more rows follow.

    One row beyond the page is fetched to decide ``has_more``; the sort is
    a distributed top-k, so no full sort is materialised.
    """
    if not 1 <= limit <= 500:
        raise ValueError("limit must be within 1..500")
    src = rows
    if after is not None:
        a_ts, a_id = ts(after[0]), F.lit(after[1])
        src = src.filter(
            (F.col(ts_col) > a_ts) | ((F.col(ts_col) == a_ts) & (F.col(id_col) > a_id))
        )
    order = [F.col(ts_col).asc(), F.col(id_col).asc()]
    head = src.orderBy(*order).limit(limit + 1)
    w = Window.orderBy(*order)
    numbered = head.withColumn("position", F.row_number().over(w).cast("int")).withColumn(
        "has_more", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))) > limit
    )
    return numbered.filter(F.col("position") <= limit).select("position", *columns, "has_more")


def users_page(m: Model, after: tuple[str, str] | None = None, limit: int = 500) -> DataFrame:
    """One page of the users feed in (updated_at, user_id) order."""
    return keyset_page(m.stg_users, "updated_at", "user_id", after, limit,
                       ["user_id", "updated_at", "username"])


# Freshness rules per source: cursor column, warn and error limits in hours.
FRESHNESS_RULES = [
    ("listings", "updated_at", 12, 48),
    ("events", "occurred_at", 12, None),
]


def source_freshness(m: Model, now: str) -> DataFrame:
    """Age of each feed's newest row against its warn and error limits.

    The age must exceed a limit to reach its grade; an empty feed gets its
    worst configured grade.
    """
    t = ts(now)
    parts = []
    for source, cursor, warn_h, error_h in FRESHNESS_RULES:
        newest = m.lake.feed(source).agg(F.max(parse_timestamp(cursor)).alias("newest"))
        age = F.unix_timestamp(t) - F.unix_timestamp("newest")
        worst = "error" if error_h is not None else "warn"
        grade = F.when(F.col("newest").isNull(), F.lit(worst))
        if error_h is not None:
            grade = grade.when(age > error_h * 3600, F.lit("error"))
        grade = grade.when(age > warn_h * 3600, F.lit("warn")).otherwise(F.lit("pass"))
        parts.append(newest.select(
            F.lit(source).alias("source"), "newest", age.alias("age_seconds"), grade.alias("grade")
        ))
    return parts[0].unionByName(parts[1])


def _tsql(v: str) -> str:
    return f"cast('{v}' as timestamp)"


def listing_state_as_of_sql(as_of: str) -> str:
    return f"""
select listing_id, price_eur, status, updated_at from ({STG_LISTINGS_SQL}) s
where updated_at <= {_tsql(as_of)}
qualify row_number() over (partition by listing_id order by updated_at desc, _load_id desc) = 1
"""


def active_extract_sql(as_of: str) -> str:
    cols = ", ".join(LISTING_COLUMNS)
    return f"""
select {cols} from ({STG_LISTINGS_SQL}) s
where updated_at <= {_tsql(as_of)}
qualify row_number() over (partition by listing_id order by updated_at desc, _load_id desc) = 1
   and status = 'active'
"""


def entity_counts_as_of_sql(as_of: str) -> str:
    return f"""
select (select count(distinct listing_id) from ({STG_LISTINGS_SQL}) s where created_at <= {_tsql(as_of)}) as listings,
       (select count(distinct user_id) from ({STG_USERS_SQL}) u where created_at <= {_tsql(as_of)}) as users
"""


def changed_since_sql(since: str | None) -> str:
    cond = "" if since is None else f"where updated_at > {_tsql(since)}"
    return f"select * from ({LISTINGS_CURRENT_SQL}) l {cond}"


def events_in_window_sql(until: str) -> str:
    return f"""
select * from ({SILVER_EVENTS_SQL}) e
where occurred_at > {_tsql(until)} - interval 24 hour and occurred_at <= {_tsql(until)}
"""


SALES_FROM_LISTINGS_SQL = f"""
select 't' || substr(listing_id, 2) as transaction_id, listing_id, seller_id,
       price_eur as amount_eur,
       case when price_eur is null then null
            when price_eur > 50 then cast(round(price_eur * 0.02, 2) as decimal(10,2))
            else cast(0 as decimal(10,2)) end as fee_eur,
       updated_at as sold_at
from ({LISTINGS_CURRENT_SQL}) l where status = 'sold'
"""

FEE_AUDIT_SQL = f"""
with t as (select transaction_id, amount_eur, fee_eur,
                  case when amount_eur is null then null
                       when amount_eur > 50 then cast(round(amount_eur * 0.02, 2) as decimal(10,2))
                       else cast(0 as decimal(10,2)) end as expected_fee
           from ({SILVER_TRANSACTIONS_SQL}) s)
select transaction_id, amount_eur, fee_eur, expected_fee,
       cast(fee_eur - expected_fee as decimal(11,2)) as diff
from t where amount_eur is null or fee_eur is null or fee_eur <> expected_fee
"""

KEYSET_FIRST_PAGE_SQL = f"""
with u as ({STG_USERS_SQL}),
o as (select cast(row_number() over (order by updated_at, user_id) as integer) as position,
             user_id, updated_at, username from u)
select position, user_id, updated_at, username, (select count(*) from u) > 500 as has_more
from o where position <= 500
"""


def source_freshness_sql(now: str) -> str:
    n = _tsql(now)
    return f"""
with l as (select max(cast(updated_at as timestamp)) as newest from bronze_listings),
e as (select max(cast(occurred_at as timestamp)) as newest from bronze_events)
select 'listings' as source, newest, cast(epoch({n}) - epoch(newest) as bigint) as age_seconds,
       case when newest is null then 'error'
            when epoch({n}) - epoch(newest) > 48 * 3600 then 'error'
            when epoch({n}) - epoch(newest) > 12 * 3600 then 'warn' else 'pass' end as grade
from l
union all
select 'events', newest, cast(epoch({n}) - epoch(newest) as bigint),
       case when newest is null then 'warn'
            when epoch({n}) - epoch(newest) > 12 * 3600 then 'warn' else 'pass' end
from e
"""


# The lookups at their default instants.
LISTING_STATE_AS_OF_SQL = listing_state_as_of_sql(DEFAULT_AS_OF)
ACTIVE_EXTRACT_SQL = active_extract_sql(DEFAULT_AS_OF)
ENTITY_COUNTS_AS_OF_SQL = entity_counts_as_of_sql(DEFAULT_AS_OF)
CHANGED_SINCE_SQL = changed_since_sql(DEFAULT_SINCE)
EVENTS_IN_WINDOW_SQL = events_in_window_sql(DEFAULT_AS_OF)
SOURCE_FRESHNESS_SQL = source_freshness_sql(DEFAULT_NOW)

STATE_AT_EVENT_SQL = """
with u as (select user_id, cast(updated_at as timestamp) as updated_at, city, kyc_verified from bronze_users
           qualify row_number() over (partition by user_id, cast(updated_at as timestamp) order by _load_id desc) = 1),
e as (select s.event_id, s.event_type, s.listing_id, s.user_id, s.occurred_at, l.price_eur, l.status, l.seller_id
      from silver_events s asof left join stg_listings l
      on s.listing_id = l.listing_id and s.occurred_at >= l.updated_at),
v as (select e.*, u.kyc_verified as seller_verified
      from e asof left join u on e.seller_id = u.user_id and e.occurred_at >= u.updated_at)
select v.event_id, v.event_type, v.listing_id, v.user_id, v.occurred_at, v.price_eur, v.status, v.seller_verified,
       u.city as user_city, u.kyc_verified as user_verified
from v asof left join u on v.user_id = u.user_id and v.occurred_at >= u.updated_at
"""
