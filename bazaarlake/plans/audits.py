"""Audits of the feeds and models: declared checks, orphans, redeliveries,
late arrivals and extract-versus-feed reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlake.functions.expressions import load_hour, parse_timestamp, to_money
from bazaarlake.operators import quality
from bazaarlake.operators.asof import state_at_instants
from bazaarlake.plans.gold import DIM_LISTINGS_SQL, FCT_TRANSACTIONS_SQL
from bazaarlake.plans.model import Model
from bazaarlake.plans.silver import (
    LISTINGS_CURRENT_SQL,
    SILVER_EVENTS_SQL,
    SILVER_TRANSACTIONS_SQL,
    SILVER_USERS_SQL,
)
from bazaarlake.plans.staging import STG_LISTINGS_SQL
from bazaarlake.schemas import FEED_KEYS

# Allowed values of the enumerated columns.
LISTING_STATUSES = ["active", "sold", "removed"]
EVENT_TYPES = ["view", "favorite", "message", "bid"]
REQUIRED_LISTING_COLUMNS = ["listing_id", "status", "price_eur", "seller_id"]


def check_unique_events(m: Model) -> DataFrame:
    """Event ids delivered more than once in bronze, with their row counts."""
    return quality.duplicate_keys(m.lake.events(), "event_id").select("event_id", "n")


def check_not_null_listings(m: Model) -> DataFrame:
    return quality.null_rows(m.listings_current, REQUIRED_LISTING_COLUMNS, "listing_id")


def check_accepted_values(m: Model) -> DataFrame:
    status = quality.unaccepted_values(m.listings_current, "status", LISTING_STATUSES)
    types = quality.unaccepted_values(m.events, "event_type", EVENT_TYPES)
    return status.select(F.lit("listings_current.status").alias("check"), "value", "n").unionByName(
        types.select(F.lit("events.event_type").alias("check"), "value", "n")
    )


def check_relationships(m: Model) -> DataFrame:
    """Orphan values of the two declared relationships. Every sale has one row in
    fct_transactions and every current listing one in dim_listings, so the
    silver tables give the same answer without the join behind the fact."""
    sellers = quality.orphan_values(m.listings_current, "seller_id", m.users, "user_id")
    listings = quality.orphan_values(m.transactions, "listing_id", m.listings_current, "listing_id")
    return sellers.select(
        F.lit("listings_current.seller_id").alias("relationship"), "value", "n"
    ).unionByName(listings.select(F.lit("fct_transactions.listing_id").alias("relationship"), "value", "n"))


# Foreign keys of the silver tables: (child, column, what it names).
REFERENCES = [
    ("listings_current", "seller_id", "user"),
    ("silver_transactions", "seller_id", "user"),
    ("silver_transactions", "buyer_id", "user"),
    ("silver_transactions", "listing_id", "listing"),
    ("silver_events", "user_id", "user"),
    ("silver_events", "listing_id", "listing"),
]


def orphan_report(m: Model) -> DataFrame:
    """Per relation between silver tables: orphan rows, distinct orphan
    values and null references.

    Each child table is read once for all its references, and its rows are
    counted per value before they meet the parents.
    """
    children = {"listings_current": m.listings_current, "silver_transactions": m.transactions, "silver_events": m.events}
    counts = []
    for name, child in children.items():
        refs = F.array(*(
            F.struct(F.lit(f"{name}.{column}").alias("relation"), F.lit(kind).alias("kind"), F.col(column).alias("value"))
            for table, column, kind in REFERENCES if table == name
        ))
        counts.append(child.select(F.inline(refs)).groupBy("relation", "kind", "value").agg(F.count(F.lit(1)).alias("n")))
    users = m.users.select(F.lit("user").alias("kind"), F.col("user_id").alias("value"))
    parents = users.unionByName(m.listings_current.select(F.lit("listing").alias("kind"), F.col("listing_id").alias("value")))
    used = counts[0].unionByName(counts[1]).unionByName(counts[2])
    lost = used.filter("value is null").unionByName(used.filter("value is not null").join(parents, ["kind", "value"], "left_anti").select(*used.columns))
    per_relation = lost.groupBy("relation").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("orphan_rows"),
        F.count("value").alias("orphan_values"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_rows"),
    )
    names = m.spark.range(1).select(F.explode(F.array(*(F.lit(f"{t}.{c}") for t, c, _ in REFERENCES))).alias("relation"))
    return names.join(per_relation, "relation", "left").select(
        "relation", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("orphan_rows", "orphan_values", "null_rows"))
    )


def _versions(m: Model, feed: str) -> DataFrame:
    key, cursor = FEED_KEYS[feed]
    return m.lake.feed(feed).select(
        F.col("_load_id").alias("load_id"), F.col(key).alias("key"),
        parse_timestamp(cursor).alias("cursor"),
    )


def duplicate_delivery_report(m: Model) -> DataFrame:
    """Per feed and load: rows, distinct versions, and versions seen there
    for the first time. Copies are combined per (load, version) first, so
    each later step shuffles one row per version and load."""
    parts = []
    for feed in FEED_KEYS:
        per_load_version = _versions(m, feed).groupBy("load_id", "key", "cursor").agg(
            F.count(F.lit(1)).alias("copies")
        )
        per_load = per_load_version.groupBy("load_id").agg(
            F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions")
        )
        first = per_load_version.groupBy("key", "cursor").agg(F.min("load_id").alias("load_id"))
        new = first.groupBy("load_id").agg(F.count(F.lit(1)).alias("new_versions"))
        parts.append(
            per_load.join(new, "load_id", "left").select(
                F.lit(feed).alias("feed"), "load_id", "rows", "versions",
                F.coalesce("new_versions", F.lit(0)).alias("new_versions"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_arrival_report(m: Model) -> DataFrame:
    """Per feed and load: rows that arrived when the feed had already moved
    past their cursor time.

    The mark of a load is the largest cursor of all earlier loads: a running
    maximum over one row per load (the number of load runs, not of rows),
    joined back to the rows by load id.
    """
    parts = []
    for feed in FEED_KEYS:
        v = _versions(m, feed)
        per_load = v.groupBy("load_id").agg(F.max("cursor").alias("load_max"))
        w = Window.orderBy("load_id").rowsBetween(Window.unboundedPreceding, -1)
        marks = per_load.select("load_id", F.max("load_max").over(w).alias("mark"))
        late = F.col("mark").isNotNull() & (F.col("cursor") <= F.col("mark"))
        lateness = F.unix_timestamp("mark") - F.unix_timestamp("cursor")
        parts.append(
            v.join(marks, "load_id").groupBy("load_id").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(late).alias("late_rows"),
                F.max(F.when(late, lateness)).alias("max_lateness_seconds"),
            ).select(F.lit(feed).alias("feed"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def extract_feed_reconciliation(m: Model) -> DataFrame:
    """Each full extract against the active set the change feed implies at
    the extract's load hour: key overlap and price mismatches."""
    ex = m.lake.extracts().select(
        F.col("_load_id").alias("load_id"), "listing_id", to_money("price_eur").alias("price_eur")
    )
    stats = ex.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("extract_rows"), F.count_distinct("listing_id").alias("extract_keys")
    )
    ex_keys = ex.groupBy("load_id", "listing_id").agg(F.max("price_eur").alias("ex_price"))
    instants = ex.select("load_id").distinct().withColumn("as_of", load_hour("load_id"))
    versions = m.stg_listings.select("listing_id", "updated_at", "status", "price_eur")
    state = state_at_instants(versions, "listing_id", "updated_at", instants)
    feed = state.filter(F.col("status") == "active").select(
        "load_id", "listing_id", F.col("price_eur").alias("feed_price")
    )
    both = F.col("__ex").isNotNull() & F.col("__feed").isNotNull()
    joined = ex_keys.withColumn("__ex", F.lit(True)).join(
        feed.withColumn("__feed", F.lit(True)), ["load_id", "listing_id"], "full"
    )
    per_load = joined.groupBy("load_id").agg(
        F.count_if(F.col("__feed").isNotNull()).alias("feed_keys"),
        F.count_if(both).alias("both"),
        F.count_if(F.col("__feed").isNull()).alias("extract_only"),
        F.count_if(F.col("__ex").isNull()).alias("feed_only"),
        F.count_if(both & ~F.col("ex_price").eqNullSafe(F.col("feed_price"))).alias("price_mismatch"),
    )
    return stats.join(per_load, "load_id", "left").select(
        "load_id", "extract_rows", "extract_keys",
        *[F.coalesce(c, F.lit(0)).alias(c)
          for c in ["feed_keys", "both", "extract_only", "feed_only", "price_mismatch"]],
    )


CHECK_UNIQUE_SQL = """
select event_id, count(*) as n from bronze_events where event_id is not null
group by 1 having count(*) > 1
"""

CHECK_NOT_NULL_SQL = f"""
with l as ({LISTINGS_CURRENT_SQL})
select 'listing_id' as column_name, listing_id from l where listing_id is null
union all select 'status', listing_id from l where status is null
union all select 'price_eur', listing_id from l where price_eur is null
union all select 'seller_id', listing_id from l where seller_id is null
"""

CHECK_ACCEPTED_VALUES_SQL = f"""
select 'listings_current.status' as "check", status as value, count(*) as n
from ({LISTINGS_CURRENT_SQL}) l
where status is not null and status not in ('active', 'sold', 'removed') group by 2
union all
select 'events.event_type', event_type, count(*) from ({SILVER_EVENTS_SQL}) e
where event_type is not null and event_type not in ('view', 'favorite', 'message', 'bid') group by 2
"""

CHECK_RELATIONSHIPS_SQL = f"""
select 'listings_current.seller_id' as relationship, seller_id as value, count(*) as n
from ({LISTINGS_CURRENT_SQL}) l
where seller_id is not null and seller_id not in (select user_id from ({SILVER_USERS_SQL}) u where user_id is not null)
group by 2
union all
select 'fct_transactions.listing_id', listing_id, count(*) from ({FCT_TRANSACTIONS_SQL}) f
where listing_id is not null
  and listing_id not in (select listing_id from ({DIM_LISTINGS_SQL}) d where listing_id is not null)
group by 2
"""


def _orphan_sql(name: str, child: str, fk: str, parent: str, pk: str) -> str:
    return f"""
select '{name}' as relation,
       count(*) filter (where c.{fk} is not null and p.{pk} is null) as orphan_rows,
       count(distinct c.{fk}) filter (where c.{fk} is not null and p.{pk} is null) as orphan_values,
       count(*) filter (where c.{fk} is null) as null_rows
from ({child}) c left join (select distinct {pk} from ({parent}) x) p on c.{fk} = p.{pk}
"""


ORPHAN_REPORT_SQL = " union all ".join([
    _orphan_sql("listings_current.seller_id", LISTINGS_CURRENT_SQL, "seller_id", SILVER_USERS_SQL, "user_id"),
    _orphan_sql("silver_transactions.seller_id", SILVER_TRANSACTIONS_SQL, "seller_id", SILVER_USERS_SQL, "user_id"),
    _orphan_sql("silver_transactions.buyer_id", SILVER_TRANSACTIONS_SQL, "buyer_id", SILVER_USERS_SQL, "user_id"),
    _orphan_sql("silver_events.user_id", SILVER_EVENTS_SQL, "user_id", SILVER_USERS_SQL, "user_id"),
    _orphan_sql("silver_transactions.listing_id", SILVER_TRANSACTIONS_SQL, "listing_id", LISTINGS_CURRENT_SQL, "listing_id"),
    _orphan_sql("silver_events.listing_id", SILVER_EVENTS_SQL, "listing_id", LISTINGS_CURRENT_SQL, "listing_id"),
])

_FEED_VERSIONS_SQL = {
    "users": "select _load_id as load_id, user_id as key, cast(updated_at as timestamp) as cursor from bronze_users",
    "listings": "select _load_id as load_id, listing_id as key, cast(updated_at as timestamp) as cursor from bronze_listings",
    "transactions": "select _load_id as load_id, transaction_id as key, cast(updated_at as timestamp) as cursor from bronze_transactions",
    "events": "select _load_id as load_id, event_id as key, cast(occurred_at as timestamp) as cursor from bronze_events",
}

DUPLICATE_DELIVERY_REPORT_SQL = " union all ".join(
    f"""
select '{feed}' as feed, v.load_id, count(*) as rows, count(distinct (v.key, v.cursor)) as versions,
       (select count(*) from (select key, cursor, min(load_id) as first_load from ({sql}) a group by 1, 2) f
        where f.first_load = v.load_id) as new_versions
from ({sql}) v group by v.load_id
"""
    for feed, sql in _FEED_VERSIONS_SQL.items()
)

LATE_ARRIVAL_REPORT_SQL = " union all ".join(
    f"""
select '{feed}' as feed, v.load_id, count(*) as rows,
       count(*) filter (where v.cursor <= m.mark) as late_rows,
       cast(max(epoch(m.mark) - epoch(v.cursor)) filter (where v.cursor <= m.mark) as bigint)
         as max_lateness_seconds
from ({sql}) v
left join (select l.load_id, (select max(cursor) from ({sql}) e where e.load_id < l.load_id) as mark
           from (select distinct load_id from ({sql}) d) l) m on m.load_id = v.load_id
group by v.load_id
"""
    for feed, sql in _FEED_VERSIONS_SQL.items()
)

EXTRACT_FEED_RECONCILIATION_SQL = f"""
with ex as (select _load_id as load_id, listing_id, cast(price_eur as decimal(10,2)) as price_eur
            from listing_extracts),
st as (select load_id, count(*) as extract_rows, count(distinct listing_id) as extract_keys
       from ex group by 1),
ek as (select load_id, listing_id, max(price_eur) as ex_price from ex group by 1, 2),
t as (select distinct load_id, strptime(cast(load_id as varchar), '%Y%m%d%H') as as_of from ex),
s as ({STG_LISTINGS_SQL}),
f as (select t.load_id, s.listing_id, s.price_eur as feed_price, s.status
      from t join s on s.updated_at <= t.as_of
      qualify row_number() over (partition by t.load_id, s.listing_id
                                 order by s.updated_at desc, s._load_id desc) = 1),
fa as (select * from f where status = 'active'),
j as (select coalesce(ek.load_id, fa.load_id) as load_id, ek.listing_id is not null as in_ex,
             fa.listing_id is not null as in_feed, ek.ex_price, fa.feed_price
      from ek full join fa on ek.load_id = fa.load_id and ek.listing_id = fa.listing_id)
select st.load_id, st.extract_rows, st.extract_keys,
       coalesce(count(*) filter (where in_feed), 0) as feed_keys,
       coalesce(count(*) filter (where in_feed and in_ex), 0) as both,
       coalesce(count(*) filter (where in_ex and not in_feed), 0) as extract_only,
       coalesce(count(*) filter (where in_feed and not in_ex), 0) as feed_only,
       coalesce(count(*) filter (where in_feed and in_ex and ex_price is distinct from feed_price), 0)
         as price_mismatch
from st left join j on j.load_id = st.load_id
group by st.load_id, st.extract_rows, st.extract_keys
"""
