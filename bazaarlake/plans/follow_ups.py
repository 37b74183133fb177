"""What follows a sale, a price drop or a registration: restated and
unmatched sales, price alerts, and how long new users stay active."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlake.functions.expressions import elapsed_hours, load_hour, to_day
from bazaarlake.operators.latest import latest_per_key
from bazaarlake.plans.model import Model
from bazaarlake.plans.staging import typed_transactions


def price_drop_alerts(m: Model) -> DataFrame:
    """One row per price drop and user who had saved the listing before it.

    A user's saves are reduced to the earliest one before the join: if that is
    not before the drop, none is.
    """
    by_time = Window.partitionBy("listing_id").orderBy("valid_from")
    versions = m.listing_price_history.withColumn("old_price_eur", F.lag("price_eur").over(by_time))
    drops = versions.filter((F.col("status") == "active") & (F.col("price_eur") < F.col("old_price_eur")))
    saves = m.events.filter((F.col("event_type") == "favorite") & F.col("user_id").isNotNull())
    first_saves = saves.groupBy("listing_id", "user_id").agg(F.min("occurred_at").alias("saved_at"))
    return drops.join(first_saves, "listing_id").filter("saved_at < valid_from").select(
        "listing_id", F.col("valid_from").alias("dropped_at"), "user_id", "old_price_eur",
        F.col("price_eur").alias("new_price_eur"), "saved_at",
    )


def relisted_items(m: Model) -> DataFrame:
    """One row per item on offer, however often its seller took it down and listed it again.

    A listing continues the one before it of the same seller and title (apart from
    case and spaces) if that one was removed before this one was created.
    Listings without a title stand alone.
    """
    title = F.regexp_replace(F.trim(F.lower("title")), " +", " ")
    same = [F.col("seller_id"), title, F.when(F.col("title").isNull(), F.col("listing_id"))]
    by_time = Window.partitionBy(*same).orderBy("created_at", "listing_id")
    continues = (F.lag("status").over(by_time) == "removed") & (F.lag("updated_at").over(by_time) <= F.col("created_at"))
    starts = F.when(F.coalesce(continues, F.lit(False)), None).otherwise(F.col("listing_id"))
    listings = m.listings_current.withColumn("starts", starts)
    listings = listings.withColumn("first_listing_id", F.last("starts", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, 0)))

    row, order = F.struct("listing_id", "price_eur", "status", "created_at", "updated_at"), F.struct("created_at", "listing_id")
    items = listings.groupBy("first_listing_id").agg(
        F.min_by(row, order).alias("first"), F.max_by(row, order).alias("last"),
        F.first("seller_id").alias("seller_id"), F.count(F.lit(1)).alias("listings"),
    )
    return items.select(
        "first_listing_id", F.col("last.listing_id").alias("last_listing_id"), "seller_id", "listings",
        F.col("first.price_eur").alias("first_price_eur"), F.col("last.price_eur").alias("last_price_eur"),
        F.col("last.status").eqNullSafe("sold").alias("sold"),
        elapsed_hours("first.created_at", "last.updated_at").alias("total_hours"),
    )


def user_cohort_retention(m: Model) -> DataFrame:
    """Share of the users registered in a week who are active in each week
    from then to the newest event's; weeks start on Monday.

    Events are reduced to one row per user and week before they meet the
    users. The grid of cohorts and weeks has a row per pair of weeks.
    """
    users = m.users.select("user_id", F.to_date(F.date_trunc("week", "created_at")).alias("cohort_week"))
    weeks = m.events.select("user_id", F.to_date(F.date_trunc("week", "occurred_at")).alias("week"))

    def weeks_after(week):
        return F.floor(F.datediff(week, "cohort_week") / 7)

    active = weeks.distinct().join(users, "user_id").groupBy("cohort_week", weeks_after("week").alias("week_no")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    cohorts = users.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    grid = cohorts.crossJoin(weeks.agg(F.max("week").alias("last"))).filter("last >= cohort_week")
    grid = grid.select("cohort_week", "cohort_users", F.explode(F.sequence(F.lit(0).cast("long"), weeks_after("last"))).alias("week_no"))
    counted = grid.join(active, ["cohort_week", "week_no"], "left").withColumn("active_users", F.coalesce("active_users", F.lit(0)))
    share = F.lit(100.0) * F.col("active_users") / F.col("cohort_users")
    return counted.select("cohort_week", "week_no", "cohort_users", "active_users", share.alias("retention_pct"))


def sales_reconciliation(m: Model) -> DataFrame:
    """Recorded sales against those that the current listings imply: one row
    per finding, such as a sale that is missing, repeated or of another amount."""
    sales = m.transactions.select(
        "listing_id", "transaction_id", F.col("seller_id").alias("sale_seller"), F.col("created_at").alias("sale_time"),
        F.col("amount_eur").alias("recorded_eur"), F.lit(True).alias("recorded"),
    )
    repeated = sales.groupBy("listing_id").agg(F.count(F.lit(1)).alias("times")).filter("times > 1")
    listings = m.listings_current.select("listing_id", "seller_id", "status", "price_eur", "updated_at", F.lit(True).alias("listed"))
    both = sales.join(repeated, "listing_id", "left").join(listings, "listing_id", "full")
    recorded, listed = F.col("recorded").isNotNull(), F.col("listed").isNotNull()
    implied = F.col("status").eqNullSafe("sold")
    matched = recorded & implied
    findings = {
        "missing": implied & ~recorded,
        "unknown_listing": recorded & ~listed,
        "not_sold": recorded & listed & ~implied,
        "repeated": recorded & F.col("times").isNotNull(),
        "amount": matched & ~F.col("recorded_eur").eqNullSafe(F.col("price_eur")),
        "seller": matched & ~F.col("sale_seller").eqNullSafe(F.col("seller_id")),
        "time": matched & ~F.col("sale_time").eqNullSafe(F.col("updated_at")),
    }
    found = F.array_compact(F.array(*(F.when(rule, F.lit(name)) for name, rule in findings.items())))
    return both.select(
        F.explode(found).alias("finding"), "listing_id", "transaction_id", "recorded_eur",
        F.when(implied, F.col("price_eur")).alias("implied_eur"),
    )


def gmv_restatement(m: Model) -> DataFrame:
    """How each sale date's GMV changed from one daily report to the next as
    late or corrected sales arrived.

    A copy that arrives on a later day takes back what the copy before it added
    and adds its own amount, so each report is the sum of the changes up to
    it. The running sum has a row per sale date and day of change.
    """
    copies = typed_transactions(m.lake.transactions()).withColumn("report_date", to_day(load_hour("_load_id")))
    daily = latest_per_key(copies, ["transaction_id", "report_date"], ["_load_id"])
    by_report = Window.partitionBy("transaction_id").orderBy("report_date")
    now = F.struct(to_day("created_at").alias("sold_date"), F.coalesce("amount_eur", F.lit(0)).alias("eur"), F.lit(1).alias("sales"))
    steps = daily.select("transaction_id", "report_date", now.alias("now")).withColumn("old", F.lag("now").over(by_report))
    undone = F.when(F.col("old").isNotNull(), F.struct(F.col("old.sold_date").alias("sold_date"), (-F.col("old.eur")).alias("eur"), F.lit(-1).alias("sales")))
    changes = steps.select("report_date", F.inline(F.array_compact(F.array("now", undone))))
    changes = changes.groupBy("sold_date", "report_date").agg(F.sum("eur").alias("change_eur"), F.sum("sales").alias("change_count"))
    so_far = Window.partitionBy("sold_date").orderBy("report_date")
    return changes.filter("change_eur <> 0 or change_count <> 0").select(
        "sold_date", "report_date",
        F.sum("change_eur").over(so_far).cast("decimal(20,2)").alias("gmv_eur"),
        F.sum("change_count").over(so_far).alias("sales_count"),
        F.col("change_eur").cast("decimal(20,2)").alias("change_eur"),
    )


RELISTED_ITEMS_SQL = """
with l as (select *, case when title is null then listing_id
                          else 't' || regexp_replace(trim(lower(title), ' '), ' +', ' ', 'g') end as item from listings_current),
c as (select *, coalesce(lag(status) over w = 'removed' and lag(updated_at) over w <= created_at and title is not null, false) as continues
      from l window w as (partition by seller_id, item order by created_at, listing_id)),
n as (select *, count(*) filter (where not continues) over (partition by seller_id, item order by created_at, listing_id) as no from c)
select arg_min(listing_id, (created_at, listing_id)) as first_listing_id,
       arg_max(listing_id, (created_at, listing_id)) as last_listing_id, seller_id, count(*) as listings,
       arg_min({'p': price_eur}, (created_at, listing_id)).p as first_price_eur,
       arg_max({'p': price_eur}, (created_at, listing_id)).p as last_price_eur,
       coalesce(arg_max({'s': status}, (created_at, listing_id)).s = 'sold', false) as sold,
       cast(trunc((epoch(arg_max(updated_at, (created_at, listing_id))) - epoch(min(created_at))) / 3600) as bigint) as total_hours
from n group by seller_id, item, no
"""
