"""The KPI dashboard: six datasets over the metric views and the values its
nine widgets show."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlake.functions.expressions import kyc_label
from bazaarlake.operators.metrics import Derived
from bazaarlake.plans.gold import DIM_LISTINGS_SQL, DIM_USERS_SQL, FCT_EVENTS_SQL, FCT_TRANSACTIONS_SQL
from bazaarlake.plans.model import Model


def full_grain(view) -> DataFrame:
    """A metric view at its full grain: every dimension, every measure."""
    return view.query(view.dimension_names, view.measure_names)


def kpi_totals(m: Model) -> DataFrame:
    """One row: GMV, sales, fees and median hours to sell over all sales,
    and conversion over all listings. Both sides are one-row aggregates, so
    the cross join is a one-row broadcast."""
    sales = m.sales.query([], ["gmv_eur", "sales_count", "fee_revenue_eur", "median_hours_to_sell"])
    conversion = m.listings.query([], ["conversion_pct"])
    return sales.crossJoin(conversion)


def gmv_by_day(m: Model) -> DataFrame:
    return m.sales.query(["sold_date"], ["gmv_eur", "sales_count"])


def gmv_by_category(m: Model) -> DataFrame:
    return m.sales.query(["category"], ["gmv_eur", "sales_count"])


def conversion_by_category(m: Model) -> DataFrame:
    out = m.listings.query(["category"], ["conversion_pct", "listing_count"])
    return out.withColumn("conversion_pct", F.round("conversion_pct", 1))


def engagement_funnel(m: Model) -> DataFrame:
    """Events per type: a count per type, not an ordered per-user funnel."""
    return m.engagement.query(["event_type"], ["event_count"]).withColumnRenamed(
        "event_count", "events"
    )


def gmv_by_kyc(m: Model) -> DataFrame:
    """GMV by seller verification; false, null and unknown sellers are all
    'not verified'."""
    return m.sales.query([Derived("kyc_status", "seller_kyc", kyc_label)], ["gmv_eur"])


DATASETS = {
    "kpi_totals": kpi_totals,
    "gmv_by_day": gmv_by_day,
    "gmv_by_category": gmv_by_category,
    "conversion_by_category": conversion_by_category,
    "engagement_funnel": engagement_funnel,
    "gmv_by_kyc": gmv_by_kyc,
}


def _widget(df: DataFrame, widget: str, label, value: str) -> DataFrame:
    return df.select(
        F.lit(widget).alias("widget"),
        (label if label is not None else F.lit(None)).cast("string").alias("label"),
        F.col(value).cast("double").alias("value"),
    )


# How each widget aggregates its dataset's rows per label.
AVERAGED_WIDGETS = ["conversion_pct", "median_hours_to_sell", "conversion_by_category"]


def widget_values(datasets: dict[str, DataFrame]) -> DataFrame:
    """The nine widgets' values: each widget aggregates its dataset's rows
    per label, averaging conversion and median and summing the rest. Each
    dataset has one row per label, so the result equals the dataset value;
    the second aggregation runs over those few rows only."""
    k = datasets["kpi_totals"]
    parts = [
        _widget(k, "gmv_total", None, "gmv_eur"),
        _widget(k, "sales_total", None, "sales_count"),
        _widget(k, "conversion_pct", None, "conversion_pct"),
        _widget(k, "median_hours_to_sell", None, "median_hours_to_sell"),
        _widget(datasets["gmv_by_day"], "gmv_by_day",
                F.date_format("sold_date", "yyyy-MM-dd"), "gmv_eur"),
        _widget(datasets["gmv_by_category"], "gmv_by_category", F.col("category"), "gmv_eur"),
        _widget(datasets["conversion_by_category"], "conversion_by_category",
                F.col("category"), "conversion_pct"),
        _widget(datasets["engagement_funnel"], "engagement_funnel", F.col("event_type"), "events"),
        _widget(datasets["gmv_by_kyc"], "gmv_by_kyc", F.col("kyc_status"), "gmv_eur"),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    averaged = F.col("widget").isin(*AVERAGED_WIDGETS)
    return rows.groupBy("widget", "label").agg(
        F.when(averaged, F.avg("value")).otherwise(F.sum("value")).alias("value")
    )


def refresh_dashboard(m: Model, out_dir: str) -> DataFrame:
    """Compute the six datasets, store each under ``out_dir/<dataset>`` for
    the dashboard to read, and return the widget values read back."""
    spark = m.spark
    stored = {}
    for name, build in DATASETS.items():
        path = f"{out_dir}/{name}"
        build(m).write.mode("overwrite").parquet(path)
        stored[name] = spark.read.parquet(path)
    return widget_values(stored)


MV_SALES_SQL = f"""
with f as ({FCT_TRANSACTIONS_SQL}), u as ({DIM_USERS_SQL})
select f.sold_date, u.kyc_verified as seller_kyc, f.category, f.brand, f.city, f.payment_method,
       sum(f.amount_eur) as gmv_eur, sum(f.fee_eur) as fee_revenue_eur,
       count(*) as sales_count, cast(avg(f.amount_eur) as decimal(14,6)) as avg_sale_price,
       avg(f.hours_to_sell) as avg_hours_to_sell,
       quantile_cont(f.hours_to_sell, 0.5) as median_hours_to_sell
from f left join u on f.seller_id = u.user_id
group by all
"""

MV_LISTINGS_SQL = f"""
select category, brand, city, status, cast(created_at as date) as listed_date,
       count(*) as listing_count,
       count(*) filter (where status = 'active') as active_listings,
       count(*) filter (where status = 'sold') as sold_listings,
       100.0 * count(*) filter (where status = 'sold') / count(*) as conversion_pct,
       cast(avg(current_price_eur) as decimal(14,6)) as avg_asking_price,
       avg(hours_on_market) as avg_hours_on_market
from ({DIM_LISTINGS_SQL}) d
group by all
"""

MV_ENGAGEMENT_SQL = f"""
select event_date, event_type, category, city,
       count(*) as event_count, count(distinct user_id) as unique_users,
       count(distinct listing_id) as unique_listings,
       count(*) filter (where event_type = 'bid') as bids,
       count(*) filter (where event_type = 'message') as messages
from ({FCT_EVENTS_SQL}) e
group by all
"""

KPI_TOTALS_SQL = f"""
with s as (
  select sum(amount_eur) as gmv_eur, count(*) as sales_count,
         sum(fee_eur) as fee_revenue_eur,
         quantile_cont(hours_to_sell, 0.5) as median_hours_to_sell
  from ({FCT_TRANSACTIONS_SQL}) f),
c as (
  select 100.0 * count(*) filter (where status = 'sold') / nullif(count(*), 0) as conversion_pct
  from ({DIM_LISTINGS_SQL}) d)
select * from s cross join c
"""

GMV_BY_DAY_SQL = f"""
select sold_date, sum(amount_eur) as gmv_eur, count(*) as sales_count
from ({FCT_TRANSACTIONS_SQL}) f group by 1
"""

GMV_BY_CATEGORY_SQL = f"""
select category, sum(amount_eur) as gmv_eur, count(*) as sales_count
from ({FCT_TRANSACTIONS_SQL}) f group by 1
"""

CONVERSION_BY_CATEGORY_SQL = f"""
select category,
       round(100.0 * count(*) filter (where status = 'sold') / count(*), 1) as conversion_pct,
       count(*) as listing_count
from ({DIM_LISTINGS_SQL}) d group by 1
"""

ENGAGEMENT_FUNNEL_SQL = f"""
select event_type, count(*) as events from ({FCT_EVENTS_SQL}) e group by 1
"""

GMV_BY_KYC_SQL = f"""
with f as ({FCT_TRANSACTIONS_SQL}), u as ({DIM_USERS_SQL})
select case when u.kyc_verified then 'verified' else 'not verified' end as kyc_status,
       sum(f.amount_eur) as gmv_eur
from f left join u on f.seller_id = u.user_id
group by 1
"""

DASHBOARD_REFRESH_SQL = f"""
with k as ({KPI_TOTALS_SQL})
select 'gmv_total' as widget, cast(null as varchar) as label, cast(gmv_eur as double) as value from k
union all select 'sales_total', null, cast(sales_count as double) from k
union all select 'conversion_pct', null, cast(conversion_pct as double) from k
union all select 'median_hours_to_sell', null, cast(median_hours_to_sell as double) from k
union all select 'gmv_by_day', strftime(sold_date, '%Y-%m-%d'), cast(gmv_eur as double)
  from ({GMV_BY_DAY_SQL}) d
union all select 'gmv_by_category', category, cast(gmv_eur as double) from ({GMV_BY_CATEGORY_SQL}) c
union all select 'conversion_by_category', category, cast(conversion_pct as double)
  from ({CONVERSION_BY_CATEGORY_SQL}) v
union all select 'engagement_funnel', event_type, cast(events as double) from ({ENGAGEMENT_FUNNEL_SQL}) e
union all select 'gmv_by_kyc', kyc_status, cast(gmv_eur as double) from ({GMV_BY_KYC_SQL}) y
"""


def weekly_sales_by_category_and_kyc(m: Model) -> DataFrame:
    """An example of the metric layer at a caller-chosen grain: sales
    measures per sale week (an expression over the sale date), category and
    seller verification. Every value is aggregated from sales rows."""
    week = Derived("sold_week", "sold_date", lambda c: F.date_trunc("week", c).cast("date"))
    return m.sales.query(
        [week, "category", "seller_kyc"], ["gmv_eur", "sales_count", "median_hours_to_sell"]
    )


WEEKLY_SALES_BY_CATEGORY_AND_KYC_SQL = f"""
with f as ({FCT_TRANSACTIONS_SQL}), u as ({DIM_USERS_SQL})
select cast(date_trunc('week', f.sold_date) as date) as sold_week, f.category,
       u.kyc_verified as seller_kyc, sum(f.amount_eur) as gmv_eur, count(*) as sales_count,
       quantile_cont(f.hours_to_sell, 0.5) as median_hours_to_sell
from f left join u on f.seller_id = u.user_id
group by all
"""
