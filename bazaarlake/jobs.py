"""Entry points: each job takes a session and a lake folder and returns the
result as a DataFrame (lazy unless the job has to write state first).

The lake folder holds the bronze tables described in ``bazaarlake.lake``.
Jobs with a time parameter take it as ISO text; their defaults are noted.
Each job delegates to the like-named function of a ``plans`` or ``sources``
module, whose docstring says what it computes and how it is planned:
staging and silver tables (``plans.staging``, ``plans.silver``), the star
schema (``plans.gold``), metric views and dashboard datasets
(``plans.views``, ``plans.dashboard``), reports (``plans.reports``, ``plans.follow_ups``),
point-in-time lookups, paging and freshness (``plans.lookups``), checks and
audits (``plans.audits``), raw pages and loads (``sources.pages``,
``sources.loads``), catalog publishing and the checked build
(``sources.catalog``, ``plans.build``), snapshot history
(``plans.history``) and load-by-load maintenance (``plans.incremental``).
Stateful jobs write under a new folder below ``spark.checkpoint.dir``
unless a folder is passed in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlake.lake import Lake
from bazaarlake.plans import audits, build, dashboard, descriptions, follow_ups, history, incremental, lookups, releases, reports
from bazaarlake.plans.model import GOLD_TABLES, SILVER_TABLES, Model
from bazaarlake.schemas import bronze_schema
from bazaarlake.session import work_dir
from bazaarlake.sources import catalog, loads, pages

# staging


def stg_users(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Model.at(spark, lake_dir).stg_users


def stg_listings(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Model.at(spark, lake_dir).stg_listings


def stg_transactions(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Model.at(spark, lake_dir).stg_transactions


def stg_events(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Model.at(spark, lake_dir).stg_events


def stg_listings_full(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Model.at(spark, lake_dir).stg_listings_full


# silver


def listings_current(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Model.at(spark, lake_dir).listings_current


def listing_price_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Model.at(spark, lake_dir).listing_price_history


def silver_users(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Model.at(spark, lake_dir).users


def silver_transactions(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Model.at(spark, lake_dir).transactions


def silver_events(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Model.at(spark, lake_dir).events


# gold


def dim_listings(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Model.at(spark, lake_dir).dim_listings


def dim_users(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Model.at(spark, lake_dir).dim_users


def fct_transactions(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Model.at(spark, lake_dir).fct_transactions


def fct_events(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Model.at(spark, lake_dir).fct_events


# metric views at full grain, and the dashboard datasets


def mv_sales(spark: SparkSession, lake_dir: str) -> DataFrame:
    return dashboard.full_grain(Model.at(spark, lake_dir).sales)


def mv_listings(spark: SparkSession, lake_dir: str) -> DataFrame:
    return dashboard.full_grain(Model.at(spark, lake_dir).listings)


def mv_engagement(spark: SparkSession, lake_dir: str) -> DataFrame:
    return dashboard.full_grain(Model.at(spark, lake_dir).engagement)


def kpi_totals(spark: SparkSession, lake_dir: str) -> DataFrame:
    return dashboard.kpi_totals(Model.at(spark, lake_dir))


def gmv_by_day(spark: SparkSession, lake_dir: str) -> DataFrame:
    return dashboard.gmv_by_day(Model.at(spark, lake_dir))


def gmv_by_category(spark: SparkSession, lake_dir: str) -> DataFrame:
    return dashboard.gmv_by_category(Model.at(spark, lake_dir))


def conversion_by_category(spark: SparkSession, lake_dir: str) -> DataFrame:
    return dashboard.conversion_by_category(Model.at(spark, lake_dir))


def engagement_funnel(spark: SparkSession, lake_dir: str) -> DataFrame:
    return dashboard.engagement_funnel(Model.at(spark, lake_dir))


def gmv_by_kyc(spark: SparkSession, lake_dir: str) -> DataFrame:
    return dashboard.gmv_by_kyc(Model.at(spark, lake_dir))


def dashboard_refresh(spark: SparkSession, lake_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the six datasets under ``out_dir`` (a new folder under the
    checkpoint root by default) and return the widget values."""
    return dashboard.refresh_dashboard(
        Model.at(spark, lake_dir), out_dir or work_dir(spark, "dashboard")
    )


# reports


def seller_scorecard(spark: SparkSession, lake_dir: str) -> DataFrame:
    return reports.seller_scorecard(Model.at(spark, lake_dir))


def gmv_by_day_category(spark: SparkSession, lake_dir: str) -> DataFrame:
    return reports.gmv_by_day_category(Model.at(spark, lake_dir))


def rolling_7day_gmv(spark: SparkSession, lake_dir: str) -> DataFrame:
    return reports.rolling_7day_gmv(Model.at(spark, lake_dir))


def price_drop_effect(spark: SparkSession, lake_dir: str) -> DataFrame:
    return reports.price_drop_effect(Model.at(spark, lake_dir))


def listing_engagement_funnel(spark: SparkSession, lake_dir: str) -> DataFrame:
    return reports.listing_engagement_funnel(Model.at(spark, lake_dir))


def top_sellers_by_gmv(spark: SparkSession, lake_dir: str) -> DataFrame:
    return reports.top_sellers_by_gmv(Model.at(spark, lake_dir))


def top_viewed_listings(spark: SparkSession, lake_dir: str) -> DataFrame:
    return reports.top_viewed_listings(Model.at(spark, lake_dir))


def approx_top_viewed_listings(spark: SparkSession, lake_dir: str) -> DataFrame:
    return reports.approx_top_viewed_listings(Model.at(spark, lake_dir))


def repeat_buyers(spark: SparkSession, lake_dir: str) -> DataFrame:
    return reports.repeat_buyers(Model.at(spark, lake_dir))


def hourly_sessions(spark: SparkSession, lake_dir: str) -> DataFrame:
    return reports.hourly_sessions(Model.at(spark, lake_dir))


def session_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    return reports.session_summary(Model.at(spark, lake_dir))


def conversion_by_city_brand(spark: SparkSession, lake_dir: str) -> DataFrame:
    return reports.conversion_by_city_brand(Model.at(spark, lake_dir))


def scraper_traffic_share(spark: SparkSession, lake_dir: str) -> DataFrame:
    return reports.scraper_traffic_share(Model.at(spark, lake_dir))


def approx_unique_users_by_day(spark: SparkSession, lake_dir: str) -> DataFrame:
    return reports.approx_unique_users_by_day(Model.at(spark, lake_dir))


def approx_median_hours_to_sell(spark: SparkSession, lake_dir: str) -> DataFrame:
    return reports.approx_median_hours_to_sell(Model.at(spark, lake_dir))


def conversion_by_price_band(spark: SparkSession, lake_dir: str) -> DataFrame:
    return reports.conversion_by_price_band(Model.at(spark, lake_dir))


def daily_active_listings(spark: SparkSession, lake_dir: str) -> DataFrame:
    return reports.daily_active_listings(Model.at(spark, lake_dir))


def sample_listings_by_category(
    spark: SparkSession, lake_dir: str, fraction: float = 0.01, seed: int = 17
) -> DataFrame:
    return reports.sample_listings_by_category(Model.at(spark, lake_dir), fraction, seed)


# point-in-time lookups, paging, freshness

DEFAULT_AS_OF = lookups.DEFAULT_AS_OF
DEFAULT_SINCE = lookups.DEFAULT_SINCE
DEFAULT_NOW = lookups.DEFAULT_NOW


def listing_state_as_of(spark: SparkSession, lake_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return lookups.listing_state_as_of(Model.at(spark, lake_dir), as_of)


def active_extract(spark: SparkSession, lake_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return lookups.active_extract(Model.at(spark, lake_dir), as_of)


def entity_counts_as_of(spark: SparkSession, lake_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return lookups.entity_counts_as_of(Model.at(spark, lake_dir), as_of)


def changed_since(spark: SparkSession, lake_dir: str, since: str | None = DEFAULT_SINCE) -> DataFrame:
    return lookups.changed_since(Model.at(spark, lake_dir), since)


def events_in_window(
    spark: SparkSession, lake_dir: str, until: str = DEFAULT_AS_OF, since: str | None = None
) -> DataFrame:
    return lookups.events_in_window(Model.at(spark, lake_dir), until, since)


def sales_from_listings(spark: SparkSession, lake_dir: str) -> DataFrame:
    return lookups.sales_from_listings(Model.at(spark, lake_dir))


def fee_audit(spark: SparkSession, lake_dir: str) -> DataFrame:
    return lookups.fee_audit(Model.at(spark, lake_dir))


def keyset_page(
    spark: SparkSession, lake_dir: str, after: tuple[str, str] | None = None, limit: int = 500
) -> DataFrame:
    """One page of the users feed; ``after`` is an (updated_at, user_id) pair."""
    return lookups.users_page(Model.at(spark, lake_dir), after, limit)


def source_freshness(spark: SparkSession, lake_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    return lookups.source_freshness(Model.at(spark, lake_dir), now)


# checks and audits


def check_unique(spark: SparkSession, lake_dir: str) -> DataFrame:
    return audits.check_unique_events(Model.at(spark, lake_dir))


def check_not_null(spark: SparkSession, lake_dir: str) -> DataFrame:
    return audits.check_not_null_listings(Model.at(spark, lake_dir))


def check_accepted_values(spark: SparkSession, lake_dir: str) -> DataFrame:
    return audits.check_accepted_values(Model.at(spark, lake_dir))


def check_relationships(spark: SparkSession, lake_dir: str) -> DataFrame:
    return audits.check_relationships(Model.at(spark, lake_dir))


def orphan_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    return audits.orphan_report(Model.at(spark, lake_dir))


def duplicate_delivery_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    return audits.duplicate_delivery_report(Model.at(spark, lake_dir))


def late_arrival_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    return audits.late_arrival_report(Model.at(spark, lake_dir))


def extract_feed_reconciliation(spark: SparkSession, lake_dir: str) -> DataFrame:
    return audits.extract_feed_reconciliation(Model.at(spark, lake_dir))


# raw pages and loads


def bad_page_quarantine(spark: SparkSession, lake_dir: str) -> DataFrame:
    return pages.bad_pages(Lake(spark, lake_dir).pages())


def feed_page_scan(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Items of the events feed's raw pages under the declared item schema."""
    return pages.feed_page_scan(Lake(spark, lake_dir).pages(), "events")


def paged_feed_source(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The transactions feed read by following each run's page chain."""
    return pages.paged_feed_source(Lake(spark, lake_dir).pages(), "transactions")


def inferred_schema_load(spark: SparkSession, lake_dir: str, table_dir: str | None = None) -> DataFrame:
    """Listing items loaded with inferred, merged schemas."""
    return pages.inferred_schema_load(
        spark, Lake(spark, lake_dir).pages(), "listings", table_dir or work_dir(spark, "inferred")
    )


def hourly_feed_ingest(spark: SparkSession, lake_dir: str, out_lake: str | None = None) -> DataFrame:
    """Raw pages of the four feeds into bronze tables under ``out_lake``."""
    return loads.hourly_feed_ingest(
        spark, Lake(spark, lake_dir).pages(), out_lake or work_dir(spark, "ingest")
    )


def replace_load(spark: SparkSession, lake_dir: str, table_root: str | None = None) -> DataFrame:
    """Each extract replaces the table in turn; returns the table read back."""
    lake = Lake(spark, lake_dir)
    root = table_root or work_dir(spark, "listings_full")
    extracts = lake.extracts()
    cur = loads.current_version(spark, root)
    version = 0 if cur is None else cur[0] + 1
    for (load_id,) in extracts.select("_load_id").distinct().orderBy("_load_id").collect():
        loads.replace_load(spark, extracts.filter(F.col("_load_id") == load_id), root, version)
        version += 1
    return loads.read_current(spark, root, bronze_schema("listings"))


# The loader's first cursor value per feed.
INITIAL_WATERMARKS = {
    "users": "2026-07-01T00:00:00Z",
    "listings": "2026-08-15T00:00:00Z",
    "transactions": "2026-08-15T00:00:00Z",
    "events": "2026-08-21T00:00:00Z",
}


def watermark_load(
    spark: SparkSession, lake_dir: str, out_dir: str | None = None, feed: str = "listings"
) -> DataFrame:
    """Load a feed with a strict high-water mark; returns the rows this run
    kept. The table and its watermark are stored under ``out_dir``."""
    out = out_dir or work_dir(spark, "watermark")
    return loads.watermark_load(
        spark, Lake(spark, lake_dir).feed(feed), feed, f"{out}/bronze_{feed}.parquet", f"{out}/state",
        INITIAL_WATERMARKS[feed],
    )


def users_watermark_load(spark: SparkSession, lake_dir: str, out_dir: str | None = None) -> DataFrame:
    return watermark_load(spark, lake_dir, out_dir, "users")


def transactions_watermark_load(spark: SparkSession, lake_dir: str, out_dir: str | None = None) -> DataFrame:
    return watermark_load(spark, lake_dir, out_dir, "transactions")


def events_watermark_load(spark: SparkSession, lake_dir: str, out_dir: str | None = None) -> DataFrame:
    return watermark_load(spark, lake_dir, out_dir, "events")


def incremental_feed_load(spark: SparkSession, lake_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load all four feeds past their watermarks into the lake at ``out_dir``; returns the account per load."""
    lake = Lake(spark, lake_dir)
    feeds = {feed: lake.feed(feed) for feed in INITIAL_WATERMARKS}
    return loads.incremental_feed_load(spark, feeds, out_dir or work_dir(spark, "incremental"), INITIAL_WATERMARKS)


def bronze_registration(spark: SparkSession, lake_dir: str, database: str = "bronze") -> DataFrame:
    """Register the bronze locations as external tables and count their
    rows by name."""
    names = catalog.register_bronze(spark, lake_dir, database, f"{work_dir(spark, 'catalog')}/{database}.db")
    return catalog.row_counts(spark, names)


def publish_view(spark: SparkSession, lake_dir: str, schema: str = "silver") -> DataFrame:
    return build.publish_views(spark, lake_dir, work_dir(spark, "views"), schema)


def publish_gold_tables(spark: SparkSession, lake_dir: str, database: str = "gold") -> DataFrame:
    return build.publish_gold_tables(spark, Model.at(spark, lake_dir), work_dir(spark, "gold"), database)


def external_table_scan(spark: SparkSession, lake_dir: str, database: str = "bronze") -> DataFrame:
    """Register the bronze locations and scan the listings feed by name."""
    catalog.register_bronze(spark, lake_dir, database, f"{work_dir(spark, 'catalog')}/{database}.db")
    return spark.table(f"{database}.listings")


def widget_rollup(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The nine widgets' values computed straight from the six datasets."""
    m = Model.at(spark, lake_dir)
    return dashboard.widget_values({name: build(m) for name, build in dashboard.DATASETS.items()})


def column_statistics(spark: SparkSession, lake_dir: str) -> DataFrame:
    return build.gold_column_statistics(Model.at(spark, lake_dir))


def checked_build(spark: SparkSession, lake_dir: str, history_dir: str | None = None) -> DataFrame:
    """The declared data checks; gold is published if all pass. Pass the same
    ``history_dir`` each time to keep the listing history between builds."""
    return build.checked_build(spark, lake_dir, work_dir(spark, "build"), history_dir)


def successive_builds(spark: SparkSession, lake_dir: str, root: str | None = None) -> DataFrame:
    """One transform build per full extract, sharing the listing history stored under ``root``."""
    return releases.successive_builds(spark, lake_dir, root or work_dir(spark, "builds"))


def trial_build(spark: SparkSession, lake_dir: str, schema: str = "ci") -> DataFrame:
    """Build everything in one schema and compare its gold tables with production."""
    return releases.trial_build(spark, lake_dir, work_dir(spark, "trial"), schema)


def data_dictionary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Publish silver and gold, and list all their columns with descriptions and filled rows."""
    work = work_dir(spark, "dictionary")
    catalog.register_bronze(spark, lake_dir, "bronze", f"{work}/bronze.db")
    build.create_views(spark, "silver", work)
    m = Model.at(spark, lake_dir)
    build.publish_gold(spark, {n: getattr(m, n) for n in GOLD_TABLES}, "gold", work)
    return descriptions.data_dictionary(spark, [f"silver.{n}" for n in SILVER_TABLES] + [f"gold.{n}" for n in GOLD_TABLES])


# follow-ups


def relisted_items(spark: SparkSession, lake_dir: str) -> DataFrame:
    return follow_ups.relisted_items(Model.at(spark, lake_dir))


def state_at_event(spark: SparkSession, lake_dir: str) -> DataFrame:
    return lookups.state_at_event(Model.at(spark, lake_dir))


def price_drop_alerts(spark: SparkSession, lake_dir: str) -> DataFrame:
    return follow_ups.price_drop_alerts(Model.at(spark, lake_dir))


def user_cohort_retention(spark: SparkSession, lake_dir: str) -> DataFrame:
    return follow_ups.user_cohort_retention(Model.at(spark, lake_dir))


def sales_reconciliation(spark: SparkSession, lake_dir: str) -> DataFrame:
    return follow_ups.sales_reconciliation(Model.at(spark, lake_dir))


def gmv_restatement(spark: SparkSession, lake_dir: str) -> DataFrame:
    return follow_ups.gmv_restatement(Model.at(spark, lake_dir))


# snapshot history


def listings_scd2(spark: SparkSession, lake_dir: str, store_root: str | None = None) -> DataFrame:
    """Fold every full extract into the stored listing history."""
    return history.history_rows(_folded(spark, lake_dir, store_root))


def _folded(spark: SparkSession, lake_dir: str, store_root: str | None) -> DataFrame:
    return history.fold_extracts(
        spark, Lake(spark, lake_dir).extracts(), store_root or work_dir(spark, "listings_scd2")
    )


def scd2_hard_deletes(spark: SparkSession, lake_dir: str, store_root: str | None = None) -> DataFrame:
    """Stored versions closed because the listing vanished from an extract."""
    return history.hard_deletes(_folded(spark, lake_dir, store_root))


def listings_as_of_snapshot(
    spark: SparkSession, lake_dir: str, as_of: str = DEFAULT_AS_OF, store_root: str | None = None
) -> DataFrame:
    return history.as_of_snapshot(listings_scd2(spark, lake_dir, store_root), as_of)


def metric_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Sales measures at a caller-chosen grain (week, category, seller
    verification); see ``MetricView.query`` for any other grain."""
    return dashboard.weekly_sales_by_category_and_kyc(Model.at(spark, lake_dir))


# load-by-load maintenance


def incremental_fact_refresh(
    spark: SparkSession, lake_dir: str, store_root: str | None = None, loads_per_step: int = 512
) -> DataFrame:
    """Refresh the stored facts load by load and return fct_transactions;
    the stored fct_events is kept current the same way."""
    root = store_root or work_dir(spark, "facts")
    incremental.refresh_facts(spark, Lake(spark, lake_dir), root, loads_per_step)
    return incremental.stored_fct_transactions(spark, root)


def hourly_cycle_replay(spark: SparkSession, lake_dir: str, runs_per_cycle: int = 1024) -> DataFrame:
    """Ingest and rebuild cycle by cycle; KPI totals after the last cycle."""
    return incremental.hourly_cycle_replay(
        spark, Lake(spark, lake_dir), work_dir(spark, "cycles"), runs_per_cycle
    )
