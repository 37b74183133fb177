"""The transform job: publish staging and silver as views, fold the extracts
into the snapshot history, rebuild gold, run the declared checks and
publish gold and the metric views only when every check passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlake.operators import quality
from bazaarlake.plans.audits import EVENT_TYPES, LISTING_STATUSES
from bazaarlake.plans.descriptions import TABLES, column_descriptions
from bazaarlake.plans.history import fold_extracts
from bazaarlake.plans.model import GOLD_TABLES, Model
from bazaarlake.sources import catalog

# Views published for staging and silver, in dependency order. Their SQL
# reads the registered bronze tables, so a view stores nothing and shows
# new loads as soon as they are registered.
VIEW_NAMES = [
    "stg_users", "stg_listings", "stg_transactions", "stg_events", "stg_listings_full",
    "users", "transactions", "events", "listings_current", "listing_price_history",
]


def _latest(inner: str, partition: str, order: str, cols: str) -> str:
    return (
        f"SELECT {cols} FROM (SELECT t.*, row_number() OVER (PARTITION BY {partition} "
        f"ORDER BY {order}) AS __rn FROM ({inner}) t) s WHERE __rn = 1"
    )


def view_sql(bronze: str, schema: str) -> dict[str, str]:
    """Spark SQL of each staging and silver view over ``bronze`` tables.

    Sales and events are shuffled before they are sorted, as in ``plans.staging``.
    """
    lcols = ("listing_id, seller_id, title, category, subcategory, brand, `condition`, price_eur, "
             "city, status, created_at, updated_at")
    typed_l = (
        "SELECT listing_id, seller_id, title, category, subcategory, brand, `condition`, "
        "CAST(price_eur AS DECIMAL(10,2)) AS price_eur, city, status, "
        "CAST(created_at AS TIMESTAMP) AS created_at, CAST(updated_at AS TIMESTAMP) AS updated_at, _load_id "
        "FROM {src}"
    )
    ucols = "user_id, username, city, province, kyc_verified, created_at, updated_at, _load_id"
    typed_u = (
        "SELECT user_id, username, city, province, kyc_verified, CAST(created_at AS TIMESTAMP) AS created_at, "
        f"CAST(updated_at AS TIMESTAMP) AS updated_at, _load_id FROM {bronze}.users"
    )
    tcols = ("transaction_id, listing_id, seller_id, buyer_id, amount_eur, fee_eur, payment_method, "
             "created_at, _load_id")
    typed_t = (
        "SELECT /*+ REPARTITION(transaction_id) */ transaction_id, listing_id, seller_id, buyer_id, CAST(amount_eur AS DECIMAL(10,2)) AS amount_eur, "
        "CAST(fee_eur AS DECIMAL(10,2)) AS fee_eur, payment_method, CAST(created_at AS TIMESTAMP) AS created_at, "
        f"_load_id FROM {bronze}.transactions"
    )
    ecols = "event_id, event_type, listing_id, user_id, session_id, occurred_at, _load_id"
    typed_e = (
        "SELECT /*+ REPARTITION(event_id) */ event_id, event_type, listing_id, user_id, session_id, "
        f"CAST(occurred_at AS TIMESTAMP) AS occurred_at, _load_id FROM {bronze}.events"
    )
    return {
        "stg_users": _latest(typed_u, "user_id", "updated_at DESC, _load_id DESC", ucols),
        "stg_listings": _latest(typed_l.format(src=f"{bronze}.listings"), "listing_id, updated_at",
                                "_load_id DESC", lcols + ", _load_id"),
        "stg_transactions": _latest(typed_t, "transaction_id", "_load_id DESC", tcols),
        "stg_events": _latest(typed_e, "event_id", "_load_id DESC", ecols),
        "stg_listings_full": f"SELECT {lcols} FROM ("
                             + typed_l.format(src=f"{bronze}.listings_full") + ") t",
        "users": f"SELECT user_id, username, city, province, kyc_verified, created_at FROM {schema}.stg_users",
        "transactions": ("SELECT transaction_id, listing_id, seller_id, buyer_id, amount_eur, fee_eur, "
                         f"payment_method, created_at FROM {schema}.stg_transactions"),
        "events": ("SELECT event_id, event_type, listing_id, user_id, session_id, occurred_at "
                   f"FROM {schema}.stg_events"),
        "listings_current": _latest(typed_l.format(src=f"{bronze}.listings"), "listing_id",
                                    "updated_at DESC, _load_id DESC", lcols),
        "listing_price_history": (
            "SELECT listing_id, price_eur, status, updated_at AS valid_from, "
            "lead(updated_at) OVER (PARTITION BY listing_id ORDER BY updated_at) AS valid_to "
            f"FROM {schema}.stg_listings"
        ),
    }


def create_views(spark: SparkSession, schema: str, work: str, bronze: str = "bronze") -> None:
    """Create or replace the ten described views in ``schema`` over the registered ``bronze`` tables."""
    catalog.ensure_database(spark, schema, f"{work}/{schema}.db")
    for name, sql in view_sql(bronze, schema).items():
        catalog.create_view(spark, f"{schema}.{name}", sql, TABLES[name], column_descriptions(name, spark.sql(sql).columns))


def publish_views(
    spark: SparkSession, lake_dir: str, work: str, schema: str = "silver", bronze: str = "bronze"
) -> DataFrame:
    """Register bronze, create or replace the ten views in ``schema`` and
    return the row count read through each view."""
    catalog.register_bronze(spark, lake_dir, bronze, f"{work}/{bronze}.db")
    create_views(spark, schema, work, bronze)
    counts = catalog.row_counts(spark, [f"{schema}.{v}" for v in VIEW_NAMES], "view_name")
    return counts.select(
        F.lit(schema).alias("schema_name"),
        F.substring_index("view_name", ".", -1).alias("view_name"),
        "rows",
    )


def publish_gold(
    spark: SparkSession, frames: dict[str, DataFrame], database: str, work: str, statistics: bool = True
) -> dict[str, str]:
    """Write and publish the four gold tables; returns where their files lie."""
    catalog.ensure_database(spark, database, f"{work}/{database}.db")
    return {
        name: catalog.publish_table(spark, frames[name], f"{database}.{name}", f"{work}/tables", TABLES[name],
                                    column_descriptions(name, frames[name].columns), statistics)
        for name in GOLD_TABLES
    }


def release_gold(spark: SparkSession, candidate: dict[str, str], database: str, work: str) -> None:
    """Publish gold tables from files already written and checked."""
    catalog.ensure_database(spark, database, f"{work}/{database}.db")
    for name, path in candidate.items():
        schema = spark.read.parquet(path).schema
        catalog.publish_files(spark, f"{database}.{name}", path, schema, TABLES[name], column_descriptions(name, schema.names))


def publish_gold_tables(spark: SparkSession, m: Model, work: str, database: str = "gold") -> DataFrame:
    """Rebuild the four gold tables in full under ``database`` and return
    rows (read back by name) and column count of each."""
    frames = {n: getattr(m, n) for n in GOLD_TABLES}
    publish_gold(spark, frames, database, work)
    parts = [
        spark.table(f"{database}.{n}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(f"{database}.{n}").alias("table_name"), "rows",
            F.lit(len(spark.table(f"{database}.{n}").columns)).cast("bigint").alias("columns"),
        )
        for n in GOLD_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gold_column_statistics(m: Model) -> DataFrame:
    parts = [catalog.column_statistics(getattr(m, n), n) for n in GOLD_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _counts(df: DataFrame, checks: list[tuple[str, object]]) -> DataFrame:
    """Several failure counts over one table in one aggregation pass."""
    row = df.agg(F.array(*[
        F.struct(F.lit(name).alias("check"), expr.alias("failures")) for name, expr in checks
    ]).alias("a"))
    return row.select(F.inline("a"))


def declared_checks(
    users: DataFrame, transactions: DataFrame, events: DataFrame, listings_current: DataFrame,
    listing_price_history: DataFrame, dim_users: DataFrame, dim_listings: DataFrame,
    fct_transactions: DataFrame, fct_events: DataFrame,
) -> DataFrame:
    """The 29 declared data checks: (check, failures, passed)."""
    def nn(c):
        return F.count_if(F.col(c).isNull())

    def outside(c, values):
        return F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*values))

    keyed = [
        ("users", users, "user_id"), ("transactions", transactions, "transaction_id"),
        ("events", events, "event_id"), ("listings_current", listings_current, "listing_id"),
        ("dim_users", dim_users, "user_id"), ("dim_listings", dim_listings, "listing_id"),
        ("fct_transactions", fct_transactions, "transaction_id"), ("fct_events", fct_events, "event_id"),
    ]
    parts = [
        quality.unique_failures(df, key).select(F.lit(f"unique:{t}.{key}").alias("check"), "failures")
        for t, df, key in keyed
    ]
    extra_nn = {
        "listings_current": ["status", "price_eur", "seller_id"],
        "transactions": ["listing_id", "amount_eur"],
        "fct_transactions": ["listing_id", "amount_eur"],
        "fct_events": ["event_type"],
    }
    accepted = {
        "listings_current": [("status", LISTING_STATUSES)],
        "events": [("event_type", EVENT_TYPES)],
    }
    for t, df, key in keyed:
        checks = [(f"not_null:{t}.{c}", nn(c)) for c in [key] + extra_nn.get(t, [])]
        checks += [(f"accepted_values:{t}.{c}", outside(c, v)) for c, v in accepted.get(t, [])]
        parts.append(_counts(df, checks))
    parts.append(_counts(listing_price_history, [("not_null:listing_price_history.listing_id", nn("listing_id"))]))
    parts.append(quality.relationship_failures(listings_current, "seller_id", users, "user_id").select(
        F.lit("relationships:listings_current.seller_id").alias("check"), "failures"))
    parts.append(quality.relationship_failures(fct_transactions, "listing_id", dim_listings, "listing_id").select(
        F.lit("relationships:fct_transactions.listing_id").alias("check"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check", F.col("failures").cast("bigint"), (F.col("failures") == 0).alias("passed"))


def metric_view_sql(gold: str) -> dict[str, str]:
    """The three metric views at full grain, as Spark SQL over gold."""
    return {
        "mv_sales": (
            "SELECT f.sold_date, u.kyc_verified AS seller_kyc, f.category, f.brand, f.city, f.payment_method, "
            "sum(f.amount_eur) AS gmv_eur, sum(f.fee_eur) AS fee_revenue_eur, count(1) AS sales_count, "
            "avg(f.amount_eur) AS avg_sale_price, avg(f.hours_to_sell) AS avg_hours_to_sell, "
            "median(f.hours_to_sell) AS median_hours_to_sell "
            f"FROM {gold}.fct_transactions f LEFT JOIN {gold}.dim_users u ON f.seller_id = u.user_id "
            "GROUP BY ALL"
        ),
        "mv_listings": (
            "SELECT category, brand, city, status, to_date(created_at) AS listed_date, count(1) AS listing_count, "
            "count_if(status = 'active') AS active_listings, count_if(status = 'sold') AS sold_listings, "
            "try_divide(100 * count_if(status = 'sold'), count(1)) AS conversion_pct, "
            "avg(current_price_eur) AS avg_asking_price, avg(hours_on_market) AS avg_hours_on_market "
            f"FROM {gold}.dim_listings GROUP BY ALL"
        ),
        "mv_engagement": (
            "SELECT event_date, event_type, category, city, count(1) AS event_count, "
            "count(DISTINCT user_id) AS unique_users, count(DISTINCT listing_id) AS unique_listings, "
            "count_if(event_type = 'bid') AS bids, count_if(event_type = 'message') AS messages "
            f"FROM {gold}.fct_events GROUP BY ALL"
        ),
    }


def checked_build(spark: SparkSession, lake_dir: str, work: str, history_dir: str | None = None) -> DataFrame:
    """Bronze to silver, snapshot and gold with the declared checks.

    Gold is rebuilt into a candidate database first and the checks run on
    what would be published; ``gold`` and its metric views are replaced only
    when all checks pass. Returns the check results as stored for the run.
    """
    m = Model.at(spark, lake_dir)
    publish_views(spark, lake_dir, work, "silver", "bronze")
    fold_extracts(spark, m.lake.extracts(), history_dir or f"{work}/listings_scd2")
    frames = {n: getattr(m, n) for n in GOLD_TABLES}
    written = publish_gold(spark, frames, "gold_candidate", work, statistics=False)
    cand = {n: spark.table(f"gold_candidate.{n}") for n in GOLD_TABLES}
    checks = declared_checks(
        m.users, m.transactions, m.events, m.listings_current, m.listing_price_history,
        cand["dim_users"], cand["dim_listings"], cand["fct_transactions"], cand["fct_events"],
    )
    results_path = f"{work}/check_results"
    checks.write.mode("errorifexists").parquet(results_path)
    results = spark.read.parquet(results_path)
    if results.filter(~F.col("passed")).isEmpty():
        release_gold(spark, written, "gold", work)
        for name, sql in metric_view_sql("gold").items():
            spark.sql(f"CREATE OR REPLACE VIEW gold.{name} AS {sql}")
    return results


BRONZE_REGISTRATION_SQL = """
select 'bronze.users' as table_name, count(*) as rows from bronze_users
union all select 'bronze.listings', count(*) from bronze_listings
union all select 'bronze.transactions', count(*) from bronze_transactions
union all select 'bronze.events', count(*) from bronze_events
union all select 'bronze.listings_full', count(*) from listing_extracts
  where _load_id = (select max(_load_id) from listing_extracts)
"""


def _view_oracles():
    from bazaarlake.plans import silver, staging

    return [
        ("stg_users", staging.STG_USERS_SQL), ("stg_listings", staging.STG_LISTINGS_SQL),
        ("stg_transactions", staging.STG_TRANSACTIONS_SQL), ("stg_events", staging.STG_EVENTS_SQL),
        ("stg_listings_full", staging.STG_LISTINGS_FULL_SQL), ("users", silver.SILVER_USERS_SQL),
        ("transactions", silver.SILVER_TRANSACTIONS_SQL), ("events", silver.SILVER_EVENTS_SQL),
        ("listings_current", silver.LISTINGS_CURRENT_SQL),
        ("listing_price_history", silver.LISTING_PRICE_HISTORY_SQL),
    ]


PUBLISH_VIEW_SQL = "select * from (" + " union all ".join(
    f"select 'silver' as schema_name, '{n}' as view_name, count(*) as rows from ({sql}) x"
    for n, sql in _view_oracles()
) + ") v"


def _gold_oracles():
    from bazaarlake.plans import gold

    return [
        ("dim_users", gold.DIM_USERS_SQL, 8), ("dim_listings", gold.DIM_LISTINGS_SQL, 14),
        ("fct_transactions", gold.FCT_TRANSACTIONS_SQL, 14), ("fct_events", gold.FCT_EVENTS_SQL, 10),
    ]


PUBLISH_GOLD_TABLES_SQL = " union all ".join(
    f"select 'gold.{n}' as table_name, count(*) as rows, cast({k} as bigint) as columns from ({sql}) x"
    for n, sql, k in _gold_oracles()
)


def _checked_build_sql() -> str:
    from bazaarlake.plans import gold, silver

    t = {
        "users": silver.SILVER_USERS_SQL, "transactions": silver.SILVER_TRANSACTIONS_SQL,
        "events": silver.SILVER_EVENTS_SQL, "listings_current": silver.LISTINGS_CURRENT_SQL,
        "listing_price_history": silver.LISTING_PRICE_HISTORY_SQL,
        "dim_users": gold.DIM_USERS_SQL, "dim_listings": gold.DIM_LISTINGS_SQL,
        "fct_transactions": gold.FCT_TRANSACTIONS_SQL, "fct_events": gold.FCT_EVENTS_SQL,
    }
    keys = [("users", "user_id"), ("transactions", "transaction_id"), ("events", "event_id"),
            ("listings_current", "listing_id"), ("dim_users", "user_id"), ("dim_listings", "listing_id"),
            ("fct_transactions", "transaction_id"), ("fct_events", "event_id")]
    parts = []
    for tab, key in keys:
        parts.append(f"select 'unique:{tab}.{key}' as \"check\", (select count(*) from (select {key} from "
                     f"({t[tab]}) x where {key} is not null group by 1 having count(*) > 1) y) as failures")
    nn = keys + [("listings_current", "status"), ("listings_current", "price_eur"),
                 ("listings_current", "seller_id"), ("transactions", "listing_id"),
                 ("transactions", "amount_eur"), ("fct_transactions", "listing_id"),
                 ("fct_transactions", "amount_eur"), ("fct_events", "event_type"),
                 ("listing_price_history", "listing_id")]
    for tab, col in nn:
        parts.append(f"select 'not_null:{tab}.{col}', (select count(*) from ({t[tab]}) x where {col} is null)")
    parts.append("select 'accepted_values:listings_current.status', (select count(*) from "
                 f"({t['listings_current']}) x where status not in ('active', 'sold', 'removed'))")
    parts.append("select 'accepted_values:events.event_type', (select count(*) from "
                 f"({t['events']}) x where event_type not in ('view', 'favorite', 'message', 'bid'))")
    parts.append("select 'relationships:listings_current.seller_id', (select count(*) from "
                 f"({t['listings_current']}) x where seller_id is not null and seller_id not in "
                 f"(select user_id from ({t['users']}) u where user_id is not null))")
    parts.append("select 'relationships:fct_transactions.listing_id', (select count(*) from "
                 f"({t['fct_transactions']}) x where listing_id is not null and listing_id not in "
                 f"(select listing_id from ({t['dim_listings']}) d where listing_id is not null))")
    body = " union all ".join(parts)
    return f"select \"check\", cast(failures as bigint) as failures, failures = 0 as passed from ({body}) c"


CHECKED_BUILD_SQL = _checked_build_sql()
