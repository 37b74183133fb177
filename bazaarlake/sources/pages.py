"""Raw API pages: parsing, quarantine, schema inference and page chains.

A page body is a JSON envelope ``{"items": [...], "next_cursor": ...,
"has_more": ...}``. A page is readable when the body is valid JSON with an
``items`` list. Envelopes are parsed once with items kept as raw JSON text,
so readability does not depend on the item schema, and items are then
parsed with the declared schema of their feed.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarlake.schemas import WIRE_FIELDS, wire_schema

_ENVELOPE = T.StructType(
    [
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("next_cursor", T.StringType()),
        T.StructField("has_more", T.StringType()),
    ]
)
# The JSON reader ignores text after a complete value, so a body is read as the
# only element of a list with a field after it: text after the body then breaks either.
_FRAME = T.StructType(
    [
        T.StructField("body", T.ArrayType(_ENVELOPE)),
        T.StructField("complete", T.BooleanType()),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)


def parse_envelopes(pages: DataFrame) -> DataFrame:
    """Pages with ``items`` (array of item JSON text), ``next_cursor``,
    ``has_more`` and ``readable``."""
    framed = F.concat(F.lit('{"body": ['), "body", F.lit('], "complete": true}'))
    frame = F.from_json(framed, _FRAME, {"columnNameOfCorruptRecord": "_corrupt_record"})
    p = pages.withColumn("__frame", frame).withColumn("__env", F.get("__frame.body", F.lit(0)))
    whole = F.col("__frame._corrupt_record").isNull() & F.col("__frame.complete") & (F.size("__frame.body") == 1)
    readable = F.coalesce(whole, F.lit(False)) & F.col("__env.items").isNotNull()
    return p.select(
        *pages.columns,
        F.col("__env.items").alias("items"),
        F.col("__env.next_cursor").alias("next_cursor"),
        F.col("__env.has_more").try_cast("boolean").alias("has_more"),
        readable.alias("readable"),
    )


def bad_pages(pages: DataFrame) -> DataFrame:
    """Pages that cannot be read, to be set aside by the loader."""
    p = parse_envelopes(pages).filter(~F.col("readable"))
    return p.select(
        "feed", "load_id", "page_no", "fetched_at",
        F.length("body").cast("bigint").alias("body_length"),
    )


def page_items(pages: DataFrame, feed: str) -> DataFrame:
    """One row per item of every readable page of ``feed``, parsed with the
    feed's declared item schema (a missing field is null), with the page's
    ``load_id`` and ``page_no`` and the item's 0-based position ``pos``."""
    p = parse_envelopes(pages.filter(F.col("feed") == feed)).filter("readable")
    items = p.select("load_id", "page_no", F.posexplode("items").alias("pos", "item"))
    parsed = items.withColumn("__i", F.from_json("item", wire_schema(feed)))
    cols = [F.col(f"__i.{f.name}").alias(f.name) for f in WIRE_FIELDS[feed]]
    return parsed.select(*cols, "load_id", "page_no", "pos")


def feed_page_scan(pages: DataFrame, feed: str = "events") -> DataFrame:
    return page_items(pages, feed).drop("pos")


def item_json(pages: DataFrame, feed: str) -> DataFrame:
    """Raw item JSON text of the readable pages of a feed, with load id."""
    p = parse_envelopes(pages.filter(F.col("feed") == feed)).filter("readable")
    return p.select("load_id", F.explode("items").alias("value"))


def inferred_schema_load(spark: SparkSession, pages: DataFrame, feed: str, table_dir: str) -> DataFrame:
    """Load items with no declared schema into the table at ``table_dir``.

    The items' text is kept as it came, in a folder per load that replaces an earlier
    one of the same load. One schema is inferred over all loads: a field that only
    some loads have is a column that is null elsewhere, numbers are widened where loads
    differ, and a field without any value is a null text column. The table has a
    folder for each schema, so new loads are added to it until they change the schema,
    which writes all loads anew. Known wire fields come first, in wire order.
    """
    staged, dynamic = f"{table_dir}/json", {"partitionOverwriteMode": "dynamic"}
    items = item_json(pages, feed)
    items.write.mode("overwrite").options(**dynamic).partitionBy("load_id").text(staged)
    rows = spark.read.json(staged)
    if "load_id" not in rows.columns:  # no load so far
        return spark.createDataFrame([], wire_schema(feed).add("load_id", "long"))
    wire = [f.name for f in WIRE_FIELDS[feed] if f.name in rows.columns]
    extra = sorted(c for c in rows.columns if c not in wire and c != "load_id")
    rows = rows.select(*wire, *extra, F.col("load_id").cast("bigint"))
    table = f"{table_dir}/table-{hashlib.md5(rows.schema.json().encode()).hexdigest()[:12]}"
    try:
        written = {r.load_id for r in spark.read.schema(rows.schema).parquet(table).select("load_id").distinct().collect()}
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        written = set()
    same = written - {r.load_id for r in items.select("load_id").distinct().collect()}  # one value per load
    new = rows.filter(~F.col("load_id").isin(*same)) if same else rows
    new.write.mode("overwrite").options(**dynamic).partitionBy("load_id").parquet(table)
    return spark.read.schema(rows.schema).parquet(table)


def page_chain_items(pages: DataFrame, feed: str) -> DataFrame:
    """Items of each run in page-chain order, following ``next_cursor`` from
    the page with no request cursor until a page with no next cursor.

    The position of a page along its chain is found by pointer jumping
    (list ranking): every page points at its successor and carries the item
    count up to it; each round joins pages with the page they point at,
    doubling the distance covered, so a chain of n pages takes about log2(n)
    rounds and every run is handled in parallel. Each round is checkpointed
    to cut the lineage. The same rounds mark the pages that the first page
    reaches; others, even if they lead into the chain, are left out. A run whose chain reaches an unreadable page, a
    missing page or a cycle yields no rows.
    """
    spark = pages.sparkSession
    p = parse_envelopes(pages.filter(F.col("feed") == feed))
    nodes = p.select(
        "load_id", "page_no", "request_cursor", "next_cursor", "readable",
        F.when(F.col("readable"), F.size("items")).otherwise(F.lit(0)).cast("bigint").alias("n"),
    )
    succ = nodes.filter(F.col("request_cursor").isNotNull()).groupBy(
        F.col("load_id").alias("s_load"), F.col("request_cursor").alias("s_cursor")
    ).agg(F.min("page_no").alias("succ"))
    linked = nodes.join(
        succ,
        (F.col("load_id") == F.col("s_load")) & (F.col("next_cursor") == F.col("s_cursor"))
        & F.col("readable"),
        "left",
    )
    end_ok = F.col("readable") & F.col("next_cursor").isNull()
    start = nodes.filter(F.col("request_cursor").isNull()).groupBy(
        F.col("load_id").alias("h_load")
    ).agg(F.min("page_no").alias("h_page"))
    is_first = F.col("h_page").isNotNull()
    first = (F.col("load_id") == F.col("h_load")) & (F.col("page_no") == F.col("h_page"))
    state = linked.join(start, first, "left").select(
        "load_id", "page_no", "n", is_first.alias("first"), is_first.alias("reached"),
        F.col("succ").alias("ptr"),
        F.col("n").alias("acc"),
        F.when(F.col("succ").isNull(), end_ok).alias("ok"),
    ).checkpoint()
    longest = nodes.groupBy("load_id").count().agg(F.max("count")).first()[0] or 0
    rounds = max(1, int(longest).bit_length() + 1)
    for _ in range(rounds):
        if state.filter(F.col("ptr").isNotNull()).isEmpty():
            break
        t = state.select(
            F.col("load_id").alias("t_load"), F.col("page_no").alias("t_page"),
            F.col("ptr").alias("t_ptr"), F.col("acc").alias("t_acc"),
            F.col("ok").alias("t_ok"),
        )
        j = state.join(
            t, (F.col("load_id") == F.col("t_load")) & (F.col("ptr") == F.col("t_page")), "left"
        )
        next_reached = state.filter("reached and ptr is not null").select(
            F.col("load_id").alias("r_load"), F.col("ptr").alias("r_page")
        ).distinct()
        j = j.join(
            next_reached, (F.col("load_id") == F.col("r_load")) & (F.col("page_no") == F.col("r_page")), "left"
        )
        moving = F.col("ptr").isNotNull()
        state = j.select(
            "load_id", "page_no", "n", "first",
            (F.col("reached") | F.col("r_page").isNotNull()).alias("reached"),
            F.when(moving, F.col("t_ptr")).alias("ptr"),
            F.when(moving, F.col("acc") + F.col("t_acc")).otherwise(F.col("acc")).alias("acc"),
            F.when(moving, F.col("t_ok")).otherwise(F.col("ok")).alias("ok"),
        ).checkpoint()
    # Pages still pointing somewhere after enough rounds for the longest run
    # lie on a cycle.
    state = state.withColumn("ok", F.when(F.col("ptr").isNull(), F.col("ok")).otherwise(F.lit(False)))
    heads = state.filter("first and ok").select(F.col("load_id").alias("run"), F.col("acc").alias("run_total"))
    on_chain = state.filter("reached").join(heads, F.col("load_id") == F.col("run")).select(
        "load_id", "page_no", (F.col("run_total") - F.col("acc")).alias("offset")
    )
    items = page_items(pages, feed)
    return items.join(on_chain, ["load_id", "page_no"]).withColumn(
        "seq", F.col("offset") + F.col("pos")
    ).drop("offset")


def paged_feed_source(pages: DataFrame, feed: str = "transactions") -> DataFrame:
    """Item keys of a cursor-paged feed with their position along the chain."""
    key = WIRE_FIELDS[feed][0].name
    cursor = "occurred_at" if feed == "events" else "updated_at"
    return page_chain_items(pages, feed).select("load_id", "seq", key, cursor)


def running_watermarks(per_run: DataFrame, cursor_max: str) -> DataFrame:
    """Adds ``watermark``: the running maximum of ``cursor_max`` per feed
    over runs in load order. One row per run, so the window is small."""
    w = Window.partitionBy("feed").orderBy("load_id").rowsBetween(Window.unboundedPreceding, 0)
    return per_run.withColumn("watermark", F.max(cursor_max).over(w))


_READABLE_SQL = (
    "case when json_valid(body) then json_type(json_extract(body, '$.items')) = 'ARRAY' else false end"
)

BAD_PAGE_QUARANTINE_SQL = f"""
select feed, load_id, page_no, fetched_at, cast(length(body) as bigint) as body_length
from feed_pages where not coalesce({_READABLE_SQL}, false)
"""

FEED_PAGE_SCAN_SQL = f"""
with p as (select load_id, page_no, body from feed_pages
           where feed = 'events' and coalesce({_READABLE_SQL}, false)),
i as (select load_id, page_no, unnest(json_extract(body, '$.items[*]')) as item from p)
select json_extract_string(item, '$.event_id') as event_id,
       json_extract_string(item, '$.event_type') as event_type,
       json_extract_string(item, '$.listing_id') as listing_id,
       json_extract_string(item, '$.user_id') as user_id,
       json_extract_string(item, '$.session_id') as session_id,
       json_extract_string(item, '$.occurred_at') as occurred_at,
       load_id, page_no
from i
"""

PAGED_FEED_SOURCE_SQL = f"""
with recursive p as (
  select load_id, page_no, request_cursor, body, coalesce({_READABLE_SQL}, false) as ok
  from feed_pages where feed = 'transactions'),
chain as (
  select load_id, page_no, 0 as depth, ok,
         case when ok then json_extract_string(body, '$.next_cursor') end as next_cursor,
         cast(0 as bigint) as before, case when ok then json_array_length(json_extract(body, '$.items')) else 0 end as n
  from p where request_cursor is null
  union all
  select p.load_id, p.page_no, c.depth + 1, p.ok,
         case when p.ok then json_extract_string(p.body, '$.next_cursor') end,
         c.before + c.n, case when p.ok then json_array_length(json_extract(p.body, '$.items')) else 0 end
  from chain c join p on p.load_id = c.load_id and p.request_cursor = c.next_cursor
  where c.ok and c.next_cursor is not null and c.depth < 10000),
last as (select load_id, arg_max(ok and next_cursor is null, depth) as good from chain group by 1),
runs as (select load_id from last where good and load_id not in (select load_id from chain where not ok)),
items as (select c.load_id, c.before, unnest(json_extract(p.body, '$.items[*]')) as item,
                 generate_subscripts(json_extract(p.body, '$.items[*]'), 1) - 1 as pos
          from chain c join p using (load_id, page_no) where c.load_id in (select load_id from runs))
select load_id, before + pos as seq, json_extract_string(item, '$.transaction_id') as transaction_id,
       json_extract_string(item, '$.updated_at') as updated_at
from items
"""

INFERRED_SCHEMA_LOAD_SQL = f"""
with p as (select load_id, body from feed_pages where feed = 'listings' and coalesce({_READABLE_SQL}, false)),
i as (select load_id, unnest(json_extract(body, '$.items[*]')) as item from p)
select json_extract_string(item, '$.listing_id') as listing_id,
       json_extract_string(item, '$.seller_id') as seller_id,
       json_extract_string(item, '$.title') as title,
       json_extract_string(item, '$.category') as category,
       json_extract_string(item, '$.subcategory') as subcategory,
       json_extract_string(item, '$.brand') as brand,
       json_extract_string(item, '$.condition') as condition,
       cast(json_extract(item, '$.price_eur') as double) as price_eur,
       json_extract_string(item, '$.city') as city,
       json_extract_string(item, '$.status') as status,
       json_extract_string(item, '$.created_at') as created_at,
       json_extract_string(item, '$.updated_at') as updated_at,
       json_extract_string(item, '$.shipping_option') as shipping_option,
       load_id
from i
"""
