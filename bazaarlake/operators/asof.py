"""State of keyed versions at many instants at once, and at each row's own time.

A version is valid from its timestamp until the next version of the same
key. The state at instant T is the version whose interval contains T.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_validity(versions: DataFrame, key: str, ts: str) -> DataFrame:
    """Adds ``__valid_to``: the next version's ``ts`` for the same key."""
    w = Window.partitionBy(key).orderBy(ts)
    return versions.withColumn("__valid_to", F.lead(ts).over(w))


def _calendar(instants: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """A row per calendar day: its distinct instants ``__t`` in order, and how many earlier days have."""
    marks = instants.distinct().groupBy(F.to_date("__t").alias("__day")).agg(F.sort_array(F.collect_list("__t")).alias("__times"))
    days = instants.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("__day"))
    earlier = Window.orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.join(marks, "__day", "left")
    return days.withColumn("__before", F.coalesce(F.sum(F.size(F.coalesce("__times", F.array()))).over(earlier), F.lit(0)))


def state_at_instants(versions: DataFrame, key: str, ts: str, instants: DataFrame, instant_col: str = "as_of") -> DataFrame:
    """For each row of ``instants`` and each key, the version valid at that instant.

    ``versions`` must hold one row per (key, ts). Keys whose first version
    is after an instant have no row for it. The instants are numbered in time
    order; each version looks up the numbers at which it starts and ends in
    a table with one row per calendar day, and becomes one row per
    instant between them. All joins are on equal keys, whatever the number of instants.
    """
    times = instants.select(F.col(instant_col).alias("__t")).where("__t is not null")
    first, last = times.agg(F.to_date(F.min("__t")), F.to_date(F.max("__t"))).first()
    if first is None:
        first = last = dt.date(1970, 1, 1)
    days = _calendar(times, first, last)

    def numbered(rows: DataFrame, time: Column, name: str) -> DataFrame:
        """Adds the number of instants before ``time``."""
        day = F.least(F.greatest(F.to_date(time), F.lit(first)), F.lit(last))
        found = rows.withColumn("__day", day).join(days, "__day")
        within = F.size(F.filter(F.coalesce("__times", F.array()), lambda t: t < time))
        return found.withColumn(name, F.col("__before") + within).drop("__day", "__times", "__before")

    end = F.coalesce("__valid_to", F.lit(last + dt.timedelta(days=1)).cast("timestamp"))
    valid = numbered(with_validity(versions, key, ts), F.col(ts), "__from")
    valid = numbered(valid.withColumn("__valid_to", end), F.col("__valid_to"), "__to").where("__from < __to")
    valid = valid.withColumn("__at", F.explode(F.sequence("__from", F.col("__to") - 1)))
    at = days.select("__before", F.posexplode("__times").alias("__i", "__t")).select((F.col("__before") + F.col("__i")).alias("__at"), "__t")
    wanted = instants.join(at, F.col(instant_col) == F.col("__t")).drop("__t")
    return valid.join(wanted, "__at").drop("__valid_to", "__from", "__to", "__at")


def state_at_rows(rows: DataFrame, time: str, versions: DataFrame, key: str, ts: str) -> DataFrame:
    """``rows`` with the columns of the version of their ``key`` that held at their own ``time``.

    The version is the one with the largest ``ts`` at or before ``time``; without
    one, or with a null key or time, its columns are null. ``versions`` must
    hold one row per (key, ts), and none of the columns of ``rows`` but the key.

    Rows and versions are merged into one timeline per key and day, in which each
    row takes the last version before it. Where the day has none yet, it takes
    the one carried over from earlier days. No row is made per pair of row and
    version, and a key that holds a large share of all rows is split by days.
    """
    state = [c for c in versions.columns if c not in (key, ts)]
    held = versions.where(F.col(key).isNotNull()).select(key, F.col(ts).alias("__at"), F.struct(*state).alias("__state"))
    placed = F.col(key).isNotNull() & F.col(time).isNotNull()
    known = rows.where(placed).select(key, F.col(time).alias("__at"), F.struct(*rows.columns).alias("__row"))
    timeline = held.unionByName(known, allowMissingColumns=True).withColumn("__day", F.to_date("__at"))

    # At equal times the version comes first.
    today = Window.partitionBy(key, "__day").orderBy("__at", F.col("__row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = timeline.withColumn("__state", F.last("__state", ignorenulls=True).over(today)).where("__row is not null")

    earlier = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.max_by("__state", F.when(F.col("__state").isNotNull(), F.col("__at")))
    days = timeline.groupBy(key, "__day").agg(newest.alias("__newest"))
    days = days.select(key, "__day", F.last("__newest", ignorenulls=True).over(earlier).alias("__carried"))

    found = found.join(days, [key, "__day"]).withColumn("__state", F.coalesce("__state", "__carried"))
    found = found.select("__row.*", *(F.col("__state")[c].alias(c) for c in state))
    return found.unionByName(rows.where(~placed), allowMissingColumns=True)
