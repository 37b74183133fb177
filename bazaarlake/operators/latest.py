"""Keep one row per key: the one with the largest ordering columns.

Spark has no ``QUALIFY``; ``row_number() == 1`` over a keyed window is the
idiom, and Catalyst turns the filter into a ``WindowGroupLimit`` applied both
before and after the shuffle, so redelivered copies are dropped map-side.
Rows that tie on the key and every ordering column are redelivered copies
of one version, so whichever is kept is the same row. Leaving the other
columns out of the sort lets Catalyst prune columns a query does not need
through the window, down to the Parquet scan. Where ties may differ,
``tiebreak`` adds the other columns as final sort keys so the choice stays
the same when a lost partition is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    latest_by: Sequence[str],
    tiebreak: bool = False,
) -> DataFrame:
    """Rows of ``df``, one per ``keys``: the row with the largest
    ``latest_by`` values, compared in the given order.

    With ``tiebreak`` the other columns follow as sort keys, which makes the
    choice deterministic even when two rows tie on every ordering column.
    """
    ordering = [F.col(c).desc_nulls_last() for c in latest_by]
    if tiebreak:
        taken = set(keys) | set(latest_by)
        ordering += [F.col(c).asc_nulls_first() for c in df.columns if c not in taken]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)
