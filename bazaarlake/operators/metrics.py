"""Metric views: measures defined once, evaluated at any grain.

A view names a source DataFrame, optional joins, dimensions (grouping
expressions) and measures (aggregate expressions). ``MetricView.query``
always aggregates source rows at the requested grain, so ratios, medians
and distinct counts are right at every grain, unlike re-aggregating a
pre-aggregated table.

Only what a query asks for is built: a join is added only when a requested
dimension or measure needs it (joins must have a unique right key, so
leaving them out cannot change the row count), and unrequested measures are
not computed, which matters for distinct counts (each adds an ``Expand``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnFn = Callable[[], Column]


@dataclass(frozen=True)
class Measure:
    name: str
    expr: ColumnFn
    description: str = ""
    join: str | None = None


@dataclass(frozen=True)
class Dimension:
    name: str
    expr: ColumnFn
    description: str = ""
    join: str | None = None


@dataclass(frozen=True)
class Join:
    """Left join of the source to a frame with a unique key.

    ``columns`` maps right-side column names to the names they get in the
    joined rows; dimensions and measures refer to the new names. ``derived``
    adds columns computed from both sides.
    """

    name: str
    frame: Callable[[], DataFrame]
    left_on: str
    right_on: str
    columns: dict[str, str]
    derived: dict[str, ColumnFn] = field(default_factory=dict)


@dataclass(frozen=True)
class Derived:
    """A caller-side dimension: an expression over a named dimension."""

    name: str
    base: str
    fn: Callable[[Column], Column]


DimensionRef = str | Derived


@dataclass
class MetricView:
    name: str
    source: Callable[[], DataFrame]
    dimensions: Sequence[Dimension]
    measures: Sequence[Measure]
    joins: Sequence[Join] = field(default_factory=tuple)

    def dimension(self, name: str) -> Dimension:
        for d in self.dimensions:
            if d.name == name:
                return d
        raise KeyError(f"{self.name} has no dimension {name!r}")

    def measure(self, name: str) -> Measure:
        for m in self.measures:
            if m.name == name:
                return m
        raise KeyError(f"{self.name} has no measure {name!r}")

    @property
    def dimension_names(self) -> list[str]:
        return [d.name for d in self.dimensions]

    @property
    def measure_names(self) -> list[str]:
        return [m.name for m in self.measures]

    def query(
        self,
        dimensions: Sequence[DimensionRef] = (),
        measures: Sequence[str] | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Evaluate ``measures`` (all by default) grouped by ``dimensions``.

        No dimensions gives one row over all source rows. ``where`` filters
        source rows before aggregation; it may name any joined column, so
        all joins are built for it.
        """
        wanted = [self.measure(m) for m in (measures or self.measure_names)]
        groups: list[Column] = []
        needed: set[str] = set()
        for ref in dimensions:
            if isinstance(ref, Derived):
                base = self.dimension(ref.base)
                groups.append(ref.fn(base.expr()).alias(ref.name))
            else:
                base = self.dimension(ref)
                groups.append(base.expr().alias(base.name))
            if base.join:
                needed.add(base.join)
        needed |= {m.join for m in wanted if m.join}
        if where is not None:
            needed |= {j.name for j in self.joins}

        df = self.source()
        for j in self.joins:
            if j.name in needed:
                right = j.frame().select(
                    F.col(j.right_on).alias(f"__{j.name}_key"),
                    *[F.col(c).alias(a) for c, a in j.columns.items()],
                )
                df = df.join(right, F.col(j.left_on) == F.col(f"__{j.name}_key"), "left")
                df = df.withColumns({name: expr() for name, expr in j.derived.items()})
        if where is not None:
            df = df.filter(where)
        aggs = [m.expr().alias(m.name) for m in wanted]
        if groups:
            return df.groupBy(*groups).agg(*aggs)
        return df.agg(*aggs)
