"""Skew-aware ordered windows over event histories, where one key may have too many events for a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.operators.partitions import get_shuffle_partitions
from ledgerloom.operators.skew import build_hot_key_condition
from ledgerloom.storage.scratch import materialize


@dataclass(frozen=True)
class Timeline:
    """An ordered sequence of events per key.

    Non-skewed keys use a regular window. Hot keys are range-partitioned into slices that are windowed
    separately; one summary row per slice then propagates values across slice boundaries. Which keys are
    classified as hot affects only performance, never the result.
    """

    key: str
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(cls, events: DataFrame, key: str, order: Sequence[str]) -> "Timeline":
        """Build a timeline of deduplicated events. ``key`` must be non-null and ``order`` unique within a key."""
        is_hot = build_hot_key_condition(events, key)
        if is_hot is None:
            return cls(key, order, events.repartition(key).distinct(), None)

        ordinary = events.where(~is_hot).repartition(key).distinct()
        sliced = (
            events.where(is_hot)
            .distinct()
            .repartitionByRange(get_shuffle_partitions(events), key, *order)
            .withColumn("_slice", F.spark_partition_id())
        )
        # Range boundaries come from sampling, so materialize the slices to keep them identical for every reader.
        return cls(key, order, ordinary, materialize(sliced, "slices"))

    @property
    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.sliced is None
            else self.ordinary.unionByName(self.sliced.drop("_slice"))
        )

    def where(self, condition: Column | str) -> "Timeline":
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced)

    def with_column(self, name: str, value: Column) -> "Timeline":
        sliced = None if self.sliced is None else self.sliced.withColumn(name, value)
        return replace(
            self, ordinary=self.ordinary.withColumn(name, value), sliced=sliced
        )

    def with_previous(self, name: str, column: str) -> "Timeline":
        """Add the nearest non-null value of ``column`` among the key's earlier events."""
        return self._with_nearest(name, column, F.asc, F.max_by)

    def with_next(self, name: str, column: str) -> "Timeline":
        """Add the nearest non-null value of ``column`` among the key's later events."""
        return self._with_nearest(name, column, F.desc, F.min_by)

    def with_position(self, name: str) -> "Timeline":
        """Add a 1-based row number within each key."""
        return self._with_running(
            name,
            F.asc,
            within=lambda window: F.count("*").over(window) + 1,
            summary=F.count("*"),
            across=F.sum("_summary"),
            combined=F.col(name) + F.zeroifnull("_carried"),
        )

    def _with_nearest(
        self,
        name: str,
        column: str,
        direction: Callable[[str], Column],
        agg_func: Callable[[str, Column], Column],
    ) -> "Timeline":
        return self._with_running(
            name,
            direction,
            within=F.last(column, ignorenulls=True).over,
            summary=agg_func(
                column, F.when(F.isnotnull(column), F.struct(*self.order))
            ),
            across=F.last("_summary", ignorenulls=True),
            combined=F.coalesce(name, "_carried"),
        )

    def _with_running(
        self,
        name: str,
        direction: Callable[[str], Column],
        *,
        within: Callable[[WindowSpec], Column],
        summary: Column,
        across: Column,
        combined: Column,
    ) -> "Timeline":
        """Add a running aggregate over the rows that precede each row in ``direction``.

        ``within`` computes the aggregate inside a slice, and ``summary`` reduces each slice to a partial aggregate.
        ``across`` aggregates the summaries of the preceding slices into ``_carried``, and ``combined`` merges that
        with the within-slice value.
        """

        def build_preceding_window(
            partition_cols: Sequence[str], order_by: Sequence[str]
        ) -> WindowSpec:
            window = Window.partitionBy(*partition_cols).orderBy(
                *map(direction, order_by)
            )
            return window.rowsBetween(Window.unboundedPreceding, -1)

        ordinary = self.ordinary.withColumn(
            name, within(build_preceding_window([self.key], self.order))
        )
        if self.sliced is None:
            return replace(self, ordinary=ordinary)

        slice_keys = [self.key, "_slice"]
        prefix_aggregates = (
            self.sliced.groupBy(*slice_keys)
            .agg(summary.alias("_summary"))
            .select(
                *slice_keys,
                across.over(build_preceding_window([self.key], ["_slice"])).alias(
                    "_carried"
                ),
            )
        )
        sliced = (
            self.sliced.withColumn(
                name, within(build_preceding_window(slice_keys, self.order))
            )
            .join(prefix_aggregates, slice_keys, "left")
            .withColumn(name, combined)
            .drop("_carried")
        )
        return replace(self, ordinary=ordinary, sliced=sliced)
