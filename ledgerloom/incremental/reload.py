"""Incremental reload of the most recent daily balances."""

from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.models.balances import build_balance_steps, daily_balances
from ledgerloom.period import Period
from ledgerloom.storage.tables import VersionedTable, Version

DAYS_TO_RELOAD = 4

# Maximum number of date ranges a read has to union. Above this, adjacent ranges are compacted.
MAX_STRETCHES = 8

# Each write is partitioned by month within this window of its last day, and by year before that.
RECENT_WINDOW = timedelta(days=60)

_ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class DailyTable:
    """A table partitioned on ``dt`` where each write overwrites one date range without rewriting other files.

    Each write's metadata maps every date range to the table version that holds its current data.
    """

    table: VersionedTable

    def replace_days(self, rows: DataFrame, days: Period) -> None:
        retained_ranges = []
        for stored_range, version in self._stretches() if self.table.exists() else ():
            before = (
                stored_range.first_day,
                min(stored_range.last_day, days.first_day - _ONE_DAY),
            )
            after = (
                max(stored_range.first_day, days.last_day + _ONE_DAY),
                stored_range.last_day,
            )
            retained_ranges += [
                (str(start), str(end), version.folder.name)
                for start, end in (before, after)
                if start <= end
            ]
        granularity_expr = f"IF(last_day(dt) >= DATE '{days.last_day - RECENT_WINDOW}', 'month', 'year')"
        partitioned_table = replace(
            self.table, partitions={"days_from": f"trunc(dt, {granularity_expr})"}
        )
        partitioned_table.replace(
            rows,
            first_day=str(days.first_day),
            last_day=str(days.last_day),
            kept=retained_ranges,
        )
        if len(retained_ranges) >= MAX_STRETCHES:
            self._merge_neighbours()

    def last_day(self) -> date:
        return max(stored_range.last_day for stored_range, _ in self._stretches())

    def read(self, days: Period | None = None) -> DataFrame:
        """Read all rows, or only those within ``days``, pruning partitions outside that range."""
        dfs = []
        for stored_range, version in self._stretches():
            requested_range = days or stored_range
            start = max(stored_range.first_day, requested_range.first_day)
            end = min(stored_range.last_day, requested_range.last_day)
            if start <= end:
                dfs.append(version.read_days(Period(start, end)))
        return reduce(DataFrame.union, dfs) if dfs else self.table.read().limit(0)

    def _stretches(self) -> list[tuple[Period, Version]]:
        current_version = self.table.current()
        current_range = [
            current_version.notes["first_day"],
            current_version.notes["last_day"],
            current_version.folder.name,
        ]
        return [
            (
                Period(date.fromisoformat(start), date.fromisoformat(end)),
                Version(self.table.folder / version_name),
            )
            for start, end, version_name in sorted(
                [current_range, *current_version.notes["kept"]]
            )
        ]

    def _merge_neighbours(self) -> None:
        """Compact the group of adjacent date ranges that spans the fewest days into a single version."""
        stored_ranges = [stored_range for stored_range, _ in self._stretches()]
        candidates = (
            Period(first.first_day, last.last_day)
            for first, last in zip(stored_ranges, stored_ranges[MAX_STRETCHES // 2 :])
        )
        shortest_range = min(candidates, key=lambda candidate: candidate.days)
        self.replace_days(self.read(shortest_range), shortest_range)


def load_balances(
    table: DailyTable, dimension: DataFrame, dated_invoices: DataFrame, period: Period
) -> None:
    """Compute and store the daily balances for the whole period."""
    table.replace_days(
        daily_balances(dimension, dated_invoices, period).selectExpr(
            "*", "false AS reloaded"
        ),
        period,
    )


def reload_balances(
    table: DailyTable,
    dimension: DataFrame,
    dated_invoices: DataFrame,
    period: Period,
    days_to_reload: int = DAYS_TO_RELOAD,
) -> None:
    """Recompute the period's last ``days_to_reload`` days from their invoices and the prior day's stored balances.

    If the table ends before the reload window, the window is extended backwards to avoid a gap. Stored days after
    the window are recomputed only if a closing balance changed and has to be carried forward.
    Source changes dated before the window are not picked up; they require a larger ``days_to_reload``.
    """
    if days_to_reload < 1:
        raise ValueError(f"at least one day must be reloaded, not {days_to_reload}")
    last_stored_day = table.last_day()
    last_retained_day = min(
        period.last_day - timedelta(days_to_reload), last_stored_day
    )
    reload_period = Period(
        max(last_retained_day + _ONE_DAY, period.first_day), period.last_day
    )
    opening_balances = _read_balances_for_day(
        table, reload_period.first_day - _ONE_DAY
    ).withColumnRenamed("balance_usd", "opening_usd")
    if last_stored_day > reload_period.last_day:
        steps = build_balance_steps(
            dimension, dated_invoices, reload_period, opening_balances
        )
        closing_balances = steps.where(
            F.col("last_dt") == reload_period.last_day
        ).select("organization_id", "balance_usd")
        combined = closing_balances.union(
            _read_balances_for_day(table, reload_period.last_day)
        )
        if not combined.groupBy(*combined.columns).count().where("count = 1").isEmpty():
            reload_period = replace(reload_period, last_day=last_stored_day)
    table.replace_days(
        daily_balances(
            dimension, dated_invoices, reload_period, opening_balances
        ).selectExpr("*", "true AS reloaded"),
        reload_period,
    )


def _read_balances_for_day(table: DailyTable, day: date) -> DataFrame:
    return table.read(Period(day, day)).select("organization_id", "balance_usd")
