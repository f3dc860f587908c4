"""Declarative data quality checks. Each can return its violations, and a set of checks is evaluated in one query plan."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.logic import all_not_null

# Checks with this tag raise an alert when they fail.
ALERT_TAG = "slack_test"


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a data quality check on a table. Each subclass provides a ``rule`` describing the constraint."""

    name: str
    tags: tuple[str, ...] = field(default=(), kw_only=True)

    @property
    def alerts(self) -> bool:
        return ALERT_TAG in self.tags

    @abstractmethod
    def violations(self, df: DataFrame) -> DataFrame:
        """Return one row per failure."""

    def listing(self, df: DataFrame) -> DataFrame:
        """Return the violations with only the relevant columns."""
        return self.violations(df)

    @abstractmethod
    def query(self, table: str) -> str:
        """Return the Spark SQL equivalent of ``listing`` for a stored table."""

    def failures(self, df: DataFrame) -> Column:
        """Return an expression for the violation count, for use in a global aggregation over ``df``."""
        return self.violations(df).agg(F.count("*")).scalar()


@dataclass(frozen=True)
class RowCheck(Check):
    """Checks that every row satisfies the SQL predicate ``rule``. Rows where it evaluates to null pass.

    ``shown`` lists the columns needed to identify and diagnose a failing row.
    """

    rule: str
    shown: tuple[str, ...] = ("*",)

    def violations(self, df: DataFrame) -> DataFrame:
        return df.where(~F.expr(self.rule))

    def listing(self, df: DataFrame) -> DataFrame:
        return self.violations(df).select(*self.shown)

    def query(self, table: str) -> str:
        return f"SELECT {', '.join(self.shown)} FROM {table} WHERE NOT ({self.rule})"

    def failures(self, df: DataFrame) -> Column:
        return F.count_if(~F.expr(self.rule))


@dataclass(frozen=True)
class UniqueKeyCheck(Check):
    """Checks that ``columns`` form a unique key. Nulls compare equal, unless ``skip_nulls`` excludes those rows."""

    columns: tuple[str, ...]
    skip_nulls: bool = False

    @property
    def rule(self) -> str:
        return f"UNIQUE ({', '.join(self.columns)})"

    def violations(self, df: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Return the duplicate keys with their ``row_count`` and any additional ``agg_exprs``."""
        filtered_df = df.where(all_not_null(*self.columns)) if self.skip_nulls else df
        return (
            filtered_df.groupBy(*self.columns)
            .agg(F.count("*").alias("row_count"), *agg_exprs)
            .where("row_count > 1")
        )

    def query(self, table: str) -> str:
        keys = ", ".join(self.columns)
        not_null_filter = " AND ".join(
            f"{column} IS NOT NULL" for column in self.columns
        )
        from_clause = f"{table} WHERE {not_null_filter}" if self.skip_nulls else table
        return f"SELECT {keys}, count(*) AS row_count FROM {from_clause} GROUP BY {keys} HAVING row_count > 1"


class DailyUniqueKeyCheck(UniqueKeyCheck):
    """A uniqueness check optimized for dense daily tables. The last key column must be the date."""

    def violations(self, df: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Return the duplicate keys, skipping the per-day aggregation if ``screen`` finds no duplicates."""
        duplicate_count, _ = self.screen(df, {})
        return super().violations(df if duplicate_count else df.limit(0), *agg_exprs)

    def screen(
        self, df: DataFrame, count_exprs: Mapping[str, Column]
    ) -> tuple[int, dict[str, int]]:
        """Return the number of excess duplicate rows and the totals of ``count_exprs``, computed in a single pass.

        Each block of 64 days is packed into one bitmask before the shuffle; a duplicate maps to a bit that is already set.
        """
        *keys, date_column = self.columns
        duplicate_count_expr = F.expr(
            "count(*) - coalesce(bit_count(bit_or(shiftleft(1L, _day & 63))), 1)"
        ).alias("_surplus")
        block_counts_df = (
            df.withColumn("_day", F.unix_date(date_column))
            .groupBy(*keys, F.shiftright("_day", 6))
            .agg(
                duplicate_count_expr,
                *(expr.alias(name) for name, expr in count_exprs.items()),
            )
        )
        duplicate_count, *totals = block_counts_df.agg(
            *(F.zeroifnull(F.sum(name)) for name in ["_surplus", *count_exprs])
        ).collect()[0]
        return duplicate_count, dict(zip(count_exprs, totals))


def not_null(column: str) -> RowCheck:
    return RowCheck(f"not_null_{column}", f"`{column}` IS NOT NULL", (column,))


def unique(column: str) -> UniqueKeyCheck:
    """Return a uniqueness check for ``column``. Nulls are ignored; use ``not_null`` to catch them."""
    return UniqueKeyCheck(f"unique_{column}", (column,), skip_nulls=True)


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one result row per check. Row checks and a daily key check share one scan; other checks scan separately."""
    daily_check = next(
        (check for check in checks if isinstance(check, DailyUniqueKeyCheck)), None
    )
    count_exprs = {
        check.name: check.failures(df)
        for check in checks
        if isinstance(check, RowCheck)
    }
    count_exprs["rows_checked"], agg_input_df = F.count("*"), df
    if daily_check:
        duplicate_count, totals = daily_check.screen(df, count_exprs)
        precomputed_counts = (
            totals if duplicate_count else totals | {daily_check.name: 0}
        )
        count_exprs = {
            name: F.lit(total).cast("bigint")
            for name, total in precomputed_counts.items()
        }
        agg_input_df = df.sparkSession.range(1, numPartitions=1)
    count_exprs |= {
        check.name: check.failures(df)
        for check in checks
        if check.name not in count_exprs
    }
    return _results(agg_input_df, checks, count_exprs)


def summarize_check_failures(
    df: DataFrame, checks: Sequence[Check], failures_df: DataFrame
) -> DataFrame:
    """Return the same results as ``run_checks`` by counting the rows of ``failures_df`` per ``check_name``."""
    count_exprs = {
        check.name: F.count_if(F.col("check_name") == check.name) for check in checks
    }
    return _results(
        failures_df,
        checks,
        count_exprs | {"rows_checked": df.agg(F.count("*")).scalar()},
    )


def _results(
    df: DataFrame, checks: Sequence[Check], count_exprs: Mapping[str, Column]
) -> DataFrame:
    result_structs = (
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.lit(check.rule).alias("rule"),
            F.lit(check.alerts).alias("alerts"),
            count_exprs[check.name].alias("failures"),
        )
        for check in checks
    )
    return (
        df.agg(
            F.array(*result_structs).alias("results"),
            count_exprs["rows_checked"].alias("rows_checked"),
        )
        .select(F.inline("results"), "rows_checked")
        .withColumn("passed", F.col("failures") == 0)
    )


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` values that fail ``not_null`` or ``unique``, with their row counts, in a single aggregation."""
    return (
        df.groupBy(F.col(key).alias("key_value"))
        .agg(F.count("*").alias("row_count"))
        .where("key_value IS NULL OR row_count > 1")
        .selectExpr(
            "IF(key_value IS NULL, 'not_null', 'unique') AS check_name",
            "key_value",
            "row_count",
        )
    )
