"""The daily fact: one row per organization and day, from its creation to the end of the period."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.logic import any_of
from ledgerloom.functions.money import balance_ratio, round_to_cents
from ledgerloom.models.activity import (
    aggregate_active_days,
    prior_days_window,
    span_end_date,
    get_organization_listings,
    cumulative_window,
    with_leading_null_listings,
)
from ledgerloom.models.statuses import StatusColumns, status_columns, get_fact_statuses
from ledgerloom.operators.days import expand_days
from ledgerloom.operators.partitions import get_shuffle_partitions
from ledgerloom.operators.skew import is_broadcastable
from ledgerloom.period import Period
from ledgerloom.sources.schemas import STATUSES

# Balance column names in the fact table.
DAILY_BALANCE = "daily_simplified_balance_usd"
BALANCE = "total_simplified_balance_usd"
PREVIOUS_BALANCE = "total_previous_simplified_balance_usd"
RATIO = "total_simplified_balance_day_on_day_ratio"


def daily_fact(
    dimension: DataFrame,
    dated_invoices: DataFrame,
    period: Period | None = None,
    statuses: Iterable[str] = STATUSES,
) -> DataFrame:
    """Build the daily fact from the dimension and the output of ``get_dated_invoices``.

    Each status has a daily USD amount, a running total and the previous day's running total.
    Balances are paid minus refunded, and the ratio compares the balance with the previous day's.
    Days before the first organization was created get a row with a null id, so no date is missing.
    The default period ends today.
    """
    period = period or Period()
    return build_fact_from_listings(
        with_leading_null_listings(
            get_organization_listings(dimension, period), period
        ),
        dated_invoices,
        period,
        statuses,
    )


def build_fact_from_listings(
    listings: DataFrame,
    dated_invoices: DataFrame,
    period: Period,
    statuses: Iterable[str],
    previous_day_fact: DataFrame | None = None,
) -> DataFrame:
    """Build the fact for the organizations in ``listings``, continuing totals from ``previous_day_fact`` if given."""
    status_cols = status_columns(statuses)
    return _build_fact_from_amounts(
        _aggregate_daily_amounts(listings, dated_invoices, period, status_cols),
        status_cols,
        previous_day_fact,
    )


def exclude_organizations_from_fact(
    fact: DataFrame, organizations: DataFrame, period: Period
) -> DataFrame:
    """Return the rows of the stored fact for ``period`` whose id is neither null nor in ``organizations``.

    If ``organizations`` is too large to broadcast, only each organization's first day and active days are
    shuffled for the anti join, and the inactive days are regenerated afterwards.
    """
    join_key = "organization_id"
    non_null_fact = fact.where(F.isnotnull(join_key))
    if is_broadcastable(organizations):
        return non_null_fact.join(organizations, join_key, "anti").select(*fact.columns)
    status_cols = status_columns(get_fact_statuses(fact))
    amount_cols = [cols.daily for cols in status_cols]
    is_active = F.isnull(PREVIOUS_BALANCE) | any_of(
        ~F.col(name).eqNullSafe(0) for name in amount_cols
    )
    active_days = (
        non_null_fact.where(is_active)
        .select(join_key, "dt", *amount_cols)
        .repartition(get_shuffle_partitions(fact), join_key)
    )
    remaining_days = active_days.join(organizations, join_key, "anti").withColumn(
        "last_dt", span_end_date(period)
    )
    return _build_fact_from_amounts(remaining_days, status_cols)


def _build_fact_from_amounts(
    active_days: DataFrame,
    status_cols: list[StatusColumns],
    previous_day_fact: DataFrame | None = None,
) -> DataFrame:
    running_window = cumulative_window()
    prior_window = prior_days_window()
    totals = {}
    for cols in status_cols:
        total = F.sum(cols.daily)
        totals[cols.total] = round_to_cents(total.over(running_window))
        totals[cols.total_previous] = round_to_cents(total.over(prior_window))
    balances = {
        DAILY_BALANCE: round_to_cents(
            F.expr("daily_paid_amount_usd - daily_refunded_amount_usd")
        ),
        BALANCE: round_to_cents(
            F.expr("total_paid_amount_usd - total_refunded_amount_usd")
        ),
        PREVIOUS_BALANCE: round_to_cents(
            F.expr(
                "total_previous_paid_amount_usd - total_previous_refunded_amount_usd"
            )
        ),
    }
    amount_cols = [cols.daily for cols in status_cols]
    spans = _with_inactive_spans(active_days, amount_cols)
    if previous_day_fact is not None:
        # Seed the running sums by treating the previous day's totals as that day's amounts.
        opening_totals = previous_day_fact.select(
            "organization_id",
            "dt",
            *(F.col(cols.total).alias(cols.daily) for cols in status_cols),
        )
        # Match the partitioning of the spans, since Spark unions co-partitioned inputs without another shuffle.
        opening_totals = opening_totals.repartition(
            get_shuffle_partitions(spans), "organization_id"
        )
        spans = spans.unionByName(opening_totals, allowMissingColumns=True)
    spans = (
        spans.withColumns(totals)
        .where("last_dt IS NOT NULL")
        .withColumns(balances)
        .withColumn(RATIO, balance_ratio(F.col(BALANCE), F.col(PREVIOUS_BALANCE)))
    )
    return expand_days(spans).select(
        "dt",
        "organization_id",
        *amount_cols,
        DAILY_BALANCE,
        *totals,
        BALANCE,
        PREVIOUS_BALANCE,
        RATIO,
    )


def _aggregate_daily_amounts(
    listings: DataFrame,
    dated_invoices: DataFrame,
    period: Period,
    status_cols: list[StatusColumns],
) -> DataFrame:
    """Sum amounts per status and active day. Sums are rounded before the pivot to keep decimal precision low."""

    def pivot_amount(status_no: int) -> Column:
        # Other statuses contribute 0, so the result is null only if all the day's invoices have this status
        # and no USD amount.
        matches_status = F.col("status_no") == status_no
        return F.coalesce(
            F.max(F.when(matches_status, F.col("amount_usd"))),
            F.when(F.bool_and(matches_status), None).otherwise(0),
        )

    # Statuses without fact columns all map to 0.
    status_no = F.zeroifnull(
        F.array_position(F.lit([cols.status for cols in status_cols]), F.col("status"))
    )
    active_days = aggregate_active_days(
        listings,
        dated_invoices.withColumn("status_no", status_no),
        period,
        {"amount_usd": F.sum("amount_usd")},
        by=["status_no"],
        to_expand=True,
    )
    return active_days.groupBy("organization_id", "dt").agg(
        F.max("last_dt").alias("last_dt"),
        *(
            pivot_amount(status_no).alias(cols.daily)
            for status_no, cols in enumerate(status_cols, start=1)
        ),
    )


def _with_inactive_spans(active_days: DataFrame, amount_cols: list[str]) -> DataFrame:
    """Add one zero-amount row after each active day, covering all inactive days until the next active day.

    After a day with a null amount, the first inactive day gets a separate row, because its previous total
    can still be null while the second day's cannot.
    """
    max_inactive_rows = F.when(any_of(map(F.isnull, amount_cols)), 2).otherwise(1)
    zero_if_inactive = F.when(F.col("start") > F.col("dt"), 0)
    return (
        active_days.withColumn(
            "last_start", F.least("last_dt", F.date_add("dt", max_inactive_rows))
        )
        .withColumn("start", F.explode(F.sequence("dt", "last_start")))
        .select(
            "organization_id",
            F.col("start").alias("dt"),
            F.expr("IF(start = last_start, last_dt, start)").alias("last_dt"),
            *(
                zero_if_inactive.otherwise(F.col(name)).alias(name)
                for name in amount_cols
            ),
        )
    )
