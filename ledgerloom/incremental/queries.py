"""Queries that apply a source directory's change feeds or reload its most recent days."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.incremental.history import (
    build_organization_versions,
    compute_restatements,
    summarize_status_transitions,
)
from ledgerloom.incremental.reload import (
    DAYS_TO_RELOAD,
    DailyTable,
    load_balances,
    reload_balances,
)
from ledgerloom.incremental.upserts import (
    get_non_deleted_invoices,
    merge_invoices,
    merge_organizations,
)
from ledgerloom.models.books import Ledger
from ledgerloom.period import Period
from ledgerloom.sources.schemas import UPDATE_ORDER_COLUMNS
from ledgerloom.storage.warehouse import (
    CURRENT_INVOICES,
    CURRENT_ORGANIZATIONS,
    Warehouse,
)

# The backfill stops this long before the end of the period; the incremental reload covers the remaining days.
BACKFILL_LAG = timedelta(days=2)


def daily_fact_recent_reload(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    period: Period | None = None,
    days_to_reload: int = DAYS_TO_RELOAD,
) -> DataFrame:
    """Reload the most recent days of the daily balances table, backfilling it first if it doesn't exist.

    Returns one row per organization and day. The ``reloaded`` days start from the previous day's stored balance.
    Earlier days are unchanged, and later days are recomputed only if a balance change propagates to them.
    """
    ledger = Ledger(spark, source)
    period = period or Period()
    balances = DailyTable(
        Warehouse.at(spark, output).mart("daily_balances", daily=True)
    )
    if not balances.table.exists():
        backfill_period = replace(
            period, last_day=max(period.first_day, period.last_day - BACKFILL_LAG)
        )
        load_balances(balances, ledger.dimension, ledger.dated, backfill_period)
    reload_balances(balances, ledger.dimension, ledger.dated, period, days_to_reload)
    return balances.read().drop("previous_balance_usd")


def invoice_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the invoice change feed into a stored copy of the invoices, handling late, duplicate and delete events.

    An invoice's latest update replaces or deletes all its rows. ``last_update_id`` is null for rows that were never
    updated. The merge is idempotent, and batches may be applied in any order. If the raw invoices have changed
    since the copy was created, it is rebuilt, preserving all updates applied so far.
    """
    ledger = Ledger(spark, source)
    table = Warehouse.at(spark, output).mart(CURRENT_INVOICES)
    source_version = ledger.edition("invoices")
    return get_non_deleted_invoices(
        merge_invoices(
            table, ledger.invoices, ledger.read("invoice_updates"), source_version
        )
    )


def organization_dimension_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the organization change feed into a stored copy of the dimension.

    An organization's latest update replaces all its rows. ``action`` records whether a row was kept, updated or
    inserted. If the raw organizations have changed, the copy is rebuilt, preserving all updates applied so far.
    """
    ledger = Ledger(spark, source)
    table = Warehouse.at(spark, output).mart(CURRENT_ORGANIZATIONS)
    source_version = ledger.edition("organizations")
    merged = merge_organizations(
        table, ledger.dimension, ledger.read("organization_updates"), source_version
    )
    return merged.read().drop(*UPDATE_ORDER_COLUMNS)


def organization_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Store the SCD Type 2 history of each organization's country and active contract count.

    The dimension itself only keeps the latest values. Returns one row per organization and version, with an
    exclusive ``valid_to``. An update that changes neither value does not create a version.
    """
    versions = build_organization_versions(
        Ledger(spark, source).read("organization_updates")
    )
    return Warehouse.at(spark, output).mart("organization_history").replace(versions)


def balance_restatement(spark: SparkSession, source: str) -> DataFrame:
    """Report which historical daily balances the invoice updates restate, and by how much.

    Returns one row per organization-day whose net amount (payments minus refunds) changes, with the cumulative change.
    """
    ledger = Ledger(spark, source)
    return compute_restatements(
        ledger.invoices, ledger.read("invoice_updates"), ledger.invoice_dates
    )


def invoice_status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Summarize invoice status transitions and the time spent in the previous status.

    Returns one row per status pair. Deletes and updates with a null status are ignored.
    """
    return summarize_status_transitions(Ledger(spark, source).read("invoice_updates"))
