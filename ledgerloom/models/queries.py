"""Queries that build the core tables from a source folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.models.balances import find_busiest_organization, daily_balances
from ledgerloom.models.books import Ledger
from ledgerloom.models.daily_fact import daily_fact
from ledgerloom.models.dictionary import with_column_comments
from ledgerloom.models.invoice_dates import (
    generate_invoice_dates,
    extend_dates,
    freeze_dates,
    get_dated_invoices,
    parent_origins,
    join_invoice_dates,
)
from ledgerloom.models.status_report import build_status_report
from ledgerloom.models.statuses import find_statuses
from ledgerloom.period import Period
from ledgerloom.storage.warehouse import (
    DIMENSION_MODEL,
    FACT_MODEL,
    MAPPING_MODEL,
    Warehouse,
)


def organization_dimension_build(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the organization dimension: all raw columns, the parsed creation time and the load time.

    One row per raw row: duplicates and null ids are kept for the data quality checks to report. An unparseable
    creation time becomes null.
    """
    return (
        Warehouse.at(spark, output)
        .model(DIMENSION_MODEL)
        .replace(with_column_comments(Ledger(spark, source).dimension))
    )


def earliest_creation_per_parent(spark: SparkSession, source: str) -> DataFrame:
    """Return each parent invoice's earliest organization creation time, the base for its synthetic date.

    One row per parent, including null. The time is null only if none of its organizations has a known creation time.
    """
    ledger = Ledger(spark, source)
    return parent_origins(ledger.dimension, ledger.invoices).select(
        "parent_invoice_id", "created_date_ts"
    )


def invoice_date_mapping_build(
    spark: SparkSession, source: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Generate a synthetic date for each parent invoice and write the mapping to the staging area.

    One row per parent, including null, dated 2 to 101 days after its earliest organization's creation. The daily
    fact reads only the frozen mapping, not this one.
    """
    ledger = Ledger(spark, source)
    generated_dates = generate_invoice_dates(ledger.dimension, ledger.invoices, seed)
    return (
        Warehouse.at(spark, output)
        .model(MAPPING_MODEL)
        .replace(with_column_comments(generated_dates))
    )


def invoice_date_mapping_freeze(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Freeze the dates twice with different seeds to show that the second freeze changes no date.

    One row per parent, with its date as read after each freeze. A committed copy is never modified, and a
    partially written one is treated as missing.
    """
    ledger = Ledger(spark, source)
    frozen_mapping = Warehouse.at(spark, output).frozen_mapping
    first = freeze_dates(
        frozen_mapping,
        generate_invoice_dates(ledger.dimension, ledger.invoices, seed=1),
    ).alias("first")
    second = freeze_dates(
        frozen_mapping,
        generate_invoice_dates(ledger.dimension, ledger.invoices, seed=2),
    ).alias("second")
    return first.join(
        second, F.expr("first.parent_invoice_id <=> second.parent_invoice_id")
    ).selectExpr(
        "first.parent_invoice_id",
        "first.random_date AS first_date",
        "second.random_date AS second_date",
    )


def frozen_mapping_extend(
    spark: SparkSession, source: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Append dates for new parents to a stored copy of the frozen mapping, leaving existing dates unchanged.

    One row per non-null parent; ``added`` flags those missing from the initial copy. Reruns are idempotent.
    """
    ledger = Ledger(spark, source)
    frozen_mapping = Warehouse.at(spark, output).frozen_mapping
    freeze_dates(frozen_mapping, ledger.invoice_dates)
    return extend_dates(frozen_mapping, ledger.dimension, ledger.invoices, seed).where(
        "parent_invoice_id IS NOT NULL"
    )


def dated_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Return every invoice whose parent is mapped, with its frozen date and USD amount.

    Duplicate rows are kept, as are null and future dates. Invoices with a null or unmapped parent are dropped.
    """
    ledger = Ledger(spark, source)
    return join_invoice_dates(ledger.invoices, ledger.invoice_dates)


def organizations_daily_build(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    period: Period | None = None,
    by_month: bool = False,
) -> DataFrame:
    """Write the daily fact: amounts per status, running totals, balances and the day-on-day ratio.

    One row per organization and day, from its creation to the end of the period. An invoice is counted on its
    parent's frozen date, once for each dimension row that its organization has as of that date.
    """
    ledger = Ledger(spark, source)
    fact = daily_fact(ledger.dimension, ledger.dated, period)
    return (
        Warehouse.at(spark, output, by_month)
        .model(FACT_MODEL)
        .replace(with_column_comments(fact))
    )


def daily_fact_dynamic_statuses(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Write the daily fact with columns for the statuses found in the data, and report on those statuses.

    One row per status. A status is ``usable`` in a column name only if it consists of a-z, 0-9 and underscores;
    its total is read back from the stored fact.
    """
    ledger = Ledger(spark, source)
    statuses = find_statuses(ledger.invoices)
    fact = daily_fact(ledger.dimension, ledger.dated, period, statuses)
    return build_status_report(
        ledger.invoices,
        Warehouse.at(spark, output)
        .model(FACT_MODEL)
        .replace(with_column_comments(fact)),
        statuses,
    )


def single_organization_daily(
    spark: SparkSession,
    source: str,
    organization_id: int | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Compute the daily balances of one organization (by default the busiest) using only its invoices.

    One row per day, with payments, refunds, both balances and their ratio, for investigating an alert.
    """
    period = period or Period()
    dimension, organization_invoices = _get_organization_inputs(
        Ledger(spark, source), organization_id, period
    )
    return daily_balances(dimension, organization_invoices, period)


def single_organization_fact(
    spark: SparkSession,
    source: str,
    organization_id: int | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Compute all daily fact columns for one organization (by default the busiest) using only its invoices."""
    period = period or Period()
    dimension, organization_invoices = _get_organization_inputs(
        Ledger(spark, source), organization_id, period
    )
    return daily_fact(dimension, organization_invoices, period).where(
        "organization_id IS NOT NULL"
    )


def _get_organization_inputs(
    ledger: Ledger, organization_id: int | None, period: Period
) -> tuple[DataFrame, DataFrame]:
    """Return the organization's dimension rows and dated invoices. The filter is pushed down to both scans."""
    if organization_id is None:
        organization_id = find_busiest_organization(
            ledger.dimension, ledger.invoices, period
        )
    organization_filter = F.col("organization_id") == organization_id
    return ledger.dimension.where(organization_filter), get_dated_invoices(
        ledger.invoices.where(organization_filter), ledger.invoice_dates
    )
