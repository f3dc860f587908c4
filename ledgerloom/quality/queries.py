"""Data quality and audit queries over the tables in a source directory."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.models.books import Ledger
from ledgerloom.models.organizations import creation_day
from ledgerloom.operators.sampling import stratified_sample
from ledgerloom.period import Period
from ledgerloom.quality.checks import UniqueKeyCheck, find_key_violations
from ledgerloom.quality.profiles import profile_columns, repeated_keys
from ledgerloom.quality.reconciliation import (
    compute_invoice_coverage,
    detect_mapping_drift,
    find_overstated_balances,
    find_payment_date_issues,
)
from ledgerloom.quality.run_results import (
    find_check_incidents,
    find_missing_check_results,
    result_items,
    compute_weekly_check_history,
)
from ledgerloom.quality.screening import validate_invoices, build_validation_report
from ledgerloom.quality.suite import FIRST_PAYMENT_AFTER_CREATION
from ledgerloom.storage.warehouse import Warehouse

TABLE_KEYS = {
    "organizations": "organization_id",
    "invoices": "invoice_id",
    "map_invoice_dates": "parent_invoice_id",
}

# Invoices that match on these columns may have been billed twice.
DUPLICATE_INVOICE_KEYS = ("organization_id", "parent_invoice_id", "currency", "amount")

# Invoices paid in the same transaction should match on these columns.
DUPLICATE_PAYMENT_KEYS = ("organization_id", "payment_currency", "payment_method")


def key_check_failures(spark: SparkSession, source: str) -> DataFrame:
    """Find null or duplicate keys in the organization, invoice and mapping tables.

    Returns one row per table and failing key value, with its row count. Nulls fail ``not_null``, never ``unique``.
    """
    ledger = Ledger(spark, source)
    failures = (
        find_key_violations(ledger.read(table), key).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, key in TABLE_KEYS.items()
    )
    return reduce(DataFrame.union, failures)


def first_payment_check_failures(spark: SparkSession, source: str) -> DataFrame:
    """Find organization rows whose first payment precedes their creation date, with the difference in days.

    Compares dates, not timestamps. A row passes if either date is null.
    """
    return FIRST_PAYMENT_AFTER_CREATION.violations(
        Ledger(spark, source).dimension
    ).select(
        "organization_id",
        "first_payment_date",
        "created_date_ts",
        F.datediff(creation_day(), "first_payment_date").alias("days_early"),
    )


def unique_combination_failures(
    spark: SparkSession, source: str, columns: Sequence[str] = DUPLICATE_INVOICE_KEYS
) -> DataFrame:
    """Find duplicate value combinations in the given invoice columns. The default detects possible double billing.

    Returns one row per combination, with its row count and distinct invoice ID count. Nulls compare as equal.
    """
    check = UniqueKeyCheck("unique_combination", tuple(columns))
    return check.violations(
        Ledger(spark, source).invoices,
        F.count_distinct("invoice_id").alias("invoice_ids"),
    )


def invoice_coverage_reconciliation(
    spark: SparkSession, source: str, period: Period | None = None
) -> DataFrame:
    """Report the count and value of invoices that are excluded from the daily fact table, and why.

    Returns one row per outcome and status. Each invoice row is assigned the first matching outcome, so the
    counts sum to the invoice table's row count.
    """
    ledger = Ledger(spark, source)
    return compute_invoice_coverage(
        ledger.dimension, ledger.invoices, ledger.invoice_dates, period or Period()
    )


def frozen_mapping_drift(spark: SparkSession, source: str) -> DataFrame:
    """Find parent invoices whose frozen date is inconsistent with the current invoices and organizations.

    Returns one row per parent that is missing from the mapping, obsolete, undated despite a known creation date,
    dated without a known creation date, or dated outside the allowed random offset range.
    """
    ledger = Ledger(spark, source)
    return detect_mapping_drift(ledger.dimension, ledger.invoices, ledger.invoice_dates)


def balance_overstatement(
    spark: SparkSession, source: str, period: Period | None = None
) -> DataFrame:
    """Measure how much duplicate organization and invoice rows inflate each closing balance.

    Returns one row per organization whose balance on the period's last day would change after deduplication.
    """
    ledger = Ledger(spark, source)
    return find_overstated_balances(
        ledger.dimension, ledger.invoices, ledger.invoice_dates, period or Period()
    )


def payment_date_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Find organizations whose first and last payment dates are inconsistent with each other or their invoices.

    Returns one row per failing organization row, with the first matching issue and its ID's paid invoice row count.
    """
    ledger = Ledger(spark, source)
    return find_payment_date_issues(ledger.organizations, ledger.invoices)


def invoice_source_checks(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate the raw invoices, write valid and invalid rows separately, and count the violations of each rule.

    Returns one row per rule, including rules with no violations, plus one for ``any_rule``. Invalid rows are
    stored with the names of the rules they failed.
    """
    ledger = Ledger(spark, source)
    table = Warehouse.at(spark, output).landed("screened_invoices")
    validate_invoices(
        ledger.invoices, ledger.organizations, ledger.invoice_dates, table
    )
    return build_validation_report(table)


def repeated_invoice_audit(spark: SparkSession, source: str) -> DataFrame:
    """Distinguish exact duplicates of an invoice from conflicting versions, and list the conflicting columns.

    Returns one row per duplicated invoice ID. Exact duplicates have one version and no differing columns.
    """
    return repeated_keys(Ledger(spark, source).invoices, "invoice_id")


def transaction_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find transactions whose invoices differ in organization, payment currency or payment method.

    Returns one row per conflicting transaction, with the differing columns. Null counts as a distinct value.
    """
    payments = Ledger(spark, source).invoices.select(
        "transaction_id", *DUPLICATE_PAYMENT_KEYS
    )
    return repeated_keys(payments, "transaction_id").where("versions > 1")


def invoice_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the null count, distinct count and value range of every raw invoice column.

    Returns one row of exact statistics per column, with min and max for numbers and max length for strings.
    """
    return profile_columns(Ledger(spark, source).invoices)


def invoice_audit_sample(
    spark: SparkSession, source: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample for manual audit: ``size`` invoices per status, with their sampling weights.

    Sampling is uniform within a status, and statuses with fewer rows are included in full. The sample is
    deterministic for a given seed and input.
    """
    return stratified_sample(Ledger(spark, source).invoices, "status", size, seed)


def check_failure_history(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each check's passes, failures and errors by week, across all stored check runs.

    Returns one row per check and week, starting on Monday. A run with no failure count is treated as an error.
    Documents that aren't valid JSON are ignored.
    """
    return compute_weekly_check_history(
        result_items(Ledger(spark, source).read("run_results"))
    )


def check_incidents(spark: SparkSession, source: str) -> DataFrame:
    """Report when each check started failing and when it recovered, to track how long incidents stay open.

    Returns one row per DAG, check and streak of failed runs. ``recovered_at`` is null while the incident is open.
    """
    return find_check_incidents(result_items(Ledger(spark, source).read("run_results")))


def unreported_checks(spark: SparkSession, source: str) -> DataFrame:
    """Find expected checks that a task reported no result for, so that they aren't mistaken for passes.

    Returns one row per task run and check, with the ``reason`` (no_document, unreadable, absent or no_count)
    and the check's most recent prior result from the same DAG and task.
    """
    ledger = Ledger(spark, source)
    return find_missing_check_results(
        ledger.read("run_results"), ledger.read("check_nodes")
    )
