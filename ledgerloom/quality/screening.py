"""Validation of raw invoices before loading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.parsing import matches_fully
from ledgerloom.functions.text import is_one_of
from ledgerloom.operators.joins import lookup
from ledgerloom.sources.schemas import STATUSES
from ledgerloom.storage.tables import TableWithQuarantine


def get_invoice_validation_rules() -> dict[str, Column]:
    """Return the conditions a valid invoice must satisfy, keyed by violation name. A null result is a violation."""
    return {
        "missing_id": F.isnotnull("invoice_id"),
        "unknown_organization": F.col("has_organization"),
        "undated": F.isnotnull("random_date"),
        "unknown_status": is_one_of("status", STATUSES),
        "bad_currency": matches_fully(F.col("currency"), "[A-Z]{3}"),
        "missing_amount": F.isnotnull("amount"),
        "bad_rate": F.col("fx_rate") > 0,
    }


def validate_invoices(
    invoices: DataFrame,
    organizations: DataFrame,
    invoice_dates: DataFrame,
    table: TableWithQuarantine,
) -> None:
    """Write the invoices that pass every rule, and quarantine the rest with their ``broken_rules``."""
    organization_ids = (
        organizations.select("organization_id")
        .distinct()
        .withColumn("has_organization", F.lit(True))
    )
    enriched = lookup(invoices, organization_ids, "organization_id")
    enriched = lookup(enriched, invoice_dates, "parent_invoice_id", origin=invoices)
    violations = (
        F.when(condition, F.array()).otherwise(F.lit([name]))
        for name, condition in get_invoice_validation_rules().items()
    )
    validated = enriched.select(
        *invoices.columns, F.concat(*violations).alias("broken_rules")
    )
    table.replace(
        validated, F.size("broken_rules") == 0, invoices.columns, validated.columns
    )


def build_validation_report(table: TableWithQuarantine) -> DataFrame:
    """Count the invoices that failed each rule, and those that failed at least one."""
    validated = table.rejected().unionByName(table.accepted(), allowMissingColumns=True)
    counts = validated.agg(
        *(
            F.count_if(F.array_contains("broken_rules", name)).alias(name)
            for name in get_invoice_validation_rules()
        ),
        F.count("broken_rules").alias("any_rule"),
        F.count("*").alias("rows_checked"),
    )
    return counts.unpivot("rows_checked", None, "rule", "failures").select(
        "rule", "failures", "rows_checked"
    )
