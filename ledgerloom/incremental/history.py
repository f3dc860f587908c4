"""History derived from the change feeds: dimension versions, status transitions and balance restatements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import round_to_cents, sum_usd
from ledgerloom.functions.times import seconds_between
from ledgerloom.models.activity import cumulative_window
from ledgerloom.models.invoice_dates import get_dated_invoices
from ledgerloom.models.statuses import AFFECTS_BALANCE, IS_PAID, IS_REFUNDED
from ledgerloom.operators.joins import skewed_lookup
from ledgerloom.operators.ranking import last_per_key
from ledgerloom.operators.timeline import Timeline
from ledgerloom.sources.schemas import INVOICE_SCHEMA, UPDATE_ORDER_COLUMNS

# SCD Type 2 tracked columns: a change in any of them creates a new version of the organization.
VERSIONED_COLUMNS = ("legal_entity_country_code", "count_total_contracts_active")

SECONDS_PER_HOUR = 3600


def build_organization_versions(updates: DataFrame) -> DataFrame:
    """Build SCD Type 2 organization history. Each version is valid from its first update until the next version."""
    states = updates.select(
        "organization_id",
        *UPDATE_ORDER_COLUMNS,
        F.struct(*VERSIONED_COLUMNS).alias("state"),
    )
    versions = (
        Timeline.of(states, "organization_id", UPDATE_ORDER_COLUMNS)
        .with_next("replaced_at", "updated_at")
        .where("updated_at IS DISTINCT FROM replaced_at")
        .with_previous("earlier_state", "state")
        .where("state IS DISTINCT FROM earlier_state")
        .with_position("version")
        .with_next("valid_to", "updated_at")
    )
    return versions.rows.select(
        "organization_id",
        F.col("version").cast("int"),
        "state.*",
        F.col("updated_at").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def summarize_status_transitions(updates: DataFrame) -> DataFrame:
    """Count invoice transitions per status pair, with the mean and maximum hours spent in the previous status."""
    statuses = updates.where("NOT is_deleted AND status IS NOT NULL").select(
        "invoice_id", *UPDATE_ORDER_COLUMNS, "status"
    )
    status_changes = (
        Timeline.of(statuses, "invoice_id", UPDATE_ORDER_COLUMNS)
        .with_previous("from_status", "status")
        .where("status IS DISTINCT FROM from_status")
        .with_previous("since", "updated_at")
    )
    return (
        status_changes.rows.where("from_status IS NOT NULL")
        .withColumn("seconds", seconds_between("since", "updated_at"))
        .groupBy("from_status", F.col("status").alias("to_status"))
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("invoice_id").alias("invoices"),
            (F.sum("seconds").cast("double") / F.count("*") / SECONDS_PER_HOUR).alias(
                "mean_hours"
            ),
            (F.max("seconds").cast("double") / SECONDS_PER_HOUR).alias("max_hours"),
        )
    )


def compute_restatements(
    invoices: DataFrame, updates: DataFrame, invoice_dates: DataFrame
) -> DataFrame:
    """Return organization-days whose net amount (payments minus refunds) the updates change, with the difference.

    Each row is flagged as present before the updates, after them or both, so a single join to the
    invoice dates and a single aggregation produce both totals.
    """

    def sum_net_usd(flag_column: str) -> Column:
        return round_to_cents(
            sum_usd(where=f"{flag_column} AND {IS_PAID}")
            - sum_usd(where=f"{flag_column} AND {IS_REFUNDED}")
        )

    updated_ids = (
        updates.select("invoice_id").distinct().withColumn("is_updated", F.lit(True))
    )
    original_invoices = skewed_lookup(invoices, updated_ids, "invoice_id").selectExpr(
        *INVOICE_SCHEMA, "true AS is_before", "is_updated IS NULL AS is_after"
    )
    latest_updates = last_per_key(updates, ["invoice_id"], UPDATE_ORDER_COLUMNS).where(
        "NOT is_deleted"
    )
    combined = original_invoices.unionByName(
        latest_updates.selectExpr(
            *INVOICE_SCHEMA, "false AS is_before", "true AS is_after"
        )
    )
    return (
        get_dated_invoices(
            combined.where(AFFECTS_BALANCE).where("organization_id IS NOT NULL"),
            invoice_dates,
            origin=invoices,
        )
        .groupBy("organization_id", "dt")
        .agg(
            sum_net_usd("is_before").alias("before_usd"),
            sum_net_usd("is_after").alias("after_usd"),
        )
        .where("before_usd <> after_usd")
        .withColumn("change_usd", round_to_cents(F.expr("after_usd - before_usd")))
        .withColumn(
            "cumulative_change_usd",
            round_to_cents(F.sum("change_usd").over(cumulative_window())),
        )
    )
