"""Reconciliation between invoices, organizations, the frozen date mapping and the daily fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import (
    round_to_cents,
    multiply_by_count,
    sum_usd,
    with_amount_usd,
)
from ledgerloom.models.balances import build_balance_steps
from ledgerloom.models.invoice_dates import (
    MAX_OFFSET_DAYS,
    MIN_OFFSET_DAYS,
    get_dated_invoices,
    parent_origins,
)
from ledgerloom.models.organizations import creation_day, get_earliest_creation_times
from ledgerloom.models.statuses import AFFECTS_BALANCE, IS_PAID
from ledgerloom.operators.joins import lookup, skewed_lookup
from ledgerloom.period import Period
from ledgerloom.storage.scratch import materialize


def compute_invoice_coverage(
    dimension: DataFrame, invoices: DataFrame, invoice_dates: DataFrame, period: Period
) -> DataFrame:
    """Total rows and USD by status and ``outcome``, the first reason an invoice isn't in the fact table exactly once."""
    undated_reason = (
        F.when(F.isnull("parent_invoice_id"), "no_parent")
        .when(F.isnull("is_mapped"), "unmapped_parent")
        .when(F.isnull("random_date"), "no_date")
    )
    outcome_if_dated = (
        F.when(F.isnull("is_listed"), "unknown_organization")
        .when(F.isnull("first_created"), "no_creation_date")
        .when(~period.contains("random_date"), "outside_period")
        .when(F.col("random_date") < F.col("first_created"), "before_creation")
        .when(F.col("random_date") >= F.col("second_created"), "multiplied")
        .otherwise("counted")
    )
    daily_totals = (
        skewed_lookup(
            with_amount_usd(invoices),
            invoice_dates.withColumn("is_mapped", F.lit(True)),
            "parent_invoice_id",
        )
        .groupBy(
            "organization_id",
            "random_date",
            "status",
            undated_reason.alias("why_undated"),
        )
        .agg(
            F.count("*").alias("invoice_rows"),
            F.count_if(F.isnull("amount_usd")).alias("unvalued_rows"),
            F.sum("amount_usd").alias("amount_usd"),
        )
    )
    return (
        lookup(
            daily_totals,
            _get_first_two_creation_dates(dimension),
            "organization_id",
            origin=invoices,
        )
        .groupBy(F.coalesce("why_undated", outcome_if_dated).alias("outcome"), "status")
        .agg(
            F.sum("invoice_rows").alias("invoice_rows"),
            F.sum("unvalued_rows").alias("unvalued_rows"),
            sum_usd().alias("amount_usd"),
        )
    )


def detect_mapping_drift(
    dimension: DataFrame, invoices: DataFrame, invoice_dates: DataFrame
) -> DataFrame:
    """Return parent invoices whose frozen date is inconsistent with the current data, each with its ``issue``."""
    current_parents = parent_origins(dimension, invoices).where(
        "parent_invoice_id IS NOT NULL"
    )
    frozen_mapping = invoice_dates.where("parent_invoice_id IS NOT NULL").withColumn(
        "is_mapped", F.lit(True)
    )
    issue = (
        F.when(F.isnull("is_mapped"), "missing")
        .when(F.isnull("invoice_rows"), "obsolete")
        .when(F.isnull("random_date") & F.isnotnull("base_day"), "undated")
        .when(F.isnotnull("random_date") & F.isnull("base_day"), "unfounded")
        .when(
            ~F.datediff("random_date", "base_day").between(
                MIN_OFFSET_DAYS, MAX_OFFSET_DAYS
            ),
            "out_of_range",
        )
    )
    return (
        current_parents.withColumn("base_day", creation_day())
        .join(frozen_mapping, "parent_invoice_id", "full")
        .select(
            "parent_invoice_id",
            issue.alias("issue"),
            "base_day",
            "random_date",
            "invoice_rows",
        )
        .where("issue IS NOT NULL")
        .fillna(0, "invoice_rows")
    )


def find_overstated_balances(
    dimension: DataFrame, invoices: DataFrame, invoice_dates: DataFrame, period: Period
) -> DataFrame:
    """Return the closing balances that would change if organization and invoice rows were deduplicated."""
    distinct_invoices = (
        invoices.where(AFFECTS_BALANCE)
        .groupBy(*invoices.columns)
        .agg(F.count("*").alias("copies"))
    )
    amount_with_duplicates = multiply_by_count(F.col("amount_usd"), F.col("copies"))
    daily_totals = materialize(
        get_dated_invoices(distinct_invoices, invoice_dates, origin=invoices)
        .groupBy("organization_id", "dt", "status")
        .agg(
            F.sum(amount_with_duplicates).alias("reported_usd"),
            F.sum("amount_usd").alias("without_repeats_usd"),
        ),
        "daily-amounts",
    )

    def compute_closing_balances(
        organizations: DataFrame, amount_col: str
    ) -> DataFrame:
        steps = build_balance_steps(
            organizations,
            daily_totals.withColumnRenamed(amount_col, "amount_usd"),
            period,
        )
        return steps.groupBy("organization_id").agg(
            F.max_by("balance_usd", "dt").alias(amount_col)
        )

    return (
        compute_closing_balances(dimension, "reported_usd")
        .join(
            compute_closing_balances(
                get_earliest_creation_times(dimension), "without_repeats_usd"
            ),
            "organization_id",
        )
        .withColumn(
            "overstated_usd",
            round_to_cents(F.expr("reported_usd - without_repeats_usd")),
        )
        .where("overstated_usd <> 0")
    )


def find_payment_date_issues(
    organizations: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return organization rows whose payment dates conflict with each other or the invoices, with the ``issue``."""
    first_payment = F.col("first_payment_date")
    last_payment = F.col("last_payment_date")
    issue = (
        F.when(last_payment < first_payment, "last_before_first")
        .when(first_payment.isNull() != last_payment.isNull(), "one_date_missing")
        .when(first_payment.isNull() & (F.col("paid_rows") > 0), "paid_without_dates")
        .when(
            first_payment.isNotNull() & (F.col("paid_rows") == 0),
            "dates_without_payment",
        )
    )
    paid_counts = (
        invoices.where(IS_PAID)
        .groupBy("organization_id")
        .agg(F.count("*").alias("paid_rows"))
    )
    return (
        skewed_lookup(
            organizations.where("organization_id IS NOT NULL"),
            paid_counts,
            "organization_id",
        )
        .fillna(0, "paid_rows")
        .select(
            "organization_id",
            issue.alias("issue"),
            first_payment,
            last_payment,
            "paid_rows",
        )
        .where("issue IS NOT NULL")
    )


def _get_first_two_creation_dates(dimension: DataFrame) -> DataFrame:
    """Return the creation dates of each organization's first dimension row and of its first duplicate, if any."""
    return (
        dimension.groupBy("organization_id", creation_day().alias("created"))
        .agg(F.count("created_date_ts").alias("listed"))
        .withColumn(
            "copies",
            F.sum("listed").over(
                Window.partitionBy("organization_id").orderBy("created")
            ),
        )
        .groupBy("organization_id")
        .agg(
            F.lit(True).alias("is_listed"),
            F.min("created").alias("first_created"),
            F.min(F.when(F.col("copies") > 1, F.col("created"))).alias(
                "second_created"
            ),
        )
    )
