"""How well invoices get paid: what is still outstanding, and which payments fail."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import sum_where, sum_usd, with_amount_usd
from ledgerloom.functions.text import ascii_lower, ascii_upper, is_one_of, trim_to_null
from ledgerloom.models.statuses import (
    IS_FAILED,
    OUTSTANDING_STATUSES,
    IS_PAID,
    IS_PAYMENT_ATTEMPT,
)

AGE_BUCKETS = {
    "usd_0_30": "age <= 30",
    "usd_31_60": "age BETWEEN 31 AND 60",
    "usd_61_90": "age BETWEEN 61 AND 90",
    "usd_over_90": "age > 90",
}


def compute_receivables_ageing(dated: DataFrame, as_of: date) -> DataFrame:
    """Each organization's outstanding USD on ``as_of``, by the age of the invoices in days."""
    return (
        dated.where(is_one_of("status", OUTSTANDING_STATUSES) & (F.col("dt") <= as_of))
        .withColumn("age", F.datediff(F.lit(as_of), "dt"))
        .groupBy("organization_id")
        .agg(
            F.count("*").alias("invoice_rows"),
            F.max("age").alias("oldest_age_days"),
            *(sum_usd(where=ages).alias(name) for name, ages in AGE_BUCKETS.items()),
        )
    )


def compute_failure_rates(invoices: DataFrame) -> DataFrame:
    """The share of payment attempts that fail, by method and currency, whatever their case or padding."""
    # Counting by the raw spelling first leaves only a few rows to normalize.
    spellings = (
        with_amount_usd(invoices.where(IS_PAYMENT_ATTEMPT))
        .groupBy("payment_method", "currency")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.expr(IS_FAILED)).alias("failures"),
            sum_where("amount_usd", IS_FAILED).alias("failed_usd"),
        )
    )
    method = ascii_lower(trim_to_null("payment_method"))
    currency = ascii_upper(trim_to_null("currency"))
    return spellings.groupBy(
        method.alias("payment_method"), currency.alias("currency")
    ).agg(
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        (F.sum("failures") / F.sum("attempts")).alias("failure_rate"),
        sum_usd("failed_usd").alias("failed_usd"),
    )


def summarize_parent_invoices(
    invoices: DataFrame, invoice_dates: DataFrame
) -> DataFrame:
    """Each parent invoice with its date, size, organizations, statuses and how much of it is paid.

    Distinct counts repeat every row for each counted column, so they get a narrow aggregation of their own.
    """
    by_parent = with_amount_usd(
        invoices.where("parent_invoice_id IS NOT NULL")
    ).groupBy("parent_invoice_id")
    sizes = by_parent.agg(
        F.count_distinct("organization_id").alias("organizations"),
        F.count_distinct("transaction_id").alias("transactions"),
    )
    figures = by_parent.agg(
        F.count("*").alias("invoice_rows"),
        F.array_join(F.sort_array(F.collect_set("status")), ",").alias("statuses"),
        sum_usd().alias("billed_usd"),
        sum_usd(where=IS_PAID).alias("paid_usd"),
        (F.count_if(F.expr(IS_PAID)) == F.count("*")).alias("fully_paid"),
    )
    summaries = sizes.join(figures, "parent_invoice_id").join(
        invoice_dates, "parent_invoice_id", "left"
    )
    return summaries.select(
        "parent_invoice_id",
        "random_date",
        "invoice_rows",
        "organizations",
        "transactions",
        "statuses",
        "billed_usd",
        "paid_usd",
        "fully_paid",
    )
