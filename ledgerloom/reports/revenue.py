"""Revenue reports. Invoices are pre-aggregated per organization before they are joined to the dimension."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import (
    round_to_cents,
    sum_where,
    sum_usd,
    with_amount_usd,
)
from ledgerloom.functions.times import month_start
from ledgerloom.models.organizations import (
    get_organization_countries,
    creation_day,
    get_earliest_creation_times,
)
from ledgerloom.models.statuses import AFFECTS_BALANCE, IS_PAID, IS_REFUNDED
from ledgerloom.operators.days import expand_months
from ledgerloom.operators.ranking import top_per_group
from ledgerloom.storage.scratch import materialize

# Aggregation levels of the country/month report, excluding the grand total, ordered by grouping id.
AGGREGATION_LEVELS = ["country_month", "country", "month"]


def enrich_organizations(dimension: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return one row per organization id, with lifetime invoice metrics, main currency and days to first payment.

    For duplicate ids, dates come from the earliest created row, with ties broken by the earliest first payment.
    """
    nulls_last_key = F.struct(
        F.isnull("created_date_ts"),
        "created_date_ts",
        F.isnull("first_payment_date"),
        "first_payment_date",
    )
    organizations = (
        dimension.where("organization_id IS NOT NULL")
        .groupBy("organization_id")
        .agg(
            F.min(creation_day()).alias("created_day"),
            F.min_by(
                F.datediff("first_payment_date", creation_day()), nulls_last_key
            ).alias("days_to_first_payment"),
        )
    )
    currency_totals = (
        with_amount_usd(invoices)
        .groupBy("organization_id", "currency")
        .agg(
            F.count("*").alias("uses"),
            sum_where("amount_usd", IS_PAID).alias("paid_usd"),
            sum_where("amount_usd", IS_REFUNDED).alias("refunded_usd"),
        )
    )
    lifetime_metrics = currency_totals.groupBy("organization_id").agg(
        sum_usd("paid_usd").alias("paid_usd"),
        sum_usd("refunded_usd").alias("refunded_usd"),
        F.min_by(
            "currency", F.struct(F.isnull("currency"), -F.col("uses"), "currency")
        ).alias("main_currency"),
    )
    invoice_counts = invoices.groupBy("organization_id").agg(
        F.count("*").alias("invoice_rows"),
        F.count_distinct("parent_invoice_id").alias("parents"),
    )
    return (
        organizations.join(invoice_counts, "organization_id", "left")
        .join(lifetime_metrics, "organization_id", "left")
        .fillna(0, ["invoice_rows", "parents", "paid_usd", "refunded_usd"])
    )


def aggregate_revenue_by_country_month(
    organizations: DataFrame, dated_invoices: DataFrame
) -> DataFrame:
    """Aggregate paid and refunded USD by country and month, with subtotals for both and a grand total."""
    monthly_totals = materialize(
        dated_invoices.where(AFFECTS_BALANCE)
        .groupBy("organization_id", month_start("dt").alias("month"))
        .agg(
            F.count("*").alias("invoice_rows"),
            sum_where("amount_usd", IS_PAID).alias("paid_usd"),
            sum_where("amount_usd", IS_REFUNDED).alias("refunded_usd"),
        ),
        "monthly-amounts",
    )
    measures = [
        F.zeroifnull(F.sum("invoice_rows")).alias("invoice_rows"),
        F.count_distinct("organization_id").alias("organizations"),
        sum_usd("paid_usd").alias("paid_usd"),
        sum_usd("refunded_usd").alias("refunded_usd"),
    ]
    grouped_totals = (
        monthly_totals.join(
            get_organization_countries(organizations), "organization_id", "left"
        )
        .groupingSets(
            [("country_code", "month"), ("country_code",), ("month",)],
            "country_code",
            "month",
        )
        .agg(
            F.get(F.lit(AGGREGATION_LEVELS), F.grouping_id().cast("int")).alias(
                "level"
            ),
            *measures
        )
    )
    # Unlike a grouping set, a global aggregation returns a grand total row even for empty input.
    grand_total = monthly_totals.agg(F.lit("total").alias("level"), *measures)
    return grouped_totals.unionByName(grand_total, allowMissingColumns=True).select(
        "level",
        "country_code",
        "month",
        "invoice_rows",
        "organizations",
        "paid_usd",
        "refunded_usd",
    )


def find_top_payers(dated_invoices: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` organizations by payments in each month, with their share of the monthly total."""
    payers = materialize(
        dated_invoices.where(IS_PAID)
        .where("organization_id IS NOT NULL")
        .groupBy(month_start("dt").alias("month"), "organization_id")
        .agg(sum_usd().alias("paid_usd"))
        .where("paid_usd > 0"),
        "payers",
    )
    monthly_totals = payers.groupBy("month").agg(
        F.sum("paid_usd").cast("double").alias("month_usd")
    )
    cumulative_paid_usd = F.sum("paid_usd").over(
        Window.partitionBy("month").orderBy("position")
    )
    return (
        top_per_group(payers, ["month"], [F.desc("paid_usd"), "organization_id"], count)
        .join(monthly_totals, "month")
        .withColumn("share", F.col("paid_usd") / F.col("month_usd"))
        .withColumn("cumulative_share", cumulative_paid_usd / F.col("month_usd"))
        .select(
            "month",
            "position",
            "organization_id",
            "paid_usd",
            "share",
            "cumulative_share",
        )
    )


def compute_cohort_curves(
    dimension: DataFrame, dated_invoices: DataFrame, as_of: date
) -> DataFrame:
    """Compute payer counts and paid amounts by creation-month cohort and age in months, up to ``as_of``."""
    cohort_members = (
        get_earliest_creation_times(dimension)
        .select("organization_id", month_start(creation_day()).alias("cohort"))
        .where(F.col("cohort") <= as_of)
    )
    cohorts = cohort_members.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    cohort_months = expand_months(
        cohorts, F.col("cohort"), F.lit(as_of)
    ).withColumnRenamed("months_later", "age_months")
    payments = (
        dated_invoices.where(IS_PAID)
        .groupBy("organization_id", month_start("dt").alias("month"))
        .agg(F.sum("amount_usd").alias("paid_usd"))
        .join(cohort_members, "organization_id")
        .groupBy("cohort", "month")
        .agg(
            F.count("*").alias("paying_organizations"),
            sum_usd("paid_usd").alias("paid_usd"),
        )
    )
    cohort_window = Window.partitionBy("cohort").orderBy("age_months")
    return (
        cohort_months.join(payments, ["cohort", "month"], "left")
        .fillna(0, ["paying_organizations", "paid_usd"])
        .select(
            "cohort", "age_months", "cohort_size", "paying_organizations", "paid_usd"
        )
        .withColumn(
            "cumulative_paid_usd", round_to_cents(F.sum("paid_usd").over(cohort_window))
        )
    )
