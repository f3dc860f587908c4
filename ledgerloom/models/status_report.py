"""Reports on the status columns of a fact built from the statuses found in the data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import sum_usd
from ledgerloom.models.statuses import status_columns, get_fact_statuses


def build_status_report(
    invoices: DataFrame, fact: DataFrame, statuses: Iterable[str]
) -> DataFrame:
    """Return the invoice count per status, plus the daily column name and total for the fact's ``statuses``."""
    status_structs = (
        F.struct(
            F.lit(cols.status).alias("status"),
            F.lit(position).alias("position"),
            F.lit(cols.daily).alias("daily_column"),
            sum_usd(cols.daily).alias("column_total_usd"),
        )
        for position, cols in enumerate(status_columns(statuses), start=1)
    )
    totals = fact.agg(F.array(*status_structs).alias("columns")).select(
        F.inline("columns")
    )
    invoice_counts = invoices.where("status IS NOT NULL").groupBy("status").count()
    return invoice_counts.join(totals, "status", "full").select(
        "status",
        F.isnotnull("position").alias("usable"),
        "position",
        "daily_column",
        F.zeroifnull("count").alias("invoice_rows"),
        "column_total_usd",
    )


def sum_status_columns(fact: DataFrame) -> DataFrame:
    """Sum the daily, total and previous-total columns of each status in the fact."""
    sums = (
        F.struct(
            F.lit(cols.status).alias("status"),
            F.lit(f"{kind}_{cols.status}_amount_usd").alias("column_name"),
            F.zeroifnull(F.sum(getattr(cols, kind)))
            .cast("decimal(28,2)")
            .alias("column_sum"),
        )
        for cols in status_columns(get_fact_statuses(fact))
        for kind in ("daily", "total", "total_previous")
    )
    return fact.agg(F.array(*sums).alias("sums")).select(F.inline("sums"))
