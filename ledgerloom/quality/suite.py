"""Data quality checks that each model must pass."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.alerts.balance import RATIO_LIMIT
from ledgerloom.models.daily_fact import RATIO
from ledgerloom.quality.checks import (
    ALERT_TAG,
    Check,
    DailyUniqueKeyCheck,
    RowCheck,
    not_null,
    unique,
)
from ledgerloom.storage.warehouse import DIMENSION_MODEL, FACT_MODEL, MAPPING_MODEL

FIRST_PAYMENT_AFTER_CREATION = RowCheck(
    "first_payment_after_creation",
    "first_payment_date >= date(created_date_ts)",
    shown=("organization_id", "first_payment_date"),
)
RATIO_WITHIN_LIMIT = RowCheck(
    "check_daily_ratio_above_50pct",
    f"{RATIO} <= {RATIO_LIMIT}",
    shown=("organization_id", "dt", RATIO),
    tags=(ALERT_TAG,),
)

CHECKS: dict[str, tuple[Check, ...]] = {
    DIMENSION_MODEL: (
        not_null("organization_id"),
        unique("organization_id"),
        FIRST_PAYMENT_AFTER_CREATION,
    ),
    MAPPING_MODEL: (not_null("parent_invoice_id"), unique("parent_invoice_id")),
    FACT_MODEL: (
        DailyUniqueKeyCheck("unique_organization_day", ("organization_id", "dt")),
        RATIO_WITHIN_LIMIT,
    ),
}

# Common schema for check failures. Maps each output column to its SQL type and candidate source columns.
FAILURE_COLUMNS = {
    "key_value": ("bigint", ("organization_id", "parent_invoice_id")),
    "dt": ("date", ("dt", "first_payment_date")),
    "row_count": ("bigint", ("row_count",)),
    "ratio": ("decimal(18,2)", (RATIO,)),
}


def find_failing_rows(model: str, df: DataFrame) -> DataFrame:
    """Run all of the model's checks and return one row per failure."""

    def get_normalized_failures(check: Check) -> DataFrame:
        failures = check.listing(df)
        columns = [F.lit(check.name).alias("check_name")]
        for name, (sql_type, source_columns) in FAILURE_COLUMNS.items():
            value = next(
                (
                    F.col(column)
                    for column in source_columns
                    if column in failures.columns
                ),
                F.lit(None),
            )
            columns.append(value.cast(sql_type).alias(name))
        return failures.select(columns)

    return reduce(DataFrame.union, map(get_normalized_failures, CHECKS[model]))
