"""Invoice statuses and the three fact columns derived from each."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.parsing import matches_fully

# A balance is paid minus refunded, so these two have columns even if no invoice has them.
BALANCE_STATUSES = ("paid", "refunded")

# Statuses of invoices that are still awaiting payment.
OUTSTANDING_STATUSES = ("open", "pending", "processing")

# SQL predicates on invoice rows.
IS_PAID = "status = 'paid'"
IS_REFUNDED = "status = 'refunded'"
IS_FAILED = "status = 'failed'"
AFFECTS_BALANCE = "status IN ('paid', 'refunded')"
IS_PAYMENT_ATTEMPT = "status IN ('paid', 'failed')"

# A status must match this pattern to be used in a column name.
VALID_STATUS_PATTERN = "[a-z0-9_]+"


@dataclass(frozen=True)
class StatusColumns:
    status: str
    daily: str
    total: str
    total_previous: str


def status_columns(statuses: Iterable[str]) -> list[StatusColumns]:
    """Return the fact column names for ``statuses`` and the balance statuses, in column order."""
    sorted_statuses = sorted({*statuses, *BALANCE_STATUSES})
    if invalid_statuses := [
        status
        for status in sorted_statuses
        if not re.fullmatch(VALID_STATUS_PATTERN, status)
    ]:
        raise ValueError(
            f"these statuses can't be part of a column name: {invalid_statuses}"
        )
    previous_total_names = {
        status: f"total_previous_{status}_amount_usd" for status in sorted_statuses
    }

    def get_total_name(status: str) -> str:
        # Add a suffix on a name collision, e.g. between the total of previous_paid and the previous total of paid.
        name = f"total_{status}_amount_usd"
        return f"{name}_to_date" if name in previous_total_names.values() else name

    return [
        StatusColumns(
            status,
            f"daily_{status}_amount_usd",
            get_total_name(status),
            previous_total_names[status],
        )
        for status in sorted_statuses
    ]


def find_statuses(invoices: DataFrame) -> list[str]:
    """Return the distinct valid statuses in the invoices, plus the balance statuses, in column order."""
    status_rows = (
        invoices.select("status")
        .distinct()
        .where(matches_fully(F.col("status"), VALID_STATUS_PATTERN))
        .collect()
    )
    return sorted({*(row.status for row in status_rows), *BALANCE_STATUSES})


def get_fact_statuses(fact: DataFrame) -> list[str]:
    """Return the statuses that have columns in ``fact``."""
    return [
        match[1]
        for column in fact.columns
        if (match := re.fullmatch(r"daily_(\w+)_amount_usd", column))
    ]
