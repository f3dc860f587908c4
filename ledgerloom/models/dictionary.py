"""The data dictionary: a description of every model column."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from ledgerloom.models.daily_fact import BALANCE, DAILY_BALANCE, PREVIOUS_BALANCE, RATIO
from ledgerloom.models.statuses import status_columns
from ledgerloom.sources.schemas import STATUSES

COLUMN_DESCRIPTIONS = {
    "organization_id": "The organization's id.",
    "first_payment_date": "When the organization first paid; null if it never did.",
    "last_payment_date": "When the organization last paid; null if it never did.",
    "legal_entity_country_code": "Numeric code of the country of the organization's legal entity.",
    "count_total_contracts_active": "How many of the organization's contracts are active.",
    "created_date": "The creation time as the source wrote it.",
    "created_date_ts": "The creation time on the UTC clock; null if the text is unreadable.",
    "load_date": "When this row was loaded.",
    "parent_invoice_id": "The id that invoices billed together share.",
    "random_date": "Stand-in date of the parent's invoices; null if no creation time is known.",
    "dt": "The calendar day.",
    DAILY_BALANCE: "USD paid minus USD refunded on the day.",
    BALANCE: "USD paid minus USD refunded through the day.",
    PREVIOUS_BALANCE: "USD paid minus USD refunded before the day; null on the first day.",
    RATIO: "Absolute ratio of the balance to the previous one; 0 if that is 0 or null.",
} | {
    column: f"USD value of the {cols.status} invoices {preposition} the day."
    for cols in status_columns(STATUSES)
    for column, preposition in (
        (cols.daily, "on"),
        (cols.total, "through"),
        (cols.total_previous, "before"),
    )
}


def with_column_comments(df: DataFrame) -> DataFrame:
    """Attach each known column's description as its comment metadata, which is preserved in Parquet files."""

    def add_comment(field: StructField) -> StructField:
        comment = (
            {"comment": COLUMN_DESCRIPTIONS[field.name]}
            if field.name in COLUMN_DESCRIPTIONS
            else {}
        )
        return StructField(
            field.name, field.dataType, field.nullable, field.metadata | comment
        )

    return df.to(StructType([add_comment(field) for field in df.schema]))
