"""Validate and load organizations from an untyped export in which every value is a string."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.parsing import to_date, to_integer, to_timestamp
from ledgerloom.functions.text import trim_to_null
from ledgerloom.sources.schemas import ORGANIZATION_SCHEMA
from ledgerloom.storage.tables import TableWithQuarantine

# The declared type of each string column.
DECLARED_TYPES = {
    "organization_id": "integer",
    "first_payment_date": "date",
    "last_payment_date": "date",
    "legal_entity_country_code": "integer",
    "count_total_contracts_active": "integer",
    "created_date": "timestamp",
}


def find_type_violations(raw_df: DataFrame) -> DataFrame:
    """Return one row for each non-blank value that cannot be cast to its declared type."""

    def build_type_check(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(DECLARED_TYPES[name]).alias("declared_type"),
            F.col(name).alias("raw_value"),
            _is_type_violation(name).alias("is_bad"),
        )

    return (
        raw_df.select(
            "row_id", F.inline(F.array(*map(build_type_check, DECLARED_TYPES)))
        )
        .where("is_bad")
        .drop("is_bad")
    )


def load_organization_text(raw_df: DataFrame, table: TableWithQuarantine) -> None:
    """Overwrite the typed raw table, quarantining rows without a valid id along with their ``raw`` values.

    Other values that cannot be cast become null and are counted in ``bad_values``. ``created_date``
    remains a string, as in every raw organization table.
    """
    typed_columns = {
        name: _cast_to_declared_type(name)
        for name, sql_type in ORGANIZATION_SCHEMA.items()
        if sql_type != "string"
    }
    violation_count = sum(
        _is_type_violation(name).cast("int") for name in typed_columns
    )
    typed_df = raw_df.withColumns(
        {"raw": F.struct(*ORGANIZATION_SCHEMA), "bad_values": violation_count}
    ).withColumns(typed_columns)
    table.replace(
        typed_df,
        F.isnotnull("organization_id"),
        ["row_id", *ORGANIZATION_SCHEMA, "bad_values"],
        ["row_id", "raw"],
    )


def _cast_to_declared_type(name: str) -> Column:
    match DECLARED_TYPES[name]:
        case "integer":
            return to_integer(F.trim(name))
        case "date":
            return to_date(F.trim(name))
        case _:
            return to_timestamp(F.col(name))


def _is_type_violation(name: str) -> Column:
    return trim_to_null(name).isNotNull() & _cast_to_declared_type(name).isNull()
