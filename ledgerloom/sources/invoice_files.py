"""Parse the lines of CSV files into typed invoice records.

Spark's CSV reader repairs stray quotes, rounds long fractions and accepts exponents. Monetary values
must not be silently coerced, so lines are validated against a strict format and invalid ones are quarantined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.logic import any_of
from ledgerloom.functions.parsing import matches_fully
from ledgerloom.sources.schemas import INVOICE_SCHEMA, INVOICE_HEADER
from ledgerloom.sources.text_files import FIELD_PATTERN
from ledgerloom.storage.tables import TableWithQuarantine

LOADED_COLUMNS = ("file_name", "line_no", *INVOICE_SCHEMA)
REJECTED_COLUMNS = ("file_name", "line_no", "line", "problem")

SKIPPED_LINE_VALUES = ("", INVOICE_HEADER)

# Accepted format for each numeric SQL type. Fractional digits beyond the type's scale must be zeros.
NUMBER_PATTERNS = {
    "bigint": r"-?[0-9]++",
    "decimal(12,2)": r"-?[0-9]++(?:\.[0-9]{1,2}+0*+)?+",
    "decimal(10,6)": r"-?[0-9]++(?:\.[0-9]{1,6}+0*+)?+",
}

# Matches a full line in which each numeric field, quoted or unquoted, is empty or matches its type's pattern.
_RECORD_PATTERN = ",".join(
    (
        f'(?:{form}|"(?:{form})?+")?+'
        if (form := NUMBER_PATTERNS.get(sql_type))
        else FIELD_PATTERN
    )
    for sql_type in INVOICE_SCHEMA.values()
)


def parse_invoice_lines(lines_df: DataFrame) -> DataFrame:
    """Add the typed invoice columns and an ``outcome`` to rows of ``file_name``, ``line_no`` and ``line``.

    Empty lines and headers are ``skipped``. A line that does not have 13 well-formed fields with valid numbers
    is ``rejected``, with the reason in ``problem``. All other lines are ``loaded``.
    """
    line = F.col("line")
    typed_columns, overflow_conditions = {}, []
    for position, (name, sql_type) in enumerate(INVOICE_SCHEMA.items()):
        raw_value = F.get("fields", position)
        is_present = raw_value != ""
        typed_columns[name] = F.when(is_present, raw_value.try_cast(sql_type))
        if sql_type in NUMBER_PATTERNS:
            overflow_conditions.append(F.isnull(name) & is_present)
    rejection_reason = (
        F.when(F.isnull("fields"), "stray_quote")
        .when(F.size("fields") != len(INVOICE_SCHEMA), "field_count")
        .when(~matches_fully(line, _RECORD_PATTERN), "malformed_number")
        .when(any_of(overflow_conditions), "number_too_large")
    )
    outcome = (
        F.when(line.isin(*SKIPPED_LINE_VALUES), "skipped")
        .when(F.isnull("problem"), "loaded")
        .otherwise("rejected")
    )
    return (
        lines_df.withColumn("fields", _fields(line))
        .withColumns(typed_columns)
        .withColumn("problem", rejection_reason)
        .withColumn("outcome", outcome)
        .drop("fields")
    )


def load_invoice_lines(lines_df: DataFrame, table: TableWithQuarantine) -> None:
    """Overwrite the raw invoice table with the valid records and its quarantine table with the malformed lines."""
    parsed_df = parse_invoice_lines(
        lines_df.where(~F.col("line").isin(*SKIPPED_LINE_VALUES))
    )
    table.replace(parsed_df, F.isnull("problem"), LOADED_COLUMNS, REJECTED_COLUMNS)


def _fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if a quote neither encloses a field nor is escaped by doubling."""

    def unquote(field: Column) -> Column:
        inner_text = F.substring(field, 2, F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),")
    )
    has_valid_quoting = matches_fully(line, f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, F.transform(raw_fields, unquote)
    )
