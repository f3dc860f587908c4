"""Declared schemas of the raw tables."""

from collections.abc import Mapping

# The documented invoice statuses, in the column order of the daily fact table.
STATUSES = (
    "cancelled",
    "credited",
    "failed",
    "open",
    "paid",
    "pending",
    "processing",
    "refunded",
    "skipped",
)

ORGANIZATION_SCHEMA = {
    "organization_id": "bigint",
    "first_payment_date": "date",
    "last_payment_date": "date",
    "legal_entity_country_code": "bigint",
    "count_total_contracts_active": "bigint",
    "created_date": "string",
}

INVOICE_SCHEMA = {
    "invoice_id": "bigint",
    "parent_invoice_id": "bigint",
    "transaction_id": "bigint",
    "organization_id": "bigint",
    "type": "string",
    "status": "string",
    "currency": "string",
    "payment_currency": "string",
    "payment_method": "string",
    "amount": "decimal(12,2)",
    "payment_amount": "decimal(12,2)",
    "fx_rate": "decimal(10,6)",
    "fx_rate_payment": "decimal(10,6)",
}

# The header row of every invoice CSV part file.
INVOICE_HEADER = ",".join(INVOICE_SCHEMA).upper()

_UPDATE_METADATA_SCHEMA = {
    "update_id": "bigint",
    "updated_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}

# Updates are applied in this order, regardless of arrival time.
UPDATE_ORDER_COLUMNS = ("updated_at", "update_id")

TABLE_SCHEMAS = {
    "organizations": ORGANIZATION_SCHEMA,
    "invoices": INVOICE_SCHEMA,
    "map_invoice_dates": {"parent_invoice_id": "bigint", "random_date": "date"},
    "invoice_file_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line": "string",
    },
    "organizations_text": {"row_id": "bigint"}
    | dict.fromkeys(ORGANIZATION_SCHEMA, "string"),
    "invoice_updates": _UPDATE_METADATA_SCHEMA
    | {"is_deleted": "boolean"}
    | INVOICE_SCHEMA,
    "organization_updates": _UPDATE_METADATA_SCHEMA | ORGANIZATION_SCHEMA,
    "run_results": {
        "result_id": "bigint",
        "run_id": "string",
        "dag_id": "string",
        "task_id": "string",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "log_url": "string",
        "document": "string",
    },
    "check_nodes": {
        "unique_id": "string",
        "depends_on": "array<string>",
        "tags": "array<string>",
    },
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())
