"""Build source tables for tests. All data is synthetic, including the corrupted lines and documents."""

import json
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerloom.sources.schemas import (
    INVOICE_SCHEMA,
    INVOICE_HEADER,
    STATUSES,
    TABLE_SCHEMAS,
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(10,6)": pa.decimal128(10, 6),
    "array<string>": pa.list_(pa.string()),
}

# The change feeds start shortly before daylight saving time begins in New York. Time zone tests rely on this.
FEED_START = datetime(2024, 3, 9, 22)

EDGE_CASE_TEXTS = (
    "",
    " ",
    'a "b", c',
    "two\nlines",
    "crlf\r\nend",
    "cr\rend",
    " padded ",
    "back\\slash\\",
    "größe 日本 🧾",
)


def write_source(source_dir: Path, **tables: Sequence[dict]) -> str:
    """Write the given rows to a source directory and return its path. Omitted tables are empty and omitted columns are null."""
    for table_name in TABLE_SCHEMAS:
        append_source_file(source_dir, table_name, tables.get(table_name, ()))
    return str(source_dir)


def append_source_file(
    source_dir: Path | str, table_name: str, rows: Sequence[dict]
) -> None:
    """Append rows to a source table as a new Parquet file."""
    table_dir = Path(source_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {
            column: ARROW_TYPES[sql_type]
            for column, sql_type in TABLE_SCHEMAS[table_name].items()
        }
    )
    # Write to a temporary name and rename atomically so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"{uuid4().hex}.parquet")


def make_organization(
    organization_id: int | None, created: date | str | None, **overrides: object
) -> dict:
    created_text = f"{created}T08:30:00Z" if isinstance(created, date) else created
    return {
        "organization_id": organization_id,
        "created_date": created_text,
        **overrides,
    }


def make_invoice(
    organization_id: int | None,
    status: str | None,
    amount: str | None,
    rate: str = "1",
    **overrides,
) -> dict:
    monetary_fields = {"amount": amount and Decimal(amount), "fx_rate": Decimal(rate)}
    return {
        "organization_id": organization_id,
        "status": status,
        **monetary_fields,
        **overrides,
    }


def make_dated_invoice_tables(
    *dated_invoices: tuple[date, dict]
) -> dict[str, list[dict]]:
    """Build the invoice and date mapping tables from (date, invoice) pairs, with one parent invoice per date."""
    days = {day for day, _ in dated_invoices}
    return {
        "invoices": [
            row | {"parent_invoice_id": day.toordinal()} for day, row in dated_invoices
        ],
        "map_invoice_dates": [
            {"parent_invoice_id": day.toordinal(), "random_date": day} for day in days
        ],
    }


def update(update_id: int, offset: timedelta, state: dict, **overrides: object) -> dict:
    """Build a change event whose update and receipt times default to ``FEED_START + offset``."""
    timestamps = dict.fromkeys(["updated_at", "received_at"], FEED_START + offset)
    return {
        "update_id": update_id,
        **timestamps,
        "is_deleted": False,
        **state,
        **overrides,
    }


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small tables with frequent nulls, duplicates, ties and boundary values. ID 0 is always a hot key."""
    rng = Random(seed)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    def build_change_feed(
        states: list[dict], key_column: str, ids: range
    ) -> list[dict]:
        update_ids = rng.sample(range(-5000, 5000), len(states))
        return add_duplicates(
            [
                _random_update(rng, n, row | {key_column: _random_skewed_id(rng, ids)})
                for n, row in zip(update_ids, states)
            ]
        )

    return {
        "organizations": add_duplicates([_random_organization(rng) for _ in range(30)]),
        "invoices": add_duplicates([_random_invoice(rng) for _ in range(1300)]),
        "map_invoice_dates": [
            {
                "parent_invoice_id": parent_id,
                "random_date": date(2024, 3, 20) if parent_id == 0 else _day(rng),
            }
            for parent_id in (None, *range(-20, 560))
        ],
        "invoice_updates": build_change_feed(
            [_random_invoice(rng) for _ in range(1300)], "invoice_id", range(-60, 120)
        ),
        "organization_updates": build_change_feed(
            [_random_organization(rng) for _ in range(150)],
            "organization_id",
            range(-6, 6),
        ),
        "invoice_file_lines": [
            {
                "file_name": f"piece {n % 3}.csv",
                "line_no": n // 3 + 1,
                "line": _random_csv_line(rng),
            }
            for n in range(600)
        ],
        "organizations_text": [
            {"row_id": n, **_random_organization_text(rng)} for n in range(200)
        ],
        "run_results": [_random_run_result(rng, n) for n in range(200)],
        "check_nodes": [
            {"unique_id": "a", "depends_on": ["model.x"], "tags": ["slack_test"]},
            {
                "unique_id": "b",
                "depends_on": ["model.x", "model.x"],
                "tags": ["slack_test", None, "slack_test"],
            },
            {
                "unique_id": "c",
                "depends_on": ["model.x", "model.y"],
                "tags": ["Slack_Test"],
            },
            {"unique_id": "d", "depends_on": [], "tags": []},
            {"unique_id": "e", "depends_on": ["model.y"], "tags": None},
        ],
    }


def _random_skewed_id(rng: Random, candidate_ids: Sequence[int | None]) -> int | None:
    return 0 if rng.random() < 0.3 else rng.choice(candidate_ids)


def _day(rng: Random) -> date | None:
    edge_case_dates = (
        None,
        date(2019, 1, 13),
        date(2019, 1, 14),
        date(2023, 12, 31),
        date(2024, 4, 30),
        date(2024, 5, 1),
    )
    return (
        rng.choice(edge_case_dates)
        if rng.random() < 0.2
        else date(2024, 2, 20) + timedelta(rng.randrange(70))
    )


def _random_organization(rng: Random) -> dict:
    day = _day(rng)
    invalid_timestamps = (
        None,
        "",
        "2024-02-30T00:00:00Z",
        f"{day}T24:00:00Z",
        f"{day}T01:02:03.4Z",
        f" {day}T01:02:03Z",
    )
    return make_organization(
        rng.choice((None, -(2**63), *range(-3, 12))),
        rng.choice(
            invalid_timestamps
            if rng.random() < 0.2
            else (f"{day}T00:00:00Z", f"{day}T23:59:59.999Z")
        ),
        first_payment_date=_day(rng),
        last_payment_date=_day(rng),
        legal_entity_country_code=rng.choice((None, 0, 1, 2)),
        count_total_contracts_active=rng.choice((None, 0, 1)),
    )


def _random_invoice(rng: Random) -> dict:
    def random_amount() -> Decimal | None:
        return rng.choice(
            (
                None,
                *map(
                    Decimal,
                    ("0", "0.01", "-0.01", "5", "10", "-20", "100", "9999999999.99"),
                ),
            )
        )

    def random_rate() -> Decimal | None:
        return rng.choice(
            (
                None,
                *map(
                    Decimal,
                    ("0", "-1", "0.000001", "0.5", "0.8", "1", "1", "1.2", "1.200001"),
                ),
            )
        )

    currencies = (None, "", "USD", "USD", "EUR", "EUR", " usd", "ÄÖÜ", "USD\n")
    return {
        "invoice_id": (
            rng.choice((None, 2**63 - 1))
            if rng.random() < 0.05
            else _random_skewed_id(rng, range(600))
        ),
        "parent_invoice_id": (
            None if rng.random() < 0.05 else _random_skewed_id(rng, range(600))
        ),
        "transaction_id": rng.choice((None, 0, 1, 2)),
        "organization_id": _random_skewed_id(rng, (None, -(2**63), *range(-3, 14))),
        "type": rng.choice((None, "fee", *EDGE_CASE_TEXTS)),
        "status": rng.choice(
            (
                None,
                "",
                "Paid",
                "paid ",
                "on_hold",
                *STATUSES,
                *["paid", "refunded", "failed"] * 4,
            )
        ),
        "currency": rng.choice(currencies),
        "payment_currency": rng.choice(currencies),
        "payment_method": rng.choice(
            (None, " ", "card", "CARD ", "wire", "İBAN", "\tcard")
        ),
        "amount": random_amount(),
        "payment_amount": random_amount(),
        "fx_rate": random_rate(),
        "fx_rate_payment": random_rate(),
    }


def _random_update(rng: Random, update_id: int, state: dict) -> dict:
    days = rng.choice((0, 1, 7, 8, 14))
    half_hours = rng.randrange(12)
    offset = timedelta(days, minutes=30 * half_hours, microseconds=rng.randrange(2))
    delay = timedelta(hours=rng.choice((0, 96, 300)), microseconds=rng.randrange(2))
    return update(
        update_id,
        offset,
        state,
        received_at=FEED_START + offset + delay,
        is_deleted=rng.random() < 0.1,
    )


def _random_csv_line(rng: Random) -> str:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value).replace("\r", "").replace("\n", "")
        return (
            '"' + text.replace('"', '""') + '"'
            if '"' in text or rng.random() < 0.05
            else text
        )

    row = _random_invoice(rng)
    fields = [format_field(row[name]) for name in INVOICE_SCHEMA]
    edge_case_numbers = (
        "+1",
        " 1",
        "1e2",
        "1.",
        ".5",
        "-0",
        "007",
        "1.005",
        "1.5000000",
        "10000",
        str(2**63),
        "١٢",
    )
    if rng.random() < 0.5:
        fields[rng.randrange(len(fields))] = rng.choice(
            (*edge_case_numbers, 'a"b', '"a"b', '"', '""', '""""', "a,b")
        )
    return rng.choice(
        (
            "",
            " ",
            INVOICE_HEADER,
            INVOICE_HEADER.lower(),
            "," * 12,
            *[",".join(fields)] * 40,
        )
    )


def _random_organization_text(rng: Random) -> dict:
    integers = (
        None,
        "",
        "  ",
        "7",
        " -7 ",
        "+007",
        "\t7",
        "7.0",
        "1e3",
        "1,000",
        "PT",
        "٧",
        str(2**63),
        str(-(2**63)),
    )
    dates = (
        None,
        "",
        " ",
        "2024-02-29",
        " 2024-01-05 ",
        "2023-02-29",
        "2024-1-5",
        "2024-01",
        "2024-01-05T00:00:00Z",
    )
    timestamps = (
        None,
        " ",
        "2024-03-10T02:30:00Z",
        "2024-03-10T02:30:00.123Z",
        "2024-03-10T02:30:00Z\n",
        "2024-03-10",
    )
    return {
        "organization_id": rng.choice(integers),
        "first_payment_date": rng.choice(dates),
        "last_payment_date": rng.choice(dates),
        "legal_entity_country_code": rng.choice(integers),
        "count_total_contracts_active": rng.choice(integers),
        "created_date": rng.choice(timestamps),
    }


def _random_run_result(rng: Random, result_id: int) -> dict:
    def random_check_result() -> dict:
        all_fields = {
            "unique_id": rng.choice((None, *"aabbcdefA")),
            "failures": rng.choice((None, 0, 1, -1, 2**40)),
            "compiled_code": rng.choice((None, *EDGE_CASE_TEXTS)),
        }
        return {name: value for name, value in all_fields.items() if rng.random() < 0.9}

    check_results = [random_check_result() for _ in range(rng.randrange(6))]
    valid_json = json.dumps(
        {"results": check_results, "metadata": {"threads": 4}},
        ensure_ascii=rng.random() < 0.5,
    )
    malformed_documents = (
        None,
        "",
        "null",
        valid_json[:-1],
        valid_json + "]",
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
    )
    started_at = FEED_START + timedelta(hours=rng.randrange(400))
    return {
        "result_id": result_id,
        "run_id": f"run {result_id // 3}",
        "dag_id": ("nightly", "hourly")[result_id % 7 == 0],
        "task_id": ("test.x", "test.y", "check")[result_id % 3],
        "started_at": started_at,
        "ended_at": rng.choice(
            (None, started_at + timedelta(hours=9, microseconds=1500))
        ),
        "log_url": rng.choice((None, "https://example.com/log")),
        "document": (
            rng.choice(malformed_documents)
            if rng.random() < 0.3
            else f" {valid_json}\n"
        ),
    }
