"""Test reading raw exports and writing CSV part files. All lines, including the corrupted ones, are synthetic."""

import csv
from decimal import Decimal
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from ledgerloom.plans.queries import first_load_from_files
from ledgerloom.sources import invoice_export
from ledgerloom.sources.invoice_export import MAX_PART_FILE_BYTES, read_part_files
from ledgerloom.sources.invoice_files import parse_invoice_lines
from ledgerloom.sources.queries import (
    invoice_files_load,
    invoice_files_split_export,
    organization_text_load,
)
from ledgerloom.sources.raw import RawTables
from ledgerloom.sources.schemas import INVOICE_SCHEMA, INVOICE_HEADER
from ledgerloom.sources.text_files import read_lines, assemble_csv_records
from ledgerloom.storage.tables import TableNotFound
from ledgerloom.storage.warehouse import Warehouse
from tests.comparison import assert_matches_inline_sql, values
from tests.made_up import (
    EDGE_CASE_TEXTS,
    append_source_file,
    make_invoice,
    write_source,
)


def line(**fields: str) -> str:
    return ",".join(fields.get(name, "") for name in INVOICE_SCHEMA)


def parse_single_line(spark, text: str):
    return parse_invoice_lines(
        spark.sql("SELECT :text AS line", {"text": text})
    ).first()


@pytest.mark.parametrize(
    ("name", "text", "value"),
    [
        ("type", '"a, ""b"""', 'a, "b"'),
        ("type", " fee ", " fee "),
        ("type", '""', None),
        ("invoice_id", '"-007"', -7),
        ("amount", "9999999999.990", Decimal("9999999999.99")),
    ],
)
def test_valid_fields_are_parsed(spark, name, text, value):
    parsed = parse_single_line(spark, line(**{name: text}))
    assert (parsed.outcome, parsed[name]) == ("loaded", value)


@pytest.mark.parametrize(
    ("text", "problem"),
    [
        (line(type='a"b'), "stray_quote"),
        (line(type='"a"b'), "stray_quote"),
        (line(type='"open'), "stray_quote"),
        (line(type="a,b"), "field_count"),
        (" ", "field_count"),
        (line(amount="1e2"), "malformed_number"),
        (line(amount="1.005"), "malformed_number"),
        (line(invoice_id="+1"), "malformed_number"),
        (INVOICE_HEADER.lower(), "malformed_number"),
        (line(invoice_id=str(2**63)), "number_too_large"),
        (line(fx_rate="10000"), "number_too_large"),
    ],
)
def test_malformed_lines_are_rejected(spark, text, problem):
    parsed = parse_single_line(spark, text)
    assert (parsed.outcome, parsed.problem) == ("rejected", problem)


def test_very_long_quoted_field_is_not_truncated(spark):
    assert (
        parse_single_line(spark, line(type='"' + 'a,""' * 200_000 + '"')).type
        == 'a,"' * 200_000
    )


def test_every_line_is_skipped_loaded_or_rejected(spark, messy, tmp_path):
    for _ in range(2):
        loaded_df = invoice_files_load(spark, messy, str(tmp_path))
    rejected_df = Warehouse.at(spark, str(tmp_path)).landed("invoices").rejected()
    assert_matches_inline_sql(
        loaded_df.select("file_name", "line_no").union(
            rejected_df.select("file_name", "line_no")
        ),
        messy,
        f"SELECT file_name, line_no FROM invoice_file_lines WHERE line NOT IN ('', '{INVOICE_HEADER}')",
    )
    assert (
        rejected_df.drop("problem")
        .exceptAll(RawTables(spark, messy).read("invoice_file_lines"))
        .isEmpty()
    )


def test_rejected_organizations_preserve_raw_text(spark, messy, tmp_path):
    loaded_df = organization_text_load(spark, messy, str(tmp_path))
    rejected_df = Warehouse.at(spark, str(tmp_path)).landed("organizations").rejected()
    not_loaded_df = (
        RawTables(spark, messy)
        .read("organizations_text")
        .join(loaded_df, "row_id", "anti")
    )
    assert values(rejected_df, "row_id", "raw.*") == values(not_loaded_df) != []


@pytest.mark.parametrize(
    ("tables", "max_bytes"),
    [
        ("sample", MAX_PART_FILE_BYTES),
        ("sample", 60_000),
        ("messy", 1000),
        ("empty", 1000),
    ],
)
def test_part_files_respect_size_limit_and_preserve_all_rows(
    spark, request, tmp_path, tables, max_bytes
):
    source = request.getfixturevalue(tables)
    parts_dir = tmp_path / "pieces"
    exported_df = invoice_files_split_export(spark, source, str(parts_dir), max_bytes)
    assert_matches_inline_sql(
        exported_df.select(*INVOICE_SCHEMA), source, "FROM invoices"
    )
    assert (parts_dir / "_SUCCESS").exists()
    part_sizes = {}
    for part_path in parts_dir.glob("*.csv"):
        with part_path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file, strict=True)
        assert ",".join(header) == INVOICE_HEADER
        assert all(len(row) == len(INVOICE_SCHEMA) for row in rows)
        part_sizes[part_path.name] = len(part_path.read_bytes().partition(b"\n")[2])
    assert max(part_sizes.values()) <= max_bytes
    assert set(values(exported_df, "piece", "piece_bytes")) <= set(part_sizes.items())


def test_export_preserves_control_characters(spark, tmp_path):
    texts = [
        "\0",
        "a\0b",
        "\t",
        "\ufeff",
        "#",
        "\\N",
        "null",
        '"',
        '""',
        "\\",
        '\\"',
        "\n",
        "\r",
        "\r\n",
        "\u2028",
    ]
    source = write_source(
        tmp_path,
        invoices=[{"type": text, "payment_method": text} for text in texts] + [{}],
    )
    assert_matches_inline_sql(
        invoice_files_split_export(spark, source, max_bytes=30).select(*INVOICE_SCHEMA),
        source,
        "FROM invoices",
    )


def test_oversized_record_fails_export_before_any_write(spark, tmp_path):
    source = write_source(
        tmp_path,
        invoices=[
            make_invoice(1, "paid", "1"),
            make_invoice(1, "paid", "1", type="x" * 500),
        ],
    )
    with pytest.raises(ValueError, match="doesn't fit"):
        invoice_files_split_export(
            spark, source, str(tmp_path / "pieces"), max_bytes=100
        )
    assert not (tmp_path / "pieces").exists()


def test_few_long_records_per_task_do_not_trigger_extra_scan(
    spark, configure, tmp_path, task_metrics
):
    rows = [{"invoice_id": 7, "type": "x" * 5000}, {}, {"type": ""}] + [
        {"invoice_id": 7, "type": "a,b"}
    ] * 97
    source = write_source(tmp_path)
    parts_dir = tmp_path / "pieces"
    for _ in range(6):
        append_source_file(source, "invoices", rows)
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    tasks = task_metrics(
        lambda: invoice_files_split_export(
            spark, source, str(parts_dir), max_bytes=8000
        )
    )
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) == 2 * 6 * len(
        rows
    )
    assert len(list(parts_dir.glob("*.csv"))) == 6
    assert_matches_inline_sql(
        read_part_files(spark, str(parts_dir)).select(*INVOICE_SCHEMA),
        source,
        "FROM invoices",
    )


def test_size_limit_holds_when_partitioning_changes_between_sizing_and_write(
    spark, tmp_path, monkeypatch
):
    source = write_source(
        tmp_path, invoices=[{"type": "x" * 5000}] * 12 + [{"type": "a"}] * 600
    )
    original_histogram = invoice_export._histogram
    monkeypatch.setattr(
        invoice_export,
        "_histogram",
        lambda invoices: original_histogram(invoices.repartition(12)),
    )
    exported_df = invoice_files_split_export(spark, source, max_bytes=12_000)
    assert_matches_inline_sql(
        exported_df.select(*INVOICE_SCHEMA), source, "FROM invoices"
    )
    assert max(values(exported_df, "piece_bytes")) <= (12_000,)
    assert len(set(values(exported_df, "piece"))) == 7


def test_line_numbers_are_continuous_across_file_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": 700})
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "".join(f"{name} {line_no}\r\n" for line_no in range(1, 501))
        )
    records = values(
        assemble_csv_records(read_lines(spark.read, str(tmp_path)), fields=1)
    )
    lines = [(Path(file).name, line_no, text) for file, line_no, text in records]
    assert lines == [
        (name, line_no, f"{name} {line_no}")
        for name in ("a.csv", "b.csv")
        for line_no in range(1, 501)
    ]


def test_reads_source_table_from_csv_file(spark, tmp_path):
    (tmp_path / "invoices.csv").write_text(
        INVOICE_HEADER + "\r\n" + line(type='"a ""b"""', amount="1.50") + "\r\n"
    )
    assert values(RawTables(spark, str(tmp_path)).invoices, "type", "amount") == [
        ('a "b"', Decimal("1.50"))
    ]


def test_reads_source_table_from_exported_part_files(spark, messy, tmp_path):
    invoice_files_split_export(
        spark, messy, str(tmp_path / "invoices.csv"), max_bytes=20_000
    )
    assert_matches_inline_sql(
        RawTables(spark, str(tmp_path)).invoices, messy, "FROM invoices"
    )


def test_single_large_file_is_exported_by_multiple_tasks(
    spark, configure, as_if_large, tmp_path
):
    rng = Random(0)
    texts = (
        None,
        *EDGE_CASE_TEXTS,
        "\n",
        '"\n"',
        "\n,",
        ",\n",
        "a\n\nb\n",
        '\n1,2,3,4,"',
        "\0",
        "#",
    )
    rows = [
        {"invoice_id": n, "type": rng.choice(texts), "status": rng.choice(texts)}
        for n in range(2000)
    ]
    with (tmp_path / "invoices.csv").open("w", newline="", encoding="utf-8") as file:
        file.write(f"{INVOICE_HEADER}\r\n")
        for row in rows:
            escaped = {
                name: str(value).replace('"', '""')
                for name, value in row.items()
                if value is not None
            }
            file.write(
                line(**{name: f'"{text}"' for name, text in escaped.items()}) + "\r\n"
            )
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 5000,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
        }
    )
    exported_df = invoice_files_split_export(spark, str(tmp_path))
    assert values(exported_df, *rows[0]) == [tuple(row.values()) for row in rows]
    assert (
        len({part_name.split("-")[1] for (part_name,) in values(exported_df, "piece")})
        > 2
    )


def test_large_file_with_unexpected_header_is_rejected(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": 1000})
    (tmp_path / "invoices.csv").write_text(f"{line()}\n" * 500)
    with pytest.raises(Exception, match="doesn't start with the header"):
        RawTables(spark, str(tmp_path)).invoices.collect()


def test_stray_quotes_do_not_corrupt_adjacent_records(spark, tmp_path):
    input_records = [
        line(type='a"b'),
        line(type='"open'),
        line(type='"two\nlines"'),
        '"open',
        line(),
        'shut"',
        line(),
    ]
    (tmp_path / "piece.csv").write_text("\n".join(input_records))
    actual = values(
        assemble_csv_records(
            read_lines(spark.read, str(tmp_path)), len(INVOICE_SCHEMA)
        ),
        "line_no",
        "line",
    )
    assert actual == list(zip((1, 2, 3, 5, 6, 7, 8), input_records))


def test_first_load_ingests_every_exported_invoice(spark, sample, tmp_path):
    parts_dir = str(tmp_path / "pieces")
    exported_df = invoice_files_split_export(spark, sample, parts_dir)
    summary = first_load_from_files(spark, sample, pieces=parts_dir)
    assert values(summary.where("model = 'invoices'"), "row_count", "failures") == [
        (exported_df.count(), 0)
    ]


def test_interrupted_export_is_not_visible_to_readers_and_can_be_retried(
    spark, messy, tmp_path, monkeypatch
):
    def write_then_fail(*args):
        original_write(*args)
        raise OSError("power cut")

    original_write = DataFrameWriter.csv
    target = str(tmp_path / "invoices.csv")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(DataFrameWriter, "csv", write_then_fail)
        invoice_files_split_export(spark, messy, target)
    with pytest.raises(TableNotFound):
        RawTables(spark, str(tmp_path)).read("invoices")
    assert_matches_inline_sql(
        invoice_files_split_export(spark, messy, target).select(*INVOICE_SCHEMA),
        messy,
        "FROM invoices",
    )
    with pytest.raises(ValueError, match="exists already"):
        invoice_files_split_export(spark, messy, target)


def test_missing_source_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(TableNotFound, match="invoices.parquet"):
        RawTables(spark, str(tmp_path)).read("invoices")
