"""Queries that load raw exports and export invoices."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.invoice_export import (
    MAX_PART_FILE_BYTES,
    read_part_files,
    write_part_files,
)
from ledgerloom.sources.invoice_files import load_invoice_lines
from ledgerloom.sources.organization_text import (
    load_organization_text,
    find_type_violations,
)
from ledgerloom.sources.raw import RawTables
from ledgerloom.storage.scratch import create_scratch_folder
from ledgerloom.storage.warehouse import Warehouse


def invoice_files_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pieces: str | None = None,
) -> DataFrame:
    """Load an invoice export's CSV part files into a typed table, quarantining malformed lines.

    One row per valid line, with its file name and line number. Headers and empty lines are skipped, and nothing is
    trimmed or rounded. Lines are read from the source's ``invoice_file_lines`` table, or from the part files in the
    ``pieces`` directory, where a quoted field may span multiple lines.
    """
    table = Warehouse.at(spark, output).landed("invoices")
    load_invoice_lines(RawTables(spark, source).invoice_lines(pieces), table)
    return table.accepted()


def invoice_files_split_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_bytes: int = MAX_PART_FILE_BYTES,
) -> DataFrame:
    """Export the invoices as size-limited CSV part files, each with the header, and read them back.

    One row per invoice, with its file name (``piece``) and that file's size excluding the header. The round trip is
    lossless and distinguishes null from the empty string. The ``output`` directory must not already exist.
    """
    path = output or create_scratch_folder(spark, "invoice-pieces").path
    write_part_files(RawTables(spark, source).invoices, path, max_bytes)
    return read_part_files(spark, path)


def declared_type_violations(spark: SparkSession, source: str) -> DataFrame:
    """Find values in the untyped organization export that cannot be cast to their declared type.

    One row per invalid cell, with its raw value. Nulls and blank strings count as missing values, not violations.
    """
    return find_type_violations(RawTables(spark, source).read("organizations_text"))


def organization_text_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the untyped organization export into a typed table, quarantining rows without a valid id.

    Returns the loaded rows. Other values that cannot be cast become null and are counted in ``bad_values``.
    """
    table = Warehouse.at(spark, output).landed("organizations")
    load_organization_text(RawTables(spark, source).read("organizations_text"), table)
    return table.accepted()
