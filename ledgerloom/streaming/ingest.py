"""Streaming ingestion of invoice CSV part files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import round_to_cents, with_amount_usd
from ledgerloom.sources.invoice_files import (
    LOADED_COLUMNS,
    REJECTED_COLUMNS,
    parse_invoice_lines,
)
from ledgerloom.sources.schemas import INVOICE_SCHEMA
from ledgerloom.sources.text_files import assemble_csv_records
from ledgerloom.storage.folders import Folder
from ledgerloom.storage.tables import TableWithQuarantine
from ledgerloom.streaming.job import StreamJob
from ledgerloom.streaming.tables import RunningSumTable

_LINE_COUNT_OUTCOMES = {
    f"{outcome}_lines": outcome for outcome in ("loaded", "rejected", "skipped")
}


class InvoiceFilesIngest(StreamJob):
    """Append valid lines to the raw invoices table, quarantine invalid ones, and track load statistics per file."""

    def __init__(
        self, folder: Folder, lines_df: DataFrame, invoices: TableWithQuarantine
    ) -> None:
        super().__init__(folder, lines_df)
        self.invoices = invoices
        self.files = RunningSumTable(
            folder / "files",
            {
                "file_name": "string",
                **dict.fromkeys(_LINE_COUNT_OUTCOMES, "bigint"),
                "amount_usd": "decimal(38,8)",
            },
            keys=["file_name"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        outcome = F.col("outcome")
        count_exprs = {
            name: (outcome == value).cast("int")
            for name, value in _LINE_COUNT_OUTCOMES.items()
        }
        loaded_usd = F.when(outcome == "loaded", F.col("amount_usd"))
        parsed_df = parse_invoice_lines(batch_df).persist()
        try:
            idempotency_key = f"{self._folder.name}-{batch_id}"
            records_df = parsed_df.where(outcome != "skipped")
            self.invoices.append(
                idempotency_key,
                records_df,
                outcome == "loaded",
                LOADED_COLUMNS,
                REJECTED_COLUMNS,
            )
            self.files.add(
                batch_id,
                with_amount_usd(parsed_df).withColumns(
                    {**count_exprs, "amount_usd": loaded_usd}
                ),
            )
        finally:
            parsed_df.unpersist()

    def result(self) -> DataFrame:
        return self.files.read().withColumn(
            "amount_usd", round_to_cents(F.col("amount_usd"))
        )


class RawPartFilesIngest(InvoiceFilesIngest):
    """Ingest directly from part files. A micro-batch holds whole files, so it can reassemble their CSV records."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(assemble_csv_records(batch_df, len(INVOICE_SCHEMA)), batch_id)
