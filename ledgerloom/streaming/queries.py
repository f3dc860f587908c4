"""Streaming queries that process all available data in a source folder and return the result.

When rerun with the same ``output``, each query resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.raw import RawTables, create_stream_reader
from ledgerloom.sources.text_files import read_lines
from ledgerloom.storage.warehouse import Warehouse
from ledgerloom.streaming.balance_alerts import BalanceAlerts
from ledgerloom.streaming.bursts import FailureBursts
from ledgerloom.streaming.enrichment import PaymentEnrichment
from ledgerloom.streaming.feed_quality import FeedQuality
from ledgerloom.streaming.ingest import InvoiceFilesIngest, RawPartFilesIngest
from ledgerloom.streaming.stalls import StalledInvoices
from ledgerloom.streaming.totals import CurrentStatusTotals, DailyStatusAmounts


def stream_invoice_files_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pieces: str | None = None,
) -> DataFrame:
    """Ingest invoice CSV part files exactly once and return a load report per file.

    Valid lines are appended to the raw invoices table and invalid ones are quarantined. Lines are read from the
    part files in the ``pieces`` folder if given, otherwise from the source's ``invoice_file_lines`` table.
    """
    warehouse = Warehouse.at(spark, output)
    invoices_table = warehouse.landed("invoices")
    if pieces:
        lines_df = read_lines(create_stream_reader(spark), pieces)
        return RawPartFilesIngest(
            warehouse.stream("invoice_pieces"), lines_df, invoices_table
        ).catch_up()
    lines_df = RawTables(spark, source).stream("invoice_file_lines")
    return InvoiceFilesIngest(
        warehouse.stream("invoice_files"), lines_df, invoices_table
    ).catch_up()


def stream_daily_status_amounts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally aggregate daily USD amounts per organization and status from the invoice stream.

    One row per organization, frozen invoice date and status. Only final totals are rounded, so the result does
    not depend on micro-batch boundaries.
    """
    raw_tables = RawTables(spark, source)
    folder = Warehouse.at(spark, output).stream("daily_status_amounts")
    return DailyStatusAmounts(
        folder, raw_tables.stream("invoices"), raw_tables.invoice_dates
    ).catch_up()


def stream_balance_alerts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Generate day-over-day balance alerts from the invoice feed, correcting them when late updates arrive.

    One row per organization and day with an alert. An invoice's first payment and first refund are booked on
    their event dates.
    """
    updates_df = RawTables(spark, source).stream("invoice_updates")
    return BalanceAlerts(
        Warehouse.at(spark, output).stream("balance_alerts"), updates_df
    ).catch_up()


def stream_current_status_totals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Maintain totals per organization and current invoice status, reassigning amounts as invoices change.

    One row per organization and status with at least one invoice. Only each invoice's latest update is counted.
    """
    updates_df = RawTables(spark, source).stream("invoice_updates")
    return CurrentStatusTotals(
        Warehouse.at(spark, output).stream("current_status_totals"), updates_df
    ).catch_up()


def stream_feed_quality(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute daily counts of duplicates, late updates and missing or invalid values in the invoice feed.

    One row per received date. ``deliveries`` includes duplicates; all other metrics count distinct updates.
    """
    updates_df = RawTables(spark, source).stream("invoice_updates")
    return FeedQuality(
        Warehouse.at(spark, output).stream("feed_quality"), updates_df
    ).catch_up()


def stream_stalled_invoices(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Flag invoices that stay in pending or processing for more than seven days without an update.

    One row per update followed by such a gap. ``resumed_at`` is null if the invoice is still stalled as of the
    feed's latest event time.
    """
    updates_df = RawTables(spark, source).stream("invoice_updates")
    return StalledInvoices(
        Warehouse.at(spark, output).stream("stalled_invoices"), updates_df
    ).catch_up()


def stream_failure_bursts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Detect bursts of three or more failed payments per organization, each within 30 minutes of the previous one.

    One row per burst, with its time range, failure count, distinct invoice count and USD total. A late failure
    can merge two bursts.
    """
    updates_df = RawTables(spark, source).stream("invoice_updates")
    return FailureBursts(
        Warehouse.at(spark, output).stream("failure_bursts"), updates_df
    ).catch_up()


def stream_payment_enrichment(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Enrich each payment with its organization's country and contract count as of the payment time.

    One row per paid update, joined to the latest organization update at or before its event time, even if that
    update arrives late.
    """
    raw_tables = RawTables(spark, source)
    folder = Warehouse.at(spark, output).stream("payment_enrichment")
    return PaymentEnrichment(
        folder,
        raw_tables.stream("invoice_updates"),
        raw_tables.stream("organization_updates"),
    ).catch_up()
