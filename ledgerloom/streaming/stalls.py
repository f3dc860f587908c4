"""Detect invoices that stay in a waiting status too long without an update."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import is_one_of
from ledgerloom.operators.timeline import Timeline
from ledgerloom.sources.schemas import UPDATE_ORDER_COLUMNS
from ledgerloom.storage.folders import Folder
from ledgerloom.streaming.job import StreamJob
from ledgerloom.streaming.tables import RunningMaxTable, UpsertTable, StateTable

WAITING_STATUSES = ("pending", "processing")
STALL_THRESHOLD = timedelta(days=7)

_UPDATE_SCHEMA = {
    "update_id": "bigint",
    "invoice_id": "bigint",
    "organization_id": "bigint",
    "status": "string",
}


class StalledInvoices(StreamJob):
    """Track waiting intervals that exceed ``STALL_THRESHOLD`` or are still open.

    Each micro-batch recomputes only the affected invoices. Open intervals are measured against the maximum
    event time seen in the feed.
    """

    def __init__(self, folder: Folder, updates: DataFrame) -> None:
        is_waiting = ~F.col("is_deleted") & is_one_of("status", WAITING_STATUSES)
        super().__init__(
            folder,
            updates.select(*_UPDATE_SCHEMA, "updated_at", is_waiting.alias("waiting")),
        )
        event_time_schema = {"updated_at": "timestamp_ntz"}
        self.updates = StateTable(
            folder / "updates",
            _UPDATE_SCHEMA | event_time_schema | {"waiting": "boolean"},
            found_by="invoice_id",
        )
        self.clock = RunningMaxTable(folder / "clock", event_time_schema)
        interval_schema = dict.fromkeys(
            ["stalled_since", "resumed_at"], "timestamp_ntz"
        )
        self.waits = UpsertTable(
            folder / "waits",
            _UPDATE_SCHEMA | interval_schema,
            ["invoice_id", "update_id"],
            found_by="invoice_id",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_updates_df = self.updates.add(batch_id, batch_df)
        self.clock.add(batch_id, new_updates_df)
        affected_invoices_df = new_updates_df.select("invoice_id").distinct()
        history_df = new_updates_df.union(
            self.updates.read(before=batch_id, among=affected_invoices_df)
        )
        intervals_df = (
            Timeline.of(history_df, "invoice_id", UPDATE_ORDER_COLUMNS)
            .with_next("resumed_at", "updated_at")
            .rows.where("waiting")
            .where(
                F.isnull("resumed_at")
                | (F.expr("resumed_at - updated_at") > STALL_THRESHOLD)
            )
            .withColumnRenamed("updated_at", "stalled_since")
        )
        self.waits.replace(
            batch_id,
            self.waits.read(before=batch_id, among=affected_invoices_df),
            intervals_df,
        )

    def result(self) -> DataFrame:
        max_event_time = self.clock.read().scalar()
        return self.waits.read().where(
            F.coalesce("resumed_at", max_event_time) - F.col("stalled_since")
            > STALL_THRESHOLD
        )
