"""Detect bursts of failed payments per organization."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import sum_usd, with_amount_usd
from ledgerloom.models.statuses import IS_FAILED
from ledgerloom.operators.sessions import with_session_start
from ledgerloom.storage.folders import Folder
from ledgerloom.streaming.job import StreamJob
from ledgerloom.streaming.tables import UpsertTable, StateTable

MAX_SESSION_GAP = timedelta(minutes=30)
MIN_FAILURES = 3

_FAILURE_SCHEMA = {
    "update_id": "bigint",
    "invoice_id": "bigint",
    "organization_id": "bigint",
    "updated_at": "timestamp_ntz",
}
_BURST_SCHEMA = {
    "organization_id": "bigint",
    "first_at": "timestamp_ntz",
    "last_at": "timestamp_ntz",
    "failures": "bigint",
    "invoices": "bigint",
    "failed_usd": "decimal(18,2)",
}


class FailureBursts(StreamJob):
    """Sessionize failed payments into bursts.

    Bursts below ``MIN_FAILURES`` are stored too, since a late failure can extend one or merge two. Each micro-batch
    recomputes only the bursts that end at most ``MAX_SESSION_GAP`` before an organization's earliest new failure,
    or later.
    """

    def __init__(self, folder: Folder, updates: DataFrame) -> None:
        failures_df = updates.where(
            "NOT is_deleted AND organization_id IS NOT NULL"
        ).where(IS_FAILED)
        super().__init__(
            folder, with_amount_usd(failures_df).select(*_FAILURE_SCHEMA, "amount_usd")
        )
        schema = _FAILURE_SCHEMA | {"amount_usd": "decimal(23,8)"}
        key = "organization_id"
        self.failures = StateTable(
            folder / "failures", schema, found_by=key, time="updated_at"
        )
        self.bursts = UpsertTable(
            folder / "bursts",
            _BURST_SCHEMA,
            keys=[key, "first_at"],
            found_by=key,
            time="last_at",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_failures_df = self.failures.add(batch_id, batch_df)
        affected_orgs_df = _earliest(
            new_failures_df.select("organization_id", "updated_at")
        )
        stale_bursts_df = self.bursts.read(
            before=batch_id,
            among=affected_orgs_df.withColumn(
                "since", F.col("since") - MAX_SESSION_GAP
            ),
        )
        recompute_from_df = _earliest(
            affected_orgs_df.union(
                stale_bursts_df.select("organization_id", "first_at")
            )
        )
        failures_df = new_failures_df.union(
            self.failures.read(before=batch_id, among=recompute_from_df)
        ).distinct()
        self.bursts.replace(
            batch_id, stale_bursts_df, _sessionize_failures(failures_df)
        )

    def result(self) -> DataFrame:
        return self.bursts.read().where(f"failures >= {MIN_FAILURES}")


def _earliest(timestamps_df: DataFrame) -> DataFrame:
    return (
        timestamps_df.toDF("organization_id", "time")
        .groupBy("organization_id")
        .agg(F.min("time").alias("since"))
    )


def _sessionize_failures(failures_df: DataFrame) -> DataFrame:
    return (
        with_session_start(
            failures_df, "organization_id", "updated_at", MAX_SESSION_GAP, "first_at"
        )
        .groupBy("organization_id", "first_at")
        .agg(
            F.max("updated_at").alias("last_at"),
            F.count("*").alias("failures"),
            F.count_distinct("invoice_id").alias("invoices"),
            sum_usd().alias("failed_usd"),
        )
    )
