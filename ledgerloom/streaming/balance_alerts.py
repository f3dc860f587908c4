"""Streaming day-over-day balance alerts, based on event time instead of synthetic dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.alerts.balance import get_ratio_alerts
from ledgerloom.functions.money import round_to_cents, with_amount_usd
from ledgerloom.models.balances import with_balances
from ledgerloom.models.statuses import BALANCE_STATUSES, AFFECTS_BALANCE
from ledgerloom.operators.ranking import first_per_key
from ledgerloom.sources.schemas import UPDATE_ORDER_COLUMNS
from ledgerloom.storage.folders import Folder
from ledgerloom.streaming.job import StreamJob
from ledgerloom.streaming.tables import UpsertTable, RunningSumTable

_BOOKING_KEY_SCHEMA = {"invoice_id": "bigint", "status": "string"}
_DAILY_KEY_SCHEMA = {"organization_id": "bigint", "dt": "date"}
_AMOUNT_COLUMN_STATUSES = {f"{status}_usd": status for status in BALANCE_STATUSES}


class BalanceAlerts(StreamJob):
    """Book each invoice's first payment and first refund, and maintain the resulting balance alerts.

    A late update can change a booking's date, amount or organization. The old booking is then
    retracted, and alerts for the affected organizations are recomputed from their daily totals.
    """

    def __init__(self, folder: Folder, updates: DataFrame) -> None:
        candidates_df = (
            with_amount_usd(
                updates.where("NOT is_deleted AND organization_id IS NOT NULL").where(
                    AFFECTS_BALANCE
                )
            )
            .withColumn("dt", F.col("updated_at").cast("date"))
            .select(
                *_BOOKING_KEY_SCHEMA,
                *UPDATE_ORDER_COLUMNS,
                *_DAILY_KEY_SCHEMA,
                "amount_usd",
            )
        )
        super().__init__(
            folder,
            first_per_key(
                candidates_df, list(_BOOKING_KEY_SCHEMA), UPDATE_ORDER_COLUMNS
            ),
        )
        booking_schema = (
            _BOOKING_KEY_SCHEMA | _DAILY_KEY_SCHEMA | {"amount_usd": "decimal(23,8)"}
        )
        self.bookings = UpsertTable(
            folder / "bookings",
            booking_schema,
            keys=list(_BOOKING_KEY_SCHEMA),
            found_by="invoice_id",
        )
        totals_schema = dict.fromkeys(_AMOUNT_COLUMN_STATUSES, "decimal(38,8)")
        self.days = RunningSumTable(
            folder / "days",
            _DAILY_KEY_SCHEMA | totals_schema,
            keys=list(_DAILY_KEY_SCHEMA),
            found_by="organization_id",
        )
        metrics_schema = dict.fromkeys(
            ["balance_usd", "previous_balance_usd", "ratio"], "decimal(18,2)"
        )
        self.alerts = UpsertTable(
            folder / "alerts",
            _DAILY_KEY_SCHEMA | metrics_schema,
            keys=list(_DAILY_KEY_SCHEMA),
            found_by="organization_id",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        signed_amount = F.expr("sign * amount_usd")
        amount_exprs = {
            name: F.when(F.col("status") == status, signed_amount)
            for name, status in _AMOUNT_COLUMN_STATUSES.items()
        }
        changes_df = self.days.add(
            batch_id, self.bookings.upsert(batch_id, batch_df).withColumns(amount_exprs)
        )
        affected_orgs_df = changes_df.select("organization_id").distinct()
        daily_df = self.days.read(before=batch_id + 1, among=affected_orgs_df)
        balances_df = with_balances(
            daily_df.withColumns(
                {name: round_to_cents(F.col(name)) for name in _AMOUNT_COLUMN_STATUSES}
            )
        )
        self.alerts.replace(
            batch_id,
            self.alerts.read(before=batch_id, among=affected_orgs_df),
            get_ratio_alerts(balances_df),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
