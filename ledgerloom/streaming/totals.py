"""Streaming USD totals per organization and status. Sums are stored unrounded and rounded on read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import round_to_cents, with_amount_usd
from ledgerloom.models.invoice_dates import get_dated_invoices
from ledgerloom.operators.ranking import last_per_key
from ledgerloom.sources.schemas import UPDATE_ORDER_COLUMNS
from ledgerloom.storage.folders import Folder
from ledgerloom.streaming.job import StreamJob
from ledgerloom.streaming.tables import UpsertTable, RunningSumTable


class DailyStatusAmounts(StreamJob):
    """Aggregates incoming invoices into daily amounts by their frozen date.

    The join to the invoice dates runs inside each micro-batch, where a skewed parent invoice can be split
    across tasks. That would not be possible upstream of a streaming aggregation.
    """

    def __init__(
        self, folder: Folder, invoices: DataFrame, invoice_dates: DataFrame
    ) -> None:
        projected_df = invoices.select(
            "parent_invoice_id", "organization_id", "status", "amount", "fx_rate"
        )
        super().__init__(folder, projected_df.where("organization_id IS NOT NULL"))
        self._invoice_dates = invoice_dates
        self.amounts = RunningSumTable(
            folder / "amounts",
            {
                "organization_id": "bigint",
                "dt": "date",
                "status": "string",
                "invoice_rows": "bigint",
                "amount_usd": "decimal(38,8)",
            },
            keys=["organization_id", "dt", "status"],
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.amounts.add(
            batch_id,
            get_dated_invoices(batch, self._invoice_dates).withColumn(
                "invoice_rows", F.lit(1)
            ),
        )

    def result(self) -> DataFrame:
        return self.amounts.read().withColumn(
            "amount_usd", round_to_cents(F.col("amount_usd"))
        )


class CurrentStatusTotals(StreamJob):
    """Maintains totals by current status: each update retracts the invoice's old state and adds its new one."""

    def __init__(self, folder: Folder, updates: DataFrame) -> None:
        group_columns = {"organization_id": "bigint", "status": "string"}
        states_df = with_amount_usd(updates).select(
            "invoice_id",
            *UPDATE_ORDER_COLUMNS,
            "is_deleted",
            *group_columns,
            "amount_usd"
        )
        super().__init__(
            folder, last_per_key(states_df, ["invoice_id"], UPDATE_ORDER_COLUMNS)
        )
        self.invoices = UpsertTable(
            folder / "invoices",
            {
                "invoice_id": "bigint",
                "is_deleted": "boolean",
                **group_columns,
                "amount_usd": "decimal(23,8)",
            },
            keys=["invoice_id"],
            found_by="invoice_id",
        )
        self.totals = RunningSumTable(
            folder / "totals",
            {**group_columns, "invoices": "bigint", "amount_usd": "decimal(38,8)"},
            keys=list(group_columns),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        changelog_df = self.invoices.upsert(batch_id, batch).where("NOT is_deleted")
        deltas_df = changelog_df.selectExpr(
            *self.totals.keys, "sign AS invoices", "sign * amount_usd AS amount_usd"
        )
        self.totals.add(batch_id, deltas_df)

    def result(self) -> DataFrame:
        return self.totals.read().withColumn(
            "amount_usd", round_to_cents(F.col("amount_usd"))
        )
