"""Daily data quality metrics for the invoice feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import is_one_of
from ledgerloom.incremental.reload import DAYS_TO_RELOAD
from ledgerloom.sources.schemas import STATUSES
from ledgerloom.storage.folders import Folder
from ledgerloom.streaming.job import StreamJob
from ledgerloom.streaming.tables import UpsertTable, RunningSumTable

# An update is late if the daily reload would miss it.
MAX_DELAY = timedelta(days=DAYS_TO_RELOAD)

_DAILY_KEY_SCHEMA = {"received_day": "date"}
_BLOCK_KEY_SCHEMA = _DAILY_KEY_SCHEMA | {"block": "bigint"}


class FeedQuality(StreamJob):
    """Count deliveries, distinct updates and data quality issues per received date.

    The streaming state is a bitmap per metric, with one bit per update in blocks of 64 IDs. A duplicate sets a
    bit that is already set, however late it arrives, and partial aggregation merges duplicates before the shuffle.
    """

    def __init__(self, folder: Folder, updates: DataFrame) -> None:
        metric_conditions = {
            "updates": F.lit(True),
            "late": F.col("received_at") - F.col("updated_at") > MAX_DELAY,
            "missing_parent": F.isnull("parent_invoice_id"),
            "missing_money": F.isnull("amount") | F.isnull("fx_rate"),
            "unknown_status": ~is_one_of("status", STATUSES),
        }
        block_id = F.shiftright("update_id", 6)
        bitmask = F.expr("shiftleft(1L, CAST(update_id & 63 AS INT))")
        block_counts_df = updates.groupBy(
            F.col("received_at").cast("date").alias("received_day"),
            block_id.alias("block"),
        ).agg(
            F.count("*").alias("deliveries"),
            *(
                F.bit_count(F.bit_or(F.when(condition, bitmask))).alias(name)
                for name, condition in metric_conditions.items()
            ),
        )
        super().__init__(folder, block_counts_df)
        self._counts = dict.fromkeys(["deliveries", *metric_conditions], "bigint")
        self.blocks = UpsertTable(
            folder / "blocks",
            _BLOCK_KEY_SCHEMA | self._counts,
            keys=list(_BLOCK_KEY_SCHEMA),
            found_by="block",
        )
        self.days = RunningSumTable(
            folder / "days",
            _DAILY_KEY_SCHEMA | self._counts,
            keys=list(_DAILY_KEY_SCHEMA),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        signed_counts = {name: F.col("sign") * F.col(name) for name in self._counts}
        self.days.add(
            batch_id, self.blocks.upsert(batch_id, batch_df).withColumns(signed_counts)
        )

    def result(self) -> DataFrame:
        return self.days.read()
