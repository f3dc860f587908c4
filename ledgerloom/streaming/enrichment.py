"""Enrich payments with their organization's state as of the payment time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import with_amount_usd
from ledgerloom.models.statuses import IS_PAID
from ledgerloom.operators.timeline import Timeline
from ledgerloom.storage.folders import Folder
from ledgerloom.streaming.job import StreamJob
from ledgerloom.streaming.tables import UpsertTable, StateTable

_AS_OF_KEY_SCHEMA = {"organization_id": "bigint", "updated_at": "timestamp_ntz"}
_PAYMENT_SCHEMA = {
    "update_id": "bigint",
    "invoice_id": "bigint",
    **_AS_OF_KEY_SCHEMA,
    "amount_usd": "decimal(23,8)",
}
_ORGANIZATION_STATE_SCHEMA = {
    "organization_update_id": "bigint",
    "legal_entity_country_code": "bigint",
    "count_total_contracts_active": "bigint",
}


class PaymentEnrichment(StreamJob):
    """Write each payment immediately with its current as-of match, and rejoin it if a late state update arrives."""

    def __init__(
        self,
        folder: Folder,
        invoice_updates: DataFrame,
        organization_updates: DataFrame,
    ) -> None:
        payments_df = with_amount_usd(
            invoice_updates.where("NOT is_deleted").where(IS_PAID)
        )
        states_df = organization_updates.withColumnRenamed(
            "update_id", "organization_update_id"
        ).select(*_AS_OF_KEY_SCHEMA, *_ORGANIZATION_STATE_SCHEMA)
        super().__init__(
            folder,
            payments_df.select(*_PAYMENT_SCHEMA).unionByName(
                states_df, allowMissingColumns=True
            ),
        )
        self.states = StateTable(
            folder / "organization_states",
            _AS_OF_KEY_SCHEMA | _ORGANIZATION_STATE_SCHEMA,
            found_by="organization_id",
        )
        self.payments = UpsertTable(
            folder / "payments",
            _PAYMENT_SCHEMA | _ORGANIZATION_STATE_SCHEMA,
            keys=["organization_id", "update_id"],
            found_by="organization_id",
            time="updated_at",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_states_df = self.states.add(batch_id, batch_df.where("update_id IS NULL"))
        affected_orgs_df = new_states_df.groupBy("organization_id").agg(
            F.min("updated_at").alias("since")
        )
        stale_payments_df = self.payments.read(before=batch_id, among=affected_orgs_df)
        payments_df = (
            batch_df.where("update_id IS NOT NULL")
            .select(*_PAYMENT_SCHEMA)
            .union(stale_payments_df.select(*_PAYMENT_SCHEMA))
        )
        existing_states_df = self.states.read(
            before=batch_id, among=payments_df.select("organization_id").distinct()
        )
        self.payments.add(
            batch_id,
            _join_state_as_of(payments_df, new_states_df.union(existing_states_df)),
        )

    def result(self) -> DataFrame:
        return self.payments.read()


def _join_state_as_of(payments_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """As-of join payments to states in one ordered pass over their union, avoiding a many-to-many join."""
    events_df = payments_df.where("organization_id IS NOT NULL").unionByName(
        states_df.select(
            *_AS_OF_KEY_SCHEMA, F.struct(*_ORGANIZATION_STATE_SCHEMA).alias("state")
        ),
        allowMissingColumns=True,
    )
    # State rows have a null update_id and nulls sort first, so they precede payments with the same timestamp.
    timeline = Timeline.of(
        events_df, "organization_id", ["updated_at", "update_id", "state"]
    )
    joined_df = timeline.with_previous("in_force", "state").rows.where(
        "update_id IS NOT NULL"
    )
    null_key_df = payments_df.where("organization_id IS NULL").distinct()
    return joined_df.select(*_PAYMENT_SCHEMA, "in_force.*").unionByName(
        null_key_df, allowMissingColumns=True
    )
