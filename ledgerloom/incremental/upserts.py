"""Upsert change feeds of full-record updates into stored tables.

Each stored row tracks the update that produced it, and deleted invoices are retained as tombstones.
An older update therefore never overwrites a newer one, so a feed can be replayed or applied in batches in any order.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.models.organizations import build_organization_dimension
from ledgerloom.operators.joins import skewed_lookup
from ledgerloom.operators.partitions import get_shuffle_partitions
from ledgerloom.operators.ranking import last_per_key
from ledgerloom.operators.skew import find_hot_key_hashes
from ledgerloom.sources.editions import Edition
from ledgerloom.sources.schemas import INVOICE_SCHEMA, UPDATE_ORDER_COLUMNS
from ledgerloom.storage.buckets import BucketSpec
from ledgerloom.storage.folders import Folder
from ledgerloom.storage.tables import VersionedTable, Version

# Compact a table once its changed rows exceed this fraction of its base row count.
REWRITE_SHARE = 0.3


@dataclass(frozen=True)
class MergeOnReadTable:
    """A merge-on-read table that supports upserts by ``key``.

    To avoid rewriting a large table for a small feed, changed rows are stored in a separate overlay and applied
    at read time, until there are enough to justify compaction. The base and overlay share a bucket spec, so only
    the feed is shuffled. Rows with a hot key get a ``salt`` that distributes them across all buckets.
    """

    table: VersionedTable
    key: str

    def start(
        self,
        rows: DataFrame,
        edition: Edition,
        revise: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Write ``rows`` as the base if the table does not exist or ``edition`` supersedes the stored edition.

        Previously upserted rows are transformed by ``revise`` and reapplied to the new base in the same write.
        """
        exists = self.table.exists()
        if exists and not edition.supersedes(
            Edition.noted_in(self.table.current().notes)
        ):
            return
        layout = {
            "buckets": get_shuffle_partitions(rows),
            "hot_hashes": find_hot_key_hashes(rows, self.key),
        }
        salt = F.xxhash64(*rows.columns, F.spark_partition_id())
        base_df = rows.withColumns(
            {
                "updated_at": F.lit(None).cast("timestamp_ntz"),
                "update_id": F.lit(None).cast("bigint"),
                "salt": F.when(self._is_hot(layout), salt).otherwise(0),
            }
        )
        if exists:
            upserted_df = self.read().where("update_id IS NOT NULL")
            unchanged_df = skewed_lookup(
                base_df, upserted_df.select(self.key), self.key, how="anti", origin=rows
            )
            base_df = unchanged_df.unionByName(
                revise(upserted_df).withColumn("salt", F.lit(0))
            ).select(*base_df.columns)
        self._store(self.table.folder, base_df, layout | {"edition": edition.note})

    def merge(self, updates: DataFrame) -> None:
        """Upsert ``updates``, replacing all rows for each updated key with its latest update."""
        base = self.table.current()
        base_df = base.read()
        overlay = self._overlay(base)
        changes_df = updates.withColumn("salt", F.lit(0).cast("bigint")).select(
            *base_df.columns
        )
        if overlay.exists():
            changes_df = changes_df.union(overlay.read())
        latest_df = last_per_key(
            changes_df, self._bucket_keys, UPDATE_ORDER_COLUMNS
        ).alias("new")
        stale_conditions = [
            F.expr(f"old.{name} = new.{name}") for name in self._bucket_keys
        ]
        stale_conditions.append(
            F.expr("(old.updated_at, old.update_id) >= (new.updated_at, new.update_id)")
        )
        applied_df = base_df.where("update_id IS NOT NULL").alias("old")
        changes_df = self._store(
            overlay.folder,
            latest_df.join(applied_df, stale_conditions, "anti"),
            base.notes,
        )
        if changes_df.count() > REWRITE_SHARE * base_df.count():
            self._store(
                self.table.folder, self._laid_over(base, changes_df), base.notes
            )

    def state(self) -> list[str]:
        """Return the version names of the current snapshot, so it can still be read after later merges."""
        base = self.table.current()
        return [
            version.folder.name
            for version in (base, *self._overlay(base).versions()[-1:])
        ]

    def hot_rows(self) -> DataFrame:
        """Return the base rows with hot keys. Merges never add to them, and the scan is skipped if there are none."""
        base = self.table.current()
        return base.read().where(self._is_hot(base.notes))

    def read(self, state: list[str] | None = None) -> DataFrame:
        base_name, *overlay_names = state or self.state()
        base = Version(self.table.folder / base_name)
        if not overlay_names:
            return base.read().drop("salt")
        return self._laid_over(
            base, Version(self._overlay(base).folder / overlay_names[0]).read()
        ).drop("salt")

    @property
    def _bucket_keys(self) -> list[str]:
        return [self.key, "salt"]

    def _laid_over(self, base: Version, changes_df: DataFrame) -> DataFrame:
        unchanged_df = base.read().join(changes_df, self._bucket_keys, "anti")
        if base.notes["hot_hashes"]:
            # Safe to broadcast: there is one change per key, and no more hot keys than buckets.
            unchanged_df = unchanged_df.join(
                F.broadcast(changes_df.where(self._is_hot(base.notes))),
                self.key,
                "anti",
            )
        return changes_df.unionByName(unchanged_df)

    def _store(self, folder: Folder, rows: DataFrame, layout: dict) -> DataFrame:
        return VersionedTable(
            folder, buckets=BucketSpec(layout["buckets"], self._bucket_keys)
        ).replace(rows, **layout)

    def _is_hot(self, layout: dict) -> Column:
        return F.xxhash64(self.key).isin(layout["hot_hashes"])

    def _overlay(self, base: Version) -> VersionedTable:
        """Return the table of changes to a base version. A newly compacted base has no changes."""
        return VersionedTable(self.table.folder / f"changes-to-{base.folder.name}")


def merge_invoices(
    table: VersionedTable,
    invoices: DataFrame,
    updates: DataFrame,
    edition: Edition = Edition(),
) -> MergeOnReadTable:
    """Apply inserts, updates and deletes to a table initialized from ``invoices`` and rebuilt for each new ``edition``."""
    target = MergeOnReadTable(table, "invoice_id")
    target.start(invoices.withColumn("is_deleted", F.lit(False)), edition)
    target.merge(updates)
    return target


def get_non_deleted_invoices(invoice_table: MergeOnReadTable) -> DataFrame:
    """Return the non-deleted invoices, each with the ID of its last update."""
    return (
        invoice_table.read()
        .where("NOT is_deleted")
        .select(*INVOICE_SCHEMA, F.col("update_id").alias("last_update_id"))
    )


def merge_organizations(
    table: VersionedTable,
    dimension: DataFrame,
    updates: DataFrame,
    edition: Edition = Edition(),
) -> MergeOnReadTable:
    """Upsert ``updates`` into a table initialized from ``dimension`` and rebuilt for each new ``edition``.

    The ``action`` column gives each row's status relative to that dimension: ``kept``, ``updated`` or ``inserted``.
    """
    target = MergeOnReadTable(table, "organization_id")
    base_df = dimension.drop("load_date").withColumn("action", F.lit("kept"))
    target.start(
        base_df,
        edition,
        lambda upserted_df: _with_merge_action(upserted_df.drop("action"), dimension),
    )
    latest_df = build_organization_dimension(
        last_per_key(updates, ["organization_id"], UPDATE_ORDER_COLUMNS)
    )
    target.merge(
        _with_merge_action(latest_df, table.read().where("action <> 'inserted'"))
    )
    return target


def _with_merge_action(updates: DataFrame, original_df: DataFrame) -> DataFrame:
    existing_keys_df = (
        original_df.select("organization_id")
        .distinct()
        .withColumn("action", F.lit("updated"))
    )
    return updates.join(existing_keys_df, "organization_id", "left").fillna(
        "inserted", "action"
    )
