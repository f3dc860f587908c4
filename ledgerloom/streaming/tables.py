"""State tables for micro-batches. Each batch writes only its own changes, idempotently, under its batch id.

Changes are merged on read. They are periodically compacted into a new base snapshot, so that readers
have fewer changes to merge. Files are sorted by a hash bucket of the lookup key, so a batch reads
only the Parquet pages that contain its keys.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.logic import any_of
from ledgerloom.operators.joins import skewed_lookup
from ledgerloom.operators.ranking import last_per_key
from ledgerloom.operators.skew import is_broadcastable
from ledgerloom.storage.folders import Folder
from ledgerloom.storage.tables import AppendOnlyTable, Version

# Compact once the batches since the last base reach both this count and this fraction of all earlier batches.
# At a fixed interval, the total cost of rewriting a growing table would be quadratic in the number of batches.
BATCHES_PER_BASE = 16
COMPACTION_GROWTH_RATIO = 0.25

# Keys are hashed into this many buckets, which bounds what a batch collects to the driver for data skipping.
BUCKETS = 1 << 16

# A page is the smallest unit a reader can skip. Dictionaries are disabled because they must be read in full.
SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "128",
    "parquet.enable.dictionary": "false",
}

_BASE = "base"


@dataclass(frozen=True)
class StateTable:
    """A table of the rows written by all batches so far. ``columns`` maps column names to SQL types.

    ``found_by`` is the lookup key column, and lookups may also set a lower bound on the ``time`` column.
    An update must never decrease a row's time.
    """

    folder: Folder
    columns: Mapping[str, str]
    found_by: str | None = field(default=None, kw_only=True)
    time: str | None = field(default=None, kw_only=True)

    def add(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch's rows unless a previous attempt already did, and return the stored rows."""
        return self._store(batch_id, self._stamped(rows, batch_id)).select(
            *self.columns
        )

    def read(self, before: float = inf, among: DataFrame | None = None) -> DataFrame:
        """Return the table's state prior to batch ``before``, which is what a replay of that batch must see.

        ``among`` holds the distinct keys to look up. It must include ``found_by``, and may include a ``since``
        column with an inclusive lower time bound per key. Other rows are filtered out before changes are merged.
        """
        _, journal = self._journal(before)
        entries = [
            entry
            for key, entry in journal.entries().items()
            if key == _BASE or int(key) < before
        ]
        if not entries:
            null_columns = (
                F.lit(None).cast(sql_type).alias(name)
                for name, sql_type in self.columns.items()
            )
            return self.folder.spark.range(1).select(*null_columns).limit(0)
        rows = Version.read(*entries)
        if among is not None:
            rows = self._matching(rows, among)
        return (self._fold(rows) if len(entries) > 1 else rows).select(*self.columns)

    def _fold(self, rows: DataFrame) -> DataFrame:
        return rows

    def _matching(self, rows: DataFrame, among: DataFrame) -> DataFrame:
        join_keys = among.drop("since").columns
        has_time_bound = "since" in among.columns
        if not is_broadcastable(rows):
            min_since = F.min("since").cast("string") if has_time_bound else F.lit(None)
            buckets, since = among.agg(F.collect_set(self._bucket()), min_since).first()
            if not buckets:
                return rows.limit(0)
            if len(buckets) < BUCKETS / 8:
                rows = rows.where(f"bucket IN ({', '.join(map(str, buckets))})")
            if since:
                rows = rows.where(
                    F.col(self.time) >= F.lit(since).cast(self.columns[self.time])
                )
        matched_df = skewed_lookup(rows, among, *join_keys, how="inner")
        return (
            matched_df.where(F.col(self.time) >= F.col("since")).drop("since")
            if has_time_bound
            else matched_df
        )

    def _bucket(self) -> Column:
        return F.pmod(
            F.hash(F.col(self.found_by).cast(self.columns[self.found_by])),
            F.lit(BUCKETS),
        )

    def _in_file_order(self, rows: DataFrame) -> DataFrame:
        if not self.found_by:
            return rows
        return rows.withColumn("bucket", self._bucket()).sortWithinPartitions(
            "bucket", self.time or self.found_by
        )

    def _stamped(self, rows: DataFrame, batch_id: int, live: bool = True) -> DataFrame:
        typed_columns = (
            F.col(name).cast(sql_type) for name, sql_type in self.columns.items()
        )
        return rows.select(
            *typed_columns,
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            F.lit(live).alias("live"),
        )

    def _has(self, batch_id: int) -> bool:
        _, journal = self._journal(batch_id)
        return journal.entry(str(batch_id)).exists()

    def _store(self, batch_id: int, changes: DataFrame) -> DataFrame:
        first_batch_id, journal = self._journal(batch_id)
        stored_df = journal.append(self._in_file_order(changes), str(batch_id))
        if batch_id + 1 - first_batch_id >= max(
            BATCHES_PER_BASE, COMPACTION_GROWTH_RATIO * first_batch_id
        ):
            snapshot_df = self._stamped(self._fold(journal.read()), batch_id)
            self._journal_from(batch_id + 1).append(
                self._in_file_order(snapshot_df), _BASE
            )
        return stored_df

    def _journal(self, batch_id: float) -> tuple[int, AppendOnlyTable]:
        """Return the first batch id and the journal of the latest base snapshot written before ``batch_id``."""
        start_ids = sorted(
            (int(name.removeprefix("from-")) for (name,) in self.folder.find("from-*")),
            reverse=True,
        )
        for start_id in start_ids:
            journal = self._journal_from(start_id)
            if 0 < start_id <= batch_id and journal.entry(_BASE).exists():
                return start_id, journal
        return 0, self._journal_from(0)

    def _journal_from(self, batch_id: int) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.folder / f"from-{batch_id}",
            SMALL_PAGE_OPTIONS if self.found_by else {},
        )


@dataclass(frozen=True)
class RunningMaxTable(StateTable):
    """A single-row table holding the running maximum of each column."""

    def add(self, batch_id: int, rows: DataFrame) -> DataFrame:
        return super().add(batch_id, self._fold(rows))

    def _fold(self, rows: DataFrame) -> DataFrame:
        return rows.agg(*(F.max(name).alias(name) for name in self.columns))


@dataclass(frozen=True)
class RunningSumTable(StateTable):
    """Running sums of the non-key columns per key. Negative rows are retractions; all-zero keys are dropped."""

    keys: Sequence[str]

    def add(self, batch_id: int, rows: DataFrame) -> DataFrame:
        return super().add(batch_id, self._fold(rows))

    def _fold(self, rows: DataFrame) -> DataFrame:
        measures = [name for name in self.columns if name not in self.keys]
        sums_df = rows.groupBy(*self.keys).agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in measures)
        )
        return sums_df.where(any_of(F.col(name) != 0 for name in measures))


@dataclass(frozen=True)
class UpsertTable(StateTable):
    """A table holding the latest row for each key. A batch must contain at most one row per key."""

    keys: Sequence[str]

    def upsert(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Upsert ``rows`` and return a changelog: new rows with ``sign`` 1 and replaced rows with ``sign`` -1."""
        if self._has(batch_id):
            # Spark commits streaming state only when the rows are consumed, so a replay must consume them too.
            rows.write.format("noop").mode("append").save()
        new_df = self.add(batch_id, rows)
        old_df = self.read(before=batch_id, among=new_df.select(*self.keys))
        return new_df.withColumn("sign", F.lit(1)).union(
            old_df.withColumn("sign", F.lit(-1))
        )

    def replace(self, batch_id: int, old_df: DataFrame, new_df: DataFrame) -> None:
        """Write tombstones for the rows in ``old_df`` and upsert the rows in ``new_df``."""
        self._store(
            batch_id,
            self._stamped(new_df, batch_id).union(
                self._stamped(old_df, batch_id, live=False)
            ),
        )

    def _fold(self, rows: DataFrame) -> DataFrame:
        return last_per_key(rows, self.keys, ["batch_id", "live"]).where("live")
