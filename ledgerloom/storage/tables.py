"""Atomic overwrite, append and create-if-not-exists for plain Parquet tables.

Spark's overwrite mode deletes a table before it writes the new one, so a failed job leaves
nothing to read. Here each write goes to its own folder and becomes visible only once a commit marker
is written after the data. Nothing is ever deleted. Concurrent writers to a table are not supported.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import cached_property, reduce
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.period import Period
from ledgerloom.storage.buckets import BucketSpec
from ledgerloom.storage.folders import Folder
from ledgerloom.storage.scratch import materialize

COMMIT_MARKER = "_finished.json"


class TableNotFound(LookupError):
    """Raised when a table has no committed writes."""


@dataclass(frozen=True)
class Version:
    """A committed write: a Parquet folder whose commit marker holds the schema and custom metadata (``notes``)."""

    folder: Folder

    @cached_property
    def _marker(self) -> dict:
        return self.folder.read_json(COMMIT_MARKER)

    @property
    def notes(self) -> dict:
        return self._marker["notes"]

    @property
    def finished_at(self) -> datetime:
        return datetime.fromisoformat(self._marker["finished_at"])

    @property
    def sql_name(self) -> str:
        """The path-based Spark SQL identifier for this version, valid in any session."""
        return f"parquet.`{self.folder.uri.replace('`', '``')}`"

    def read(self, *others: "Version") -> DataFrame:
        """Read this version and ``others``, which must have the same schema, in a single scan."""
        return self._scan(*others).drop(*self._marker["hidden"])

    def read_days(self, period: Period) -> DataFrame:
        """Read the rows whose ``dt`` is within ``period``, pruning hidden partitions by their start date."""
        df = self._scan().where(period.contains("dt"))
        for column in self._marker["hidden"]:
            start_dates = (
                date.fromisoformat(dir_name.removeprefix(f"{column}="))
                for (dir_name,) in self.folder.find(f"{column}=*")
            )
            lower_bound = max(
                (start for start in start_dates if start <= period.first_day),
                default=period.first_day,
            )
            if column in df.columns:
                df = df.where(F.col(column).between(lower_bound, period.last_day)).drop(
                    column
                )
        return df

    def _scan(self, *others: "Version") -> DataFrame:
        schema = StructType.fromJson(self._marker["schema"])
        if self._marker.get("buckets") and not others:
            return BucketSpec(*self._marker["buckets"]).read(self.folder, schema)
        return self.folder.spark.read.schema(schema).parquet(
            *(version.folder.path for version in (self, *others))
        )


@dataclass(frozen=True)
class VersionedTable:
    """A table whose reads return the latest committed version.

    ``partitions`` maps partition columns to SQL expressions; ``options`` are passed to the Parquet writer.
    Both are ignored when ``buckets`` is set.
    """

    folder: Folder
    partitions: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)
    buckets: BucketSpec | None = None

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return [
            Version(self.folder / name)
            for name, _ in self.folder.find(f"v*/{COMMIT_MARKER}")
        ]

    def exists(self) -> bool:
        return bool(self.versions())

    def current(self) -> Version:
        versions = self.versions()
        if not versions:
            raise TableNotFound(f"no finished table at {self.folder.path}")
        return versions[-1]

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the current version, optionally filtering a daily table to ``period``."""
        return self.current().read_days(period) if period else self.current().read()

    def replace(self, rows: DataFrame, **notes: object) -> DataFrame:
        """Commit ``rows``, which may be derived from this table, as a new version and return the stored data."""
        version_numbers = [
            int(name[1:].partition("-")[0])
            for name, _ in self.folder.find(f"v*/{COMMIT_MARKER}")
        ]
        target = (
            self.folder
            / f"v{max(version_numbers, default=0) + 1:08d}-{uuid4().hex[:8]}"
        )
        if self.buckets:
            self.buckets.write(rows, target)
        else:
            partitioned_df = rows.withColumns(
                {name: F.expr(expr) for name, expr in self.partitions.items()}
            )
            partitioned_df.write.options(**self.options).parquet(
                target.path, partitionBy=list(self.partitions)
            )
        commit_metadata = {
            "schema": rows.schema.jsonValue(),
            "hidden": [name for name in self.partitions if name not in rows.columns],
            "buckets": self.buckets,
            "finished_at": datetime.now(UTC).isoformat(),
            "notes": notes,
        }
        target.write_json(COMMIT_MARKER, commit_metadata)
        return Version(target).read()

    def create(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` unless a committed version exists, and return the stored data."""
        return self.read() if self.exists() else self.replace(rows)


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table. Each append has an idempotency key, and repeating a key is a no-op."""

    folder: Folder
    options: Mapping[str, str] = field(default_factory=dict)

    def entries(self) -> dict[str, Version]:
        markers = self.folder.find(f"entry-*/v*/{COMMIT_MARKER}")
        return {
            unquote(entry.removeprefix("entry-")): Version(self.folder / entry / name)
            for entry, name, _ in markers
        }

    def entry(self, key: str) -> VersionedTable:
        return VersionedTable(
            self.folder / f"entry-{quote(key, safe='')}", options=self.options
        )

    def append(self, rows: DataFrame, key: str | None = None) -> DataFrame:
        """Append ``rows`` under ``key`` (generated if omitted) and return the data stored under that key."""
        return self.entry(key or uuid4().hex).create(rows)

    def extend(self, rows: DataFrame) -> None:
        """Append ``rows`` to an existing table, skipping empty input so that readers don't scan empty entries."""
        rows = materialize(rows, "new-entry")
        if not rows.isEmpty():
            self.append(rows)

    def exists(self) -> bool:
        return bool(self.entries())

    def read(self) -> DataFrame:
        versions = list(self.entries().values())
        if not versions:
            raise TableNotFound(f"no finished entry at {self.folder.path}")
        return Version.read(*versions)


@dataclass(frozen=True)
class TableWithQuarantine:
    """A table of accepted and quarantined rows, both overwritten or appended in a single pass over the input."""

    folder: Folder

    def replace(
        self,
        rows: DataFrame,
        is_valid: Column,
        accepted: Sequence[str],
        rejected: Sequence[str],
    ) -> None:
        """Overwrite the table with the ``accepted`` columns of valid rows and the ``rejected`` columns of the rest."""
        labeled_df = _with_accept_reject_label(rows, is_valid, accepted, rejected)
        superseded_keys = list(self._additions.entries())
        self._table.replace(
            labeled_df, accepted=accepted, rejected=rejected, superseded=superseded_keys
        )

    def append(
        self,
        key: str,
        rows: DataFrame,
        is_valid: Column,
        accepted: Sequence[str],
        rejected: Sequence[str],
    ) -> None:
        """Split ``rows`` as ``replace`` does and append them. Repeating a ``key`` is a no-op."""
        entry = self._additions.entry(key)
        if not entry.exists():
            entry.replace(
                _with_accept_reject_label(rows, is_valid, accepted, rejected),
                accepted=accepted,
                rejected=rejected,
            )

    def accepted(self) -> DataFrame:
        return self._side("accepted")

    def rejected(self) -> DataFrame:
        return self._side("rejected")

    @property
    def _table(self) -> VersionedTable:
        return VersionedTable(self.folder, partitions={"side": "side"})

    @property
    def _additions(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.folder / "additions")

    def _side(self, side: str) -> DataFrame:
        base_versions = self._table.versions()[-1:]
        superseded_keys = {
            key
            for version in base_versions
            for key in version.notes.get("superseded", ())
        }
        appended_versions = [
            version
            for key, version in self._additions.entries().items()
            if key not in superseded_keys
        ]
        dfs = [
            Version.read(*versions)
            .where(F.col("side") == side)
            .select(*versions[0].notes[side])
            for versions in (base_versions, appended_versions)
            if versions
        ]
        if not dfs:
            raise TableNotFound(f"no finished table at {self.folder.path}")
        return reduce(DataFrame.unionByName, dfs)


def _with_accept_reject_label(
    rows: DataFrame, is_valid: Column, accepted: Sequence[str], rejected: Sequence[str]
) -> DataFrame:
    is_accepted = F.col("side") == "accepted"
    return (
        rows.withColumn("side", F.when(is_valid, "accepted").otherwise("rejected"))
        .select(*dict.fromkeys([*accepted, *rejected]), "side")
        .withColumns(
            {
                name: F.when(~is_accepted, F.col(name))
                for name in rejected
                if name not in accepted
            }
        )
    )
