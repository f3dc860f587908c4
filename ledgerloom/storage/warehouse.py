"""Warehouse layout: the location of each table under a single output folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.storage.folders import Folder
from ledgerloom.storage.scratch import create_scratch_folder
from ledgerloom.storage.tables import (
    AppendOnlyTable,
    TableWithQuarantine,
    VersionedTable,
)

# The table names of the three models.
DIMENSION_MODEL = "d_organizations"
MAPPING_MODEL = "s_invoice_dates_mapping"
FACT_MODEL = "f_organizations_daily"

# The models in build order, each mapped to its warehouse layer.
MODEL_LAYERS = {DIMENSION_MODEL: "core", MAPPING_MODEL: "staging", FACT_MODEL: "core"}
MODELS = tuple(MODEL_LAYERS)

FROZEN_MAPPING = "map_invoice_dates"

# The marts that the change feeds are merged into.
CURRENT_INVOICES = "current_invoices"
CURRENT_ORGANIZATIONS = "current_organizations"

# Most values in daily tables repeat the previous day's, so delta encoding writes faster than dictionary encoding.
DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class Warehouse:
    """The tables under ``root``.

    With ``fact_by_month``, the fact table is partitioned by month: slower to write, faster to filter by date.
    """

    root: Folder
    fact_by_month: bool = False

    @classmethod
    def at(
        cls, spark: SparkSession, path: str | None = None, fact_by_month: bool = False
    ) -> "Warehouse":
        """Return the warehouse at ``path``, or an empty one in shared scratch storage if no path is given."""
        return cls(
            Folder(spark, path) if path else create_scratch_folder(spark, "warehouse"),
            fact_by_month,
        )

    def model(self, name: str) -> VersionedTable:
        folder = self.root / MODEL_LAYERS[name] / name
        if name != FACT_MODEL:
            return VersionedTable(folder)
        return VersionedTable(
            folder,
            {"month": "trunc(dt, 'month')"} if self.fact_by_month else {},
            DELTA_ENCODING_OPTIONS,
        )

    def landed(self, name: str) -> TableWithQuarantine:
        """Return a raw table, including the rows quarantined during ingestion."""
        return TableWithQuarantine(self.root / "raw" / name)

    def source_table(self, name: str) -> DataFrame:
        """Read a source table from this warehouse: the frozen mapping, or a raw table's accepted rows."""
        return (
            self.frozen_mapping.read()
            if name == FROZEN_MAPPING
            else self.landed(name).accepted()
        )

    def source_folder(self, name: str) -> Folder:
        return (
            self.frozen_mapping.folder
            if name == FROZEN_MAPPING
            else self.landed(name).folder
        )

    def mart(self, name: str, daily: bool = False) -> VersionedTable:
        """Return a reporting mart. Set ``daily`` if it has one row per organization and day."""
        return VersionedTable(
            self.root / "marts" / name, options=DELTA_ENCODING_OPTIONS if daily else {}
        )

    def audit(self, name: str) -> AppendOnlyTable:
        """Return an audit table that every run appends to, such as check results or alerts."""
        return AppendOnlyTable(self.root / "audit" / name)

    def stream(self, name: str) -> Folder:
        """Return the folder that holds a streaming job's checkpoint and tables."""
        return self.root / "streams" / name

    @property
    def frozen_mapping(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.root / "staging" / FROZEN_MAPPING)

    @property
    def runs(self) -> Folder:
        """The run log folder, with one record per load attempt."""
        return self.root / "audit" / "runs"
