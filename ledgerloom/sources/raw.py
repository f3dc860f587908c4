"""Batch and streaming readers for the raw tables in a source directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from ledgerloom.sources.csv_format import read_csv
from ledgerloom.sources.editions import Edition
from ledgerloom.sources.schemas import INVOICE_SCHEMA, TABLE_SCHEMAS, to_ddl
from ledgerloom.sources.text_files import read_lines, assemble_csv_records
from ledgerloom.storage.folders import Folder
from ledgerloom.storage.tables import TableNotFound
from ledgerloom.storage.warehouse import FROZEN_MAPPING, Warehouse

# Process a backlog in micro-batches of about this size, to limit reprocessing after a restart.
MAX_BYTES_PER_TRIGGER = 256 * 2**30


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    return spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER)


@dataclass(frozen=True)
class RawTables:
    """Reads each table with its declared schema.

    A table is ``<name>.parquet`` or ``<name>.csv``, either a file or a directory of files. The source may
    also be a warehouse into which the table was previously loaded.
    """

    spark: SparkSession
    path: str

    def read(self, name: str) -> DataFrame:
        if (parquet := self._folder / f"{name}.parquet").exists():
            return self.spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
                parquet.path
            )
        if (csv := self._folder / f"{name}.csv").exists():
            return read_csv(self.spark, csv.path, TABLE_SCHEMAS[name])
        try:
            return (
                Warehouse(self._folder).source_table(name).select(*TABLE_SCHEMAS[name])
            )
        except TableNotFound:
            raise TableNotFound(
                f"{self.path} has no {name}.parquet, {name}.csv or landed table {name}"
            ) from None

    def edition(self, *names: str) -> Edition:
        """Return the tables' current version. Call this before reading, so files that arrive in between are detected."""
        files = [
            self._folder / f"{name}.{extension}"
            for name in names
            for extension in ("parquet", "csv")
        ]
        locations = [*files, *map(Warehouse(self._folder).source_folder, names)]
        return Edition(
            self.uri,
            " ".join(
                location.signature() for location in locations if location.exists()
            ),
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table's existing and newly arriving Parquet files as a stream."""
        location = self._folder / f"{name}.parquet"
        # The file stream source requires a directory or a glob, so match a single file with a glob.
        path = (
            f"{self.path}/{{{name}.parquet}}" if location.is_file() else location.path
        )
        return (
            create_stream_reader(self.spark)
            .schema(to_ddl(TABLE_SCHEMAS[name]))
            .parquet(path)
        )

    def invoice_lines(self, csv_dir: str | None = None) -> DataFrame:
        """Return numbered records from the CSV files in ``csv_dir`` if given, else the ``invoice_file_lines`` table."""
        return (
            assemble_csv_records(
                read_lines(self.spark.read, csv_dir), len(INVOICE_SCHEMA)
            )
            if csv_dir
            else self.read("invoice_file_lines")
        )

    @property
    def organizations(self) -> DataFrame:
        return self.read("organizations")

    @property
    def invoices(self) -> DataFrame:
        return self.read("invoices")

    @property
    def invoice_dates(self) -> DataFrame:
        """The frozen mapping from each parent invoice to its synthetic date."""
        return self.read(FROZEN_MAPPING)

    @property
    def uri(self) -> str:
        return self._folder.uri

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)
