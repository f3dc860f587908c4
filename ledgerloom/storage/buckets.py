"""Parquet directories bucketed by key, so that Spark can join them to each other without a shuffle.

Spark tracks bucketing only in its catalog, so a directory is registered as an external table just long
enough to plan a read or a write.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.storage.folders import Folder


class BucketSpec(NamedTuple):
    number: int
    keys: Sequence[str]

    def write(self, rows: DataFrame, folder: Folder) -> None:
        """Write one sorted file per bucket."""
        writer = (
            rows.repartition(self.number, *self.keys)
            .write.bucketBy(self.number, *self.keys)
            .sortBy(*self.keys)
        )
        with _temporary_table_name(folder.spark) as table_name:
            writer.saveAsTable(table_name, "parquet", path=folder.uri)

    def read(self, folder: Folder, schema: StructType) -> DataFrame:
        keys = ", ".join(self.keys)
        location = folder.uri.replace("\\", "\\\\").replace("'", "\\'")
        storage_clause = f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.number} BUCKETS LOCATION '{location}'"
        with _temporary_table_name(folder.spark) as table_name:
            folder.spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {storage_clause}"
            )
            return folder.spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"ledgerloom_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
