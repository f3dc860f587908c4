"""Scratch storage in the cluster's shared checkpoint directory, where data survives executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.storage.folders import Folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """A new folder under ``spark.checkpoint.dir``."""
    return get_scratch_root(spark) / f"{purpose}-{uuid4().hex}"


def get_scratch_root(spark: SparkSession) -> Folder:
    return Folder(spark, _shared_root(spark)) / "ledgerloom"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back.

    This truncates the lineage, gives every later action the same rows and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, purpose).path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return sc.getCheckpointDir()
