"""Spark session configuration and concurrent job execution. Neither affects query results."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins split their hot keys explicitly; adaptive query execution handles the remaining skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A hot key's rows compress so well that many millions of them stay under the default threshold.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Above 2,000 partitions, Spark would otherwise report average block sizes, which hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording a Python call site for every expression slows down building wide plans such as the fact table's.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Sketch aggregates have a few hundred groups, which would otherwise trigger the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Updates are accepted however late they arrive, so streaming state never expires and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_session_builder() -> SparkSession.Builder:
    """A builder with the settings above; master, sizes and ``spark.checkpoint.dir`` are the cluster's."""
    return SparkSession.builder.appName("ledgerloom").config(map=SPARK_CONFIG)


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, waiting for all to finish before raising the first error."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
