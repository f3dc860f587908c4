"""Jobs that require an already loaded warehouse. Unlike the queries, they can't run from a source folder alone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.models.daily_fact import BALANCE, RATIO
from ledgerloom.period import Period
from ledgerloom.plans.feeds import run_incremental_load
from ledgerloom.plans.loads import run_stored_model_checks
from ledgerloom.plans.runs import CHECK_FAILURES, Workflow
from ledgerloom.sources.raw import RawTables
from ledgerloom.storage.expiry import find_expired
from ledgerloom.storage.warehouse import FACT_MODEL, MODELS, Warehouse


def check_stored_models(
    spark: SparkSession,
    warehouse: str,
    model: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the checks for one or all stored models, without rebuilding them, and return every failing row.

    Returns one row per failure, with the check name, the failing id and, where applicable, the date, the duplicate
    count and the ratio. The failing rows and their counts are persisted under the run id.
    """
    run = run_stored_model_checks(
        Warehouse.at(spark, warehouse), run_id, [model] if model else MODELS
    )
    return run.stored(CHECK_FAILURES).drop("run_id")


def change_feed_load(
    spark: SparkSession,
    source: str,
    warehouse: str,
    period: Period | None = None,
    run_id: str | None = None,
    by_month: bool = False,
    log_url: str | None = None,
) -> DataFrame:
    """Merge both change feeds, restate the affected history, append new days, run checks and raise alerts.

    Returns one row per organization and day of the updated fact table. The frozen dates don't change. The load is
    idempotent, and the feeds can be applied in batches in any order.
    """
    target_warehouse = Warehouse.at(spark, warehouse, by_month)
    run_incremental_load(
        RawTables(spark, source),
        target_warehouse,
        period,
        run_id,
        Workflow("load_changes", log_url),
    )
    return (
        target_warehouse.model(FACT_MODEL)
        .read()
        .where("organization_id IS NOT NULL")
        .selectExpr(
            "organization_id",
            "dt",
            "zeroifnull(daily_paid_amount_usd) AS paid_usd",
            "zeroifnull(daily_refunded_amount_usd) AS refunded_usd",
            f"zeroifnull({BALANCE}) AS balance_usd",
            f"{RATIO} AS ratio",
        )
    )


def expired_folders(
    spark: SparkSession, warehouse: str, keep_days: int = 7
) -> DataFrame:
    """List the old table versions and scratch folders that have been unused for ``keep_days``.

    Returns one row per folder that can be deleted without affecting any table. An old alert's query references an
    old version of the fact table, so set the retention period to at least as long as alerts stay open.
    """
    expired = find_expired(
        Warehouse.at(spark, warehouse), datetime.now(UTC) - timedelta(keep_days)
    )
    return spark.createDataFrame(
        [(folder.uri, reason) for reason, folder in expired],
        "folder string, reason string",
    )
