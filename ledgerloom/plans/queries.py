"""Queries that run a load and report on it."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.models.status_report import sum_status_columns
from ledgerloom.period import Period
from ledgerloom.plans.commands import check_stored_models
from ledgerloom.plans.loads import run_initial_load, run_load, run_dry_run
from ledgerloom.plans.runs import CHECK_RESULTS, LOAD_ALERTS, Workflow
from ledgerloom.quality.suite import RATIO_WITHIN_LIMIT
from ledgerloom.sources.raw import RawTables
from ledgerloom.storage.warehouse import (
    DIMENSION_MODEL,
    FACT_MODEL,
    MAPPING_MODEL,
    MODELS,
    Warehouse,
)


def core_load_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    period: Period | None = None,
    run_id: str | None = None,
    by_month: bool = False,
    discover_statuses: bool = False,
    dag_id: str = Workflow.dag_id,
    log_url: str | None = None,
) -> DataFrame:
    """Run the full load: build the dimension, date mapping and fact, check them and raise the balance alert.

    Returns one row per model, with its row count, check count, total failures and whether it alerted. Failed checks
    don't block any build. Rerunning with the same ``run_id`` skips completed tasks.
    """
    raw = RawTables(spark, source)
    warehouse = Warehouse.at(spark, output, by_month)
    workflow = Workflow(dag_id, log_url)
    return run_load(
        raw,
        warehouse,
        period,
        run_id,
        discover_statuses=discover_statuses,
        workflow=workflow,
    ).summary()


def core_load_status_discovery(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    period: Period | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the full load with fact columns for every status found in the invoices, and return their control totals.

    Returns one row per status and stored column, with the column's sum and the ratio check's failure count.
    """
    warehouse = Warehouse.at(spark, output)
    run = run_load(
        RawTables(spark, source), warehouse, period, run_id, discover_statuses=True
    )
    ratio_check_df = run.stored(CHECK_RESULTS, [FACT_MODEL]).where(
        F.col("check_name") == RATIO_WITHIN_LIMIT.name
    )
    control_totals_df = sum_status_columns(run.version_of(FACT_MODEL).read())
    return control_totals_df.withColumn(
        "ratio_failures", ratio_check_df.select("failures").scalar()
    )


def load_alert_notice(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    period: Period | None = None,
    run_id: str = "manual_1",
    dag_id: str = Workflow.dag_id,
    log_url: str = "https://jobs.example.invalid/log/{run_id}",
) -> DataFrame:
    """Trigger a manual load and return its alert, with the row count of the alert's failures query.

    The result is empty if no ratio exceeds the limit. ``{run_id}`` in ``log_url`` is replaced with the run id.
    """
    workflow = Workflow(dag_id, log_url.replace("{run_id}", run_id))
    run = run_load(
        RawTables(spark, source),
        Warehouse.at(spark, output),
        period,
        run_id,
        workflow=workflow,
    )
    alerts_df = run.stored(LOAD_ALERTS)
    count_exprs = (
        F.when(
            F.col("failures_query") == query,
            spark.sql(query).agg(F.count("*")).scalar(),
        )
        for (query,) in alerts_df.select("failures_query").collect()
    )
    failing_row_count = F.coalesce(*count_exprs, F.lit(0).cast("bigint")).alias(
        "listed_rows"
    )
    return alerts_df.select(
        *alerts_df.drop("message").columns, failing_row_count, "message"
    )


def stored_model_check_failures(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    period: Period | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Return every failing row of the stored models, running a load first if any model is missing.

    The rows come from ``check_stored_models``, so the number of ratio failures matches the count in the load's alert.
    """
    warehouse = Warehouse.at(spark, output)
    if not all(warehouse.model(model).exists() for model in MODELS):
        run_load(RawTables(spark, source), warehouse, period, run_id)
    return check_stored_models(spark, warehouse.root.path, run_id=run_id)


def quality_check_suite(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    period: Period | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Build the three models and report the failure count for each of their seven checks.

    Returns one row per check, whether it passed or failed. Results are persisted under the run id, but no model is
    overwritten and no alert is raised, so this can validate a source before loading it.
    """
    run = run_dry_run(
        RawTables(spark, source), Warehouse.at(spark, output), period, run_id
    )
    return run.stored(CHECK_RESULTS).select(
        "check_name", "model", "failures", "passed", "alerts"
    )


def single_model_run_and_test(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    period: Period | None = None,
    run_id: str | None = None,
    model: str = DIMENSION_MODEL,
) -> DataFrame:
    """Rebuild one model from its stored upstream models, and run only its checks.

    Returns one row per check of that model. Intended to run as a single scheduler task.
    """
    run = run_load(
        RawTables(spark, source),
        Warehouse.at(spark, output),
        period,
        run_id,
        models=[model],
    )
    return run.stored(CHECK_RESULTS, [model]).select(
        "model", "check_name", "rows_checked", "failures", "passed"
    )


def first_load_from_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    period: Period | None = None,
    run_id: str | None = None,
    pieces: str | None = None,
) -> DataFrame:
    """Run the initial load: parse the CSV lines, generate and freeze the dates, then build, check and alert.

    Reads the CSV files in the ``pieces`` folder if given, otherwise the source's invoice lines table.
    The summary has an extra row for the raw invoices, which counts rejected lines as failures.
    """
    warehouse = Warehouse.at(spark, output)
    run = run_initial_load(RawTables(spark, source), warehouse, period, run_id, pieces)
    landed_invoices = warehouse.landed("invoices")
    ingestion_summary_df = landed_invoices.accepted().agg(
        F.lit("invoices").alias("model"),
        F.count("*").alias("row_count"),
        F.lit(1).alias("checks_run"),
        landed_invoices.rejected().agg(F.count("*")).scalar().alias("failures"),
        F.lit(False).alias("alerted"),
    )
    return run.summary().unionByName(ingestion_summary_df)


def core_load_restart(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Stop a load before the fact is built, resume it, and report which tables the restart left unchanged.

    This tests failure recovery. Returns one row per model: the ``attempt`` that wrote it, its row count, and whether
    its rows are ``unchanged`` since the interruption, including load timestamps and random dates.
    """
    raw = RawTables(spark, source)
    warehouse = Warehouse.at(spark, output)
    partial_run = run_load(
        raw, warehouse, period, models=(DIMENSION_MODEL, MAPPING_MODEL)
    )
    existing_models = [model for model in MODELS if warehouse.model(model).exists()]
    checksums_before = {
        model: warehouse.model(model).read().agg(_table_checksum()).first()[0]
        for model in existing_models
    }
    run_load(raw, warehouse, period, partial_run.run_id)

    def summarize_model(model: str) -> DataFrame:
        version = warehouse.model(model).current()
        is_unchanged = (
            _table_checksum() == checksums_before[model]
            if model in checksums_before
            else F.lit(False)
        )
        return version.read().agg(
            F.lit(model).alias("model"),
            F.lit(version.notes["attempt"]).alias("attempt"),
            F.count("*").alias("row_count"),
            is_unchanged.alias("unchanged"),
        )

    return reduce(DataFrame.union, map(summarize_model, MODELS))


def _table_checksum() -> Column:
    """Return an aggregate expression for an order-independent checksum of a table's rows."""
    return F.expr("concat_ws(':', count(*), sum(CAST(xxhash64(*) AS DECIMAL(20,0))))")
