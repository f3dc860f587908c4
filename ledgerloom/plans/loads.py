"""Entry points for the full load, a dry run, checks on stored models and the initial load from raw files."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.models.daily_fact import daily_fact
from ledgerloom.models.invoice_dates import (
    generate_invoice_dates,
    freeze_dates,
    get_dated_invoices,
)
from ledgerloom.models.organizations import build_organization_dimension
from ledgerloom.models.statuses import find_statuses
from ledgerloom.period import Period
from ledgerloom.plans.runs import RunKind, Run, Workflow
from ledgerloom.session import run_in_parallel
from ledgerloom.sources.editions import Edition
from ledgerloom.sources.invoice_files import load_invoice_lines
from ledgerloom.sources.raw import RawTables
from ledgerloom.sources.schemas import STATUSES
from ledgerloom.storage.tables import Version
from ledgerloom.storage.warehouse import (
    DIMENSION_MODEL,
    FACT_MODEL,
    FROZEN_MAPPING,
    MAPPING_MODEL,
    MODELS,
    Warehouse,
)


def run_load(
    raw: RawTables,
    warehouse: Warehouse,
    period: Period | None = None,
    run_id: str | None = None,
    models: Collection[str] = MODELS,
    seed: int = 0,
    discover_statuses: bool = False,
    workflow: Workflow = Workflow(),
) -> Run:
    """Rebuild and check ``models``, reading any other upstream model from the warehouse.

    The dimension is written first, then the remaining tasks run in parallel. The fact uses the source's
    frozen date mapping; the newly generated dates only go to staging. The fact has columns for the documented
    statuses or, with ``discover_statuses``, for those found in the invoices. Failed checks don't abort the load.
    To resume an interrupted load, pass the same ``run_id``.
    """
    _validate_models(models)
    settings = {"source": raw.uri, "seed": seed, "discover_statuses": discover_statuses}
    run = Run.start(warehouse, run_id, period, workflow=workflow, **settings)
    if DIMENSION_MODEL in models:
        dimension_version = _build_dimension(run, raw)
    else:
        dimension_version = warehouse.model(DIMENSION_MODEL).current()
    dimension_df = dimension_version.read()

    def build_fact() -> DataFrame:
        statuses = find_statuses(raw.invoices) if discover_statuses else STATUSES
        return daily_fact(
            dimension_df,
            get_dated_invoices(raw.invoices, raw.invoice_dates),
            run.period,
            statuses,
        )

    tasks = {
        DIMENSION_MODEL: lambda: run.check(DIMENSION_MODEL, dimension_version),
        MAPPING_MODEL: lambda: run.build_and_check(
            MAPPING_MODEL,
            lambda: generate_invoice_dates(dimension_df, raw.invoices, seed),
        ),
        FACT_MODEL: lambda: run.build_and_check(
            FACT_MODEL, build_fact, **_build_lineage_metadata(raw, dimension_version)
        ),
    }
    run_in_parallel(
        raw.spark, *(task for model, task in tasks.items() if model in models)
    )
    return run


def run_dry_run(
    raw: RawTables,
    warehouse: Warehouse,
    period: Period | None = None,
    run_id: str | None = None,
) -> Run:
    """Build and check all three models, but persist only the check results.

    Use this to validate a source without overwriting tables that downstream consumers read.
    """
    run = Run.start(warehouse, run_id, period, RunKind.TRIAL, source=raw.uri)
    dimension_df = build_organization_dimension(raw.organizations)
    dated_invoices_df = get_dated_invoices(raw.invoices, raw.invoice_dates)
    run_in_parallel(
        raw.spark,
        lambda: run.try_out(DIMENSION_MODEL, dimension_df),
        lambda: run.try_out(
            MAPPING_MODEL, generate_invoice_dates(dimension_df, raw.invoices)
        ),
        lambda: run.try_out(
            FACT_MODEL, daily_fact(dimension_df, dated_invoices_df, run.period)
        ),
    )
    return run


def run_stored_model_checks(
    warehouse: Warehouse, run_id: str | None = None, models: Collection[str] = MODELS
) -> Run:
    """Check the current versions of ``models`` and persist their failing rows and failure counts.

    Reads no raw tables and modifies no models. If any of the models is missing, no checks run.
    """
    _validate_models(models)
    current_versions = {model: warehouse.model(model).current() for model in models}
    version_names = {
        model: version.folder.name for model, version in current_versions.items()
    }
    run = Run.start(warehouse, run_id, kind=RunKind.REVIEW, **version_names)
    run_in_parallel(
        warehouse.root.spark,
        *(
            partial(run.review, model, version)
            for model, version in current_versions.items()
        ),
    )
    return run


def run_initial_load(
    raw: RawTables,
    warehouse: Warehouse,
    period: Period | None = None,
    run_id: str | None = None,
    pieces: str | None = None,
    seed: int = 0,
) -> Run:
    """Bootstrap a warehouse from the CSV files in ``pieces``, or from the source's invoice lines table.

    Use this when no frozen date mapping exists yet; the dates generated by this run are frozen. The warehouse
    then holds the raw tables and the frozen dates, so it can serve as the source for later loads.
    """
    run = Run.start(
        warehouse, run_id, period, source=raw.uri, pieces=pieces or "", seed=seed
    )
    # The dimension is written after the raw tables, so if an attempt wrote it, ingestion is already complete.
    if not run.version_of(DIMENSION_MODEL):
        organizations_df = raw.organizations
        load_invoice_lines(raw.invoice_lines(pieces), warehouse.landed("invoices"))
        warehouse.landed("organizations").replace(
            organizations_df, F.lit(True), organizations_df.columns, rejected=()
        )
    invoices_df = warehouse.source_table("invoices")
    landed_tables = RawTables(raw.spark, warehouse.root.path)
    dimension = _build_dimension(run, landed_tables)
    mapping_version = run.build(
        MAPPING_MODEL,
        lambda: generate_invoice_dates(dimension.read(), invoices_df, seed),
    )
    frozen_dates_df = freeze_dates(warehouse.frozen_mapping, mapping_version.read())

    def build_fact() -> DataFrame:
        return daily_fact(
            dimension.read(),
            get_dated_invoices(invoices_df, frozen_dates_df),
            run.period,
        )

    run_in_parallel(
        raw.spark,
        lambda: run.check(DIMENSION_MODEL, dimension),
        lambda: run.check(MAPPING_MODEL, mapping_version),
        lambda: run.build_and_check(
            FACT_MODEL, build_fact, **_build_lineage_metadata(landed_tables, dimension)
        ),
    )
    return run


def _build_dimension(run: Run, raw: RawTables) -> Version:
    edition = raw.edition("organizations")
    return run.build(
        DIMENSION_MODEL,
        lambda: build_organization_dimension(raw.organizations),
        edition=edition.note,
    )


def _build_lineage_metadata(raw: RawTables, dimension: Version) -> dict:
    """Return the metadata an incremental load uses to detect whether the fact is in sync with the raw tables."""
    edition = raw.edition("invoices", FROZEN_MAPPING)
    return {
        "edition": edition.note,
        "dimension": Edition.noted_in(dimension.notes).note,
    }


def _validate_models(models: Collection[str]) -> None:
    if not models or not set(models) <= set(MODELS):
        raise ValueError(
            f"the models must be among {', '.join(MODELS)}, not {list(models)}"
        )
