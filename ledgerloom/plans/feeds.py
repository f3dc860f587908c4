"""Incremental load: apply the change feeds to a loaded warehouse, recomputing only the affected organizations."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.incremental.upserts import (
    MergeOnReadTable,
    get_non_deleted_invoices,
    merge_invoices,
    merge_organizations,
)
from ledgerloom.models.activity import (
    get_organization_listings,
    with_leading_null_listings,
)
from ledgerloom.models.daily_fact import (
    daily_fact,
    build_fact_from_listings,
    exclude_organizations_from_fact,
)
from ledgerloom.models.invoice_dates import get_dated_invoices
from ledgerloom.models.statuses import status_columns, get_fact_statuses
from ledgerloom.operators.joins import skewed_lookup
from ledgerloom.period import Period
from ledgerloom.plans.runs import Run, Workflow, load_settings
from ledgerloom.session import run_in_parallel
from ledgerloom.sources.editions import Edition
from ledgerloom.sources.raw import RawTables
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.tables import Version
from ledgerloom.storage.warehouse import (
    CURRENT_INVOICES,
    CURRENT_ORGANIZATIONS,
    DIMENSION_MODEL,
    FACT_MODEL,
    FROZEN_MAPPING,
    Warehouse,
)


def run_incremental_load(
    raw: RawTables,
    warehouse: Warehouse,
    period: Period | None = None,
    run_id: str | None = None,
    workflow: Workflow = Workflow(),
) -> Run:
    """Merge both feeds, then rebuild and check the dimension and the fact, extending it to the end of ``period``.

    The fact's metadata records the state of the merged tables it was built from, so later changes are detected
    even if a previous run merged a feed and then stopped. A change to the raw tables or frozen dates that the
    warehouse was loaded from can affect any organization, so it triggers a full restatement.
    """
    previous_fact = warehouse.model(FACT_MODEL).current()
    dimension_version = warehouse.model(DIMENSION_MODEL).current()
    previous_dimension_df = dimension_version.read()
    dimension_edition = Edition.noted_in(dimension_version.notes, binding=True)
    loaded_edition = Edition.noted_in(previous_fact.notes)
    current_edition = raw.edition("invoices", FROZEN_MAPPING)
    invoice_edition = replace(
        raw.edition("invoices"), binding=current_edition.source == loaded_edition.source
    )
    lineage = {
        "edition": (
            current_edition
            if current_edition.supersedes(loaded_edition)
            else loaded_edition
        ).note,
        "dimension": dimension_edition.note,
    }
    stored_period = _get_fact_period(previous_fact, warehouse)
    run = Run.start(warehouse, run_id, period, workflow=workflow, feeds=raw.uri)
    if run.period.last_day < stored_period.last_day:
        raise ValueError(
            f"the fact already runs to {stored_period.last_day}, beyond {run.period.last_day}"
        )
    days = Period(stored_period.first_day, run.period.last_day)
    invoice_feed = raw.read("invoice_updates")
    organization_feed = raw.read("organization_updates")
    invoices, organizations = run_in_parallel(
        raw.spark,
        lambda: merge_invoices(
            warehouse.mart(CURRENT_INVOICES),
            raw.invoices,
            invoice_feed,
            invoice_edition,
        ),
        lambda: merge_organizations(
            warehouse.mart(CURRENT_ORGANIZATIONS),
            previous_dimension_df,
            organization_feed,
            dimension_edition,
        ),
    )
    organizations_df = organizations.read().withColumn(
        "load_date", F.current_timestamp()
    )
    dimension = run.build(
        DIMENSION_MODEL,
        lambda: organizations_df.select(*previous_dimension_df.columns),
        edition=dimension_edition.note,
    )

    def build_fact() -> DataFrame:
        if any(
            previous_fact.notes.get(name) != value for name, value in lineage.items()
        ):
            dated_invoices_df = get_dated_invoices(
                get_non_deleted_invoices(invoices),
                raw.invoice_dates,
                invoices.table.read(),
            )
            return daily_fact(
                dimension.read(),
                dated_invoices_df,
                days,
                get_fact_statuses(previous_fact.read()),
            )
        invoice_affected_df = _find_affected_organizations(
            invoices, previous_fact.notes.get("invoices"), raw.invoices
        )
        dimension_affected_df = _find_affected_organizations(
            organizations,
            previous_fact.notes.get("organizations"),
            previous_dimension_df,
        )
        affected_df = materialize(
            invoice_affected_df.union(dimension_affected_df).dropna().distinct(),
            "affected-organizations",
        )
        return _restated(
            previous_fact,
            stored_period,
            days,
            affected_df,
            dimension.read(),
            invoices,
            raw.invoice_dates,
        )

    metadata = lineage | {
        "invoices": invoices.state(),
        "organizations": organizations.state(),
    }
    metadata["days"] = [str(days.first_day), str(days.last_day)]
    run_in_parallel(
        raw.spark,
        lambda: run.check(DIMENSION_MODEL, dimension),
        lambda: run.build_and_check(FACT_MODEL, build_fact, **metadata),
    )
    return run


def _get_fact_period(fact_version: Version, warehouse: Warehouse) -> Period:
    """Return the fact's date range from its metadata (incremental load), run settings (full load) or else its rows."""
    settings = load_settings(warehouse, fact_version.notes.get("run_id", ""))
    recorded_range = (
        fact_version.notes.get("days")
        if "feeds" in settings
        else settings.get("period")
    )
    if recorded_range:
        return Period(*map(date.fromisoformat, recorded_range))
    return Period(*fact_version.read().agg(F.min("dt"), F.max("dt")).first())


def _find_affected_organizations(
    merged_table: MergeOnReadTable, previous_state: list[str] | None, base_df: DataFrame
) -> DataFrame:
    """Return the current and previous organization ids of changed keys, using ``base_df`` if there is no prior state."""
    current_df = merged_table.read()
    previous_df = merged_table.read(previous_state) if previous_state else base_df
    changed_df = current_df.where("update_id IS NOT NULL")
    if previous_state:
        changed_df = changed_df.join(
            previous_df.where("update_id IS NOT NULL"), "update_id", "anti"
        )
    preimage_df = skewed_lookup(
        previous_df,
        changed_df.select(merged_table.key),
        merged_table.key,
        how="semi",
        origin=merged_table.hot_rows(),
    )
    return changed_df.select("organization_id").union(
        preimage_df.select("organization_id")
    )


def _restated(
    previous_fact: Version,
    stored_period: Period,
    days: Period,
    affected_df: DataFrame,
    dimension: DataFrame,
    invoices: MergeOnReadTable,
    invoice_dates_df: DataFrame,
) -> DataFrame:
    """Recompute all ``days`` for affected organizations; for the rest, keep the stored rows and append new days.

    The null id is always recomputed, because it covers the days before the earliest creation date of any organization.
    Listings for unaffected organizations start on the first new day, so one pass over the invoices serves both groups.
    """
    key = "organization_id"
    previous_fact_df = previous_fact.read()
    statuses = get_fact_statuses(previous_fact_df)
    current_invoices_df = get_non_deleted_invoices(invoices)
    base_invoices_df = invoices.table.read()
    has_new_days = days.last_day > stored_period.last_day
    first_new_day = stored_period.last_day + timedelta(1)
    affected_flags_df = affected_df.withColumn("is_affected", F.lit(True))
    recompute_from = F.when(
        F.col("is_affected") | F.isnull(key), days.first_day
    ).otherwise(first_new_day)

    listings_df = (
        with_leading_null_listings(get_organization_listings(dimension, days), days)
        .groupBy(key, "dt")
        .agg(F.sum("listed").alias("listed"))
    )
    listings_df = listings_df.join(affected_flags_df, key, "left").select(
        key, F.greatest("dt", recompute_from).alias("dt"), "listed"
    )
    flagged_invoices_df = skewed_lookup(
        current_invoices_df,
        affected_flags_df,
        key,
        how="left" if has_new_days else "inner",
        origin=base_invoices_df,
    )
    dated_invoices_df = get_dated_invoices(
        flagged_invoices_df, invoice_dates_df, base_invoices_df
    ).where(F.col("dt") >= recompute_from)
    closing_totals_df = (
        _get_closing_totals(previous_fact, stored_period.last_day, affected_df)
        if has_new_days
        else None
    )
    recomputed_df = build_fact_from_listings(
        listings_df.where(days.contains("dt")),
        dated_invoices_df,
        days,
        statuses,
        closing_totals_df,
    )
    return recomputed_df.unionByName(
        exclude_organizations_from_fact(previous_fact_df, affected_df, stored_period)
    )


def _get_closing_totals(
    fact_version: Version, last_day: date, affected_df: DataFrame
) -> DataFrame:
    """Return the running totals of unaffected organizations as of ``last_day``, to carry forward into new days."""
    key = "organization_id"
    last_day_df = fact_version.read_days(Period(last_day, last_day))
    totals_df = last_day_df.select(
        key,
        "dt",
        *(
            column_group.total
            for column_group in status_columns(get_fact_statuses(last_day_df))
        ),
    )
    return materialize(
        totals_df.where(F.isnotnull(key)).join(affected_df, key, "anti"),
        "closing-totals",
    )
