"""Synthetic dates for invoices, which have no date in the source data.

All invoices of a parent share one random date, shortly after the parent's earliest organization was
created. Generated dates are frozen, because regenerating them would shift amounts to other days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import with_amount_usd
from ledgerloom.models.organizations import creation_day, get_earliest_creation_times
from ledgerloom.operators.joins import skewed_lookup
from ledgerloom.storage.tables import AppendOnlyTable

# Inclusive bounds on the number of days between creation and the synthetic date.
MIN_OFFSET_DAYS = 2
MAX_OFFSET_DAYS = 101


def parent_origins(dimension: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return ``invoice_rows`` and the earliest organization ``created_date_ts`` per parent, including null."""
    invoice_keys = invoices.select("parent_invoice_id", "organization_id")
    return (
        skewed_lookup(
            invoice_keys, get_earliest_creation_times(dimension), "organization_id"
        )
        .groupBy("parent_invoice_id")
        .agg(
            F.min("created_date_ts").alias("created_date_ts"),
            F.count("*").alias("invoice_rows"),
        )
    )


def seeded_random_date(seed: int) -> Column:
    """Return a date for a ``parent_origins`` row. Hashing the parent id keeps it deterministic on task retries."""
    num_offsets = MAX_OFFSET_DAYS - MIN_OFFSET_DAYS + 1
    offset = MIN_OFFSET_DAYS + F.pmod(
        F.xxhash64(F.lit(seed), "parent_invoice_id"), num_offsets
    ).cast("int")
    return F.date_add(creation_day(), offset)


def generate_invoice_dates(
    dimension: DataFrame, invoices: DataFrame, seed: int = 0
) -> DataFrame:
    """Generate a ``random_date`` per parent; null if none of its organizations has a known creation time."""
    return parent_origins(dimension, invoices).select(
        "parent_invoice_id", seeded_random_date(seed).alias("random_date")
    )


def freeze_dates(
    frozen_mapping: AppendOnlyTable, invoice_dates: DataFrame
) -> DataFrame:
    """Write ``invoice_dates`` once, unless a committed copy already exists, and return the frozen mapping."""
    frozen_mapping.append(
        invoice_dates.selectExpr("parent_invoice_id", "random_date", "false AS added"),
        key="first-draw",
    )
    return frozen_mapping.read()


def extend_dates(
    frozen_mapping: AppendOnlyTable,
    dimension: DataFrame,
    invoices: DataFrame,
    seed: int = 0,
) -> DataFrame:
    """Append dates, flagged ``added``, for parents missing from the frozen mapping, and return the full mapping."""
    generated_dates = generate_invoice_dates(
        dimension, invoices.where("parent_invoice_id IS NOT NULL"), seed
    )
    frozen_mapping.extend(
        generated_dates.join(
            frozen_mapping.read(), "parent_invoice_id", "anti"
        ).selectExpr("*", "true AS added")
    )
    return frozen_mapping.read()


def join_invoice_dates(
    invoices: DataFrame, invoice_dates: DataFrame, origin: DataFrame | None = None
) -> DataFrame:
    """Inner join invoices to their parent's ``random_date`` and add the exact ``amount_usd``.

    If ``invoices`` is expensive to compute, pass its stored source as ``origin`` for hot key detection.
    """
    joined = skewed_lookup(
        invoices, invoice_dates, "parent_invoice_id", how="inner", origin=origin
    )
    return with_amount_usd(joined.select(*invoices.columns, "random_date"))


def get_dated_invoices(
    invoices: DataFrame, invoice_dates: DataFrame, origin: DataFrame | None = None
) -> DataFrame:
    """Return the invoices that have a non-null date, with that date as ``dt`` and the exact ``amount_usd``."""
    dated_invoices = join_invoice_dates(
        invoices, invoice_dates.where("random_date IS NOT NULL"), origin
    )
    return dated_invoices.withColumnRenamed("random_date", "dt")
