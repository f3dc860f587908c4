"""The organization dimension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.logic import all_not_null
from ledgerloom.functions.parsing import to_timestamp


def build_organization_dimension(organizations: DataFrame) -> DataFrame:
    """Add the parsed creation time (null if unparseable) and the load time, keeping all raw rows and columns."""
    return organizations.withColumns(
        {
            "created_date_ts": to_timestamp(F.col("created_date")),
            "load_date": F.current_timestamp(),
        }
    )


def creation_day() -> Column:
    return F.col("created_date_ts").cast("date")


def get_earliest_creation_times(dimension: DataFrame) -> DataFrame:
    """Return the earliest creation time per organization id, excluding null ids and null times."""
    creation_times = dimension.groupBy("organization_id").agg(
        F.min("created_date_ts").alias("created_date_ts")
    )
    return creation_times.where(all_not_null("organization_id", "created_date_ts"))


def get_organization_countries(organizations: DataFrame) -> DataFrame:
    """Return one ``country_code`` per organization id, taking the minimum if its rows conflict."""
    return organizations.groupBy("organization_id").agg(
        F.min("legal_entity_country_code").alias("country_code")
    )
