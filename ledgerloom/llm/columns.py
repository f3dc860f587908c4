"""Helpers for adding columns to DataFrames with arbitrary schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_valid_utf8(column: Column | str) -> Column:
    """Convert the column to valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null key that distinguishes documents with duplicate or null IDs. Duplicate rows share a key."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column, evaluating the struct only once."""
    temp_col = unique_column_name(df, "result")
    struct_df = df.withColumn(temp_col, struct_col)
    return struct_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
