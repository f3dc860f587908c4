"""Exact data profiling: column statistics and duplicate keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StructField

from ledgerloom.operators.joins import skewed_lookup
from ledgerloom.storage.scratch import materialize


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and distinct counts, top value frequency, and min/max or maximum string length.

    One scan unpivots the table into (column, value) pairs, and one shuffle counts them. Integers and
    decimals of up to 18 digits are shuffled as unscaled 64-bit integers, and all other types as strings.
    """
    fields = df.schema.fields
    has_value = F.isnotnull("units") | F.isnotnull("text")
    count_exprs = {
        "row_count": F.sum("count"),
        "null_count": F.sum(F.when(~has_value, F.col("count"))),
        "distinct_count": F.count_if(has_value),
        "top_count": F.max(F.when(has_value, F.col("count"))),
    }
    profiles_df = (
        df.select(
            F.inline(
                F.array(
                    *(
                        _build_cell_struct(position, field)
                        for position, field in enumerate(fields)
                    )
                )
            )
        )
        .groupBy("position", "units", "text")
        .count()
        .groupBy("position")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.min("units").cast("decimal(19,0)").alias("min_units"),
            F.max("units").cast("decimal(19,0)").alias("max_units"),
            F.max(F.length("text")).alias("max_length"),
        )
    )
    columns_df = df.sparkSession.tvf.posexplode(F.lit(df.columns)).toDF(
        "position", "column_name"
    )
    scale_factor = F.get(
        F.lit([_get_scale_factor(field) for field in fields]), "position"
    )
    return columns_df.join(profiles_df, "position", "left").select(
        "column_name",
        *(F.zeroifnull(name).alias(name) for name in count_exprs),
        (F.col("min_units") / scale_factor).cast("decimal(25,6)").alias("min_number"),
        (F.col("max_units") / scale_factor).cast("decimal(25,6)").alias("max_number"),
        "max_length",
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate non-null key with its row count, distinct row count (``versions``) and differing columns."""

    def get_name_if_values_differ(column: str) -> Column:
        return F.when(
            (F.min(column) != F.max(column))
            | F.count(column).between(1, F.count("*") - 1),
            column,
        )

    differing_columns = (
        get_name_if_values_differ(column) for column in df.columns if column != key
    )
    # Materializing the duplicate keys gives Spark their actual size, which can avoid shuffling the full rows.
    duplicate_keys_df = materialize(
        df.groupBy(key).agg(F.count("*").alias("row_count")).where("row_count > 1"),
        "repeated-keys",
    )
    return (
        skewed_lookup(df, duplicate_keys_df, key, how="inner")
        .distinct()
        .groupBy(key, "row_count")
        .agg(
            F.count("*").alias("versions"),
            F.concat_ws(",", *differing_columns).alias("differing_columns"),
        )
    )


def _get_scale_factor(field: StructField) -> int | None:
    """Return the multiplier that converts the field's values to 64-bit integers, or None for unsupported types."""
    match field.dataType:
        case IntegralType():
            return 1
        case DecimalType(precision=precision, scale=scale) if precision <= 18:
            return 10**scale
        case _:
            return None


def _build_cell_struct(position: int, field: StructField) -> Column:
    value = F.col(field.name)
    scale_factor = _get_scale_factor(field)
    unscaled_value, text_value = (
        (value * scale_factor, F.lit(None)) if scale_factor else (F.lit(None), value)
    )
    return F.struct(
        F.lit(position).alias("position"),
        unscaled_value.cast("bigint").alias("units"),
        text_value.cast("string").alias("text"),
    )
