"""CSV options and readers shared by table exports and imports."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.schemas import to_ddl
from ledgerloom.sources.text_files import read_lines, assemble_csv_records
from ledgerloom.storage.scratch import materialize

# Quotes are escaped by doubling, whitespace is preserved, null is an empty field and an empty string is "".
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, schema: Mapping[str, str]) -> DataFrame:
    """Read CSV files whose header matches ``schema``; a mismatched header or malformed record fails the job.

    Quoted fields may contain line breaks, so Spark's built-in reader uses one task per file. Files that are too
    large for that are read as lines in parallel, assembled into records, and materialized so they are parsed once.
    """
    multiline_df = read_multiline_csv(spark, path, schema)
    lines = read_lines(spark.read, path)
    if lines.rdd.getNumPartitions() <= 2 * multiline_df.rdd.getNumPartitions():
        return multiline_df
    expected_header = ",".join(schema)
    is_header = F.lower(F.replace("line", F.lit('"'))) == expected_header
    header_error = F.raise_error(
        F.concat(
            "file_name", F.lit(f" doesn't start with the header {expected_header}")
        )
    )
    is_data = (
        F.when(F.col("line_no") > 1, F.col("line") != "")
        .when(is_header, False)
        .otherwise(header_error)
    )
    parsed_row = F.from_csv(
        "line",
        to_ddl(schema),
        {name: str(value) for name, value in _get_strict_options().items()},
    )
    return materialize(
        assemble_csv_records(lines, len(schema))
        .where(is_data)
        .select(F.inline(F.array(parsed_row))),
        "csv-records",
    )


def read_multiline_csv(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    line_sep: str | None = None,
) -> DataFrame:
    """Read CSV strictly with one task per file, which suits part files. ``line_sep`` is detected per file if omitted."""
    reader = spark.read.schema(to_ddl(schema)).options(**_get_strict_options())
    return reader.csv(path, multiLine=True, lineSep=line_sep, enforceSchema=False)


def _get_strict_options() -> dict[str, object]:
    # The parser reads "" as null unless nullValue is overridden, so use a sentinel that won't occur in the data.
    return CSV_OPTIONS | {"nullValue": uuid4().hex, "mode": "FAILFAST"}
