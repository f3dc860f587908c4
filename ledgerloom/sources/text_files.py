"""Read numbered lines and CSV records from text files of any size."""

from pyspark.sql import DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ledgerloom.functions.parsing import matches_fully
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.timeline import Timeline
from ledgerloom.storage.scratch import materialize

# A quoted or unquoted CSV field. Possessive quantifiers keep matching linear and avoid stack overflows on long input.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",]*+)'


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read each ``line`` of the files under ``path``, with its ``file_name`` and the start offset of its ``block``.

    Lines are split on line feeds. A trailing carriage return is preserved, as it may be part of a quoted field.
    """
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` within each file. ``lines`` must be the unmodified output of ``read_lines``.

    Large files are read in parallel blocks. Each task numbers a block's lines as it reads them, and the line
    counts of the file's preceding blocks give the offset, so no file has to be processed by a single task.
    """
    lines = materialize(
        lines.withColumn("serial", F.monotonically_increasing_id()), "lines"
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file_name").orderBy("block"))
    block_offsets = materialize(
        lines.groupBy("file_name", "block")
        .agg(F.count("*").alias("size"), F.max("serial").alias("last_serial"))
        .select(
            "file_name", "block", (last_line_no - F.col("last_serial")).alias("shift")
        ),
        "blocks",
    )
    return lookup(lines, block_offsets, "file_name", "block").selectExpr(
        "file_name", "serial + shift AS line_no", "line"
    )


def assemble_csv_records(lines: DataFrame, fields: int) -> DataFrame:
    """Assemble the unmodified output of ``read_lines`` into CSV records, each numbered by its first line.

    Lines are concatenated where a quoted field contains line breaks, but only if the resulting record has the
    expected number of ``fields``. A stray quote therefore invalidates only its own line, not the following ones.
    """
    lines = with_line_numbers(lines)
    join_keys = ["file_name", "line_no"]
    multiline_index = materialize(
        _find_multiline_record_lines(lines), "continued-lines"
    )
    parts = F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("parts")
    record_text = F.array_join("parts.line", "\n")
    is_valid_record = matches_fully(
        record_text, f"{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{fields - 1}}}\r?"
    )
    merged_record = F.array(
        F.struct(F.col("first_line_no").alias("line_no"), record_text.alias("line"))
    )
    multiline_df = (
        lines.join(multiline_index, join_keys)
        .groupBy("file_name", "first_line_no")
        .agg(parts)
    )
    multiline_df = multiline_df.select(
        "file_name",
        F.inline(F.when(is_valid_record, merged_record).otherwise(F.col("parts"))),
    )
    line = F.col("line")
    line_without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return (
        lines.join(multiline_index, join_keys, "anti")
        .union(multiline_df)
        .withColumn("line", line_without_cr)
    )


def _find_multiline_record_lines(lines: DataFrame) -> DataFrame:
    """Map each line of a multiline record to the record's ``first_line_no``.

    Only the first and last lines of such a record have an odd number of quotes. Most of these can only open or only
    close a record; ambiguous lines alternate between the two, counting from the nearest preceding unambiguous line.
    """
    line = F.col("line")
    odd_quote_lines = lines.where(
        (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1
    ).select(
        "file_name",
        "line_no",
        matches_fully(line, f'(?:{FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}').alias(
            "may_open"
        ),
        matches_fully(
            line, f'{_QUOTED_CONTENT_PATTERN}"(?:,{FIELD_PATTERN})*+\r?'
        ).alias("may_close"),
    )
    is_ambiguous = F.col("may_open") & F.col("may_close")
    toggle_count = (
        F.col("position")
        - F.zeroifnull("anchor.position")
        + F.zeroifnull(F.col("anchor.may_open").cast("int"))
    )
    return (
        Timeline.of(materialize(odd_quote_lines, "odd-lines"), "file_name", ["line_no"])
        .with_position("position")
        .with_column("certain", F.when(~is_ambiguous, F.struct("position", "may_open")))
        .with_column("own", F.struct("line_no", "may_close"))
        .with_previous("anchor", "certain")
        .with_next("next", "own")
        .rows.where(
            F.when(is_ambiguous, toggle_count % 2 == 1).otherwise(F.col("may_open"))
            & F.col("next.may_close")
        )
        .selectExpr(
            "file_name",
            "line_no AS first_line_no",
            "explode(sequence(line_no, next.line_no)) AS line_no",
        )
    )
