"""Export invoices as size-limited CSV part files, for loaders with an upload size limit."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import groupby
from math import ceil

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.csv_format import CSV_OPTIONS, read_multiline_csv
from ledgerloom.sources.schemas import INVOICE_SCHEMA, INVOICE_HEADER
from ledgerloom.storage.folders import Folder

# Default maximum part file size, chosen to stay under a 250 MiB upload limit.
MAX_PART_FILE_BYTES = 249 * 2**20

LINE_END = "\n"

# Task statistics are aggregated into at most this many groups, to limit the data collected to the driver.
_TASK_GROUPS = 512


@dataclass(frozen=True)
class _SizeClass:
    """The records in a task whose string columns total between ``least_text`` and ``most_text`` bytes.

    ``lengths`` holds upper bounds as (record size in bytes, record count) pairs, in descending order of size.
    """

    least_text: int
    most_text: int
    lengths: list[tuple[int, int]]

    def per_piece(self, max_bytes: int) -> int:
        """Return how many records fit in a part file in the worst case, where it gets all the largest records."""
        max_record_bytes, _ = self.lengths[0]
        if max_record_bytes > max_bytes:
            raise ValueError(
                f"a record of {max_record_bytes} bytes doesn't fit a piece of {max_bytes} bytes"
            )
        max_records, remaining_bytes = 0, max_bytes
        for record_bytes, count in self.lengths:
            if record_bytes * count > remaining_bytes:
                return max_records + remaining_bytes // record_bytes
            max_records = max_records + count
            remaining_bytes = remaining_bytes - record_bytes * count
        return max_records + remaining_bytes // max_record_bytes

    def pieces(self, max_bytes: int) -> int:
        return ceil(sum(count for _, count in self.lengths) / self.per_piece(max_bytes))


def write_part_files(
    invoices: DataFrame, path: str, max_bytes: int = MAX_PART_FILE_BYTES
) -> None:
    """Write a new directory of part files, each with the header and at most ``max_bytes`` of complete records.

    Spark's writer limits files by record count, so the count is derived from each task's largest records to cap the
    size without a shuffle. Large records are written separately only if they would shrink all the other files.
    The directory is published atomically, so an interrupted export is never read and can be retried.
    """
    spark = invoices.sparkSession
    with Folder(spark, path).appearing_whole() as staging_path:
        histogram = _histogram(invoices)
        _write_size_classes(
            invoices,
            staging_path,
            _plan_size_classes(histogram, max_bytes, in_a_task=max),
            max_bytes,
        )
        if Folder(spark, staging_path).largest_file_bytes() > max_bytes + len(
            INVOICE_HEADER + LINE_END
        ):
            # The rows were partitioned differently than when the histogram was computed, e.g. after executor loss.
            _write_size_classes(
                invoices,
                staging_path,
                _plan_size_classes(histogram, max_bytes, in_a_task=sum),
                max_bytes,
            )


def read_part_files(spark: SparkSession, path: str) -> DataFrame:
    """Read exported invoices with their file name (``piece``) and file size excluding the header (``piece_bytes``)."""
    file_name = F.col("_metadata.file_name")
    data_bytes = F.col("_metadata.file_size") - len(INVOICE_HEADER + LINE_END)
    return read_multiline_csv(spark, path, INVOICE_SCHEMA, LINE_END).withColumns(
        {"piece": file_name, "piece_bytes": data_bytes}
    )


def _write_size_classes(
    invoices: DataFrame, staging_path: str, sizes: list[_SizeClass], max_bytes: int
) -> None:
    """Overwrite this export's private ``staging_path``, with one write pass per size class."""
    for index, size_class in enumerate(sizes):
        df = invoices.where(
            _text_bytes().between(size_class.least_text, size_class.most_text)
        ).select(*INVOICE_SCHEMA)
        writer = df.toDF(*INVOICE_HEADER.split(",")).write.mode(
            "append" if index else "overwrite"
        )
        writer.options(
            **CSV_OPTIONS,
            lineSep=LINE_END,
            maxRecordsPerFile=size_class.per_piece(max_bytes),
        ).csv(staging_path)


def _histogram(invoices: DataFrame) -> list[Row]:
    """Collect a histogram of records by text length and task group."""
    record_bytes = sum(map(_field_bytes, INVOICE_SCHEMA)) + len(INVOICE_SCHEMA)
    # Log-scale bins, four per doubling of the length, yield at most 125 rows per task group.
    histogram = (
        invoices.select(
            _text_bytes().alias("text"),
            record_bytes.alias("bytes"),
            F.spark_partition_id().alias("task"),
        )
        .groupBy(F.expr("ceil(4 * log2(1 + text))"), F.col("task") % _TASK_GROUPS)
        .agg(F.min("text"), F.max("text"), F.count("*"), F.max("bytes"))
    )
    return sorted(histogram.collect())


def _plan_size_classes(
    histogram: list[Row], max_bytes: int, in_a_task: Callable[[Iterable[int]], int]
) -> list[_SizeClass]:
    """Return one size class, or two split by length if the second write pass more than halves the file count.

    ``in_a_task`` reduces a bin's counts per task group to an upper bound on the records in a single write task.
    """
    bins = []
    for _, bin_rows in groupby(histogram, key=lambda row: row[0]):
        _, _, min_text_bytes, max_text_bytes, counts, max_record_bytes = zip(*bin_rows)
        bins.append(
            _SizeClass(
                min(min_text_bytes),
                max(max_text_bytes),
                [(max(max_record_bytes), in_a_task(counts))],
            )
        )
    bins = bins or [_SizeClass(0, 0, [(1, 0)])]
    plans = [[_merge_bins(bins)]] + [
        [_merge_bins(bins[:split]), _merge_bins(bins[split:])]
        for split in range(1, len(bins))
    ]
    return min(
        plans,
        key=lambda plan: len(plan)
        * sum(size_class.pieces(max_bytes) for size_class in plan),
    )


def _merge_bins(bins: list[_SizeClass]) -> _SizeClass:
    lengths = sorted(
        (pair for size_class in bins for pair in size_class.lengths), reverse=True
    )
    return _SizeClass(bins[0].least_text, bins[-1].most_text, lengths)


def _text_bytes() -> Column:
    """Return the total bytes of the string columns. Only they can make a record large, and this is cheap to filter on."""
    return sum(
        F.zeroifnull(F.octet_length(name))
        for name, sql_type in INVOICE_SCHEMA.items()
        if sql_type == "string"
    )


def _field_bytes(name: str) -> Column:
    """Return a field's serialized size in bytes, excluding the trailing delimiter or line separator."""
    serialized = F.col(name).cast("string")
    if INVOICE_SCHEMA[name] == "string":
        quoted = F.concat(
            F.lit('"'), F.replace(serialized, F.lit('"'), F.lit('""')), F.lit('"')
        )
        serialized = F.when(serialized.rlike(r'\A\z|[",\r\n]'), quoted).otherwise(
            serialized
        )
    return F.zeroifnull(F.octet_length(serialized))
