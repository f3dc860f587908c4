"""Test data skew handling: when one key holds a third of the rows, no single task reads all of them.

AQE skew join handling is disabled, and the number of shuffle records read per task comes from Spark's event log.
"""

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter

from ledgerloom.catalog import queries
from ledgerloom.operators.graphs import resolve_roots
from ledgerloom.operators.joins import lookup, skewed_lookup
from ledgerloom.sources.raw import RawTables
from ledgerloom.sources.schemas import TABLE_SCHEMAS
from ledgerloom.streaming.queries import (
    stream_failure_bursts,
    stream_payment_enrichment,
)
from tests.comparison import create_duckdb_connection, get_physical_plan
from tests.made_up import (
    append_source_file,
    make_invoice,
    make_organization,
    update,
    write_source,
)

SMALL_CLUSTER_CONFIG = {
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.enabled": False,
    "spark.sql.files.maxPartitionBytes": "256k",
    "spark.sql.files.openCostInBytes": "1k",
}

# One query for each pattern of shuffling skewed rows, grouped by the query's largest input table.
SHUFFLING_QUERIES = {
    "invoices": [
        "dated_invoices",
        "earliest_creation_per_parent",
        "organizations_daily_build",
        "alert_invoice_drilldown",
        "alert_date_sensitivity",
        "refund_balance_lookup",
        "invoice_coverage_reconciliation",
        "invoice_source_checks",
        "repeated_invoice_audit",
        "unique_combination_failures",
        "organization_dimension_enriched",
        "parent_invoice_summary",
        "fx_rate_outliers",
        "invoice_root_resolution",
        "organization_billing_groups",
        "invoice_upsert",
        "balance_restatement",
        "invoice_failure_model",
        "stream_daily_status_amounts",
    ],
    "invoice_updates": [
        "invoice_status_transitions",
        "stream_current_status_totals",
        "stream_stalled_invoices",
    ],
    "organization_updates": ["organization_history", "organization_dimension_upsert"],
}
SKEW_CASES = [
    (table, name) for table, names in SHUFFLING_QUERIES.items() for name in names
]


@pytest.fixture(scope="module")
def skewed(large_sample, tmp_path_factory) -> str:
    """Write the sample tables with one organization, parent and invoice id each holding a third of the rows."""
    output_dir = tmp_path_factory.mktemp("skewed")
    connection = create_duckdb_connection(large_sample)
    matched_invoice = connection.sql(
        """SELECT organization_id, parent_invoice_id, invoice_id
           FROM invoices JOIN map_invoice_dates USING (parent_invoice_id) JOIN organizations USING (organization_id)
           WHERE random_date = DATE '2024-03-01' AND created_date LIKE '2024-01-%Z' ORDER BY ALL LIMIT 1"""
    )
    (hot_keys,) = matched_invoice.to_arrow_table().to_pylist()
    for name, columns in TABLE_SCHEMAS.items():
        select_exprs = [
            (
                f"if(hash(original::VARCHAR || '{column}') % 3 = 0, {hot_keys[column]}, {column}) AS {column}"
                if column in hot_keys and name in SHUFFLING_QUERIES
                else column
            )
            for column in columns
        ]
        select_sql = f"SELECT {', '.join(select_exprs)} FROM {name} AS original"
        connection.sql(
            f"COPY ({select_sql}) TO '{output_dir / name}.parquet' (ROW_GROUP_SIZE 2048)"
        )
    return str(output_dir)


@pytest.fixture
def busiest_task(configure, as_if_large, task_metrics):
    """Return a function that builds and runs a query, then returns the maximum shuffle records read by any task."""
    configure(SMALL_CLUSTER_CONFIG)

    def measure_max_shuffle_read(build_query) -> int:
        tasks = task_metrics(
            lambda: build_query().write.format("noop").mode("append").save()
        )
        return max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)

    return measure_max_shuffle_read


@pytest.mark.parametrize(("table", "name"), SKEW_CASES)
def test_no_task_reads_all_rows_of_a_hot_key(spark, skewed, busiest_task, table, name):
    assert (
        0
        < busiest_task(lambda: queries()[name](spark, skewed))
        < RawTables(spark, skewed).read(table).count() / 8
    )


@pytest.mark.parametrize(
    ("name", "scans"), [("invoice_source_checks", 1), ("alert_invoice_drilldown", 2)]
)
def test_hot_keys_do_not_add_file_scans(
    spark, skewed, as_if_large, monkeypatch, name, scans
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_physical_plan(queries()[name](spark, skewed)))
    assert len(re.findall(r"FileScan parquet \[[^]]*fx_rate#", "".join(plans))) == scans


def test_both_lookups_avoid_the_skew_of_a_plain_join(
    spark, configure, skewed, busiest_task
):
    raw = RawTables(spark, skewed)
    lookup_df = raw.organizations.groupBy("organization_id").count()
    invoice_count = raw.invoices.count()
    assert (
        busiest_task(lambda: raw.invoices.join(lookup_df, "organization_id"))
        > invoice_count / 4
    )
    configure({"spark.sql.adaptive.enabled": False})
    assert (
        busiest_task(lambda: lookup(raw.invoices, lookup_df, "organization_id"))
        < invoice_count / 8
    )
    assert (
        busiest_task(lambda: skewed_lookup(raw.invoices, lookup_df, "organization_id"))
        < invoice_count / 8
    )


@pytest.mark.parametrize(
    ("stream", "status"),
    [(stream_failure_bursts, "failed"), (stream_payment_enrichment, "paid")],
)
def test_late_update_to_hot_organization_does_not_skew_tasks(
    spark, busiest_task, tmp_path, stream, status
):
    def make_invoice_update(index: int) -> dict:
        invoice = make_invoice(index if index % 3 else 0, status, "1", invoice_id=index)
        return update(index, timedelta(minutes=index), invoice)

    source = write_source(
        tmp_path, invoice_updates=list(map(make_invoice_update, range(1, 9000)))
    )
    output = str(tmp_path / "out")
    stream(spark, source, output)
    append_source_file(source, "invoice_updates", [make_invoice_update(0)])
    append_source_file(
        source,
        "organization_updates",
        [update(0, timedelta(0), make_organization(0, None))],
    )
    assert 0 < busiest_task(lambda: stream(spark, source, output)) < 9000 / 8


def test_resolving_paths_with_shared_root_does_not_skew_tasks(spark, busiest_task):
    edges = spark.range(1, 9000).selectExpr(
        "id AS node", "greatest(id - 3000, 0) AS parent"
    )
    assert 0 < busiest_task(lambda: resolve_roots(edges)) < 9000 / 8
