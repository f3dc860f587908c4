"""Test that streaming results match batch results regardless of batching, arrival order or failures."""

from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.models.daily_fact import BALANCE
from ledgerloom.models.queries import frozen_mapping_extend
from ledgerloom.period import Period
from ledgerloom.plans.queries import core_load_run, first_load_from_files
from ledgerloom.sources.queries import invoice_files_load
from ledgerloom.sources.raw import RawTables
from ledgerloom.sources.schemas import INVOICE_HEADER
from ledgerloom.storage.folders import Folder
from ledgerloom.storage.warehouse import FACT_MODEL, Warehouse
from ledgerloom.streaming import queries, tables
from ledgerloom.streaming.feed_quality import FeedQuality
from ledgerloom.streaming.ingest import InvoiceFilesIngest
from ledgerloom.streaming.job import StreamJob
from tests.comparison import assert_matches_named_sql, values
from tests.made_up import (
    FEED_START,
    append_source_file,
    make_invoice,
    generate_messy_tables,
    make_organization,
    update,
    write_source,
)

# Maps each query to the tables it reads as streaming sources.
STREAM_SOURCE_TABLES = {
    queries.stream_invoice_files_ingest: ["invoice_file_lines"],
    queries.stream_daily_status_amounts: ["invoices"],
    queries.stream_balance_alerts: ["invoice_updates"],
    queries.stream_current_status_totals: ["invoice_updates"],
    queries.stream_feed_quality: ["invoice_updates"],
    queries.stream_stalled_invoices: ["invoice_updates"],
    queries.stream_failure_bursts: ["invoice_updates"],
    queries.stream_payment_enrichment: ["invoice_updates", "organization_updates"],
}


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that appends source rows and runs a query, resuming from its checkpoint."""
    source = write_source(tmp_path / "source")

    def append_and_run(query, **rows_by_table):
        for name, rows in rows_by_table.items():
            append_source_file(source, name, rows)
        return query(spark, source, str(tmp_path / "warehouse"))

    return append_and_run


def inject_failure_after(monkeypatch, target_class: type, method_name: str) -> None:
    original = getattr(target_class, method_name)

    def call_then_raise(*args):
        original(*args)
        raise OSError("power cut")

    monkeypatch.setattr(target_class, method_name, call_then_raise)


@pytest.mark.parametrize("query", STREAM_SOURCE_TABLES)
def test_stream_matches_batch_despite_reordering_crashes_and_compaction(
    feed, as_if_large, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(tables, "BATCHES_PER_BASE", 2)
    messy_tables = generate_messy_tables(seed=4)
    append_source_file(
        tmp_path / "source", "map_invoice_dates", messy_tables["map_invoice_dates"]
    )
    first, second, third, last = (
        {name: messy_tables[name][start::4] for name in STREAM_SOURCE_TABLES[query]}
        for start in range(4)
    )

    feed(query, **first)
    with monkeypatch.context() as after_all_writes, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        for job_class in StreamJob.__subclasses__():
            inject_failure_after(after_all_writes, job_class, "apply")
        feed(query, **second)
    feed(query)
    with monkeypatch.context() as after_one_write, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        inject_failure_after(after_one_write, Folder, "write_json")
        feed(query, **third)
    assert_matches_named_sql(feed(query, **last), tmp_path / "source", query.__name__)


def test_compaction_interval_grows_and_past_states_remain_readable(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BATCHES_PER_BASE", 1)
    table = tables.RunningSumTable(
        Folder(spark, str(tmp_path)), {"key": "string", "total": "bigint"}, keys=["key"]
    )
    for batch_id in range(12):
        table.add(batch_id, spark.sql("SELECT 'a' AS key, 1 AS total"))
    assert {folder.name for folder in tmp_path.iterdir()} == {
        f"from-{n}" for n in (0, 1, 2, 3, 4, 5, 7, 9, 12)
    }
    for batch_id in (6, 9, 11, 12):
        assert values(table.read(before=batch_id)) == [("a", batch_id)]


def test_running_job_picks_up_new_files(spark, tmp_path):
    source = write_source(tmp_path)
    job = FeedQuality(
        Folder(spark, source) / "job",
        RawTables(spark, source).stream("invoice_updates"),
    )
    streaming_query = job.start(processingTime="200 milliseconds")
    try:
        for delivery_count in (1, 2):
            append_source_file(
                source, "invoice_updates", [update(1, timedelta(0), {"invoice_id": 1})]
            )
            streaming_query.processAllAvailable()
            assert values(job.result(), "deliveries", "updates") == [
                (delivery_count, 1)
            ]
    finally:
        streaming_query.stop()


def test_csv_files_are_ingested_once_as_they_arrive(spark, empty, tmp_path):
    csv_dir = tmp_path / "pieces"
    csv_dir.mkdir()
    for row_count in (1, 2):
        # The last line is intentionally malformed.
        (csv_dir / f"{row_count}.csv").write_text(
            f"{INVOICE_HEADER}\n" + "1,,,,,paid,,,,10.00,,0.5,\n" * row_count + "cut"
        )
        report_df = queries.stream_invoice_files_ingest(
            spark, empty, str(tmp_path / "warehouse"), str(csv_dir)
        )
    assert values(report_df.drop("file_name")) == [(1, 1, 1, 5), (2, 1, 1, 10)]


def test_streamed_file_reaches_next_load_exactly_once_after_crash(
    spark, tmp_path, monkeypatch
):
    def write_csv_dir(name: str, *lines: str) -> str:
        (tmp_path / name).mkdir()
        (tmp_path / name / f"{name}.csv").write_text(
            "\n".join([INVOICE_HEADER, *lines])
        )
        return str(tmp_path / name)

    period = Period(date(2024, 1, 1), date(2024, 6, 30))
    output = str(tmp_path / "warehouse")
    source = write_source(
        tmp_path, organizations=[make_organization(1, period.first_day)]
    )
    # The last line is intentionally malformed.
    initial_dir = write_csv_dir("first", "1,1,,1,,paid,,,,10,,1,")
    streamed_dir = write_csv_dir("later", '2,2,,1,"a\nb",paid,,,,5,,1,', "cut")
    first_load_from_files(spark, source, output, period, pieces=initial_dir)
    with monkeypatch.context() as after_all_writes, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        inject_failure_after(after_all_writes, InvoiceFilesIngest, "apply")
        queries.stream_invoice_files_ingest(spark, source, output, streamed_dir)
    queries.stream_invoice_files_ingest(spark, source, output, streamed_dir)

    assert values(
        frozen_mapping_extend(spark, output, output), "parent_invoice_id", "added"
    ) == [(1, False), (2, True)]
    core_load_run(spark, output, output, period)
    warehouse = Warehouse.at(spark, output)
    assert values(warehouse.model(FACT_MODEL).read(), "dt", BALANCE)[-1] == (
        period.last_day,
        15,
    )
    ((file_name, *rejected),) = values(
        warehouse.landed("invoices").rejected(), "file_name", "line_no", "line"
    )
    assert file_name.endswith("/later.csv") and rejected == [4, "cut"]
    assert values(
        invoice_files_load(spark, source, output, initial_dir), "invoice_id"
    ) == [(1,)]


@pytest.mark.parametrize(
    "query",
    [
        query
        for query, source_tables in STREAM_SOURCE_TABLES.items()
        if "invoice_updates" in source_tables
    ],
)
def test_small_batch_avoids_full_history_scan(feed, configure, task_metrics, query):
    def make_updates(indices: range) -> list[dict]:
        statuses = ("paid", "failed", "pending")
        invoices = {
            n: make_invoice(n % 10_000, statuses[n % 3], "1", invoice_id=n % 20_000)
            for n in indices
        }
        return [
            update(100 * n, timedelta(minutes=n), invoice)
            for n, invoice in invoices.items()
        ]

    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    feed(query, invoice_updates=make_updates(range(60_000)))
    tasks = task_metrics(
        lambda: feed(query, invoice_updates=make_updates(range(60_000, 60_002)))
    )
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) < 60_000 / 10


def test_late_payment_retracts_alert(feed):
    def make_payment(update_id: int, day: int) -> dict:
        return update(
            update_id,
            timedelta(days=day),
            make_invoice(1, "paid", "10", invoice_id=update_id),
        )

    assert values(
        feed(
            queries.stream_balance_alerts,
            invoice_updates=[make_payment(1, 0), make_payment(2, 3)],
        ),
        "ratio",
    ) == [(2,)]
    assert (
        values(
            feed(queries.stream_balance_alerts, invoice_updates=[make_payment(3, 0)])
        )
        == []
    )


def test_late_failure_merges_two_bursts(feed):
    def make_failures(*minutes: int) -> list[dict]:
        return [
            update(
                minute,
                timedelta(minutes=minute),
                make_invoice(1, "failed", "1", invoice_id=minute % 2),
            )
            for minute in minutes
        ]

    separate_df = feed(
        queries.stream_failure_bursts, invoice_updates=make_failures(0, 1, 2, 62, 63)
    )
    assert values(separate_df, "first_at", "failures") == [(FEED_START, 3)]
    merged_df = feed(
        queries.stream_failure_bursts, invoice_updates=make_failures(32, 1)
    )
    assert values(merged_df, "first_at", "failures", "invoices") == [(FEED_START, 6, 2)]


def test_invoice_stalls_as_event_time_advances_and_late_update_clears_it(feed):
    def get_stalled_after_update(
        update_id: int, time_offset: timedelta, invoice_id: int, status: str
    ) -> list[tuple]:
        invoice_update = update(
            update_id, time_offset, make_invoice(1, status, "1", invoice_id=invoice_id)
        )
        return values(
            feed(queries.stream_stalled_invoices, invoice_updates=[invoice_update]),
            "update_id",
        )

    assert get_stalled_after_update(1, timedelta(0), 7, "pending") == []
    assert get_stalled_after_update(2, timedelta(days=7), 8, "paid") == []
    assert get_stalled_after_update(
        3, timedelta(days=7, microseconds=1), 8, "paid"
    ) == [(1,)]
    assert get_stalled_after_update(4, timedelta(days=2), 7, "paid") == []


def test_late_organization_update_enriches_only_payments_at_or_after_it(feed):
    payments = [
        update(
            hour, timedelta(hours=hour), make_invoice(1, "paid", "1", invoice_id=hour)
        )
        for hour in (1, 2, 3)
    ]
    feed(queries.stream_payment_enrichment, invoice_updates=payments)
    late_update = update(
        50, timedelta(hours=2), make_organization(1, None, legal_entity_country_code=9)
    )
    enriched_df = feed(
        queries.stream_payment_enrichment, organization_updates=[late_update]
    )
    assert values(enriched_df, "update_id", "legal_entity_country_code") == [
        (1, None),
        (2, 9),
        (3, 9),
    ]
