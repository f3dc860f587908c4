"""Tests that incremental upserts and reloads match a full rebuild."""

import re
from datetime import date, timedelta

import pytest

from ledgerloom.incremental import reload, upserts
from ledgerloom.incremental.queries import (
    daily_fact_recent_reload,
    invoice_status_transitions,
    invoice_upsert,
    organization_dimension_upsert,
    organization_history,
)
from ledgerloom.period import Period
from ledgerloom.plain_sql import render_sql_statement
from ledgerloom.storage.warehouse import Warehouse
from tests.comparison import (
    assert_matches_named_sql,
    assert_matches_inline_sql,
    get_final_plan,
    values,
)
from tests.made_up import (
    append_source_file,
    make_invoice,
    generate_messy_tables,
    make_dated_invoice_tables,
    make_organization,
    update,
    write_source,
)


@pytest.mark.parametrize(
    ("merge", "feed"),
    [
        (invoice_upsert, "invoice_updates"),
        (organization_dimension_upsert, "organization_updates"),
    ],
)
@pytest.mark.parametrize("rewrite_shares", [(0, 0, 0), (9, 9, 9), (0, 9, 9), (9, 0, 9)])
def test_upsert_handles_out_of_order_and_replayed_batches(
    spark, tmp_path, monkeypatch, merge, feed, rewrite_shares
):
    tables = generate_messy_tables(seed=3)
    newest_first = sorted(tables[feed], key=lambda row: row["updated_at"], reverse=True)
    midpoint = len(newest_first) // 2
    for batch_index, batch in enumerate(
        (newest_first[:midpoint], newest_first[midpoint:], newest_first[::3])
    ):
        monkeypatch.setattr(upserts, "REWRITE_SHARE", rewrite_shares[batch_index])
        source = write_source(
            tmp_path / f"slice-{batch_index}", **tables | {feed: batch}
        )
        merged_df = merge(spark, source, str(tmp_path / "warehouse"))
    assert_matches_named_sql(
        merged_df, write_source(tmp_path / "whole", **tables), merge.__name__
    )


@pytest.mark.parametrize(
    ("merge", "raw"),
    [(invoice_upsert, "invoices"), (organization_dimension_upsert, "organizations")],
)
def test_upsert_includes_late_arriving_raw_rows(
    spark, tmp_path, as_if_large, merge, raw
):
    tables = generate_messy_tables(seed=3)
    output = str(tmp_path / "warehouse")
    source = write_source(tmp_path / "source", **tables | {raw: tables[raw][:3]})
    merge(spark, source, output)
    append_source_file(source, raw, tables[raw][3:])
    merged_df = merge(spark, source, output)
    assert_matches_named_sql(merged_df, source, merge.__name__)
    rewritten_files = {
        file for file in merged_df.inputFiles() if "changes-to" not in file
    }
    assert rewritten_files <= set(merge(spark, source, output).inputFiles())


@pytest.mark.parametrize(("deleted", "versions"), [(5, 1), (6, 2)])
def test_table_is_rewritten_only_when_feed_exceeds_threshold(
    spark, tmp_path, monkeypatch, deleted, versions
):
    monkeypatch.setattr(upserts, "REWRITE_SHARE", 0.05)
    existing_invoices = [{"invoice_id": invoice_id} for invoice_id in range(100)]
    feed = [
        update(invoice_id, timedelta(0), existing_invoices[invoice_id], is_deleted=True)
        for invoice_id in range(deleted)
    ]
    source = write_source(tmp_path, invoices=existing_invoices, invoice_updates=feed)
    assert invoice_upsert(spark, source, source).count() == 100 - deleted
    assert (
        len(Warehouse.at(spark, source).mart("current_invoices").versions()) == versions
    )


def test_merged_table_is_read_without_shuffle(spark, messy, as_if_large, monkeypatch):
    monkeypatch.setattr(upserts, "REWRITE_SHARE", 9)
    plan = get_final_plan(invoice_upsert(spark, messy))
    assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan


def test_only_newer_update_restores_deleted_invoice(spark, tmp_path):
    def apply_update(hour: int, status: str, is_deleted: bool = False) -> list[tuple]:
        change = update(
            hour,
            timedelta(hours=hour),
            make_invoice(1, status, "5", invoice_id=7),
            is_deleted=is_deleted,
        )
        existing_invoices = [make_invoice(1, "open", "5", invoice_id=7)] * 2
        source = write_source(
            tmp_path / str(hour), invoices=existing_invoices, invoice_updates=[change]
        )
        return values(
            invoice_upsert(spark, source, str(tmp_path / "warehouse")),
            "status",
            "last_update_id",
        )

    assert apply_update(2, "open", is_deleted=True) == []
    assert apply_update(1, "failed") == []
    assert apply_update(3, "paid") == [("paid", 3)]


@pytest.mark.parametrize("history", [organization_history, invoice_status_transitions])
def test_history_matches_sql_when_keys_are_split(spark, messy, as_if_large, history):
    assert_matches_named_sql(history(spark, messy), messy, history.__name__)


def test_reload_is_idempotent_and_does_not_rewrite_earlier_days(spark, messy, tmp_path):
    first_run_df, second_run_df = (
        daily_fact_recent_reload(spark, messy, str(tmp_path)) for _ in range(2)
    )
    assert_matches_named_sql(second_run_df, messy, "daily_fact_recent_reload")
    rewritten_df = spark.read.parquet(
        *set(second_run_df.inputFiles()) - set(first_run_df.inputFiles())
    )
    assert set(values(rewritten_df, "dt")) == {
        (date(2024, 4, day),) for day in range(27, 31)
    }


def test_reload_backfills_missing_days_after_long_gap(spark, messy, tmp_path):
    daily_fact_recent_reload(
        spark, messy, str(tmp_path), Period(last_day=date(2024, 3, 10))
    )
    reloaded_df = daily_fact_recent_reload(
        spark, messy, str(tmp_path), days_to_reload=1
    )
    expected_sql = f"SELECT * EXCLUDE (previous_balance_usd) FROM ({render_sql_statement('daily_balances')})"
    assert_matches_inline_sql(reloaded_df.drop("reloaded"), messy, expected_sql)


def test_reload_resumes_from_stored_balance_without_older_invoices(spark, tmp_path):
    days = [date(2024, 1, day_of_month) for day_of_month in range(1, 11)]

    def run_reload(end_date: date, payment_date: date):
        tables = make_dated_invoice_tables(
            (payment_date, make_invoice(1, "paid", "10"))
        )
        source = write_source(
            tmp_path / str(end_date),
            organizations=[make_organization(1, days[0])],
            **tables,
        )
        return daily_fact_recent_reload(
            spark, source, str(tmp_path / "warehouse"), Period(days[0], end_date)
        )

    run_reload(days[8], payment_date=days[0])
    balances = values(
        run_reload(days[9], payment_date=days[6]), "dt", "balance_usd", "ratio"
    )
    assert balances[5:8] == [(days[5], 10, 1), (days[6], 20, 2), (days[7], 20, 1)]


@pytest.mark.parametrize("source_changes", [False, True])
def test_reloading_earlier_days_retains_later_days_and_matches_full_rebuild(
    spark, messy, tmp_path, source_changes
):
    output, end_date, tables = (
        str(tmp_path / "warehouse"),
        date(2024, 3, 10),
        generate_messy_tables(seed=1),
    )
    daily_fact_recent_reload(spark, messy, output)
    if source_changes:
        new_rows_by_table = make_dated_invoice_tables(
            (end_date, make_invoice(0, "paid", "7")),
            (end_date, make_invoice(99, "paid", "3")),
        )
        new_rows_by_table["organizations"] = [make_organization(99, end_date)]
        tables |= {
            table_name: tables[table_name] + rows
            for table_name, rows in new_rows_by_table.items()
        }
    source = write_source(tmp_path, **tables)
    reloaded_df = daily_fact_recent_reload(
        spark, source, output, Period(last_day=end_date)
    )
    expected_sql = f"SELECT * EXCLUDE (previous_balance_usd) FROM ({render_sql_statement('daily_balances')})"
    assert_matches_inline_sql(reloaded_df.drop("reloaded"), source, expected_sql)
    assert set(values(reloaded_df.where("dt = '2024-04-01'"), "reloaded")) == {
        (source_changes,)
    }


def test_nightly_writes_are_compacted_and_single_day_read_prunes_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(reload, "MAX_STRETCHES", 3)
    table = reload.DailyTable(Warehouse.at(spark, str(tmp_path)).mart("days"))
    run_days = range(1, 7)

    def write_date_range(start_date: date, end_date: date) -> None:
        table.replace_days(
            spark.sql("SELECT explode(sequence(?, ?)) AS dt", [start_date, end_date]),
            Period(start_date, end_date),
        )

    write_date_range(date(2022, 1, 1), date(2023, 12, 31))
    for run_day in run_days:
        write_date_range(date(2024, 1, run_day) - timedelta(1), date(2024, 1, run_day))
    assert values(table.read()) == [
        (date(2022, 1, 1) + timedelta(offset_days),)
        for offset_days in range(730 + len(run_days))
    ]
    assert get_final_plan(table.read()).count("FileScan") <= 3
    single_day_plan = get_final_plan(
        table.read(Period(date(2023, 12, 24), date(2023, 12, 24)))
    )
    assert single_day_plan.count("FileScan") == 1 and re.search(
        r"PartitionFilters: \[[^]]*>= 2023-12-01", single_day_plan
    )
