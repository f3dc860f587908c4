"""Tests that incremental change feed loads produce the same fact table as a full rebuild."""

from datetime import date, timedelta

import pytest

from ledgerloom.models.daily_fact import BALANCE
from ledgerloom.models.queries import organizations_daily_build
from ledgerloom.period import Period
from ledgerloom.plain_sql import render_sql_statement
from ledgerloom.plans import feeds
from ledgerloom.plans.commands import change_feed_load
from ledgerloom.plans.queries import core_load_run
from ledgerloom.plans.runs import CHECK_RESULTS, LOAD_ALERTS
from ledgerloom.storage.warehouse import FACT_MODEL, Warehouse
from tests.comparison import assert_same_rows, create_duckdb_connection, values
from tests.made_up import (
    append_source_file,
    make_invoice,
    generate_messy_tables,
    make_dated_invoice_tables,
    make_organization,
    update,
    write_source,
)


def test_out_of_order_batches_with_failed_run_match_full_rebuild(
    spark, messy, tmp_path, monkeypatch
):
    tables = generate_messy_tables(seed=1)
    output = str(tmp_path / "warehouse")
    warehouse = Warehouse.at(spark, output)
    start_date = date(2023, 12, 1)

    def load_batch(run_id: str, batch_slice: slice, end_date: date) -> None:
        feed_batches = {
            feed: tables[feed][batch_slice]
            for feed in ("invoice_updates", "organization_updates")
        }
        source = write_source(tmp_path / run_id, **tables | feed_batches)
        change_feed_load(
            spark, source, output, Period(start_date, end_date), run_id=run_id
        )

    core_load_run(spark, messy, output, Period(start_date, date(2024, 3, 15)))
    load_batch("few", slice(2), date(2024, 4, 10))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(
            feeds,
            "_restated",
            lambda fact_table, *_: fact_table.read().where("raise_error('disk full')"),
        )
        load_batch("most", slice(3, None), date(2024, 4, 20))
    assert values(warehouse.model(FACT_MODEL).read(), "dt")[-1] == (date(2024, 4, 10),)
    load_batch("rest", slice(1, 3), date(2024, 5, 9))

    merged_tables = {
        table_name: create_duckdb_connection(messy)
        .sql(render_sql_statement(upsert_query))
        .to_arrow_table()
        .to_pylist()
        for table_name, upsert_query in {
            "invoices": "invoice_upsert",
            "organizations": "organization_dimension_upsert",
        }.items()
    }
    source = write_source(tmp_path / "merged", **tables | merged_tables)
    rebuilt_df = organizations_daily_build(
        spark, source, period=Period(start_date, date(2024, 5, 9))
    )
    assert_same_rows(warehouse.model(FACT_MODEL).read().toArrow(), rebuilt_df.toArrow())
    assert warehouse.audit(CHECK_RESULTS).read().where("run_id = 'rest'").count() == 5
    assert warehouse.audit(LOAD_ALERTS).read().where("run_id = 'rest'").count() == 1


def test_only_affected_organizations_are_recomputed(spark, tmp_path):
    days = [date(2024, 1, day_of_month) for day_of_month in (1, 2, 3)]
    output = str(tmp_path / "warehouse")
    organizations = [
        make_organization(organization_id, days[0]) for organization_id in (1, 2, 3)
    ]
    reassigned_invoice = make_invoice(
        1, "paid", "10", invoice_id=7, parent_invoice_id=days[1].toordinal()
    )
    initial_tables = make_dated_invoice_tables(
        (days[1], reassigned_invoice), (days[0], make_invoice(3, "paid", "5"))
    )
    core_load_run(
        spark,
        write_source(tmp_path / "then", organizations=organizations, **initial_tables),
        output,
        Period(*days[:2]),
    )

    # This source omits organization 3's earlier invoice, so its 5 USD can only come from the stored fact table.
    source = write_source(
        tmp_path / "now",
        **make_dated_invoice_tables(
            (days[1], reassigned_invoice), (days[2], make_invoice(3, "paid", "1"))
        ),
        invoice_updates=[
            update(1, timedelta(0), reassigned_invoice | {"organization_id": 2})
        ],
        organization_updates=[update(1, timedelta(0), make_organization(1, days[2]))],
    )
    change_feed_load(spark, source, output, Period(days[0], days[2]))
    assert values(
        Warehouse.at(spark, output).model(FACT_MODEL).read(),
        "organization_id",
        "dt",
        BALANCE,
    ) == [
        (1, days[2], 0),
        *zip([2] * 3, days, (0, 10, 10)),
        *zip([3] * 3, days, (5, 5, 6)),
    ]
    with pytest.raises(ValueError, match="already runs to"):
        change_feed_load(spark, source, output, Period(*days[:2]))


def test_source_rows_arriving_between_feed_loads_are_included(spark, tmp_path):
    day = date(2024, 1, 1)
    output = str(tmp_path / "warehouse")
    period = Period(day, day)
    parent_fields = {"parent_invoice_id": day.toordinal()}
    source = write_source(
        tmp_path / "source",
        organizations=[make_organization(1, day)],
        **make_dated_invoice_tables((day, make_invoice(1, "open", "1", invoice_id=7))),
        invoice_updates=[
            update(
                1,
                timedelta(0),
                make_invoice(1, "paid", "1", invoice_id=7, **parent_fields),
            )
        ],
    )

    def load_feeds_and_get_balances() -> list[tuple]:
        return values(
            change_feed_load(spark, source, output, period),
            "organization_id",
            "balance_usd",
        )

    core_load_run(spark, source, output, period)
    append_source_file(
        source,
        "invoices",
        [
            make_invoice(1, "paid", "10", **parent_fields),
            make_invoice(1, "paid", "100", parent_invoice_id=5),
        ],
    )
    assert load_feeds_and_get_balances() == [(1, 11)]
    append_source_file(
        source, "map_invoice_dates", [{"parent_invoice_id": 5, "random_date": day}]
    )
    assert load_feeds_and_get_balances() == [(1, 111)]
    append_source_file(source, "organizations", [make_organization(2, day)])
    append_source_file(
        source,
        "invoices",
        [
            make_invoice(1, "paid", "1000", **parent_fields),
            make_invoice(2, "paid", "2", **parent_fields),
        ],
    )
    core_load_run(spark, source, output, period)
    assert load_feeds_and_get_balances() == [(1, 1111), (2, 2)]


@pytest.mark.parametrize("days, invoices, passes", [(2000, 1, 3), (2, 2000, 4)])
def test_feed_load_avoids_redundant_fact_and_invoice_scans(
    spark, tmp_path, task_metrics, days, invoices, passes
):
    """Expect three fact scans (copy, extend, validate) and four invoice scans (copy, count, look up organizations, join dates)."""
    start_date = date(2019, 1, 14)
    output = str(tmp_path / "warehouse")
    historical_invoices = [
        (start_date, make_invoice(key, "paid", "1", invoice_id=key)) for key in (1, 2)
    ] * invoices
    source = write_source(
        tmp_path / "source",
        organizations=[
            make_organization(1, start_date),
            make_organization(2, start_date),
        ],
        **make_dated_invoice_tables(
            *historical_invoices,
            (start_date + timedelta(days), make_invoice(2, "paid", "1")),
        ),
        invoice_updates=[
            update(1, timedelta(0), make_invoice(1, "paid", "1", invoice_id=3))
        ],
        organization_updates=[
            update(1, timedelta(0), make_organization(1, start_date))
        ],
    )
    initial_period, extended_period = (
        Period(start_date, start_date + timedelta(offset_days))
        for offset_days in (days - 1, days)
    )
    core_load_run(spark, source, output, initial_period)
    tasks = task_metrics(
        lambda: change_feed_load(spark, source, output, extended_period)
    )
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) < (
        passes + 0.5
    ) * 2 * max(days, invoices)


def test_feed_load_matches_full_rebuild_with_dirty_rows_and_skewed_keys(
    spark, as_if_large, tmp_path
):
    tables, output, start_date = (
        generate_messy_tables(seed=1),
        str(tmp_path / "warehouse"),
        date(2023, 12, 1),
    )
    tables |= {
        feed: tables[feed][:4] for feed in ("invoice_updates", "organization_updates")
    }
    source = write_source(tmp_path / "source", **tables)
    period = Period(start_date, date(2024, 5, 9))
    core_load_run(spark, source, output, Period(start_date, date(2024, 2, 15)))
    change_feed_load(spark, source, output, period)

    for table_name, upsert_query in {
        "invoices": "invoice_upsert",
        "organizations": "organization_dimension_upsert",
    }.items():
        tables[table_name] = (
            create_duckdb_connection(source)
            .sql(render_sql_statement(upsert_query))
            .to_arrow_table()
            .to_pylist()
        )
    rebuilt_df = organizations_daily_build(
        spark, write_source(tmp_path / "merged", **tables), period=period
    )
    assert_same_rows(
        Warehouse.at(spark, output).model(FACT_MODEL).read().toArrow(),
        rebuilt_df.toArrow(),
    )


def test_fact_start_date_is_preserved_with_or_without_saved_run_settings(
    spark, tmp_path, monkeypatch
):
    days = [date(2024, 1, day_of_month) for day_of_month in range(1, 6)]
    output = str(tmp_path / "warehouse")
    organizations = [make_organization(1, days[1])]
    invoice_tables = make_dated_invoice_tables(
        *((day, make_invoice(1, "paid", "1")) for day in days)
    )
    source = write_source(
        tmp_path / "source", organizations=organizations, **invoice_tables
    )
    core_load_run(spark, source, output, Period(*days[:2]))
    change_feed_load(spark, source, output, Period(days[2], days[2]))
    change_feed_load(spark, source, output, Period(last_day=days[3]))
    monkeypatch.setattr(feeds, "load_settings", lambda *_: {})
    change_feed_load(spark, source, output, Period(last_day=days[4]))
    stored_rows = values(
        Warehouse.at(spark, output).model(FACT_MODEL).read(),
        "organization_id",
        "dt",
        BALANCE,
    )
    assert stored_rows == [(None, days[0], 0), *zip([1] * 4, days[1:], (1, 2, 3, 4))]
