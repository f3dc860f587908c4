"""Tests for the daily fact table, using small datasets with manually verifiable results."""

import re
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from ledgerloom.alerts.queries import balance_ratio_check
from ledgerloom.models.books import Ledger
from ledgerloom.models.daily_fact import BALANCE, PREVIOUS_BALANCE, RATIO, daily_fact
from ledgerloom.models.queries import (
    daily_fact_dynamic_statuses,
    organizations_daily_build,
    single_organization_fact,
)
from ledgerloom.models.statuses import find_statuses, status_columns
from ledgerloom.period import TODAY_ENV_VAR, Period
from ledgerloom.storage.warehouse import FACT_MODEL, Warehouse
from tests.comparison import assert_matches_named_sql, get_final_plan, values
from tests.made_up import (
    make_invoice,
    make_dated_invoice_tables,
    make_organization,
    write_source,
)

PAID_COLUMNS = (
    "daily_paid_amount_usd",
    "total_paid_amount_usd",
    "total_previous_paid_amount_usd",
)


def day(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


PERIOD = Period(day(1), day(5))


@pytest.fixture
def fact_of(spark, tmp_path):
    def build_fact(organizations, *dated_invoices, period=PERIOD):
        ledger = Ledger(
            spark,
            write_source(
                tmp_path,
                organizations=organizations,
                **make_dated_invoice_tables(*dated_invoices)
            ),
        )
        return daily_fact(ledger.dimension, ledger.dated, period)

    return build_fact


def collect_daily_series(fact_df, *columns):
    """Return the given columns for organization 1, ordered by date."""
    return [
        row[1:] for row in values(fact_df.where("organization_id = 1"), "dt", *columns)
    ]


def test_rows_start_at_creation_date_and_earlier_dates_have_null_organization(fact_of):
    fact_df = fact_of(
        [
            make_organization(1, day(3)),
            make_organization(2, day(6)),
            make_organization(3, "junk"),
        ]
    )
    assert values(fact_df, "dt", "organization_id") == [
        (day(n), None if n < 3 else 1) for n in range(1, 6)
    ]


def test_null_organization_has_no_rows_between_leading_dates_and_its_creation_date(
    fact_of,
):
    fact_df = fact_of(
        [make_organization(1, day(2)), make_organization(None, day(5))],
        (day(5), make_invoice(None, "paid", "9")),
    )
    assert values(fact_df.where("organization_id IS NULL"), "dt", BALANCE) == [
        (day(1), 0),
        (day(5), 0),
    ]


def test_fact_and_queries_end_today_by_default(spark, fact_of, tmp_path, monkeypatch):
    monkeypatch.delenv(TODAY_ENV_VAR)
    today = datetime.now(UTC).date()
    paid_invoice = make_invoice(1, "paid", "10")
    fact_df = fact_of(
        [make_organization(1, day(1))],
        (day(1), paid_invoice),
        (today, paid_invoice),
        period=None,
    )
    assert (
        values(fact_df, "dt")[-1]
        == values(organizations_daily_build(spark, str(tmp_path)), "dt")[-1]
        == (today,)
    )
    assert values(balance_ratio_check(spark, str(tmp_path))) == [(1, today, 2)]


def test_invoices_outside_organization_date_range_are_dropped(fact_of):
    paid_invoice = make_invoice(1, "paid", "10")
    fact_df = fact_of(
        [make_organization(1, day(2))],
        (day(1), paid_invoice),
        (day(3), paid_invoice),
        (day(6), paid_invoice),
    )
    assert collect_daily_series(fact_df, *PAID_COLUMNS) == [
        (0, 0, None),
        (10, 10, 0),
        (0, 10, 10),
        (0, 10, 10),
    ]


def test_invoice_counts_once_per_organization_row_as_of_invoice_date(fact_of):
    sub_cent_invoice = make_invoice(1, "paid", "0.01", rate="0.3")
    fact_df = fact_of(
        [make_organization(1, date(2018, 1, 1)), make_organization(1, day(3))],
        (day(2), sub_cent_invoice),
        (day(3), sub_cent_invoice),
    )
    assert collect_daily_series(fact_df, "daily_paid_amount_usd") == [
        (0,),
        (0,),
        (Decimal("0.01"),),
        (0,),
        (0,),
    ]


def test_totals_are_null_until_first_non_null_daily_amount(fact_of):
    null_amount_invoice = make_invoice(1, "paid", None)
    fact_df = fact_of(
        [make_organization(1, day(1))],
        (day(1), null_amount_invoice),
        (day(2), null_amount_invoice),
    )
    assert collect_daily_series(fact_df, *PAID_COLUMNS) == [
        (None, None, None),
        (None, None, None),
        (0, 0, None),
        (0, 0, 0),
        (0, 0, 0),
    ]


@pytest.mark.parametrize("other_status", ["open", "Paid", None])
def test_invoice_with_other_status_turns_null_daily_amount_into_zero(
    fact_of, other_status
):
    dated_invoices = [
        (day(1), make_invoice(1, "paid", None)),
        (day(1), make_invoice(1, other_status, None)),
    ]
    assert collect_daily_series(
        fact_of([make_organization(1, day(1))], *dated_invoices),
        "daily_paid_amount_usd",
    )[0] == (0,)


def test_alerts_on_sign_change_but_not_on_50_percent_increase_or_on_decrease(
    spark, fact_of, tmp_path
):
    fact_df = fact_of(
        [make_organization(1, day(1))],
        (day(1), make_invoice(1, "paid", "10")),
        (day(2), make_invoice(1, "paid", "5")),
        (day(3), make_invoice(1, "refunded", "9")),
        (day(4), make_invoice(1, "refunded", "18")),
    )
    assert collect_daily_series(fact_df, PREVIOUS_BALANCE, BALANCE, RATIO) == [
        (None, 10, 0),
        (10, 15, Decimal("1.5")),
        (15, 6, Decimal("0.4")),
        (6, -12, 2),
        (-12, -12, 1),
    ]
    assert values(balance_ratio_check(spark, str(tmp_path), PERIOD)) == [(1, day(4), 2)]


def test_discovered_statuses_get_columns_in_sorted_order(spark, tmp_path):
    dated_invoices = [
        (day(1), make_invoice(1, status, "2"))
        for status in ("void", "3ds", "previous_paid", "Void", "a.b", None)
    ]
    source = write_source(
        tmp_path,
        organizations=[make_organization(1, day(1))],
        **make_dated_invoice_tables(*dated_invoices)
    )
    report_df = daily_fact_dynamic_statuses(spark, source, source, PERIOD)
    assert values(report_df, "position", "status", "column_total_usd") == [
        (None, "Void", None),
        (None, "a.b", None),
        (1, "3ds", 2),
        (2, "paid", 0),
        (3, "previous_paid", 2),
        (4, "refunded", 0),
        (5, "void", 2),
    ]
    assert (
        len(set(Warehouse.at(spark, source).model(FACT_MODEL).read().columns))
        == 6 + 3 * 5
    )


def test_find_statuses_has_no_cardinality_limit(spark):
    assert (
        len(find_statuses(spark.range(1001).selectExpr("concat('s', id) AS status")))
        == 1001 + 2
    )


def test_status_columns_rejects_invalid_status_name():
    with pytest.raises(ValueError, match="paid late"):
        status_columns(["paid late"])


def test_month_partitioned_fact_matches_sql_and_has_column_comments(
    spark, messy, tmp_path
):
    fact_df = organizations_daily_build(spark, messy, str(tmp_path), by_month=True)
    assert_matches_named_sql(fact_df, messy, "organizations_daily_build")
    assert any("/month=2024-04-01/" in file for file in fact_df.inputFiles())
    assert all(field.metadata["comment"] for field in fact_df.schema)
    single_day_df = (
        Warehouse.at(spark, str(tmp_path))
        .model(FACT_MODEL)
        .read(Period(date(2024, 3, 9), date(2024, 3, 9)))
    )
    assert values(single_day_df) == values(fact_df.where("dt = '2024-03-09'")) != []
    assert re.search(
        r"PartitionFilters: \[[^]]*>= 2024-03-01", get_final_plan(single_day_df)
    )


def test_dates_are_densified_last_without_nested_loop_join(spark, sample):
    ledger = Ledger(spark, sample)
    plan = get_final_plan(daily_fact(ledger.dimension, ledger.dated, PERIOD))
    plan_after_explode = plan.partition("Generate")[0]
    assert not any(
        operator in plan_after_explode for operator in ("Exchange", "Sort", "Window")
    )
    assert not any(
        operator in plan
        for operator in ("NestedLoop", "CartesianProduct", "EvalPython")
    )


def test_organization_filter_is_pushed_down_to_invoice_scan(spark, configure, messy):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_final_plan(single_organization_fact(spark, messy, organization_id=0))
    scans = [line for line in plan.splitlines() if "/invoices.parquet" in line]
    assert scans and all(
        "EqualTo(organization_id,0)" in scan and "currency" not in scan
        for scan in scans
    )
