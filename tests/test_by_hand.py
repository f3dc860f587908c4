"""Test reports and audits on small inputs that cover boundary values, against hand-computed results."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from ledgerloom.catalog import queries
from ledgerloom.period import TODAY_ENV_VAR
from tests.comparison import values
from tests.made_up import (
    FEED_START,
    make_invoice,
    make_dated_invoice_tables,
    make_organization,
    update,
    write_source,
)

JAN1, JAN30, JAN31, FEB1, FEB2, FEB3 = (
    date(2024, 1, 1) + timedelta(days) for days in (0, 29, 30, 31, 32, 33)
)
APR30 = date(2024, 4, 30)

# Organization 1 has daily balances of 100, 100, 200, -50, -50 from 30 January; organization 2 has 300 from 1 February.
SMALL_LEDGER = {
    "organizations": [
        make_organization(
            1,
            JAN30,
            legal_entity_country_code=10,
            first_payment_date=FEB1,
            last_payment_date=FEB2,
        ),
        make_organization(
            2,
            FEB1,
            legal_entity_country_code=20,
            first_payment_date=JAN31,
            last_payment_date=JAN30,
        ),
    ],
    **make_dated_invoice_tables(
        (JAN30, make_invoice(1, "paid", "100", invoice_id=1, currency="USD")),
        (
            FEB1,
            make_invoice(
                1, "paid", "50", invoice_id=3, currency="USD", transaction_id=9
            ),
        ),
        (FEB1, make_invoice(1, "paid", "25", "2", invoice_id=2, currency="EUR")),
        (FEB1, make_invoice(2, "paid", "300", invoice_id=4, transaction_id=9)),
        (FEB2, make_invoice(1, "refunded", "125", "2", invoice_id=5, currency="EUR")),
    ),
}

SMALL_LEDGER_EXPECTED = {
    "latest_organization_position": [
        (1, JAN30, -50, 200, FEB1, 2, FEB2),
        (2, FEB1, 300, 300, FEB1, 0, FEB1),
    ],
    "monthly_organization_statement": [
        (1, JAN1, 2, 0, 100, 0, 100),
        (1, FEB1, 3, 100, 100, 250, -50),
        (2, FEB1, 3, 0, 300, 0, 300),
    ],
    "balance_intervals": [
        (1, JAN30, JAN31, 100),
        (1, FEB1, FEB1, 200),
        (1, FEB2, FEB3, -50),
        (2, FEB1, FEB3, 300),
    ],
    "single_organization_daily": [
        (1, JAN30, 100, 0, 100, None, 0),
        (1, JAN31, 0, 0, 100, 100, 1),
        (1, FEB1, 100, 0, 200, 100, 2),
        (1, FEB2, 0, 250, -50, 200, 0.25),
        (1, FEB3, 0, 0, -50, -50, 1),
    ],
    "stored_model_check_failures": [
        ("check_daily_ratio_above_50pct", 1, FEB1, None, 2),
        ("first_payment_after_creation", 2, JAN31, None, None),
    ],
    "first_payment_check_failures": [(2, JAN31, datetime(2024, 2, 1, 8, 30), 1)],
    "earliest_creation_per_parent": [
        (day.toordinal(), datetime(2024, 1, 30, 8, 30)) for day in (JAN30, FEB1, FEB2)
    ],
    "core_load_status_discovery": [
        ("paid", "daily_paid_amount_usd", 500, 1),
        ("paid", "total_paid_amount_usd", 2 * 100 + 3 * 200 + 3 * 300, 1),
        ("paid", "total_previous_paid_amount_usd", 2 * 100 + 2 * 200 + 2 * 300, 1),
        ("refunded", "daily_refunded_amount_usd", 250, 1),
        ("refunded", "total_previous_refunded_amount_usd", 250, 1),
        ("refunded", "total_refunded_amount_usd", 2 * 250, 1),
    ],
    "refund_balance_lookup": [(5, 1, FEB2, 250, 200, True)],
    "balance_ratio_check_since": [(1, FEB1, 200, 100, 2)],
    "balance_swing_alerts": [
        (1, FEB1, 200, 100, "growth"),
        (1, FEB2, -50, 200, "sign_change"),
    ],
    "alert_invoice_drilldown": [
        (1, FEB1, 2, 1, 2, "paid", 50),
        (1, FEB1, 2, 2, 3, "paid", 50),
    ],
    "alert_threshold_sweep": [
        (Decimal(threshold), 1, 1, 1) for threshold in ("1.1", "1.25", "1.5")
    ]
    + [(threshold, 0, 0, 0) for threshold in (2, 3, 5, 10)],
    "top_organizations_by_month": [
        (JAN1, 1, 1, 100, 1, 1),
        (FEB1, 1, 2, 300, 0.75, 0.75),
        (FEB1, 2, 1, 100, 0.25, 1),
    ],
    "cohort_paid_curve": [
        (JAN1, 0, 1, 1, 100, 100),
        (JAN1, 1, 1, 1, 100, 200),
        (FEB1, 0, 1, 1, 300, 300),
    ],
    "country_month_rollup": [
        ("country", 10, None, 4, 1, 200, 250),
        ("country", 20, None, 1, 1, 300, 0),
        ("country_month", 10, JAN1, 1, 1, 100, 0),
        ("country_month", 10, FEB1, 3, 1, 100, 250),
        ("country_month", 20, FEB1, 1, 1, 300, 0),
        ("month", None, JAN1, 1, 1, 100, 0),
        ("month", None, FEB1, 4, 2, 400, 250),
        ("total", None, None, 5, 2, 500, 250),
    ],
    "organization_dimension_enriched": [
        (1, JAN30, 2, 4, 3, 200, 250, "EUR"),
        (2, FEB1, -1, 1, 1, 300, 0, None),
    ],
    "parent_invoice_summary": [
        (JAN30.toordinal(), JAN30, 1, 1, 0, "paid", 100, 100, True),
        (FEB1.toordinal(), FEB1, 3, 2, 1, "paid", 400, 400, True),
        (FEB2.toordinal(), FEB2, 1, 1, 0, "refunded", 250, 0, False),
    ],
    "organization_billing_groups": [(1, 1, 2, 500), (2, 1, 2, 500)],
    "payment_date_mismatches": [(2, "last_before_first", JAN31, JAN30, 1)],
    "transaction_conflicts": [(9, 2, 2, "organization_id")],
    "frozen_mapping_drift": [(JAN30.toordinal(), "out_of_range", JAN30, JAN30, 1)],
    "invoice_coverage_reconciliation": [
        ("counted", "paid", 4, 0, 500),
        ("counted", "refunded", 1, 0, 250),
    ],
}


@pytest.fixture
def result_of(spark, tmp_path):
    def run_query(query_name: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        return values(
            queries()[query_name](spark, write_source(tmp_path / query_name, **tables)),
            *columns,
        )

    return run_query


def check_runs(*failure_counts: int | None) -> list[dict]:
    """Build one daily run result for check "a" per failure count, starting at ``FEED_START``."""
    return [
        {
            "result_id": day,
            "dag_id": "nightly",
            "task_id": "test.x",
            "started_at": FEED_START + timedelta(day),
            "document": json.dumps(
                {"results": [{"unique_id": "a", "failures": count}]}
            ),
        }
        for day, count in enumerate(failure_counts)
    ]


@pytest.mark.parametrize("name", SMALL_LEDGER_EXPECTED)
def test_query_matches_expected_rows_on_small_ledger(result_of, monkeypatch, name):
    monkeypatch.setenv(TODAY_ENV_VAR, str(FEB3))
    assert result_of(name, **SMALL_LEDGER) == SMALL_LEDGER_EXPECTED[name]


def test_company_totals_count_existing_organizations_and_negative_balances(result_of):
    totals = {
        day: metrics
        for day, *metrics in result_of("company_daily_totals", **SMALL_LEDGER)
    }
    assert [totals[day] for day in (JAN1, JAN31, FEB2)] == [
        [0] * 5,
        [1, 0, 0, 0, 100],
        [2, 1, 0, 250, 250],
    ]


def test_trailing_windows_include_payment_for_7_and_30_days(result_of):
    tables = {
        "organizations": [make_organization(1, JAN1)],
        **make_dated_invoice_tables((JAN1, make_invoice(1, "paid", "5"))),
    }
    totals = result_of(
        "trailing_window_totals", "dt", "paid_7d_usd", "paid_30d_usd", **tables
    )
    assert [totals[days][1:] for days in (0, 6, 7, 29, 30)] == [
        (5, 5),
        (5, 5),
        (0, 5),
        (0, 5),
        (0, 0),
    ]


def test_alert_episodes_split_when_gap_exceeds_seven_days(result_of):
    amounts = {0: "1", 1: "1", 8: "4", 16: "6"}
    tables = make_dated_invoice_tables(
        *(
            (JAN1 + timedelta(day), make_invoice(1, "paid", amount))
            for day, amount in amounts.items()
        )
    )
    episodes = result_of(
        "alert_episodes", organizations=[make_organization(1, JAN1)], **tables
    )
    assert [episode[3:] for episode in episodes] == [(2, 3, 1, 6), (1, 2, 6, 12)]


def test_ageing_bucket_upper_bounds_are_inclusive(result_of):
    ages = (0, 30, 31, 60, 61, 90, 91, -1)
    tables = make_dated_invoice_tables(
        *(
            (APR30 - timedelta(age), make_invoice(None, "open", str(2**n)))
            for n, age in enumerate(ages)
        )
    )
    assert result_of("outstanding_invoice_ageing", **tables) == [
        (None, 7, 91, 1 + 2, 4 + 8, 16 + 32, 64)
    ]


def test_top_ten_ranking_breaks_ties_by_smallest_id(result_of):
    tables = make_dated_invoice_tables(
        *((JAN1, make_invoice(key, "paid", "1")) for key in range(5, -7, -1))
    )
    ranks = result_of(
        "top_organizations_by_month", "position", "organization_id", **tables
    )
    assert ranks == list(enumerate(range(-6, 4), start=1))


def test_fx_rate_is_outlier_only_above_20_percent_deviation(result_of):
    rates = ("0.799999", "0.8", "1", "1.1", "1.2", "1.200001")
    tables = make_dated_invoice_tables(
        *(
            (JAN1, make_invoice(1, "paid", "100", rate, currency="EUR"))
            for rate in rates
        )
    )
    outliers = result_of(
        "fx_rate_outliers", "fx_rate", "usual_rate", "error_usd", **tables
    )
    assert outliers == [(Decimal("0.799999"), 1, -20), (Decimal("1.200001"), 1, 20)]


def test_missing_fx_rate_is_forward_filled_with_daily_lower_median(result_of):
    invoice_without_rate = make_invoice(1, "paid", "10", currency="EUR") | {
        "fx_rate": None
    }
    invoices_with_rates = [
        (JAN31, invoice_without_rate | {"fx_rate": Decimal(rate)}) for rate in (0, 2, 3)
    ]
    tables = make_dated_invoice_tables(
        *invoices_with_rates,
        *((day, invoice_without_rate) for day in (JAN30, JAN31, FEB3)),
    )
    filled_rows = result_of(
        "missing_fx_rate_fill", "dt", "rate_dt", "amount_usd", **tables
    )
    assert filled_rows == [(JAN30, None, None), (JAN31, JAN31, 20), (FEB3, JAN31, 20)]


def test_payment_is_mismatched_only_above_1_percent_tolerance(result_of):
    amounts = (Decimal("99"), Decimal("101"), Decimal("101.01"), None)
    invoices = [
        make_invoice(
            1, "paid", "100", payment_amount=amount, fx_rate_payment=Decimal(1)
        )
        for amount in amounts
    ]
    assert result_of("fx_settlement_gaps", invoices=invoices) == [
        (None, None, 4, 3, 300, Decimal("301.01"), Decimal("1.01"), 1)
    ]


def test_revaluation_ignores_sparse_rates_and_invalid_currencies(result_of):
    def make_invoices(
        day: date, status: str, currency: str | None, *rates: str
    ) -> list[tuple]:
        return [
            (day, make_invoice(1, status, "100", rate, currency=currency))
            for rate in rates
        ]

    tables = make_dated_invoice_tables(
        *make_invoices(JAN1, "open", "EUR", "1"),
        *make_invoices(JAN1, "pending", "EUR", "0"),
        *make_invoices(FEB1, "paid", "EUR", "1.1", "1.2", "1.25", "1.3", "90"),
        *make_invoices(FEB2, "paid", "EUR", "0.01"),
        *make_invoices(JAN1, "open", "EUR ", "0.1"),
        *make_invoices(FEB1, "paid", "EUR ", *["1"] * 5),
        *make_invoices(FEB1, "open", "CHF", *["2"] * 4),
        *make_invoices(FEB1, "processing", None, *["3"] * 5),
    )
    columns = (
        "currency",
        "invoice_rows",
        "booked_usd",
        "rate_dt",
        "gain_usd",
        "unrevalued_rows",
    )
    assert result_of("open_invoice_revaluation", *columns, **tables) == [
        (None, 5, 1500, None, None, 5),
        ("CHF", 4, 800, None, None, 4),
        ("EUR", 2, 100, FEB1, 25, 1),
        ("EUR ", 1, 10, None, None, 1),
    ]


def test_failure_rates_ignore_case_and_padding(result_of):
    attempts = [
        ("failed", "Card "),
        ("paid", "card"),
        ("paid", "CARD"),
        ("paid", " card"),
        ("open", "card"),
    ]
    invoices = [
        make_invoice(1, status, "7", payment_method=method, currency="usd")
        for status, method in attempts
    ]
    assert result_of("payment_failure_rates", invoices=invoices) == [
        ("card", "USD", 4, 1, 0.25, 7)
    ]


def test_duplicate_invoices_and_organizations_overstate_balance(result_of):
    duplicate_invoice = make_invoice(1, "paid", "10", invoice_id=1)
    unique_invoice = make_invoice(1, "paid", "10", invoice_id=2)
    tables = make_dated_invoice_tables(
        (JAN1, duplicate_invoice),
        (JAN1, duplicate_invoice),
        (JAN1, unique_invoice),
        (FEB1, make_invoice(1, "refunded", "1")),
    )
    organizations = [
        make_organization(1, JAN1),
        make_organization(1, FEB1),
        make_organization(2, JAN1),
    ]
    assert result_of(
        "balance_overstatement", organizations=organizations, **tables
    ) == [(1, 28, 19, 9)]
    assert result_of("repeated_invoice_audit", **tables) == [(1, 2, 1, "")]
    assert result_of(
        "unique_combination_failures", "row_count", "invoice_ids", **tables
    ) == [(3, 2)]


def test_null_keys_fail_only_not_null_check(result_of):
    tables = {
        "organizations": [
            make_organization(key, day)
            for key, day in ((None, JAN1), (None, JAN1), (1, JAN1), (1, FEB1))
        ],
        "invoices": [
            make_invoice(1, "paid", "1", invoice_id=key) for key in (7, 7, 7, 8)
        ],
        "map_invoice_dates": [{"parent_invoice_id": key} for key in (None, 1)],
    }
    assert result_of("key_check_failures", **tables) == [
        ("invoices", "unique", 7, 3),
        ("map_invoice_dates", "not_null", None, 1),
        ("organizations", "not_null", None, 2),
        ("organizations", "unique", 1, 2),
    ]


def test_type_validation_handles_boundary_values(result_of):
    columns = (
        "organization_id",
        "count_total_contracts_active",
        "first_payment_date",
        "created_date",
    )
    # The last row is intentionally invalid.
    raw_rows = [
        (f" {2**63 - 1} ", "+007", " 2024-02-29", "2024-02-29T23:59:59.999Z"),
        (str(-(2**63)), "  ", "", None),
        (str(2**63), "1.0", "2023-02-29", "2024-02-29T23:59:59Z "),
    ]
    rows = [
        {"row_id": row_id, **dict(zip(columns, row))}
        for row_id, row in enumerate(raw_rows)
    ]
    expected = zip(
        [2] * 4, columns, ("integer", "integer", "date", "timestamp"), raw_rows[2]
    )
    assert result_of("declared_type_violations", organizations_text=rows) == sorted(
        expected
    )


def test_column_profile_treats_empty_string_as_non_null_and_counts_code_points(
    result_of,
):
    type_amount_pairs = (("", "-1.25"), ("", "3"), ("🧾🧾", "3"), (None, "3"))
    invoices = [
        make_invoice(1, "paid", amount, type=invoice_type)
        for invoice_type, amount in type_amount_pairs
    ]
    profiles = {
        column: stats
        for column, *stats in result_of("invoice_column_profile", invoices=invoices)
    }
    assert len(profiles) == 13
    assert profiles["type"] == [4, 1, 2, 2, None, None, 2]
    assert profiles["amount"] == [4, 0, 2, 3, -1.25, 3, None]
    assert profiles["currency"] == [4, 4, 0, 0, None, None, None]


def test_paid_to_refunded_update_restates_balance_by_twice_the_amount(result_of):
    refund_update = update(
        1, timedelta(0), SMALL_LEDGER["invoices"][0] | {"status": "refunded"}
    )
    restatements = result_of(
        "balance_restatement", invoice_updates=[refund_update], **SMALL_LEDGER
    )
    assert restatements == [(1, JAN30, 100, -100, -200, -200)]


def test_run_without_failure_count_neither_opens_nor_closes_incident(result_of):
    runs = check_runs(0, 3, None, 5, 0, 1)
    one_day = timedelta(1)
    assert result_of("check_incidents", run_results=runs) == [
        ("nightly", "a", 1, 1, FEED_START + 5 * one_day, None),
        ("nightly", "a", 2, 5, FEED_START + one_day, FEED_START + 4 * one_day),
    ]
    weekly_history = result_of(
        "check_failure_history",
        "week",
        "runs",
        "failed_runs",
        "broken_runs",
        run_results=runs,
    )
    assert weekly_history == [(date(2024, 3, 4), 2, 1, 0), (date(2024, 3, 11), 4, 2, 1)]


def test_unreported_checks_are_classified_by_reason(result_of):
    runs = check_runs(None, 4, -1, 0, 0, 0, 0)
    # These documents are intentionally malformed.
    for run, document in zip(runs[3:], ("", '{"results": {}}', '{"results": ["a"]}')):
        run["document"] = document
    nodes = [
        {"unique_id": "a", "depends_on": ["model.x"]},
        {"unique_id": "b", "depends_on": ["model.x", None]},
    ]
    actual = result_of(
        "unreported_checks",
        "result_id",
        "reason",
        "last_failures",
        run_results=runs,
        check_nodes=nodes,
    )
    assert actual[:3] == [
        (0, "no_count", None),
        (2, "no_count", 4),
        (3, "no_document", 4),
    ]
    assert actual[3:] == [(4, "unreadable", 4), (5, "absent", 4)]
