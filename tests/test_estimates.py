"""Tests that sketch-based estimates stay within their documented error bounds."""

import pytest

from ledgerloom.plain_sql import render_sql_statement
from ledgerloom.reports.queries import (
    approx_amount_quantiles,
    approx_monthly_distinct_counts,
    approx_ratio_quantiles,
)
from tests.comparison import create_duckdb_connection

RANK_ERROR_TOLERANCE = 0.005


def assert_is_quantile(estimate, probability, population: list) -> None:
    count_below = sum(value < estimate for value in population)
    count_at_or_below = sum(value <= estimate for value in population)
    assert min(population) <= estimate <= max(population)
    assert (
        count_below <= (float(probability) + RANK_ERROR_TOLERANCE) * len(population) + 1
    )
    assert (
        count_at_or_below
        >= (float(probability) - RANK_ERROR_TOLERANCE) * len(population) - 1
    )


@pytest.fixture(params=["large_sample", "messy", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts(spark, source):
    result = create_duckdb_connection(source).sql(
        render_sql_statement("exact_distinct_counts")
    )
    exact_counts = {row[:2]: row[2:] for row in result.fetchall()}
    approx_counts = {
        row[:2]: row[2:]
        for row in approx_monthly_distinct_counts(spark, source).collect()
    }
    assert approx_counts.keys() == exact_counts.keys()
    for period, (invoice_rows, *distinct_counts) in approx_counts.items():
        assert invoice_rows == exact_counts[period][0]
        assert distinct_counts == pytest.approx(
            exact_counts[period][1:], rel=0.05, abs=2
        )


def test_amount_quantiles(spark, source):
    result = create_duckdb_connection(source).sql(
        render_sql_statement("values_by_status_and_currency")
    )
    amounts_by_group = {
        (status, currency): amounts for status, currency, amounts in result.fetchall()
    }
    estimates = {group: [] for group in amounts_by_group}
    for row in approx_amount_quantiles(spark, source).orderBy("p").collect():
        assert row.n == len(amounts_by_group[row.status, row.currency])
        assert_is_quantile(
            row.amount_usd, row.p, amounts_by_group[row.status, row.currency]
        )
        estimates[row.status, row.currency].append(row.amount_usd)
    assert all(
        len(quantiles) == 6 and quantiles == sorted(quantiles)
        for quantiles in estimates.values()
    )


def test_ratio_quantiles(spark, source):
    ratios = [
        ratio
        for (ratio,) in create_duckdb_connection(source)
        .sql(render_sql_statement("ratios_of_moves"))
        .fetchall()
    ]
    estimates = approx_ratio_quantiles(spark, source).collect()
    assert [row.n for row in estimates] == [len(ratios)] * 5
    for row in estimates:
        if ratios:
            assert_is_quantile(row.ratio, row.p, ratios)
        else:
            assert row.ratio is None
