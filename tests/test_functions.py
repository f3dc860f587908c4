"""Boundary value tests for the money, parsing and time functions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.money import (
    balance_ratio,
    round_to_cents,
    multiply_by_count,
    sum_usd,
)
from ledgerloom.functions.parsing import to_date, to_integer, to_timestamp
from ledgerloom.functions.text import ascii_lower, ascii_upper
from ledgerloom.functions.times import seconds_between
from ledgerloom.period import HISTORY_START_DATE, Period, today


@pytest.fixture
def evaluate(spark):
    return lambda column: spark.range(1).select(column).first()[0]


def usd(amount: str | None):
    return round_to_cents(F.lit(amount))


@pytest.mark.parametrize(
    ("value", "rounded"),
    [("1.005", "1.01"), ("-2.345", "-2.35"), ("0.00499999", "0.00")],
)
def test_round_to_cents_rounds_half_away_from_zero(evaluate, value, rounded):
    assert evaluate(round_to_cents(F.lit(Decimal(value)))) == Decimal(rounded)


def test_sum_usd_rounds_only_after_aggregation(spark):
    df = spark.sql(
        "VALUES (0.004, 'a'), (0.004, 'a'), (NULL, 'b') AS rows (amount_usd, kind)"
    )
    assert tuple(df.agg(sum_usd(), sum_usd(where="kind = 'b'")).first()) == (
        Decimal("0.01"),
        0,
    )


def test_multiply_by_count_preserves_decimal_precision(evaluate):
    almost_half_a_cent = F.lit("0.00499999").cast("decimal(33,8)")
    assert (
        evaluate(
            round_to_cents(
                multiply_by_count(almost_half_a_cent, F.lit(1).cast("bigint"))
            )
        )
        == 0
    )


@pytest.mark.parametrize(
    ("balance", "previous", "ratio"),
    [
        ("26.75", "10", "2.68"),
        ("-20", "10", "2.00"),
        ("4", "10", "0.40"),
        ("-7", "-7", "1"),
        ("10", "0", "0"),
        ("0", "0", "0"),
        ("10", None, "0"),
        ("15049999999999.99", "10000000000000", "1.50"),
    ],
)
def test_balance_ratio(evaluate, balance, previous, ratio):
    assert evaluate(balance_ratio(usd(balance), usd(previous))) == Decimal(ratio)


def test_to_timestamp_preserves_wall_clock_time_in_dst_gap(evaluate, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    assert evaluate(to_timestamp(F.lit("2024-03-10T02:30:00.678Z"))) == datetime(
        2024, 3, 10, 2, 30, 0, 678000
    )
    assert evaluate(to_timestamp(F.lit("2024-03-10T02:30:00Z"))) == datetime(
        2024, 3, 10, 2, 30
    )


# Synthetic examples of malformed timestamp strings.
@pytest.mark.parametrize(
    "text",
    [
        "",
        "2020-01-02",
        "2020-01-02T03:04:05",
        "2020-01-02t03:04:05z",
        "2020-01-02T03:04:05.6Z",
        "2020-01-02T03:04:05+00:00",
        "2020-01-02T03:04:05Z\n",
        " 2020-01-02T03:04:05Z",
        "2020-02-30T03:04:05Z",
        "2020-01-02T24:00:00Z",
        "2020-01-02T23:59:60Z",
        "0000-01-02T03:04:05Z",
    ],
)
def test_to_timestamp_returns_null_for_malformed_input(evaluate, text):
    assert evaluate(to_timestamp(F.lit(text))) is None


@pytest.mark.parametrize(
    ("text", "number"),
    [
        ("+007", 7),
        (str(-(2**63)), -(2**63)),
        (str(2**63), None),
        ("1.0", None),
        ("1e3", None),
        ("٧", None),
    ],
)
def test_to_integer(evaluate, text, number):
    assert evaluate(to_integer(F.lit(text))) == number


@pytest.mark.parametrize(
    ("text", "day"),
    [("2024-02-29", date(2024, 2, 29)), ("2023-02-29", None), ("2024-2-9", None)],
)
def test_to_date(evaluate, text, day):
    assert evaluate(to_date(F.lit(text))) == day


def test_only_ascii_letters_change_case(evaluate):
    assert evaluate(ascii_lower(F.lit("ÄB"))) == "Äb"
    assert evaluate(ascii_upper(F.lit("äb"))) == "äB"


def test_seconds_between_ignores_dst_transitions(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    timestamps_df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2024-03-10 01:00:00' a, TIMESTAMP_NTZ '2024-03-10 04:00:00.000001' b"
    )
    assert timestamps_df.select(seconds_between("a", "b")).first()[0] == Decimal(
        "10800.000001"
    )


def test_period_ends_today_by_default_and_rejects_end_before_start():
    assert Period() == Period(HISTORY_START_DATE, today())
    with pytest.raises(ValueError, match="before it starts"):
        Period(date(2024, 1, 2), date(2024, 1, 1))
