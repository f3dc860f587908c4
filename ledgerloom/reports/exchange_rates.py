"""Exchange rates that are wrong, missing, outdated or at odds with the payment."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import round_to_cents, sum_usd, with_amount_usd
from ledgerloom.functions.parsing import matches_fully
from ledgerloom.functions.text import is_one_of
from ledgerloom.functions.times import month_start
from ledgerloom.models.statuses import OUTSTANDING_STATUSES, IS_PAID
from ledgerloom.operators.joins import lookup, skewed_lookup
from ledgerloom.operators.median import lower_median
from ledgerloom.storage.scratch import materialize

# A rate is an outlier beyond this share of the usual rate.
RATE_TOLERANCE = Decimal("0.20")

# A payment doesn't match its invoice beyond this share of the invoiced value.
SETTLEMENT_TOLERANCE = Decimal("0.01")

# Open invoices are revalued only under a well-formed currency code, at the median of at least this many rates.
CURRENCY_CODE_PATTERN = "[A-Z]{3}"
MIN_QUOTES = 5


def find_rate_outliers(dated: DataFrame) -> DataFrame:
    """The invoices whose rate is far from the median of their currency and month, with the USD at stake."""
    rated = dated.where("currency IS NOT NULL AND fx_rate IS NOT NULL").withColumn(
        "month", month_start("dt")
    )
    # Once staged, the medians are known to be few, and the invoices aren't shuffled to meet them.
    usual = materialize(
        lower_median(
            rated.where("fx_rate > 0"), ["currency", "month"], "fx_rate", "usual_rate"
        ),
        "rates",
    )
    error = F.col("fx_rate") - F.col("usual_rate")
    return (
        lookup(rated, usual, "currency", "month", how="inner")
        .where(F.abs(error) > F.col("usual_rate") * RATE_TOLERANCE)
        .withColumn("error_usd", round_to_cents(F.col("amount") * error))
        .select("invoice_id", "currency", "month", "fx_rate", "usual_rate", "error_usd")
    )


def forward_fill_rates(dated: DataFrame) -> DataFrame:
    """The invoices without a rate, valued at the median of their currency's latest day that has one.

    Rates are carried forward over one row per currency and day, and only then joined to the invoices.
    """
    unrated = materialize(
        dated.where("fx_rate IS NULL").select("invoice_id", "currency", "dt", "amount"),
        "unrated",
    )
    rates = lower_median(
        _count_rate_quotes(dated.where("fx_rate > 0")),
        ["currency", "dt"],
        "fx_rate",
        "rate",
        weight="quotes",
    )
    # A day's rate sorts ahead of the row that asks for it.
    so_far = Window.partitionBy("currency").orderBy("dt", F.asc_nulls_last("rate"))
    in_force = (
        rates.withColumn("rated_on", F.col("dt"))
        .unionByName(
            unrated.select("currency", "dt").distinct(), allowMissingColumns=True
        )
        .withColumn("rate_dt", F.max("rated_on").over(so_far))
        .withColumn("filled_rate", F.last("rate", ignorenulls=True).over(so_far))
        .where("rate IS NULL")
    )
    return skewed_lookup(unrated, in_force, "currency", "dt").selectExpr(
        "invoice_id",
        "currency",
        "dt",
        "rate_dt",
        "filled_rate",
        "amount * filled_rate AS amount_usd",
    )


def compute_revaluations(dated: DataFrame, as_of: date) -> DataFrame:
    """What is outstanding in each currency on ``as_of``, in USD as booked and at the currency's latest rate.

    That rate is the median of the last day with enough invoices to outvote a wrong one. A currency without such
    a day, or whose code is not three capitals, has no rate and no gain. ``unrevalued_rows`` counts its invoices,
    and those of the other currencies that lack an amount or a positive rate.
    """
    outstanding = is_one_of("status", OUTSTANDING_STATUSES)
    open_amount = F.when(outstanding & (F.col("fx_rate") > 0), F.col("amount"))
    quotes = _count_rate_quotes(
        dated.where(F.col("dt") <= as_of),
        F.count_if(outstanding).alias("open_rows"),
        F.count(open_amount).alias("valued_rows"),
        round_to_cents(F.sum(open_amount)).alias("amount"),
    )
    sound = quotes.where(
        (F.col("fx_rate") > 0) & matches_fully(F.col("currency"), CURRENCY_CODE_PATTERN)
    )
    busy_days = (
        sound.groupBy("currency", "dt")
        .agg(F.sum("quotes").alias("quotes"))
        .where(f"quotes >= {MIN_QUOTES}")
    )
    latest = sound.join(
        busy_days.groupBy("currency").agg(F.max("dt").alias("dt")), ["currency", "dt"]
    )
    rates = lower_median(latest, ["currency", "dt"], "fx_rate", "rate", weight="quotes")
    return (
        with_amount_usd(quotes.where("open_rows > 0"))
        .groupBy("currency")
        .agg(
            F.sum("open_rows").alias("invoice_rows"),
            F.sum("valued_rows").alias("valued_rows"),
            sum_usd("amount").alias("amount"),
            sum_usd().alias("booked_usd"),
        )
        .join(rates.withColumnRenamed("dt", "rate_dt"), "currency", "left")
        .withColumn("revalued_usd", round_to_cents(F.expr("amount * rate")))
        .withColumn("gain_usd", round_to_cents(F.expr("revalued_usd - booked_usd")))
        .withColumn(
            "unrevalued_rows", F.expr("invoice_rows - IF(rate IS NULL, 0, valued_rows)")
        )
        .drop("valued_rows")
    )


def compute_settlement_gaps(invoices: DataFrame) -> DataFrame:
    """Invoiced against settled USD of the paid invoices, by invoice and payment currency."""
    invoiced = sum_usd(where="comparable")
    settled = sum_usd("payment_usd", where="comparable")
    mismatched = (
        F.abs(F.expr("payment_usd - amount_usd"))
        > F.abs("amount_usd") * SETTLEMENT_TOLERANCE
    )
    return (
        with_amount_usd(invoices.where(IS_PAID))
        .withColumn("payment_usd", F.expr("payment_amount * fx_rate_payment"))
        .withColumn(
            "comparable", F.isnotnull("amount_usd") & F.isnotnull("payment_usd")
        )
        .groupBy("currency", "payment_currency")
        .agg(
            F.count("*").alias("invoice_rows"),
            F.count_if("comparable").alias("compared_rows"),
            invoiced.alias("invoiced_usd"),
            settled.alias("settled_usd"),
            round_to_cents(settled - invoiced).alias("gap_usd"),
            F.count_if(mismatched).alias("mismatched_rows"),
        )
    )


def _count_rate_quotes(dated: DataFrame, *measures: Column) -> DataFrame:
    """How many invoices quote each rate, by currency and day. It is staged, so that they are read only once."""
    return materialize(
        dated.groupBy("currency", "dt", "fx_rate").agg(
            F.count("*").alias("quotes"), *measures
        ),
        "quotes",
    )
