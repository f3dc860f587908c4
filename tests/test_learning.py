"""Tests that the ML models outperform naive baselines on held-out data and have no data leakage."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pytest

from ledgerloom.learning.queries import (
    balance_anomaly_scores,
    invoice_failure_model,
    organization_balance_forecast,
    organization_segments,
)
from ledgerloom.plain_sql import render_sql_statement
from tests.comparison import (
    assert_matches_named_sql,
    assert_same_rows,
    create_duckdb_connection,
    values,
)
from tests.made_up import (
    make_invoice,
    generate_messy_tables,
    make_dated_invoice_tables,
    make_organization,
    write_source,
)


def write_source_with_later_invoices_changed(
    directory, start_date: date, get_overrides
) -> str:
    """Write the messy tables, applying ``get_overrides`` to invoices dated on or after ``start_date``."""
    tables = generate_messy_tables(seed=1)
    dated_mappings = (row for row in tables["map_invoice_dates"] if row["random_date"])
    later_parent_ids = {
        row["parent_invoice_id"]
        for row in dated_mappings
        if row["random_date"] >= start_date
    }
    invoices = [
        (
            row | get_overrides(row)
            if row["parent_invoice_id"] in later_parent_ids
            else row
        )
        for row in tables["invoices"]
    ]
    return write_source(directory, **tables | {"invoices": invoices})


def test_every_held_out_attempt_gets_a_failure_probability(spark, source):
    scored_df = invoice_failure_model(spark, source)
    assert_matches_named_sql(
        scored_df.drop("failure_probability"), source, "scored_attempts"
    )
    assert all(
        0 < probability < 1
        for (probability,) in values(scored_df, "failure_probability")
    )


def test_failure_model_outperforms_base_rate_on_log_loss(spark, large_sample):
    connection = create_duckdb_connection(
        large_sample, scored=invoice_failure_model(spark, large_sample)
    )
    ((model_loss, baseline_loss),) = connection.sql(
        f"""SELECT avg(-ln(if(failed, failure_probability, 1 - failure_probability))),
                   avg(-ln(if(failed, share, 1 - share)))
            FROM scored, ({render_sql_statement("training_failure_share")})"""
    ).fetchall()
    assert model_loss <= 0.95 * baseline_loss


def test_rarest_of_300_categories_affects_failure_probability(spark, tmp_path):
    def make_attempts(
        day: date, invoice_type: str, status: str, amounts: list[str]
    ) -> list[tuple]:
        return [
            (
                day,
                make_invoice(
                    None,
                    status,
                    amount,
                    type=invoice_type,
                    invoice_id=len(invoice_type),
                ),
            )
            for amount in amounts
        ]

    training_date = date(2023, 6, 1)
    scoring_date = date(2024, 2, 1)
    dated_invoices = [
        row
        for n in range(299)
        for row in make_attempts(
            training_date, f"common {n}", "paid", ["100", "1000", "9999"] * 9
        )
    ]
    dated_invoices += make_attempts(
        training_date, "rare", "failed", ["1000"] * 20
    ) + make_attempts(training_date, "common 0", "failed", ["1000"] * 400)
    dated_invoices += make_attempts(
        scoring_date, "rare", "paid", ["1000"]
    ) + make_attempts(scoring_date, "unseen", "paid", ["1000"])
    scored_df = invoice_failure_model(
        spark, write_source(tmp_path, **make_dated_invoice_tables(*dated_invoices))
    )
    (_, rare_probability), (_, unseen_probability) = values(
        scored_df, "invoice_id", "failure_probability"
    )
    assert rare_probability > 3 * unseen_probability


def test_held_out_outcomes_do_not_leak_into_failure_probabilities(
    spark, messy, tmp_path
):
    def flip_outcome(row: dict) -> dict:
        flipped_status = {"paid": "failed", "failed": "paid"}.get(row["status"])
        null_payment_fields = dict.fromkeys(
            ["transaction_id", "payment_currency", "payment_amount", "fx_rate_payment"]
        )
        return {"status": flipped_status, **null_payment_fields}

    modified_source = write_source_with_later_invoices_changed(
        tmp_path, date(2024, 1, 1), flip_outcome
    )
    assert_same_rows(
        *(
            invoice_failure_model(spark, source).drop("failed").toArrow()
            for source in (messy, modified_source)
        )
    )


def test_forecast_output_includes_actual_balances(spark, source):
    forecast_df = organization_balance_forecast(spark, source).where(
        "forecast_balance_usd IS NOT NULL"
    )
    assert_matches_named_sql(
        forecast_df.drop("forecast_balance_usd"), source, "balances_around_forecast"
    )


def test_forecast_outperforms_no_change_baseline(spark, large_sample):
    model_mae, baseline_mae = (
        organization_balance_forecast(spark, large_sample)
        .selectExpr(
            "avg(abs(forecast_balance_usd - actual_balance_usd))",
            "avg(abs(cutoff_balance_usd - actual_balance_usd))",
        )
        .first()
    )
    assert model_mae <= 0.85 * float(baseline_mae)


def test_forecast_is_robust_to_single_outlier_payment(spark, tmp_path):
    created_dates = {
        organization_id: date(2023, 11, 1) + timedelta(3 * organization_id)
        for organization_id in range(45)
    }
    dated_invoices = [
        (day + timedelta(age_days), make_invoice(organization_id, "paid", "100"))
        for organization_id, day in created_dates.items()
        for age_days in range(90)
    ]
    dated_invoices.append((created_dates[44], make_invoice(44, "paid", "50000000")))
    source = write_source(
        tmp_path,
        organizations=[make_organization(*row) for row in created_dates.items()],
        **make_dated_invoice_tables(*dated_invoices),
    )
    outlier_row = (
        organization_balance_forecast(spark, source)
        .where("organization_id = 44")
        .first()
    )
    assert outlier_row.forecast_balance_usd == pytest.approx(
        float(outlier_row.actual_balance_usd), abs=500
    )


def test_invoices_after_cutoff_do_not_leak_into_forecast(spark, messy, tmp_path):
    modified_source = write_source_with_later_invoices_changed(
        tmp_path, date(2024, 4, 1), lambda row: make_invoice(0, "refunded", "777")
    )
    forecast_dfs = (
        organization_balance_forecast(spark, source)
        for source in (messy, modified_source)
    )
    assert_same_rows(
        *(
            forecast_df.drop("actual_balance_usd").toArrow()
            for forecast_df in forecast_dfs
        )
    )


def test_every_organization_gets_features_and_a_segment(spark, source):
    segments_df = organization_segments(spark, source).where("segment BETWEEN 0 AND 4")
    assert_matches_named_sql(
        segments_df.drop("segment"), source, "organization_behaviour"
    )


def test_segmentation_cost_is_close_to_best_of_many_kmeans_runs(spark, large_sample):
    segments_pdf = organization_segments(spark, large_sample).toPandas()
    paid_usd = segments_pdf.paid_usd.astype(float).clip(lower=0)
    features = np.column_stack(
        [
            np.log10(segments_pdf.invoice_rows),
            np.log10(1 + paid_usd),
            segments_pdf.failed_share,
            segments_pdf.refunded_share,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    def compute_centroids(labels: np.ndarray) -> np.ndarray:
        return np.array(
            [features[labels == label].mean(axis=0) for label in np.unique(labels)]
        )

    def compute_reference_kmeans_cost(seed: int) -> float:
        centroids = np.random.default_rng(seed).choice(features, 5, replace=False)
        for _ in range(60):
            centroids = compute_centroids(
                compute_squared_distances(centroids).argmin(axis=1)
            )
        return compute_squared_distances(centroids).min(axis=1).sum()

    segments = segments_pdf.segment.to_numpy()
    assert set(segments) == set(range(5))
    assert (
        compute_squared_distances(compute_centroids(segments)).argmin(axis=1)
        == segments
    ).mean() >= 0.95
    assert ((features - compute_centroids(segments)[segments]) ** 2).sum() <= 1.3 * min(
        map(compute_reference_kmeans_cost, range(30))
    )


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_few_distinct_feature_vectors_each_get_their_own_segment(
    spark, tmp_path, kinds
):
    invoice_counts = [1] * 200 + list(range(1, kinds + 1))
    invoices = [
        make_invoice(organization_id, "open", "1")
        for organization_id, count in enumerate(invoice_counts)
        for _ in range(count)
    ]
    segments_df = organization_segments(
        spark, write_source(tmp_path, invoices=invoices)
    )
    assert set(values(segments_df, "invoice_rows", "segment")) == {
        (count, count - 1) for count in invoice_counts
    }


def test_every_balance_change_gets_an_anomaly_score(spark, source):
    scored_df = balance_anomaly_scores(spark, source).where(
        "NOT isnan(score) AND score IS NOT NULL"
    )
    assert_matches_named_sql(
        scored_df.drop("expected_move_usd", "score", "is_anomaly"),
        source,
        "balance_moves",
    )


def test_anomaly_score_is_relative_to_organization_size(spark, tmp_path):
    rng, created_date = Random(0), date(2024, 1, 1)
    typical_amounts = {
        organization_id: 10 if organization_id < 20 else 10_000
        for organization_id in range(40)
    }
    dated_invoices = [
        (
            created_date + timedelta(age_days),
            make_invoice(
                organization_id, "paid", f"{amount * rng.uniform(0.5, 2):.2f}"
            ),
        )
        for organization_id, amount in typical_amounts.items()
        for age_days in range(30)
    ]
    anomaly_date = created_date + timedelta(29)
    dated_invoices.append((anomaly_date, make_invoice(0, "refunded", "10000")))
    source = write_source(
        tmp_path,
        organizations=[make_organization(n, created_date) for n in typical_amounts],
        **make_dated_invoice_tables(*dated_invoices),
    )
    anomalies = values(
        balance_anomaly_scores(spark, source).where("is_anomaly"),
        "score",
        "organization_id",
        "dt",
    )
    assert anomalies[-1][1:] == (0, anomaly_date)
    assert len(anomalies) < 0.01 * len(dated_invoices)
