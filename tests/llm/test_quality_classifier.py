"""Test the CRF against brute-force enumeration and the quality classifier against held-out labels."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import crf, line_features
from ledgerloom.llm.crf import forward_backward
from ledgerloom.llm.line_features import extract_line_features
from ledgerloom.llm.quality_classifier import (
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from ledgerloom.llm.queries import quality_scores, read_table
from tests.comparison import values
from tests.llm.made_up import EDGE_CASE_ROWS, documents, junk, generate_prose


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [(n, generate_prose(n) if n < 180 else junk(n)) for n in range(100, 220)]
        + EDGE_CASE_ROWS,
        "label",
        "id",
    )
    quality = F.expr(
        "CASE WHEN doc_id > 5 THEN int(doc_id < 180) WHEN doc_id = 1 THEN 7 END"
    )
    return train_quality_model(
        docs_df, docs_df.select("doc_id", quality.alias("quality"))
    )


@pytest.mark.parametrize("long_chain", [0, 3, crf.LONG_CHAIN])
def test_forward_backward_matches_brute_force(monkeypatch, long_chain):
    monkeypatch.setattr(crf, "LONG_CHAIN", long_chain)
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 5, 2, 8, 7])
    emissions = rng.normal(size=lengths.sum()) * 2
    transitions = rng.normal(size=(2, 2))
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0
    for chain in np.split(emissions, lengths.cumsum()[:-1]):
        label_sequences = np.array(list(product((0, 1), repeat=len(chain))))
        weights = np.exp(
            label_sequences @ chain
            + transitions[label_sequences[:, :-1], label_sequences[:, 1:]].sum(axis=1)
        )
        marginals += list(weights @ label_sequences / weights.sum())
        log_partition += np.log(weights.sum())
        for labels, weight in zip(label_sequences, weights):
            np.add.at(
                transition_counts, (labels[:-1], labels[1:]), weight / weights.sum()
            )
    for actual, expected in zip(
        forward_backward(emissions, transitions, lengths),
        (marginals, transition_counts, log_partition),
    ):
        np.testing.assert_allclose(actual, expected)


def test_forward_backward_is_stable_on_long_chain_with_extreme_emissions():
    labels = np.random.default_rng(0).random(1_000_000) < 0.5
    marginals, transition_counts, _ = forward_backward(
        np.where(labels, 900.0, -900.0), 5 * np.eye(2), np.array([len(labels)])
    )
    np.testing.assert_allclose(marginals, labels, atol=1e-12)
    assert transition_counts[0, 1] == pytest.approx(np.sum(labels[1:] > labels[:-1]))


def test_batched_line_weighting_matches_context_matrix_product(monkeypatch):
    texts = [generate_prose(1), "", "same\nother\nsame\nsame\n", junk(2), "same"]
    context_matrix = extract_line_features(texts).in_context()
    weights = np.random.default_rng(0).normal(size=context_matrix.shape[1])
    monkeypatch.setattr(line_features, "_LINES_AT_ONCE", 3)
    np.testing.assert_allclose(
        extract_line_features(texts).weighted(weights), context_matrix @ weights
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    prose_lines = generate_prose(1).split("\n")
    junk_lines = junk(2).split("\n")
    (row,) = score_quality(
        documents(spark, [(1, "\n".join(prose_lines + junk_lines))]), model
    ).collect()
    assert [score > 0.5 for score in row.line_scores] == [True] * len(prose_lines) + [
        False
    ] * len(junk_lines)
    assert row.score == pytest.approx(
        np.average(
            row.line_scores,
            weights=[len(line) + 1 for line in prose_lines + junk_lines],
        )
    )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (9, junk(9))], "score", "predicted")
    scored_rows = score_quality(docs_df, model).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    assert [len(row.line_scores) for row in scored_rows[:-1]] == [
        (text or "").count("\n") + 1 for _, text in EDGE_CASE_ROWS
    ]
    assert (
        scored_rows[0].score == scored_rows[1].score
        and scored_rows[5].predicted
        and not scored_rows[-1].predicted
    )
    filtered_rows = filter_by_quality(docs_df, model).collect()
    assert [(row.text, row.score) for row in filtered_rows] == [
        (row.text, "mine") for row in scored_rows if row.predicted
    ]
    assert score_quality(documents(spark, []), model).isEmpty()


def test_model_trained_without_labels_rejects_nothing(spark):
    docs_df = documents(spark, [(1, junk(1))])
    untrained_model = train_quality_model(
        docs_df, docs_df.selectExpr("doc_id", "1 AS quality").limit(0)
    )
    assert values(score_quality(docs_df, untrained_model), "score", "predicted") == [
        (pytest.approx(0.5), 1)
    ]


def test_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    labels_df = read_table(spark, sample, "labels")
    scores_df = quality_scores(spark, sample)
    outcomes = values(
        scores_df.where("held_out").join(labels_df, "doc_id"), "predicted", "quality"
    )
    assert np.mean([predicted == label for predicted, label in outcomes]) > 0.97

    flipped_quality = F.expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_table(spark, sample, "documents").select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    np.testing.assert_allclose(
        values(quality_scores(spark, str(tmp_path))), values(scores_df)
    )
