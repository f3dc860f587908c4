"""Test text statistics against a reference implementation and the label model against votes of known accuracy."""

import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.label_model import fit_label_model
from ledgerloom.llm.quality_rules import filter_by_rules, evaluate_quality_rules
from ledgerloom.llm.queries import read_table, rule_verdicts
from ledgerloom.llm.text_statistics import measure
from tests.comparison import values
from tests.llm.made_up import EDGE_CASE_ROWS, documents, junk, generate_prose


def compute_reference_counts(text: str) -> tuple[int, ...]:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    duplicate_line_count = sum(
        line in lines[:index] for index, line in enumerate(lines)
    )
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        duplicate_line_count,
        len(repeated_positions),
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            ["a ", "b ", "é", "#", "\n", "\r", "\x0b", "\x1c", "\x85", "\xa0", "🧾"]
        ),
        max_size=40,
    )
)
def test_counts_match_reference_implementation(parts):
    assert measure("".join(parts))[:5] == compute_reference_counts("".join(parts))


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.9])
    true_labels = np.where(rng.random((40_000, 1)) < 0.6, 1, -1)
    votes = np.where(
        rng.random((40_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((40_000, 5)) < 0.7)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(
        [*model.accuracies, model.good_share], [*accuracies, 0.6], atol=0.02
    )


def test_tolerates_single_failed_rule_but_rejects_junk(spark):
    text_with_repeated_lines = generate_prose(0).replace("\n", "\nOh.\nOh.\n")
    rows = [
        (0, text_with_repeated_lines),
        *((n, generate_prose(n)) for n in range(1, 60)),
        *((n, junk(n)) for n in range(60, 72)),
    ]
    result_df = evaluate_quality_rules(documents(spark, rows))
    assert values(result_df.where("kept"), "doc_id") == [(n,) for n in range(60)]
    assert result_df.where("doc_id >= 60 AND quality >= 0.5").isEmpty()
    assert values(result_df.where("doc_id = 0"), "votes.repeated_lines") == [(-1,)]


def test_single_class_corpus_is_fully_kept_or_fully_rejected(spark):
    assert (
        filter_by_rules(
            documents(spark, [(n, generate_prose(n)) for n in range(200)])
        ).count()
        == 200
    )
    assert filter_by_rules(
        documents(spark, [(n, junk(n)) for n in range(200)])
    ).isEmpty()


def test_handles_edge_case_rows_and_empty_input(spark):
    result_rows = evaluate_quality_rules(
        documents(spark, EDGE_CASE_ROWS, "KEPT", "n_words", "_statistics", "_result")
    ).collect()
    assert Counter((row.doc_id, row.text) for row in result_rows) == Counter(
        EDGE_CASE_ROWS
    )
    for row in result_rows:
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == compute_reference_counts(row.text or "")
        assert row.kept == (not row.base_failed) == (row.n_words >= 50)
        assert row["_statistics"] == row["_result"] == "mine"
    assert evaluate_quality_rules(documents(spark, [])).isEmpty()


def test_sample_verdicts_agree_with_unseen_labels(spark, sample):
    verdicts_df = (
        rule_verdicts(spark, sample)
        .drop("quality")
        .join(read_table(spark, sample, "labels"), "doc_id")
    )
    outcomes = values(verdicts_df.where("n_words >= 50"), "kept", "quality")
    assert np.mean([is_kept == label for is_kept, label in outcomes]) > 0.98
