"""Tests for PPM code lengths against a reference implementation, and for predictions against held-out labels."""

from collections import Counter, defaultdict
from math import log2

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.llm.language_id import identify_languages, train_language_model
from ledgerloom.llm.ppm import ContextTree, extract_ngrams, text_code_lengths
from ledgerloom.llm.queries import predicted_languages, read_table
from tests.comparison import values
from tests.llm.made_up import EDGE_CASE_ROWS, documents, generate_prose

TEXTS_STRATEGY = st.lists(st.text("abc é🧾\0", max_size=30), min_size=1, max_size=4)


def compute_reference_bits(training_texts: list[str], text: str, order: int) -> float:
    def get_context_byte_pairs(document: str):
        data = b"\xff" * order + document.encode()
        return [
            ([data[i - n : i] for n in range(order, -1, -1)], data[i])
            for i in range(order, len(data))
        ]

    counts_by_context = defaultdict(Counter)
    bits = 0.0
    for contexts, byte in (
        pair for document in training_texts for pair in get_context_byte_pairs(document)
    ):
        for context in contexts:
            counts_by_context[context][byte] += 1
    for contexts, byte in get_context_byte_pairs(text):
        excluded = set()
        for byte_counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits -= log2((byte_counts[byte] or len(byte_counts)) / total)
            if byte_counts[byte]:
                break
            excluded |= byte_counts.keys()
        else:
            bits += log2(256 - len(excluded))
    return bits


@settings(max_examples=200)
@given(TEXTS_STRATEGY, TEXTS_STRATEGY, st.integers(0, 6))
def test_code_lengths_match_reference(training_texts, texts, order):
    tree = ContextTree.of(
        *np.unique(
            extract_ngrams(pa.array(training_texts), order)[0], return_counts=True
        ),
        order
    )
    bits = text_code_lengths(pa.array(texts), [tree], order)[:, 0]
    np.testing.assert_allclose(
        bits, [compute_reference_bits(training_texts, text, order) for text in texts]
    )


def test_handles_edge_cases_ties_and_empty_input(spark):
    training_rows = [
        (1, generate_prose(1), "xx"),
        (2, generate_prose(1), "xy"),
        (3, "日本語の文", "ja"),
        (4, None, "zz"),
        (5, "größe", None),
    ]
    model = train_language_model(documents(spark, training_rows * 2, "lot", "bytes"))
    assert model.languages == ["ja", "xx", "xy"]
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS[:3], (8, "12 + 34 = 🧾"), *EDGE_CASE_ROWS[5:10], (9, "日本")],
        "score",
        "lang_pred",
    )
    predictions = [
        (row.lang_pred, round(row.score, 3))
        for row in identify_languages(docs, model).collect()
    ]
    assert predictions == [("und", 0)] * 4 + [("xx", 0.5)] * 5 + [("ja", 1)]
    empty_df = documents(spark, [])
    assert set(
        values(
            identify_languages(docs, train_language_model(empty_df)),
            "lang_pred",
            "bits",
        )
    ) == {("und", None)}
    assert identify_languages(empty_df, model).isEmpty()


def test_training_sample_respects_byte_limit(spark):
    docs = spark.range(5000).selectExpr(
        "'xx' AS lang", "sha2(string(greatest(id, 1600)), 256) AS text"
    )
    (tree,) = train_language_model(docs, order=6, sample_bytes=6400).trees
    assert len(tree.symbols[-1].keys) == pytest.approx(5900, abs=500)


def test_predicts_held_out_languages_without_label_leakage(spark, sample, tmp_path):
    docs = read_table(spark, sample, "documents")
    masked_df = docs.withColumn(
        "lang", F.expr("IF(crc32(string(doc_id)) % 3 = 1, 'hidden', lang)")
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    held_out_df = (
        predicted_languages(spark, str(tmp_path)).where("held_out").join(docs, "doc_id")
    )
    assert (
        np.mean(
            [
                predicted == label
                for predicted, label in values(held_out_df, "lang_pred", "lang")
            ]
        )
        > 0.98
    )
