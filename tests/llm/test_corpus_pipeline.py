"""Tests that each pipeline stage removes or modifies only the intended rows. The credential used here is fake."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from ledgerloom.llm.queries import read_table
from ledgerloom.storage.scratch import materialize
from tests.comparison import values
from tests.llm.made_up import LONG_TEXT, EDGE_CASE_ROWS, documents, junk, generate_prose

CONFLICTING_COLUMN_NAMES = (
    "score",
    "kept",
    "quality",
    "fingerprint",
    "spans",
    "length",
    "_key",
    "_statistics",
    "row",
    "a.b",
)


def test_bad_documents_are_handled_by_expected_stage(spark, sample):
    clean_df = read_table(spark, sample, "documents").join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    clean_df = clean_df.where(
        "quality = 1 AND n_chars BETWEEN 1500 AND 3000 AND text NOT RLIKE '[0-9]'"
    )
    text_a, text_b, *_ = (text for _, text in values(clean_df, "doc_id", "text"))
    texts = {
        1: text_a,
        2: f"{text_b} password=madeup12345",
        3: text_a.replace(" ", " | "),
        4: text_a[:150],
        5: f"{text_a}\n",
    }
    docs = documents(spark, list(texts.items()))
    dropped_ids = []
    for name, apply in STAGES[:-1]:
        input_docs = docs
        docs = materialize(apply(spark, docs, sample), name)
        dropped_ids.append(
            set(values(input_docs, "doc_id")) - set(values(docs, "doc_id"))
        )
    assert dropped_ids == [{(3,)}, {(4,)}, {(5,)}, set()]
    assert values(docs, "doc_id", "text", "n_chars") == [
        (1, text_a, None),
        (2, f"{text_b} [SECRET]", len(text_b) + 9),
    ]


@pytest.mark.parametrize(("name", "apply"), STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, sample, name, apply):
    docs = documents(spark, [*EDGE_CASE_ROWS, (9, junk(9))], *CONFLICTING_COLUMN_NAMES)
    result = materialize(apply(spark, docs, sample), name)
    assert materialize(apply(spark, documents(spark, []), sample), name).isEmpty()
    if apply is STAGES[-1][1]:
        assert Counter(values(result.where("piece = 0"), "doc_id")) == Counter(
            values(docs, "doc_id")
        )
    else:
        assert result.dtypes == docs.dtypes
        assert Counter(map(tuple, result.collect())) <= Counter(
            map(tuple, docs.collect())
        )
        assert {(6, LONG_TEXT), (None, generate_prose(9))} <= set(
            values(result, "doc_id", "text")
        )


def test_packed_sample_excludes_low_quality_and_duplicate_documents(spark, sample):
    packed_df = (
        run(spark, sample)
        .where("piece = 0")
        .join(read_table(spark, sample, "documents"), "doc_id")
    )
    retained_rows = values(
        packed_df.join(read_table(spark, sample, "labels"), "doc_id", "left"),
        "text",
        "quality",
    )
    assert len({text for text, _ in retained_rows}) == len(retained_rows) > 700
    assert 0 not in {label for _, label in retained_rows}
