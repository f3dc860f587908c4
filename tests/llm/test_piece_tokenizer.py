"""Tests that encoding and decoding exactly match the sentencepiece library."""

from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from ledgerloom.llm import merge_rounds
from ledgerloom.llm.piece_tokenizer import PieceModel, decode_ids, encode_texts
from ledgerloom.llm.queries import PIECE_MODEL, read_table, sentencepiece_round_trip
from ledgerloom.llm.vocabularies import resolve_vocabulary_path
from tests.comparison import values
from tests.llm.made_up import EDGE_CASE_ROWS, documents

EDGE_CASE_FRAGMENTS = [
    " ",
    "   ",
    " " * 17,
    "▁",
    "a",
    "aa",
    "the",
    "in",
    "=",
    "==",
    "-",
    "\n",
    "\r",
    ";",
    "7",
    "<s>",
    "𒀀",
    "日本",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_vocabulary_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(resolve_vocabulary_path(PIECE_MODEL))


@settings(max_examples=200)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        max_size=6,
    )
)
def test_encode_matches_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 1, 2, 35, 132, 153, 229, 259, 28705])
            | st.integers(0, 31_999)
        )
    )
)
def test_decode_matches_sentencepiece(model, library, id_lists):
    decoded = model.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library.decode(ids) if ids else "" for ids in id_lists
    ]


@pytest.mark.parametrize(
    "size",
    [merge_rounds.LONG_WORD_THRESHOLD - 1, merge_rounds.LONG_WORD_THRESHOLD, 20_000],
)
def test_encode_matches_sentencepiece_on_long_words(model, library, size):
    random_words = [
        "".join(Random(0).choices(alphabet, k=size))
        for alphabet in ("aeo", "etaoinshr𒀀", "日本語。\n", "aZ09+/")
    ]
    texts = ["a" * size, " " * size + "x", "=" * size, " ".join(random_words)]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_handles_edge_cases_and_empty_input(spark, model, library):
    rows = decode_ids(
        encode_texts(documents(spark, EDGE_CASE_ROWS, "ids", "decoded"), model), model
    ).collect()
    assert [(row.doc_id, row.text) for row in rows] == EDGE_CASE_ROWS
    assert all(
        (row.ids, row.decoded) == (library.encode(row.text or ""), row.text or "")
        for row in rows
    )
    assert decode_ids(encode_texts(documents(spark, []), model), model).isEmpty()


def test_null_and_out_of_vocabulary_ids_decode_as_unknown(spark, model, library):
    df = spark.sql("VALUES (NULL), (array(264, NULL, -1, 32000)) AS rows (ids)")
    assert values(decode_ids(df, model), "decoded") == [
        ("",),
        (library.decode([264, 0, 0, 0]),),
    ]


def test_sample_round_trip_report_matches_sentencepiece(spark, sample, library):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), library.decode(ids))
        )
        return doc_id, len(ids), *digests

    rows = values(read_table(spark, sample, "documents"), "doc_id", "text")
    assert values(sentencepiece_round_trip(spark, sample)) == [
        build_expected_row(*row) for row in rows
    ]
