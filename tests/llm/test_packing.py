"""Tests for tokenization against the tokenizers library, lower bounds against exact optima, and packing invariants."""

from collections import defaultdict
from functools import cache
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerloom.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from ledgerloom.llm.packing import assemble_sequences, pack_pieces
from ledgerloom.llm.queries import BYTE_TOKENIZER, read_table, sequence_layout
from ledgerloom.llm.token_pieces import Encoder, split_into_pieces
from ledgerloom.llm.vocabularies import resolve_vocabulary_path
from tests.comparison import get_final_plan, values
from tests.llm.made_up import EDGE_CASE_ROWS, documents

EDGE_CASE_FRAGMENTS = [" ", "\n", "'s", "'", "a", "7", "\xa0", "\x1c", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_file(resolve_vocabulary_path(BYTE_TOKENIZER))
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder.load(resolve_vocabulary_path(BYTE_TOKENIZER))


def compute_optimal_bin_count(lengths: list[int], capacity: int) -> int:
    @cache
    def min_bins(remaining: tuple[int, ...], free_space: int) -> int:
        remainders = {
            length: remaining[:i] + remaining[i + 1 :]
            for i, length in enumerate(remaining)
        }
        bin_counts = (
            (
                min_bins(rest, free_space - n)
                if n <= free_space
                else 1 + min_bins(rest, capacity - n)
            )
            for n, rest in remainders.items()
        )
        return min(bin_counts, default=0)

    return min_bins(tuple(sorted(lengths)), 0)


def count_valid_sequences(packed_df, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in values(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=300)
@given(st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join))
def test_fast_encoder_matches_tokenizers_library(encoder, ids_of, text):
    assert encoder.faster and encoder.encode(text).tolist() == ids_of(text)


def test_encoder_handles_long_whitespace_and_other_tokenizer_types(encoder):
    assert len(encoder.encode(" " * 1_100_000 + "a")) == 1_100_000
    word_encoder = Encoder.load(resolve_vocabulary_path("word_bpe_49k.json"))
    assert (
        word_encoder.encode("Two Words").tolist()
        == word_encoder.tokenizer.encode("two words", add_special_tokens=False).ids
    )


@settings(max_examples=300)
@given(
    st.integers(1, 30).flatmap(
        lambda size: st.tuples(
            st.lists(st.integers(1, size), max_size=9), st.just(size)
        )
    )
)
def test_lower_bound_never_exceeds_optimum(case):
    lengths = np.array(case[0], int)
    capacity = case[1]
    bin_ids = best_fit_decreasing(lengths, capacity)
    assert (
        bin_count_lower_bound(lengths, capacity)
        <= compute_optimal_bin_count(*case)
        <= len(set(bin_ids))
    )
    assert np.bincount(bin_ids, lengths).max(initial=0) <= capacity


@pytest.mark.parametrize(
    ("lengths", "bound"), [([51] * 6, 6), ([34] * 8, 4), ([70] * 3 + [35] * 4, 5)]
)
def test_lower_bound_is_tighter_than_volume_bound(lengths, bound):
    assert (
        bin_count_lower_bound(np.array(lengths), 100) == bound > -(-sum(lengths) // 100)
    )


def test_exchanges_reduce_sequence_count(spark):
    lengths = Random(0).choices(range(15, 60), k=3000)
    pieces_df = spark.createDataFrame(pa.table({"length": lengths}))
    baseline_df, exchanged_df = (
        pack_pieces(pieces_df, 100, partition_pieces=60, max_exchanges=n)
        for n in (0, 3)
    )
    lower_bound = bin_count_lower_bound(np.array(lengths), 100)
    assert (
        lower_bound
        <= count_valid_sequences(exchanged_df, 100)
        < count_valid_sequences(baseline_df, 100)
    )
    assert values(exchanged_df, "length") == [(length,) for length in sorted(lengths)]


def test_invalid_lengths_get_null_offsets(spark):
    packed_df = pack_pieces(
        spark.createDataFrame(pa.table({"length": [None, 0, 5, 5, 10, 11]})), 10
    )
    assert values(packed_df, "length", "offset") == [
        (None, None),
        (0, None),
        (5, 0),
        (5, 5),
        (10, 0),
        (11, None),
    ]


def test_round_trips_edge_cases_and_handles_empty_input(spark, ids_of):
    def create_pieces(rows):
        docs = documents(spark, rows, "length", "offset", "_item", "item")
        return split_into_pieces(
            docs, resolve_vocabulary_path(BYTE_TOKENIZER), 64, end_id=2
        )

    pieces_df = create_pieces(
        [(*row, str(index)) for index, row in enumerate(EDGE_CASE_ROWS)]
    )
    assert get_final_plan(pieces_df).count("ArrowEvalPython") == 1
    packed_df = pack_pieces(pieces_df, 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_valid_sequences(packed_df, 64)
    unpacked_ids = [[] for _ in EDGE_CASE_ROWS]
    for row in packed_df.orderBy("piece").collect():
        assert row.start == len(unpacked_ids[int(row.lang)]) and (
            row.length == 64 or row.piece == 0
        )
        unpacked_ids[int(row.lang)] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert unpacked_ids == [[*ids_of(text), 2] for _, text in EDGE_CASE_ROWS]
    assert pack_pieces(create_pieces([]), 64).isEmpty()


def test_sample_layout_has_under_one_percent_padding(spark, sample, ids_of):
    layout_df, expected = sequence_layout(spark, sample), []
    for doc_id, text in values(
        read_table(spark, sample, "documents"), "doc_id", "text"
    ):
        ids = np.array([*ids_of(text), 2], "<u4")
        chunks = np.split(ids, range(len(ids) % 1024 or 1024, len(ids), 1024))
        expected += [
            (doc_id, index, len(chunk), crc32(chunk.tobytes()))
            for index, chunk in enumerate(chunks)
        ]
    assert values(layout_df, "doc_id", "piece", "length", "ids_crc32") == expected
    assert (
        count_valid_sequences(layout_df, 1024)
        < 1.01 * sum(length for _, _, length, _ in expected) / 1024
    )
