"""Tests for Arrow batch slicing and the Bloom filter shared by several operators."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import batches
from ledgerloom.llm.bloom import split_by_membership
from ledgerloom.llm.columns import to_valid_utf8
from tests.comparison import values


def test_slices_preserve_values_and_order(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_SIZE", 4)
    texts = pa.array(["skipped", "ab", None, "cdefghijk", "", "l", "m"])[1:]
    assert [chunk.to_pylist() for chunk in batches.slices(texts)] == [
        ["ab", None, "cdefghijk"],
        ["", "l"],
        ["m"],
    ]
    assert list(batches.slices(texts[:0])) == []


def test_udf_receives_invalid_utf8_as_replacement_characters(spark):
    df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert values(
        df.select(batches.apply_scalar_udf(str.upper, "string", to_valid_utf8("text")))
    ) == [("A�B",)]


@pytest.mark.parametrize(
    ("max_blocks", "false_hits"), [(1 << 20, range(100)), (20, range(5000, 27_000))]
)
def test_bloom_filter_has_no_false_negatives_at_any_load(spark, max_blocks, false_hits):
    candidates_df, absent_df = split_by_membership(
        spark.range(30_000), spark.range(3000), "id", max_blocks
    )
    true_positives, false_positives = candidates_df.agg(
        F.count_if(F.col("id") < 3000), F.count_if(F.col("id") >= 3000)
    ).first()
    assert true_positives == 3000 and false_positives in false_hits
    assert absent_df.count() == 27_000 - false_positives
