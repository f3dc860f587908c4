"""A blocked Bloom filter for pre-filtering joins, so most unmatched rows avoid the shuffle.

Each key hashes to one block of eight 64-bit words, the size of a cache line, and sets one bit in each word.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.columns import unique_column_name

WORDS_PER_BLOCK = 8

# 16 bits per key, for a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32

# Caps the broadcast bit array at 64 MiB. Additional keys only send more false positives to the exact join.
MAX_BLOCKS = 1 << 20


def build_bloom_filter(keys: DataFrame, key: str, num_blocks: int) -> DataFrame:
    """Build a Bloom filter on the ``key`` column, with one row of ``words`` per non-empty ``block``."""
    words = F.array(*(F.bit_or(mask) for mask in _bit_masks(key)))
    return keys.groupBy(_block(key, num_blocks).alias("block")).agg(
        words.alias("words")
    )


def split_by_membership(
    rows: DataFrame, keys: DataFrame, key: str, max_blocks: int = MAX_BLOCKS
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in the materialized ``keys`` and those whose key definitely is not."""
    num_blocks = min(keys.count() // KEYS_PER_BLOCK + 1, max_blocks)
    block_col = unique_column_name(rows, "block")
    words_col = unique_column_name(rows, "words")
    bloom_df = F.broadcast(
        build_bloom_filter(keys, key, num_blocks).toDF(block_col, words_col)
    )
    probed_df = rows.join(bloom_df, _block(key, num_blocks) == F.col(block_col), "left")
    all_bits_set = reduce(
        and_,
        (
            F.col(words_col)[i].bitwiseAND(mask) != 0
            for i, mask in enumerate(_bit_masks(key))
        ),
    )
    might_contain = F.coalesce(all_bits_set, F.lit(False))
    return probed_df.where(might_contain).drop(block_col, words_col), probed_df.where(
        ~might_contain
    ).drop(block_col, words_col)


def _block(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def _bit_masks(key: str) -> list[Column]:
    """Return a single-bit mask for each word, each derived from six bits of a second hash."""
    second_hash = F.xxhash64(key, F.lit(1))
    bit_positions = (
        F.shiftright(second_hash, 6 * word).bitwiseAND(63).cast("int")
        for word in range(WORDS_PER_BLOCK)
    )
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    ]
