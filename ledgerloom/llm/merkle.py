"""Merkle tree document fingerprints: equal roots imply equal texts, and differing subtrees locate the edits.

A document is split into sections, paragraphs and sentences, and the leaves cover every character.
Boundaries are content-defined and depend only on nearby text, so an edit changes only its ancestor nodes.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import apply_scalar_udf
from ledgerloom.llm.columns import to_valid_utf8, with_struct_fields

DIGEST_BYTES = 16

# Average section length for text without blank lines or headings, where paragraph digests determine the boundaries.
PARAGRAPHS_PER_SECTION = 8

# Levels are sections, paragraphs and sentences. Each holds concatenated digests and per-node child or character counts.
TREE_SCHEMA = "root string, levels array<struct<digests binary, sizes array<int>>>"
COMPARISON_SCHEMA = "likeness double, edits array<struct<start long, end long, new_start long, new_end long>>"

_PARAGRAPH_PATTERN = re.compile(r"[^\n]*+\n\s*+|[^\n]++")
_SENTENCE_PATTERN = re.compile(r"(?=.)(?:[^.!?。]++|[.!?](?!\s))*+.?\s*+", re.DOTALL)

DiffRange = tuple[int, int, int, int]


def build_merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree of the full text, with ``root`` as a 64-character hex digest."""
    return apply_scalar_udf(
        build_tree, TREE_SCHEMA, to_valid_utf8(text), shares_worker=True
    )


def diff_tree_columns(old: Column | str, new: Column | str) -> Column:
    """Diff two Merkle tree columns into a struct of ``likeness`` and ``edits``, or null if either tree is null.

    Each edit replaces code points ``[start, end)`` of the old text with ``[new_start, new_end)`` of the new text.
    ``likeness`` is the fraction of both texts outside any edit, and is 1 if and only if the texts are equal.
    """

    def compare_pair(pair: dict) -> tuple[float, list[DiffRange]] | None:
        return pair["old"] and pair["new"] and compare_trees(pair["old"], pair["new"])

    return apply_scalar_udf(
        compare_pair,
        COMPARISON_SCHEMA,
        F.named_struct(F.lit("old"), old, F.lit("new"), new),
        shares_worker=True,
    )


def fingerprint_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add each document's Merkle ``tree`` and its root hash as ``fingerprint``.

    Texts are never truncated, and null is treated as an empty string. Duplicate rows get identical trees.
    Existing output columns are overwritten, and empty input returns an empty DataFrame.
    """
    return docs.withColumn("tree", build_merkle_tree(text)).withColumn(
        "fingerprint", F.col("tree.root")
    )


def locate_edits(versions: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Add ``likeness`` and ``edits`` for two tree columns (see ``diff_tree_columns``). The source text is not needed."""
    return with_struct_fields(versions, diff_tree_columns(old_col, new_col))


def build_tree(text: str) -> dict:
    sections, paragraphs, sentences = levels = [
        {"digests": [], "sizes": []} for _ in range(3)
    ]

    def add_node(level: dict, prefix: bytes, children: list[bytes]) -> bytes:
        level["digests"].append(
            sha256(prefix + b"".join(children)).digest()[:DIGEST_BYTES]
        )
        level["sizes"].append(len(children))
        return level["digests"][-1]

    current_section: list[bytes] = []
    for paragraph, next_paragraph in pairwise([*_PARAGRAPH_PATTERN.findall(text), "#"]):
        sentence_texts = _SENTENCE_PATTERN.findall(paragraph)
        leaves = [
            sha256(b"L" + sentence.encode()).digest()[:DIGEST_BYTES]
            for sentence in sentence_texts
        ]
        sentences["digests"] += leaves
        sentences["sizes"] += map(len, sentence_texts)
        current_section.append(add_node(paragraphs, b"P", leaves))
        if (
            next_paragraph.startswith("#")
            or paragraph.count("\n") > 1
            or current_section[-1][0] % PARAGRAPHS_PER_SECTION == 0
        ):
            add_node(sections, b"S", current_section)
            current_section = []
    for level in levels:
        level["digests"] = b"".join(level["digests"])
    return {"root": sha256(b"D" + sections["digests"]).hexdigest(), "levels": levels}


def compare_trees(old: dict, new: dict) -> tuple[float, list[DiffRange]]:
    """Return the similarity and differing character ranges of two trees, descending only into unmatched nodes."""
    if old["root"] == new["root"]:
        return 1.0, []
    diff_ranges = [
        (0, len(old["levels"][0]["sizes"]), 0, len(new["levels"][0]["sizes"]))
    ]
    for old_level, new_level in zip(old["levels"], new["levels"]):
        old_offsets, new_offsets = [0, *accumulate(old_level["sizes"])], [
            0,
            *accumulate(new_level["sizes"]),
        ]
        diff_ranges = [
            (
                old_offsets[start + a],
                old_offsets[start + b],
                new_offsets[new_start + c],
                new_offsets[new_start + d],
            )
            for start, end, new_start, new_end in diff_ranges
            for a, b, c, d in _find_unmatched_ranges(
                _slice_digests(old_level, start, end),
                _slice_digests(new_level, new_start, new_end),
            )
        ]
    changed_chars = sum(
        end - start + new_end - new_start
        for start, end, new_start, new_end in diff_ranges
    )
    return 1 - changed_chars / (old_offsets[-1] + new_offsets[-1]), diff_ranges


def _slice_digests(level: dict, start: int, end: int) -> list[bytes]:
    data = level["digests"]
    return [
        data[offset : offset + DIGEST_BYTES]
        for offset in range(start * DIGEST_BYTES, end * DIGEST_BYTES, DIGEST_BYTES)
    ]


def _find_unmatched_ranges(old: list[bytes], new: list[bytes]) -> Iterator[DiffRange]:
    """Yield the index ranges between the digests that appear in both lists in the same order."""
    prefix_len = _common_prefix_length(old, new)
    suffix_len = _common_prefix_length(old[prefix_len:][::-1], new[prefix_len:][::-1])
    new_positions = defaultdict(list)
    for i in reversed(range(prefix_len, len(new) - suffix_len)):
        new_positions[new[i]].append(i)
    matches = [
        (i, new_positions[old[i]].pop())
        for i in range(prefix_len, len(old) - suffix_len)
        if new_positions.get(old[i])
    ]
    anchors = [
        (prefix_len - 1, prefix_len - 1),
        *_longest_increasing_subsequence(matches),
        (len(old) - suffix_len, len(new) - suffix_len),
    ]
    for (old_prev, new_prev), (old_next, new_next) in pairwise(anchors):
        if old_next > old_prev + 1 or new_next > new_prev + 1:
            yield old_prev + 1, old_next, new_prev + 1, new_next


def _common_prefix_length(old: list[bytes], new: list[bytes]) -> int:
    return next(
        (i for i, (a, b) in enumerate(zip(old, new)) if a != b), min(len(old), len(new))
    )


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    pile_indices = []
    for _, position in pairs:
        pile_indices.append(bisect_left(pile_tops, position))
        pile_tops[pile_indices[-1] : pile_indices[-1] + 1] = [position]
    subsequence: list[tuple[int, int]] = []
    for pair, pile_index in zip(reversed(pairs), reversed(pile_indices)):
        if pile_index == len(pile_tops) - len(subsequence) - 1:
            subsequence.append(pair)
    return subsequence[::-1]
