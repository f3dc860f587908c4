"""Tests that Merkle roots identify equal texts and that the located edits transform one text into the other."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.llm.merkle import (
    build_tree,
    compare_trees,
    fingerprint_documents,
    locate_edits,
    build_merkle_tree,
)
from tests.comparison import values
from tests.llm.made_up import LONG_TEXT, EDGE_CASE_ROWS, documents

TEXT_FRAGMENTS = ["A. ", "B. ", "c", "3.5", "🧾", "。", "\n", "\n\n", "\r\n", "# ", " "]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)


@settings(max_examples=500)
@given(TEXT_STRATEGY, TEXT_STRATEGY)
def test_applying_edits_reconstructs_new_text(old_text, new_text):
    trees = build_tree(old_text), build_tree(new_text)
    similarity, edits = compare_trees(*trees)
    assert (trees[0]["root"] == trees[1]["root"]) == (old_text == new_text) == (
        similarity == 1
    ) and similarity >= 0
    for start, end, new_start, new_end in reversed(edits):
        old_text = old_text[:start] + new_text[new_start:new_end] + old_text[end:]
    assert old_text == new_text


def test_distant_edits_change_few_branches_and_are_located_exactly():
    lines = LONG_TEXT.splitlines(keepends=True)
    new_text = "".join(
        [*lines[:10], "A new paragraph.\n", *lines[10:1500], *lines[1501:]]
    )
    trees = build_tree(LONG_TEXT), build_tree(new_text)
    similarity, edits = compare_trees(*trees)
    assert [(LONG_TEXT[a:b], new_text[c:d]) for a, b, c, d in edits] == [
        ("", "A new paragraph.\n"),
        (lines[1500], ""),
    ]
    assert similarity > 0.999
    old_digests, new_digests = (tree["levels"][0]["digests"] for tree in trees)
    changed_offsets = [
        i
        for i in range(0, len(new_digests), 16)
        if new_digests[i : i + 16] not in old_digests
    ]
    assert len(changed_offsets) <= 3 < 100 < len(new_digests) / 16


def test_moved_paragraph_is_reported_as_edit():
    similarity, edits = compare_trees(
        build_tree("One.\nTwo.\nSix.\n"), build_tree("Two.\nSix.\nOne.\n")
    )
    assert (round(similarity, 2), edits) == (0.67, [(0, 5, 0, 0), (15, 15, 10, 15)])


def test_handles_edge_cases_and_empty_input(spark):
    trees_df = fingerprint_documents(
        documents(spark, EDGE_CASE_ROWS, "tree", "fingerprint", "likeness", "old")
    )
    versions_df = trees_df.withColumn(
        "new", build_merkle_tree(F.concat("text", F.lit("\nMore.")))
    )
    for row, (_, text) in zip(
        locate_edits(versions_df, "tree", "new").collect(), EDGE_CASE_ROWS, strict=True
    ):
        old_tree = build_tree(text or "")
        new_tree = build_tree("" if text is None else f"{text}\nMore.")
        assert (row.fingerprint, (row.likeness, row.edits)) == (
            old_tree["root"],
            compare_trees(old_tree, new_tree),
        )
    unmatched_df = trees_df.withColumn(
        "new", F.when(F.col("doc_id") == 0, F.col("tree"))
    )
    assert set(
        values(locate_edits(unmatched_df, "tree", "new"), "likeness", "edits")
    ) == {(None, None)}
    assert locate_edits(
        fingerprint_documents(documents(spark, [])), "tree", "tree"
    ).isEmpty()
