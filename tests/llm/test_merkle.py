import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordergate.llm.merkle import (
    fingerprint_documents,
    tree_similarity,
    locate_edits,
    merkle_tree,
)
from tests.llm.corpora import EDGE_CASE_ROWS, prose, uses_python_workers, table

LINES = [prose(seed, 6) for seed in range(200)]


def compute_merkle_root(text):
    def hash_node(level, content):
        return hashlib.sha256((level + content).encode()).hexdigest()

    sections = [""]
    for line in (text or "").split("\n"):
        sections[-1] += hash_node("P", line)
        if not line or hash_node("P", line) < "2":
            sections.append("")
    return hash_node(
        "D", "".join(hash_node("S", section) for section in sections if section)
    )


def test_root_hashes_match_reference_implementation(spark, nothing):
    rows = [*EDGE_CASE_ROWS, (20, "\n".join(LINES * 150)), (21, "a\n\nb\n")]
    trees_df = fingerprint_documents(table(spark, rows))
    actual = trees_df.select("doc_id", "tree.root").collect()
    assert Counter(map(tuple, actual)) == Counter(
        (row[0], compute_merkle_root(row[1])) for row in rows
    )
    assert (
        not uses_python_workers(trees_df)
        and fingerprint_documents(nothing).count() == 0
    )


def test_similarity_is_length_weighted_dice_over_paragraphs(spark):
    pairs = [
        ("a\nbb\na", "a\nccc"),
        ("x", "y"),
        (None, ""),
        ("a\nb", "b\na"),
        ("a\na\na", "a\na"),
    ]
    pairs += [
        ("a\n" * repeats + "b\n" * 7, "b\n" * repeats + "a\n" * 300)
        for repeats in (4, 5, 9, 1000)
    ]
    trees = [merkle_tree(F.col(name)) for name in ("one", "other")]
    similarity_df = spark.createDataFrame(pairs, "one string, other string").select(
        tree_similarity(*trees)
    )
    for (similarity,), texts in zip(similarity_df.collect(), pairs):
        left, right = (Counter((text or "").split("\n")) for text in texts)
        sizes = [
            sum(len(line) + 1 for line in bag.elements())
            for bag in (left & right, left + right)
        ]
        assert similarity == pytest.approx(2 * sizes[0] / sizes[1])


def test_similarity_counts_unchanged_phrases_in_edited_paragraphs(spark):
    clauses = ", ".join(LINES)
    unpunctuated = "漢🙂" + prose("endless", 500)
    pairs = [
        (clauses, f"New start, {clauses}"),
        (unpunctuated, unpunctuated[:1400] + "x" * 1400),
    ]
    trees = [merkle_tree(F.col(name)) for name in ("one", "other")]
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    shifted_score, half_replaced_score = (
        value for (value,) in pairs_df.select(tree_similarity(*trees)).collect()
    )
    assert 0.99 < shifted_score < 1 and half_replaced_score == pytest.approx(
        0.5, abs=0.05
    )
    for (leaf,) in pairs_df.select(trees[0]["sections"][0]["paragraphs"][0]).collect():
        assert sum(phrase.size for phrase in leaf.phrases) == leaf.size


def test_tree_diff_locates_added_and_removed_paragraphs(spark):
    old_text = "\n".join(LINES)
    new_text = "\n".join(
        [*LINES[:50], "brand new", *LINES[50:120], *LINES[121:], LINES[0]]
    )
    before_df = fingerprint_documents(
        table(spark, [(1, old_text), (1, old_text), (2, old_text), (None, old_text)])
    )
    after_df = fingerprint_documents(
        table(spark, [(1, new_text), (2, old_text), (3, new_text), (None, new_text)])
    )
    text_by_change = {"removed": old_text, "added": new_text}
    edits = [
        (
            row.doc_id,
            row.change,
            text_by_change[row.change][row.start : row.start + row.length],
        )
        for row in locate_edits(before_df, after_df).collect()
    ]
    assert sorted(edits) == [
        (1, "added", "brand new"),
        (1, "added", LINES[0]),
        (1, "removed", LINES[120]),
    ]

    section_digests = [
        set(df.where("doc_id = 1").select("tree.sections.digest").first()[0])
        for df in (before_df, after_df)
    ]
    assert (
        len(section_digests[0]) > 15
        and len(section_digests[0] - section_digests[1]) <= 4
    )
