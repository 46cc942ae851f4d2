"""Document fingerprints as Merkle trees: paragraphs, then sections, then one root.

Equal roots mean equal texts. Where roots differ, following the branches that differ leads to the
edited paragraphs, whose phrases tell how much of them is left. Everything here is built from SQL
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordergate.llm.frames import bind, texts

# A section ends after a blank line, or after a paragraph whose hex digest sorts below this: one in
# eight. Content, not position, decides, so an edit leaves the sections around it as they were.
_SECTION_END = "2"
# A phrase ends at a punctuation mark or at its 48th code point, with the white space after that.
_PHRASE = r"(?s)[^.,;:!?。、，]{0,47}.\s?"


def merkle_tree(text: Column) -> Column:
    """`root`, and `sections` with their `digest` and `paragraphs` (`digest`, `size`, `phrases`).

    A paragraph is a line, and its size counts its code points and its line end. Digests are
    SHA-256 in hex, with a letter that keeps the levels apart. Phrases (`digest`, `size`) never
    decide equality, so 64 bits do for them and keep the tree smaller than the text. A null text
    counts as empty, which is one empty paragraph.
    """

    def phrase(words: Column) -> Column:
        return F.struct(
            F.xxhash64(words).alias("digest"), F.length(words).alias("size")
        )

    def paragraph(line: Column) -> Column:
        phrases = F.regexp_extract_all(F.concat(line, F.lit("\n")), F.lit(_PHRASE), 0)
        return F.struct(
            _digest("P", line).alias("digest"),
            (F.length(line) + 1).alias("size"),
            F.transform(phrases, phrase).alias("phrases"),
        )

    def section(paragraphs: Column) -> Column:
        digest = _digest("S", F.array_join(paragraphs["digest"], ""))
        return F.struct(digest.alias("digest"), paragraphs.alias("paragraphs"))

    def sections(leaves: Column) -> Column:
        def end(leaf: Column, place: Column) -> Column:
            closes = (leaf["size"] == 1) | (leaf["digest"] < _SECTION_END)
            return F.when(closes | (place == F.size(leaves) - 1), place + 1)

        def cut(ends: Column) -> Column:
            def one(stop: Column, number: Column) -> Column:
                start = F.coalesce(F.get(ends, number - 1), F.lit(0))
                return bind(F.slice(leaves, start + 1, stop - start), section)

            return F.transform(ends, one)

        return bind(
            F.filter(F.transform(leaves, end), lambda stop: stop.isNotNull()), cut
        )

    def tree(branches: Column) -> Column:
        root = _digest("D", F.array_join(branches["digest"], ""))
        return F.struct(root.alias("root"), branches.alias("sections"))

    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return bind(bind(F.transform(lines, paragraph), sections), tree)


def tree_similarity(one: Column, other: Column) -> Column:
    """The share of two trees' code points that lie in phrases they have in common, 0 to 1.

    So a common paragraph counts in full, and an edited one for what is left of it. A repeated
    phrase matches as often as both hold it. Order changes the root, not the likeness.
    """

    def signed(tree: Column, sign: int) -> Column:
        leaves = F.flatten(F.flatten(tree["sections"]["paragraphs"])["phrases"])
        return F.transform(
            leaves, lambda leaf: leaf.withField("size", leaf["size"] * sign)
        )

    def state(
        digest: Column, surplus: Column, matched: Column, total: Column
    ) -> Column:
        named = {
            "digest": digest,
            "surplus": surplus,
            "matched": matched,
            "total": total,
        }
        return F.struct(*(value.alias(name) for name, value in named.items()))

    def add(so_far: Column, leaf: Column) -> Column:
        surplus = F.when(
            so_far["digest"] == leaf["digest"], so_far["surplus"]
        ).otherwise(0)
        size = F.abs(leaf["size"]).cast("bigint")
        matched = so_far["matched"] + F.when(
            surplus * leaf["size"] < 0, 2 * size
        ).otherwise(0)
        return state(
            leaf["digest"], surplus + leaf["size"], matched, so_far["total"] + size
        )

    zero = F.lit(0).cast("bigint")
    leaves = F.sort_array(F.concat(signed(one, 1), signed(other, -1)))
    shared = F.aggregate(
        leaves,
        state(zero, zero, zero, zero),
        add,
        lambda end: end["matched"] / end["total"],
    )
    return F.when(one["root"] == other["root"], 1.0).otherwise(shared)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """One row per input row, null and repeated ids too: `doc_id` and the `tree` of its text."""
    return texts(docs).select("doc_id", merkle_tree(F.col("text")).alias("tree"))


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """The paragraphs in which two tables of fingerprints differ, found without the texts.

    Returns `doc_id`, `change` (`removed` from `before` or `added` in `after`), and the paragraph's
    `section_no`, `start` and `length` in that version, counted from 0. Documents in only one table
    or without id give no rows, nor do paragraphs that only moved. Of several trees under one id,
    the one with the smallest root counts.
    """
    old, new = (
        trees.groupBy("doc_id").agg(F.min_by("tree", "tree.root").alias(name))
        for trees, name in ((before, "removed"), (after, "added"))
    )
    edited = old.join(new, "doc_id").where(F.col("removed.root") != F.col("added.root"))
    versions = edited.selectExpr(
        "doc_id",
        "stack(2, 'removed', removed.sections, 'added', added.sections) AS (change, parts)",
    )
    branches = versions.select(
        "doc_id", "change", F.posexplode("parts").alias("section_no", "node")
    )
    size = F.aggregate(
        "node.paragraphs.size", F.lit(0), lambda total, part: total + part
    )
    in_text = Window.partitionBy("doc_id", "change").orderBy("section_no")
    sections = _unmatched_nodes(
        branches.withColumn("start", F.sum(size).over(in_text) - size)
    )

    place = ["doc_id", "change", "section_no"]
    leaves = sections.select(
        *place, "start", F.posexplode("node.paragraphs").alias("no", "node")
    )
    within = F.sum("node.size").over(Window.partitionBy(*place).orderBy("no")) - F.col(
        "node.size"
    )
    paragraphs = _unmatched_nodes(leaves.withColumn("start", F.col("start") + within))
    return paragraphs.select(*place, "start", (F.col("node.size") - 1).alias("length"))


def _digest(level: str, content: Column) -> Column:
    return F.sha2(F.concat(F.lit(level), content), 256)


def _unmatched_nodes(nodes: DataFrame) -> DataFrame:
    """The nodes without a partner in the other version; the n-th repeat pairs with the n-th."""
    repeats = Window.partitionBy("doc_id", "node.digest", "change").orderBy("start")
    partners = Window.partitionBy("doc_id", "node.digest", "repeat")
    numbered = nodes.withColumn("repeat", F.row_number().over(repeats))
    return numbered.withColumn("found", F.count("*").over(partners)).where("found = 1")
