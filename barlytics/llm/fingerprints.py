"""Merkle trees over the paragraphs and sections of a text, from SQL functions alone.

Equal roots mean equal texts. Where roots differ, only the sections whose hashes differ need to be opened to find the
edited paragraphs.

A paragraph is what lies between two line feeds. A section ends after an empty paragraph, or after one whose hash
begins with 0 or 1, which is one in eight. Borders thus follow from content, and an insertion does not shift the
sections after it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.tables import select_id_and_text

_HASH_DIGITS = 64
_SECTION_BOUNDARY_THRESHOLD = "2"


def merkle_tree(text: Column) -> Column:
    """A struct of the ``root`` hash and the ``sections``, each with its ``hash``, ``first`` paragraph and ``leaves``.

    A leaf is a paragraph's SHA-256 in hex, followed by its length in code points. Inner nodes hash their children
    behind a tag for their level. Null counts as the empty text, which has one empty paragraph.
    """
    paragraphs = F.split(F.coalesce(text, F.lit("")), "\n")
    leaves = F.transform(
        paragraphs, lambda own: F.concat(F.sha2(own, 256), F.length(own).cast("string"))
    )
    return _evaluate_once(
        _evaluate_once(leaves, _split_sections),
        lambda sections: F.struct(
            _parent_hash("root", sections["hash"]).alias("root"),
            sections.alias("sections"),
        ),
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (the root) and ``tree`` for every row, repeated or not, without a shuffle."""
    trees = select_id_and_text(docs).select(
        "doc_id", merkle_tree(F.col("text")).alias("tree")
    )
    return trees.select("doc_id", F.col("tree.root").alias("fingerprint"), "tree")


def fingerprint_similarity(tree: Column, other: Column) -> Column:
    """The share of two texts that lies in paragraphs which both have: 1 for equal roots, 0 for none in common.

    Each distinct paragraph weighs its length plus one.
    """

    def weight(leaves: Column) -> Column:
        lengths = F.transform(leaves, lambda leaf: _leaf_length(leaf) + 1)
        return F.aggregate(
            lengths, F.lit(0).cast("long"), lambda total, length: total + length
        )

    ours, theirs = (F.flatten(side["sections"]["leaves"]) for side in (tree, other))
    both = weight(F.array_distinct(ours)) + weight(F.array_distinct(theirs))
    return F.when(tree["root"] == other["root"], 1.0).otherwise(
        2 * weight(F.array_intersect(ours, theirs)) / both
    )


def edit_summary(before: Column, after: Column) -> Column:
    """Where a text's new version differs, found by opening only the sections that the other version lacks.

    A struct of the number of distinct new ``sections`` and ``paragraphs``, and the ``first`` new paragraph's number,
    from 0. That is null if nothing is new.
    """

    def own_sections(tree: Column, other: Column) -> Column:
        leaves = tree["sections"]["leaves"], other["sections"]["leaves"]
        spelled = (
            F.transform(side, lambda own: F.array_join(own, " ")) for side in leaves
        )
        return F.transform(F.array_except(*spelled), lambda own: F.split(own, " "))

    def summary(new_leaves: Column) -> Column:
        n_sections = F.size(
            F.array_except(after["sections"]["hash"], before["sections"]["hash"])
        )
        first = (
            F.array_position(
                F.flatten(after["sections"]["leaves"]), F.get(new_leaves, 0)
            )
            - 1
        )
        return F.struct(
            n_sections.alias("sections"),
            F.size(new_leaves).alias("paragraphs"),
            first.alias("first"),
        )

    return _evaluate_once(
        F.array_except(
            F.flatten(own_sections(after, before)),
            F.flatten(own_sections(before, after)),
        ),
        summary,
    )


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """The paragraphs that differ between two results of :func:`fingerprint_documents`, found without the texts.

    Returns ``doc_id``, ``change`` (``removed`` or ``added``), and the paragraph's ``section``, ``paragraph`` number
    (both from 0) and ``n_chars`` in the version that has it. The search drops equal roots, then equal sections, then
    equal leaves, so a paragraph that only moved is no edit. A document that one side lacks is wholly removed or added.
    Repeated rows count once, and rows without an id are left out.
    """

    def differing(pair: list[DataFrame], node: str) -> list[DataFrame]:
        return [
            own.join(other, ["doc_id", node], "left_anti")
            for own, other in (pair, pair[::-1])
        ]

    def sections(trees: DataFrame) -> DataFrame:
        opened = trees.select(
            "doc_id", F.posexplode("tree.sections").alias("section", "node")
        )
        return opened.select("doc_id", "section", "node.*")

    def leaves(nodes: DataFrame) -> DataFrame:
        return nodes.select(
            "doc_id", "section", "first", F.posexplode("leaves").alias("place", "leaf")
        )

    sides = differing(
        [side.filter(F.col("doc_id").isNotNull()) for side in (before, after)],
        "fingerprint",
    )
    sides = differing([sections(side) for side in sides], "hash")
    removed, added = differing([leaves(side) for side in sides], "leaf")
    edits = removed.withColumn("change", F.lit("removed")).unionByName(
        added.withColumn("change", F.lit("added"))
    )
    paragraph = F.col("first") + F.col("place")
    n_chars = _leaf_length(F.col("leaf"))
    located = edits.select(
        "doc_id",
        "change",
        "section",
        paragraph.alias("paragraph"),
        n_chars.alias("n_chars"),
    )
    return located.distinct()


def _split_sections(leaves: Column) -> Column:
    def end_after(leaf: Column, place: Column) -> Column:
        closes = (
            (leaf < _SECTION_BOUNDARY_THRESHOLD)
            | (_leaf_length(leaf) == 0)
            | (place == F.size(leaves) - 1)
        )
        return F.when(closes, place + 1)

    def section(first: Column, end: Column) -> Column:
        own = F.slice(leaves, first + 1, end - first)
        return F.struct(
            _parent_hash("section", own).alias("hash"),
            first.alias("first"),
            own.alias("leaves"),
        )

    return _evaluate_once(
        F.array_compact(F.transform(leaves, end_after)),
        lambda ends: F.transform(
            ends, lambda end, n: section(F.coalesce(F.get(ends, n - 1), F.lit(0)), end)
        ),
    )


def _parent_hash(level: str, children: Column) -> Column:
    return F.sha2(F.concat_ws(" ", F.lit(level), children), 256)


def _leaf_length(leaf: Column) -> Column:
    return F.substring(leaf, _HASH_DIGITS + 1, 10).cast("long")


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once. Written out inside a lambda, it would be evaluated again for every element."""
    return F.transform(F.array(value), use)[0]
