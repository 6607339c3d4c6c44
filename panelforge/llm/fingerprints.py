"""Merkle-tree fingerprints of documents: sections over paragraphs over word pairs.

The root says whether two texts are equal.  Where it differs, comparing the
branches downwards locates the edited sections and paragraphs, and the pairs of
neighbouring words at the bottom say how much of the text is shared.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A section ends after a blank line and a paragraph after a line feed; both keep their separators.
SECTION_END = r"(?<=\n\n)"
PARAGRAPH_END = r"(?<=\n)"
#: Words keep the white space after them.
WORD_START = r"(?<=\s)(?=\S)"


def merkle_tree(text: Column) -> Column:
    """The tree of ``text`` (null: empty): an array of sections[hash, paragraphs[hash, pairs[]]].

    Every character lies in exactly one paragraph, so different texts have
    different roots.  An empty text has one empty section.
    """

    def paragraphs(section: Column) -> Column:
        split = F.transform(
            F.split(section, PARAGRAPH_END),
            lambda p: F.struct(
                F.sha2(p, 256).alias("hash"), F.when(p == "", F.array()).otherwise(F.split(p, WORD_START)).alias("words")
            ),
        )
        return F.transform(split, lambda p: F.struct(p["hash"], _pairs(p["words"]).alias("pairs")))

    sections = F.transform(F.split(F.coalesce(text, F.lit("")), SECTION_END), paragraphs)
    return F.transform(sections, lambda ps: F.struct(_joined(ps).alias("hash"), ps.alias("paragraphs")))


def _pairs(words: Column) -> Column:
    """A number for each word with the one after it; the last word stands alone."""
    return F.zip_with(words, F.slice(words, 2, F.size(words)), lambda word, following: F.xxhash64(word, following))


def _joined(branches: Column) -> Column:
    """The hash above ``branches``."""
    return F.sha2(F.concat_ws(",", branches["hash"]), 256)


def root(tree: Column) -> Column:
    """The hash at the top of a tree, a lower-case hex string."""
    return _joined(tree)


def edited_paragraphs(old: Column, new: Column) -> Column:
    """Where ``new`` differs from ``old``: an array of struct(section, paragraph), counted from 0.

    Only sections whose hashes differ are looked into.  A paragraph that only
    one side has counts as edited.
    """

    def inside(i: Column, a: Column, b: Column) -> Column:
        pairs = F.arrays_zip(a["paragraphs"].alias("a"), b["paragraphs"].alias("b"))
        places = F.transform(
            pairs,
            lambda p, j: F.struct(
                i.alias("section"), j.alias("paragraph"), p["a"]["hash"].eqNullSafe(p["b"]["hash"]).alias("same")
            ),
        )
        return F.transform(
            F.filter(places, lambda p: ~p["same"]), lambda p: F.struct(p["section"], p["paragraph"])
        )

    nothing = F.array().cast("array<struct<section:int,paragraph:int>>")
    branches = F.arrays_zip(old.alias("old"), new.alias("new"))
    return F.flatten(
        F.transform(
            branches,
            lambda s, i: F.when(s["old"]["hash"].eqNullSafe(s["new"]["hash"]), nothing).otherwise(
                inside(i, s["old"], s["new"])
            ),
        )
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of word pairs that two trees have in common, from 0 to 1.

    The larger of two shares counts: distinct pairs found anywhere, which hardly
    changes when words are put in or taken out, and pairs equal at the same
    place, which is right for texts that repeat themselves.  Texts with equal
    roots have likeness 1.
    """
    left, right = (F.flatten(F.flatten(tree["paragraphs"])["pairs"]) for tree in (a, b))
    common = 2 * F.size(F.array_intersect(left, right))
    anywhere = common / F.greatest(F.size(F.array_distinct(left)) + F.size(F.array_distinct(right)), F.lit(1))
    in_place = F.size(F.filter(F.zip_with(left, right, lambda x, y: x == y), lambda same: same))
    aligned = in_place / F.greatest(F.size(left), F.size(right), F.lit(1))
    return F.when(a["hash"] == b["hash"], 1.0).otherwise(F.greatest(anywhere, aligned))


def compare_versions(texts: DataFrame, versions: Collection[str], text: str = "text") -> DataFrame:
    """``texts`` with the fingerprint of column ``text`` and a comparison with each column in ``versions``.

    Adds ``fingerprint``, and for a version ``v`` its ``v_fingerprint``, its likeness
    ``near_v`` (0 to 1) and the paragraphs ``v_edits`` in which it differs.  Null texts
    count as empty and repeated rows are kept; columns of ``texts`` with the names
    of added ones are replaced.
    """
    trees = texts.withColumns({f"_tree_{name}": merkle_tree(F.col(name)) for name in (text, *versions)})
    own = F.col(f"_tree_{text}")
    added = {"fingerprint": root(own)}
    for name in versions:
        other = F.col(f"_tree_{name}")
        added |= {
            f"{name}_fingerprint": root(other),
            f"near_{name}": likeness(own, other),
            f"{name}_edits": edited_paragraphs(own, other),
        }
    return trees.withColumns(added).drop(*(f"_tree_{name}" for name in (text, *versions)))
