"""Document fingerprints: a Merkle tree over sections, paragraphs and short runs of words.

The leaves are hashes of sentences, or of the runs that a longer sentence, list,
table or line of code is cut into.  Only the characters before a cut decide on it,
so an edit changes no leaf further on.  A paragraph hashes its leaves, a section
its paragraphs, and the root its sections.  Equal roots mean equal texts, and
where two trees differ, the differing branches say which paragraph was edited.
Built from SQL functions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Each part keeps what ends it, so a tree covers every character.
SECTION_END = r"(?<=\n\n)(?!\n)"
PARAGRAPH_END = r"(?<=\n)"
#: After a sentence, after words with certain last characters, and after marks
#: between items; scripts without spaces are cut after marks and common characters.
LEAF_END = r"(?<=[.!?dly37ий] )|(?<=[,;|{}，。、的了のは])"
#: Hex digits of a leaf in the fingerprint.
LEAF_DIGITS = 16


def _tree(text: Column) -> Column:
    def leaves(paragraph: Column) -> Column:
        return F.transform(F.split(paragraph, LEAF_END),
                           lambda x: F.substring(F.sha2(x, 256), 1, LEAF_DIGITS))
    return F.transform(F.split(text, SECTION_END),
                       lambda s: F.transform(F.split(s, PARAGRAPH_END), leaves))


def _joined(tree: Column) -> Column:
    return F.array_join(F.transform(tree, lambda s: F.array_join(
        F.transform(s, lambda p: F.array_join(p, ",")), ";")), "/")


def fingerprint(text: Column) -> Column:
    """``root:tree`` of a text; a null text counts as empty.

    ``tree`` lists the leaves, separated by ``,``, paragraphs by
    ``;`` and sections by ``/``; ``root`` hashes the hashes of the sections."""
    tree = _joined(_tree(F.coalesce(text, F.lit(""))))
    return F.transform(F.array(tree), lambda t: F.concat(_root(t), F.lit(":"), t))[0]


def _root(tree: Column) -> Column:
    def paragraphs(section: Column) -> Column:
        return F.array_join(F.transform(F.split(section, ";"), lambda p: F.sha2(p, 256)), "")
    sections = F.transform(F.split(tree, "/"), lambda s: F.sha2(paragraphs(s), 256))
    return F.sha2(F.array_join(sections, ""), 256)


def _leaves(print_: Column) -> Column:
    return F.array_distinct(F.split(F.substring_index(print_, ":", -1), "[,;/]"))


def likeness(a: Column, b: Column) -> Column:
    """Share of different leaves that two fingerprints have in common, 0 to
    1; always 1 for equal roots."""
    shared = F.size(F.array_intersect(_leaves(a), _leaves(b)))
    return F.when(root(a) == root(b), 1.0).otherwise(
        F.least(F.lit(1.0), 2.0 * shared / (F.size(_leaves(a)) + F.size(_leaves(b)))))


def root(print_: Column) -> Column:
    """The root hash of a fingerprint: equal for equal texts only."""
    return F.substring_index(print_, ":", 1)


def edited_paragraphs(a: Column, b: Column) -> Column:
    """Positions (section, paragraph; from 0) where the branches of two
    fingerprints differ, an empty list for equal texts."""
    def sections(x: Column) -> Column:
        return F.split(F.substring_index(x, ":", -1), "/")

    def differing(x: Column, y: Column) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size(x), F.size(y)) - 1)
        return F.filter(places, lambda i: ~F.get(x, i).eqNullSafe(F.get(y, i)))

    def paragraphs(i: Column) -> Column:
        one, two = (F.split(F.coalesce(F.get(sections(x), i), F.lit("")), ";") for x in (a, b))
        return F.transform(differing(one, two), lambda j: F.struct(i.alias("section"),
                                                                   j.alias("paragraph")))
    return F.flatten(F.transform(differing(sections(a), sections(b)), paragraphs))
