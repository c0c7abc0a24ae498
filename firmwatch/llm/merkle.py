"""Document fingerprints as hash trees over sections, paragraphs and statements.

A text is cut without losing a character: into sections at blank lines, into
paragraphs at line breaks, and into statements at sentence ends or after
``STATEMENT`` characters.  Each node's hash covers its children's hashes, so
equal roots mean equal texts and a differing branch leads to the edit.  All
steps are built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most characters of a statement before its end marks.
STATEMENT = 32
_SECTION_START = r"(?<=\n\n)(?!\n)"
_PARAGRAPH_START = r"(?<=\n)(?!\n)"
_STATEMENT = rf"[^.!?]{{1,{STATEMENT}}}[.!?]*|[.!?]+"


def _statement_hashes(text: Column) -> Column:
    """Hashes of the statements, nested in paragraphs in sections."""

    def statements(paragraph: Column) -> Column:
        return F.transform(F.regexp_extract_all(paragraph, F.lit(_STATEMENT), F.lit(0)), lambda s: F.xxhash64(s))

    return F.transform(
        F.split(text, _SECTION_START), lambda section: F.transform(F.split(section, _PARAGRAPH_START), statements)
    )


def add_tree(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the hash tree of column ``text`` as struct column ``name``.

    Fields: ``root`` (64 hex digits), ``sections`` (a hash each), ``paragraphs``
    (hashes within sections) and ``statements`` (the distinct leaves).  A null
    text counts as empty.  Each level is a projection of its own, so that it is
    computed once.
    """
    leaves, paragraphs, sections = f"_{name}_leaves", f"_{name}_paragraphs", f"_{name}_sections"
    return (
        df.withColumn(leaves, _statement_hashes(F.coalesce(F.col(text), F.lit(""))))
        .withColumn(paragraphs, F.transform(leaves, lambda section: F.transform(section, lambda p: F.xxhash64(p))))
        .withColumn(sections, F.transform(paragraphs, lambda section: F.xxhash64(section)))
        .withColumn(
            name,
            F.struct(
                F.sha2(F.array_join(F.transform(sections, lambda h: F.hex(h)), ","), 256).alias("root"),
                F.col(sections).alias("sections"),
                F.col(paragraphs).alias("paragraphs"),
                F.array_distinct(F.flatten(F.flatten(leaves))).alias("statements"),
            ),
        )
        .drop(leaves, paragraphs, sections)
    )


def likeness(a: str, b: str) -> Column:
    """Share of statements that two trees have in common, from 0 to 1; 1 if the roots are equal."""
    left, right = F.col(f"{a}.statements"), F.col(f"{b}.statements")
    shared = 2.0 * F.size(F.array_intersect(left, right)) / F.greatest(F.size(left) + F.size(right), F.lit(1))
    return F.when(F.col(f"{a}.root") == F.col(f"{b}.root"), 1.0).otherwise(shared)


def first_difference(a: str, b: str) -> Column:
    """Where two trees part: ``section`` and ``paragraph``, counted from 1; null if the roots are equal.

    Only the first section whose hash differs is opened.
    """

    def first(left: Column, right: Column) -> Column:
        return F.array_position(F.zip_with(left, right, lambda x, y: x.eqNullSafe(y)), False).cast("int")

    section = first(F.col(f"{a}.sections"), F.col(f"{b}.sections"))

    def branch(tree: str) -> Column:
        return F.coalesce(F.get(F.col(f"{tree}.paragraphs"), section - 1), F.array().cast("array<bigint>"))

    return F.when(
        F.col(f"{a}.root") != F.col(f"{b}.root"), F.struct(section.alias("section"), first(branch(a), branch(b)).alias("paragraph"))
    )
