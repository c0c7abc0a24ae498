"""Expressions that read stored vendor pages.

Pages arrive already rendered, so the extraction is a handful of JVM-side regex
and higher-order functions; no page is ever handed to Python.

Release pages: the release table is the first ``<table>`` holding a header cell
whose text is exactly ``Version``.  Its first body row is the first row after
that header row, with or without ``<tbody>``.  Cell one is the version and cell
two the date, after removing tags, reading ``&nbsp;`` as a space and trimming.

Listing pages: a script assigns ``allmodels`` an array of single-quoted
``['name', 'socket', 'platform']`` entries; the array ends at the first ``]]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmwatch.functions.text import strip_ws

# Error text of a fetched page whose release table cannot be read.
MISSING_TABLE_ERROR = "Version or date information not found."
# Error text of a listing page without a readable allmodels array.
MISSING_LISTING_ERROR = "Failed to find allmodels array in the page."

# A header cell whose visible text (tags removed, &nbsp; as space, trimmed) is exactly "Version".
# Tags and entities are read in any letter case, the text is not.
_BLANK = r"(?:\s|(?i:&nbsp;)|<[^>]*>)*"
_VERSION_HEADER = r"(?i:<th)\b[^>]*>" + _BLANK + r"Version" + _BLANK + r"(?i:</th>)"
# Any run of characters that does not cross the end of the table.
_IN_TABLE = r"(?:(?!(?i:</table>)).)*?"
# The page's first "Version" header cell, then either the rest of its row and the next row of the
# same table (captured), or, when that table has no further row, nothing: the second branch always
# matches, so the search never moves on to a later "Version" table.
_FIRST_BODY_ROW = (
    r"(?sU)" + _VERSION_HEADER
    + r"(?:" + _IN_TABLE + r"(?i:</tr>)" + _IN_TABLE + r"(?i:<tr)\b[^>]*>(" + _IN_TABLE + r")(?i:</tr>)|(?:(?!(?i:</table>)).)*)"
)
_FROM_VERSION_HEADER = r"(?sU)" + _VERSION_HEADER + r"(?:(?!(?i:</table>)).)*"
_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr>"
_CELL = r"(?is)<t[dh]\b[^>]*>(.*?)</t[dh]>"


def cell_text(c: Column) -> Column:
    """Visible text of a table cell: tags removed, &nbsp; as space, white space trimmed."""
    no_tags = F.regexp_replace(c, r"(?s)<[^>]*>", "")
    return strip_ws(F.regexp_replace(no_tags, r"(?i)&nbsp;", " "))


def release_cells(html) -> Column:
    """Struct ``(version, date_text)`` of the release table's first body row.

    Tables are not nested in these pages, so the first table with a "Version"
    header cell is the table holding the page's first such cell.  One regex
    pass finds that cell and the next row of its table; if that table has no
    body row the page has none, even when a later table is also headed
    "Version".  Fields are null when there is no such row; empty strings stay
    empty so callers can tell an empty cell from a missing one.
    """
    html = F.col(html) if isinstance(html, str) else html
    row = F.regexp_extract(html, _FIRST_BODY_ROW, 1)
    cells = F.regexp_extract_all(row, F.lit(_CELL), 1)
    return F.struct(cell_text(F.get(cells, 0)).alias("version"), cell_text(F.get(cells, 1)).alias("date_text"))


def release_table_rows(html) -> Column:
    """All body rows of the release table as ``array<struct<version, date_text>>``, missing cells empty.

    Null if the page has no release table; the first row is that of ``release_cells``.
    """
    html = F.col(html) if isinstance(html, str) else html
    from_header = F.regexp_extract(html, _FROM_VERSION_HEADER, 0)
    # The search starts inside the header row, so the rows after its end are the body.
    body = F.regexp_extract(from_header, r"(?is)^.*?</tr>(.*)", 1)
    rows = F.transform(F.regexp_extract_all(body, F.lit(_ROW), 1), lambda row: F.regexp_extract_all(row, F.lit(_CELL), 1))

    def cell(cells: Column, place: int) -> Column:
        return F.coalesce(cell_text(F.get(cells, F.lit(place))), F.lit(""))

    found = F.transform(rows, lambda cells: F.struct(cell(cells, 0).alias("version"), cell(cells, 1).alias("date_text")))
    return F.when(from_header != "", found)


def listing_array_text(html) -> Column:
    """Text of the allmodels array, from its opening bracket through the first ``]]``; null if absent."""
    html = F.col(html) if isinstance(html, str) else html
    found = F.regexp_extract(html, r"(?is)allmodels\s*=\s*(\[.*?\]\])", 1)
    return F.when(found != F.lit(""), found)


def listing_entries(array_text) -> Column:
    """The array's entries as ``array<array<string>>``; single quotes are read as JSON strings."""
    array_text = F.col(array_text) if isinstance(array_text, str) else array_text
    return F.from_json(
        array_text,
        "array<array<string>>",
        {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true", "allowUnquotedControlChars": "true"},
    )
