"""String expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c) -> Column:
    """Not null and not the empty string (blank text counts as present)."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def strip_ws(c) -> Column:
    """Remove leading and trailing white space, Unicode spaces, tabs and newlines included.

    Spark's ``trim`` only removes the ASCII space, hence the regex with ``(?U)``.
    """
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def first_line(c) -> Column:
    """Text before the first newline, trimmed of surrounding white space."""
    return strip_ws(F.substring_index(_col(c), "\n", 1))


def slug(c) -> Column:
    """URL slug of a product name: each white-space character as %20, '/' removed, '+' kept."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"(?U)\s", "%20"), "/", "")


def maker_of(platform) -> Column:
    """'Intel' when the platform text mentions intel in any case, else 'AMD' (null included)."""
    p = _col(platform)
    return F.when(F.coalesce(F.lower(p).contains("intel"), F.lit(False)), F.lit("Intel")).otherwise(F.lit("AMD"))


def uri_component(c) -> Column:
    """Percent-encode like ``encodeURIComponent``.

    ``url_encode`` (Java's form encoding) already writes UTF-8 bytes as upper-case
    %XX and keeps letters, digits and ``- _ . *``; it differs only in writing a
    space as ``+`` and in escaping ``! ~ ' ( )``, which are mapped back here.
    """
    enc = F.url_encode(_col(c))
    enc = F.regexp_replace(enc, r"\+", "%20")
    for raw, escaped in (("!", "%21"), ("~", "%7E"), ("'", "%27"), ("(", "%28"), (")", "%29")):
        enc = F.regexp_replace(enc, escaped, raw)
    return enc
