"""Text expressions: blanks, tenant name derivations and comment previews."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_blank(col: str | Column) -> Column:
    """NULL or the empty string (whitespace counts as a value)."""
    c = _c(col)
    return c.isNull() | (c == F.lit(""))


def usable(col: str | Column) -> Column:
    """Not NULL and not the empty string."""
    return ~is_blank(col)


def empty_to_null(col: str | Column) -> Column:
    """Exactly ``''`` becomes NULL; every other value, blanks included, is kept."""
    return F.nullif(_c(col), F.lit(""))


def canonical_name(name: str | Column) -> Column:
    """One spelling for names that differ only in case or white space.

    Unicode white space, no-break spaces included, goes at both ends and becomes one
    space inside; letters become lower case.  Accents and punctuation stay.
    """
    single = F.regexp_replace(_c(name), r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(single, "^ | $", ""))


def derived_table_name(name: str | Column) -> Column:
    """Comment table name derived from a tenant name.

    Lower case, every run of Unicode whitespace (no-break spaces included)
    replaced by one ``_``, then ``_comments``.  No trimming and punctuation is
    kept, so a trailing blank leaves ``_`` before the suffix.
    """
    return F.concat(F.regexp_replace(F.lower(_c(name)), r"(?U)\s+", "_"), F.lit("_comments"))


def display_name(name: str | Column) -> Column:
    """``acme_corp_LLC`` -> ``Acme Corp LLC``: split on ``_``, raise each first letter."""
    parts = F.split(_c(name), "_", -1)
    return F.array_join(
        F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
        " ",
    )


def preview(text: str | Column, n: int) -> Column:
    """First ``n`` code points, with ``...`` only when the text was longer."""
    t = _c(text)
    return F.when(F.length(t) > n, F.concat(F.substring(t, 1, n), F.lit("..."))).otherwise(t)
