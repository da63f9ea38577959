"""Sort keys used by the report and the statement.

* Scan order of ledger rows: ordering id, date, parent account, entry id,
  texts by code point (Spark compares strings by UTF-8 bytes, which is code
  point order) and NULL first.
* Locale order of report lines: the Unicode Collation Algorithm's root locale
  (Spark's ``UNICODE`` collation), NULL read as ``''``, ties settled by code
  point.
* The statement's integer prefix of an ordering id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCAN_ORDER = ["ordering_id", "txn_date", "parent_account", "entry_id"]
LINE_TEXTS = ["ordering_id", "parent_account", "sub_account", "child_account"]


def scan_key(*extra: str) -> Column:
    """Struct whose natural order (NULL first) is the ledger scan order."""
    return F.struct(*[F.col(c) for c in SCAN_ORDER + list(extra)])


def collated(col: str | Column) -> Column:
    """Locale sort key: root-locale collation with NULL read as ''."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(F.coalesce(c, F.lit("")), "UNICODE")


def locale_order(cols: list[str]) -> list[Column]:
    """Collated keys for ``cols``, then the same texts by code point."""
    return [collated(c) for c in cols] + [F.coalesce(F.col(c), F.lit("")) for c in cols]


def integer_prefix(col: str | Column) -> Column:
    """Leading ASCII digits after optional blanks and sign, as an integer.

    ``1.5`` -> 1, ``7a`` -> 7, ``-1`` -> -1, ``03`` -> 3; NULL without digits.
    """
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_extract(c, r"(?U)^\s*([+-]?[0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))
