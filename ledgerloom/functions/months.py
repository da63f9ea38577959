"""The report's lenient month parameter.

The month arrives as text.  It is split on ``-`` and its first two parts are
read as decimal numbers (blanks around a number are allowed, an empty part
reads as 0).  When a part is missing or not a number, or the month is not a
whole number from 1 to 12, the parameter is unusable and every row is kept.
Otherwise only rows dated in that month are kept; the year must be a whole
four-digit number, so ``24-03`` or ``2024.5-03`` match nothing.

Parsing happens once on the driver, because the parameter is a scalar; the
resulting filter is a date range, which reaches the Parquet scan as pushed
filters (a text pattern on a cast date would not).
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


class MonthError(ValueError):
    """Raised for an unusable month when strict parsing is requested."""


@dataclass(frozen=True)
class MonthSpec:
    """Outcome of parsing: ``all_rows``, ``no_rows`` or a concrete month."""

    all_rows: bool
    year: int | None = None
    month: int | None = None

    @property
    def no_rows(self) -> bool:
        return not self.all_rows and self.year is None

    @property
    def first_day(self) -> dt.date | None:
        if self.year is None:
            return None
        return dt.date(self.year, self.month, 1)

    @property
    def next_first_day(self) -> dt.date | None:
        if self.year is None:
            return None
        if self.month == 12:
            return dt.date(self.year + 1, 1, 1)
        return dt.date(self.year, self.month + 1, 1)


def _read_number(part: str) -> float | None:
    text = part.strip()
    if text == "":
        return 0.0
    if not _NUMBER.match(text):
        return None
    return float(text)


def parse_month(month: str | None, *, strict: bool = False) -> MonthSpec:
    """Parse the month parameter; ``None`` means every row."""
    if month is None:
        return MonthSpec(all_rows=True)
    parts = month.split("-")
    numbers = [_read_number(p) for p in parts[:2]]
    usable = (
        len(parts) >= 2
        and None not in numbers
        and numbers[1].is_integer()
        and 1 <= numbers[1] <= 12
    )
    if not usable:
        if strict:
            raise MonthError(f"unusable month {month!r}")
        return MonthSpec(all_rows=True)
    year, mon = numbers
    if not year.is_integer() or not 1000 <= year <= 9999:
        return MonthSpec(all_rows=False)
    return MonthSpec(all_rows=False, year=int(year), month=int(mon))


def month_condition(spec: MonthSpec, date_col: str | Column = "txn_date") -> Column | None:
    """Filter condition for ``spec``; ``None`` when every row is kept."""
    if spec.all_rows:
        return None
    if spec.no_rows:
        return F.lit(False)
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (d >= F.lit(spec.first_day)) & (d < F.lit(spec.next_first_day))


def filter_month(df: DataFrame, month: str | None, *, date_col: str = "txn_date", strict: bool = False) -> DataFrame:
    """Keep the rows of one calendar month (see the module docstring)."""
    cond = month_condition(parse_month(month, strict=strict), date_col)
    return df if cond is None else df.filter(cond)


def month_start(date_col: str | Column = "txn_date") -> Column:
    """First day of the month of a date column."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.trunc(d, "month")
