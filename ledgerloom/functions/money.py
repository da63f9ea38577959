"""Display formatting of amounts and percentages (en-US).

Amounts print as ``-$1,234.50``: the sign first, a dollar sign, thousands
commas and two decimals, halves rounded away from zero; a value that rounds
to zero prints ``$0.00``.  Percentages print as ``-12.5%`` with one decimal
and thousands commas, never ``-0.0%``.  ``format_number`` rounds half-even,
so values are rounded half-up (away from zero on the absolute value) first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money_text(col: str | Column) -> Column:
    rounded = F.round(_c(col), 2)
    body = F.format_number(F.abs(rounded), 2)
    return F.when(rounded.isNull(), F.lit(None)).otherwise(
        F.concat(F.when(rounded < 0, F.lit("-")).otherwise(F.lit("")), F.lit("$"), body)
    )


def percent_text(col: str | Column) -> Column:
    rounded = F.round(_c(col).cast("double"), 1)
    body = F.format_number(F.abs(rounded), 1)
    return F.when(rounded.isNull(), F.lit(None)).otherwise(
        F.concat(F.when(rounded < 0, F.lit("-")).otherwise(F.lit("")), body, F.lit("%"))
    )


def month_title(first_day: str | Column) -> Column:
    """``March 2024`` for any date in March 2024."""
    return F.date_format(_c(first_day), "MMMM yyyy")
