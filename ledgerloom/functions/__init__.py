"""Column expressions shared by the operators."""

from ledgerloom.functions.months import MonthSpec, filter_month, month_condition, month_start, parse_month
from ledgerloom.functions.money import money_text, month_title, percent_text
from ledgerloom.functions.ordering import collated, integer_prefix, locale_order, scan_key
from ledgerloom.functions.text import derived_table_name, display_name, empty_to_null, is_blank, preview, usable

__all__ = [
    "MonthSpec",
    "collated",
    "derived_table_name",
    "display_name",
    "empty_to_null",
    "filter_month",
    "integer_prefix",
    "is_blank",
    "locale_order",
    "money_text",
    "month_condition",
    "month_start",
    "month_title",
    "parse_month",
    "percent_text",
    "preview",
    "scan_key",
    "usable",
]
