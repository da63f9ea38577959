"""Month parameter, formatting and name derivations."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.money import money_text, percent_text
from ledgerloom.functions.months import MonthError, parse_month
from ledgerloom.functions.ordering import integer_prefix
from ledgerloom.functions.text import derived_table_name, display_name, preview


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-03", (2024, 3)),
        ("2024-3", (2024, 3)),
        ("2024-03-15", (2024, 3)),
        (" 2024 - 03 ", (2024, 3)),
        ("2024.0-3.0", (2024, 3)),
        ("02024-03", (2024, 3)),
    ],
)
def test_month_names_a_month(text, expected):
    spec = parse_month(text)
    assert (spec.year, spec.month) == expected and not spec.all_rows


@pytest.mark.parametrize("text", [None, "2024", "2024-13", "abc", "2024-0", "2024-", "2024-3.5", "2024-x", "-", "-2024-03"])
def test_unusable_month_keeps_all(text):
    assert parse_month(text).all_rows


@pytest.mark.parametrize("text", ["24-03", "2024.5-03", "10000-01", "0-03"])
def test_month_matching_nothing(text):
    spec = parse_month(text)
    assert spec.no_rows


def test_strict_month_raises():
    with pytest.raises(MonthError):
        parse_month("2024-13", strict=True)


def test_money_and_percent_text(spark):
    df = spark.createDataFrame(
        [("1234.5", 12.45), ("-1234.5", -50.0), ("0.125", -0.04), ("-0.004", 1234.56), (None, None)],
        "amount string, pct double",
    ).select(F.col("amount").cast("decimal(28,3)").alias("amount"), "pct")
    got = [(r.m, r.p) for r in df.select(money_text("amount").alias("m"), percent_text("pct").alias("p")).collect()]
    assert got == [
        ("$1,234.50", "12.5%"),
        ("-$1,234.50", "-50.0%"),
        ("$0.13", "0.0%"),
        ("$0.00", "1,234.6%"),
        (None, None),
    ]


def test_integer_prefix(spark):
    values = ["1", "1.5", "03", " 4", "7a", "12b", "-1", "+5", "١", "a1", "", None]
    df = spark.createDataFrame([(v,) for v in values], "o string")
    got = [r.p for r in df.select(integer_prefix("o").alias("p")).collect()]
    assert got == [1, 1, 3, 4, 7, 12, -1, 5, None, None, None, None]


def test_tenant_name_derivations(spark):
    names = ["Acme Corp", "acme_corp_LLC", "Trailing ", "No Break  Space", "a__b", "Ünïcode Ltd."]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [(r.t, r.d) for r in df.select(derived_table_name("n").alias("t"), display_name("n").alias("d")).collect()]
    assert got == [
        ("acme_corp_comments", "Acme Corp"),
        ("acme_corp_llc_comments", "Acme Corp LLC"),
        ("trailing__comments", "Trailing "),
        ("no_break_space_comments", "No Break  Space"),
        ("a__b_comments", "A  B"),
        ("ünïcode_ltd._comments", "Ünïcode Ltd."),
    ]


def test_preview_counts_code_points(spark):
    df = spark.createDataFrame([("x" * 30,), ("x" * 31,), ("  \n",), ("😀" * 31,)], "t string")
    got = [r.p for r in df.select(preview("t", 30).alias("p")).collect()]
    assert got == ["x" * 30, "x" * 30 + "...", "  \n", "😀" * 30 + "..."]


def test_normalize_unifies_date_shapes_and_amounts(spark):
    from ledgerloom.operators.ledger import normalize_lines

    # Made-up raw lines: dates as text or a JSON wrapper, amounts as text.
    raw = spark.createDataFrame(
        [("c", None, "1", '{"value": "2024-03-05"}', "P", "", "x", "12.5", None, ""),
         ("c", "e", None, "2024-03-06", None, "s", "", "abc", "7", "hi"),
         ("c", "e", "2", "not a date", "P", None, None, None, None, None)],
        "client_id string, entry_id string, ordering_id string, txn_date string, parent_account string, "
        "sub_account string, child_account string, actual string, budget_amount string, comment_text string",
    )
    got = [tuple(r) for r in normalize_lines(raw).collect()]
    import datetime as dt
    from decimal import Decimal

    assert got == [
        ("c", "", "1", dt.date(2024, 3, 5), "P", None, "x", Decimal("12.50"), Decimal("0.00"), None),
        ("c", "e", "", dt.date(2024, 3, 6), "", "s", None, Decimal("0.00"), Decimal("7.00"), "hi"),
        ("c", "e", "2", None, "P", None, None, Decimal("0.00"), Decimal("0.00"), None),
    ]


def test_insert_missing_is_idempotent(spark):
    from ledgerloom.operators.tenants import insert_missing

    table = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    batch = spark.createDataFrame([("b", 9), ("c", 3), ("c", 3)], "k string, v int")
    once = insert_missing(table, batch, ["k"])
    twice = insert_missing(once, batch, ["k"])
    assert sorted(map(tuple, once.collect())) == [("a", 1), ("b", 2), ("c", 3)]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
