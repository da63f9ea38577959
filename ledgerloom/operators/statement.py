"""Statement operators: income test, variance, subtotals, totals and ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.ordering import LINE_TEXTS, collated, integer_prefix, locale_order
from ledgerloom.operators.ledger import LINE_KEYS, account_lines, amount_sums
from ledgerloom.schemas import SUM_MONEY

# Parent-account words that mark an income category (matched as lower-case
# substrings of the parent account name).
INCOME_KEYWORDS = ("income", "revenue", "sales")


def is_income(parent: str | Column = "parent_account", keywords: Sequence[str] = INCOME_KEYWORDS) -> Column:
    """True when the lower-cased parent name contains any keyword."""
    p = F.lower(F.col(parent) if isinstance(parent, str) else parent)
    words = [k.lower() for k in keywords]
    if not words:
        return F.lit(False)
    test = p.contains(words[0])
    for w in words[1:]:
        test = test | p.contains(w)
    return F.coalesce(test, F.lit(False))


def classify_accounts(ledger: DataFrame, keywords: Sequence[str] = INCOME_KEYWORDS) -> DataFrame:
    """Every distinct (tenant, parent account) tagged as income or not."""
    return (
        ledger.select("client_id", "parent_account")
        .distinct()
        .withColumn("is_income", is_income("parent_account", keywords))
    )


def with_variance(lines: DataFrame) -> DataFrame:
    """``variance = actual - budget`` and its percentage of the signed budget.

    A zero budget gives a percentage of 0, not NULL.
    """
    variance = (F.col("actual") - F.col("budget_amount")).cast(SUM_MONEY)
    pct = F.when(F.col("budget_amount") == 0, F.lit(0.0)).otherwise(
        variance.cast("double") * F.lit(100.0) / F.col("budget_amount").cast("double")
    )
    return lines.withColumn("variance", variance).withColumn("variance_pct", pct)


def favorability(income: Column, variance: Column) -> tuple[Column, Column]:
    """(is_favorable, trend): income favorable at variance >= 0, expense at <= 0."""
    fav = F.when(income, variance >= 0).otherwise(variance <= 0)
    trend = F.when(variance >= 0, F.lit("up")).otherwise(F.lit("down"))
    return fav, trend


def with_favorability(lines: DataFrame, keywords: Sequence[str] = INCOME_KEYWORDS) -> DataFrame:
    df = lines if "variance" in lines.columns else with_variance(lines)
    df = df.withColumn("is_income", is_income("parent_account", keywords))
    fav, trend = favorability(F.col("is_income"), F.col("variance"))
    return df.withColumn("is_favorable", fav).withColumn("trend", trend)


def category_subtotals(ledger: DataFrame) -> DataFrame:
    """Sums and line count per (tenant, parent account).

    Built on the account lines, so only line aggregates reach this shuffle.
    """
    lines = account_lines(ledger)
    return lines.groupBy("client_id", "parent_account").agg(
        F.sum("actual").cast(SUM_MONEY).alias("actual"),
        F.sum("budget_amount").cast(SUM_MONEY).alias("budget_amount"),
        F.count(F.lit(1)).alias("line_count"),
    )


def grand_totals(ledger: DataFrame, tenants: DataFrame) -> DataFrame:
    """Plain sums per registered tenant, 0.00 for tenants without rows."""
    sums = ledger.groupBy("client_id").agg(*amount_sums())
    return (
        tenants.select("client_id")
        .join(sums, "client_id", "left")
        .select(
            "client_id",
            F.coalesce("actual", F.lit(0).cast(SUM_MONEY)).cast(SUM_MONEY).alias("total_actual"),
            F.coalesce("budget_amount", F.lit(0).cast(SUM_MONEY)).cast(SUM_MONEY).alias("total_budget"),
        )
    )


def statement_rollup(ledger: DataFrame, tenants: DataFrame) -> DataFrame:
    """Detail lines, a subtotal per category and a total per tenant, by level."""
    lines = account_lines(ledger).drop("row_count")
    detail = lines.select("client_id", F.lit("detail").alias("row_type"), *LINE_KEYS[1:], "actual", "budget_amount")
    sub = lines.groupBy("client_id", "parent_account").agg(
        F.sum("actual").cast(SUM_MONEY).alias("actual"), F.sum("budget_amount").cast(SUM_MONEY).alias("budget_amount")
    )
    subtotal = sub.select(
        "client_id",
        F.lit("subtotal").alias("row_type"),
        "parent_account",
        F.lit(None).cast("string").alias("sub_account"),
        F.lit(None).cast("string").alias("child_account"),
        "actual",
        "budget_amount",
    )
    totals = lines.groupBy("client_id").agg(
        F.sum("actual").alias("actual"), F.sum("budget_amount").alias("budget_amount")
    )
    total = (
        tenants.select("client_id")
        .join(totals, "client_id", "left")
        .select(
            "client_id",
            F.lit("total").alias("row_type"),
            F.lit(None).cast("string").alias("parent_account"),
            F.lit(None).cast("string").alias("sub_account"),
            F.lit(None).cast("string").alias("child_account"),
            F.coalesce("actual", F.lit(0)).cast(SUM_MONEY).alias("actual"),
            F.coalesce("budget_amount", F.lit(0)).cast(SUM_MONEY).alias("budget_amount"),
        )
    )
    return detail.unionByName(subtotal).unionByName(total)


def order_report(lines: DataFrame) -> DataFrame:
    """Add ``line_no``: per tenant, locale order of ordering id, parent, sub, child.

    The window is partitioned by tenant but sees account lines only, whose
    number is bounded by the chart of accounts, not by the ledger size.
    """
    order = Window.partitionBy("client_id").orderBy(*locale_order(LINE_TEXTS))
    return lines.withColumn("line_no", F.row_number().over(order))


def order_statement(report: DataFrame) -> DataFrame:
    """Add ``prefix``, ``category_no`` and ``item_no`` to numbered report lines.

    Lines order by (integer prefix, NULL last; line_no).  A category (equal
    parent account) follows its first line: (its prefix, NULL last; its
    collated ordering id when it has no prefix; its line_no).  Both steps are
    windows over the report, which is read once.
    """
    df = report.withColumn("prefix", integer_prefix("ordering_id"))
    line_key = [F.col("prefix").asc_nulls_last(), F.col("line_no").asc()]
    category = Window.partitionBy("client_id", "parent_account")
    df = df.withColumn("item_no", F.row_number().over(category.orderBy(*line_key)))
    first = F.min_by(
        F.struct("prefix", "ordering_id", "line_no"),
        F.struct(F.col("prefix").isNull(), F.col("prefix"), F.col("line_no")),
    ).over(category)
    df = df.withColumn("_first", first)
    first_ord = F.when(F.col("_first.prefix").isNull(), F.col("_first.ordering_id"))
    tenant_order = Window.partitionBy("client_id").orderBy(
        F.col("_first.prefix").asc_nulls_last(),
        collated(first_ord),
        F.col("_first.line_no"),
    )
    return df.withColumn("category_no", F.dense_rank().over(tenant_order)).drop("_first")
