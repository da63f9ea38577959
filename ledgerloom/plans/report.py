"""The monthly report and everything built on it.

``financial_report`` is one lazy plan: registered tenants' rows of the month
(a broadcast semi join and a date range pushed to the scan), each row joined
to its entry's latest comment version, then one aggregate per account line
that computes the sums, the representatives and the line's comment together,
and finally a per-tenant ranking window over the (few) account lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import money_text, month_title, percent_text
from ledgerloom.functions.months import filter_month, month_start, parse_month
from ledgerloom.functions.ordering import LINE_TEXTS, locale_order
from ledgerloom.operators.access import effective_access, eligible_users
from ledgerloom.operators.comments import latest_comment_per_entry
from ledgerloom.operators.joins import registered
from ledgerloom.operators.ledger import (
    COMMENT_COLUMNS,
    LINE_KEYS,
    amount_sums,
    attach_latest_comments,
    comment_aggs,
    representative_aggs,
    with_line_keys,
)
from ledgerloom.operators.statement import (
    INCOME_KEYWORDS,
    favorability,
    is_income,
    order_report,
    order_statement,
    with_variance,
)
from ledgerloom.schemas import REPORT_COLUMNS, SUM_MONEY
from ledgerloom.sources.sinks import materialize


def _lines(rows: DataFrame, comments: DataFrame | None, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Account lines with sums, representatives and the line's comment.

    Sums and representatives come from one aggregate over all rows; the
    comment from a second aggregate over the rows whose entry has a comment
    (an inner join), joined back per line.  Keeping the comment columns out
    of the large sort-based aggregate makes its rows smaller.
    """
    keys = [LINE_KEYS[0], *extra_keys, *LINE_KEYS[1:]]
    rows = with_line_keys(rows)
    base = rows.groupBy(*keys).agg(*amount_sums(), *representative_aggs())
    if comments is None:
        return attach_latest_comments(base, None).select(
            *keys, "actual", "budget_amount", "entry_id", "ordering_id", "txn_date", *COMMENT_COLUMNS
        )
    latest = latest_comment_per_entry(comments).select(
        "client_id",
        "entry_id",
        "comment_id",
        "comment_text",
        F.col("created_by").alias("comment_by"),
        F.col("created_at").alias("comment_date"),
    )
    commented = rows.join(latest, ["client_id", "entry_id"], "inner").groupBy(*keys).agg(*comment_aggs())
    same_line = [base[k].eqNullSafe(commented[k]) for k in keys]
    return base.join(commented, same_line, "left").select(
        *[base[k] for k in keys],
        "actual",
        "budget_amount",
        "entry_id",
        "ordering_id",
        "txn_date",
        *[commented[c] for c in COMMENT_COLUMNS],
    )


def financial_report(
    ledger: DataFrame,
    comments: DataFrame | None,
    tenants: DataFrame,
    month: str | None,
) -> DataFrame:
    """Ordered account lines of every registered tenant for one month.

    ``comments=None`` gives the report without comments.
    """
    rows = filter_month(registered(ledger, tenants), month)
    return order_report(_lines(rows, comments)).select(*REPORT_COLUMNS)


def report_totals(report: DataFrame, tenants: DataFrame) -> DataFrame:
    """Totals per registered tenant from its report lines, 0.00 when none."""
    sums = report.groupBy("client_id").agg(
        F.sum("actual").alias("total_actual"), F.sum("budget_amount").alias("total_budget")
    )
    return (
        tenants.select("client_id")
        .join(sums, "client_id", "left")
        .select(
            "client_id",
            F.coalesce("total_actual", F.lit(0)).cast(SUM_MONEY).alias("total_actual"),
            F.coalesce("total_budget", F.lit(0)).cast(SUM_MONEY).alias("total_budget"),
        )
    )


STATEMENT_COLUMNS = [
    "client_id",
    "row_type",
    "category_no",
    "item_no",
    "line_no",
    "parent_account",
    "sub_account",
    "child_account",
    "actual",
    "budget_amount",
    "variance",
    "variance_pct",
    "is_income",
    "is_favorable",
    "trend",
]


def statement_rows(
    report: DataFrame, tenants: DataFrame, keywords: Sequence[str] = INCOME_KEYWORDS
) -> DataFrame:
    """Statement rows plus each line's ``comment_text`` (NULL on other rows).

    One pass over the report: every line contributes to its own row, its
    category's subtotal and its tenant's total (a grouping-sets expansion),
    and one aggregate sums the contributions.  A full join with the registry
    adds a zero total for tenants without lines.
    """
    lines = order_statement(report)
    null_int, null_str = F.lit(None).cast("int"), F.lit(None).cast("string")
    levels = F.array(
        F.struct(
            F.lit("line").alias("row_type"),
            F.col("category_no"),
            F.col("item_no"),
            F.col("line_no"),
            F.col("parent_account"),
            F.col("sub_account"),
            F.col("child_account"),
            F.col("comment_text"),
        ),
        F.struct(
            F.lit("subtotal").alias("row_type"),
            F.col("category_no"),
            null_int.alias("item_no"),
            null_int.alias("line_no"),
            F.col("parent_account"),
            null_str.alias("sub_account"),
            null_str.alias("child_account"),
            null_str.alias("comment_text"),
        ),
        F.struct(
            F.lit("total").alias("row_type"),
            null_int.alias("category_no"),
            null_int.alias("item_no"),
            null_int.alias("line_no"),
            null_str.alias("parent_account"),
            null_str.alias("sub_account"),
            null_str.alias("child_account"),
            null_str.alias("comment_text"),
        ),
    )
    keys = ["row_type", "category_no", "item_no", "line_no", "parent_account", "sub_account", "child_account"]
    sums = (
        lines.select("client_id", F.explode(levels).alias("k"), "actual", "budget_amount")
        .groupBy("client_id", *[F.col(f"k.{c}").alias(c) for c in keys])
        .agg(
            F.sum("actual").cast(SUM_MONEY).alias("actual"),
            F.sum("budget_amount").cast(SUM_MONEY).alias("budget_amount"),
            F.max("k.comment_text").alias("comment_text"),
        )
    )
    registry = tenants.select("client_id")
    rows = sums.join(registry, "client_id", "right").select(
        "client_id",
        F.coalesce("row_type", F.lit("total")).alias("row_type"),
        *keys[1:],
        F.coalesce("actual", F.lit(0).cast(SUM_MONEY)).alias("actual"),
        F.coalesce("budget_amount", F.lit(0).cast(SUM_MONEY)).alias("budget_amount"),
        "comment_text",
    )
    rows = with_variance(rows)
    is_total = F.col("row_type") == "total"
    income = F.when(~is_total, is_income("parent_account", keywords))
    fav, trend = favorability(F.col("is_income"), F.col("variance"))
    return (
        rows.withColumn("is_income", income)
        .withColumn("is_favorable", F.when(is_total, F.col("actual") >= F.col("budget_amount")).otherwise(fav))
        .withColumn("trend", trend)
    )


def financial_statement(report: DataFrame, tenants: DataFrame, keywords: Sequence[str] = INCOME_KEYWORDS) -> DataFrame:
    """Lines, category subtotals and a grand total per tenant, each with variance."""
    return statement_rows(report, tenants, keywords).select(*STATEMENT_COLUMNS)


def _dash(col: str):
    return F.when(F.col(col).isNull() | (F.col(col) == ""), F.lit("—")).otherwise(F.col(col))


def format_statement(statement: DataFrame, month: str) -> DataFrame:
    """Export-ready text for every statement row (expects ``statement_rows``)."""
    spec = parse_month(month, strict=True)
    if spec.year is None:
        raise ValueError(f"month {month!r} names no calendar month")
    is_line = F.col("row_type") == "line"
    label = (
        F.when(F.col("row_type") == "subtotal", F.concat(F.lit("Total "), F.col("parent_account")))
        .when(F.col("row_type") == "total", F.lit("GRAND TOTAL"))
    )
    return statement.select(
        "client_id",
        "row_type",
        "category_no",
        "item_no",
        month_title(F.lit(spec.first_day)).alias("title"),
        label.alias("label"),
        F.when(is_line, F.col("parent_account")).alias("parent_text"),
        F.when(is_line, _dash("sub_account")).alias("sub_text"),
        F.when(is_line, _dash("child_account")).alias("child_text"),
        money_text("actual").alias("actual_text"),
        money_text("budget_amount").alias("budget_text"),
        money_text("variance").alias("variance_text"),
        percent_text("variance_pct").alias("pct_text"),
        F.when(is_line, _dash("comment_text")).alias("comment_out"),
    )


DOCUMENT_FIELDS = [
    "entry_id",
    "ordering_id",
    "parent_account",
    "sub_account",
    "child_account",
    "actual",
    "budget_amount",
    "comment_text",
    "comment_by",
    "comment_date",
]


def report_documents(report: DataFrame, tenants: DataFrame) -> DataFrame:
    """One JSON document per registered tenant: ordered lines and both totals.

    A tenant's document holds its account lines, whose number is bounded by
    its chart of accounts.  NULLs are written as JSON null, dates as
    ``YYYY-MM-DD`` and timestamps as ISO-8601 in UTC.
    """
    line = F.struct(
        F.col("line_no"),
        F.struct(*[F.col(c) for c in DOCUMENT_FIELDS], F.col("txn_date").alias("txnDate")).alias("doc"),
    )
    per_tenant = report.groupBy("client_id").agg(
        F.array_sort(F.collect_list(line)).alias("_lines"),
        F.sum("actual").alias("_ta"),
        F.sum("budget_amount").alias("_tb"),
    )
    docs = tenants.select("client_id").join(per_tenant, "client_id", "left")
    body = F.struct(
        F.coalesce(F.transform("_lines", lambda x: x["doc"]), F.array()).alias("data"),
        F.coalesce("_ta", F.lit(0)).cast(SUM_MONEY).alias("totalActual"),
        F.coalesce("_tb", F.lit(0)).cast(SUM_MONEY).alias("totalBudget"),
    )
    options = {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "dateFormat": "yyyy-MM-dd",
        "timeZone": "UTC",
    }
    return docs.select("client_id", F.to_json(body, options).alias("doc"))


def monthly_lines(ledger: DataFrame, comments: DataFrame | None, tenants: DataFrame) -> DataFrame:
    """The report of every month at once, keyed by ``month_start``.

    Each month is computed alone: lines, representatives, numbering and
    comments use only that month's rows.
    """
    rows = registered(ledger, tenants).filter(F.col("txn_date").isNotNull()).withColumn(
        "month_start", month_start("txn_date")
    )
    lines = _lines(rows, comments, extra_keys=["month_start"])
    order = Window.partitionBy("client_id", "month_start").orderBy(*locale_order(LINE_TEXTS))
    cols = [c for c in REPORT_COLUMNS if c != "client_id"]
    return lines.withColumn("line_no", F.row_number().over(order)).select("client_id", "month_start", *cols)


def month_sizes(rows: DataFrame) -> DataFrame:
    """Totals and number of report lines per tenant and ``month_start`` of ledger rows."""
    return (
        with_line_keys(rows)
        .groupBy("client_id", "month_start", *LINE_KEYS[1:])
        .agg(*amount_sums())
        .groupBy("client_id", "month_start")
        .agg(
            F.sum("actual").alias("total_actual"),
            F.sum("budget_amount").alias("total_budget"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )


def tenant_month_totals(ledger: DataFrame, tenants: DataFrame) -> DataFrame:
    """Totals and line counts per registered tenant and month, zero-filled.

    Months span the first to the last dated month of registered tenants.  The
    ledger is read once, into a written table with a row per tenant and month.
    Its bounds are one aggregate row; every tenant then gets the months of that
    span from a generator, so no join produces the grid.
    """
    rows = registered(ledger, tenants).filter(F.col("txn_date").isNotNull()).withColumn(
        "month_start", month_start("txn_date")
    )
    lines = materialize(month_sizes(rows), "tenant-months")
    bounds = lines.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi")).first()
    schema = "client_id string, month_start date, total_actual decimal(28,2), total_budget decimal(28,2), line_count bigint"
    if bounds is None or bounds["lo"] is None:
        return tenants.sparkSession.createDataFrame([], schema)
    grid = tenants.select(
        "client_id",
        F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]), F.expr("interval 1 month"))).alias(
            "month_start"
        ),
    )
    return grid.join(lines, ["client_id", "month_start"], "left").select(
        "client_id",
        "month_start",
        F.coalesce("total_actual", F.lit(0)).cast(SUM_MONEY).alias("total_actual"),
        F.coalesce("total_budget", F.lit(0)).cast(SUM_MONEY).alias("total_budget"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
    )


def statement_history(history: DataFrame, tenants: DataFrame) -> DataFrame:
    """The statement of every month of ``history`` (see :func:`monthly_lines`), each computed alone.

    A tenant and month together take the tenant's place in the statement, so all months
    are one plan.  Every tenant has a total in every month.
    """
    # One value per month, from the first booked one to the last.
    months = history.agg(F.collect_set("month_start").alias("_months"))
    each = tenants.select("client_id").join(months).select("client_id", F.explode("_months").alias("month_start"))
    key = F.struct("client_id", "month_start")
    rows = statement_rows(history.withColumn("client_id", key), each.select(key.alias("client_id")))
    return rows.select("client_id.*", *STATEMENT_COLUMNS[1:], "comment_text")


def carry_comments_forward(history: DataFrame) -> DataFrame:
    """For each report line without a comment, the one that the same account last showed in an earlier month.

    The window holds one row per month of an account line.
    """
    comment = F.struct(F.col("month_start").alias("from_month"), "comment_text", "comment_by", "comment_date")
    earlier = Window.partitionBy(*LINE_KEYS).orderBy("month_start").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(F.col("comment_text").isNotNull(), comment), ignorenulls=True).over(earlier)
    return (
        history.withColumn("_last", last)
        .filter("comment_text is null and _last is not null")
        .select("client_id", "month_start", "line_no", *LINE_KEYS[1:], "entry_id", "_last.*")
    )


def comment_coverage(history: DataFrame) -> DataFrame:
    """Per tenant and month, the share of report lines that carry a comment."""
    return (
        history.groupBy("client_id", "month_start")
        .agg(F.count(F.lit(1)).alias("line_count"), F.count("comment_text").alias("commented_lines"))
        .withColumn("coverage", F.col("commented_lines").cast("double") / F.col("line_count").cast("double"))
    )


def user_report(
    report: DataFrame,
    users: DataFrame,
    roles: DataFrame,
    grants: DataFrame,
    tenants: DataFrame,
    policy: str = "admin_or_grant",
) -> DataFrame:
    """Report rows each active user may see under ``policy``, keyed by user."""
    active = eligible_users(users, roles).select("user_id")
    access = effective_access(users, roles, grants, tenants, policy).join(active, "user_id", "left_semi")
    return access.select("user_id", "client_id").join(report, "client_id", "inner").select(
        "user_id", *REPORT_COLUMNS
    )


def top_variances(report: DataFrame, k: int = 10) -> DataFrame:
    """Per tenant, the ``k`` report lines with the largest absolute variance.

    Ties go to the lower ``line_no``.  A ranking window with a limit: Spark
    keeps the top ``k`` per tenant in each task before the shuffle.
    """
    if k < 1:
        raise ValueError("k must be a positive integer")
    lines = with_variance(report)
    order = Window.partitionBy("client_id").orderBy(F.abs("variance").desc(), F.col("line_no"))
    return (
        lines.withColumn("rank_no", F.row_number().over(order))
        .filter(F.col("rank_no") <= k)
        .select(
            "client_id",
            "rank_no",
            "line_no",
            "parent_account",
            "sub_account",
            "child_account",
            "actual",
            "budget_amount",
            "variance",
            "variance_pct",
        )
    )


def ytd_category_totals(ledger: DataFrame, tenants: DataFrame, month: str) -> DataFrame:
    """Per registered tenant and category: the month's and the year-to-date sums.

    The year runs from 1 January to the end of ``month`` (which must name a
    calendar month); both ranges reach the scan as one date range.
    """
    spec = parse_month(month, strict=True)
    if spec.year is None:
        raise ValueError(f"month {month!r} names no calendar month")
    year_start = dt.date(spec.year, 1, 1)
    rows = registered(ledger, tenants).filter(
        (F.col("txn_date") >= F.lit(year_start)) & (F.col("txn_date") < F.lit(spec.next_first_day))
    )
    in_month = F.col("txn_date") >= F.lit(spec.first_day)
    zero = F.lit(0).cast("decimal(18,2)")
    actual, budget = F.coalesce("actual", zero), F.coalesce("budget_amount", zero)
    sums = rows.groupBy("client_id", "parent_account").agg(
        F.sum(F.when(in_month, actual).otherwise(zero)).cast(SUM_MONEY).alias("month_actual"),
        F.sum(F.when(in_month, budget).otherwise(zero)).cast(SUM_MONEY).alias("month_budget"),
        F.sum(actual).cast(SUM_MONEY).alias("ytd_actual"),
        F.sum(budget).cast(SUM_MONEY).alias("ytd_budget"),
    )
    return sums.withColumn("ytd_variance", (F.col("ytd_actual") - F.col("ytd_budget")).cast(SUM_MONEY))


def unbudgeted_lines(report: DataFrame) -> DataFrame:
    """Report lines with bookings but a zero budget.

    Their variance percentage is shown as 0, which hides them in a review
    sorted by percentage; this lists them with their actual amount.
    """
    return report.filter((F.col("budget_amount") == 0) & (F.col("actual") != 0)).select(
        "client_id", "line_no", "parent_account", "sub_account", "child_account", "actual", "comment_text"
    )
