"""Ledger operators: normalisation, account lines and their representatives.

A *line* is ``(client_id, parent_account, sub_account, child_account)`` where
an empty sub or child account counts as NULL.  Names compare exactly.  All
line-level results are aggregates, so Spark combines them map-side before the
shuffle and a hot tenant is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.ordering import SCAN_ORDER, scan_key
from ledgerloom.functions.text import empty_to_null
from ledgerloom.schemas import MONEY, SUM_MONEY

LINE_KEYS = ["client_id", "parent_account", "sub_account", "child_account"]
COMMENT_COLUMNS = ["comment_id", "comment_text", "comment_by", "comment_date"]


def coerce_date(col: str | Column) -> Column:
    """A date from a DATE, a ``yyyy-MM-dd`` text or a JSON ``{"value": ...}`` wrapper.

    Unreadable values give NULL (ANSI-safe ``try_to_date``).
    """
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    wrapped = F.get_json_object(text, "$.value")
    return F.try_to_date(F.substring(F.coalesce(wrapped, text), 1, 10), "yyyy-MM-dd")


def normalize_lines(ledger: DataFrame) -> DataFrame:
    """Coerce raw rows to the report's line shape.

    Missing entry id, ordering id and parent become ``''``; an empty sub or
    child account becomes NULL; missing amounts become 0.00.  Nothing is
    trimmed or re-cased, so applying it twice changes nothing.  Report lines
    that carry comment fields get ``''`` there turned into NULL as well, and a
    date stored as text or as a JSON ``{"value": ...}`` wrapper becomes a DATE.
    """
    extra = [empty_to_null(c).alias(c) for c in ("comment_text", "comment_by") if c in ledger.columns]
    date = F.col("txn_date") if dict(ledger.dtypes).get("txn_date") == "date" else coerce_date("txn_date")
    return ledger.select(
        "client_id",
        F.coalesce("entry_id", F.lit("")).alias("entry_id"),
        F.coalesce("ordering_id", F.lit("")).alias("ordering_id"),
        date.alias("txn_date"),
        F.coalesce("parent_account", F.lit("")).alias("parent_account"),
        empty_to_null("sub_account").alias("sub_account"),
        empty_to_null("child_account").alias("child_account"),
        F.coalesce(F.col("actual").try_cast(MONEY), F.lit(0).cast(MONEY)).alias("actual"),
        F.coalesce(F.col("budget_amount").try_cast(MONEY), F.lit(0).cast(MONEY)).alias("budget_amount"),
        *extra,
    )


def with_line_keys(ledger: DataFrame) -> DataFrame:
    """Replace empty sub and child accounts by NULL so that they group alike."""
    return ledger.withColumn("sub_account", empty_to_null("sub_account")).withColumn(
        "child_account", empty_to_null("child_account")
    )


def amount_sums() -> list[Column]:
    """Sums of actual and budget with NULL as 0, as DECIMAL(28,2)."""
    return [
        F.sum(F.coalesce("actual", F.lit(0).cast(MONEY))).cast(SUM_MONEY).alias("actual"),
        F.sum(F.coalesce("budget_amount", F.lit(0).cast(MONEY))).cast(SUM_MONEY).alias("budget_amount"),
    ]


def representative_aggs() -> list[Column]:
    """Entry and ordering id of the first row in scan order; first non-NULL date.

    The date comes from the first row that has one, which need not be the
    line's earliest date.  Ties in scan order are identical in every column
    that is read, so the result is deterministic.
    """
    first = F.min(scan_key())
    first_dated = F.min(F.when(F.col("txn_date").isNotNull(), F.struct("ordering_id", "txn_date")))
    return [
        first["entry_id"].alias("entry_id"),
        first["ordering_id"].alias("ordering_id"),
        first_dated["txn_date"].alias("txn_date"),
    ]


def comment_aggs() -> list[Column]:
    """The line's comment: of its entries' latest versions, the one created last.

    Expects ``comment_*`` columns from :func:`attach_latest_comments`.  A NULL
    creation time counts as 1970-01-01; ties go to the row first in scan
    order.  Rows without a comment are skipped (their ordering is NULL).
    """
    created = F.coalesce(F.unix_micros("comment_date"), F.lit(0))
    rank = F.when(
        F.col("comment_id").isNotNull(),
        F.struct((-created).alias("t"), *[F.col(c) for c in SCAN_ORDER]),
    )
    chosen = F.min_by(F.struct(*[F.col(c) for c in COMMENT_COLUMNS]), rank)
    return [chosen[c].alias(c) for c in COMMENT_COLUMNS]


def account_lines(ledger: DataFrame) -> DataFrame:
    """Sums of actual and budget and the row count per line."""
    return (
        with_line_keys(ledger)
        .groupBy(*LINE_KEYS)
        .agg(*amount_sums(), F.count(F.lit(1)).alias("row_count"))
    )


def line_representatives(ledger: DataFrame) -> DataFrame:
    return with_line_keys(ledger).groupBy(*LINE_KEYS).agg(*representative_aggs())


def line_members(ledger: DataFrame) -> DataFrame:
    """Entry ids and non-NULL dates behind each line, in scan order, repeats kept.

    A drill-down of one line is bounded by that line's rows; this is not on
    the report path.
    """
    rows = with_line_keys(ledger).withColumn("k", scan_key())
    members = F.array_sort(F.collect_list(F.struct(F.col("k"), F.col("entry_id"), F.col("txn_date"))))
    return (
        rows.groupBy(*LINE_KEYS)
        .agg(members.alias("m"))
        .select(
            *LINE_KEYS,
            F.transform("m", lambda x: x["entry_id"]).alias("entry_ids"),
            F.filter(F.transform("m", lambda x: x["txn_date"]), lambda d: d.isNotNull()).alias("txn_dates"),
        )
    )


def attach_latest_comments(ledger: DataFrame, latest: DataFrame | None) -> DataFrame:
    """Each ledger row with its entry's latest comment version, or NULLs.

    ``latest`` must hold one row per ``(client_id, entry_id)`` (see
    ``comments.latest_comment_per_entry``), so the row count never changes
    and sums are unaffected.  ``None`` means no comment source.
    """
    if latest is None:
        return ledger.select(
            "*",
            *[F.lit(None).cast("string").alias(c) for c in COMMENT_COLUMNS[:3]],
            F.lit(None).cast("timestamp").alias("comment_date"),
        )
    right = latest.select(
        "client_id",
        "entry_id",
        "comment_id",
        "comment_text",
        F.col("created_by").alias("comment_by"),
        F.col("created_at").alias("comment_date"),
    )
    return ledger.join(right, ["client_id", "entry_id"], "left")


def line_comments(ledger: DataFrame, latest: DataFrame) -> DataFrame:
    """Per line, the latest comment among its entries (NULLs when none).

    Only rows whose entry has a comment take part in the (sort-based)
    comment aggregate: an inner join keeps them, and the result is joined
    onto the distinct lines, which a hash aggregate finds cheaply.
    """
    rows = with_line_keys(ledger)
    right = latest.select(
        "client_id",
        "entry_id",
        "comment_id",
        "comment_text",
        F.col("created_by").alias("comment_by"),
        F.col("created_at").alias("comment_date"),
    )
    commented = rows.join(right, ["client_id", "entry_id"], "inner").groupBy(*LINE_KEYS).agg(*comment_aggs())
    lines = rows.select(*LINE_KEYS).distinct()
    same_line = [lines[k].eqNullSafe(commented[k]) for k in LINE_KEYS]
    return lines.join(commented, same_line, "left").select(
        *[lines[k] for k in LINE_KEYS], *[commented[c] for c in COMMENT_COLUMNS]
    )
