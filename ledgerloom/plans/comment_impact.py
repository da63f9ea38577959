"""What pending comment changes do to the monthly reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.months import month_start
from ledgerloom.functions.ordering import LINE_TEXTS, locale_order
from ledgerloom.operators.changes import apply_changes
from ledgerloom.operators.comments import ENTRY_KEYS, latest_comment_per_entry
from ledgerloom.operators.joins import registered
from ledgerloom.operators.ledger import LINE_KEYS, comment_aggs, representative_aggs, with_line_keys
from ledgerloom.sources.sinks import materialize

_LINE = ["client_id", "month_start", *LINE_KEYS[1:]]
_SHOWN = ["comment_text", "comment_by", "comment_date"]


def _latest(comments: DataFrame) -> DataFrame:
    return latest_comment_per_entry(comments).select(
        *ENTRY_KEYS,
        "comment_id",
        "comment_text",
        F.col("created_by").alias("comment_by"),
        F.col("created_at").alias("comment_date"),
    )


def _on_same_line(rows: DataFrame, lines: DataFrame, how: str) -> DataFrame:
    return rows.join(lines, [rows[c].eqNullSafe(lines[c]) for c in _LINE], how)


def _changed_entries(comments: DataFrame, validated: DataFrame) -> DataFrame:
    """Entries whose latest version differs after the changes, with that version (NULLs when none is left)."""
    named = validated.filter("reject_reason is null").select(*ENTRY_KEYS).distinct()
    stored = comments.join(named, ENTRY_KEYS, "left_semi")
    version = F.struct("comment_id", *_SHOWN)
    before = _latest(stored).select(*ENTRY_KEYS, version.alias("before"), F.lit(None).alias("after"))
    after = _latest(apply_changes(stored, validated)).select(*ENTRY_KEYS, F.lit(None).alias("before"), version.alias("after"))
    both = before.unionByName(after).groupBy(*ENTRY_KEYS).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    return both.filter(~F.col("before").eqNullSafe(F.col("after"))).select(*ENTRY_KEYS, "after.*")


def report_comment_changes(
    ledger: DataFrame, comments: DataFrame, validated: DataFrame, tenants: DataFrame
) -> DataFrame:
    """Report lines of any month that show another comment once ``validated`` changes are applied.

    The changes are followed from the entries whose latest version differs to the lines
    that hold these entries, and comments are worked out for those lines alone, before and
    after.  Line numbers need the other lines of the same tenant and month, but not their
    comments.
    """
    changed = materialize(_changed_entries(comments, validated), "changed-entries")
    dated = registered(ledger, tenants).filter("txn_date is not null").withColumn("month_start", month_start("txn_date"))
    rows = with_line_keys(dated)
    # Only postings whose entry has a comment, before or after, can show one: few of the ledger's, found once.
    entries = comments.select(*ENTRY_KEYS).unionByName(changed.select(*ENTRY_KEYS)).distinct()
    commented = rows.join(entries, ENTRY_KEYS, "left_semi").select(*_LINE, "entry_id", "ordering_id", "txn_date")
    commented = materialize(commented, "commented-postings")
    reached = commented.join(changed, ENTRY_KEYS, "left_semi").select(*_LINE).distinct()
    reached = materialize(_on_same_line(commented, reached, "left_semi"), "reached-lines")

    before = _latest(comments.join(reached, ENTRY_KEYS, "left_semi"))
    kept = before.join(changed, ENTRY_KEYS, "left_anti")
    after = kept.unionByName(changed.filter("comment_id is not null"))
    latest = before.withColumn("_new", F.lit(False)).unionByName(after.withColumn("_new", F.lit(True)))
    shown = reached.join(latest, ENTRY_KEYS).groupBy(*_LINE, "_new").agg(*comment_aggs())
    comment = F.struct(*_SHOWN)
    sides = shown.groupBy(*_LINE).agg(
        F.max(F.when(~F.col("_new"), comment)).alias("old"), F.max(F.when(F.col("_new"), comment)).alias("new")
    )
    sides = materialize(sides.filter(~F.col("old").eqNullSafe(F.col("new"))), "changed-lines")

    months = sides.select("client_id", "month_start").distinct()
    lines = rows.join(months, ["client_id", "month_start"], "left_semi").groupBy(*_LINE).agg(*representative_aggs())
    order = Window.partitionBy("client_id", "month_start").orderBy(*locale_order(LINE_TEXTS))
    numbered = lines.select(*_LINE, F.row_number().over(order).alias("line_no"))
    return _on_same_line(numbered, sides, "inner").select(
        numbered["client_id"],
        numbered["month_start"],
        "line_no",
        *[numbered[c] for c in LINE_KEYS[1:]],
        *[F.col(f"{side}.comment_{part}").alias(f"{side}_{part}") for side in ("old", "new") for part in ("text", "by", "date")],
    )
