"""Operators on the versioned comment log and its warehouse replica.

Three meanings of "latest" are kept apart:

* :func:`latest_comment_per_entry` - exactly one version per entry, newest
  ``updated_at`` first with a NULL time winning (the source database's
  descending order), ties to the highest ``comment_id``.
* ``ledger.comment_aggs`` - per report line, the entry winner created last.
* :func:`latest_comments_view` - every replica row tied at the entry's newest
  non-NULL time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import preview

ENTRY_KEYS = ["client_id", "entry_id"]


def latest_comment_per_entry(comments: DataFrame) -> DataFrame:
    """One version per ``(client_id, entry_id)``: the most recently updated.

    Written as a ``max`` over a struct so that Spark reduces each entry
    map-side before the shuffle; ``comment_id`` is unique, so the order is
    total.
    """
    best = F.max(
        F.struct(
            F.col("updated_at").isNull().alias("undated"),
            "updated_at",
            "comment_id",
            "comment_text",
            "created_by",
            "created_at",
        )
    )
    return comments.groupBy(*ENTRY_KEYS).agg(best.alias("b")).select(
        *ENTRY_KEYS,
        F.col("b.comment_id").alias("comment_id"),
        F.col("b.comment_text").alias("comment_text"),
        F.col("b.created_by").alias("created_by"),
        F.col("b.created_at").alias("created_at"),
        F.col("b.updated_at").alias("updated_at"),
    )


def latest_comments_view(replica: DataFrame) -> DataFrame:
    """Replica rows whose ``updated_at`` equals their entry's newest, ties kept.

    Rows with a NULL entry id or time never appear; exact repeats appear as
    often as they are stored.
    """
    dated = replica.filter(F.col("entry_id").isNotNull() & F.col("updated_at").isNotNull())
    newest = dated.groupBy(*ENTRY_KEYS).agg(F.max("updated_at").alias("updated_at"))
    return dated.join(newest, [*ENTRY_KEYS, "updated_at"], "left_semi")


def comments_for_entries(comments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Versions whose ``(client_id, entry_id)`` equals that of some ledger row."""
    return comments.join(ledger.select(*ENTRY_KEYS), ENTRY_KEYS, "left_semi").select(*comments.columns)


def recent_comments(comments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most recently updated versions per tenant, numbered from 1.

    A ranking window with a limit: Spark keeps only the top ``k`` of each
    tenant per task before the shuffle, so a hot tenant moves ``k`` rows.
    """
    if k < 1:
        raise ValueError("k must be a positive integer")
    order = Window.partitionBy("client_id").orderBy(
        F.col("updated_at").desc_nulls_first(), F.col("comment_id").desc()
    )
    return (
        comments.withColumn("recency_no", F.row_number().over(order))
        .filter(F.col("recency_no") <= k)
        .select("client_id", "recency_no", "comment_id", "entry_id", "comment_text", "created_by", "updated_at")
    )


def comment_previews(comments: DataFrame, n: int = 30) -> DataFrame:
    """First ``n`` code points of each version, ``...`` only when cut."""
    return comments.select(
        "comment_id",
        "client_id",
        preview("comment_text", n).alias("preview"),
        (F.length("comment_text") > n).alias("is_cut"),
    )


def _strip(col: str):
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def orphan_comments(comments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Versions whose entry matches no ledger row of their tenant.

    ``near_match`` flags ids that match a ledger entry of the same tenant
    after trimming blanks at both ends and lower-casing both sides.
    """
    entries = ledger.select(*ENTRY_KEYS).distinct()
    orphans = comments.join(entries, ENTRY_KEYS, "left_anti")
    loose = entries.select("client_id", _strip("entry_id").alias("_loose")).distinct()
    return (
        orphans.withColumn("_loose", _strip("entry_id"))
        .join(loose.withColumn("near_match", F.lit(True)), ["client_id", "_loose"], "left")
        .select("comment_id", "client_id", "entry_id", F.coalesce("near_match", F.lit(False)).alias("near_match"))
    )


def relink_comments(comments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every version, those lost by the case or outer white space of their entry id led back to the ledger's entry.

    ``repair`` is ``linked`` for versions whose entry the tenant's ledger has as written,
    ``relinked`` where exactly one of its entries is alike, ``ambiguous`` where several are,
    and ``unknown`` where none is.  ``old_entry_id`` keeps the id from before.
    """
    entries = ledger.select(*ENTRY_KEYS).distinct()
    alike = entries.groupBy("client_id", _strip("entry_id").alias("_loose")).agg(
        F.count("*").alias("_alike"), F.min("entry_id").alias("_entry")
    )
    exact = entries.withColumn("_linked", F.lit(True))
    marked = comments.join(exact, ENTRY_KEYS, "left").withColumn("_loose", _strip("entry_id"))
    repair = (
        F.when(F.col("_linked"), "linked")
        .when(F.col("_alike") == 1, "relinked")
        .when(F.col("_alike") > 1, "ambiguous")
        .otherwise("unknown")
    )
    new_id = F.when(F.col("repair") == "relinked", F.col("_entry")).otherwise(F.col("entry_id"))
    return (
        marked.join(alike, ["client_id", "_loose"], "left")
        .withColumn("repair", repair)
        .select(
            "comment_id", "client_id", new_id.alias("entry_id"), "comment_text", "created_by", "created_at", "updated_at",
            F.col("entry_id").alias("old_entry_id"), "repair",
        )
    )


def comment_activity(comments: DataFrame) -> DataFrame:
    """Review activity per tenant and month of the version's last change.

    The month is that of ``updated_at``, else ``created_at``, in UTC whatever
    the session time zone; versions with neither are left out.  Counts
    versions, distinct entries and authors.
    """
    when = F.coalesce("updated_at", "created_at")
    session_zone = comments.sparkSession.conf.get("spark.sql.session.timeZone")
    utc_day = F.to_date(F.to_utc_timestamp(when, session_zone))
    return (
        comments.filter(when.isNotNull())
        .groupBy("client_id", F.trunc(utc_day, "month").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.countDistinct("entry_id").alias("entries"),
            F.countDistinct("created_by").alias("authors"),
        )
    )
