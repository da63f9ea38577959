"""The comment change feed: validation, tenant resolution and application.

A change is ``add``, ``revise`` or ``delete`` on one entry of one tenant,
named by the tenant's name as typed.  Changes to one entry apply in order of
(event time, change id), whatever order they arrived in; ``add`` and
``revise`` append a version whose ``comment_id`` is the change id, and
``delete`` removes every version the entry has at that point.

Batch application needs no sequential loop: an entry's final versions are its
appended versions newer than its last delete (plus the stored versions when
it has no delete), which is an aggregate and two joins.  The per-change
outcomes need running counts in event order, which is a window per entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import is_blank

OPS = ("add", "revise", "delete")
# Author stored on a revision, whoever sent it.
REVISION_AUTHOR = "User"
LOG_COLUMNS = ["comment_id", "client_id", "entry_id", "comment_text", "created_by", "created_at", "updated_at"]


def _unicode_trim(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def distinct_changes(feed: DataFrame) -> DataFrame:
    """One row per ``change_id``; replays are exact copies, so any one is kept."""
    return feed.dropDuplicates(["change_id"])


def tenant_name_index(tenants: DataFrame) -> DataFrame:
    """Lower-cased tenant name -> lowest client id and number of tenants."""
    return tenants.groupBy(F.lower("client_name").alias("_name_key")).agg(
        F.min("client_id").alias("client_id"), F.count(F.lit(1)).alias("matches")
    )


def resolve_tenant_names(df: DataFrame, tenants: DataFrame, name_col: str = "client_name") -> DataFrame:
    """Add ``client_id`` and ``matches`` by a case-insensitive, untrimmed name match."""
    index = tenant_name_index(tenants)
    return (
        df.withColumn("_name_key", F.lower(name_col))
        .join(index, "_name_key", "left")
        .drop("_name_key")
        .withColumn("matches", F.coalesce("matches", F.lit(0)).cast("bigint"))
    )


def resolve_feed_tenants(feed: DataFrame, tenants: DataFrame) -> DataFrame:
    """Each distinct typed tenant name with the tenant it resolves to."""
    names = feed.select("client_name").distinct()
    return resolve_tenant_names(names, tenants).select(
        "client_name",
        "client_id",
        F.col("client_id").isNotNull().alias("found"),
        "matches",
    )


def validate_changes(feed: DataFrame, tenants: DataFrame, *, refuse_whitespace: bool = False) -> DataFrame:
    """Distinct changes with ``op_norm``, resolved ``client_id`` and ``reject_reason``.

    The first reason that applies: ``bad_op``, ``missing_field``,
    ``unknown_client``.  Whitespace-only text is accepted unless
    ``refuse_whitespace`` makes it a missing field.
    """
    df = distinct_changes(feed).withColumn("op_norm", F.lower(_unicode_trim("op")))
    df = resolve_tenant_names(df, tenants)
    base_missing = is_blank("client_name") | is_blank("entry_id")
    no_text = is_blank("comment_text")
    if refuse_whitespace:
        no_text = no_text | (_unicode_trim("comment_text") == "")
    missing = (
        F.when(F.col("op_norm") == "add", base_missing | no_text | is_blank("created_by"))
        .when(F.col("op_norm") == "revise", base_missing | no_text)
        .otherwise(base_missing)
    )
    reason = (
        F.when(F.col("op_norm").isNull() | ~F.col("op_norm").isin(*OPS), F.lit("bad_op"))
        .when(missing, F.lit("missing_field"))
        .when(F.col("client_id").isNull(), F.lit("unknown_client"))
    )
    return df.withColumn("reject_reason", reason)


def _accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reject_reason").isNull()).select(
        "change_id",
        "client_id",
        "entry_id",
        F.col("op_norm").alias("op"),
        "comment_text",
        "created_by",
        "ts",
    )


def appended_versions(accepted: DataFrame, *, keep_author: bool = False) -> DataFrame:
    """The version each accepted add or revise appends, with its order key.

    A revision is signed ``REVISION_AUTHOR``; with ``keep_author``, by its sender if it names one.
    """
    reviser = F.lit(REVISION_AUTHOR)
    if keep_author:
        reviser = F.when(is_blank("created_by"), reviser).otherwise(F.col("created_by"))
    return accepted.filter(F.col("op") != "delete").select(
        F.col("change_id").alias("comment_id"),
        "client_id",
        "entry_id",
        "comment_text",
        F.when(F.col("op") == "revise", reviser).otherwise(F.col("created_by")).alias("created_by"),
        F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"),
        F.struct("ts", "change_id").alias("_pos"),
    )


def apply_changes(comments: DataFrame, validated: DataFrame, *, keep_author: bool = False) -> DataFrame:
    """The comment log after applying every accepted change."""
    accepted = _accepted(validated)
    last_delete = (
        accepted.filter(F.col("op") == "delete")
        .groupBy("client_id", "entry_id")
        .agg(F.max(F.struct("ts", "change_id")).alias("_last_delete"))
    )
    kept_stored = comments.select(*LOG_COLUMNS).join(last_delete, ["client_id", "entry_id"], "left_anti")
    appended = appended_versions(accepted, keep_author=keep_author).join(last_delete, ["client_id", "entry_id"], "left")
    kept_new = appended.filter(F.col("_last_delete").isNull() | (F.col("_pos") > F.col("_last_delete"))).select(
        *LOG_COLUMNS
    )
    return kept_stored.select(*LOG_COLUMNS).unionByName(kept_new)


def _present_before(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """For every accepted change, how many versions its entry has just before it.

    Versions just before change c are the stored ones (only if no delete
    precedes c) plus the appends after the last delete before c.  That is a
    running count per entry in (ts, change_id) order, computed in two levels
    so that no entry, however hot, is handled by one task:

    1. each entry's changes are cut into segments by event hour, and running
       counts are taken inside each (entry, segment);
    2. a window over each entry's segment summaries (a few rows per entry and
       hour) carries the counts and the last delete across segments.
    """
    keys = ["client_id", "entry_id"]
    ev = (
        accepted.withColumn("_seg", F.date_trunc("hour", "ts"))
        .withColumn("_app", (F.col("op") != "delete").cast("long"))
        .withColumn("_del", F.col("op") == "delete")
    )
    in_segment = (
        Window.partitionBy(*keys, "_seg").orderBy("ts", "change_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    ev = ev.withColumn("_app_before", F.coalesce(F.sum("_app").over(in_segment), F.lit(0)))
    ev = ev.withColumn("_app_at_delete", F.max(F.when(F.col("_del"), F.col("_app_before"))).over(in_segment))

    segments = ev.groupBy(*keys, "_seg").agg(
        F.sum("_app").alias("_a"), F.max(F.when(F.col("_del"), F.col("_app_before"))).alias("_at_last_delete")
    )
    by_segment = Window.partitionBy(*keys).orderBy("_seg")
    cum_incl = F.sum("_a").over(by_segment.rowsBetween(Window.unboundedPreceding, 0))
    segments = segments.withColumn("_cum_incl", cum_incl).withColumn(
        "_x", F.when(F.col("_at_last_delete").isNotNull(), F.col("_a") - F.col("_at_last_delete") - F.col("_cum_incl"))
    )
    earlier = by_segment.rowsBetween(Window.unboundedPreceding, -1)
    segments = segments.select(
        *keys,
        "_seg",
        (F.col("_cum_incl") - F.col("_a")).alias("_cum_excl"),
        F.last("_x", ignorenulls=True).over(earlier).alias("_carry_delete"),
    ).join(stored, keys, "left")
    ev = ev.join(segments, [*keys, "_seg"])
    present = (
        F.when(F.col("_app_at_delete").isNotNull(), F.col("_app_before") - F.col("_app_at_delete"))
        .when(F.col("_carry_delete").isNotNull(), F.col("_cum_excl") + F.col("_carry_delete") + F.col("_app_before"))
        .otherwise(F.coalesce("_stored", F.lit(0)) + F.col("_cum_excl") + F.col("_app_before"))
    )
    return ev.select("change_id", "op", present.alias("_present"))


def change_outcomes(comments: DataFrame, validated: DataFrame) -> DataFrame:
    """Outcome of every distinct change: created, revised, deleted, not_found or rejected."""
    accepted = _accepted(validated)
    stored = comments.groupBy("client_id", "entry_id").agg(F.count(F.lit(1)).alias("_stored"))
    ev = _present_before(accepted, stored)
    outcome = (
        F.when(F.col("op") == "add", F.lit("created"))
        .when(F.col("op") == "revise", F.when(F.col("_present") > 0, "revised").otherwise("created"))
        .otherwise(F.when(F.col("_present") > 0, "deleted").otherwise("not_found"))
    )
    applied = ev.select(
        "change_id",
        outcome.alias("outcome"),
        F.when(F.col("op") == "delete", F.col("_present").cast("bigint")).alias("deleted_count"),
    )
    return (
        validated.select("change_id", "client_id", "reject_reason")
        .join(applied, "change_id", "left")
        .select(
            "change_id",
            "client_id",
            F.coalesce("outcome", F.lit("rejected")).alias("outcome"),
            "reject_reason",
            "deleted_count",
        )
    )


def _single_op(batch: DataFrame, op: str) -> DataFrame:
    return batch.withColumn("op", F.lit(op))


def append_comments(
    comments: DataFrame, batch: DataFrame, tenants: DataFrame, *, refuse_whitespace: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Add a version per request (entry, text and author required).

    ``batch`` has the feed's columns; ``op`` is ignored.  Returns (log after,
    outcome per request).
    """
    validated = validate_changes(_single_op(batch, "add"), tenants, refuse_whitespace=refuse_whitespace)
    return apply_changes(comments, validated), change_outcomes(comments, validated)


def revise_comments(
    comments: DataFrame,
    batch: DataFrame,
    tenants: DataFrame,
    *,
    refuse_whitespace: bool = False,
    keep_author: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Append a revision per request: ``created`` when the entry had no version, else ``revised``."""
    validated = validate_changes(_single_op(batch, "revise"), tenants, refuse_whitespace=refuse_whitespace)
    return apply_changes(comments, validated, keep_author=keep_author), change_outcomes(comments, validated)


def delete_comments(comments: DataFrame, batch: DataFrame, tenants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove every version of each requested entry; ``deleted`` with a count, or ``not_found``."""
    validated = validate_changes(_single_op(batch, "delete"), tenants)
    return apply_changes(comments, validated), change_outcomes(comments, validated)


def rejected_changes(validated: DataFrame) -> DataFrame:
    """Quarantine: the distinct changes that were refused, with their reason."""
    return validated.filter(F.col("reject_reason").isNotNull()).drop("op_norm", "matches")


def _before(df: DataFrame, keys: list[str], time: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same keys that come earlier in ``order``.

    ``order`` begins with ``time`` (microseconds).  Sums run within each hour and
    are carried over the hours' totals, so a hot key is spread over many tasks.
    """
    hour = F.floor(F.col(time) / 3_600_000_000)
    df = df.withColumn("_value", value).withColumn("_hour", hour)
    within = Window.partitionBy(*keys, "_hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = df.groupBy(*keys, "_hour").agg(F.sum("_value").alias("_total"))
    hours = hours.select(*keys, "_hour", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_carried"))
    return (
        df.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
        .join(hours, [*keys, "_hour"])
        .withColumn(name, F.col("_carried") + F.col("_within"))
        .drop("_value", "_hour", "_total", "_carried", "_within")
    )


def feed_late_changes(feed: DataFrame) -> DataFrame:
    """Changes that arrived after a newer change of the same entry.

    An entry is (lower-cased tenant name, entry id).  Changes are never paired.
    Each gets its rank by event time within the entry, and two ranks differ first
    in one binary digit: the newer change has a 1 there, the older a 0, and all
    digits above are equal.  So for every digit that is 0, the earlier arrivals
    with the same digits above and a 1 there are the newer ones, a running count.
    An entry with n changes takes log2(n) such counts.
    """
    entry = ["_tenant_key", "entry_id"]
    df = (
        distinct_changes(feed)
        .filter("client_name is not null and entry_id is not null and ts is not null and arrived_at is not null")
        .select(
            "change_id",
            "entry_id",
            F.lower("client_name").alias("_tenant_key"),
            F.unix_micros("ts").alias("_ts"),
            F.unix_micros("arrived_at").alias("_arrived"),
        )
    )
    several = df.groupBy(*entry).agg(F.count(F.lit(1)).alias("_changes")).filter("_changes > 1")
    # Of changes with equal times the earlier arrival ranks lower, so it never counts as newer.
    ranked = _before(df.join(several, entry), entry, "_ts", ["_ts", "_arrived", "change_id"], F.lit(1), "_rank")
    digits = ranked.withColumn("_digit", F.explode(F.sequence(F.lit(0), F.length(F.bin(F.col("_changes") - 1)) - 1)))
    digits = digits.withColumn("_above", F.expr("shiftright(_rank, _digit + 1)")).withColumn(
        "_one", F.expr("shiftright(_rank, _digit) & 1")
    )
    counted = _before(
        digits, [*entry, "_digit", "_above"], "_arrived", ["_arrived", "change_id"], F.col("_one"), "_newer"
    )
    lag = F.col("_arrived") - F.col("_ts")
    return (
        counted.filter("_one = 0 and _newer > 0")
        .groupBy("change_id", "entry_id", F.floor(lag / 1_000_000).alias("lag_seconds"))
        .agg(F.sum("_newer").alias("newer_count"))
        .select("change_id", "entry_id", "newer_count", "lag_seconds")
    )
