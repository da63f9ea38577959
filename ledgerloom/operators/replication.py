"""Comparing the comment log with its warehouse replica."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _counts(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("client_id").agg(F.count(F.lit(1)).alias(name))


def reconcile_counts(comments: DataFrame, replica: DataFrame) -> DataFrame:
    """Row counts per tenant in the log and in the replica, and whether they match."""
    both = _counts(comments, "source_rows").join(_counts(replica, "replica_rows"), "client_id", "full")
    return both.select(
        "client_id",
        F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce("replica_rows", F.lit(0)).cast("bigint").alias("replica_rows"),
    ).withColumn("matches", F.col("source_rows") == F.col("replica_rows"))


def replica_differences(comments: DataFrame, replica: DataFrame) -> DataFrame:
    """Comment versions that the log and the replica hold a different number of times.

    A version is known by all columns but ``comment_id``, which the replica lacks; NULL
    equals NULL.  Both tables go through one aggregate that counts their rows apart, so
    nothing is joined, and versions with many copies are combined before the shuffle.
    """
    content = ["client_id", "entry_id", "comment_text", "created_by", "created_at", "updated_at"]
    both = comments.select(*content, F.lit(1).alias("_source"), F.lit(0).alias("_replica")).unionByName(
        replica.select(*content, F.lit(0).alias("_source"), F.lit(1).alias("_replica"))
    )
    counts = both.groupBy(*content).agg(F.sum("_source").alias("source_rows"), F.sum("_replica").alias("replica_rows"))
    return counts.filter("source_rows <> replica_rows")


def replication_audit(tenants: DataFrame, comments: DataFrame, replica: DataFrame) -> DataFrame:
    """Replication status per tenant id found in the registry, the log or the replica."""
    counts = reconcile_counts(comments, replica)
    reg = tenants.select("client_id", "client_name", F.lit(True).alias("is_registered"))
    df = reg.join(counts, "client_id", "full").select(
        "client_id",
        "client_name",
        F.coalesce("is_registered", F.lit(False)).alias("is_registered"),
        F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce("replica_rows", F.lit(0)).cast("bigint").alias("replica_rows"),
    )
    status = (
        F.when(~F.col("is_registered"), "unregistered")
        .when((F.col("source_rows") == 0) & (F.col("replica_rows") == 0), "empty")
        .when(F.col("source_rows") == 0, "stale_replica")
        .when(F.col("replica_rows") == 0, "not_synced")
        .when(F.col("source_rows") == F.col("replica_rows"), "in_sync")
        .otherwise("count_mismatch")
    )
    return df.withColumn("status", status)
