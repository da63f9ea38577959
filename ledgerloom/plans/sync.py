"""Publishing the comment log to its warehouse replica.

The replica is a Parquet table partitioned by ``client_id``.  A sync stages
every registered tenant's versions (without ``comment_id``), checks the staged
count of each tenant against the log, and only then replaces the published
tenants' partitions.  With ``purge_empty``, registered tenants without
versions lose their replica rows too: each of their partitions is overwritten
with no rows, and all others stay as they are.  The audit counts the target
itself after publishing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.comments import latest_comments_view
from ledgerloom.operators.joins import registered
from ledgerloom.schemas import REPLICA
from ledgerloom.sources.sinks import JobOutput, clear_partitions, read_back, replace_partitions, write_table

REPLICA_COLUMNS = REPLICA.fieldNames()
LATEST_VIEW = "latest_comments"


class SyncCountMismatch(RuntimeError):
    """Staged rows differ from the log; the target was not touched."""


@dataclass
class SyncResult:
    target: DataFrame
    latest: DataFrame
    audit: DataFrame


def _replica_rows(comments: DataFrame) -> DataFrame:
    return comments.select(*REPLICA_COLUMNS)


def sync_comments(
    spark: SparkSession,
    comments: DataFrame,
    tenants: DataFrame,
    target: str,
    work: JobOutput,
    *,
    purge_empty: bool = False,
) -> SyncResult:
    """Publish a full snapshot of every registered tenant's comments to ``target``.

    ``target`` must already hold a replica table (possibly empty); ``work`` is
    a folder owned by this run for staging and the audit.
    """
    source = registered(comments, tenants)
    staging = work.path("staged")
    write_table(_replica_rows(source), staging)
    staged = read_back(spark, staging, REPLICA)

    source_counts = source.groupBy("client_id").agg(F.count(F.lit(1)).alias("source_rows"))
    staged_counts = staged.groupBy("client_id").agg(F.count(F.lit(1)).alias("staged_rows"))
    mismatched = source_counts.join(staged_counts, "client_id", "full").filter(
        ~F.col("source_rows").eqNullSafe(F.col("staged_rows"))
    )
    if not mismatched.isEmpty():
        raise SyncCountMismatch(f"staged counts differ from the log; see {staging}")

    replace_partitions(staged, target, ["client_id"])
    if purge_empty:
        held = spark.read.schema(REPLICA).parquet(target)
        clear_partitions(held, tenants.join(source_counts, "client_id", "left_anti"), "client_id")

    published = read_back(spark, target, REPLICA)
    published_counts = published.groupBy("client_id").agg(F.count(F.lit(1)).alias("published_rows"))
    audit = tenants.select("client_id").join(source_counts, "client_id", "left").join(published_counts, "client_id", "left")
    write_table(
        audit.select(
            "client_id",
            F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
            F.coalesce("published_rows", F.lit(0)).cast("bigint").alias("published_rows"),
            F.when(F.col("source_rows") > 0, "published").otherwise("skipped").alias("status"),
        ),
        work.path("audit"),
    )
    audit = spark.read.parquet(work.path("audit"))
    latest_path = f"{target.rstrip('/')}_{LATEST_VIEW}"
    write_table(latest_comments_view(published), latest_path)
    latest = read_back(spark, latest_path, REPLICA)
    latest.createOrReplaceTempView(LATEST_VIEW)
    return SyncResult(target=published, latest=latest, audit=audit)
