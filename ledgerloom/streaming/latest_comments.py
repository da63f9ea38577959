"""Latest comment version per entry, maintained as versions stream in.

A streaming aggregate keeps, per (client_id, entry_id), the version with the
greatest non-NULL ``updated_at`` (ties to the highest ``comment_id``).  Spark
keeps that state in the checkpoint, so a restart resumes where it stopped,
and update mode emits only entries whose winner changed.  A late, older
version never wins because the state is a maximum.  Comments never expire,
so there is no watermark; use the RocksDB state store at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from ledgerloom.schemas import simple_schema

from ledgerloom.sources.sinks import read_back

LATEST_COLUMNS = ["client_id", "entry_id", "comment_id", "comment_text", "created_by", "created_at", "updated_at"]
UPDATE_SCHEMA = (
    "client_id string, entry_id string, comment_id string, comment_text string, "
    "created_by string, created_at timestamp, updated_at timestamp, batch_id bigint"
)


def latest_versions(versions: DataFrame) -> DataFrame:
    """Streaming (or batch) aggregate: the newest dated version per entry."""
    best = F.max(F.struct("updated_at", "comment_id", "comment_text", "created_by", "created_at"))
    return (
        versions.filter(F.col("updated_at").isNotNull())
        .groupBy("client_id", "entry_id")
        .agg(best.alias("b"))
        .select(
            "client_id",
            "entry_id",
            F.col("b.comment_id").alias("comment_id"),
            F.col("b.comment_text").alias("comment_text"),
            F.col("b.created_by").alias("created_by"),
            F.col("b.created_at").alias("created_at"),
            F.col("b.updated_at").alias("updated_at"),
        )
    )


def start_latest_comments(
    versions: DataFrame,
    updates_path: str,
    checkpoint: str,
    *,
    processing_time: str | None = None,
):
    """Start the query; each micro-batch's changed winners go to ``updates_path``.

    Updates are written per batch id with overwrite, so a replayed batch
    rewrites the same folder instead of adding rows twice.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_path}/batch_id={batch_id}")

    writer = (
        latest_versions(versions)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def current_latest(spark: SparkSession, updates_path: str) -> DataFrame:
    """The current winner per entry: the maximum over all emitted updates."""
    schema = simple_schema(UPDATE_SCHEMA)
    updates = read_back(spark, updates_path, schema)
    return latest_versions(updates).select(*LATEST_COLUMNS)
