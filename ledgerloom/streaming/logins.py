"""Users' last login, kept current as login events stream in.

Successful logins are de-duplicated on ``login_id`` (a redelivered event
counts once) and reduced per email to the latest time and a count.  Both are
Spark state kept in the checkpoint, so a restart resumes without counting an
event twice, and a late, older event can raise the count but never lowers
the latest time.  There is no watermark, because late events must count; the
de-duplication state grows with the number of logins (RocksDB at scale).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from ledgerloom.schemas import simple_schema

from ledgerloom.operators.users import record_logins
from ledgerloom.sources.sinks import read_back

UPDATE_SCHEMA = simple_schema("email string, latest timestamp, n bigint, batch_id bigint")


def login_totals(events: DataFrame) -> DataFrame:
    """Per email: latest successful login and number of distinct successful logins."""
    return (
        events.filter(F.col("outcome") == "success")
        .dropDuplicates(["login_id"])
        .groupBy("email")
        .agg(F.max("ts").alias("latest"), F.count(F.lit(1)).alias("n"))
    )


def start_login_tracker(events: DataFrame, updates_path: str, checkpoint: str, *, processing_time: str | None = None):
    """Start the query; changed per-email totals of each batch go to ``updates_path``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_path}/batch_id={batch_id}")

    writer = (
        login_totals(events)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def last_seen(spark: SparkSession, users: DataFrame, roles: DataFrame, updates_path: str) -> DataFrame:
    """Per user: last login and login count from the latest emitted totals.

    Totals only grow, so the latest value per email is the maximum over all
    emitted updates.
    """
    updates = read_back(spark, updates_path, UPDATE_SCHEMA)
    per_email = updates.groupBy("email").agg(F.max("latest").alias("_latest"), F.max("n").alias("_n"))
    return record_logins(users, roles, per_email=per_email)
