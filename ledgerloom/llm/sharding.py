"""Contiguous shards of nearly equal byte size.

Documents are ordered by id over range partitions.  Each partition's byte and
row totals give, by prefix sums, where it begins in the corpus, so every
document learns its global byte position without a global sort in one task.
The corpus is cut at equal byte targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.sources.sinks import materialize


def shard_by_bytes(
    docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's shard, ``0 .. shards-1``, in id order with nearly equal bytes.

    Returns ``(<id_col>, size, text_crc32, shard, slot)``: ``size`` is the text's
    UTF-8 length plus 1, ``slot`` counts the shard's rows from 0 without gaps.
    A document belongs where its middle byte falls, so a shard is off its target
    by at most one document.  A null text has no bytes (size 1, checksum 0).
    Rows that repeat an id stay neighbours; other columns are ignored; an empty
    table gives no rows; with fewer documents than shards some shards are empty.
    """
    text = F.col(text_col).cast("binary")
    sized = docs.select(
        F.col(id_col).alias("id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).cast("long").alias("crc"),
    )
    # Written twice on purpose: choosing range borders reads its input once more,
    # which should be the slim table and not the texts; and the partition number
    # has to stay fixed once totals have been taken by it.
    sized = materialize(sized, "shard-sizes")
    parts = materialize(
        sized.repartitionByRange("id").withColumn("part", F.spark_partition_id()), "shard-parts"
    )

    totals = parts.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    # One row per range partition.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    begins = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(everything).alias("all_bytes"),
    )

    so_far = Window.partitionBy("part").orderBy("id", "crc", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        parts.withColumn("bytes_here", F.sum("size").over(so_far))
        .withColumn("rows_here", F.count("*").over(so_far))
        .join(F.broadcast(begins), "part")
        .withColumn("middle_x2", 2 * (F.col("bytes_before") + F.col("bytes_here")) - F.col("size"))
        .withColumn("shard", F.expr(f"int(middle_x2 * {int(shards)} div (2 * all_bytes))"))
        .withColumn("position", F.col("rows_before") + F.col("rows_here") - 1)
    )
    firsts = placed.groupBy("shard").agg(F.min("position").alias("first"))  # one row per shard
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id_col),
        "size",
        F.col("crc").alias("text_crc32"),
        "shard",
        (F.col("position") - F.col("first")).alias("slot"),
    )
