"""Continuous application of the comment change feed, with replica refresh.

The feed is read as a file stream in arrival order and de-duplicated on
``change_id`` by Spark's streaming de-duplication, whose state lives in the
checkpoint, so a replayed change counts once across batches and restarts.
Each micro-batch, in ``foreachBatch``:

1. validates and resolves the tenant (``operators.changes``), writing refused
   changes to a quarantine folder with their reason;
2. appends the batch's new versions and its deletes (tombstones) to the
   state, one folder per tenant and batch id, so a replayed batch rewrites its
   own folders instead of applying twice;
3. reads the state of the tenants that the batch touched and republishes their
   replica partitions, clearing those left without versions.  The state and
   the replica of other tenants are neither read nor written.

The current log is always "stored and appended versions not removed by a
later delete of the same entry", so a late change takes its place by event
time: a late, older add stays deleted by a newer delete.  Progress is kept in
the stream's checkpoint, which belongs to the state and may not be replaced.

:func:`compact` merges the stored log and everything appended since into a new base:
the current versions, each with its place in the order of changes, and every entry's
last delete.  Two places for a base are used in turn, and a base counts only once its
entry in the list of bases is written, so the old one stays readable until then.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.operators import changes as ch
from ledgerloom.schemas import REPLICA, simple_schema
from ledgerloom.sources.sinks import clear_partitions, read_back, replace_partitions, write_table

VERSION_SCHEMA = simple_schema(
    "comment_id string, client_id string, entry_id string, comment_text string, created_by string, "
    "created_at timestamp, updated_at timestamp, pos_ts timestamp, pos_id string, batch_id bigint"
)
TOMBSTONE_SCHEMA = simple_schema(
    "client_id string, entry_id string, pos_ts timestamp, pos_id string, batch_id bigint"
)
BASE_SCHEMA = simple_schema("generation bigint, through bigint, slot string")
STORED_BATCH = -1


@dataclass(frozen=True)
class SyncState:
    """Folders of one running sync: state, quarantine and the replica target."""

    root: str
    replica: str

    @property
    def versions(self) -> str:
        return f"{self.root}/versions"

    @property
    def tombstones(self) -> str:
        return f"{self.root}/tombstones"

    @property
    def bases(self) -> str:
        return f"{self.root}/bases"

    def base(self, slot: str, name: str) -> str:
        return f"{self.root}/base-{slot}/{name}"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def initialise(spark: SparkSession, state: SyncState, stored_log: DataFrame) -> None:
    """Record the log at start as the first base (the versions no change precedes)."""
    rows = stored_log.select(
        *ch.LOG_COLUMNS,
        F.lit(None).cast("timestamp").alias("pos_ts"),
        F.lit(None).cast("string").alias("pos_id"),
        F.lit(STORED_BATCH).cast("bigint").alias("batch_id"),
    )
    _write_base(spark, state, rows, spark.createDataFrame([], TOMBSTONE_SCHEMA), 0, STORED_BATCH)
    _clear_appended(spark, state)


def _write_base(
    spark: SparkSession, state: SyncState, versions: DataFrame, tombstones: DataFrame, generation: int, through: int
) -> None:
    slot = "even" if generation % 2 == 0 else "odd"
    for name, rows in (("versions", versions), ("tombstones", tombstones)):
        # As many files as the size calls for, each tenant's rows together, so that scans skip the rest.
        rows = rows.hint("rebalance", "client_id").sortWithinPartitions("client_id", "entry_id")
        write_table(rows, state.base(slot, name))
    entry = spark.createDataFrame([(generation, through, slot)], BASE_SCHEMA)
    replace_partitions(entry, state.bases, ["slot"])


def _clear_appended(spark: SparkSession, state: SyncState) -> None:
    for path, schema in ((state.versions, VERSION_SCHEMA), (state.tombstones, TOMBSTONE_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("overwrite").partitionBy("client_id", "batch_id").parquet(path)


def _last_base(spark: SparkSession, state: SyncState) -> Row:
    return read_back(spark, state.bases, BASE_SCHEMA).orderBy(F.desc("generation")).first()


def _append(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's rows by tenant; writing the same batch again replaces them."""
    replace_partitions(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, ["client_id", "batch_id"])


def _state_rows(
    spark: SparkSession, state: SyncState, before_batch: int | None, clients: list[str] | None
) -> tuple[DataFrame, DataFrame]:
    """Versions and deletes of the last base and of the batches after it."""
    base = _last_base(spark, state)

    def both(name: str, appended: str, schema: StructType) -> DataFrame:
        later = read_back(spark, appended, schema).filter(F.col("batch_id") > base["through"])
        if before_batch is not None:
            later = later.filter(F.col("batch_id") <= before_batch)
        rows = read_back(spark, state.base(base["slot"], name), schema).unionByName(later)
        return rows if clients is None else rows.filter(F.col("client_id").isin(clients))

    return both("versions", state.versions, VERSION_SCHEMA), both("tombstones", state.tombstones, TOMBSTONE_SCHEMA)


def _last_deletes(tombstones: DataFrame) -> DataFrame:
    return tombstones.groupBy("client_id", "entry_id").agg(F.max(F.struct("pos_ts", "pos_id")).alias("_last"))


def _alive(versions: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Versions not removed by a later delete of the same entry.

    Stored versions (no position) are removed by any delete of their entry.
    """
    joined = versions.join(_last_deletes(tombstones), ["client_id", "entry_id"], "left")
    pos = F.struct(F.col("pos_ts"), F.col("pos_id"))
    alive = F.col("_last").isNull() | (F.col("pos_ts").isNotNull() & (pos > F.col("_last")))
    return joined.filter(alive).select(*versions.columns)


def current_log(
    spark: SparkSession, state: SyncState, before_batch: int | None = None, clients: list[str] | None = None
) -> DataFrame:
    """The log as it stands after all batches, or those up to ``before_batch``; of ``clients`` only, when given."""
    return _alive(*_state_rows(spark, state, before_batch, clients)).select(*ch.LOG_COLUMNS)


def base_log(spark: SparkSession, state: SyncState) -> DataFrame:
    """The log as of the last compaction, read from its base alone."""
    base = _last_base(spark, state)
    return read_back(spark, state.base(base["slot"], "versions"), VERSION_SCHEMA).select(*ch.LOG_COLUMNS)


def compact(spark: SparkSession, state: SyncState, through: int) -> None:
    """Merge everything up to batch ``through``, the last one applied, into a new base.

    Runs between micro-batches.  The log does not change, and a merged batch that is
    delivered again adds nothing.  When interrupted, the old base and the appended rows
    are still in place.  Readers that began before the end may have to begin again.
    """
    base = _last_base(spark, state)
    through = max(through, base["through"])
    versions, tombstones = _state_rows(spark, state, through, None)
    last = _last_deletes(tombstones).select(
        "client_id", "entry_id", "_last.pos_ts", "_last.pos_id", F.lit(through).cast("bigint").alias("batch_id")
    )
    _write_base(spark, state, _alive(versions, tombstones), last, base["generation"] + 1, through)
    _clear_appended(spark, state)


def _publish(spark: SparkSession, state: SyncState, touched: DataFrame, batch_id: int) -> None:
    # Tenant ids are the names of the replica's folders, which the driver lists anyway.
    clients = [row["client_id"] for row in touched.collect()]
    if not clients:
        return
    log = current_log(spark, state, before_batch=batch_id, clients=clients)
    replace_partitions(log.select(*REPLICA.fieldNames()), state.replica, ["client_id"])
    held = spark.read.schema(REPLICA).parquet(state.replica).filter(F.col("client_id").isin(clients))
    clear_partitions(held, touched.join(log, "client_id", "left_anti"), "client_id")


def record_changes(
    spark: SparkSession, state: SyncState, tenants: DataFrame, batch: DataFrame, batch_id: int
) -> DataFrame:
    """Append a batch's accepted changes to the state and return them; refused ones go to quarantine."""
    validated = ch.validate_changes(batch, tenants)
    staged = f"{state.staging}/validated/batch_id={batch_id}"
    write_table(validated, staged)
    validated = spark.read.parquet(staged)

    write_table(ch.rejected_changes(validated), f"{state.quarantine}/batch_id={batch_id}")
    accepted = validated.filter(F.col("reject_reason").isNull())
    appended = ch.appended_versions(
        accepted.select(
            "change_id", "client_id", "entry_id", F.col("op_norm").alias("op"), "comment_text", "created_by", "ts"
        )
    ).select(*ch.LOG_COLUMNS, F.col("_pos.ts").alias("pos_ts"), F.col("_pos.change_id").alias("pos_id"))
    deletes = accepted.filter(F.col("op_norm") == "delete").select(
        "client_id", "entry_id", F.col("ts").alias("pos_ts"), F.col("change_id").alias("pos_id")
    )
    _append(appended, state.versions, batch_id)
    _append(deletes, state.tombstones, batch_id)
    return accepted


def apply_batch(spark: SparkSession, state: SyncState, tenants: DataFrame, batch: DataFrame, batch_id: int) -> None:
    accepted = record_changes(spark, state, tenants, batch, batch_id)
    _publish(spark, state, accepted.select("client_id").distinct(), batch_id)


def start_comment_sync(
    spark: SparkSession,
    feed: DataFrame,
    tenants: DataFrame,
    state: SyncState,
    *,
    processing_time: str | None = None,
    compact_every: int | None = None,
):
    """Start the stream; ``processing_time`` runs on a timer, else once over what is available.

    With ``compact_every``, the state is compacted after each so many micro-batches.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, state, tenants, batch, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(spark, state, batch_id)

    distinct = feed.dropDuplicates(["change_id"])
    writer = distinct.writeStream.option("checkpointLocation", state.checkpoint).foreachBatch(on_batch)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()
