"""Monthly reports of all tenants, kept current while postings and comment changes stream in.

Both inputs feed one stream, so a micro-batch holds postings, comment changes or both
and no two batches publish at once.  Each micro-batch, in ``foreachBatch``:

1. stores its postings, one folder per tenant and batch;
2. records its comment changes (``streaming.comment_sync``), with the refused ones and
   their reasons in quarantine;
3. finds the months it touched: those of its postings, and those in which an entry with a
   changed comment has postings;
4. computes the reports of these tenants and months anew, from their postings and their
   comments alone, and then lists them as published.

Everything is written below the batch's own id and a report counts only once it is
listed, so a batch that is delivered again counts once and readers never see half of it.
A posting without a date belongs to no month and shows in no report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerloom.functions.months import month_start
from ledgerloom.operators.joins import registered
from ledgerloom.plans.report import monthly_lines
from ledgerloom.schemas import COMMENT_FEED, LEDGER
from ledgerloom.sources.sinks import read_back, replace_partitions, write_table
from ledgerloom.streaming import comment_sync as cs

POSTING_SCHEMA = StructType([*LEDGER.fields, StructField("batch_id", LongType())])
POSTING_SCHEMA = StructType([*LEDGER.fields, StructField("batch_id", LongType())])
PUBLISHED_COLUMNS = "client_id string, month_start date, batch_id bigint"
REPORT_COLUMNS = (
    "client_id string, month_start date, line_no int, entry_id string, ordering_id string, parent_account string, "
    "sub_account string, child_account string, actual decimal(28,2), budget_amount decimal(28,2), comment_text string, "
    "comment_by string, comment_date timestamp, txn_date date, batch_id bigint"
)


@dataclass(frozen=True)
class ReportState:
    """Folders of one running stream."""

    root: str

    @property
    def comments(self) -> cs.SyncState:
        return cs.SyncState(root=f"{self.root}/comments", replica=f"{self.root}/comments/replica")

    @property
    def postings(self) -> str:
        return f"{self.root}/postings"

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"

    @property
    def published(self) -> str:
        return f"{self.root}/published"

    def staged(self, name: str, batch_id: int) -> str:
        return f"{self.root}/staging/{name}/batch_id={batch_id}"


def initialise(spark: SparkSession, state: ReportState, stored_log: DataFrame) -> None:
    """Record the comment log at the start; no postings and no reports yet."""
    cs.initialise(spark, state.comments, stored_log)
    nothing = spark.createDataFrame([], LEDGER).withColumn("batch_id", F.lit(0).cast("bigint"))
    nothing.write.partitionBy("client_id", "batch_id").parquet(state.postings)
    lines = monthly_lines(nothing.drop("batch_id"), None, stored_log.limit(0))
    write_table(lines, f"{state.reports}/batch_id={cs.STORED_BATCH}")
    write_table(lines.select("client_id", "month_start"), f"{state.published}/batch_id={cs.STORED_BATCH}")


def _postings(spark: SparkSession, state: ReportState, batch_id: int, clients: list[str]) -> DataFrame:
    """Dated postings of ``clients`` from all batches up to this one, with their month."""
    rows = read_back(spark, state.postings, POSTING_SCHEMA)
    rows = rows.filter(F.col("client_id").isin(clients) & F.col("txn_date").isNotNull() & (F.col("batch_id") <= batch_id))
    return rows.select(*LEDGER.fieldNames(), month_start("txn_date").alias("month_start"))


def apply_batch(spark: SparkSession, state: ReportState, tenants: DataFrame, batch: DataFrame, batch_id: int) -> None:
    write_table(batch, state.staged("input", batch_id))
    batch = read_back(spark, state.staged("input", batch_id), batch.schema)
    posted = batch.filter(F.col("posting").isNotNull()).select("posting.*")
    replace_partitions(posted.withColumn("batch_id", F.lit(batch_id).cast("bigint")), state.postings, ["client_id", "batch_id"])
    changes = batch.filter(F.col("change").isNotNull()).select("change.*")
    accepted = cs.record_changes(spark, state.comments, tenants, changes, batch_id)

    changed = accepted.select("client_id", "entry_id").distinct()
    # Tenant ids are the names of folders, which the driver lists anyway.
    commented = [row["client_id"] for row in changed.select("client_id").distinct().collect()]
    months = posted.filter(F.col("txn_date").isNotNull()).select("client_id", month_start("txn_date").alias("month_start"))
    reached = _postings(spark, state, batch_id, commented).join(changed, ["client_id", "entry_id"], "left_semi")
    touched = registered(months.unionByName(reached.select("client_id", "month_start")).distinct(), tenants)
    write_table(touched, state.staged("touched", batch_id))
    touched = read_back(spark, state.staged("touched", batch_id), touched.schema)

    clients = [row["client_id"] for row in touched.select("client_id").distinct().collect()]
    if not clients:
        return
    rows = _postings(spark, state, batch_id, clients).join(touched, ["client_id", "month_start"], "left_semi")
    log = cs.current_log(spark, state.comments, before_batch=batch_id, clients=clients)
    write_table(monthly_lines(rows.drop("month_start"), log, tenants), f"{state.reports}/batch_id={batch_id}")
    write_table(touched, f"{state.published}/batch_id={batch_id}")


def published_reports(spark: SparkSession, state: ReportState) -> DataFrame:
    """Every tenant's and month's report as last published."""
    published = spark.read.schema(PUBLISHED_COLUMNS).parquet(state.published)
    last = published.groupBy("client_id", "month_start").agg(F.max("batch_id").alias("batch_id"))
    reports = spark.read.schema(REPORT_COLUMNS).parquet(state.reports)
    return reports.join(last, ["client_id", "month_start", "batch_id"], "left_semi").drop("batch_id")


def start_monthly_reports(
    spark: SparkSession,
    ledger: DataFrame,
    feed: DataFrame,
    tenants: DataFrame,
    state: ReportState,
    *,
    processing_time: str | None = None,
):
    """Start the stream over streaming ``ledger`` and ``feed``; on a timer, or once over what is available."""
    posting, change = F.struct(*LEDGER.fieldNames()), F.struct(*COMMENT_FEED.fieldNames())
    postings = ledger.select(posting.alias("posting"), F.lit(None).cast(COMMENT_FEED).alias("change"))
    changes = feed.dropDuplicates(["change_id"]).select(F.lit(None).cast(LEDGER).alias("posting"), change.alias("change"))
    writer = (
        postings.unionByName(changes)
        .writeStream.option("checkpointLocation", f"{state.root}/checkpoint")
        .foreachBatch(lambda batch, batch_id: apply_batch(spark, state, tenants, batch, batch_id))
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()
