"""Readers and writers: declared schemas, tenant pruning, schema checks."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import jobs
from ledgerloom.schemas import LEDGER, TABLES
from ledgerloom.sources.sinks import JobOutput
from ledgerloom.sources.tables import SchemaMismatchError, check_schema, read_table
from ledgerloom.streaming.sources import stream_table


def test_ingested_ledger_is_partitioned_and_pruned(spark, small_dir):
    out = JobOutput.create(spark, "test_ingest")
    loaded = jobs.ingest_ledger(spark, small_dir, out=out)
    assert loaded.count() == read_table(spark, small_dir, "ledger_lines").count()
    some = [r.client_id for r in loaded.select("client_id").distinct().limit(2).collect()]
    for row in loaded.select(F.col("_metadata.file_path").alias("file")).distinct().limit(5).collect():
        dates = [r.txn_date for r in spark.read.parquet(row["file"]).filter("txn_date is not null").coalesce(1).collect()]
        assert dates == sorted(dates)
    # The loaded table is a folder partitioned by client_id: reading it as a
    # data folder with a tenant choice prunes to those partitions.
    pruned = spark.read.schema(LEDGER).parquet(out.path("ledger")).filter(F.col("client_id").isin(some))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*client_id", plan)
    assert {r.client_id for r in pruned.select("client_id").distinct().collect()} == set(some)


def test_schema_check_rejects_other_files(spark, small_dir):
    check_schema(spark, f"{small_dir}/ledger_lines.parquet", LEDGER)
    with pytest.raises(SchemaMismatchError):
        check_schema(spark, f"{small_dir}/entry_comments.parquet", LEDGER)


def test_numeric_looking_tenant_ids_stay_text(spark, scratch):
    # Made-up rows whose tenant ids look like numbers.
    rows = [("007", "e", "1", None, "P", None, None, None, None), ("7", "e", "1", None, "P", None, None, None, None)]
    out = JobOutput.create(spark, "test_text_ids", base=scratch)
    spark.createDataFrame(rows, LEDGER).write.partitionBy("client_id").parquet(out.path("ledger_lines.parquet"))
    ids = sorted(r.client_id for r in read_table(spark, out.root, "ledger_lines").collect())
    assert ids == ["007", "7"]


def test_small_files_share_a_micro_batch(spark, tmp_path):
    schema = TABLES["login_events"]
    landing, seen = str(tmp_path / "logins"), []
    for n in range(5):
        rows = [(n, f"user{n}@example.com", dt.datetime(2024, 1, 1 + n), "success")]
        spark.createDataFrame(rows, "login_id long, email string, ts timestamp, outcome string").select(
            *[F.col(f.name).cast(f.dataType) for f in schema.fields]
        ).coalesce(1).write.mode("append").parquet(landing)
    source = stream_table(spark, "", "login_events", path=landing)
    writer = source.writeStream.option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True)
    writer.foreachBatch(lambda batch, batch_id: seen.append(batch.count())).start().awaitTermination()
    assert seen == [5]


@pytest.mark.parametrize(
    ("job", "batches_in"),
    [
        (jobs.stream_login_last_seen, "updates"),
        (jobs.stream_latest_comments, "updates"),
        (jobs.stream_comment_sync, "state/quarantine"),
        (jobs.stream_comment_sync_quarantine, "state/quarantine"),
        (jobs.stream_monthly_reports, "state/staging/input"),
    ],
)
def test_jobs_read_a_table_of_many_files_in_one_micro_batch(spark, small_dir, tmp_path, job, batches_in):
    tables = "ledger_lines login_events entry_comments comment_feed comment_replica tenants app_users access_roles"
    for name in tables.split():
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    out = JobOutput(str(tmp_path / "out"))
    assert job(spark, str(tmp_path), out).count() > 0
    assert len([f for f in os.listdir(out.path(batches_in)) if f.startswith("batch_id=")]) == 1
