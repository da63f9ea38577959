"""Laws the jobs must obey, and the shape of their physical plans."""

import os
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.functions.months import filter_month
from ledgerloom.operators import ledger as lg
from ledgerloom.operators.joins import registered
from ledgerloom.operators.users import record_logins
from ledgerloom.plans import jobs
from ledgerloom.plans import report as rp
from ledgerloom.plans.sync import sync_comments
from ledgerloom.schemas import COMMENTS, LOGINS
from ledgerloom.sources.sinks import JobOutput, write_table
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming import latest_comments as lc
from ledgerloom.streaming import logins as lgs


def bag(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def _sums(df, col="actual"):
    return {r.client_id: r.s for r in df.groupBy("client_id").agg(F.sum(col).alias("s")).collect()}


def test_report_sums_equal_month_rows(spark, odd_dir):
    ledger, comments, tenants = (read_table(spark, odd_dir, n) for n in ("ledger_lines", "entry_comments", "tenants"))
    report = rp.financial_report(ledger, comments, tenants, "2024-03")
    rows = filter_month(registered(ledger, tenants), "2024-03")
    assert _sums(report) == {k: v for k, v in _sums(rows.fillna(0, ["actual"])).items()}
    assert _sums(report) == _sums(rp.financial_report(ledger, None, tenants, "2024-03"))


def test_report_ignores_partitioning(spark, small_dir):
    ledger, comments, tenants = (read_table(spark, small_dir, n) for n in ("ledger_lines", "entry_comments", "tenants"))
    a = rp.financial_report(ledger, comments, tenants, "2024-03")
    b = rp.financial_report(ledger.repartition(7, "entry_id"), comments.repartition(3), tenants, "2024-03")
    assert bag(a) == bag(b)


def test_normalize_is_idempotent(spark, odd_dir):
    ledger = read_table(spark, odd_dir, "ledger_lines")
    once = lg.normalize_lines(ledger)
    assert bag(once) == bag(lg.normalize_lines(once))


def test_sync_is_idempotent_and_counts_match(spark, odd_dir):
    out = JobOutput.create(spark, "test_sync")
    comments, tenants = read_table(spark, odd_dir, "entry_comments"), read_table(spark, odd_dir, "tenants")
    target = out.path("replica")
    write_table(read_table(spark, odd_dir, "comment_replica"), target, partition_by=["client_id"])
    first = sync_comments(spark, comments, tenants, target, JobOutput(out.path("run1")))
    snapshot = bag(first.target)
    second = sync_comments(spark, comments, tenants, target, JobOutput(out.path("run2")))
    assert bag(second.target) == snapshot
    published = registered(comments, tenants)
    assert _count(second.target.join(published.select("client_id").distinct(), "client_id", "left_semi")) == published.count()
    assert spark.table("latest_comments").count() == second.latest.count()


def _count(df):
    return df.count()


def test_month_filter_reaches_the_scan(spark, small_dir):
    plan = jobs.ledger_month(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(txn_date), GreaterThanOrEqual(txn_date,2024-03-01)" in plan


def test_report_plan_is_jvm_only_and_pruned(spark, small_dir):
    ledger, comments, tenants = (read_table(spark, small_dir, n) for n in ("ledger_lines", "entry_comments", "tenants"))
    plan = rp.financial_report(ledger, comments, tenants, "2024-03")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<client_id:string>" in plan  # the tenants scan reads one column


def test_stream_latest_equals_batch_after_restart(spark, scratch, small_dir):
    comments = read_table(spark, small_dir, "entry_comments")
    root = os.path.join(scratch, "stream_latest")
    landing = f"{root}/landing"
    # Newest versions land first, older ones later, in two runs of the query.
    ordered = comments.withColumn("_k", F.ntile(4).over(Window.orderBy(F.desc_nulls_last("updated_at"))))
    for k in (1, 2):
        ordered.filter(F.col("_k") == k).drop("_k").write.mode("overwrite").parquet(f"{landing}/part={k}")

    def source():
        return spark.readStream.schema(COMMENTS).option("maxFilesPerTrigger", "1").parquet(landing)

    lc.start_latest_comments(source(), f"{root}/updates", f"{root}/ckpt").awaitTermination()
    for k in (3, 4):
        ordered.filter(F.col("_k") == k).drop("_k").write.mode("overwrite").parquet(f"{landing}/part={k}")
    lc.start_latest_comments(source(), f"{root}/updates", f"{root}/ckpt").awaitTermination()
    streamed = bag(lc.current_latest(spark, f"{root}/updates"))
    batch = bag(lc.latest_versions(comments).select(*lc.LATEST_COLUMNS))
    assert streamed == batch


def test_login_stream_counts_redelivered_events_once(spark, scratch, small_dir):
    logins = read_table(spark, small_dir, "login_events")
    root = os.path.join(scratch, "stream_logins")
    landing = f"{root}/landing"
    logins.write.mode("overwrite").parquet(f"{landing}/part=1")
    logins.limit(40).write.mode("overwrite").parquet(f"{landing}/part=2")  # redelivered events
    source = spark.readStream.schema(LOGINS).option("maxFilesPerTrigger", "1").parquet(landing)
    lgs.start_login_tracker(source, f"{root}/updates", f"{root}/ckpt").awaitTermination()
    users, roles = read_table(spark, small_dir, "app_users"), read_table(spark, small_dir, "access_roles")
    streamed = bag(lgs.last_seen(spark, users, roles, f"{root}/updates"))
    batch = bag(record_logins(users, roles, logins))
    assert streamed == batch
