"""Jobs move only the rows that their results need."""

import datetime as dt

from ledgerloom.operators.changes import validate_changes
from ledgerloom.plans import comment_impact, tenant_load
from ledgerloom.schemas import COMMENT_FEED, COMMENTS, LEDGER, TENANTS


def test_comment_changes_follow_commented_postings_only(spark, monkeypatch):
    # Made-up postings of one line; one of the four entries has a comment.
    postings = [
        {"client_id": "a", "entry_id": f"e{n}", "ordering_id": "1", "txn_date": dt.date(2024, 3, n), "parent_account": "Sales"}
        for n in range(1, 5)
    ]
    when = dt.datetime(2024, 3, 9)
    change = {"change_id": "c1", "op": "add", "client_name": "A", "entry_id": "e2", "comment_text": "new", "created_by": "x@example.com", "ts": when, "arrived_at": when}
    tenants = spark.createDataFrame([{"client_id": "a", "client_name": "A"}], TENANTS)
    validated = validate_changes(spark.createDataFrame([change], COMMENT_FEED), tenants)
    sizes, materialize = {}, comment_impact.materialize

    def counted(df, name):
        stored = materialize(df, name)
        sizes[name] = stored.count()
        return stored

    monkeypatch.setattr(comment_impact, "materialize", counted)
    found = comment_impact.report_comment_changes(
        spark.createDataFrame(postings, LEDGER), spark.createDataFrame([], COMMENTS), validated, tenants
    ).collect()
    assert [(r.line_no, r.old_text, r.new_text) for r in found] == [(1, None, "new")]
    assert sizes["reached-lines"] == 1


def test_loaded_sources_are_written_without_a_shuffle(spark, tmp_path):
    source = spark.createDataFrame([{"client_id": c, "entry_id": "e"} for c in "abcab"], LEDGER).repartition(3)
    source.write.parquet(str(tmp_path / "source"))
    rows = spark.read.schema(LEDGER).parquet(str(tmp_path / "source"))
    context = spark.sparkContext
    context.setJobGroup("load", "load")
    try:
        tenant_load._write_by_tenant(rows, str(tmp_path / "table"), "txn_date")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup("load")]
    assert stages == [1]
    assert spark.read.parquet(str(tmp_path / "table")).count() == 5
