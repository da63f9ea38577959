"""The snapshot sync on a small replica: what it audits, replaces, clears and leaves alone."""

import datetime as dt
import glob
import os

import pytest

from ledgerloom.plans import sync
from ledgerloom.schemas import COMMENTS, REPLICA
from ledgerloom.sources.sinks import JobOutput, write_table

T = dt.datetime(2024, 1, 1)


def _files(target, client):
    return sorted(glob.glob(f"{target}/client_id={client}/*.parquet"))


@pytest.fixture
def setting(spark, tmp_path):
    def comment(i, client):
        return dict(comment_id=f"c{i}", client_id=client, entry_id=f"e{i}", comment_text="x", created_by="u", created_at=T, updated_at=T)

    def stored(client):
        return dict(client_id=client, entry_id="old", comment_text="y", created_by="u", created_at=T, updated_at=T)

    comments = spark.createDataFrame([comment(1, "a"), comment(2, "a"), comment(3, "elsewhere")], COMMENTS)
    tenants = spark.createDataFrame([("a",), ("emptied",), ("new",)], "client_id string")
    target = str(tmp_path / "replica")
    write_table(spark.createDataFrame([stored("a"), stored("emptied"), stored("foreign")], REPLICA), target, partition_by=["client_id"])
    return comments, tenants, target, JobOutput(str(tmp_path / "work"))


def test_audit_has_every_tenant_with_the_target_counted(spark, setting):
    comments, tenants, target, work = setting
    result = sync.sync_comments(spark, comments, tenants, target, work)
    assert sorted(map(tuple, result.audit.collect())) == [
        ("a", 2, 2, "published"), ("emptied", 0, 1, "skipped"), ("new", 0, 0, "skipped"),
    ]


def test_purge_clears_emptied_tenants_only(spark, setting):
    comments, tenants, target, work = setting
    foreign = _files(target, "foreign")
    result = sync.sync_comments(spark, comments, tenants, target, work, purge_empty=True)
    assert sorted(r.client_id for r in result.target.collect()) == ["a", "a", "foreign"]
    assert _files(target, "foreign") == foreign


def test_count_mismatch_leaves_the_target_untouched(spark, setting, monkeypatch):
    comments, tenants, target, work = setting
    before = sorted(glob.glob(f"{target}/**", recursive=True))
    monkeypatch.setattr(sync, "_replica_rows", lambda df: df.select(*sync.REPLICA_COLUMNS).limit(1))
    with pytest.raises(sync.SyncCountMismatch):
        sync.sync_comments(spark, comments, tenants, target, work)
    assert sorted(glob.glob(f"{target}/**", recursive=True)) == before
    assert os.path.exists(target)
