"""Applying the comment change feed: outcomes, late arrivals, replays, streaming.

Feed rows are made up for the tests.
"""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from ledgerloom.operators import changes as ch
from ledgerloom.schemas import COMMENT_FEED, COMMENTS
from ledgerloom.streaming import comment_sync as cs
from ledgerloom.streaming.sources import stream_table
from ledgerloom.sources.sinks import write_table
from tests.golden import tables


def t(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 4, day, hour, tzinfo=dt.timezone.utc)


# change_id, op, client_name, entry_id, comment_text, created_by, ts, arrived_at
FEED = [
    ("x01", "revise", "Acme Corp", "e01", "new text", "someone", t(1), t(1)),
    ("x02", "delete", "acme corp", "e03", None, None, t(1, 1), t(1, 1)),
    ("x03", " Revise ", "ACME CORP", "e03", "first on e03", None, t(2), t(2)),
    ("x04", "DELETE", "Acme Corp", "e04", None, None, t(3), t(3)),
    ("x06", "delete", "Acme Corp", "e05", None, None, t(20), t(4)),
    ("x05", "add", "Acme Corp", "e05", "late add", "u9", t(10), t(21)),
    ("x01", "revise", "Acme Corp", "e01", "new text", "someone", t(1), t(1)),
    ("x07", "update", "Acme Corp", "e01", "bad op", "u1", t(5), t(5)),
    ("x08", "add", "Acme Corp", "e01", "no author", None, t(5), t(5)),
    ("x09", "add", "Nobody Inc", "e01", "text", "u1", t(5), t(5)),
    ("x10", "add", "Acme Corp", "e10", "   ", "u1", t(6), t(6)),
    ("x11", None, "Acme Corp", "e10", "x", "u1", t(6), t(6)),
    ("x12", "revise", "Acme Corp ", "e01", "trailing blank in name", "u1", t(6), t(6)),
]


def feed(spark):
    return spark.createDataFrame(FEED, COMMENT_FEED)


def test_outcomes(spark):
    _, comments, tenants = tables(spark)
    validated = ch.validate_changes(feed(spark), tenants)
    got = {r.change_id: (r.outcome, r.reject_reason, r.deleted_count, r.client_id)
           for r in ch.change_outcomes(comments, validated).collect()}
    assert got == {
        "x01": ("revised", None, None, "c1"),
        "x02": ("not_found", None, 0, "c1"),
        "x03": ("created", None, None, "c1"),
        "x04": ("deleted", None, 2, "c1"),
        "x05": ("created", None, None, "c1"),
        "x06": ("deleted", None, 1, "c1"),
        "x07": ("rejected", "bad_op", None, "c1"),
        "x08": ("rejected", "missing_field", None, "c1"),
        "x09": ("rejected", "unknown_client", None, None),
        "x10": ("created", None, None, "c1"),
        "x11": ("rejected", "bad_op", None, "c1"),
        "x12": ("rejected", "unknown_client", None, None),
    }


def test_final_log(spark):
    _, comments, tenants = tables(spark)
    log = ch.apply_changes(comments, ch.validate_changes(feed(spark), tenants))
    got = sorted((r.entry_id, r.comment_id, r.created_by) for r in log.collect())
    assert got == [
        ("e01", "k1", "u1"),
        ("e01", "k2", "User"),
        ("e01", "x01", "User"),
        ("e02", "k3", "u2"),
        ("e03", "x03", "User"),
        ("e10", "x10", "u1"),
        ("e99", "k6", "u1"),
    ]
    stamped = log.filter(F.col("comment_id") == "x03").first()
    assert stamped.created_at == stamped.updated_at


def test_stream_equals_batch_across_restart(spark, scratch):
    _, comments, tenants = tables(spark)
    batch = {tuple(r) for r in ch.apply_changes(comments, ch.validate_changes(feed(spark), tenants)).collect()}

    root = os.path.join(scratch, "stream_sync")
    landing = os.path.join(root, "landing")
    state = cs.SyncState(root=os.path.join(root, "state"), replica=os.path.join(root, "replica"))
    write_table(comments.select("client_id", "entry_id", "comment_text", "created_by", "created_at", "updated_at"),
                state.replica, partition_by=["client_id"])
    cs.initialise(spark, state, comments)
    rows = feed(spark).collect()

    def land(i, row):
        spark.createDataFrame([row], COMMENT_FEED).coalesce(1).write.mode("overwrite").parquet(f"{landing}/part={i:03d}")

    def run():
        source = stream_table(spark, "", "comment_feed", path=landing, max_files_per_trigger=2)
        cs.start_comment_sync(spark, source, tenants, state).awaitTermination()

    for i, row in enumerate(rows[:6]):
        land(i, row)
    run()
    for i, row in enumerate(rows[6:], start=6):
        land(i, row)
    run()
    streamed = {tuple(r) for r in cs.current_log(spark, state).collect()}
    assert streamed == batch
    quarantined = spark.read.parquet(state.quarantine).select("change_id").distinct().count()
    assert quarantined == 5
    replica_c1 = spark.read.parquet(state.replica).filter(F.col("client_id") == "c1").count()
    assert replica_c1 == len(batch)


def test_late_changes_count_overtakers(spark):
    def at(minute):
        return dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)

    # Made-up feed of one entry (typed in two cases) and one other entry.
    rows = [
        ("a", "add", "Acme Corp", "e1", "x", "u", at(10), at(10)),
        ("b", "revise", "ACME CORP", "e1", "y", "u", at(30), at(11)),
        ("c", "revise", "acme corp", "e1", "z", "u", at(20), at(12)),
        ("d", "revise", "Acme Corp", "e1", "w", "u", at(5), at(40)),
        ("c", "revise", "acme corp", "e1", "z", "u", at(20), at(12)),
        ("f", "revise", "Acme Corp", "e1", "v", "u", at(25), at(12)),
        ("g", "add", "Acme Corp", "e2", "x", "u", at(1), at(50)),
        ("h", "add", None, "e1", "x", "u", at(0), at(60)),
    ]
    late = {r.change_id: (r.entry_id, r.newer_count, r.lag_seconds)
            for r in ch.feed_late_changes(spark.createDataFrame(rows, COMMENT_FEED)).collect()}
    # c: b arrived earlier with a newer time.  f arrives at the same time as c
    # but after it by change id; of the earlier arrivals only b is newer.
    # d: a, b, c and f all arrived earlier with newer times.
    assert late == {"c": ("e1", 1, -480), "f": ("e1", 1, -780), "d": ("e1", 4, 2100)}


def test_late_changes_of_a_hot_entry_match_comparing_all(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)

    def at(minutes):
        return base + dt.timedelta(minutes=minutes)

    # Made-up feed: one entry with most changes, ties in both times, and a few small entries.
    rows = []
    for i in range(500):
        entry = "hot" if i % 10 else f"e{i % 70}"
        happened = rng.randrange(0, 900, 3)
        rows.append((f"h{i:04d}", "revise", "Acme Corp", entry, "t", "u", at(happened), at(happened + rng.randrange(0, 300, 5))))
    late = ch.feed_late_changes(spark.createDataFrame(rows, COMMENT_FEED))
    want = {}
    for cid, _, _, entry, _, _, ts, arrived in rows:
        newer = sum(1 for r in rows if r[3] == entry and r[6] > ts and (r[7], r[0]) < (arrived, cid))
        if newer:
            want[cid] = (newer, int((arrived - ts).total_seconds()))
    assert {r.change_id: (r.newer_count, r.lag_seconds) for r in late.collect()} == want


def test_revisions_may_keep_their_author_and_refuse_white_space(spark):
    _, comments, tenants = tables(spark)
    at = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    batch = spark.createDataFrame(
        [(i, "", "Acme Corp", "e50", text, by, at, at) for i, text, by in [("r1", "x", "u7"), ("r2", " \t", "u7"), ("r3", "y", None)]],
        COMMENT_FEED,
    )
    log, outcomes = ch.revise_comments(comments, batch, tenants, refuse_whitespace=True, keep_author=True)
    assert {r.comment_id: r.created_by for r in log.filter("entry_id = 'e50'").collect()} == {"r1": "u7", "r3": "User"}
    assert {r.change_id: r.reject_reason for r in outcomes.collect()} == {"r1": None, "r2": "missing_field", "r3": None}
    log, _ = ch.revise_comments(comments, batch, tenants)
    assert {r.comment_id: r.created_by for r in log.filter("entry_id = 'e50'").collect()} == dict.fromkeys(["r1", "r2", "r3"], "User")


def test_a_batch_writes_only_the_tenants_it_touches(spark, tmp_path):
    at = dt.datetime(2024, 5, 1)
    tenants = spark.createDataFrame([("a", "Able"), ("b", "Best"), ("c", "Cove")], "client_id string, client_name string")
    log = spark.createDataFrame([(f"k{c}", c, "e1", "x", "u", at, at) for c in "abc"], COMMENTS)
    state = cs.SyncState(root=str(tmp_path / "state"), replica=str(tmp_path / "replica"))
    write_table(log.drop("comment_id"), state.replica, partition_by=["client_id"])
    cs.initialise(spark, state, log)

    def files(client):
        return sorted(str(f) for f in tmp_path.glob(f"*/**/client_id={client}/**/*.parquet"))

    before = {c: files(c) for c in "abc"}
    # Made-up changes: one tenant loses its only comment, another gains one.
    changes = [("x1", "delete", "able", "e1", None, None, at, at), ("x2", "add", "Best", "e2", "y", "u", at, at)]
    for _ in range(2):  # a repeated batch changes nothing more
        cs.apply_batch(spark, state, tenants, spark.createDataFrame(changes, COMMENT_FEED), 0)
        replica = spark.read.parquet(state.replica)
        assert sorted((r.client_id, r.entry_id) for r in replica.collect()) == [("b", "e1"), ("b", "e2"), ("c", "e1")]
        assert sorted(r.comment_id for r in cs.current_log(spark, state).collect()) == ["kb", "kc", "x2"]
    assert files("c") == before["c"] and files("b") != before["b"]
    scan = cs.current_log(spark, state, clients=["b"])
    assert scan.count() == 2


def test_hot_entry_outcomes_match_sequential_replay(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    # Made-up feed: one hot entry with many changes, several per hour, plus ties in time.
    rows = []
    for i in range(600):
        op = rng.choice(["add", "add", "revise", "delete"])
        ts = base + dt.timedelta(minutes=rng.randrange(0, 600) * 7)
        rows.append((f"h{i:04d}", op, "Acme Corp", "e01", "t", "u", ts, ts))
    _, comments, tenants = tables(spark)
    validated = ch.validate_changes(spark.createDataFrame(rows, COMMENT_FEED), tenants)
    got = {r.change_id: (r.outcome, r.deleted_count) for r in ch.change_outcomes(comments, validated).collect()}

    present, want = 2, {}  # e01 starts with two stored versions
    for cid, op, *_rest, ts, _arr in sorted(rows, key=lambda r: (r[6], r[0])):
        if op == "delete":
            want[cid] = ("deleted" if present else "not_found", present)
            present = 0
        else:
            want[cid] = ("created" if op == "add" or present == 0 else "revised", None)
            present += 1
    assert got == want


def test_sync_runs_on_a_timer(spark, scratch):
    _, comments, tenants = tables(spark)
    root = os.path.join(scratch, "timer_sync")
    landing = os.path.join(root, "landing")
    state = cs.SyncState(root=os.path.join(root, "state"), replica=os.path.join(root, "replica"))
    write_table(comments.select("client_id", "entry_id", "comment_text", "created_by", "created_at", "updated_at"),
                state.replica, partition_by=["client_id"])
    cs.initialise(spark, state, comments)
    feed(spark).coalesce(1).write.parquet(f"{landing}/part=0")
    source = stream_table(spark, "", "comment_feed", path=landing)
    query = cs.start_comment_sync(spark, source, tenants, state, processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    batch = {tuple(r) for r in ch.apply_changes(comments, ch.validate_changes(feed(spark), tenants)).collect()}
    assert {tuple(r) for r in cs.current_log(spark, state).collect()} == batch
