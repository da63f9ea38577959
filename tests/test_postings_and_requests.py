"""Postings, tenant sources, suggestions, report requests and comment changes, on rows made up here."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest

from ledgerloom.operators import postings, suggestions
from ledgerloom.operators.changes import LOG_COLUMNS, apply_changes, validate_changes
from ledgerloom.plans import comment_impact, jobs, report, report_requests, sync
from ledgerloom.plans.tenant_load import load_tenant_sources
from ledgerloom.schemas import COMMENT_FEED, REPLICA
from ledgerloom.sources.sinks import JobOutput, write_table
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming import comment_sync as cs
from ledgerloom.streaming.sources import stream_table
from tests.test_written_results import at, comment, found, line, table

ODD_NAMES = ["a b", "x%y", "s/t", "q=1", "p+q", "[z]", "é", "h#i?"]


def test_a_large_line_is_numbered_by_several_tasks(spark):
    rng = random.Random(2)
    rows = [line(f"e{rng.randrange(900):03d}", sub=rng.choice([None, ""]), day=rng.choice([None, 3, 9]), actual=str(rng.randrange(1, 50)))
            for _ in range(3000)] + [line("other", sub="Office", budget="2")]
    found_rows = postings.line_postings(table(spark, "ledger_lines", *rows).repartition(4))
    big = sorted(found_rows.filter("sub_account is null").collect(), key=lambda r: r.posting_no)
    expected = sorted(rows[:-1], key=lambda r: (r["txn_date"] or dt.date.min, r["entry_id"], r["actual"]))
    total = D(0)
    for k, (got, want) in enumerate(zip(big, expected, strict=True), 1):
        total += want["actual"]
        assert (got.posting_no, got.entry_id, got.actual, got.running_actual) == (k, want["entry_id"], want["actual"], total)
    assert found(found_rows.filter("sub_account = 'Office'"), "posting_no", "running_budget") == [(1, D("2.00"))]


def test_repeated_postings_are_equal_in_all_columns(spark):
    rows = [line("e1", actual="5"), line("e1", actual="5"), line("e1", actual="5"), line("e1", actual="6"), line("e2", sub=""), line("e2"),
            line("e3", day=None, budget="1.50"), line("e3", day=None, budget="1.50")]
    assert found(postings.repeated_postings(table(spark, "ledger_lines", *rows)), "entry_id", "copies", "extra_actual", "extra_budget") == [
        ("e1", 3, D("10.00"), D("0.00")), ("e3", 2, D("0.00"), D("1.50"))]


def test_categories_split_by_case_and_white_space(spark):
    rows = [line("1", "Cost of  Sales", actual="1"), line("2", "cost of sales ", actual="2"), line("3", "cost of sales ", budget="3"),
            line("4", "Costs of sales"), line("5", "COST OF SALES", client="b"), line("6", "Café"), line("7", "Cafe")]
    assert found(postings.split_categories(table(spark, "ledger_lines", *rows)), "parent_account", "merged_name", "row_count", "actual") == [
        ("Cost of  Sales", "cost of sales", 1, D("1.00")), ("cost of sales ", "cost of sales", 2, D("2.00"))]


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggested_tenants_equal_comparing_all_names(spark):
    rng = random.Random(9)
    names = ["Acme", "acne", "Bee", "é", "Alpha Beta", "aaaaaaaa", "aaaabaaa"] + ["".join(rng.choices("abc é", k=rng.randrange(2, 14))) + "z" for _ in range(40)]
    names = list(dict.fromkeys(names))
    typed = {"", None, " acme  "} | {"x" + n for n in names[:9]}
    for name in names:
        letters = list(name)
        for _ in range(rng.randrange(1, 4)):
            letters.insert(rng.randrange(len(letters) + 1), rng.choice("abd"))
        typed.add("".join(letters))
    tenants = table(spark, "tenants", *[dict(client_id=f"t{i:02d}", client_name=n) for i, n in enumerate(names)])
    typed = sorted(typed, key=str)
    feed = table(spark, "comment_feed", *[dict(change_id=f"c{k}", client_name=n) for k, n in enumerate([*typed, *typed[:5]])])

    expected = set()
    for name in typed:
        if not name or name.lower() in {n.lower() for n in names}:
            continue
        clean = {n: " ".join(n.lower().split()) for n in [name, *names]}
        near = [(_distance(clean[name], clean[n]), i, n) for i, n in enumerate(names)]
        near = [(d, i, n) for d, i, n in near if 4 * d <= max(len(clean[name]), len(clean[n]))]
        expected |= {(name, f"t{i:02d}", n, d, 1 + (name in typed[:5])) for d, i, n in near if d == min(near)[0]}
    rows = [tuple(r) for r in suggestions.suggest_tenants(feed, tenants).collect()]
    assert len(rows) == len(expected) > 20 and set(rows) == expected


def test_sources_are_found_through_the_registry(spark, tmp_path):
    names = [n for n in ODD_NAMES if "/" not in n]
    for k, name in enumerate(names):
        table(spark, "ledger_lines", line(f"e{k}", client="unused")).drop("client_id").write.parquet(str(tmp_path / "ledgers" / name))
    table(spark, "entry_comments", comment("k1", "e", at(1))).drop("client_id").write.parquet(str(tmp_path / "logs" / "t0"))
    registry = [dict(client_id=f"t{k}", dataset=name, comments_table_name=f"t{k}") for k, name in enumerate([*names, names[0], "missing"])]
    loaded = load_tenant_sources(
        spark, table(spark, "tenants", *registry), f"{tmp_path}/ledgers/{{}}", f"{tmp_path}/logs/{{}}", JobOutput(str(tmp_path / "out")))
    expected = [(f"t{k}", f"e{k}") for k in range(len(names))] + [(f"t{len(names)}", "e0")]
    assert found(loaded.ledger, "client_id", "entry_id") == sorted(expected)
    assert found(loaded.comments, "client_id", "comment_id") == [("t0", "k1")]


def test_purging_clears_tenants_of_any_name(spark, tmp_path):
    target = str(tmp_path / "replica")
    write_table(table(spark, "comment_replica", *[dict(client_id=n, entry_id="e") for n in [*ODD_NAMES, "kept"]]), target, partition_by=["client_id"])
    folders = sorted(f.name for f in (tmp_path / "replica").glob("client_id=*"))
    registry = table(spark, "tenants", *[dict(client_id=n) for n in [*ODD_NAMES, "kept"]])
    log = table(spark, "entry_comments", comment("k", "e", at(1), client="kept"))
    result = sync.sync_comments(spark, log, registry, target, JobOutput(str(tmp_path / "work")), purge_empty=True)
    assert found(result.target, "client_id") == [("kept",)]
    assert sorted(f.name for f in (tmp_path / "replica").glob("client_id=*")) == folders


def test_report_requests_get_the_first_status_that_applies(spark, tmp_path):
    roles = table(spark, "access_roles", dict(role_id="1", role_name="admin"), dict(role_id="2", role_name="user"))
    users = table(spark, "app_users", dict(user_id="b", email="b@x", role_id="1", is_active=True), dict(user_id="c", email="c@x", role_id="2", is_active=True),
                  dict(user_id="i", email="i@x", role_id="1", is_active=False))
    tenants = table(spark, "tenants", dict(client_id="t1", client_name="Acme"), dict(client_id="t2", client_name="Beta"))
    grants = table(spark, "tenant_grants", dict(user_id="c", client_id="t1"))
    rows = [line("e1", actual="1", client="t1"), line("e2", actual="2", client="t1"), line("e3", "Sales", budget="4", client="t1"), line("e4", client="t2"),
            line("e5", client="t3")]
    write_table(table(spark, "ledger_lines", *rows), str(tmp_path / "ledger_lines.parquet"), partition_by=["client_id"])
    ledger = read_table(spark, str(tmp_path), "ledger_lines")
    march, april = dt.date(2024, 3, 1), dt.date(2024, 4, 1)
    asked = [("i@x", "Acme", march), (None, "", march), ("b@x", "", march), ("c@x", "Beta", march), ("c@x", "None", march), ("b@x", "None", march),
             ("c@x", "ACME", march), ("b@x", "Acme", april)]
    requests = spark.createDataFrame(asked, "email string, client_name string, month_start date")
    answers = report_requests.answer_report_requests(requests, users, roles, grants, tenants, ledger)
    answers = {(r.email, r.client_name, r.month_start): tuple(r)[3:] for r in answers.collect()}
    refused = (None,) * 4
    assert [answers[a] for a in asked] == [
        (401, *refused), (401, *refused), (400, *refused), (403, *refused), (403, *refused), (404, *refused),
        (200, "t1", 2, D("3.00"), D("4.00")), (200, "t1", 0, D("0.00"), D("0.00"))]

    wanted = spark.createDataFrame([("t1", march)], "client_id string, month_start date")
    read = report_requests.requested_rows(ledger, wanted)
    assert found(read, "entry_id") == [("e1",), ("e2",), ("e3",)]
    assert "PartitionFilters: [isnotnull(client_id" in read._jdf.queryExecution().toString() or "PartitionFilters: [client_id" in read._jdf.queryExecution().toString()


def test_comment_changes_show_on_the_lines_they_reach(spark):
    tenants = table(spark, "tenants", dict(client_id="a", client_name="Acme"))
    ledger = table(spark, "ledger_lines", line("e1"), line("e2"), line("e3", "Sales", order="2"), line("e4", "Tax", order="3"), line("e1", "Tax", order="3", day=None))
    log = table(spark, "entry_comments", comment("k1", "e1", at(1)), comment("k2", "e2", at(2)), comment("k4", "e4", at(3)))
    # Made-up changes: the newest comment of the first line goes, the second line gets one, the third an older one on no entry of its own.
    changes = [("x1", "delete", "acme", "e2", None, None, at(5), at(5)), ("x2", "add", "Acme", "e3", "new", "u", at(6), at(6)),
               ("x3", "add", "Acme", "e9", "nowhere", "u", at(6), at(6)), ("x4", "add", "Other", "e4", "refused", "u", at(6), at(6))]
    validated = validate_changes(spark.createDataFrame(changes, COMMENT_FEED), tenants)
    rows = comment_impact.report_comment_changes(ledger, log, validated, tenants)
    assert found(rows, "line_no", "parent_account", "old_text", "new_text", "new_date") == [
        (1, "Rent", "text k2", "text k1", at(1)), (2, "Sales", None, "new", at(6))]


def test_comment_changes_equal_the_difference_of_whole_reports(spark, small_dir):
    ledger, log, feed, tenants = (read_table(spark, small_dir, n) for n in ("ledger_lines", "entry_comments", "comment_feed", "tenants"))
    shown = ["client_id", "month_start", "line_no", "comment_text", "comment_by", "comment_date"]
    before = set(found(report.monthly_lines(ledger, log, tenants), *shown))
    after = set(found(report.monthly_lines(ledger, apply_changes(log, validate_changes(feed, tenants)), tenants), *shown))
    rows = jobs.report_comment_changes(spark, small_dir)
    assert set(found(rows, *shown[:3], "old_text", "old_by", "old_date")) == before - after
    assert set(found(rows, *shown[:3], "new_text", "new_by", "new_date")) == after - before


@pytest.mark.parametrize("every", [1, 2])
def test_compaction_keeps_the_log_and_settles_what_it_merged(spark, tmp_path, every):
    tenants = table(spark, "tenants", dict(client_id="a", client_name="Acme"), dict(client_id="b", client_name="Beta"))
    log = table(spark, "entry_comments", comment("k1", "e1", at(1)), comment("k2", "e2", at(1)), comment("k3", "e1", at(1), client="b"))
    state = cs.SyncState(root=str(tmp_path / "state"), replica=str(tmp_path / "replica"))
    write_table(log.select(*REPLICA.fieldNames()), state.replica, partition_by=["client_id"])
    cs.initialise(spark, state, log)
    # Made-up changes: a delete is merged before an older and a newer add arrive, then an older delete and a replay.
    batches = [
        [("x1", "delete", "Acme", "e1", None, None, at(10), at(10)), ("x2", "add", "Acme", "e2", "newest", "u", at(20), at(10))],
        [("x3", "add", "Acme", "e1", "too old", "u", at(9), at(11)), ("x4", "add", "Acme", "e1", "kept", "u", at(11), at(11))],
        [("x5", "delete", "Acme", "e2", None, None, at(15), at(12)), ("x4", "add", "Acme", "e1", "kept", "u", at(11), at(11))],
    ]
    landing = str(tmp_path / "landing")

    def files():
        return len([f for f in (tmp_path / "state").rglob("*.parquet") if "checkpoint" not in str(f) and "base" not in str(f)])

    for rows in batches:  # every batch is a run of its own, so the stream restarts from the compacted log
        spark.createDataFrame(rows, COMMENT_FEED).coalesce(1).write.mode("append").parquet(landing)
        source = stream_table(spark, "", "comment_feed", path=landing, max_files_per_trigger=1)
        cs.start_comment_sync(spark, source, tenants, state, compact_every=every).awaitTermination()
    expected = {tuple(r) for r in apply_changes(log, validate_changes(spark.createDataFrame(sum(batches, []), COMMENT_FEED), tenants)).collect()}
    assert {r[0] for r in expected} == {"x2", "x4", "k3"}
    assert {tuple(r) for r in cs.current_log(spark, state).collect()} == expected

    before = files()
    for _ in range(2):
        cs.compact(spark, state, 2)
        assert {tuple(r) for r in cs.base_log(spark, state).select(*LOG_COLUMNS).collect()} == expected
    assert files() <= before
    cs.apply_batch(spark, state, tenants, spark.createDataFrame(batches[1], COMMENT_FEED), 1)  # delivered again
    assert {tuple(r) for r in cs.current_log(spark, state).collect()} == expected
