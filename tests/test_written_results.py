"""Operators on small tables made up here, against results written out by hand."""

import datetime as dt
from decimal import Decimal as D

from ledgerloom.operators import access, comments as cm, ledger as lg, quality, replication, statement, tenants as tn, users as us
from ledgerloom.plans import jobs
from ledgerloom.schemas import TABLES
from ledgerloom.sources.sinks import write_table
from ledgerloom.sources.tables import read_table


def at(day, hour=0):
    return dt.datetime(2024, 3, day, hour)


def table(spark, name, *rows):
    schema = TABLES[name]
    return spark.createDataFrame([{f: r.get(f) for f in schema.fieldNames()} for r in rows], schema)


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def line(entry, parent="Rent", sub=None, child=None, order="1", day=1, actual=None, budget=None, client="a"):
    return dict(client_id=client, entry_id=entry, ordering_id=order, txn_date=day and dt.date(2024, 3, day), parent_account=parent,
                sub_account=sub, child_account=child, actual=actual and D(actual), budget_amount=budget and D(budget))


def comment(key, entry, updated, created=None, client="a", text=None, by="u"):
    return dict(comment_id=key, client_id=client, entry_id=entry, comment_text=text or f"text {key}", created_by=by,
                created_at=created or updated, updated_at=updated)


def test_comments_are_read_for_the_chosen_tenants(spark, tmp_path):
    rows = [comment("k1", "e1", at(1)), comment("k2", "e1", at(1), client="b"), comment("k3", "e1", at(1), client="c")]
    write_table(table(spark, "entry_comments", *rows), str(tmp_path / "entry_comments.parquet"), partition_by=["client_id"])
    chosen = read_table(spark, str(tmp_path), "entry_comments", clients=["a", "c"])
    assert found(chosen, "comment_id", "client_id") == [("k1", "a"), ("k3", "c")]
    assert "PartitionFilters: [client_id" in chosen._jdf.queryExecution().toString()


def _people(spark):
    roles = table(spark, "access_roles", dict(role_id="1", role_name="admin"), dict(role_id="2", role_name="user"))
    users = table(
        spark, "app_users",
        dict(user_id="boss", email="b@x", role_id="1", is_active=True), dict(user_id="clerk", email="c@x", role_id="2", is_active=True),
        dict(user_id="gone", email="g@x", role_id="2", is_active=False), dict(user_id="maybe", email="m@x", role_id="2"),
        dict(user_id="none", email="n@x", is_active=True),
    )
    tenants = table(spark, "tenants", dict(client_id="t1", client_name="Acme"), dict(client_id="t2", client_name="Beta"))
    grants = table(spark, "tenant_grants", dict(user_id="clerk", client_id="t1"), dict(user_id="gone", client_id="t2"))
    return users, roles, grants, tenants


def test_eligible_users_are_active_and_have_a_role(spark):
    users, roles, _, _ = _people(spark)
    assert found(access.eligible_users(users, roles), "user_id", "role_name") == [("boss", "admin"), ("clerk", "user")]
    assert found(access.eligible_users(users, roles, ["user"]), "user_id") == [("clerk",)]


def test_access_is_answered_for_each_email_and_tenant_name(spark):
    people = _people(spark)
    asked = [("b@x", "Acme"), ("b@x", "No such"), ("c@x", "Acme"), ("c@x", "acme"), ("c@x", "Beta"), ("g@x", "Beta"), ("?", "Acme")]
    requests = spark.createDataFrame([*asked, asked[0]], "email string, client_name string")

    def allowed(policy):
        rows = access.check_access(requests, *people, policy=policy).collect()
        assert len(rows) == len(asked)
        return {(r.email, r.client_name) for r in rows if r.has_access}

    granted = {("c@x", "Acme"), ("g@x", "Beta")}
    assert allowed("admin_or_grant") == granted | {("b@x", "Acme"), ("b@x", "No such")}
    assert allowed("grant_only") == granted
    assert allowed("allow_all") == set(asked)


def test_comments_belong_to_entries_of_their_tenant(spark):
    log = table(spark, "entry_comments", comment("k1", "e1", at(1)), comment("k2", "e1", at(2)), comment("k3", "E1", at(1)),
                comment("k4", "e1", at(1), client="b"))
    ledger = table(spark, "ledger_lines", line("e1"), line("e1"), line("e2"))
    assert found(cm.comments_for_entries(log, ledger), "comment_id") == [("k1",), ("k2",)]


def test_attached_comments_keep_every_ledger_row(spark):
    log = table(spark, "entry_comments", comment("k1", "e1", at(5)), comment("k2", "e1", at(5)), comment("k0", "e2", None), comment("k9", "e2", at(9)))
    ledger = table(spark, "ledger_lines", line("e1", actual="1"), line("e1", actual="1"), line("e2"), line("e3"))
    rows = lg.attach_latest_comments(ledger, cm.latest_comment_per_entry(log))
    assert found(rows, "entry_id", "comment_id") == [("e1", "k2"), ("e1", "k2"), ("e2", "k0"), ("e3", None)]


def test_the_replicas_latest_view_keeps_ties(spark):
    def row(entry, text, updated):
        return dict(client_id="a", entry_id=entry, comment_text=text, created_by="u", created_at=at(1), updated_at=updated)

    replica = table(spark, "comment_replica", row("e1", "old", at(1)), row("e1", "x", at(2)), row("e1", "y", at(2)), row("e1", "x", at(2)),
                    row("e1", "undated", None), row("e2", "undated", None), row(None, "no entry", at(3)))
    assert found(cm.latest_comments_view(replica), "comment_text") == [("x",), ("x",), ("y",)]


def test_every_rule_of_the_schema_reports_its_broken_row(spark):
    tables = {
        "tenants": table(spark, "tenants", dict(client_id="t1", client_name="A", dataset="d", comments_table_name="a"),
                         dict(client_id="t1", client_name="A", dataset="d", comments_table_name="a"), dict()),
        "access_roles": table(spark, "access_roles", dict(role_id="1", role_name="r"), dict(role_id="1", role_name="r"), dict()),
        "app_users": table(spark, "app_users", dict(user_id="u", email="e", role_id="9"), dict(user_id="u", email="e"), dict()),
        "tenant_grants": table(spark, "tenant_grants", dict(user_id="u", client_id="t1"), dict(user_id="u", client_id="t1"),
                               dict(user_id="v", client_id="t9"), dict()),
        "entry_comments": table(spark, "entry_comments", comment("k", "e", at(1), client="t8"), comment("k", "e", at(1), client="t1"), dict()),
        "ledger_lines": table(spark, "ledger_lines", line("e", client="t7"), line("e", client="t7"), line("e", client="t1")),
        "comment_replica": table(spark, "comment_replica", dict(client_id="t6"), dict()),
    }
    missing = {"tenants": ["client_id", "client_name", "dataset", "comments_table_name"], "access_roles": ["role_id", "role_name"],
               "app_users": ["user_id", "email"], "tenant_grants": ["user_id", "client_id"],
               "entry_comments": ["comment_id", "entry_id", "comment_text", "created_by"]}
    expected = {(name, f"not_null:{column}", None, 1) for name, columns in missing.items() for column in columns} | {
        ("tenants", "unique:client_id", "t1", 2), ("tenants", "unique:client_name", "A", 2), ("tenants", "unique:comments_table_name", "a", 2),
        ("access_roles", "unique:role_id", "1", 2), ("access_roles", "unique:role_name", "r", 2),
        ("app_users", "unique:user_id", "u", 2), ("app_users", "unique:email", "e", 2), ("app_users", "ref:role_id", "9", 1),
        ("tenant_grants", "unique:user_id|client_id", "u|t1", 2), ("tenant_grants", "ref:user_id", "v", 1), ("tenant_grants", "ref:client_id", "t9", 1),
        ("entry_comments", "unique:comment_id", "k", 2), ("entry_comments", "ref:client_id", "t8", 1),
        ("ledger_lines", "ref:client_id", "t7", 2), ("comment_replica", "ref:client_id", "t6", 1),
    }
    rows = [tuple(r) for r in quality.constraint_violations(tables).collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_members_of_a_line_come_in_scan_order(spark):
    ledger = table(spark, "ledger_lines", line("e3", sub="", order="2"), line("e1", order="1", day=None), line("e2", order="1", day=4),
                   line("e2", order="1", day=4), line("e9", sub="Office"))
    rows = {r.sub_account: (r.entry_ids, r.txn_dates) for r in lg.line_members(ledger).collect()}
    days = [dt.date(2024, 3, d) for d in (4, 4, 1)]
    assert rows == {None: (["e1", "e2", "e2", "e3"], days), "Office": (["e9"], [dt.date(2024, 3, 1)])}


def test_the_statement_has_lines_subtotals_and_a_total(spark):
    ledger = table(spark, "ledger_lines", line("e1", actual="10", budget="5"), line("e2", sub="", actual="1"), line("e3", sub="Office", budget="2"),
                   line("e4", parent="Sales", actual="-4.50"))
    tenants = spark.createDataFrame([("a",), ("idle",)], "client_id string")
    rows = statement.statement_rollup(ledger, tenants)
    assert found(rows, "client_id", "row_type", "parent_account", "sub_account", "actual", "budget_amount") == sorted([
        ("a", "detail", "Rent", None, D("11.00"), D("5.00")), ("a", "detail", "Rent", "Office", D("0.00"), D("2.00")),
        ("a", "detail", "Sales", None, D("-4.50"), D("0.00")), ("a", "subtotal", "Rent", None, D("11.00"), D("7.00")),
        ("a", "subtotal", "Sales", None, D("-4.50"), D("0.00")), ("a", "total", None, None, D("6.50"), D("7.00")),
        ("idle", "total", None, None, D("0.00"), D("0.00")),
    ], key=str)


def test_replication_is_audited_per_tenant(spark):
    log = table(spark, "entry_comments", *[comment(f"k{i}", "e", at(1), client=c) for i, c in enumerate("aabcf")])
    replica = table(spark, "comment_replica", *[dict(client_id=c) for c in "aabbdf"])
    assert found(replication.reconcile_counts(log, replica), "client_id", "source_rows", "replica_rows", "matches") == [
        ("a", 2, 2, True), ("b", 1, 2, False), ("c", 1, 0, False), ("d", 0, 1, False), ("f", 1, 1, True)]
    tenants = table(spark, "tenants", *[dict(client_id=c, client_name=c.upper()) for c in "abcde"])
    assert found(replication.replication_audit(tenants, log, replica), "client_id", "status") == [
        ("a", "in_sync"), ("b", "count_mismatch"), ("c", "not_synced"), ("d", "stale_replica"), ("e", "empty"), ("f", "unregistered")]


def test_versions_that_log_and_replica_hold_differently_often(spark):
    log = table(spark, "entry_comments", comment("k1", "e1", at(1), text="same"), comment("k2", "e1", None, at(1), text="no time"),
                comment("k3", "e2", at(2), text="Case"), comment("k4", "e3", at(2), text="twice"), comment("k5", "e3", at(2), text="twice"))
    copies = [("e1", "same", at(1), at(1)), ("e1", "no time", at(1), None), ("e2", "case", at(2), at(2)), ("e3", "twice", at(2), at(2))]
    replica = table(spark, "comment_replica", *[
        dict(client_id="a", entry_id=e, comment_text=t, created_by="u", created_at=c, updated_at=u) for e, t, c, u in copies])
    assert found(replication.replica_differences(log, replica), "comment_text", "source_rows", "replica_rows") == [
        ("Case", 1, 0), ("case", 0, 1), ("twice", 2, 1)]


def test_recent_comments_and_date_profile_take_the_first_rows(spark, tmp_path):
    log = table(spark, "entry_comments", comment("k1", "e", at(3)), comment("k2", "e", at(4)), comment("k3", "e", at(4)), comment("k4", "e", None),
                comment("k5", "e", at(1), client="b"))
    assert found(cm.recent_comments(log, 3), "client_id", "recency_no", "comment_id") == [("a", 1, "k4"), ("a", 2, "k3"), ("a", 3, "k2"), ("b", 1, "k5")]
    write_table(table(spark, "ledger_lines", line("e2", order="2"), line("e1", day=7), line("e0", day=None)), str(tmp_path / "ledger_lines.parquet"))
    profile = jobs.ledger_date_profile(spark, str(tmp_path), n=2)
    assert found(profile, "sample_no", "entry_id", "year", "month_no", "day", "total_rows") == [(1, "e0", None, None, None, 3), (2, "e1", 2024, 3, 7, 3)]


def test_deleted_tenants_lose_their_grants(spark):
    _, _, grants, tenants = _people(spark)
    requests = table(spark, "admin_requests", dict(request_id="r1", ts=at(1), action="delete_client", client_id="t1"),
                     dict(request_id="r2", ts=at(2), action="delete_client", client_id="t9"))
    left, kept, outcomes = tn.delete_clients(tenants, grants, requests)
    assert found(left, "client_id") == [("t2",)] and found(kept, "user_id") == [("gone",)]
    assert found(outcomes, "request_id", "outcome") == [("r1", "deleted"), ("r2", "not_found")]


def test_user_patches_change_given_fields_only(spark):
    users, roles, _, _ = _people(spark)
    patches = [("c@x", "Cleo", "", None), ("c@x", "", "Clark", "admin"), ("b@x", None, None, "no such role"), ("m@x", "", None, ""), ("?", "X", None, None)]
    requests = table(spark, "admin_requests", *[
        dict(request_id=f"r{i}", ts=at(i + 1), action="update_user", email=e, first_name=f, last_name=n, role_name=r)
        for i, (e, f, n, r) in enumerate(patches)])
    after, outcomes = us.update_users(users, roles, requests)
    rows = {r.user_id: (r.first_name, r.last_name, r.role_id, r.updated_at) for r in after.collect()}
    assert rows["clerk"] == ("Cleo", "Clark", "1", at(2)) and rows["boss"] == (None, None, None, at(3)) and rows["maybe"] == (None, None, "2", None)
    assert [o for _, o in found(outcomes, "request_id", "outcome")] == ["updated", "updated", "updated", "no_change", "not_found"]


def test_revoked_grants_go_and_absent_ones_do_not_matter(spark):
    users, _, grants, tenants = _people(spark)
    asked = [("c@x", "Acme"), ("c@x", "Beta"), ("g@x", "beta"), ("?", "Beta")]
    requests = table(spark, "admin_requests", *[
        dict(request_id=f"r{i}", ts=at(1), action="revoke_access", email=e, client_name=c) for i, (e, c) in enumerate(asked)])
    assert found(us.revoke_access(grants, users, tenants, requests), "user_id", "client_id") == [("gone", "t2")]


def test_last_logins_count_for_active_users_with_a_role(spark):
    users, roles, _, _ = _people(spark)
    logins = [("b@x", 2, "success"), ("b@x", 5, "success"), ("b@x", 9, "invalid_password"), ("B@X", 8, "success"), ("g@x", 3, "success"), ("n@x", 3, "success")]
    events = table(spark, "login_events", *[dict(login_id=i, email=e, ts=at(d), outcome=o) for i, (e, d, o) in enumerate(logins)])
    rows = us.record_logins(users, roles, events)
    assert found(rows.filter("login_count > 0"), "user_id", "last_login", "login_count") == [("boss", at(5), 2)]
    assert rows.count() == 5
