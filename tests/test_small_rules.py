"""Rules that only show on rows the sample folders lack, on small tables written out here."""

import datetime as dt

from ledgerloom.operators.access import effective_access, users_with_roles
from ledgerloom.operators.quality import _unique
from ledgerloom.operators.statement import order_statement
from ledgerloom.operators.tenants import list_tenants, search_tenants
from ledgerloom.operators.users import delete_users
from ledgerloom.plans import jobs
from ledgerloom.schemas import TABLES

T = dt.datetime(2024, 1, 1)


def _table(spark, name, rows):
    schema = TABLES[name]
    return spark.createDataFrame([{f: r.get(f) for f in schema.fieldNames()} for r in rows], schema)


def test_building_the_report_starts_no_job(spark, small_dir, monkeypatch):
    from ledgerloom.plans import report
    from ledgerloom.sources.tables import read_table

    tables = [read_table(spark, small_dir, n) for n in ("ledger_lines", "entry_comments", "tenants")]
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("building", "")
    try:
        df = report.financial_report(*tables, "2024-03")
        assert list(tracker.getJobIdsForGroup("building")) == []
    finally:
        spark.sparkContext.setJobGroup("other", "")
    assert "RoundRobin" not in df._jdf.queryExecution().toString()


def test_users_with_one_email_go_by_their_own_grants(spark):
    users = _table(spark, "app_users", [dict(user_id="1", email="x"), dict(user_id="2", email="x"), dict(user_id="3", email="y")])
    grants = _table(spark, "tenant_grants", [dict(user_id="1", client_id="t"), dict(user_id="3", client_id="t")])
    requests = _table(spark, "admin_requests", [
        dict(request_id="a", ts=T, action="delete_user", email="x"), dict(request_id="b", ts=T, action="delete_user", email="y"),
    ])
    kept, outcomes = delete_users(users, grants, requests)
    assert sorted(r.user_id for r in kept.collect()) == ["1", "3"]
    assert {r.request_id: r.outcome for r in outcomes.collect()} == {"a": "deleted", "b": "has_grants"}


def test_pairs_are_compared_by_column(spark):
    pairs = spark.createDataFrame([("a|b", "c"), ("a", "b|c"), ("x", "y"), ("x", "y"), (None, "y"), (None, "y")], "user_id string, client_id string")
    assert [(r.rule, r.key_value, r.n) for r in _unique("g", pairs, "user_id", "client_id").collect()] == [("unique:user_id|client_id", "x|y", 2)]


def test_categories_with_equal_collated_ids_follow_their_lines(spark):
    # One accented letter, composed and decomposed: equal in the collation, different code points.
    rows = [("t", 1, "B", "é"), ("t", 2, "A", "é")]
    lines = spark.createDataFrame(rows, "client_id string, line_no int, parent_account string, ordering_id string")
    assert {r.parent_account: r.category_no for r in order_statement(lines).collect()} == {"B": 1, "A": 2}


def test_access_policies_and_filters(spark):
    roles = _table(spark, "access_roles", [dict(role_id="1", role_name="admin"), dict(role_id="2", role_name="user")])
    users = _table(spark, "app_users", [
        dict(user_id="boss", email="b", role_id="1"), dict(user_id="clerk", email="c", role_id="2"), dict(user_id="guest", email="g"),
    ])
    tenants = _table(spark, "tenants", [
        dict(client_id="t1", client_name="Acme", dataset="acme_data", status="active"), dict(client_id="t2", client_name="Beta", dataset="beta", status="inactive"),
    ])
    grants = _table(spark, "tenant_grants", [dict(user_id="clerk", client_id="t1")])
    pairs = {}
    for policy in ("admin_or_grant", "grant_only", "allow_all"):
        found = effective_access(users, roles, grants, tenants, policy=policy)
        pairs[policy] = sorted((r.user_id, r.client_id) for r in found.collect())
    assert pairs["grant_only"] == [("clerk", "t1")]
    assert pairs["admin_or_grant"] == [("boss", "t1"), ("boss", "t2"), ("clerk", "t1")]
    assert len(pairs["allow_all"]) == 6
    assert [r.user_id for r in users_with_roles(users, roles, user_ids=["clerk"]).collect()] == ["clerk"]
    assert [r.user_id for r in users_with_roles(users, roles, emails=["b"]).collect()] == ["boss"]
    assert [r.client_id for r in list_tenants(tenants, active_only=True).collect()] == ["t1"]
    assert [r.client_id for r in search_tenants(tenants, "ACM").collect()] == ["t1"]
    assert [r.client_id for r in search_tenants(tenants, "Beta", exact=True).collect()] == ["t2"]


def test_a_users_report_covers_that_users_tenants_only(spark, small_dir):
    everyone = jobs.user_report(spark, small_dir).select("user_id", "client_id", "line_no", "actual").collect()
    some = sorted({r.user_id for r in everyone})[:2]
    chosen = jobs.user_report(spark, small_dir, user_ids=some).select("user_id", "client_id", "line_no", "actual").collect()
    assert chosen and sorted(chosen) == sorted(r for r in everyone if r.user_id in some)
    assert jobs.user_report(spark, small_dir, user_ids=[]).isEmpty()
