"""Outcome per request of the registry, user and grant writes.

Tenants, users and requests are made up for the tests.
"""

import datetime as dt

from ledgerloom.operators import tenants as tn
from ledgerloom.operators import users as us
from ledgerloom.schemas import ADMIN_REQUESTS, GRANTS, ROLES, TENANTS, USERS


def at(h):
    return dt.datetime(2024, 1, 1, h, tzinfo=dt.timezone.utc)


def req(rid, h, action, client_id=None, client_name=None, new_name=None, dataset=None,
        email=None, first=None, last=None, role=None):
    return (rid, at(h), action, client_id, client_name, new_name, dataset, email, first, last, role)


def registry(spark):
    return spark.createDataFrame(
        [("t1", "Acme Corp", "acme", "acme_corp_comments", "active", at(0), None),
         ("t2", "Beta", "beta", "stale_name_comments", None, at(0), None)],
        TENANTS,
    )


def test_register_outcomes(spark):
    requests = spark.createDataFrame(
        [req("r1", 1, "register_client", client_name="Gamma", dataset="g"),
         req("r2", 2, "register_client", client_name="gamma", dataset="g2"),
         req("r3", 3, "register_client", client_name="Acme Corp", dataset="a"),
         req("r4", 4, "register_client", client_name="Delta", dataset=""),
         req("r5", 5, "register_client", client_name="Stale Name", dataset="s"),
         req("r6", 6, "register_client", client_name="Beta ", dataset="b")],
        ADMIN_REQUESTS,
    )
    tenants, outcomes = tn.register_clients(registry(spark), requests)
    got = {r.request_id: r.outcome for r in outcomes.collect()}
    assert got == {"r1": "created", "r2": "duplicate", "r3": "duplicate", "r4": "missing_field",
                   "r5": "duplicate", "r6": "created"}
    added = {r.client_id: r.comments_table_name for r in tenants.collect() if r.client_id.startswith("r")}
    assert added == {"r1": "gamma_comments", "r6": "beta__comments"}


def test_user_and_grant_outcomes(spark):
    roles = spark.createDataFrame([("R1", "admin", None, at(0), None), ("R2", "user", None, at(0), None)], ROLES)
    users = spark.createDataFrame(
        [("u1", "ann@x.test", "Ann", "A", "R2", True, None, at(0), None),
         ("u2", "bob@x.test", "Bob", "B", "R2", True, None, at(0), None)],
        USERS,
    )
    grants = spark.createDataFrame([("u1", "t1", at(0))], GRANTS)
    requests = spark.createDataFrame(
        [req("c1", 1, "create_user", email="cat@x.test", first="", role="admin"),
         req("c2", 2, "create_user", email="cat@x.test"),
         req("c3", 3, "create_user", email="ann@x.test"),
         req("c4", 4, "create_user", email=""),
         req("c5", 5, "create_user", email="dan@x.test", role="nobody"),
         req("g1", 6, "grant_access", email="bob@x.test", client_name="Acme Corp"),
         req("g2", 7, "grant_access", email="bob@x.test", client_name="Acme Corp"),
         req("g3", 8, "grant_access", email="ann@x.test", client_name="Acme Corp"),
         req("g4", 9, "grant_access", email="zed@x.test", client_name="Acme Corp"),
         req("g5", 10, "grant_access", email="bob@x.test", client_name="acme corp"),
         req("d1", 11, "delete_user", email="ann@x.test"),
         req("d2", 12, "delete_user", email="bob@x.test"),
         req("d3", 13, "delete_user", email="bob@x.test"),
         req("d4", 14, "delete_user", email="nobody@x.test")],
        ADMIN_REQUESTS,
    )
    new_users, created = us.create_users(users, roles, requests)
    assert {r.request_id: r.outcome for r in created.collect()} == {
        "c1": "created", "c2": "duplicate_email", "c3": "duplicate_email", "c4": "missing_field", "c5": "created"}
    roles_of = {r.user_id: (r.role_id, r.first_name, r.is_active) for r in new_users.collect()}
    assert roles_of["c1"] == ("R1", "", True) and roles_of["c5"] == (None, None, True)

    new_grants, granted = us.grant_access(grants, users, registry(spark), requests)
    assert {r.request_id: r.outcome for r in granted.collect()} == {
        "g1": "granted", "g2": "duplicate", "g3": "duplicate", "g4": "unknown", "g5": "unknown"}
    assert sorted((r.user_id, r.client_id) for r in new_grants.collect()) == [("u1", "t1"), ("u2", "t1")]

    kept, deleted = us.delete_users(users, grants, requests)
    assert {r.request_id: r.outcome for r in deleted.collect()} == {
        "d1": "has_grants", "d2": "deleted", "d3": "not_found", "d4": "not_found"}
    assert [r.user_id for r in kept.collect()] == ["u1"]
