"""Periods of access against the access that each prefix of the administrative log leaves."""

import pytest

from ledgerloom.operators.access import access_history, effective_access
from ledgerloom.sources.sinks import materialize
from tests.test_written_results import at, found, table

TABLES = ("tenants", "access_roles", "app_users", "tenant_grants", "admin_requests")


def test_periods_of_admins_join_with_their_grants(spark):
    tenants = [("t", None, None), ("late", at(2), None)]
    roles = table(spark, "access_roles", dict(role_id="1", role_name="admin"), dict(role_id="2", role_name="user"))
    held = [("once", "1", None, at(5)), ("twice", "1", at(1), at(3)), ("twice", "2", at(3), at(6)), ("twice", "1", at(6), None)]
    granted = [("once", "t", at(4), at(8)), ("twice", "t", at(2), at(7))]
    period = "valid_from timestamp, valid_to timestamp"
    history = access_history(
        spark.createDataFrame(tenants, f"client_id string, {period}"), roles,
        spark.createDataFrame(held, f"user_id string, role_id string, {period}"),
        spark.createDataFrame(granted, f"user_id string, client_id string, {period}"),
    )
    assert found(history, "user_id", "client_id", "valid_from", "valid_to") == sorted([
        ("once", "t", None, at(8)), ("once", "late", at(2), at(5)),
        ("twice", "t", at(1), None), ("twice", "late", at(2), at(3)), ("twice", "late", at(6), None),
    ], key=str)
