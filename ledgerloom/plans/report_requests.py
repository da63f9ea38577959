"""Answering many users' requests for monthly reports at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.months import month_start
from ledgerloom.functions.text import is_blank
from ledgerloom.operators.access import ADMIN_ROLE, eligible_users
from ledgerloom.operators.changes import resolve_tenant_names
from ledgerloom.plans.report import month_sizes
from ledgerloom.schemas import SUM_MONEY
from ledgerloom.sources.sinks import materialize


def requests_after_edits(feed: DataFrame) -> DataFrame:
    """The reports that editors load again: one request per author, tenant as typed and month of an edit, in UTC."""
    zone = feed.sparkSession.conf.get("spark.sql.session.timeZone")
    month = F.trunc(F.to_date(F.to_utc_timestamp("ts", zone)), "month")
    return feed.select(F.col("created_by").alias("email"), "client_name", month.alias("month_start")).distinct()


def _decided(
    requests: DataFrame, users: DataFrame, roles: DataFrame, grants: DataFrame, tenants: DataFrame
) -> DataFrame:
    """Each request's status and, if served, its tenant."""
    active = eligible_users(users, roles)
    people = active.groupBy("email").agg(F.max(F.col("role_name") == ADMIN_ROLE).alias("_admin"))
    granted = active.join(grants.select("user_id", "client_id"), "user_id").select("email", "client_id").distinct()
    asked = (
        resolve_tenant_names(requests, tenants)
        .join(people, "email", "left")
        .join(granted.withColumn("_granted", F.lit(True)), ["email", "client_id"], "left")
    )
    allowed = F.col("_admin") | F.coalesce("_granted", F.lit(False))
    status = (
        F.when(F.col("_admin").isNull(), 401)
        .when(is_blank("client_name"), 400)
        .when(~allowed, 403)
        .when(F.col("client_id").isNull(), 404)
        .otherwise(200)
    )
    return asked.withColumn("status", status).select(
        "email", "client_name", "month_start", "status", F.when(F.col("status") == 200, F.col("client_id")).alias("client_id")
    )


def requested_rows(ledger: DataFrame, wanted: DataFrame) -> DataFrame:
    """Ledger rows of the ``wanted`` tenants and months, with ``month_start``.

    The tenants (at most all registered ones) and the span of months become filters of the
    scan, so a ledger stored by tenant is read for these tenants only.
    """
    span = wanted.agg(
        F.collect_set("client_id").alias("clients"),
        F.min("month_start").alias("first"),
        F.add_months(F.max("month_start"), 1).alias("end"),
    ).first()
    rows = ledger.filter(
        F.col("client_id").isin(span["clients"]) & (F.col("txn_date") >= span["first"]) & (F.col("txn_date") < span["end"])
    )
    return rows.withColumn("month_start", month_start("txn_date")).join(wanted, ["client_id", "month_start"], "left_semi")


def answer_report_requests(
    requests: DataFrame, users: DataFrame, roles: DataFrame, grants: DataFrame, tenants: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Whether each request ``(email, client_name, month_start)`` is served, and the report's size and totals.

    The status is the first that applies: 401 without an active user of that email, 400
    without a tenant name, 403 when no such user is an admin or has a grant on the tenant,
    404 for an unknown tenant, else 200.  Only served reports are worked out, each once.
    """
    decided = materialize(_decided(requests, users, roles, grants, tenants), "report-requests")
    served = F.col("status") == 200
    wanted = materialize(decided.filter(served).select("client_id", "month_start").distinct(), "requested-reports")
    sizes = month_sizes(requested_rows(ledger, wanted))

    def if_served(column: str, kind: str):
        return F.when(served, F.coalesce(column, F.lit(0))).cast(kind).alias(column)

    return decided.join(sizes, ["client_id", "month_start"], "left").select(
        "email",
        "client_name",
        "month_start",
        "status",
        "client_id",
        if_served("line_count", "bigint"),
        if_served("total_actual", SUM_MONEY.simpleString()),
        if_served("total_budget", SUM_MONEY.simpleString()),
    )
