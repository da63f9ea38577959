"""User and grant maintenance as batch operators, and login tracking.

Requests are rows of the administrative log.  Every operator returns the
table after the batch and an outcome per request.  Users are keyed by exact
email and grants by (user, tenant), so each batch splits into independent
groups that Spark processes in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import usable
from ledgerloom.operators.access import users_with_roles

USER_COLUMNS = [
    "user_id",
    "email",
    "first_name",
    "last_name",
    "role_id",
    "is_active",
    "last_login",
    "created_at",
    "updated_at",
]
GRANT_COLUMNS = ["user_id", "client_id", "created_at"]


def _role_ids(roles: DataFrame) -> DataFrame:
    return roles.select("role_name", "role_id")


def create_users(users: DataFrame, roles: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert requested users as active; the role is looked up by exact name.

    Per email, the first request (in (ts, request_id) order) is created
    unless a user already has that email.
    """
    reqs = requests.filter(F.col("action") == "create_user")
    existing = users.select("email").distinct().withColumn("_exists", F.lit(True))
    reqs = reqs.join(existing, "email", "left")
    valid = usable("email")
    reqs = reqs.withColumn("_pos", F.struct("ts", "request_id"))
    firsts = reqs.filter(valid).groupBy("email").agg(F.min("_pos").alias("_first"))
    reqs = reqs.join(firsts, "email", "left")
    outcome = (
        F.when(~valid, "missing_field")
        .when(F.col("_exists").isNull() & (F.col("_pos") == F.col("_first")), "created")
        .otherwise("duplicate_email")
    )
    reqs = reqs.withColumn("outcome", outcome)
    added = (
        reqs.filter(F.col("outcome") == "created")
        .join(_role_ids(roles), "role_name", "left")
        .select(
            F.col("request_id").alias("user_id"),
            "email",
            "first_name",
            "last_name",
            "role_id",
            F.lit(True).alias("is_active"),
            F.lit(None).cast("timestamp").alias("last_login"),
            F.col("ts").alias("created_at"),
            F.col("ts").alias("updated_at"),
        )
    )
    return users.select(*USER_COLUMNS).unionByName(added), reqs.select("request_id", "email", "outcome")


def update_users(users: DataFrame, roles: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Patch names and role by exact email; empty values change nothing.

    Patches of one user fold into the last usable value of each field (in
    (ts, request_id) order), which is an aggregate per email.  A usable role
    name that names no role clears the role.
    """
    reqs = requests.filter(F.col("action") == "update_user")
    any_usable = usable("first_name") | usable("last_name") | usable("role_name")
    pos = F.struct("ts", "request_id")
    patch = (
        reqs.filter(any_usable)
        .groupBy("email")
        .agg(
            F.max_by("first_name", F.when(usable("first_name"), pos)).alias("_first"),
            F.max_by("last_name", F.when(usable("last_name"), pos)).alias("_last"),
            F.max_by("role_name", F.when(usable("role_name"), pos)).alias("_role_name"),
            F.max(F.when(usable("role_name"), F.lit(True))).alias("_role_set"),
            F.max("ts").alias("_ts"),
        )
        .join(_role_ids(roles).withColumnRenamed("role_id", "_role_id"), F.col("_role_name") == F.col("role_name"), "left")
        .drop("role_name")
    )
    u = users.join(patch, "email", "left")
    updated = u.select(
        "user_id",
        "email",
        F.coalesce("_first", "first_name").alias("first_name"),
        F.coalesce("_last", "last_name").alias("last_name"),
        F.when(F.col("_role_set"), F.col("_role_id")).otherwise(F.col("role_id")).alias("role_id"),
        "is_active",
        "last_login",
        "created_at",
        F.coalesce("_ts", "updated_at").alias("updated_at"),
    )
    known = users.select("email").distinct().withColumn("_known", F.lit(True))
    outcomes = reqs.join(known, "email", "left").select(
        "request_id",
        "email",
        F.when(F.col("_known").isNull(), "not_found")
        .when(~any_usable, "no_change")
        .otherwise("updated")
        .alias("outcome"),
    )
    return updated, outcomes


def delete_users(users: DataFrame, grants: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete users by exact email unless they still hold grants."""
    reqs = requests.filter(F.col("action") == "delete_user").select("request_id", "ts", "email")
    holders = grants.select("user_id").distinct().withColumn("_has_grants", F.lit(True))
    targets = users.select("user_id", "email").join(holders, "user_id", "left")
    # Users may share an email; each stays or goes by its own grants.
    removable = targets.filter(F.col("_has_grants").isNull()).join(reqs.select("email").distinct(), "email", "left_semi")
    kept = users.join(removable.select("user_id"), "user_id", "left_anti").select(*users.columns)
    reqs = reqs.withColumn("_pos", F.struct("ts", "request_id"))
    firsts = reqs.groupBy("email").agg(F.min("_pos").alias("_first"))
    status = reqs.join(
        targets.groupBy("email").agg(F.every(F.coalesce("_has_grants", F.lit(False))).alias("_g"), F.count(F.lit(1)).alias("_n")), "email", "left"
    ).join(firsts, "email", "left")
    outcome = (
        F.when(F.col("_n").isNull(), "not_found")
        .when(F.col("_g"), "has_grants")
        .when(F.col("_pos") == F.col("_first"), "deleted")
        .otherwise("not_found")
    )
    return kept, status.select("request_id", "email", outcome.alias("outcome"))


def _pairs(requests: DataFrame, action: str, users: DataFrame, tenants: DataFrame) -> DataFrame:
    return (
        requests.filter(F.col("action") == action)
        .drop("client_id")
        .join(users.select("user_id", "email"), "email", "left")
        .join(tenants.select("client_id", "client_name"), "client_name", "left")
    )


def grant_access(
    grants: DataFrame, users: DataFrame, tenants: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Turn (email, tenant name) requests into grants; report unknown and repeated ones."""
    reqs = _pairs(requests, "grant_access", users, tenants)
    existing = grants.select("user_id", "client_id").distinct().withColumn("_exists", F.lit(True))
    reqs = reqs.join(existing, ["user_id", "client_id"], "left")
    known = F.col("user_id").isNotNull() & F.col("client_id").isNotNull()
    reqs = reqs.withColumn("_pos", F.struct("ts", "request_id"))
    firsts = reqs.filter(known).groupBy("user_id", "client_id").agg(F.min("_pos").alias("_first"))
    reqs = reqs.join(firsts, ["user_id", "client_id"], "left")
    outcome = (
        F.when(~known, "unknown")
        .when(F.col("_exists").isNull() & (F.col("_pos") == F.col("_first")), "granted")
        .otherwise("duplicate")
    )
    reqs = reqs.withColumn("outcome", outcome)
    added = reqs.filter(F.col("outcome") == "granted").select("user_id", "client_id", F.col("ts").alias("created_at"))
    return grants.select(*GRANT_COLUMNS).unionByName(added), reqs.select("request_id", "email", "client_name", "outcome")


def revoke_access(grants: DataFrame, users: DataFrame, tenants: DataFrame, requests: DataFrame) -> DataFrame:
    """Delete requested grants; unknown users, tenants or pairs remove nothing."""
    pairs = _pairs(requests, "revoke_access", users, tenants).select("user_id", "client_id").dropna().distinct()
    return grants.join(pairs, ["user_id", "client_id"], "left_anti")


def record_logins(
    users: DataFrame, roles: DataFrame, logins: DataFrame | None = None, *, per_email: DataFrame | None = None
) -> DataFrame:
    """Latest successful login and login count per user.

    Logins count for active users that have a known role, matched by exact
    email.  Logins are reduced per email before the join, so a user with
    very many logins costs one row in the join.  ``per_email`` (columns
    ``email``, ``_latest``, ``_n``) replaces ``logins`` when the reduction
    was done elsewhere, e.g. by a stream.
    """
    if per_email is None:
        per_email = (
            logins.filter(F.col("outcome") == "success")
            .groupBy("email")
            .agg(F.max("ts").alias("_latest"), F.count(F.lit(1)).alias("_n"))
        )
    counted = (
        users_with_roles(users, roles)
        .filter(F.col("is_active") == F.lit(True))
        .select("user_id", "email")
        .join(per_email, "email", "inner")
        .select("user_id", "_latest", "_n")
    )
    return users.join(counted, "user_id", "left").select(
        "user_id",
        F.greatest("last_login", "_latest").alias("last_login"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("login_count"),
    )
