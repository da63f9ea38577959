"""Users, roles and entitlements as joins.

Three access policies are offered: ``admin_or_grant`` (admins reach every
tenant, others their grants), ``grant_only`` and ``allow_all``.  None looks
at ``is_active``; combine with :func:`eligible_users` to exclude inactive
users.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


POLICIES = ("admin_or_grant", "grant_only", "allow_all")
ADMIN_ROLE = "admin"


def _check_policy(policy: str) -> None:
    if policy not in POLICIES:
        raise ValueError(f"unknown access policy {policy!r}; expected one of {POLICIES}")


def users_with_roles(
    users: DataFrame,
    roles: DataFrame,
    user_ids: Sequence[str] | None = None,
    emails: Sequence[str] | None = None,
) -> DataFrame:
    """Users joined to their role name; users without a known role drop out.

    With ``user_ids`` or ``emails``, only users matching either list (exact,
    case-sensitive) are kept.
    """
    df = users.join(roles.select("role_id", "role_name"), "role_id", "inner")
    if user_ids is not None or emails is not None:
        cond = F.lit(False)
        if user_ids is not None:
            cond = cond | F.col("user_id").isin(list(user_ids))
        if emails is not None:
            cond = cond | F.col("email").isin(list(emails))
        df = df.filter(cond)
    return df.select("user_id", "email", "first_name", "last_name", "role_id", "role_name", "is_active", "last_login")


def eligible_users(users: DataFrame, roles: DataFrame, allowed_roles: Sequence[str] | None = None) -> DataFrame:
    """Active users that have a role; NULL ``is_active`` counts as inactive."""
    df = users_with_roles(users, roles).filter(F.col("is_active") == F.lit(True))
    if allowed_roles is not None:
        df = df.filter(F.col("role_name").isin(list(allowed_roles)))
    return df.select("user_id", "email", "role_name")


def _grant_pairs(users: DataFrame, grants: DataFrame, tenants: DataFrame) -> DataFrame:
    return (
        grants.select("user_id", "client_id")
        .join(users.select("user_id"), "user_id", "left_semi")
        .join(tenants.select("client_id"), "client_id", "left_semi")
        .select("user_id", "client_id")
    )


def effective_access(
    users: DataFrame,
    roles: DataFrame,
    grants: DataFrame,
    tenants: DataFrame,
    policy: str = "admin_or_grant",
) -> DataFrame:
    """Every (user, tenant) pair the policy allows, with ``via``.

    Admin pairs are the product of the admin users with the registry; that
    product is the result itself.
    """
    _check_policy(policy)
    tenant_ids = tenants.select("client_id")
    if policy == "allow_all":
        everyone = users.select("user_id").distinct()
        return tenant_ids.crossJoin(everyone).select("user_id", "client_id", F.lit("all").alias("via"))
    granted = _grant_pairs(users, grants, tenants)
    if policy == "grant_only":
        return granted.distinct().withColumn("via", F.lit("grant"))
    admins = users_with_roles(users, roles).filter(F.col("role_name") == ADMIN_ROLE).select("user_id").distinct()
    admin_pairs = tenant_ids.crossJoin(admins).select(
        "user_id", "client_id", F.lit(0).alias("_rank")
    )
    pairs = admin_pairs.unionByName(granted.withColumn("_rank", F.lit(1)))
    return (
        pairs.groupBy("user_id", "client_id")
        .agg(F.min("_rank").alias("_rank"))
        .select("user_id", "client_id", F.when(F.col("_rank") == 0, "admin").otherwise("grant").alias("via"))
    )


def _while_standing(periods: DataFrame) -> DataFrame:
    """Periods cut to those of their tenant, ``_from`` to ``_to``; empty ones drop out."""
    # greatest and least pass over NULLs, which here means no bound.
    return periods.select(
        "user_id", "client_id", F.greatest("valid_from", "_from").alias("valid_from"), F.least("valid_to", "_to").alias("valid_to")
    ).filter("valid_from is null or valid_to is null or valid_from < valid_to")


def access_history(tenants: DataFrame, roles: DataFrame, role_periods: DataFrame, grant_periods: DataFrame) -> DataFrame:
    """Unbroken periods in which a user could see a tenant, as admin or by a grant.

    ``tenants``, ``role_periods`` and ``grant_periods`` say from when to when tenants
    stood and users held roles and grants; a NULL ``valid_from`` or ``valid_to`` has no
    bound.  What was opened and closed at one moment never counted.  Periods that
    overlap or touch are one, so a grant to an admin changes nothing.

    Admins see every tenant, so most pairs are an admin's only period with a tenant never
    granted.  Nothing can join those, and they are neither shuffled nor sorted.
    """
    admins = role_periods.join(roles.filter(F.col("role_name") == ADMIN_ROLE).select("role_id"), "role_id", "left_semi")
    stood = tenants.select("client_id", F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"))
    held = grant_periods.groupBy("user_id").agg(F.collect_set("client_id").alias("_held"))
    times = F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    admins = admins.select("user_id", "valid_from", "valid_to", times.alias("_times")).join(held, "user_id", "left")
    # Few rows here become very many below, so they are spread whatever their size.
    admins = admins.repartition(int(admins.sparkSession.conf.get("spark.sql.shuffle.partitions")), "user_id", "valid_from")
    once = F.col("_times") == 1
    granted = F.coalesce(F.array_contains("_held", F.col("client_id")), F.lit(False))
    alone = _while_standing(admins.filter(once).crossJoin(F.broadcast(stood)).filter(~granted))
    periods = _while_standing(admins.filter(~once).crossJoin(F.broadcast(stood))).unionByName(
        _while_standing(admins.filter(once).withColumn("client_id", F.explode("_held")).join(stood, "client_id"))
    ).unionByName(_while_standing(grant_periods.join(stood, "client_id")))
    pair = Window.partitionBy("user_id", "client_id").orderBy("valid_from")
    earlier = pair.rowsBetween(Window.unboundedPreceding, -1)
    ended = F.max("valid_to").over(earlier) < F.col("valid_from")
    still_open = F.coalesce(F.max(F.col("valid_to").isNull()).over(earlier), F.lit(False))
    merged = (
        periods.withColumn("_new", F.coalesce(ended & ~still_open, F.lit(False)))
        .withColumn("_period", F.count_if("_new").over(pair.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("user_id", "client_id", "_period")
        .agg(
            F.when(F.count_if(F.col("valid_from").isNull()) == 0, F.min("valid_from")).alias("valid_from"),
            F.when(F.count_if(F.col("valid_to").isNull()) == 0, F.max("valid_to")).alias("valid_to"),
        )
        .drop("_period")
    )
    return alone.unionByName(merged)


def check_access(
    requests: DataFrame,
    users: DataFrame,
    roles: DataFrame,
    grants: DataFrame,
    tenants: DataFrame,
    policy: str = "admin_or_grant",
) -> DataFrame:
    """``has_access`` for each (email, client_name) pair of ``requests``.

    The user and the tenant are matched exactly.  Under ``admin_or_grant`` an
    admin has access even to an unknown tenant name; an unknown email never
    has access except under ``allow_all``.
    """
    _check_policy(policy)
    pairs = requests.select("email", "client_name").distinct()
    if policy == "allow_all":
        return pairs.withColumn("has_access", F.lit(True))
    u = users.select("user_id", "email")
    t = tenants.select("client_id", "client_name")
    g = grants.select("user_id", "client_id").distinct().withColumn("_granted", F.lit(True))
    df = pairs.join(u, "email", "left").join(t, "client_name", "left").join(g, ["user_id", "client_id"], "left")
    has = F.coalesce(F.col("_granted"), F.lit(False))
    if policy == "admin_or_grant":
        admins = (
            users_with_roles(users, roles)
            .filter(F.col("role_name") == ADMIN_ROLE)
            .select("user_id", F.lit(True).alias("_admin"))
            .distinct()
        )
        df = df.join(admins, "user_id", "left")
        has = has | F.coalesce(F.col("_admin"), F.lit(False))
    # One email can match one user at most, one name one tenant at most, so
    # each pair yields one row; the aggregate makes that explicit.
    return df.groupBy("email", "client_name").agg(F.max(has).alias("has_access"))


def restrict_to_user(df: DataFrame, access: DataFrame) -> DataFrame:
    """Rows of ``df`` paired with every user allowed to see their tenant."""
    return access.select("user_id", "client_id").join(df, "client_id", "inner")


def inactive_user_grants(grants: DataFrame, users: DataFrame, roles: DataFrame) -> DataFrame:
    """Grants held by users who cannot use them, with the first reason that applies."""
    u = users.select("user_id", "email", "role_id", "is_active")
    r = roles.select("role_id", F.lit(True).alias("_known_role"))
    df = (
        grants.select("user_id", "client_id")
        .join(u.withColumn("_known_user", F.lit(True)), "user_id", "left")
        .join(r, "role_id", "left")
    )
    reason = (
        F.when(F.col("_known_user").isNull(), "unknown_user")
        .when(F.col("_known_role").isNull(), "no_role")
        .when(F.col("is_active") == F.lit(False), "inactive")
        .when(F.col("is_active").isNull(), "unknown_status")
    )
    return df.select("user_id", "client_id", "email", reason.alias("reason")).filter(F.col("reason").isNotNull())


def user_access_summary(
    users: DataFrame,
    roles: DataFrame,
    grants: DataFrame,
    tenants: DataFrame,
    policy: str = "admin_or_grant",
) -> DataFrame:
    """Per user: role, activity and how many tenants the policy lets them see.

    Every user appears, with 0 tenants when none is reachable; ``by_grant``
    counts the pairs that come from grants rather than from the admin rule.
    """
    pairs = effective_access(users, roles, grants, tenants, policy)
    counts = pairs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("tenants"), F.count_if(F.col("via") == "grant").alias("by_grant")
    )
    role_names = roles.select("role_id", "role_name")
    return (
        users.select("user_id", "email", "role_id", "is_active")
        .join(role_names, "role_id", "left")
        .join(counts, "user_id", "left")
        .select(
            "user_id",
            "email",
            "role_name",
            "is_active",
            F.coalesce("tenants", F.lit(0)).cast("bigint").alias("tenants"),
            F.coalesce("by_grant", F.lit(0)).cast("bigint").alias("by_grant"),
        )
    )
