"""Tenant registry operators.

Writes are batches of requests (rows of the administrative log) applied in
order of (ts, request_id); each returns the new table and, where useful, an
outcome per request.  A tenant's comment table name is derived from its name
(``functions.text.derived_table_name``), so two names that differ only in
case or blanks share one table name, and uniqueness of both the name and the
table name can be decided per derived table name without a sequential loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import derived_table_name, display_name, usable

TENANT_COLUMNS = ["client_id", "client_name", "dataset", "comments_table_name", "status", "created_at", "updated_at"]


def requests_for(requests: DataFrame, action: str) -> DataFrame:
    return requests.filter(F.col("action") == action)


def list_tenants(tenants: DataFrame, active_only: bool = False) -> DataFrame:
    """The registry; with ``active_only`` only status exactly ``active``.

    A registry without a ``status`` column lists every tenant with a NULL
    status, and ``active_only`` then keeps none.
    """
    if "status" not in tenants.columns:
        tenants = tenants.withColumn("status", F.lit(None).cast("string"))
    df = tenants.filter(F.col("status") == "active") if active_only else tenants
    return df.select("client_id", "client_name", "dataset", "comments_table_name", "status")


def search_tenants(tenants: DataFrame, term: str, exact: bool = False) -> DataFrame:
    """Exact match on name or dataset, or a case-insensitive substring match."""
    if exact:
        cond = (F.col("client_name") == F.lit(term)) | (F.col("dataset") == F.lit(term))
    else:
        t = F.lower(F.lit(term))
        cond = F.lower("client_name").contains(t) | F.lower("dataset").contains(t)
    return tenants.filter(F.coalesce(cond, F.lit(False))).select(
        "client_id", "client_name", "dataset", "comments_table_name"
    )


def tenant_display_names(tenants: DataFrame) -> DataFrame:
    derived = derived_table_name("client_name")
    return tenants.select(
        "client_id",
        "client_name",
        derived.alias("derived_table_name"),
        display_name("client_name").alias("display_name"),
        (~F.col("comments_table_name").eqNullSafe(derived)).alias("is_stale"),
    )


def register_clients(tenants: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert requested tenants; refuse missing fields and taken names.

    A name equal to a registered name, or whose derived table name equals a
    registered table name, is refused.  Among the remaining requests, equal
    names imply equal table names, so the first request per derived table
    name (in (ts, request_id) order) is accepted and the others are
    duplicates.  Returns (tenants after the batch, outcome per request).
    """
    reqs = requests_for(requests, "register_client").withColumn("_tname", derived_table_name("client_name"))
    names = tenants.select(F.col("client_name").alias("_taken_name"), F.lit(True).alias("_name_taken"))
    tnames = tenants.select(F.col("comments_table_name").alias("_tname"), F.lit(True).alias("_tname_taken")).distinct()
    reqs = (
        reqs.join(names.distinct(), reqs["client_name"] == F.col("_taken_name"), "left")
        .drop("_taken_name")
        .join(tnames, "_tname", "left")
    )
    valid = usable("client_name") & usable("dataset")
    free = F.col("_name_taken").isNull() & F.col("_tname_taken").isNull()
    reqs = reqs.withColumn("_pos", F.struct("ts", "request_id"))
    firsts = reqs.filter(valid & free).groupBy("_tname").agg(F.min("_pos").alias("_first"))
    reqs = reqs.join(firsts, "_tname", "left")
    outcome = (
        F.when(~valid, "missing_field")
        .when(free & (F.col("_pos") == F.col("_first")), "created")
        .otherwise("duplicate")
    )
    reqs = reqs.withColumn("outcome", outcome)
    added = reqs.filter(F.col("outcome") == "created").select(
        F.col("request_id").alias("client_id"),
        "client_name",
        "dataset",
        F.col("_tname").alias("comments_table_name"),
        F.lit(None).cast("string").alias("status"),
        F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"),
    )
    outcomes = reqs.select("request_id", "client_name", "outcome")
    return tenants.select(*TENANT_COLUMNS).unionByName(added), outcomes


def insert_missing(table: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Idempotent load: add batch rows whose key is not in ``table`` yet.

    The batch is de-duplicated on the key first (any one of equal-key rows is
    kept), so running the load again on its own output adds nothing.
    """
    fresh = batch.dropDuplicates(key).join(table.select(*key).distinct(), key, "left_anti")
    return table.unionByName(fresh.select(*table.columns))


def insert_missing_tenants(tenants: DataFrame, requests: DataFrame) -> DataFrame:
    """Idempotent load: register what is free and skip the rest silently."""
    new_tenants, _ = register_clients(tenants, requests)
    return new_tenants


def delete_clients(
    tenants: DataFrame, grants: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove requested tenants and their grants; comments are not touched.

    Returns (tenants after, grants after, outcome per request).
    """
    reqs = requests_for(requests, "delete_client").select("request_id", "client_id")
    ids = reqs.select("client_id").distinct()
    kept_tenants = tenants.join(ids, "client_id", "left_anti")
    deleted = tenants.select("client_id").join(ids, "client_id", "left_semi")
    kept_grants = grants.join(deleted, "client_id", "left_anti")
    outcomes = reqs.join(deleted.withColumn("_hit", F.lit(True)), "client_id", "left").select(
        "request_id", "client_id", F.when(F.col("_hit"), "deleted").otherwise("not_found").alias("outcome")
    )
    return kept_tenants, kept_grants, outcomes
