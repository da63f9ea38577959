"""Constraint checks of the source schema, run as a data-quality job.

Each rule is an aggregate or an anti join, so the check is one Spark job over
all tables: not-null counts, repeated values (``groupBy(key).count() > 1``)
and references with no target (``left_anti``).  Clean data gives no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_NULL = {
    "tenants": ["client_id", "client_name", "dataset", "comments_table_name"],
    "access_roles": ["role_id", "role_name"],
    "app_users": ["user_id", "email"],
    "tenant_grants": ["user_id", "client_id"],
    "entry_comments": ["comment_id", "entry_id", "comment_text", "created_by"],
}
UNIQUE = {
    "tenants": ["client_id", "client_name", "comments_table_name"],
    "access_roles": ["role_id", "role_name"],
    "app_users": ["user_id", "email"],
    "entry_comments": ["comment_id"],
}
# (table, column) -> (referenced table, referenced column)
REFERENCES = {
    ("app_users", "role_id"): ("access_roles", "role_id"),
    ("tenant_grants", "user_id"): ("app_users", "user_id"),
    ("tenant_grants", "client_id"): ("tenants", "client_id"),
    ("ledger_lines", "client_id"): ("tenants", "client_id"),
    ("entry_comments", "client_id"): ("tenants", "client_id"),
    ("comment_replica", "client_id"): ("tenants", "client_id"),
}
SCHEMA = "table_name string, rule string, key_value string, n bigint"


def _not_null(name: str, df: DataFrame, cols: list[str]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(f"not_null:{c}").alias("rule"), F.col(c).alias("n")) for c in cols])).alias("x")
    )
    return stacked.select(
        F.lit(name).alias("table_name"), "x.rule", F.lit(None).cast("string").alias("key_value"), F.col("x.n").cast("bigint").alias("n")
    ).filter(F.col("n") > 0)


def _unique(name: str, df: DataFrame, *cols: str) -> DataFrame:
    """Repeated values of ``cols``, shown joined by ``|``; rows with a NULL among them don't count."""
    rule = "|".join(cols)
    return (
        df.select(*cols)
        .dropna()
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select(
            F.lit(name).alias("table_name"),
            F.lit(f"unique:{rule}").alias("rule"),
            F.concat_ws("|", *cols).alias("key_value"),
            "n",
        )
    )


def _reference(name: str, df: DataFrame, col: str, target: DataFrame, target_col: str) -> DataFrame:
    keys = target.select(F.col(target_col).alias("key_value")).distinct()
    return (
        df.select(F.col(col).alias("key_value"))
        .filter(F.col("key_value").isNotNull())
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(keys, "key_value", "left_anti")
        .select(F.lit(name).alias("table_name"), F.lit(f"ref:{col}").alias("rule"), "key_value", "n")
    )


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per violation: table, rule, offending value (NULL for not_null), rows involved."""
    parts = []
    for name, cols in NOT_NULL.items():
        parts.append(_not_null(name, tables[name], cols))
    for name, cols in UNIQUE.items():
        parts.extend(_unique(name, tables[name], c) for c in cols)
    parts.append(_unique("tenant_grants", tables["tenant_grants"], "user_id", "client_id"))
    for (name, col), (target, target_col) in REFERENCES.items():
        parts.append(_reference(name, tables[name], col, tables[target], target_col))
    return reduce(DataFrame.unionByName, parts)
