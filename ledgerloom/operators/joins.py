"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def registered(df: DataFrame, tenants: DataFrame, key: str = "client_id") -> DataFrame:
    """Rows whose tenant is in the registry (a semi join on the tenant id)."""
    ids = tenants.select(F.col("client_id").alias(key))
    return df.join(ids, key, "left_semi")
