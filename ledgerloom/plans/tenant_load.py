"""Loading the tenants' separate ledgers and comment logs into common tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.schemas import COMMENTS, LEDGER
from ledgerloom.sources.sinks import JobOutput, read_back
from ledgerloom.sources.tenant_sources import read_tenant_sources


@dataclass
class LoadedTables:
    ledger: DataFrame
    comments: DataFrame


def _folders(tenants: DataFrame, name: str, location: str) -> DataFrame:
    """Each tenant's folder: ``location`` with ``{}`` replaced by the registry's column ``name``."""
    before, _, after = location.partition("{}")
    path = F.concat(F.lit(before), F.col(name), F.lit(after))
    return tenants.select("client_id", path.alias("path"))


def _write_by_tenant(rows: DataFrame, path: str, *sort_by: str) -> None:
    """Write each task's rows by tenant, without a shuffle: source files hold one source's rows, so tasks meet few tenants."""
    rows.sortWithinPartitions("client_id", *sort_by).write.mode("overwrite").partitionBy("client_id").parquet(path)


def load_tenant_sources(
    spark: SparkSession, tenants: DataFrame, ledgers: str, comment_tables: str, out: JobOutput
) -> LoadedTables:
    """Find every tenant's sources through the registry, load them and write two tables by tenant.

    ``ledgers`` and ``comment_tables`` are folder names with ``{}`` in place of a tenant's
    ``dataset`` and ``comments_table_name``.  A shared dataset is loaded for each of its
    tenants; a missing or empty source leaves its tenant without rows.
    """
    ledger = read_tenant_sources(spark, _folders(tenants, "dataset", ledgers), LEDGER)
    comments = read_tenant_sources(spark, _folders(tenants, "comments_table_name", comment_tables), COMMENTS)
    _write_by_tenant(ledger, out.path("ledger"), "txn_date")
    _write_by_tenant(comments, out.path("comments"))
    return LoadedTables(
        ledger=read_back(spark, out.path("ledger"), LEDGER), comments=read_back(spark, out.path("comments"), COMMENTS)
    )
