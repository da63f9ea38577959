"""Readers for the engine's tables.

Every table is read with its declared schema (``ledgerloom.schemas``).  A data
folder holds one Parquet dataset per table, named ``<table>.parquet``; a
dataset may be a single file or a folder partitioned by ``client_id``.  Other
Spark formats can be passed through ``fmt`` and ``options``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.schemas import TABLES


class SchemaMismatchError(ValueError):
    """Raised when stored files do not carry the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet"
) -> None:
    """Fail when the files at ``path`` do not match ``schema``.

    Only file footers are read.  Every declared column must be present with
    the declared type; extra stored columns are an error as well, so a file
    written for another table is never loaded by accident.
    """
    stored = spark.read.format(fmt).load(path).schema
    have = {f.name: f.dataType for f in stored.fields}
    want = {f.name: f.dataType for f in schema.fields}
    problems = []
    for name, dtype in want.items():
        if name not in have:
            problems.append(f"missing column {name}")
        elif have[name] != dtype:
            problems.append(f"column {name} is {have[name].simpleString()}, expected {dtype.simpleString()}")
    for name in have:
        if name not in want:
            problems.append(f"unexpected column {name}")
    if problems:
        raise SchemaMismatchError(f"{path}: " + "; ".join(problems))


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    clients: Iterable[str] | None = None,
    verify: bool = False,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with its declared schema.

    ``clients`` keeps only the given tenants; the predicate reaches the scan,
    so a dataset partitioned by ``client_id`` is pruned to those folders and a
    flat file is filtered by row-group statistics.  ``verify`` checks the
    stored schema first (see :func:`check_schema`).
    """
    schema = TABLES[name]
    path = table_path(data_dir, name)
    if verify:
        check_schema(spark, path, schema, fmt)
    reader = spark.read.schema(schema).format(fmt)
    if options:
        reader = reader.options(**options)
    df = reader.load(path).select(*schema.fieldNames())
    if clients is not None:
        df = df.filter(F.col("client_id").isin(list(clients)))
    return df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]
