"""Tables that are kept apart per tenant, read together.

Each source is a folder of Parquet files without a tenant column.  The registry says
which tenant reads which folder; several tenants may share one.  All folders are read
in one scan, and every row learns its source from the file it came from, so the number
of tenants adds no jobs.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_GLOB = re.compile(r"([{}\[\]*?\\])")


def _existing(spark: SparkSession, paths: Iterable[str]) -> dict[str, str]:
    """Those of ``paths`` that exist, with their full addresses; each parent folder is listed once."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    wanted = set(paths)
    found = {}
    for parent in {path.rpartition("/")[0] for path in wanted}:
        folder = hadoop.Path(parent)
        files = folder.getFileSystem(conf)
        if not files.exists(folder):
            continue
        for status in files.listStatus(folder):
            path = f"{parent}/{status.getPath().getName()}"
            if path in wanted:
                found[path] = status.getPath().toUri().toString()
    return found


def _address(uri: Column) -> Column:
    """One spelling for addresses without a host, which are written with one slash or three."""
    return F.regexp_replace(uri, "^([A-Za-z0-9+.-]+):///", "$1:/")


def read_tenant_sources(spark: SparkSession, sources: DataFrame, schema: StructType) -> DataFrame:
    """The rows of every tenant's source, with ``client_id`` first.

    ``sources`` is ``(client_id, path)``, one row per tenant and source folder; a folder
    holds its Parquet files directly.  ``schema`` is the common table's; its ``client_id``
    comes from ``sources`` and not from the files.  Tenants that share a folder each get
    all of its rows.  A folder that is missing or holds no rows gives none.
    """
    stored = StructType([field for field in schema.fields if field.name != "client_id"])
    # As many rows as there are tenants; Spark's driver lists their folders anyway.
    readers = [(row["client_id"], row["path"].rstrip("/")) for row in sources.distinct().collect() if row["path"]]
    found = _existing(spark, [path for _, path in readers])
    if not found:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(stored).parquet(*[_GLOB.sub(r"\\\1", path) for path in found])
    rows = rows.select("*", _address(F.regexp_replace("_metadata.file_path", "/[^/]*$", "")).alias("_source"))
    names = spark.createDataFrame(
        [(client, found[path]) for client, path in readers if path in found], "client_id string, _source string"
    )
    return rows.join(names.withColumn("_source", _address(F.col("_source"))), "_source").select(*schema.fieldNames())
