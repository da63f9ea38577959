"""Writers: partitioned tables, partition replacement and per-run folders.

Outputs of a job go below the session's shared checkpoint folder
(``spark.checkpoint.dir``), which a cluster points at shared storage.  Only in
local mode, when that setting is absent, a private temporary folder is made
and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and lineage cuts."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "reachable by every executor"
        )
    local_dir = tempfile.mkdtemp(prefix="ledgerloom-")
    spark.conf.set("spark.checkpoint.dir", local_dir)
    sc.setCheckpointDir(local_dir)
    return local_dir


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below :func:`work_root`."""
    root = work_root(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{root}/ledgerloom/checkpoints")
    return root


@dataclass(frozen=True)
class JobOutput:
    """A folder owned by one run of one job: ``<root>/ledgerloom/<job>/<run>``."""

    root: str

    @classmethod
    def create(cls, spark: SparkSession, job: str, base: str | None = None) -> "JobOutput":
        base = (base or work_root(spark)).rstrip("/")
        return cls(f"{base}/ledgerloom/{job}/{uuid.uuid4().hex}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def write_table(
    df: DataFrame,
    path: str,
    *,
    partition_by: list[str] | None = None,
    sort_by: list[str] | None = None,
    mode: str = "overwrite",
    fmt: str = "parquet",
) -> None:
    """Write ``df``; with ``partition_by``, one folder per key value.

    Rows are rebalanced on the partition keys first, so each task writes few
    folders, while adaptive execution splits a hot tenant over several tasks
    instead of sending it to one.  With ``sort_by``, the rows of each file are
    in that order, so filters on those columns skip row groups.
    """
    out = df.hint("rebalance", *partition_by) if partition_by else df
    if sort_by:
        out = out.sortWithinPartitions(*(partition_by or []), *sort_by)
    writer = out.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Overwrite only the partitions present in ``df``; others stay as stored."""
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def clear_partitions(table: DataFrame, keys: DataFrame, column: str) -> None:
    """Overwrite with no rows those partitions of ``table`` whose ``column`` is in ``keys``; one small write for each.

    ``table`` is a Parquet table partitioned by ``column`` alone, as read.  Its files'
    addresses are percent-encoded; decoded once, they give the folders' names as stored.
    """
    folder = F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "")
    folders = table.select(column, folder.alias("folder")).join(keys.select(column), column, "left_semi")
    nothing = table.sparkSession.createDataFrame([], table.schema).drop(column)
    for row in folders.select("folder").distinct().toLocalIterator():
        nothing.write.mode("overwrite").parquet(unquote(row["folder"]))


def read_back(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read a written table with its declared schema, columns in schema order."""
    return (
        spark.read.schema(schema)
        .format(fmt)
        .option("basePath", path)
        .load(path)
        .select(*schema.fieldNames())
    )


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage in one job (``DataFrame.checkpoint`` computes its input
    twice), so Python tasks upstream run once and a lost executor never
    forces them to rerun.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/ledgerloom/stage/{name}/{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
