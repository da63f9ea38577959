"""Streaming sources over the engine's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schemas import TABLES
from ledgerloom.sources.tables import table_path

# Every micro-batch has a fixed cost, so files are taken together up to this size, however small each is.
BATCH_BYTES = 1 << 30


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    max_files_per_trigger: int | None = None,
    path: str | None = None,
) -> DataFrame:
    """Read table ``name`` as a file stream with its declared schema.

    A dataset stored as a folder is streamed as it is: every new file is new
    input.  A dataset stored as one file is streamed from its parent folder
    with a file-name filter.  ``path`` overrides the location (for a landing
    folder that receives files over time).  A micro-batch takes new files up to
    :data:`BATCH_BYTES`, or ``max_files_per_trigger`` of them when given.
    """
    schema = TABLES[name]
    location = path or table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    files = spark.read.schema(schema).parquet(location).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(location.rstrip("/").split("/")[-1])
    if single_file:
        parent, _, base = location.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", base).parquet(parent).select(*schema.fieldNames())
    return reader.parquet(location).select(*schema.fieldNames())
