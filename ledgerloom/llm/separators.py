"""Token counts of documents in flat token files that have no index.

A flat file is nothing but ids of fixed width, with an end-of-document id after
each document.  Files are read in blocks by separate tasks, so one huge file is
spread as well as many small ones.  Each block reports where it holds end ids;
running totals over the blocks of a file then join documents that cross them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tasks import with_library
from ledgerloom.sources.sinks import materialize

BLOCK_BYTES = 8 << 20
_ENDS = "file string, block long, place long, end_at long, previous_end long"


def document_token_counts(
    spark: SparkSession, path: str, end_id: int, id_type: str = "<u2", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Documents of the flat token files in the folder ``path``.

    Returns ``(file, document, start, n_tokens, ended)``: the document's number in
    its file from 0, its first id's position there, its ids without the end id, and
    whether an end id follows (false for a cut-off last document).  Two end ids in a
    row enclose a document of 0 tokens.  An empty file has no documents.
    ``id_type`` is numpy's name of the ids' width and byte order.
    """
    width = np.dtype(id_type).itemsize
    block_bytes -= block_bytes % width
    # Spark lists the files here; their content is not read.
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length")
    total = files.agg(F.sum("length")).first()[0] or 0
    blocks = files.filter("length > 0").select(
        "file", F.explode(F.expr(f"sequence(0L, length - 1, {block_bytes}L)")).alias("at")
    )
    tasks = max(spark.sparkContext.defaultParallelism, total // (4 * block_bytes))
    scan = partial(_scan, end_id=end_id, id_type=id_type, block_bytes=block_bytes)
    ends = materialize(with_library(blocks.repartition(int(tasks), "file", "at")).mapInArrow(scan, _ENDS), "separators")

    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begins = (
        ends.groupBy("file", "block")
        .agg(F.count("*").alias("n"), F.max("end_at").alias("last"))
        .select(
            "file",
            "block",
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents_before"),
            F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("end_before"),
        )
    )
    start = F.coalesce("previous_end", "end_before") + 1
    ended = ends.join(begins, ["file", "block"]).select(
        "file",
        (F.col("documents_before") + F.col("place")).alias("document"),
        start.alias("start"),
        (F.col("end_at") - start).alias("n_tokens"),
        F.lit(True).alias("ended"),
    )
    last = ends.groupBy("file").agg(F.count("*").alias("document"), (F.max("end_at") + 1).alias("start"))
    tokens = F.expr(f"length div {width}")
    cut_off = (
        files.join(last, "file", "left")
        .select("file", F.coalesce("document", F.lit(0)).alias("document"), F.coalesce("start", F.lit(0)).alias("start"), tokens.alias("all"))
        .filter("all > start")
        .select("file", "document", "start", (F.col("all") - F.col("start")).alias("n_tokens"), F.lit(False).alias("ended"))
    )
    return ended.unionByName(cut_off)


def _scan(batches: Iterator[pa.RecordBatch], end_id: int, id_type: str, block_bytes: int) -> Iterator[pa.RecordBatch]:
    width = np.dtype(id_type).itemsize
    for batch in batches:
        for file, at in zip(*(c.to_pylist() for c in batch.columns)):
            where = file.replace("file:/", "file:///", 1) if file.startswith("file:/") and not file.startswith("file://") else file
            store, inner = pyarrow.fs.FileSystem.from_uri(where)
            with store.open_input_file(inner) as f:
                data = f.read_at(block_bytes, at)
            ids = np.frombuffer(data[: len(data) - len(data) % width], dtype=id_type)
            ends = np.flatnonzero(ids == end_id) + at // width
            n = len(ends)
            if n == 0:
                continue
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([file] * n),
                    pa.array(np.full(n, at // block_bytes)),
                    pa.array(np.arange(n)),
                    pa.array(ends),
                    pa.array([None, *ends[:-1].tolist()], pa.int64()),
                ],
                names=["file", "block", "place", "end_at", "previous_end"],
            )
