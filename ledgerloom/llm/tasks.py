"""Helpers for Python tasks: shipping this library to them, and reading sorted groups."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

import ledgerloom

_shipped: set[str] = set()


def with_library(df: DataFrame) -> DataFrame:
    """``df``, after sending this library's source to its session's executors, once per application.

    Tasks import it as a module, so a worker keeps tokenizers and tables from
    one task to the next even where the library is installed on the driver only.
    """
    context = df.sparkSession.sparkContext
    if context.applicationId not in _shipped:
        package = os.path.dirname(os.path.abspath(ledgerloom.__file__))
        target = os.path.join(tempfile.mkdtemp(prefix="ledgerloom-source-"), "ledgerloom")
        context.addPyFile(shutil.make_archive(target, "zip", os.path.dirname(package), os.path.basename(package)))
        _shipped.add(context.applicationId)
    return df


def sorted_runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows with equal values in the first ``keys`` (integer) columns, from sorted batches.

    Only the current run is held, also when it goes on over several batches.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        values = np.column_stack([batch.column(k).to_numpy(zero_copy_only=False) for k in range(keys)])
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, len(values)]):
            if held and (values[lo] != last).any():
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(lo, hi - lo))
            last = values[lo]
    if held:
        yield pa.Table.from_batches(held)
