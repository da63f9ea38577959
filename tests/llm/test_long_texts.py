"""Tasks work through a batch of long texts a few at a time.  The texts are made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import language, near_duplicates
from ledgerloom.llm.words import text_slices

LONG = b"some words that go on and on " * 20_000


def _batch(texts):
    return pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64()), pa.array(texts, pa.binary())], names=["doc_id", "text"])


@pytest.mark.parametrize("limit", [1, 5, 8, 1000])
def test_slices_hold_every_row_once_and_in_order(limit):
    texts = [b"abc", None, b"", b"a text beyond the limit", b"de", b"f", None]
    slices = list(text_slices(iter([_batch(texts), _batch([]), _batch(texts)]), 1, limit))
    assert [row for s in slices for row in s.column(1).to_pylist()] == texts * 2
    assert all(s.num_rows == 1 or sum(len(t or b"") + 1 for t in s.column(1).to_pylist()) <= limit for s in slices)


def test_long_texts_of_one_batch_are_not_held_together():
    batch = _batch([LONG] * 6)
    sketches = list(near_duplicates._sketch(iter([batch]), 5))
    assert [s.num_rows for s in sketches] == [1] * 6
    counts = pa.RecordBatch.from_arrays([batch.column(1), pa.array(["en"] * 6)], names=["text", "lang"])
    table = pa.Table.from_batches(language._count(iter([counts])))
    model = language.LanguageModel(["en"], _table(table))
    found = list(language._identify(iter([batch]), type("Sent", (), {"value": model})))
    assert [f.num_rows for f in found] == [1] * 6
    assert {lang for f in found for lang in f.column(1).to_pylist()} == {"en"}


def _table(counts):
    table = np.zeros((1, (1 << language._BITS) + len(language._SCRIPTS)))
    table[0, counts["feature"].to_numpy()] = counts["n"].to_numpy()
    return table
