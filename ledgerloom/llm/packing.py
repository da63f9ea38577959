"""Packing examples into fixed-length training sequences.

Vector bin packing: an example needs room in three ways at once, for its
tokens, for one more segment, and for its loss-bearing tokens.  Sequences are
filled one after the other; each time the example that fits and whose needs
point most along the room that is left (largest dot product) goes in.

Documents for pre-training may be cut.  When none fits any more, one is cut to
fill the room that is left, so only the last sequence of a pool has padding.

Packing runs where the examples already are, without a shuffle: every task
fills sequences from a bounded pool of its own rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from ledgerloom.llm.encoding import ID_BYTES, default_tokenizer, encoder
from ledgerloom.llm.tasks import with_library
from ledgerloom.llm.words import text_groups, text_slices

POOL = 20_000
POOL_IDS = 1 << 22
_FULL = 0.98

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def pack_examples(
    examples: DataFrame,
    tokens: str = "tokens",
    loss_tokens: str = "loss_tokens",
    max_tokens: int = 1024,
    max_segments: int = 256,
    max_loss_tokens: int | None = None,
) -> DataFrame:
    """``examples`` with ``sequence_id`` and ``offset`` (the tokens before it there).

    No sequence exceeds any of the three limits, and no example is cut, dropped or
    repeated.  An example that exceeds a limit by itself is an error.  A null count
    is 0.  Earlier columns named ``sequence_id`` or ``offset`` are replaced.  Ids are
    unique across tasks but not gapless.  A retried task gives the same result if
    its rows come in the same order, as they do from a written table.
    """
    kept = examples.drop("sequence_id", "offset")
    schema = StructType(kept.schema.fields + [StructField("sequence_id", LongType()), StructField("offset", LongType())])
    limits = np.array([max_tokens, max_segments, max_loss_tokens or max_tokens], dtype=np.int64)
    return with_library(kept).mapInPandas(partial(_pack, tokens=tokens, loss_tokens=loss_tokens, limits=limits), schema)


def _pack(frames: Iterator[pd.DataFrame], tokens: str, loss_tokens: str, limits: np.ndarray) -> Iterator[pd.DataFrame]:
    next_id = TaskContext.get().partitionId() << 40
    pool: list[pd.DataFrame] = []
    for frame in frames:
        pool.append(frame)
        if sum(map(len, pool)) < POOL:
            continue
        together = pd.concat(pool, ignore_index=True)
        packed, rest = fill_sequences(together, tokens, loss_tokens, limits, next_id)
        next_id += len(together)
        pool = [rest]
        yield packed
    if pool:
        yield fill_sequences(pd.concat(pool, ignore_index=True), tokens, loss_tokens, limits, next_id, last=True)[0]


def fill_sequences(
    frame: pd.DataFrame, tokens: str, loss_tokens: str, limits: np.ndarray, first_id: int, last: bool = False
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Pack ``frame``; unless ``last``, rows of badly filled sequences come back for the next pool.

    Where they are most of a pool, nothing fits them better, and their sequences stay.
    """
    needs = np.ones((len(frame), 3), dtype=np.int64)
    needs[:, 0] = frame[tokens].fillna(0)
    needs[:, 2] = frame[loss_tokens].fillna(0)
    if len(frame) and (needs.max(axis=0) > limits).any():
        raise ValueError(f"an example exceeds the limits {limits.tolist()} by itself")
    # Examples with the same needs are interchangeable, so choices are made among kinds.
    kinds, kind_of = np.unique(needs, axis=0, return_inverse=True)
    kind_of = kind_of.reshape(-1)
    rows_by_kind = np.argsort(kind_of, kind="stable")
    count = np.bincount(kind_of, minlength=len(kinds))
    taken = np.cumsum(count) - count
    left, weighted = count.copy(), kinds / limits**2
    sequence, offset = np.zeros(len(frame), dtype=np.int64), np.zeros(len(frame), dtype=np.int64)
    poor = np.zeros(len(frame), dtype=bool)
    # Examples that need all the tokens of a sequence have one each.
    alone = np.flatnonzero(needs[:, 0] == limits[0])
    sequence[alone] = first_id + np.arange(len(alone))
    left[kinds[:, 0] == limits[0]] = 0
    current, placed = first_id + len(alone), len(alone)
    while placed < len(frame):
        room, members = limits.copy(), []
        fits = np.flatnonzero(left > 0)
        while len(fits):
            best = fits[np.argmax(weighted[fits] @ room)]
            row = rows_by_kind[taken[best]]
            taken[best] += 1
            left[best] -= 1
            sequence[row], offset[row] = current, limits[0] - room[0]
            members.append(row)
            room = room - kinds[best]
            fits = fits[(left[fits] > 0) & (kinds[fits] <= room).all(axis=1)]
        if limits[0] - room[0] < _FULL * limits[0]:
            poor[members] = True
        placed += len(members)
        current += 1
    done = frame.assign(sequence_id=sequence, offset=offset)
    return (done, frame[:0]) if last or poor.sum() > POOL // 2 else (done[~poor], frame[poor])


def pack_documents(
    docs: DataFrame, max_tokens: int = 1024, tokenizer: str | None = None, end_id: int = 0, max_segments: int | None = None
) -> DataFrame:
    """Whole documents cut and packed for pre-training, where every token bears loss.

    Returns ``PIECES`` with ``sequence_id`` and ``offset``.  A document's ids end with
    ``end_id``, and each id lies in exactly one piece; a null or empty text is the end
    id alone.  ``ids_crc32`` covers a piece's ids as little-endian unsigned 32-bit
    integers.  A sequence has room for ``max_tokens`` ids and, where given,
    ``max_segments`` pieces.  An empty table gives no rows.
    """
    limits = np.array([max_tokens, max_segments or max_tokens, max_tokens], dtype=np.int64)
    pack = partial(_pack_texts, path=tokenizer or default_tokenizer(), end_id=end_id, limits=limits)
    return with_library(docs.select("doc_id", "text")).mapInArrow(pack, f"{PIECES}, sequence_id long, offset long")


def _pack_texts(batches: Iterator[pa.RecordBatch], path: str, end_id: int, limits: np.ndarray) -> Iterator[pa.RecordBatch]:
    end = np.array([end_id], dtype=ID_BYTES).tobytes()
    next_id = TaskContext.get().partitionId() << 40
    docs: list[int] = []
    encoded: list[bytes] = []
    held = 0
    for batch in text_slices(batches, 1):
        ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for lo, hi in text_groups([t or "" for t in texts]):
            new = [data + end for data in encoder(path).encode(texts[lo:hi])]
            docs += ids[lo:hi]
            encoded += new
            held += sum(map(len, new)) // ID_BYTES.itemsize
            if held >= POOL_IDS:
                yield _packed(docs, encoded, limits, next_id)
                next_id, held, docs, encoded = next_id + held, 0, [], []
    if docs:
        yield _packed(docs, encoded, limits, next_id)


def _packed(docs: list[int], encoded: list[bytes], limits: np.ndarray, first_id: int) -> pa.RecordBatch:
    sizes = np.array([len(data) // ID_BYTES.itemsize for data in encoded], dtype=np.int64)
    text, start, length, sequence, offset = cut_to_fill(sizes, limits)
    ends = start + length
    sums = [
        zlib.crc32(memoryview(encoded[i])[a * ID_BYTES.itemsize : b * ID_BYTES.itemsize])
        for i, a, b in zip(text.tolist(), start.tolist(), ends.tolist())
    ]
    ids = pa.array(docs, pa.int64()).take(pa.array(text))
    columns = [ids, start, length, pa.array(sums, pa.int64()), sizes[text], first_id + sequence, offset]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[*PIECES.replace(" long", "").split(", "), "sequence_id", "offset"])


def cut_to_fill(sizes: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Cut documents of ``sizes`` tokens, at least one each, and pack the pieces.

    Returns the pieces' document numbers, starts, lengths, sequences and offsets, one
    row each.  Only the last sequence has room left, unless it is full of segments.
    """
    room_of_all = int(limits[0])
    whole = sizes // room_of_all
    # A document fills as many sequences by itself as it can; what remains of it is packed with others.
    text = np.repeat(np.arange(len(sizes)), whole)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(whole) - whole, whole)) * room_of_all
    alone = np.stack([text, start, np.full(len(text), room_of_all), np.arange(len(text)), np.zeros(len(text), np.int64)])

    lengths = np.arange(room_of_all)
    weighted = np.stack([lengths, np.ones_like(lengths), lengths], axis=1) / limits**2
    waiting: list[list[tuple[int, int]]] = [[] for _ in lengths]
    for i, (at, length) in enumerate(zip((whole * room_of_all).tolist(), (sizes % room_of_all).tolist())):
        waiting[length].append((i, at))
    kinds = np.array([n for n in range(1, room_of_all) if waiting[n]], dtype=np.int64)  # ascending
    pieces, current = [], len(text)
    while len(kinds):
        room, segments = room_of_all, int(limits[1])
        while room and segments and len(kinds):
            fits = kinds[: np.searchsorted(kinds, room, side="right")]
            among = fits if len(fits) else kinds
            length = int(among[np.argmax(weighted[among] @ (room, segments, room))])
            i, at = waiting[length].pop()
            if not waiting[length]:
                kinds = kinds[kinds != length]
            taken = min(length, room)
            if taken < length:
                rest = length - taken
                if not waiting[rest]:
                    kinds = np.insert(kinds, np.searchsorted(kinds, rest), rest)
                waiting[rest].append((i, at + taken))
            pieces.append((i, at, taken, current, room_of_all - room))
            room, segments = room - taken, segments - 1
        current += 1
    return np.concatenate([alone, np.array(pieces, dtype=np.int64).reshape(-1, 5).T], axis=1)
