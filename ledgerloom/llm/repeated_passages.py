"""Passages of a fixed length that occur more than once anywhere, and texts without them.

Equal passages have the same smallest gram, by a hash, at the same place.  So each text
falls into stretches of consecutive passages that share their smallest gram, and only
stretches of one gram can hold equal passages.  Most grams occur once and end there;
stretches that are equal as a whole are repeated without a further look.

What is left is decided by Burrows-Wheeler transforms.  The stretches of a set of grams
are dealt over shards, and each shard's transform is built alone.  The transforms are
then merged by refining their interleaving: a list that only says which shard the next
row comes from is sorted by the bytes before each row, again and again, and every pass
makes it right for a longer common prefix.  No suffixes of different shards are compared.
When the prefix reaches the passage length, each block of rows is one passage, and blocks
of several rows are the repeated ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tasks import with_library
from ledgerloom.llm.words import text_groups
from ledgerloom.sources.sinks import materialize

GRAM = 32
# Bytes of stretches that are merged together, and in one shard's transform.  Blocks of
# up to 65,536 rows need no more symbols than that, so each pass covers eight bytes.
BLOCK_BYTES = 56_000
SHARD_BYTES = 1 << 14
_MOST_SHARDS = 16
# Stretches of one gram beyond this size are compared by the hashes of their passages.
LARGEST_GROUP = 1 << 20

_PLACE_BITS = np.uint64(22)
_PIECE = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_STRETCH = "a long, b long, start long, passages int, gram long, stretch long"
_RANGE = "a long, b long, start long, stop long"


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of the texts that are two hashed texts in a row."""
    out = left * _FACTOR
    out += right
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    return out


def _gram_hashes(data: np.ndarray, length: int, known: tuple[int, np.ndarray] | None = None) -> np.ndarray:
    """A hash of the ``length`` (a power of two) bytes from each place on."""
    size, out = known or (1, data.astype(np.uint64) + np.uint64(1))
    while size < length:
        out = _joined(out[:-size], out[size:])
        size *= 2
    return out


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - width + size], values[width - size :]) if width > size else values


def _stretches(batches: Iterator[pa.RecordBatch], length: int, gram: int) -> Iterator[pa.RecordBatch]:
    largest = 1 << (length.bit_length() - 1)
    for batch in batches:
        pieces = [
            (row, at, text[at : at + _PIECE + length - 1])
            for row, text in enumerate(batch.column("text").to_pylist())
            if text is not None
            for at in range(0, len(text) - length + 1, _PIECE)
        ]
        a, b = (batch.column(k).to_numpy() for k in ("a", "b"))
        texts = [piece[2] for piece in pieces]
        for lo, hi in text_groups(texts, _PIECE):
            data = np.frombuffer(b"".join(texts[lo:hi]), dtype=np.uint8)
            sizes = np.array([len(text) for text in texts[lo:hi]])
            ends = np.cumsum(sizes)
            grams = _gram_hashes(data, gram)
            # The place in the lowest bits makes the first of equal grams the smallest.
            placed = grams >> _PLACE_BITS << _PLACE_BITS | np.arange(len(grams), dtype=np.uint64)
            least = _sliding_least(placed, length - gram + 1) & np.uint64((1 << int(_PLACE_BITS)) - 1)
            least = least.astype(np.int64)
            for end in ends[:-1]:
                least[end - length + 1 : end] = -1  # these would reach into the next text
            starts = np.flatnonzero(np.diff(least, prepend=-2))
            passages = np.diff(starts, append=len(least))
            inside = least[starts] >= 0
            starts, passages = starts[inside], passages[inside]
            place = least[starts]
            # Blocks at both ends and in the middle cover a stretch, as it is under twice the passage length.
            blocks = _gram_hashes(data, largest, (gram, grams))
            room = passages + length - 1 - largest
            whole = _joined(blocks[starts], blocks[starts + room])
            for part in (1, 2):
                whole = _joined(whole, blocks[starts + room * part // 3])
            whole = _joined(whole, (passages << 32 | place - starts).astype(np.uint64))
            owner = np.searchsorted(ends, starts, side="right")
            rows = np.array([piece[0] for piece in pieces[lo:hi]])[owner]
            offsets = np.array([piece[1] for piece in pieces[lo:hi]]) - (ends - sizes)
            yield pa.RecordBatch.from_pydict(
                {
                    "a": a[rows],
                    "b": b[rows],
                    "start": starts + offsets[owner],
                    "passages": passages.astype(np.int32),
                    "gram": grams[place].view(np.int64),
                    "stretch": whole.view(np.int64),
                }
            )


class _Transform:
    """The Burrows-Wheeler transform of some texts, each read as a ring.

    ``before`` holds the eight bytes before each row as one number, rows sorted by at
    least ``depth`` bytes; ``places`` says where in the joined texts each row begins.
    """

    def __init__(self, texts: Sequence[bytes], depth: int) -> None:
        data = np.frombuffer(b"".join(texts), dtype=np.uint8).astype(np.uint64)
        sizes = np.array([len(text) for text in texts])
        start, size = np.repeat(np.cumsum(sizes) - sizes, sizes), np.repeat(sizes, sizes)
        offset = np.arange(len(data)) - start
        rank, known = data, 1
        while known < 8:
            rank = rank << np.uint64(8 * known) | rank[start + (offset + known) % size]
            known *= 2
        before = rank[start + (offset - 8) % size]
        while True:
            order = np.argsort(rank)
            in_order = rank[order]
            dense = np.cumsum(np.concatenate([[0], in_order[1:] != in_order[:-1]]))
            if known >= depth or dense[-1] == len(data) - 1:
                break
            rank = np.empty(len(data), dtype=np.int64)
            rank[order] = dense
            rank = rank * len(data) + rank[start + (offset + known) % size]
            known *= 2
        self.places, self.before = order, before[order]


def _merged(shards: Sequence[_Transform], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The shard of each row of the merged transform, and the block of rows that agree in ``depth`` bytes."""
    shard = np.repeat(np.arange(len(shards), dtype=np.uint8), [len(s.before) for s in shards])
    block = np.zeros(len(shard), dtype=np.int32)
    symbols = np.concatenate([s.before for s in shards])
    # A pass sorts by as many bytes as 16-bit symbols can tell apart.
    for step in (8, 4, 2):
        distinct, found = np.unique(symbols & np.uint64((1 << 8 * step) - 1), return_inverse=True)
        if depth % step == 0 and len(distinct) <= 1 << 16:
            break
    symbols = found.astype(np.uint16)
    before = np.empty_like(symbols)
    for _ in range(0, depth, step):
        # Each shard's rows come in their own order, wherever the list calls for one.
        before[np.argsort(shard, kind="stable")] = symbols
        order = np.argsort(before, kind="stable")
        shard, block, sorted_before = shard[order], block[order], before[order]
        new = (sorted_before[1:] != sorted_before[:-1]) | (block[1:] != block[:-1])
        block = np.concatenate([np.zeros(1, np.int32), np.cumsum(new, dtype=np.int32)])
    return shard, block


def repeated_places(texts: Sequence[bytes], length: int, shard_bytes: int = SHARD_BYTES) -> list[np.ndarray]:
    """For each text, of at least ``length`` bytes: where passages begin that also begin elsewhere in ``texts``.

    ``length`` is even.
    """
    sizes = np.array([len(text) for text in texts])
    ends = np.cumsum(sizes)
    target = max(min(shard_bytes, ends[-1] // 2 + 1), ends[-1] // _MOST_SHARDS + 1)
    number = (ends - sizes) // target
    cuts = [0, *(np.flatnonzero(np.diff(number)) + 1), len(texts)]
    shards = [_Transform(texts[lo:hi], length) for lo, hi in zip(cuts[:-1], cuts[1:])]
    shard, block = _merged(shards, length)

    # Rows nearer to a text's end than a passage are no passages.
    room = np.repeat(ends, sizes) - np.arange(ends[-1]) >= length
    begins = np.concatenate([[0], ends])[cuts]
    is_passage = np.empty(len(shard), dtype=bool)
    for k, one in enumerate(shards):
        is_passage[shard == k] = room[one.places + begins[k]]
    several = np.bincount(block, weights=is_passage) > 1
    repeated = np.zeros(len(shard), dtype=bool)
    for k, one in enumerate(shards):
        rows = shard == k
        repeated[one.places + begins[k]] = several[block[rows]] & is_passage[rows]
    return [np.flatnonzero(repeated[end - size : end]) for end, size in zip(ends, sizes)]


def _runs(places: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last of each run of consecutive places."""
    cuts = np.flatnonzero(np.diff(places) > 1) + 1
    for run in np.split(places, cuts):
        if len(run):
            yield int(run[0]), int(run[-1])


def _merge(batches: Iterator[pa.RecordBatch], length: int, block_bytes: int, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """Ranges covered by repeated passages, from stretches sorted by gram; a block holds all stretches of its grams."""

    def ranges(rows: list[dict]) -> pa.RecordBatch:
        found = repeated_places([row["text"] for row in rows], length, shard_bytes)
        out = [
            (row["a"], row["b"], row["start"] + first, row["start"] + last + length)
            for row, places in zip(rows, found)
            if row["single"]
            for first, last in _runs(places)
        ]
        columns = zip(*out) if out else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["a", "b", "start", "stop"])

    held: list[dict] = []
    size = 0
    for batch in batches:
        for row in batch.to_pylist():
            if size >= block_bytes and row["gram"] != held[-1]["gram"]:
                yield ranges(held)
                held, size = [], 0
            held.append(row)
            size += len(row["text"])
    if held:
        yield ranges(held)


def _passage_hashes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    largest = 1 << (length.bit_length() - 1)
    for batch in batches:
        hashes = []
        for text in batch.column("text").to_pylist():
            blocks = _gram_hashes(np.frombuffer(text, dtype=np.uint8), largest)
            n = len(text) - length + 1
            hashes.append(_joined(blocks[:n], blocks[length - largest :][:n]).view(np.int64))
        columns = [batch.column(k) for k in ("gram", "a", "b", "start", "single")]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(hashes, pa.list_(pa.int64()))], names=["gram", "a", "b", "start", "single", "passages"]
        )


def _compared_by_hash(stretches: DataFrame, length: int) -> DataFrame:
    """What :func:`_merge` gives, for grams with too many stretches for one task: one row per passage, counted by hash."""
    schema = "gram long, a long, b long, start long, single boolean, passages array<long>"
    hashed = with_library(stretches).mapInArrow(partial(_passage_hashes, length=length), schema)
    hashed = hashed.select("gram", "a", "b", "start", "single", F.posexplode("passages").alias("at", "passage"))
    hashed = materialize(hashed, "passage-hashes")
    several = hashed.groupBy("gram", "passage").agg(F.count("*").alias("n")).filter("n > 1")
    start = F.col("start") + F.col("at")
    return hashed.filter("single").join(several, ["gram", "passage"], "left_semi").select(
        "a", "b", start.alias("start"), (start + length).alias("stop")
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each text's ranges where they touch or overlap, and take them out."""
    removed_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    for batch in batches:
        kept, removed = [], []
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
            text, spans = text or b"", []
            for one in sorted(ranges or [], key=lambda r: r["start"]):
                if spans and one["start"] <= spans[-1]["stop"]:
                    spans[-1]["stop"] = max(spans[-1]["stop"], one["stop"])
                else:
                    spans.append(one)
            edges = [0, *(edge for span in spans for edge in (span["start"], span["stop"])), len(text)]
            kept.append(b"".join(text[lo:hi] for lo, hi in zip(edges[::2], edges[1::2])))
            removed.append(spans)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(kept, pa.binary()), pa.array(removed, removed_type)],
            names=["id", "kept", "removed"],
        )


def _range(passages: Column | str, length: int) -> list[Column]:
    stop = F.col("start") + F.col(passages) + length - 1
    return [F.col("a"), F.col("b"), F.col("start"), stop.alias("stop")]


def without_repeated_passages(
    docs: DataFrame,
    length: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
    largest_group: int = LARGEST_GROUP,
) -> DataFrame:
    """Each text without the bytes that lie in a passage of ``length`` bytes which also starts elsewhere.

    Elsewhere is any other place in any text, the same one included, also overlapping.
    Every occurrence goes, the first one too.  ``length`` is even and at least 64; texts
    count as UTF-8 bytes, so a character can be cut in two.

    Returns ``(<id_col>, kept, removed)``: ``kept`` is binary, ``removed`` the ranges
    ``(start, stop)`` taken out, in order and apart.  A null text counts as empty; texts
    shorter than ``length`` stay whole.  Repeated rows are texts of their own, so a long
    text that occurs twice is removed entirely.  Other columns are ignored; an empty
    table gives no rows.
    """
    if length % 2 or length < 2 * GRAM:
        raise ValueError(f"length must be even and at least {2 * GRAM}")
    # Rows are known by two hashes of id and text: equal rows have equal results.
    text = F.col(text_col).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", "text", F.xxhash64("id", "text").alias("a"), F.xxhash64("text", "id", F.lit(1)).alias("b")
    )
    find = partial(_stretches, length=length, gram=GRAM)
    stretches = materialize(with_library(rows.select("a", "b", "text")).mapInArrow(find, _STRETCH), "stretches")

    grams = stretches.groupBy("gram").agg(
        F.count("*").alias("n"), (F.min("stretch") != F.max("stretch")).alias("differ")
    )
    # Written first, so that Spark can split a frequent gram in the join.
    grams = materialize(grams.filter("n > 1").drop("n"), "repeated-grams")
    shared = materialize(stretches.join(grams, "gram"), "shared-grams")
    kinds = shared.filter("differ").groupBy("gram", "stretch").agg(
        F.count("*").alias("n"), F.min(F.struct("a", "b", "start", "passages")).alias("one")
    )
    kinds = materialize(kinds.select("gram", "stretch", "one.*", (F.col("n") == 1).alias("single")), "stretch-kinds")
    copied = shared.filter("differ").join(kinds.filter("not single").select("gram", "stretch"), ["gram", "stretch"], "left_semi")
    ranges = shared.filter("not differ").select(*_range("passages", length)).unionByName(
        copied.select(*_range("passages", length))
    )

    # A gram whose stretches all have copies needs no comparison.
    groups = kinds.groupBy("gram").agg(
        F.sum(F.col("passages") + length - 1).alias("bytes"), F.max("single").alias("open")
    )
    groups = groups.filter("open").select("gram", (F.col("bytes") > largest_group).alias("large"))
    cut = F.substring("text", (F.col("start") + 1).cast("int"), F.col("passages") + length - 1)
    compared = rows.select("a", "b", "text").join(kinds.join(groups, "gram"), ["a", "b"]).select(
        "gram", "a", "b", "start", "single", "large", cut.alias("text")
    )
    compared = materialize(compared, "compared-stretches")
    merge = partial(_merge, length=length, block_bytes=block_bytes, shard_bytes=SHARD_BYTES)
    small = compared.filter("not large").drop("large").repartition("gram").sortWithinPartitions("gram")
    ranges = ranges.unionByName(with_library(small).mapInArrow(merge, _RANGE)).unionByName(
        _compared_by_hash(compared.filter("large").drop("large"), length)
    )

    by_row = ranges.groupBy("a", "b").agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))
    schema = f"id {dict(rows.dtypes)['id']}, kept binary, removed array<struct<start: long, stop: long>>"
    result = rows.join(by_row, ["a", "b"], "left").select("id", "text", "ranges").mapInArrow(_cut, schema)
    return result.withColumnRenamed("id", id_col)
