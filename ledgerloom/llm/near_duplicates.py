"""Near-duplicate documents by HyperMinHash sketches.

A text's distinct word shingles are spread over buckets; each bucket keeps its
smallest hash as a leading-zero count and a few mantissa bits.  Bands of these
registers propose pairs, an estimate from the registers (corrected for chance
collisions) thins them out, and the full shingle sets decide.  A short text leaves
buckets empty; these borrow from used ones, so a band always asks for several
equal minima and one common phrase brings no short texts together.

Copies are never expanded into all pairs.  Texts with the same shingles are
one text from the start.  In each band bucket, the text that shares most buckets
with others is compared with the rest first; only texts that are still in
different components are then compared pair by pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tasks import sorted_runs, with_library
from ledgerloom.llm.words import mix, shingle_hashes, text_groups, text_slices, word_hashes
from ledgerloom.operators.components import connected_components
from ledgerloom.sources.sinks import materialize

REGISTERS = 256
BAND = 7
_MANTISSA_BITS = 10
_EMPTY = 0xFFFF
# Two different minima agree in leading zeros in a third of cases, and then in the mantissa by chance.
_COLLISIONS = 1 / 3 / 2**_MANTISSA_BITS
# The estimate only discards pairs this many standard deviations below the threshold.
_DEVIATIONS = 5
_SLICES = 64
_CELL = 1000

_SKETCH = "doc_id long, n_shingles long, same binary, registers binary, bands array<long>"


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words has one shingle, without words none."""
    out = []
    for lo, hi in text_groups(texts):
        words, first = word_hashes(texts[lo:hi])
        out += [np.unique(shingle_hashes(words[a:b], size)) for a, b in zip(first[:-1], first[1:])]
    return out


def registers_of(shingles: np.ndarray) -> np.ndarray:
    """Compressed minimum of each bucket.  ``shingles`` is sorted, so a bucket's first hash is its smallest."""
    out = np.full(REGISTERS, _EMPTY, dtype="<u2")
    buckets = shingles >> np.uint64(56)
    first = np.flatnonzero(np.concatenate(([True], buckets[1:] != buckets[:-1])))
    rest = (shingles[first] & np.uint64((1 << 56) - 1)) | np.uint64(1)
    # A double's exponent is the position of the leading one, and its mantissa begins with the bits after it.
    parts = rest.astype(np.float64).view(np.uint64) >> np.uint64(52 - _MANTISSA_BITS)
    out[buckets[first].astype(int)] = parts - np.uint64(1023 << _MANTISSA_BITS)
    return out


@lru_cache(maxsize=1)
def _lenders() -> np.ndarray:
    """For each register the places of all registers in the order in which it borrows from them."""
    return np.random.default_rng(0).permuted(np.tile(np.arange(REGISTERS, dtype=np.uint8), (REGISTERS, 1)), axis=1)


def filled_bands(registers: np.ndarray) -> np.ndarray:
    """One row per band: its registers' values with the numbers of their buckets, empty registers borrowing both."""
    values = (np.arange(REGISTERS, dtype=np.uint64) << np.uint64(16)) | registers
    empty, used = np.flatnonzero(registers == _EMPTY), np.flatnonzero(registers != _EMPTY)
    if len(empty):
        values[empty] = values[used[_lenders()[empty[:, None], used].argmin(axis=1)]]
    return values[: REGISTERS // BAND * BAND].reshape(-1, BAND)


def bands_of(registers: np.ndarray) -> np.ndarray:
    """One key per band, for a text with at least one shingle."""
    bands = filled_bands(registers)
    keys = np.arange(len(bands), dtype=np.uint64)
    for k in range(BAND):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, k])
    return keys.view(np.int64)


def may_reach(least: float, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Which rows of registers may belong to sets with a Jaccard similarity of ``least``.

    The used buckets sample the union of the two sets without repetition, so the
    estimate's spread shrinks as the sample comes near the whole union.
    """
    used = (a != _EMPTY) | (b != _EMPTY)
    n = np.maximum(used.sum(axis=1), 1)
    estimate = (((a == b) & used).sum(axis=1) / n - _COLLISIONS) / (1 - _COLLISIONS)
    unseen = np.clip(1 - n * (1 + least) / (size_a + size_b), 0, 1)
    return estimate >= least - _DEVIATIONS * np.sqrt(least * (1 - least) * unseen / n) - 1 / n


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, 1):
        texts = [t or b"" for t in batch.column(1).to_pylist()]
        sets = shingle_sets(texts, size)
        sketches = [registers_of(s) if len(s) else None for s in sets]
        digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array([None if r is None else r.tobytes() for r in sketches], pa.binary()),
                _lists([None if r is None else bands_of(r) for r in sketches]),
            ],
            names=["doc_id", "n_shingles", "same", "registers", "bands"],
        )


def _lists(bands: list[np.ndarray | None]) -> pa.Array:
    """A column of the given lists."""
    begins = np.cumsum([0, *(0 if b is None else len(b) for b in bands)])
    offsets = pa.array(begins, pa.int32(), mask=np.array([b is None for b in bands] + [False]))
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int64), *(b for b in bands if b is not None)])))


def _promising(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose registers don't rule out the threshold."""
    for batch in batches:
        if batch.num_rows:
            a, b = (_matrix(batch.column(k)) for k in (2, 3))
            keep = may_reach(percent / 100, a, b, *(batch.column(k).to_numpy() for k in (4, 5)))
            yield batch.select([0, 1]).filter(pa.array(keep))


def _matrix(registers: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(registers.to_pylist()), dtype="<u2").reshape(-1, REGISTERS)


def _still_open(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Promising pairs of texts in different components, each from the first band that the two share.

    A group of rows is a cell of a bucket: the pairs between two of its parts, or within one.
    """
    for run in sorted_runs(batches, 3):
        low, high, slot, part, ids, sizes, component = (run.column(k).to_numpy() for k in range(1, 8))
        if component.min() == component.max():
            continue
        registers = _matrix(run.column(8).combine_chunks())
        bands = np.array([filled_bands(r) for r in registers])
        found = []
        for i in np.flatnonzero(part == low[0]):
            j = np.flatnonzero((part == high[0]) & (component != component[i]))
            if low[0] == high[0]:
                j = j[j > i]
            j = j[100 * np.minimum(sizes[i], sizes[j]) >= percent * np.maximum(sizes[i], sizes[j])]
            if len(j):
                j = j[may_reach(percent / 100, registers[i], registers[j], sizes[i], sizes[j])]
            if len(j):
                shared = (bands[i] == bands[j]).all(axis=2)
                j = j[shared.argmax(axis=1) == slot[0]]
                found.append(np.sort(np.column_stack([np.full(len(j), ids[i]), ids[j]]), axis=1))
        if found:
            a, b = np.concatenate(found).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _confirm(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Linked pairs.  Rows come sorted, each centre's own text before the texts it is compared with."""
    centre, own = None, None
    for batch in text_slices(batches, 2):
        centres, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        sets = shingle_sets(batch.column(2).to_pylist(), size)
        links = []
        for a, b, shingles in zip(centres, ids, sets):
            if a == b:
                centre, own = a, shingles
                continue
            assert a == centre
            common = len(np.intersect1d(own, shingles, assume_unique=True))
            if 100 * common >= percent * (len(own) + len(shingles) - common):
                links.append((a, b))
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` ``(a, b)`` whose full shingle sets are similar enough, written."""
    # A text's comparisons are dealt over slices, each of which gets the text once.
    sliced = materialize(pairs.withColumn("slice", F.pmod(F.hash("b"), F.lit(_SLICES))), "near-pairs")
    sides = sliced.select("a", "slice", F.col("b").alias("doc_id")).unionByName(
        sliced.select("a", "slice", F.col("a").alias("doc_id")).distinct()
    )
    rows = (
        sides.join(texts, "doc_id")
        .repartition("a", "slice")
        .sortWithinPartitions("a", "slice", F.col("a") != F.col("doc_id"))
        .select("a", "doc_id", "text")
    )
    return materialize(rows.mapInArrow(partial(_confirm, size=size, percent=percent), "a long, b long"), "near-links")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Connected groups of documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``(doc_id, n_shingles, component_id, kept)`` for every document:
    ``component_id`` is the smallest id in its group and ``kept`` is true for that
    one.  Words are separated by ASCII white space and compared without ASCII case.
    A text with fewer words than a shingle has one shingle, all of them; a text that
    is null or has no words is linked with nothing.  Other columns are ignored.
    A pair exactly at 80 % is proposed by some band with a probability above 0.9998,
    and at 85 % above 0.999998.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    sketches = materialize(with_library(texts).mapInArrow(partial(_sketch, size=shingle_words), _SKETCH), "near-sketches")
    copies = sketches.filter("same is not null").groupBy("same").agg(F.min("doc_id").alias("text_id"))
    single = sketches.join(copies.select(F.col("text_id").alias("doc_id")), "doc_id", "left_semi")

    # A smaller set differs too much from any other but its copies, even by one shingle.
    in_bands = single.filter(f"100 * n_shingles >= {percent} * (n_shingles + 1)").select(
        "doc_id", "n_shingles", F.posexplode("bands").alias("slot", "band")
    )
    crowds = in_bands.groupBy("band").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    shared = materialize(in_bands.join(crowds, "band"), "near-bands")
    involved = shared.select("doc_id").distinct()
    compared = materialize(texts.join(involved, "doc_id", "left_semi"), "near-texts")
    registers = single.select("doc_id", "registers")

    central = shared.groupBy("doc_id").agg(F.sum("crowd").alias("weight"))
    ranked = shared.join(central, "doc_id")
    centres = ranked.groupBy("band").agg(F.max(F.struct("weight", "doc_id", "n_shingles")).alias("centre"))
    first = (
        ranked.join(centres, "band")
        .select(F.col("centre.doc_id").alias("a"), F.col("doc_id").alias("b"), F.col("centre.n_shingles").alias("n_a"), F.col("n_shingles").alias("n_b"))
        .filter(f"a != b and 100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
        .distinct()
        .join(registers.toDF("a", "registers_a"), "a")
        .join(registers.toDF("b", "registers_b"), "b")
        .select("a", "b", "registers_a", "registers_b", "n_a", "n_b")
        .mapInArrow(partial(_promising, percent=percent), "a long, b long")
    )
    links = _confirmed(first, compared, shingle_words, percent)

    groups = connected_components(links, "a", "b").withColumnRenamed("node", "doc_id")
    placed = shared.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    apart = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
    # A large bucket is compared in cells of two parts each, so that no task holds it whole.
    parts = F.ceil(F.col("crowd") / _CELL).cast("long")
    cells = (
        placed.join(apart.select("band"), "band", "left_semi")
        .withColumn("part", F.pmod(F.hash("doc_id"), parts))
        .withColumn("with_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .join(registers, "doc_id")
        .select(
            "band", F.least("part", "with_part").alias("low"), F.greatest("part", "with_part").alias("high"),
            F.col("slot").cast("long"), "part", "doc_id", "n_shingles", "component", "registers",
        )
        .repartition("band", "low", "high")
        .sortWithinPartitions("band", "low", "high")
    )
    rest = cells.mapInArrow(partial(_still_open, percent=percent), "a long, b long")
    links = links.unionByName(_confirmed(rest, compared, shingle_words, percent))

    groups = connected_components(links, "a", "b").withColumnRenamed("node", "text_id")
    texts_in_groups = copies.join(groups, "text_id", "left").select("same", F.coalesce("component", "text_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sketches.select("doc_id", "n_shingles", "same").join(texts_in_groups, "same", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )
