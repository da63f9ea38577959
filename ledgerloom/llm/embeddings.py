"""Near-duplicate vectors with spherical-cap filters.

A filter is a direction; a vector belongs to every filter whose direction it
exceeds a threshold in.  Directions come from a product code: one random codeword
for each half of a randomly rotated vector, so a vector's filters are decoded from
two short lists of scores.  Vectors that point the same way share some filter;
those that share one are compared by exact cosine.  A task finds them among all vectors
of a label, or of two parts of a large one.

The codewords grow with the square root of the largest label, so that the filters
keep pace with its vectors: each vector belongs to about as many filters, with about as
many others in them, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from ledgerloom.llm.tasks import sorted_runs, with_library
from ledgerloom.operators.components import connected_components
from ledgerloom.sources.sinks import materialize

# Independent codes: a close pair that one of them separates is nearly always joined by another.
CODES = 2
# Codewords for each half: with the most, filter numbers still fit in 31 bits.
LEAST_CODEWORDS, MOST_CODEWORDS = 128, 1 << 15
# How many of a code's filters a vector belongs to, on average: with the fewest codewords, and more each time they double.
FILTERS, MORE_FILTERS = 26, 6
# Numbers in one part of a label's vectors, and pairs that a task looks at together.
_VALUES = 1 << 22
_PAIRS = 1 << 22


def codewords_for(vectors: int) -> int:
    """Codewords of each half where the largest label has so many ``vectors``: four times their root, as a power of two."""
    wanted = 1 << max(4 * isqrt(vectors) - 1, 0).bit_length()
    return min(max(wanted, LEAST_CODEWORDS), MOST_CODEWORDS)


@lru_cache(maxsize=8)
def _code(dimensions: int, number: int, codewords: int) -> tuple[np.ndarray, np.ndarray, float]:
    """A rotation, the codewords of both halves, and the threshold; the same in every task."""
    rng = np.random.default_rng(number)
    rotation = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
    half = dimensions // 2
    words = [rng.standard_normal((codewords, n)) for n in (half, dimensions - half)]
    scaled = [w / np.maximum(np.linalg.norm(w, axis=1, keepdims=True), 1e-12) * np.sqrt(w.shape[1]) for w in words]
    trial = rng.standard_normal((200, dimensions))
    trial /= np.linalg.norm(trial, axis=1, keepdims=True)
    left, right = trial[:, :half] @ scaled[0].T, np.sort(trial[:, half:] @ scaled[1].T, axis=1)
    wanted = len(trial) * (FILTERS + MORE_FILTERS * np.log2(codewords / LEAST_CODEWORDS))
    low, high = 0.0, float((left.max(axis=1) + right[:, -1]).max())
    for _ in range(20):
        middle = (low + high) / 2
        above = sum(codewords * codewords - np.searchsorted(b, middle - a).sum() for a, b in zip(left, right))
        low, high = (middle, high) if above > wanted else (low, middle)
    return rotation, np.hstack(scaled), high


def filters_of(vectors: np.ndarray, codewords: int = LEAST_CODEWORDS) -> list[np.ndarray]:
    """Sorted filter numbers of each unit vector; each code's best filter always counts."""
    found: list[list[np.ndarray]] = [[] for _ in vectors]
    half = vectors.shape[1] // 2
    for number in range(CODES):
        rotation, words, threshold = _code(vectors.shape[1], number, codewords)
        turned = vectors @ rotation
        left, right = turned[:, :half] @ words[:, :half].T, turned[:, half:] @ words[:, half:].T
        for filters, a, b in zip(found, left, right):
            bar = min(threshold, a.max() + b.max())
            # Only these can reach the threshold with some other half.
            first, second = np.flatnonzero(a + b.max() >= bar), np.flatnonzero(a.max() + b >= bar)
            i, j = np.nonzero(a[first, None] + b[None, second] >= bar)
            filters.append((number * codewords + first[i]) * codewords + second[j])
    return [np.concatenate(filters) for filters in found]


def _decode(batches: Iterator[pa.RecordBatch], codewords: int) -> Iterator[pa.RecordBatch]:
    """The rows with their filters; the vector is the last column."""
    for batch in batches:
        lists = batch.column(batch.num_columns - 1).to_pylist()
        found: list = [None] * len(lists)
        sizes = np.array([len(v) for v in lists])
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            vectors = np.array([lists[i] for i in rows], dtype=np.float64)
            for i, filters in zip(rows, filters_of(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), codewords)):
                found[i] = filters
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int32()))], names=[*batch.schema.names, "filters"])


def _compare(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Per linked vector of a cell: the copies it is linked with, and the first vector of its group in the cell."""
    for cell in sorted_runs(batches, 4):
        if cell.num_rows < 2:
            continue
        low, high, part, ids, copies = (cell.column(k).to_numpy() for k in range(2, 7))
        vectors = cell.column(7).combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        links, groups = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        for a, b in _sharing(cell.column(8).combine_chunks(), part == low[0], part == high[0]):
            step = max(_VALUES // 8 // vectors.shape[1], 1)
            near = [np.einsum("ij,ij->i", vectors[a[k : k + step]], vectors[b[k : k + step]]) >= least for k in range(0, len(a), step)]
            linked = np.concatenate(near)
            a, b = a[linked], b[linked]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            _unite(groups, a, b)
        keep = links > 0
        if keep.any():
            yield pa.RecordBatch.from_arrays([pa.array(ids[keep]), pa.array(links[keep]), pa.array(ids[groups][keep])], names=["id", "n", "neighbour"])


def _sharing(filters: pa.ListArray, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each pair of a ``left`` and a ``right`` row that share a filter, once, in portions; ``left`` and ``right`` are equal or disjoint."""
    row = np.repeat(np.arange(len(filters)), np.diff(filters.offsets.to_numpy()))
    keys = (filters.flatten().to_numpy().astype(np.int64) << 32) | row
    others = np.sort(keys[right[row]])
    mine = left[row]
    keys, row = keys[mine], row[mine]
    # Within one part, a row meets only those after it.
    begin = np.searchsorted(others, keys + 1 if (left == right).all() else keys >> 32 << 32)
    crowd = np.searchsorted(others, ((keys >> 32) + 1) << 32) - begin
    row, begin, crowd = row[crowd > 0], begin[crowd > 0], crowd[crowd > 0]
    if not len(row):
        return
    # All filters of a row are in one portion, where pairs that share several are reduced to one.
    first = np.flatnonzero(np.diff(row, prepend=-1))
    portion = np.cumsum(np.add.reduceat(crowd, first)) // _PAIRS
    cuts = [*first[np.flatnonzero(np.diff(portion, prepend=-1))], len(row)]
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        n = crowd[lo:hi]
        at = np.arange(n.sum()) + np.repeat(begin[lo:hi] - np.cumsum(n) + n, n)
        pairs = np.unique((np.repeat(row[lo:hi], n) << 32) | (others[at] & 0xFFFFFFFF))
        yield pairs >> 32, pairs & 0xFFFFFFFF


def _unite(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each pair of rows; a group is named by its first row."""
    while len(a):
        one, other = groups[a], groups[b]
        np.minimum.at(groups, np.maximum(one, other), np.minimum(one, other))
        while (groups[groups] != groups).any():
            groups[:] = groups[groups]
        apart = groups[a] != groups[b]
        a, b = a[apart], b[apart]


def _cells(vectors: DataFrame) -> DataFrame:
    """The rows of each comparison: a label's vectors of one length, or two parts of them where they are many.

    So a vector is sent once for every part of its label, not once for every filter.
    """
    parts = F.ceil(F.count("*") * F.col("width") / _VALUES).cast("long")
    large = vectors.groupBy("label", "width").agg(parts.alias("parts")).filter("parts > 1")
    parts = F.coalesce("parts", F.lit(1).cast("long"))
    return (
        vectors.join(large, ["label", "width"], "left")
        .withColumn("part", F.pmod(F.hash("id"), parts))
        .withColumn("with_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .select(
            F.col("label").cast("long"), "width", F.least("part", "with_part").alias("low"),
            F.greatest("part", "with_part").alias("high"), "part", "id", "copies", "embedding", "filters",
        )
    )


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.93) -> DataFrame:
    """Vectors of equal label whose cosine is ``similarity`` or more, as groups.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Returns ``(vec_id, n_links,
    component_id, kept)`` for every vector: the other vectors it is linked with, the
    smallest id in its group, and whether it has that id.  A vector without a label, or
    that is null, empty, zero, or holds a null or a value that is not finite, is linked
    with nothing.  Vectors of different lengths are never linked.
    """
    finite = "x is not null and not isnan(x) and abs(x) < double('infinity')"
    usable = vectors.select("vec_id", "label", "embedding").filter(
        f"label is not null and size(embedding) > 0 and forall(embedding, x -> {finite}) and exists(embedding, x -> x != 0)"
    )
    # Two hashes stand for a vector where only its identity matters.
    same = [F.xxhash64("embedding").alias("same"), F.xxhash64(F.lit(1), "embedding").alias("same_too")]
    # Copies are one vector with a weight.
    unique = materialize(
        with_library(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors"
    )
    largest = unique.groupBy("label").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    plain = unique.select("label", F.size("embedding").cast("long").alias("width"), "id", "copies", "embedding")
    decode = partial(_decode, codewords=codewords_for(largest))
    with_filters = StructType([*plain.schema.fields, StructField("filters", ArrayType(IntegerType()))])
    decoded = materialize(plain.mapInArrow(decode, with_filters), "vector-filters")
    keys = ["label", "width", "low", "high"]
    cells = _cells(decoded).repartition(*keys).sortWithinPartitions(*keys)
    links = materialize(cells.mapInArrow(partial(_compare, least=similarity), "id long, n long, neighbour long"), "vector-links")
    groups = connected_components(links, "id", "neighbour").withColumnRenamed("node", "id")
    linked = links.groupBy("id").agg(F.sum("n").alias("n"))
    by_vector = (
        unique.select("label", *same, "id", "copies").join(linked, "id", "left").join(groups, "id", "left")
        .select("label", "same", "same_too", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )
    found = usable.select("vec_id", "label", *same).join(by_vector, ["label", "same", "same_too"]).select("vec_id", "n_links", "component")
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
