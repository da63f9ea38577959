"""Documents drawn to match a target set, by importance resampling on hashed n-grams.

Every run of one to three words is a feature, counted by the CRC-32 of its text in
a fixed number of buckets.  A bucket's gain is the log ratio of its share in the
target to its share in the corpus; a document's weight is the sum over its
features.  With Gumbel noise added, the highest scores are a sample without
replacement in proportion to the exponential weights.

A text is read once.  Its words, joined by single spaces, give one running CRC,
kept at each word's end.  The CRC of any n-gram follows from two of these values:
the one before it is shifted by the n-gram's length, a linear map over GF(2), and
cancels out of the one at its end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tasks import with_library
from ledgerloom.llm.words import PUNCTUATION, text_groups
from ledgerloom.sources.sinks import materialize

BUCKETS = 10_000
LONGEST = 3

_POLYNOMIAL = np.uint32(0xEDB88320)  # CRC-32, lowest bit first
_WORD = re.compile(rb" [^ ]+")
_SPACED = bytes(32 if PUNCTUATION[b] else b for b in range(256))
# Lengths are shifted digit by digit in this base.
_BASE_BITS = 6


@lru_cache(maxsize=None)
def _byte_steps() -> np.ndarray:
    """What one byte does to the lowest byte of a CRC register."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = (steps >> 1) ^ (steps & 1) * _POLYNOMIAL
    return steps


def _apply(tables: np.ndarray, values: np.ndarray, at: np.ndarray | int = 0) -> np.ndarray:
    """A linear map of 32-bit values, given as its results for each value of each of the four bytes."""
    flat = tables.reshape(-1)
    out = flat[at + (values & 255)]
    for k in (1, 2, 3):
        out = out ^ flat[at + 256 * k + ((values >> (8 * k)) & 255)]
    return out


@lru_cache(maxsize=None)
def _shifts(level: int) -> np.ndarray:
    """Tables of the maps that append ``digit * 64**level`` zero bytes, for digits 0 to 64."""
    byte = np.arange(256, dtype=np.uint32)
    same = np.stack([byte << (8 * k) for k in range(4)])
    one = np.stack([_byte_steps(), *same[:3]]) if level == 0 else _shifts(level - 1)[-1]
    tables = [same]
    for _ in range(1 << _BASE_BITS):
        tables.append(_apply(one, tables[-1]))
    return np.stack(tables)


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What remains of each CRC in that of a text ``lengths`` bytes longer."""
    out, level = crcs, 0
    lengths = lengths.astype(np.int64)
    while (longer := np.flatnonzero(lengths)).size:
        digit = lengths[longer] & ((1 << _BASE_BITS) - 1)
        out = out.copy()
        out[longer] = _apply(_shifts(level), out[longer], digit * 1024)
        lengths, level = lengths >> _BASE_BITS, level + 1
    return out


def ngram_crcs(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the CRC-32 of every n-gram, and the index of the text it is in."""
    found = [_WORD.findall(b" " + text.lower().translate(_SPACED)) for text in texts]
    words = [word for text in found for word in text]
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in found])
    after = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc), initial=0), np.uint32, len(words) + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    starts = np.concatenate([[0], ends[:-1]])[: len(words)] + 1
    register = ~after[:-1]
    before = ~(_byte_steps()[(register ^ 32) & 255] ^ (register >> 8))  # one space further
    for n in range(1, LONGEST + 1):
        first = np.flatnonzero(owner[: len(words) - n + 1] == owner[n - 1 :]) if len(words) >= n else np.zeros(0, int)
        last = first + n - 1
        yield after[last + 1] ^ shifted(before[first], ends[last] - starts[first]), owner[first]


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list[bytes]]]:
    texts = [text or b"" for text in batch.column("text").to_pylist()]
    for lo, hi in text_groups(texts):
        yield lo, hi, texts[lo:hi]


def _count(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, dtype=np.int64)
    for batch in batches:
        for _, _, texts in _texts(batch):
            for crcs, _ in ngram_crcs(texts):
                counts += np.bincount(crcs % np.uint32(buckets), minlength=buckets)
    yield pa.RecordBatch.from_pydict({"bucket": np.arange(buckets), "n": counts})


def _weigh(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, n_features, weights = (np.zeros(batch.num_rows, dtype=np.int64) for _ in range(3))
        for lo, hi, texts in _texts(batch):
            for n, (crcs, owner) in enumerate(ngram_crcs(texts)):
                counts = np.bincount(owner, minlength=hi - lo)
                n_features[lo:hi] += counts
                if n == 0:
                    n_words[lo:hi] = counts
                gain = gains[crcs % np.uint32(len(gains))]
                weights[lo:hi] += np.bincount(owner, weights=gain, minlength=hi - lo).astype(np.int64)
        columns = [batch.column("id"), pa.array(n_words), pa.array(n_features), pa.array(weights)]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "n_features", "weight"])


def _bucket_counts(texts: DataFrame, buckets: int) -> DataFrame:
    counted = with_library(texts).mapInArrow(partial(_count, buckets=buckets), "bucket long, n long")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """Each bucket's gain in thousandths; both inputs have a binary column ``text``."""
    ours = _bucket_counts(corpus, buckets).withColumnRenamed("n", "s")
    theirs = _bucket_counts(target, buckets).withColumnRenamed("n", "t")
    both = corpus.sparkSession.range(buckets).withColumnRenamed("id", "bucket").join(ours, "bucket", "left")
    # One row per bucket, however large the corpus is.
    counts = both.join(theirs, "bucket", "left").fillna(0).orderBy("bucket").select("s", "t").toPandas()
    s, t = counts["s"].to_numpy(float), counts["t"].to_numpy(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def gumbel_noise(id_col: str | Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the id and the seed."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(2**32))
    return F.floor(-1000 * F.log(-F.log(share)))


def _positions(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their ``position`` from 1 in ``order``.

    Positions come from range partitions and their row counts, so no task orders all rows.
    """
    parts = materialize(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "positions")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    before = parts.groupBy("part").agg(F.count("*").alias("rows")).select(
        "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")
    )
    within = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return parts.join(F.broadcast(before), "part").withColumn("position", within + F.col("before"))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    buckets: int = BUCKETS,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document's weight and, for the drawn ones, their rank.

    ``percent`` of the documents with at least ``min_words`` words are drawn, rounded
    down: those of the highest scores, ties to the smaller id.  Words are runs of
    ASCII letters (A-Z lower-cased), digits and all non-ASCII characters.

    Returns ``(<id_col>, n_features, weight, score, rank)``; ``rank`` is null where a
    document is not drawn.  A null or wordless text has no features and weight 0, and
    is never drawn if ``min_words`` is above 0.  A null id counts as an empty text and
    comes first in ties.  Repeated rows are documents of their own with equal scores.
    Other columns are ignored; an empty table gives no rows, and an empty target is one
    without features.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    gains = bucket_gains(texts, target.select(F.col(text_col).cast("binary").alias("text")), buckets)
    schema = f"id {dict(texts.dtypes)['id']}, n_words long, n_features long, weight long"
    weighed = with_library(texts).mapInArrow(partial(_weigh, gains=gains), schema)
    long_enough = F.col("n_words") >= min_words
    scored = weighed.withColumn("score", F.col("weight") + gumbel_noise("id", seed)).withColumn("drawable", long_enough)
    # Written first: choosing range borders reads its input once more.
    scored = materialize(scored, "resampling-scores")
    drawn = scored.filter("drawable").count() * percent // 100
    placed = _positions(scored, F.col("drawable").desc(), F.col("score").desc(), F.col("id").asc())
    return placed.select(
        F.col("id").alias(id_col),
        "n_features",
        "weight",
        "score",
        F.when(F.col("position") <= drawn, F.col("position")).cast("long").alias("rank"),
    )
