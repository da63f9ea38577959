"""Finding benchmark passages in documents.

Every benchmark item is compared with the windows of its own length at every word
of every document, by their shingles, weighted by how often they occur.  A window
that is similar enough holds most of the item's shingles.  So an item is looked for
by a part of them, those found in the fewest items, and only texts with enough of
that part are compared.  No window above the threshold is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tasks import with_library
from ledgerloom.llm.words import PUNCTUATION, shingle_hashes, text_groups, text_slices, word_hashes

# Texts are searched in groups whose shingles fit in a processor's cache.
_GROUP_BYTES = 1 << 19
# Items are matched in blocks of this many, one pass over the documents for each.
ITEMS_A_PASS = 20_000

MATCHES = "doc_id long, item_id long, similarity double, first_word long, n_words long"


class ItemIndex:
    """Weighted shingles of benchmark items, and the items to look for by shingle."""

    def __init__(self, ids: list[int], texts: list[bytes], shingle_words: int, least: float):
        self.ids, self.least = ids, least
        words, first = word_hashes(texts, PUNCTUATION)
        self.words = np.diff(first)
        self.shingles = [
            np.unique(shingle_hashes(words[a:b], shingle_words), return_counts=True) for a, b in zip(first[:-1], first[1:])
        ]
        every, n_items = np.unique(np.concatenate([np.zeros(0, np.uint64), *(s for s, _ in self.shingles)]), return_counts=True)
        # Occurrences of an item's chosen shingles in any text with a window that is similar enough.
        self.needed = np.ones(len(ids))
        chosen = []
        for item, (own, weights) in enumerate(self.shingles):
            order = np.argsort(n_items[np.searchsorted(every, own)], kind="stable")
            reached, total = np.cumsum(weights[order]), weights.sum()
            n = int(np.searchsorted(reached, (1 - least / 2) * total)) + 1
            chosen.append(own[order[:n]])
            if len(own):
                # A window lacks at most this share of the item's weight, wherever the changes are.
                self.needed[item] = reached[:n][-1] - (1 - least) * total - 1e-6
        # Items of fewer words than a shingle have one of their own length.
        sizes = np.minimum(self.words, shingle_words)
        self.by_size = {int(n): self._table(chosen, np.flatnonzero(sizes == n)) for n in np.unique(sizes[sizes > 0])}

    @staticmethod
    def _table(chosen: list[np.ndarray], items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.uint64]:
        """Sorted shingles with their items, and a table of the shingles' first bits that rules out most others."""
        shingles = np.concatenate([chosen[i] for i in items])
        order = np.argsort(shingles, kind="stable")
        bits = max(16, (16 * len(shingles)).bit_length())
        shift = np.uint64(64 - bits)
        marked = np.zeros(1 << bits, dtype=bool)
        marked[shingles >> shift] = True
        return shingles[order], np.repeat(items, [len(chosen[i]) for i in items])[order], marked, shift

    def matches(self, texts: list[bytes]) -> Iterator[tuple[int, int, float, int, int]]:
        """``(text, item id, similarity, first word, words)``: the best window for each text and item."""
        words, first = word_hashes(texts, PUNCTUATION)
        text_of = np.repeat(np.arange(len(texts)), np.diff(first))
        for size, (known, items, marked, shift) in self.by_size.items():
            if len(words) < size:
                continue
            shingles = shingle_hashes(words, size)
            at = np.flatnonzero(marked[shingles >> shift])
            at = at[text_of[at] == text_of[at + size - 1]]
            begin = np.searchsorted(known, shingles[at])
            n = np.searchsorted(known, shingles[at], side="right") - begin
            item = items[np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())]
            pairs, found = np.unique(np.repeat(text_of[at], n) * len(self.ids) + item, return_counts=True)
            for pair in pairs[found >= self.needed[pairs % len(self.ids)]].tolist():
                text, item = divmod(pair, len(self.ids))
                similarity, place = best_window(*self.shingles[item], shingles[first[text] : first[text + 1] - size + 1])
                if similarity >= self.least:
                    yield text, self.ids[item], similarity, place, int(self.words[item])


def best_window(own: np.ndarray, weights: np.ndarray, shingles: np.ndarray) -> tuple[float, int]:
    """The highest similarity of an item to a window of a text's ``shingles``, and where the first such window begins.

    Similarity is shared weight over joint weight.  Windows are as long as the item,
    or shorter at the text's end.
    """
    which = np.minimum(np.searchsorted(own, shingles), len(own) - 1)
    at = np.flatnonzero(own[which] == shingles)
    at = at[np.argsort(which[at], kind="stable")]
    which, total = which[at], weights.sum()
    # An occurrence adds to the windows that hold it, except those with as many earlier ones as the item has.
    earlier = np.arange(len(at)) - weights[which]
    full = (earlier >= 0) & (which[earlier] == which)
    begin = np.maximum(np.where(full, at[earlier] + 1, 0), at - total + 1)
    size = len(shingles)
    shared = np.cumsum(np.bincount(np.maximum(begin, 0), minlength=size + 1) - np.bincount(at + 1, minlength=size + 1))[:size]
    similarity = shared / (total + np.minimum(total, size - np.arange(size)) - shared)
    best = int(similarity.argmax())
    return float(similarity[best]), best


def _search(batches: Iterator[pa.RecordBatch], index) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
    for batch in text_slices(batches, 1, _GROUP_BYTES):
        ids, texts = batch.column(0).to_pylist(), [t or b"" for t in batch.column(1).to_pylist()]
        rows = []
        for lo, hi in text_groups(texts, _GROUP_BYTES):
            rows += [(ids[lo + text], *rest) for text, *rest in index.value.matches(texts[lo:hi])]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)],
            names=["doc_id", "item_id", "similarity", "first_word", "n_words"],
        )


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """``MATCHES``: documents that hold a benchmark item, with the best window for each.

    ``benchmark`` has ``item_id`` and ``text``.  Words are runs of letters and digits,
    compared without ASCII case; positions count such words.  An item shorter than a
    shingle has one shingle, all its words.  Null and empty texts match nothing, and
    equal items each match.  A document without a match has no row.
    """
    spark = docs.sparkSession
    texts = with_library(docs.select("doc_id", F.col("text").cast("binary")))
    items = benchmark.filter("text is not null").select("item_id", F.col("text").cast("binary").alias("text"))
    passes = max(1, -(-items.count() // ITEMS_A_PASS) * 2 - 1)
    found = None
    for k in range(passes):
        some = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toPandas()
        index = spark.sparkContext.broadcast(ItemIndex(some["item_id"].tolist(), [bytes(t) for t in some["text"]], shingle_words, similarity))
        part = texts.mapInArrow(partial(_search, index=index), MATCHES)
        found = part if found is None else found.unionByName(part)
    return found
