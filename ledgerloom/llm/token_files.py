"""Compressed token files: a grammar per block, with random access.

Texts are encoded in ascending id order.  A task writes its ids in blocks; in
each block frequent neighbouring pairs are replaced by new symbols (Re-Pair), pass
after pass, so later rules are built from earlier ones.  A block stores its
rules and how many ids each rule stands for, so any range of ids can be decoded
without expanding the rest.

On disk a block is one row of a Parquet dataset with the columns of ``BLOCKS``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.encoding import ID_BYTES, default_tokenizer, encoder
from ledgerloom.llm.tasks import with_library
from ledgerloom.llm.words import text_groups

# shard: number of the task that wrote the block; start: the shard's ids before it.
# doc_ids, doc_tokens: 64-bit integers.  left, right: what each rule stands for;
# rule_tokens: ids in its full expansion.  Symbols from first_rule on are rules.
BLOCKS = (
    "shard int, start long, n_ids long, doc_ids binary, doc_tokens binary, first_rule long, "
    "left binary, right binary, rule_tokens binary, symbols binary, wide boolean"
)
BLOCK_IDS = 1 << 21
PASSES = 3
_RULES_A_PASS = 4096
_LEAST_USES = 16


def compress(ids: np.ndarray, doc_starts: np.ndarray, passes: int = PASSES) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Replace frequent pairs in ``ids``: symbols, the rules' left and right sides, and the first rule's number.

    No rule crosses the start of a document.
    """
    symbols = ids.astype(np.uint32)
    first_rule = int(symbols.max()) + 1 if len(symbols) else 0
    wide = first_rule + passes * _RULES_A_PASS > 1 << 16
    code_type, shift = (np.uint64, 32) if wide else (np.uint32, 16)
    begins = np.zeros(len(symbols), dtype=bool)
    begins[doc_starts] = True
    left, right = [], []
    for _ in range(passes):
        pairs = (symbols[:-1].astype(code_type) << code_type(shift)) | symbols[1:]
        inside = ~begins[1:]
        ordered = np.sort(pairs[inside])
        edges = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(ordered) else []
        uses = np.diff(np.append(edges, len(ordered)))
        often = np.flatnonzero(uses >= _LEAST_USES)
        if len(often) == 0:
            break
        if len(often) > _RULES_A_PASS:
            often = often[np.argsort(-uses[often], kind="stable")[:_RULES_A_PASS]]
        chosen = np.sort(ordered[np.asarray(edges)[often]])
        maybe = np.zeros(1 << 16, dtype=bool)  # cheap first test of a pair
        maybe[_slot(chosen)] = True
        at = np.flatnonzero(maybe[_slot(pairs)] & inside)
        rule = np.minimum(np.searchsorted(chosen, pairs[at]), len(chosen) - 1)
        same = chosen[rule] == pairs[at]
        at, rule = at[same], rule[same]
        # In a run of overlapping pairs every second one is replaced, from the left.
        run_starts = np.concatenate(([True], np.diff(at) != 1))
        run = np.cumsum(run_starts) - 1
        free = (at - at[run_starts][run]) % 2 == 0
        at, rule = at[free], rule[free]
        symbols[at] = first_rule + sum(map(len, left)) + rule
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols, begins = symbols[keep], begins[keep]
        left.append((chosen >> code_type(shift)).astype(np.uint32))
        right.append((chosen & code_type((1 << shift) - 1)).astype(np.uint32))
    none = [np.zeros(0, dtype=np.uint32)]
    return symbols, np.concatenate(left or none), np.concatenate(right or none), first_rule


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs * pairs.dtype.type(2654435761)) >> pairs.dtype.type(pairs.dtype.itemsize * 8 - 16)


def expand(symbols: np.ndarray, left: np.ndarray, right: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while (is_rule := symbols >= first_rule).any():
        place = np.cumsum(1 + is_rule) - 1 - is_rule
        rules, where = symbols[is_rule] - first_rule, place[is_rule]
        out = np.empty(len(symbols) + len(rules), dtype=np.uint32)
        out[place] = symbols
        out[where], out[where + 1] = left[rules], right[rules]
        symbols = out
    return symbols


def rule_sizes(left: np.ndarray, right: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each rule expands to; a rule refers to earlier rules only."""
    sizes = np.ones(first_rule + len(left), dtype=np.uint32)
    for start in range(0, len(left), _RULES_A_PASS):
        some = slice(start, start + _RULES_A_PASS)
        # Rules of one pass refer to earlier passes only, but a short pass may share a slice with the next.
        for _ in range(2 * PASSES):
            new = sizes[left[some]] + sizes[right[some]]
            old = sizes[first_rule + start : first_rule + start + len(new)]
            if (new == old).all():
                break
            sizes[first_rule + start : first_rule + start + len(new)] = new
    return sizes[first_rule:]


def read_ids(block: dict, start: int, length: int) -> np.ndarray:
    """Ids ``start .. start+length-1`` of a stored block (a row of ``BLOCKS``), expanding only what covers them."""
    symbols = np.frombuffer(block["symbols"], dtype="<u4" if block["wide"] else "<u2").astype(np.uint32)
    left, right, sizes = (np.frombuffer(block[k], dtype="<u4") for k in ("left", "right", "rule_tokens"))
    first_rule = block["first_rule"]
    ends = np.ones(len(symbols), dtype=np.int64)
    is_rule = symbols >= first_rule
    ends[is_rule] = sizes[symbols[is_rule] - first_rule]
    ends = np.cumsum(ends)
    first = int(np.searchsorted(ends, start, side="right"))
    last = int(np.searchsorted(ends, start + length, side="left")) + 1
    skipped = int(ends[first - 1]) if first else 0
    return expand(symbols[first:last], left, right, first_rule)[start - skipped : start - skipped + length]


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 0, block_ids: int = BLOCK_IDS
) -> None:
    """Encode all texts in ascending ``doc_id`` order, each followed by ``end_id``, and write them to ``path``.

    A null text is empty.  Only ``doc_id`` and ``text`` are read.  A block holds whole
    documents and closes at ``block_ids`` ids, so memory follows the longest document.
    """
    encode = partial(_encode, path=tokenizer or default_tokenizer(), end_id=end_id, block_ids=block_ids)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    with_library(ordered).mapInArrow(encode, BLOCKS).write.parquet(path)


def _encode(batches: Iterator[pa.RecordBatch], path: str, end_id: int, block_ids: int) -> Iterator[pa.RecordBatch]:
    end = np.array([end_id], dtype=ID_BYTES).tobytes()
    docs: list[int] = []
    parts: list[bytes] = []
    held = start = 0
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for lo, hi in text_groups([t or "" for t in texts]):
            docs += ids[lo:hi]
            new = [data + end for data in encoder(path).encode(texts[lo:hi])]
            parts += new
            held += sum(map(len, new)) // ID_BYTES.itemsize
            if held >= block_ids:
                yield _block(docs, parts, start)
                start, held, docs, parts = start + held, 0, [], []
    if docs:
        yield _block(docs, parts, start)


def _block(docs: list[int], parts: list[bytes], start: int) -> pa.RecordBatch:
    tokens = np.array([len(p) // ID_BYTES.itemsize for p in parts], dtype=np.int64)
    ids = np.frombuffer(b"".join(parts), dtype=ID_BYTES)
    symbols, left, right, first_rule = compress(ids, np.cumsum(tokens) - tokens)
    wide = first_rule + len(left) > 1 << 16
    row = {
        "shard": TaskContext.get().partitionId(),
        "start": start,
        "n_ids": len(ids),
        "doc_ids": np.array(docs, dtype="<i8").tobytes(),
        "doc_tokens": tokens.astype("<i8").tobytes(),
        "first_rule": first_rule,
        "left": left.astype("<u4").tobytes(),
        "right": right.astype("<u4").tobytes(),
        "rule_tokens": rule_sizes(left, right, first_rule).astype("<u4").tobytes(),
        "symbols": symbols.astype("<u4" if wide else "<u2").tobytes(),
        "wide": wide,
    }
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    fields = [f.split() for f in BLOCKS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([row[n]], types[t]) for n, t in fields], names=[n for n, _ in fields])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``(doc_id, start, n_tokens, ids_crc32)``, from the files alone.

    ``start`` counts the ids of all documents before it; ``n_tokens`` includes the
    end id; ``ids_crc32`` covers the ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    totals = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per written shard
    begins = totals.select("shard", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    found = with_library(blocks).mapInArrow(_decode, "shard int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(begins), "shard").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            block = batch.slice(i, 1).to_pylist()[0]
            docs, tokens = (np.frombuffer(block[k], dtype="<i8") for k in ("doc_ids", "doc_tokens"))
            ids = read_ids(block, 0, block["n_ids"]).astype(ID_BYTES)
            ends = np.cumsum(tokens)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - tokens, ends)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(docs), block["shard"], dtype=np.int32)),
                    pa.array(docs),
                    pa.array(block["start"] + ends - tokens),
                    pa.array(tokens),
                    pa.array(sums, pa.int64()),
                ],
                names=["shard", "doc_id", "start", "n_tokens", "ids_crc32"],
            )
