"""Scoring texts with a log-bilinear language model trained on the corpus.

Frequent words have vectors of their own, as context and as prediction, and are
dealt to classes by frequency; all rarer words share one class.  From the two tokens
before a token, whose vectors are weighted by position, the model predicts the
token's class and then the word in its class.  It is trained with noise-contrastive
estimation by all tasks on all their texts, one pass each round, and the tasks'
parameters are averaged.  A word of the shared class takes its part of that class's
probability by its count in the corpus.

Word counts stay distributed.  Tasks get the counts of the most frequent words;
the rest of a text's words look theirs up in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tasks import with_library
from ledgerloom.llm.words import text_groups, word_hashes
from ledgerloom.sources.sinks import materialize

# At most so many classes: the end of a text, those of the most frequent words, all other words.
CLASSES = 512
DIMENSIONS = 16
HEAD_WORDS = 200_000
ROUNDS = 1
_NOISE = 64
_WORD_NOISE = 4
_BATCH = 8192
_SCORED_BATCH = 32768
# A training task hands on its whole parameters, so it reads at least so many bytes of text
# where there are more of them than processors.
TASK_BYTES = 256 << 20
_RATE = 0.05
_BLOCK_ROWS = 4096

_TEXT = (
    "doc_id long, n_tokens long, n_rest long, model_score double, head_known long, head_logs double, "
    "tail array<long>, tail_n array<long>"
)
_SUMS = "table long, first long, sums binary"


@dataclass
class Vocabulary:
    """Counts of the training tokens.

    Token 0 is the end of a text, then come the most frequent words, class by class,
    and the last token stands for all other words.  ``words`` are sorted hashes.
    """

    words: np.ndarray
    counts: np.ndarray
    tokens_of: np.ndarray
    tokens: int
    distinct: int
    ends: int
    token_counts: np.ndarray
    classes: np.ndarray

    def __post_init__(self):
        self.first = np.searchsorted(self.classes, np.arange(self.classes[-1] + 2))
        self.class_counts = np.add.reduceat(self.token_counts, self.first[:-1])

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each word is among the frequent ones, its count, and its token."""
        rest = len(self.classes) - 1
        if len(self.words) == 0:
            return np.zeros(len(words), bool), np.zeros(len(words)), np.full(len(words), rest)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        return known, np.where(known, self.counts[at], 0), np.where(known, self.tokens_of[at], rest)


@dataclass
class Parameters:
    """Vectors of context tokens, their weights by position, and vectors of predicted classes and words.

    The last column of ``target`` and ``word`` is an offset.
    """

    context: np.ndarray
    position: np.ndarray
    target: np.ndarray
    word: np.ndarray

    def meaning(self, before: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """What precedes each token, with a one for the offset."""
        out = np.ones((len(before), DIMENSIONS + 1), dtype=np.float32)
        out[:, :-1] = self.context[before] * self.position[0] + self.context[earlier] * self.position[1]
        return out

    def log_probabilities(self, vocabulary: Vocabulary, tokens: np.ndarray, before: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Natural logarithms: the token's class among all classes, and the token in its class."""
        out = np.empty(len(tokens))
        for at in range(0, len(tokens), _SCORED_BATCH):
            w = tokens[at : at + _SCORED_BATCH]
            h, classes = self.meaning(before[at : at + _SCORED_BATCH], earlier[at : at + _SCORED_BATCH]), vocabulary.classes[w]
            every = h @ self.target.T
            score = every[np.arange(len(w)), classes] - np.log(np.exp(every, out=every).sum(axis=1))
            order = np.argsort(classes.astype(np.uint16), kind="stable")
            cuts = np.searchsorted(classes[order], np.arange(len(vocabulary.first)))
            for k in np.flatnonzero((np.diff(vocabulary.first) > 1) & (np.diff(cuts) > 0)):
                rows, first = order[cuts[k] : cuts[k + 1]], vocabulary.first[k]
                inside = h[rows] @ self.word[first : vocabulary.first[k + 1]].T
                score[rows] += inside[np.arange(len(rows)), w[rows] - first] - np.log(np.exp(inside, out=inside).sum(axis=1))
            out[at : at + _SCORED_BATCH] = score
        return out


def _start(vocabulary: Vocabulary) -> Parameters:
    """Small random vectors, with offsets that already predict by frequency."""
    rng = np.random.default_rng(1)
    n, classes = len(vocabulary.classes), len(vocabulary.class_counts)
    context, target = (rng.standard_normal((k, DIMENSIONS), dtype=np.float32) * np.float32(0.05) for k in (n, classes))
    share = np.log((vocabulary.token_counts + 1) / np.add.reduceat(vocabulary.token_counts + 1, vocabulary.first[:-1])[vocabulary.classes])
    word = np.zeros((n, DIMENSIONS + 1), dtype=np.float32)
    word[:, -1] = share
    offsets = np.log(_noise(vocabulary)).astype(np.float32)
    return Parameters(context, np.ones((2, DIMENSIONS), np.float32), np.column_stack([target, offsets]), word)


def _tokens(vocabulary: Vocabulary, words: np.ndarray, first: np.ndarray):
    """All tokens, each text's end included, with the two tokens before each; and the words' counts."""
    known, counts, found = vocabulary.look_up(words)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    tokens = np.zeros(len(words) + len(first) - 1, dtype=np.int64)
    tokens[np.arange(len(words)) + text] = found
    starts = first[:-1] + np.arange(len(first) - 1)
    before, earlier = np.roll(tokens, 1), np.roll(tokens, 2)
    inner = starts[np.diff(first) > 0] + 1
    before[starts] = earlier[starts] = earlier[inner] = 0  # the tokens before a text count as ends
    return tokens, before, earlier, starts, known, counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or b"" for t in batch.column(0).to_pylist()]
        found = [word_hashes(texts[lo:hi])[0] for lo, hi in text_groups(texts)]
        words, n = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])


def _vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).toPandas()  # the feature's bound, not the corpus's
    words, n = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    # Classes of equal sums of square roots: small ones for frequent words keep the work for a token low.
    sums = np.cumsum(np.sqrt(n))
    dealt = np.unique((sums - np.sqrt(n)) * (CLASSES - 2) // max(sums[-1:].sum(), 1), return_inverse=True)[1] + 1
    classes = np.concatenate(([0], dealt, [dealt.max(initial=0) + 1]))
    order = np.argsort(words)
    token_counts = np.concatenate(([texts], n, [total - n.sum()]))
    return Vocabulary(words[order], n[order], order + 1, total + texts, distinct + (texts > 0), texts, token_counts, classes)


def _train(batches: Iterator[pa.RecordBatch], vocabulary, start) -> Iterator[pa.RecordBatch]:
    """One pass of noise-contrastive estimation over this task's texts."""
    vocabulary, start = vocabulary.value, start.value
    model = Parameters(*(x.copy() for x in (start.context, start.position, start.target, start.word)))
    noise, sizes = _noise(vocabulary), np.diff(vocabulary.first)
    rng = np.random.default_rng(TaskContext.get().partitionId())
    squares = {name: np.ones_like(getattr(model, name)) for name in ("context", "position", "target", "word")}
    seen = {name: np.zeros(len(getattr(model, name)), np.float32) for name in squares}
    limit = np.log(_NOISE * noise).astype(np.float32)
    word_limit = np.log(_WORD_NOISE / sizes).astype(np.float32)

    def step(name: str, rows: np.ndarray, gradients: np.ndarray) -> None:
        rows, gradient, n = _sums(rows, gradients)
        square = squares[name][rows] + gradient**2
        squares[name][rows] = square
        getattr(model, name)[rows] += np.float32(_RATE) * gradient / np.sqrt(square)
        seen[name][rows] += n

    for batch in batches:
        texts = [t or b"" for t in batch.column(0).to_pylist()]
        for lo, hi in text_groups(texts):
            tokens, before, earlier, *_ = _tokens(vocabulary, *word_hashes(texts[lo:hi]))
            for at in range(0, len(tokens), _BATCH):
                w, p, q = (x[at : at + _BATCH] for x in (tokens, before, earlier))
                h, c, false = model.meaning(p, q), vocabulary.classes[w], rng.choice(len(noise), _NOISE, p=noise)
                right = 1 / (1 + np.exp(np.einsum("ij,ij->i", h, model.target[c]) - limit[c]))
                wrong = -1 / (1 + np.exp(limit[false] - h @ model.target[false].T))
                back = right[:, None] * model.target[c] + wrong @ model.target[false]
                # The word against others of its class.
                some = np.flatnonzero(sizes[c] > 1)
                own, inside = c[some, None], h[some]
                others = vocabulary.first[own] + (rng.random((len(some), _WORD_NOISE), dtype=np.float32) * sizes[own]).astype(np.int64)
                others = np.column_stack([w[some], np.minimum(others, vocabulary.first[own + 1] - 1)])
                vectors = model.word[others]
                odds = np.exp(np.einsum("ikj,ij->ik", vectors, inside) - word_limit[own])
                pull = -odds / (1 + odds)
                pull[:, 0] += 1
                back[some] += np.einsum("ik,ikj->ij", pull, vectors)
                back = back[:, :-1]
                position = np.stack([(back * model.context[x]).sum(axis=0) for x in (p, q)])
                context = np.concatenate([back * model.position[0], back * model.position[1]])
                step("target", np.concatenate([c, false]), np.concatenate([right[:, None] * h, wrong.T @ h]))
                step("word", others.ravel(), (pull[:, :, None] * inside[:, None, :]).reshape(-1, DIMENSIONS + 1))
                step("context", np.concatenate([p, q]), context)
                step("position", np.arange(2), position)
    for k, name in enumerate(squares):
        values = np.column_stack([getattr(model, name) * seen[name][:, None], seen[name]])
        for at in range(0, len(values), _BLOCK_ROWS):
            if values[at : at + _BLOCK_ROWS, -1].any():
                yield _block(k, at, values[at : at + _BLOCK_ROWS])


def _block(table: int, first: int, values: np.ndarray) -> pa.RecordBatch:
    """Some rows of a table of parameters, times how often they were trained, and that number."""
    return pa.RecordBatch.from_arrays(
        [pa.array([table], pa.int64()), pa.array([first], pa.int64()), pa.array([values.astype(np.float32).tobytes()], pa.binary())],
        names=["table", "first", "sums"],
    )


def _sums(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows, the sum of ``values`` for each, and their number."""
    if len(rows) == 0:
        return rows, values, rows
    order = np.argsort(rows, kind="stable")
    begins = np.flatnonzero(np.diff(rows[order], prepend=-1))
    return rows[order][begins], np.add.reduceat(values[order], begins), np.diff(begins, append=len(rows))


def _noise(vocabulary: Vocabulary) -> np.ndarray:
    weights = vocabulary.class_counts + 1.0
    return weights / weights.sum()


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the tasks' blocks, one block of each place held at a time."""
    totals: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for table, first, sums in zip(*(c.to_pylist() for c in batch.columns)):
            values = np.frombuffer(sums, np.float32)
            if (table, first) in totals:
                totals[table, first] += values
            else:
                totals[table, first] = values.astype(np.float64)
    for (table, first), total in totals.items():
        yield _block(table, first, total)


def _averaged(start: Parameters, sums: pd.DataFrame) -> Parameters:
    """Each row's mean over the tasks by how often they trained it; rows never trained stay."""
    tables = [x.copy() for x in (start.context, start.position, start.target, start.word)]
    for table, first, data in zip(sums["table"], sums["first"], sums["sums"]):
        values = np.frombuffer(data, np.float32).reshape(-1, tables[table].shape[1] + 1)
        rows = np.flatnonzero(values[:, -1])
        tables[table][first + rows] = values[rows, :-1] / values[rows, -1:]
    return Parameters(*tables)


def _score(batches: Iterator[pa.RecordBatch], vocabulary, model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), [t or b"" for t in batch.column(1).to_pylist()]
        rows = []
        for lo, hi in text_groups(texts):
            words, first = word_hashes(texts[lo:hi])
            tokens, before, earlier, starts, known, counts = _tokens(vocabulary.value, words, first)
            score = model.value.log_probabilities(vocabulary.value, tokens, before, earlier)
            by_text = np.add.reduceat(score, starts) / np.log(10)
            sums = [np.concatenate(([0], np.cumsum(x)))[first] for x in (~known, known, np.log10(counts + 1))]
            n_rest, head_known, head_logs = map(np.diff, sums)
            for k, (a, b) in enumerate(zip(first[:-1], first[1:])):
                tail, n = np.unique(words[a:b][~known[a:b]], return_counts=True)
                rows.append((ids[lo + k], b - a + 1, n_rest[k], by_text[k], head_known[k], head_logs[k], tail.view(np.int64), n))
        fields = [f.split() for f in _TEXT.split(", ")]
        types = {"long": pa.int64(), "double": pa.float64(), "array<long>": pa.list_(pa.int64())}
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], types[t]) for k, (_, t) in enumerate(fields)], names=[n for n, _ in fields]
        )


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of all ``docs`` under a model learned from all texts of ``training``.

    Returns ``(doc_id, n_tokens, n_known, train_tokens, base_score, score)``.  Tokens
    are words between ASCII white space, compared without ASCII case, and one end for
    each text; a null text is only an end.  ``n_known`` counts tokens that occur in
    training, ``train_tokens`` all training tokens.  ``base_score`` takes each token by
    its training count plus one alone; ``score`` is the model's.  Without training
    texts every token is unknown and scores are finite.  Repeated rows and ids are
    scored each for itself.
    """
    spark = docs.sparkSession
    learned = with_library(training.select(F.col("text").cast("binary")))
    counts = materialize(learned.mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    texts, size = training.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    vocabulary = _vocabulary(counts, texts)
    sent = spark.sparkContext.broadcast(vocabulary)

    model = _start(vocabulary)
    few = learned.coalesce(max(spark.sparkContext.defaultParallelism, size // TASK_BYTES))
    for _ in range(ROUNDS):
        passes = few.mapInArrow(partial(_train, vocabulary=sent, start=spark.sparkContext.broadcast(model)), _SUMS)
        # Tasks' parameters are added up place by place before they reach the driver.
        model = _averaged(model, passes.repartition("table", "first").mapInArrow(_add_up, _SUMS).toPandas())
    texts = docs.select("doc_id", F.col("text").cast("binary"))
    scored = texts.mapInArrow(partial(_score, vocabulary=sent, model=spark.sparkContext.broadcast(model)), _TEXT)
    # Repeated ids are rows of their own.
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "text-scores")

    tail = scored.select("row", F.explode(F.arrays_zip("tail", "tail_n")).alias("t")).select("row", "t.tail", "t.tail_n")
    looked_up = (
        tail.join(counts, tail["tail"] == counts["word"])
        .groupBy("row")
        .agg(F.sum("tail_n").alias("tail_known"), F.sum(F.col("tail_n") * F.log10(F.col("n") + 1)).alias("tail_logs"))
    )
    end_log = float(np.log10(vocabulary.ends + 1))
    all_weight = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    # The shared class: its words' counts plus one each, and one unseen word.
    shared_words = vocabulary.distinct - (vocabulary.ends > 0) - len(vocabulary.words)
    shared_weight = float(np.log10(vocabulary.class_counts[-1] + shared_words + 1))
    tail_logs = F.coalesce("tail_logs", F.lit(0.0))
    return scored.join(looked_up, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("head_known") + F.coalesce("tail_known", F.lit(0)) + int(vocabulary.ends > 0)).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("head_logs") + tail_logs + end_log - F.col("n_tokens") * all_weight).alias("base_score"),
        (F.col("model_score") + tail_logs - F.col("n_rest") * shared_weight).alias("score"),
    )
