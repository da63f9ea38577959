"""Spelling variants: words one edit apart, each led to its much more frequent form.

Candidates come from an asymmetric join of chunks and grams.  The shorter word of a
pair is cut into two disjoint chunks; one edit leaves at least one of them whole, and
it stands in the other word at the same place or one further.  The damaged chunk is cut
in two once more, and again one half is whole.  So a word is split into four parts, and
a pair agrees in all but one of them: the shorter word gives its parts as they are, the
longer one the grams at the places shifted by the difference in length.  Joined pairs
are then verified by their edit distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tasks import with_library
from ledgerloom.sources.sinks import materialize

PARTS = 4
# Words a task counts before it hands them on.
_HELD = 500_000
_LETTERS = "a-zÀ-ÿ"


def _flush(counts: dict[str, int]) -> pa.RecordBatch:
    batch = pa.RecordBatch.from_pydict({"word": list(counts), "n": pa.array(counts.values(), pa.int64())})
    counts.clear()
    return batch


def _count(batches: Iterator[pa.RecordBatch], shortest: int, typo_rate: int) -> Iterator[pa.RecordBatch]:
    words = re.compile(f"[{_LETTERS}]{{{shortest},}}")
    counts: dict[str, int] = {}
    for batch in batches:
        for name, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
            if text is None:
                continue
            seed = crc32(f"{name or ''}:".encode())
            # Lower-casing the bytes changes A-Z only.
            for word in words.findall(text.lower().decode("utf-8", "replace")):
                if typo_rate:
                    h = crc32(word.encode(), seed)
                    if h % typo_rate == 0:
                        at = h % len(word)
                        word = word[:at] + word[at + 1 :]
                        if len(word) < shortest:
                            continue
                counts[word] = counts.get(word, 0) + 1
            if len(counts) > _HELD:
                yield _flush(counts)
    yield _flush(counts)


def word_counts(
    docs: DataFrame, shortest: int = 7, typo_rate: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(word, n)``: runs of Latin letters of at least ``shortest`` letters and their number in all texts.

    A-Z are lower-cased, other letters stay.  With ``typo_rate``, about one run in so
    many loses a letter, chosen by a checksum of the document's id and the run: slips
    with a known origin, to measure how well variants are found.
    """
    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("binary").alias("text"))
    count = partial(_count, shortest=shortest, typo_rate=typo_rate)
    return with_library(texts).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _rest(word: str, length: str, part: int, shift: str) -> str:
    """SQL for ``word`` without one of its parts; the cuts are those of a word of ``length``, later ones shifted."""
    left, right = (f"({length} * {k} div {PARTS})" for k in (part, part + 1))
    return f"concat(left({word}, {left}), '\\n', substring({word}, {right} + {shift} + 1))"


def _keys(words: DataFrame, shift: int) -> DataFrame:
    """Each word's rests as keys, cut like a word that is ``shift`` letters shorter."""
    length = f"(length(word) - {shift})"
    rests = ", ".join(
        f"struct({part} as part, xxhash64({length}, {part}, {_rest('word', length, part, str(shift))}) as key)"
        for part in range(PARTS)
    )
    return words.select("word", "n", F.expr(f"inline(array({rests}))"))


def _agrees_earlier() -> Column:
    """Whether a joined pair also agrees in all parts but an earlier one, and so was joined there already."""
    shift = "(length(b) - length(a))"
    same = [
        f"(part > {part} and {_rest('a', 'length(a)', part, '0')} = {_rest('b', 'length(a)', part, shift)})"
        for part in range(PARTS - 1)
    ]
    return F.expr(" or ".join(same))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``(a, n_a, b, n_b)`` of words that one inserted, deleted or replaced letter turns into each other.

    Each pair comes once, the shorter word first.  ``words`` has distinct words of at
    least four letters with their numbers ``n``.
    """
    short = _keys(words, 0).select("part", "key", F.col("word").alias("a"), F.col("n").alias("n_a"))
    as_long = _keys(words, 0).unionByName(_keys(words, 1)).select(
        "part", "key", F.col("word").alias("b"), F.col("n").alias("n_b")
    )
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    return (
        short.join(as_long, ["part", "key"])
        .filter(once & (F.levenshtein("a", "b", 1) == 1) & ~_agrees_earlier())
        .select("a", "n_a", "b", "n_b")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for words with a form: where following the forms ends.

    Numbers grow by ``ratio`` at each step, so chains are short; every round doubles
    the steps taken, and the last round finds none left.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialize(roots.join(further, "root", "left").select("word", "root", "next"), "spelling-roots")
        if longer.filter("next is not null").isEmpty():
            return roots
        roots = longer.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, least: int = 2, ratio: int = 10) -> DataFrame:
    """The more frequent form of each word, and the last form that it leads to.

    ``words`` is ``(word, n)`` as from :func:`word_counts`; those with ``n >= least``
    take part.  A word's form is its near word of largest ``n`` (ties: the first in code
    point order), if that is at least ``ratio`` (2 or more) times the word's own.

    Returns ``(word, n, form, root, n_near, form_n)``: ``root`` is reached by following
    forms, the word itself if it has none; ``n_near`` counts the near words; ``form`` and
    ``form_n`` are null without a form.  No words give no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead in a circle")
    words = materialize(words.filter(F.col("n") >= least), "spelling-words")
    near = materialize(near_words(words), "spelling-near")
    both = near.select(F.col("a").alias("word"), F.col("b").alias("other"), F.col("n_b").alias("other_n")).unionByName(
        near.select(F.col("b").alias("word"), F.col("a").alias("other"), F.col("n_a").alias("other_n"))
    )
    best = F.min(F.struct((-F.col("other_n")).alias("minus_n"), "other"))
    found = both.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.minus_n") >= ratio * F.col("n")
    found = words.join(found, "word", "left").select(
        "word",
        "n",
        F.when(frequent, F.col("best.other")).alias("form"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.minus_n")).alias("form_n"),
    )
    found = materialize(found, "spelling-forms")
    roots = _roots(found.filter("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
