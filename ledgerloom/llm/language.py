"""Language identification, also inside mixed-language texts.

Every word gets a score per language from the byte trigrams in it.  The word's
script narrows the candidates to languages that were learned in that script.
The most likely sequence of languages (Viterbi, with a penalty for each switch)
then labels spans of words; the document's language is that of most letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tasks import with_library
from ledgerloom.llm.words import text_groups, text_slices

UNDETERMINED = "und"
SWITCH_PENALTY = 16.0
_BITS = 16
# A language is a candidate for a script in which at least this share of its words is written.
_SCRIPT_SHARE = 0.001

# First bytes of UTF-8 characters by script: Latin, Greek, Cyrillic, Armenian and
# Hebrew, Arabic, scripts of South and South-East Asia, East Asian scripts, other.
_SCRIPTS = [(0x41, 0xCB), (0xCD, 0xCF), (0xD0, 0xD4), (0xD5, 0xD7), (0xD8, 0xDF), (0xE0, 0xE1), (0xE3, 0xED), (0xEE, 0xF4)]
_SCRIPT_OF = np.zeros(256, dtype=np.uint8)
for _number, (_first, _last) in enumerate(_SCRIPTS):
    _SCRIPT_OF[_first : _last + 1] = _number
_LETTER = np.array([b > 127 or chr(b).isalpha() for b in range(256)])

PREDICTIONS = "doc_id long, lang_pred string, score double, spans array<struct<lang:string,first_word:int,n_words:int>>"


def _word_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Trigram codes of all letters, where each word's codes begin, the words' scripts, and each text's first word."""
    data = np.frombuffer(b" " + b"\n".join(texts).lower() + b"\n ", dtype=np.uint8)
    letter = _LETTER[data]
    clean = np.where(letter, data, 32).astype(np.uint32)
    at = np.flatnonzero(letter)
    codes = (clean[at - 1] * np.uint32(0x9E3779B1)) ^ (clean[at] * np.uint32(0x85EBCA6B)) ^ (clean[at + 1] * np.uint32(0xC2B2AE35))
    codes = (codes ^ (codes >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    starts = np.flatnonzero(~letter[at - 1])
    scripts = np.maximum.reduceat(_SCRIPT_OF[data[at]], starts) if len(starts) else np.zeros(0, dtype=np.uint8)
    text_starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return codes >> np.uint32(32 - _BITS), starts, scripts, np.searchsorted(at[starts], text_starts)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigrams and scripts by language; script numbers follow the trigram codes."""
    counts: dict[str, np.ndarray] = {}
    for batch in text_slices(batches, 0):
        texts, langs = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), dtype=object)
        for lang in set(langs):
            own = [texts[i] for i in np.flatnonzero(langs == lang)]
            total = counts.setdefault(lang, np.zeros((1 << _BITS) + len(_SCRIPTS), dtype=np.int64))
            for lo, hi in text_groups(own):
                codes, _, scripts, _ = _word_features(own[lo:hi])
                total[: 1 << _BITS] += np.bincount(codes, minlength=1 << _BITS)
                total[1 << _BITS :] += np.bincount(scripts, minlength=len(_SCRIPTS))
    for lang, total in counts.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])], names=["lang", "feature", "n"])


class LanguageModel:
    """Log-probabilities of byte trigrams by language, and the languages' scripts."""

    def __init__(self, langs: list[str], counts: np.ndarray):
        self.langs = langs
        grams, scripts = counts[:, : 1 << _BITS] + 0.5, counts[:, 1 << _BITS :]
        self.table = np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32)
        fits = scripts >= np.maximum(1, _SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True))
        self.known = fits.any(axis=0)
        self.barred = np.where(fits | ~self.known, 0.0, -1e4).T  # by script and language

    def label(self, texts: list[bytes]) -> list[tuple[str | None, float, list[tuple[str, int, int]]]]:
        """Language, share of letters in it, and spans ``(language, first word, words)`` of each text."""
        codes, starts, scripts, first = _word_features(texts)
        scores = np.zeros((len(starts), len(self.langs)))
        if len(starts):
            for k, row in enumerate(self.table):
                scores[:, k] = np.add.reduceat(row[codes], starts, dtype=np.float64)
            scores += self.barred[scripts]
        letters = np.diff(np.append(starts, len(codes)))
        return [self._text(scores[a:b], letters[a:b], self.known[scripts[a:b]]) for a, b in zip(first[:-1], first[1:])]

    def _text(self, scores: np.ndarray, letters: np.ndarray, known: np.ndarray):
        if len(scores) == 0:
            return None, 0.0, []
        path = self._path(scores)
        by_lang = np.bincount(path, weights=letters * known, minlength=len(self.langs))
        best = int(by_lang.argmax()) if by_lang.any() else int(path[0])
        begins = np.flatnonzero(np.concatenate(([True], path[1:] != path[:-1])))
        sizes = np.diff(np.append(begins, len(path)))
        spans = [(self.langs[path[b]], int(b), int(n)) for b, n in zip(begins, sizes)]
        return self.langs[best], float(by_lang[best] / letters.sum()), spans

    def _path(self, scores: np.ndarray) -> np.ndarray:
        """The best sequence of languages."""
        best = int(scores.sum(axis=0).argmax())
        # A path with n switches has at most n + 1 stretches in other languages, and one that never switches
        # gains nothing.  If no stretch gains more than half of a switch's cost, one language is best throughout.
        gain = np.zeros((len(scores) + 1, scores.shape[1]))
        np.cumsum(scores - scores[:, best : best + 1], axis=0, out=gain[1:])
        if (gain - np.minimum.accumulate(gain, axis=0)).max() <= SWITCH_PENALTY / 2:
            return np.full(len(scores), best)
        came = np.empty(scores.shape, dtype=np.int32)
        stay, total = np.arange(scores.shape[1]), scores[0]
        for t in range(1, len(scores)):
            top = int(total.argmax())
            switch = total[top] - SWITCH_PENALTY > total
            came[t] = np.where(switch, top, stay)
            total = np.where(switch, total[top] - SWITCH_PENALTY, total) + scores[t]
        path = np.empty(len(scores), dtype=np.int64)
        path[-1] = total.argmax()
        for t in range(len(scores) - 1, 0, -1):
            path[t - 1] = came[t, path[t]]
        return path


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``labelled`` whose ``text`` and ``lang`` are not null.

    What reaches the Spark driver is one count per trigram code and language,
    whatever the size of the corpus.
    """
    rows = labelled.filter("text is not null and lang is not null").select(F.col("text").cast("binary"), "lang")
    counts = with_library(rows).mapInArrow(_count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    langs = sorted(found["lang"].unique())
    table = np.zeros((len(langs), (1 << _BITS) + len(_SCRIPTS)))
    table[found["lang"].map({x: i for i, x in enumerate(langs)}).astype(int), found["feature"].astype(int)] = found["n"]
    return LanguageModel(langs, table)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``PREDICTIONS`` for every document, from its text alone.

    ``score`` is the share of letters in the predicted language, without words in
    scripts the model never learned.  A text that is null or has no letter, or a
    model without languages, gives ``und``, score 0 and no spans.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select("doc_id", F.col("text").cast("binary"))
    return with_library(texts).mapInArrow(partial(_identify, model=sent), PREDICTIONS)


def _identify(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())])
    for batch in text_slices(batches, 1):
        texts = [t or b"" for t in batch.column(1).to_pylist()]
        found = []
        for lo, hi in text_groups(texts) if model.value.langs else []:
            found += model.value.label(texts[lo:hi])
        found = found or [(None, 0.0, [])] * len(texts)
        # Bytes above 127 were taken for letters; where there is no other letter, look at the characters.
        none = [lang is None or not (t.isascii() or any(map(str.isalpha, t.decode("utf-8", "replace")))) for t, (lang, _, _) in zip(texts, found)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([UNDETERMINED if n else lang for n, (lang, _, _) in zip(none, found)], pa.string()),
                pa.array([0.0 if n else score for n, (_, score, _) in zip(none, found)], pa.float64()),
                pa.array([[] if n else [dict(zip(("lang", "first_word", "n_words"), s)) for s in spans] for n, (_, _, spans) in zip(none, found)], pa.list_(span)),
            ],
            names=["doc_id", "lang_pred", "score", "spans"],
        )
