"""Repeated passages, spelling variants and resampling against brute force.

All rows are made up for the tests.  They include null and empty texts, repeated rows,
ties, a long text and extra columns whose names clash with those the operators add.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import repeated_passages, resampling, spelling

DOCS = "doc_id long, text string, lang string"
CLASHES = ("a", "gram", "n", "word", "rank", "start", "id")


def _frame(spark, texts, ids=None):
    rows = [(i, text, "en") for i, text in zip(ids or range(3, 3 * len(texts) + 3, 3), texts)]
    frame = spark.createDataFrame(rows, DOCS).repartition(3)
    return frame.select("*", *[F.lit("x").alias(name) for name in CLASHES])


def _prose(seed, n, letters="abcdefgh é"):
    rng = random.Random(seed)
    return "".join(rng.choice(letters) for _ in range(n))


def _without_repeats(texts, length):
    """Brute force: the ranges of each text that passages occurring twice cover."""
    texts = [(text or "").encode() for text in texts]
    seen = Counter(text[i : i + length] for text in texts for i in range(len(text) - length + 1))
    out = []
    for text in texts:
        gone = np.zeros(len(text) + 2, dtype=int)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i + 1 : i + length + 1] = 1
        edges = np.flatnonzero(np.diff(gone))
        ranges = list(zip(edges[::2].tolist(), edges[1::2].tolist()))
        out.append((bytes(c for c, g in zip(text, gone[1:]) if not g), ranges))
    return out


def _passage_texts():
    shared, long = _prose(1, 500), _prose(2, 3000)
    texts = [None, "", "short", long, long[:1200] + "X" + long[1201:], _prose(3, 150), _prose(4, 700), _prose(4, 700)]
    texts += [_prose(10 + k, 90 + k) + shared[k : 500 - 2 * k] + _prose(50 + k, 130) for k in range(30)]
    texts += [_prose(90, 100) + shared[:199], _prose(91, 60) + shared[100:300] + _prose(92, 40)]
    # Passages that repeat inside one text, overlapping each other.
    texts += ["z" * 450, "ab" * 180 + _prose(93, 50), _prose(94, 300) * 2, "na" * 99 + "n", "é" * 120]
    return texts


@pytest.mark.parametrize("largest_group", [repeated_passages.LARGEST_GROUP, 3000])
def test_repeated_passages_match_brute_force(spark, largest_group):
    texts = _passage_texts()
    found = repeated_passages.without_repeated_passages(_frame(spark, texts), largest_group=largest_group)
    assert found.columns == ["doc_id", "kept", "removed"]
    found = [(bytes(r.kept), [tuple(s) for s in r.removed]) for r in sorted(found.collect(), key=lambda r: r.doc_id)]
    for text, one, expected in zip(texts, found, _without_repeats(texts, 200)):
        assert one == expected, text


def test_repeated_rows_and_empty_tables_have_passages_of_their_own(spark):
    text = _prose(5, 260)
    frame = _frame(spark, [text, text, "other", None], ids=[7, 7, None, None])
    found = repeated_passages.without_repeated_passages(frame).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept)) for r in found) == [(0, b""), (0, b"other"), (7, b""), (7, b"")]
    assert repeated_passages.without_repeated_passages(frame.limit(0)).count() == 0


def test_merged_transforms_find_what_sorting_all_passages_finds():
    rng = random.Random(8)
    texts = ["".join(rng.choices("ab", k=rng.randrange(8, 60))).encode() for _ in range(300)]
    seen = Counter(text[i : i + 8] for text in texts for i in range(len(text) - 7))
    for shard_bytes in (100, 1000, 10**6):
        found = repeated_passages.repeated_places(texts, 8, shard_bytes)
        for text, places in zip(texts, found):
            assert places.tolist() == [i for i in range(len(text) - 7) if seen[text[i : i + 8]] > 1]


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def _variants(texts, ids, typo_rate):
    counts = Counter()
    for name, text in zip(ids, texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{name}:{run}".encode())
            if h % typo_rate == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if _near(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[word] = best if best and words[best] >= 10 * words[word] else None
    out = set()
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n, len(near[word]), words.get(form[word])))
    return out


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(4)
    stems = ["".join(rng.choices("abÉé", k=k)) for k in (7, 7, 8, 8, 9, 10, 11, 12, 15) for _ in range(6)]
    texts = [None, "", "ab1cd", "aaaaaaaa aaaaaaa AAAAAAA", "Ünïcödes ünïcödes x×÷yabcd"]
    for k in range(400):
        words = []
        for _ in range(40):
            word = stems[min(int(rng.expovariate(0.12)), len(stems) - 1)]
            if rng.random() < 0.2:
                at = rng.randrange(len(word) + 1)
                word = word[:at] + rng.choice(["", "a", "b"]) + word[at + rng.randrange(2) :]
            words.append(word.upper() if rng.random() < 0.1 and word.isascii() else word)
        texts.append(" ".join(words))
    ids = list(range(len(texts)))
    counts = spelling.word_counts(_frame(spark, texts, ids), typo_rate=31)
    found = [tuple(r) for r in spelling.spelling_variants(counts).collect()]
    expected = _variants(texts, ids, 31)
    assert len(found) == len(expected) and set(found) == expected
    assert any(root not in (word, form) for word, form, root, *_ in expected)


def test_chains_of_forms_lead_to_the_last_one(spark):
    chain = [("aaaaaaa", 2), ("aaaaaab", 20), ("aaaaabb", 200), ("aaaabbb", 2000), ("aaabbbb", 20000)]
    words = spark.createDataFrame([*chain, ("unrelated", 5), ("onceonly", 1)], "word string, n long")
    found = {r.word: (r.form, r.root, r.n_near) for r in spelling.spelling_variants(words).collect()}
    assert found["aaaaaaa"] == ("aaaaaab", "aaabbbb", 1)
    assert found["aaaabbb"] == ("aaabbbb", "aaabbbb", 2)
    assert found["unrelated"] == (None, "unrelated", 0)
    assert "onceonly" not in found
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def _ngrams(text):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text)
    return words, [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_ngram_checksums_come_from_running_ones():
    texts = ["", "One", "a  b-c\n d", "é" * 90 + " x " + "y" * 5000 + " z", "日本 語", "!?"]
    found = [Counter() for _ in texts]
    for crcs, owner in resampling.ngram_crcs([text.encode() for text in texts]):
        for crc, k in zip(crcs.tolist(), owner.tolist()):
            found[k][crc] += 1
    assert found == [Counter(zlib.crc32(gram.encode()) for gram in _ngrams(text)[1]) for text in texts]


def test_resampling_matches_brute_force(spark):
    rng = random.Random(6)
    vocabulary = [_prose(k, rng.randrange(1, 12), "abcdeé1") for k in range(300)]
    texts = [None, "", "!!", "only three words"] + [
        " ".join(rng.choices(vocabulary[: rng.choice([60, 300])], k=rng.randrange(5, 80))) for _ in range(400)
    ]
    target = [" ".join(rng.choices(vocabulary[:60], k=50)) for _ in range(20)] + [None]
    ids = [*range(10, len(texts) + 10)]
    corpus = [_ngrams(text) for text in texts]
    s = Counter(zlib.crc32(g.encode()) % 10000 for _, grams in corpus for g in grams)
    t = Counter(zlib.crc32(g.encode()) % 10000 for text in target for g in _ngrams(text)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000)))) for b in s}
    expected = {}
    for name, (words, grams) in zip(ids, corpus):
        weight = sum(gain[zlib.crc32(g.encode()) % 10000] for g in grams)
        h = int(hashlib.sha256(f"42:{name}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected[name] = [len(grams), weight, score, None, len(words)]
    drawable = sorted((-e[2], name) for name, e in expected.items() if e[4] >= 20)
    for rank, (_, name) in enumerate(drawable[: 5 * len(drawable) // 100], 1):
        expected[name][3] = rank
    found = resampling.resample(_frame(spark, texts, ids), _frame(spark, target))
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found.collect()} == {
        name: e[:4] for name, e in expected.items()
    }


def test_ties_repeated_rows_and_missing_ids_are_ranked(spark):
    text = " ".join(f"w{k}" for k in range(25))
    frame = _frame(spark, [text] * 4 + ["few words"], ids=[5, 5, None, 9, 1])
    found = resampling.resample(frame, frame.limit(0), percent=100)
    ranks = sorted(r["rank"] for r in found.collect() if r["rank"] is not None)
    assert ranks == [1, 2, 3, 4] and found.count() == 5
    assert resampling.resample(frame.limit(0), frame).count() == 0
