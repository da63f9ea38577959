"""Corpus operators against brute force and round trips, on small rows made up here.

The rows include null and empty texts, repeats, ties, a long text, and extra
columns whose names clash with those the operators add.
"""

import base64
import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerloom.llm import archives, decontamination, embeddings, encoding, language, language_model
from ledgerloom.llm import near_duplicates, packing, separators, sharding, token_files
from ledgerloom.llm.encoding import default_tokenizer, encoder

WORDS = "the of river stone winter garden paper light seven music early garden bridge".split()


def _prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(WORDS[i] + str(rng.integers(50)) for i in rng.integers(len(WORDS), size=n))


TEXTS = [
    None, "", "   \n", "one", "Two words", _prose(1, 200), _prose(1, 200), _prose(1, 200).upper(),
    _prose(1, 199) + " changed", _prose(2, 3000), "a  b\tc \n d", "!!", "über straße, naïve.", "日本語 テスト", _prose(3, 40),
]
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(10 + 3 * i, t, "en" if i % 2 else None, None, 0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS).withColumn("shard", F.lit("x")).withColumn("offset", F.lit("y")).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def _ids(text, end=0):
    plain = encoder(default_tokenizer())._tokenizer
    return np.array(plain.encode(text or "", add_special_tokens=False).ids + [end], dtype="<u4")


def test_pieces_of_a_text_encode_like_the_whole():
    odd = ["a   b\n c .  d, e", "it's, 're. ok!!", "e.g., a. \nb", "🙂 👍🏽, x", "a\0b c", "<|endoftext|> x", "x.\nY z,", "a\x1c b  c"]
    for text, found in zip(odd + TEXTS, encoder(default_tokenizer()).encode(odd + TEXTS)):
        assert found == _ids(text)[:-1].tobytes(), text


def test_any_mix_of_white_space_encodes_like_the_whole():
    rng = random.Random(5)
    parts = [" ", " ", "  ", "\n", "\t", "\x1d", "\u3000", "a", "B", "é", "1", ".", "'s", "漢", "<|endoftext|>"]
    texts = ["a\tb\n\nc"] + ["".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(3000)]
    for text, found in zip(texts, encoder(default_tokenizer()).encode(texts)):
        assert found == _ids(text)[:-1].tobytes(), text


def test_shards_are_contiguous_and_near_equal(docs, none):
    found = sorted(map(tuple, sharding.shard_by_bytes(docs, 3).collect()))
    sizes = [len((t or "").encode()) + 1 for t in TEXTS]
    assert [r[1] for r in found] == sizes
    assert [r[2] for r in found] == [zlib.crc32((t or "").encode()) for t in TEXTS]
    shards = [r[3] for r in found]
    assert shards == sorted(shards) and set(shards) <= {0, 1, 2}
    for shard in set(shards):
        assert [r[4] for r in found if r[3] == shard] == list(range(shards.count(shard)))
        assert abs(sum(s for s, k in zip(sizes, shards) if k == shard) - sum(sizes) / 3) <= max(sizes)
    assert sharding.shard_by_bytes(none).count() == 0


def test_packing_holds_every_id_once(docs, none):
    rows = packing.pack_documents(docs, 64).collect()
    for i, text in enumerate(TEXTS):
        ids, at = _ids(text), 0
        for r in sorted((r for r in rows if r.doc_id == 10 + 3 * i), key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            at += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start : at].tobytes())
        assert at == len(ids)
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
        assert sum(r.length for r in own) <= 64
    assert packing.pack_documents(none).count() == 0


def test_documents_that_share_no_sequence_are_cut_to_fill_it(spark):
    words = " word" * 601
    assert len(_ids(words)) == 602
    same = spark.range(0, 4000, 1, 1).select(F.col("id").alias("doc_id"), F.lit(words).alias("text"))
    used = packing.pack_documents(same).groupBy("sequence_id").agg(F.sum("length").alias("n"))
    tokens, sequences = used.agg(F.sum("n"), F.count("*")).first()
    assert tokens == 4000 * 602 and sequences == -(-tokens // 1024)


def test_any_mix_of_punctuation_and_digits_encodes_like_the_whole():
    rng = random.Random(6)
    parts = [" ", " ", "\n", "ab", "Éa", "12", "٣", "²", "'", "s", "_", "%%", ".", "-", "ª", "\u0301", "€", "\0", "\r"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 20))) for _ in range(5000)]
    few = encoding.TextEncoder(default_tokenizer(), memory=50)
    for at in range(0, len(texts), 100):
        for text, found in zip(texts[at : at + 100], few.encode(texts[at : at + 100])):
            assert found == _ids(text)[:-1].tobytes(), text


@pytest.mark.parametrize("segments", [3, 64])
def test_cut_pieces_cover_documents_and_fill_sequences(segments):
    sizes = np.random.default_rng(segments).integers(1, 200, size=500)
    text, start, length, sequence, offset = packing.cut_to_fill(sizes, np.array([64, segments, 64]))
    for i, size in enumerate(sizes):
        own = np.argsort(start[text == i])
        assert start[text == i][own].tolist() == [0, *np.cumsum(length[text == i][own])[:-1]]
        assert length[text == i].sum() == size
    used, pieces = np.bincount(sequence, length), np.bincount(sequence)
    assert used.max() <= 64 and pieces.max() <= segments
    assert ((used == 64) | (pieces == segments))[:-1].all()
    for k in range(len(used)):
        own = np.argsort(offset[sequence == k])
        assert offset[sequence == k][own].tolist() == [0, *np.cumsum(length[sequence == k][own])[:-1]]


def test_examples_that_share_no_sequence_leave_the_pool():
    frame = pd.DataFrame({"tokens": np.full(packing.POOL, 602), "loss_tokens": 0})
    packed, rest = packing.fill_sequences(frame, "tokens", "loss_tokens", np.array([1024, 256, 1024]), 0)
    assert len(packed) == packing.POOL and len(rest) == 0


def test_packing_respects_all_three_limits(spark):
    rng = np.random.default_rng(0)
    examples = [(i, int(t), int(min(t, 50) * rng.random())) for i, t in enumerate(rng.integers(1, 60, size=400))]
    frame = spark.createDataFrame(examples, "id long, tokens long, loss_tokens long").coalesce(1)
    packed = packing.pack_examples(frame, max_tokens=100, max_segments=4, max_loss_tokens=50)
    full = packed.groupBy("sequence_id").agg(F.sum("tokens").alias("t"), F.count("*").alias("n"), F.sum("loss_tokens").alias("l"))
    assert full.filter("t > 100 or n > 4 or l > 50").count() == 0
    assert packed.select("id").distinct().count() == 400


def test_token_files_round_trip(spark, docs, none, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "a"), block_ids=500)
    start = 0
    for (doc_id, at, n, crc), text in zip(sorted(map(tuple, token_files.read_token_files(spark, str(tmp_path / "a")).collect())), TEXTS):
        ids = _ids(text)
        assert (at, n, crc) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += n
    token_files.write_token_files(none, str(tmp_path / "b"))
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_any_range_of_a_compressed_block_decodes():
    rng = np.random.default_rng(0)
    ids = np.concatenate([rng.integers(0, 6, size=4000), np.full(301, 7)]).astype("<u4")
    symbols, left, right, first = token_files.compress(ids, np.array([0, 1000, 4000]))
    assert len(symbols) < len(ids) / 2
    block = dict(symbols=symbols.astype("<u2").tobytes(), left=left.tobytes(), right=right.tobytes(), wide=False, first_rule=first,
                 rule_tokens=token_files.rule_sizes(left, right, first).tobytes())
    for start, length in [(0, 4301), (0, 0), (999, 3), (4300, 1), (17, 2500)]:
        assert (token_files.read_ids(block, start, length) == ids[start : start + length]).all()


def test_separator_scan_joins_blocks(spark, tmp_path):
    files = {"a": [5, 6, 0, 0, 7] + [8] * 50 + [0], "b": [1, 2, 3], "c": [0], "d": []}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, dtype="<u2").tobytes())
    found = separators.document_token_counts(spark, str(tmp_path), end_id=0, block_bytes=14).collect()
    assert sorted((r.file[-1], r.document, r.start, r.n_tokens, r.ended) for r in found) == [
        ("a", 0, 0, 2, True), ("a", 1, 3, 0, True), ("a", 2, 4, 51, True), ("b", 0, 0, 3, False), ("c", 0, 0, 0, True),
    ]


def _components(ids, linked):
    parent = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(parent[a], parent[b])
            changed |= parent[a] != low or parent[b] != low
            parent[a] = parent[b] = low
    return parent


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(docs, none, size, percent):
    sets = {}
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().lower().split()
        runs = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}
        sets[10 + 3 * i] = runs or ({tuple(words)} if words else set())
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = _components(sets, linked)
    found = near_duplicates.near_duplicates(docs, size, percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {(i, len(s), want[i], want[i] == i) for i, s in sets.items()}
    assert len(found) == len(TEXTS)
    assert near_duplicates.near_duplicates(none).count() == 0


def test_short_texts_that_resemble_each_other_but_not_the_centre_are_linked(spark):
    rows = []
    for group in range(100):
        # Two similar texts, and six larger ones that hold both and share more buckets with others.
        word = [f"w{group}x{k}" for k in range(80)]
        rows += [word[:19], word[1:20]] + [word[:20] + word[20 + 8 * k : 28 + 8 * k] for k in range(6)]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], "doc_id long, text string")
    linked = [(a, b) for g in range(0, len(rows), 8) for a in range(g, g + 8) for b in range(a + 1, g + 8)
              if 100 * len({*rows[a]} & {*rows[b]}) >= 80 * len({*rows[a]} | {*rows[b]})]
    want = _components(range(len(rows)), linked)
    assert len(linked) == 100
    found = near_duplicates.near_duplicates(frame, 1, 80).collect()
    assert {r.doc_id: r.component_id for r in found} == want


def _band_keys(texts, size=3):
    return [near_duplicates.bands_of(near_duplicates.registers_of(s)) for s in near_duplicates.shingle_sets(texts, size)]


@pytest.mark.parametrize("words", [10, 50])
def test_one_common_phrase_fills_no_bucket(words):
    rng = np.random.default_rng(words)
    texts = [b"thanks for the " + " ".join(map(str, rng.integers(1 << 40, size=words - 3))).encode() for _ in range(4000)]
    assert max(Counter(np.concatenate(_band_keys(texts)).tolist()).values()) <= 3


@pytest.mark.parametrize("words", [16, 22, 50, 400])
def test_similar_texts_of_any_length_share_a_band(words):
    rng = np.random.default_rng(words)
    pairs = []
    while len(pairs) < 1500:
        long = list(map(str, rng.integers(1 << 40, size=words)))
        cut = int(0.15 * (words - 2))  # leaves 85 % of the shingles or a little more
        pairs.append((" ".join(long).encode(), " ".join(long[cut:]).encode()))
    keys = _band_keys([t for pair in pairs for t in pair])
    assert all((a == b).any() for a, b in zip(keys[::2], keys[1::2]))


def test_texts_of_one_repeated_word_are_copies(spark):
    rows = [(2 * k + more, " ".join([f"w{k}"] * (3 + more))) for k in range(500) for more in (0, 1)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i // 2 * 2 for i, _ in rows}


def test_benchmark_passages_are_found(spark, docs, none):
    item = _prose(9, 30)
    other = docs.select("doc_id", "text").unionByName(
        spark.createDataFrame([(1, "Before. " + item.title() + ", after"), (2, item), (3, item[: len(item) // 2])], "doc_id long, text string")
    )
    items = spark.createDataFrame([(1, item), (2, item), (3, None), (4, "")], "item_id long, text string")
    found = decontamination.benchmark_matches(other, items)
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in found.collect()) == [(1, 1, 1), (1, 2, 1), (2, 1, 0), (2, 2, 0)]
    assert decontamination.benchmark_matches(other, items.limit(0)).count() == decontamination.benchmark_matches(none, items).count() == 0


def test_changed_passages_match_brute_force(spark):
    items = {n: _prose(n, n).split() for n in (4, 5, 30, 55, 200, 1000)}
    rows = [_prose(50, 300).split()]
    for n, item in items.items():
        for changed in (n // 16, n // 11, n // 8):
            for at in (0, n // 2, n - changed):
                other = [f"x{k}" for k in range(changed)]
                rows.append(_prose(51 + at, 20).split() + item[:at] + other + item[at + changed :] + _prose(52 + at, 20).split())
    rows.append(items[30] * 3 + ["end"] + items[5][1:])

    def similarity(item, window):
        a, b = (Counter(tuple(x[k : k + min(5, len(item))]) for k in range(len(x) - min(5, len(item)) + 1)) for x in (item, window))
        return (a & b).total() / (a | b).total()

    want = {}
    for i, row in enumerate(rows):
        for n, item in items.items():
            best = max((similarity(item, row[k : k + n]), -k) for k in range(len(row)))
            if best[0] >= 0.8:
                want[i, n] = (pytest.approx(best[0]), -best[1], n)
    docs = spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(t)) for n, t in items.items()], "item_id long, text string")
    found = decontamination.benchmark_matches(docs, benchmark).collect()
    assert len(want) > 30 and {(r.doc_id, r.item_id): (r.similarity, r.first_word, r.n_words) for r in found} == want


def test_a_passage_cut_off_at_the_end_of_the_only_text_is_found(spark):
    item = _prose(9, 30).split()
    docs = spark.createDataFrame([(1, " ".join(item[:29]))], "doc_id long, text string").coalesce(1)
    found = decontamination.benchmark_matches(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert [(r.doc_id, r.first_word, r.similarity) for r in found.collect()] == [(1, 0, pytest.approx(25 / 26))]


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((60, 16))
    rows = [(i, (base[i % 60] + 0.09 * rng.standard_normal(16)).tolist(), i % 2) for i in range(240)]
    rows += [(300 + i, rows[0][1], 0) for i in range(3)] + [(310, None, 0), (311, [0.0] * 16, 0), (312, rows[0][1], None), (313, [float("nan")] * 16, 0), (314, [], 1), (315, [None] * 16, 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    usable = [(i, np.array(v, dtype=np.float32).astype(float), k) for i, v, k in rows if v and k is not None and None not in v and np.isfinite(v).all() and any(v)]
    linked = [(a, b) for a, u, k in usable for b, v, m in usable if a != b and k == m and u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= 0.93]
    links, want = Counter(a for a, _ in linked), _components([r[0] for r in rows], linked)
    found = embeddings.near_duplicate_vectors(frame).collect()
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in found} == {(i, links[i], want[i], want[i] == i) for i, _, _ in rows}
    assert embeddings.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_a_vector_is_sent_once_for_each_part_of_its_label(spark, monkeypatch):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((40, 16))
    rows = [(i, (base[i % 40] + 0.09 * rng.standard_normal(16)).tolist(), i % 2) for i in range(300)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    sent = []
    cells = embeddings._cells
    monkeypatch.setattr(embeddings, "_cells", lambda vectors: sent.append(cells(vectors)) or sent[-1])
    whole = sorted(embeddings.near_duplicate_vectors(frame).collect())
    assert sent[0].count() == 300
    monkeypatch.setattr(embeddings, "_VALUES", 16 * 50)
    assert sorted(embeddings.near_duplicate_vectors(frame).collect()) == whole
    assert sent[1].count() == 3 * 300 and any(r.n_links for r in whole)


def test_more_vectors_get_more_filters_and_close_ones_still_share_some():
    rng = np.random.default_rng(3)
    x, other = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in rng.standard_normal((2, 1500, 64)))
    other -= (other * x).sum(axis=1, keepdims=True) * x
    close = 0.93 * x + np.sqrt(1 - 0.93**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    strangers = []
    for vectors in (100, 10_000, 1_000_000):
        codewords = embeddings.codewords_for(vectors)
        found, near = embeddings.filters_of(x, codewords), embeddings.filters_of(close, codewords)
        assert np.mean([len(np.intersect1d(a, b)) > 0 for a, b in zip(found, near)]) > 0.985
        strangers.append(np.mean([len(np.intersect1d(a, b)) > 0 for a, b in zip(found, found[1:])]))
    assert strangers[0] > 3 * strangers[1] and strangers[1] > 3 * strangers[2]


def test_languages_and_mixed_spans(spark, none, small_dir):
    given = spark.read.parquet(f"{small_dir}/documents.parquet")
    held_out = "crc32(cast(cast(doc_id as string) as binary)) % 5 = 0"
    model = language.train_language_model(given.filter(f"not {held_out}"))
    found = language.identify_languages(given.filter(held_out), model).join(given, "doc_id")
    assert found.filter("lang = lang_pred").count() >= 0.97 * found.count()
    texts = {r.lang: r.text for r in given.filter("lang in ('de', 'fr') and length(text) > 400").collect()}
    odd = [(1, texts["de"][:300] + " " + texts["fr"][:300]), (2, None), (3, "123 !!"), (4, "× €"), (5, "")]
    rows = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert {"de", "fr"} <= {s.lang for s in rows[1].spans} and 0.3 < rows[1].score < 0.8
    assert all(rows[i].lang_pred == "und" and rows[i].score == 0 for i in (2, 3, 4, 5))
    assert language.identify_languages(spark.createDataFrame(odd, "doc_id long, text string"), language.train_language_model(none)).filter("lang_pred = 'und'").count() == 5


def test_two_languages_beat_one_that_is_second_in_both_halves():
    model = language.LanguageModel(["a", "b", "c"], np.ones((3, (1 << 16) + 8)))
    halves = np.repeat([[0.0, -30.0, -12.0], [-30.0, 0.0, -12.0]], 5, axis=0) / 5
    assert model._path(halves).tolist() == [0] * 5 + [1] * 5


def test_text_scores(spark, docs, none, small_dir):
    given = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    counts = Counter()
    for r in given.collect():
        counts.update([*r.text.encode().lower().split(), None])
    total = sum(counts.values())
    rows = language_model.score_texts(docs, given).collect()
    for r in rows:
        words = [*(TEXTS[(r.doc_id - 10) // 3] or "").encode().lower().split(), None]
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(base) and np.isfinite(r.score) and r.score < 0
    own = language_model.score_texts(given, given).agg(F.sum("score"), F.sum("base_score")).first()
    assert own[0] > own[1]
    assert language_model.score_texts(docs, none).filter("score < 0").count() == len(TEXTS)


def test_rows_of_one_id_look_their_rare_words_up_alone(spark, monkeypatch):
    monkeypatch.setattr(language_model, "HEAD_WORDS", 2)
    frame = spark.createDataFrame([(1, "a b rare"), (1, "a b rare"), (2, "a b a b new")], "doc_id long, text string")
    found = language_model.score_texts(frame, frame.filter("doc_id = 1")).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known) for r in found) == [(1, 4, 4), (1, 4, 4), (2, 6, 5)]


def test_word_probabilities_add_up_to_one(spark):
    counts = spark.createDataFrame([(k * 7919, 1 + 5000 // k) for k in range(1, 3001)], "word long, n long")
    vocabulary = language_model._vocabulary(counts, 10)
    assert len(vocabulary.classes) == 3002 and vocabulary.classes[-1] < language_model.CLASSES
    model, every = language_model._start(vocabulary), np.arange(3002)
    model.word[:, :-1] = np.random.default_rng(0).standard_normal((3002, language_model.DIMENSIONS))
    logs = model.log_probabilities(vocabulary, every, np.full(3002, 3), np.full(3002, 5))
    assert np.exp(logs).sum() == pytest.approx(1, abs=1e-4)


def test_rare_words_are_predicted_from_the_words_before_them(spark):
    # Made-up texts: every word but the first of a pair is certain, and all pairs are equally frequent.
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(f"a{k} b{k}" for k in rng.integers(1000, size=400))) for i in range(1000)]
    given = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    pairs = spark.createDataFrame([(k, f"a{k} b{k}") for k in range(900, 1000)] + [(k, f"a{k - 1000} b{1999 - k}") for k in range(1900, 2000)], "doc_id long, text string")
    scores = language_model.score_texts(pairs, given).groupBy(F.col("doc_id") < 1000).agg(F.avg("score")).collect()
    right, wrong = (next(r[1] for r in scores if r[0] is k) for k in (True, False))
    assert right > wrong + 0.1


def test_arc_files_become_warc_files(spark, tmp_path):
    def record(url, number, body, version):
        block = b"HTTP/1.0 200 OK\r\nX-Record-Number: %d\r\nContent-Length: %d\r\n\r\n" % (number, len(body)) + body
        more = b"200 - - 0 f.arc " if version == 2 else b""
        return url + b" 192.0.2.7 20010203040506 text/html " + more + str(len(block)).encode() + b"\n" + block + b"\n"

    bodies = {1: b"same", 2: b"same", 3: b"", 4: b"a\r\n\r\nb\n\n", 5: b"same"}
    (tmp_path / "arc").mkdir()
    for version, numbers in ((1, (1, 2, 3)), (2, (4, 5))):
        about = b"%d 0 x\nfields\n" % version
        data = b"filedesc://f.arc 0.0.0.0 20010203040506 text/plain %d\n" % len(about) + about + b"\n"
        data += b"".join(record(b"http://example.com/a b", n, bodies[n], version) for n in numbers)
        (tmp_path / "arc" / str(version)).write_bytes(data)
    archives.convert_arc_files(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    rows = archives.read_warc_files(spark, str(tmp_path / "warc")).collect()
    names = {r.number: r.record_id for r in rows}
    assert sum(r.record_type == "warcinfo" for r in rows) == 2
    for r in (r for r in rows if r.number):
        body = bodies[r.number]
        assert r.url == "http://example.com/a b" and r.payload_bytes == len(body)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert (r.record_type, r.refers_to_record) == (("revisit", names[5]) if r.number in (1, 2) else ("response", None))


def test_broken_arc_header_lines_lose_no_other_record():
    def record(url, content, length=None):
        return f"{url} 192.0.2.1 20010203040506 text/html {length or len(content)}\n{content}\n"

    data = record("http://a/", "one") + record("http://b/\nc\nd", "two") + "http://no fields\nlost text\n\n"
    data += record("http://c/", "three", "x3") + record("http://d/", "four") + record("http://e/", "cut off", 90)
    found = [(header["url"], content) for header, content in archives.arc_records(data.encode())]
    assert found == [(b"http://a/", b"one"), (b"http://b/\nc\nd", b"two"), (b"http://d/", b"four"), (b"http://e/", b"cut off\n")]


def test_pipeline_keeps_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    items = [" ".join(re.findall(r"\w+", r.text.lower())) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()]
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, small_dir).cache()
        assert kept.columns == docs.columns
    left = {r.doc_id: " ".join(re.findall(r"\w+", r.text.lower())) for r in kept.collect()}
    assert len(left) > 0.7 * docs.count()
    assert not any(item in text for item in items for text in left.values())
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, small_dir)
    assert packed.select("doc_id").distinct().count() == len(left)
