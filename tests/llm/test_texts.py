"""Operators on texts, against the tokenizer libraries or brute force over small rows."""

import base64
import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from welltide.llm import (benchmark_matches, katz, language, pieces, repeated_passages, similar_documents,
                          token_counts, token_files, warc)
from welltide.llm.wavelet import WaveletMatrix

SCHEMA = "doc_id bigint, text string, n_tokens string"  # the last name clashes with a result
LINE = "the quick brown fox jumps over the lazy dog and then runs far away from all the other animals in the wood"
# Made up for the tests: nulls, blanks, ties, repeated rows, marks, other scripts, one long text.
ROWS = [(3, LINE, "x"), (1, LINE + " again", "x"), (3, LINE, "x"), (2, None, None), (4, "", None), (None, "A  b\n c", "y"),
        (5, "   \n \t ", None), (6, "It's <|endoftext|> 42, ñandú ΑΣ 日本語 ▁x\x00.", "z"), (7, "ha " * 60, "x"),
        (8, " ".join(f"w{i % 977}" for i in range(30000)), "x"), (9, LINE.upper(), "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library(name):
    from tokenizers import Tokenizer
    return lambda t: Tokenizer.from_file(tokenizer(name)).encode(t or "", add_special_tokens=False).ids


def by_text(rows):
    return sorted(rows, key=str)


def test_token_counts_match_the_library_and_fill_the_cache(spark, docs, tmp_path):
    encode, cache = library("byte_bpe_50k.json"), str(tmp_path / "cache")
    want = by_text((i, len((t or "").encode()), len(encode(t))) for i, t, _ in ROWS)
    for _ in range(2):
        found = token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json"), cache)
        assert by_text(map(tuple, found.select("doc_id", "n_bytes", "n_tokens").collect())) == want
        assert spark.read.parquet(cache).count() == len({t or "" for _, t, _ in ROWS})
    assert token_counts.count_tokens(docs.limit(0), tokenizer("piece_bpe_32k.model"), cache).count() == 0


def test_token_shards_round_trip(spark, docs, tmp_path):
    encode, path = library("word_bpe_49k.json"), str(tmp_path / "shards")
    token_files.write_token_shards(docs, tokenizer("word_bpe_49k.json"), path, end_id=1, shard_tokens=100)
    found = token_files.read_documents(spark, path).collect()
    assert by_text((r.doc_id, r.value) for r in found) == by_text((i, encode(t) + [1]) for i, t, _ in ROWS)
    ordered = sorted(found, key=lambda r: r.start)
    assert [r.start for r in ordered] == np.cumsum([0, *(r.n_tokens for r in ordered[:-1])]).tolist()
    ids = [-1 if r.doc_id is None else r.doc_id for r in ordered]
    assert ids == sorted(ids)
    places = token_files.token_occurrences(spark, path, 1).collect()
    assert by_text((r.doc_id, r.position) for r in places) == by_text((i, len(encode(t))) for i, t, _ in ROWS)
    crc = token_files.scan_documents(spark, path, lambda x: zlib.crc32(x.tobytes()), "bigint")
    assert crc.count() == len(ROWS)


def test_words_of_a_column_are_encoded_together():
    encode, texts = library("word_bpe_49k.json"), [t for _, t, _ in ROWS] + [" a, b.\x0b(C) d',", "it's. É! x<|y, z", "end."]
    encoder = token_files.WordEncoder(tokenizer("word_bpe_49k.json"))
    for _ in range(2):  # the second time from the cache
        found = encoder.encode(pa.array(texts, pa.string()))
        assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in found] == [encode(t) for t in texts]


def test_wavelet_matrix_answers_like_the_plain_sequence():
    ids = np.random.default_rng(1).integers(0, 40, 1500).astype(np.uint16)
    for n in (0, 1, 511, 512, 513, 1500):
        m = WaveletMatrix.from_bytes(WaveletMatrix.build(ids[:n], 6).to_bytes())
        assert (m.ids() == ids[:n]).all() and (m.access(np.arange(n)) == ids[:n]).all()
        for token in (0, 7, 39, 63, 64):
            assert m.positions(token).tolist() == np.flatnonzero(ids[:n] == token).tolist()
            assert m.count(token) == (ids[:n] == token).sum()
            assert m.count(token, n // 2) == (ids[:n // 2] == token).sum()


def test_pieces_match_the_library(docs):
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    found = pieces.encode_pieces(docs, tokenizer("piece_bpe_32k.model")).collect()
    want = [(i, model.encode(t or "") + [model.eos_id()], model.decode(model.encode(t or "")), n) for i, t, n in ROWS]
    assert by_text((r.doc_id, r.ids, r.decoded, r.n_tokens) for r in found) == by_text(want)


def test_archives_round_trip_and_store_equal_payloads_once(spark, tmp_path):
    pages = [(1, "http://a/ b\r\n", "same"), (2, None, "same"), (3, "http://c", None), (4, "http://d", ""), (5, "http://e", "é" * 70000)]
    path = str(tmp_path / "warc")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, frame_bytes=1000)
    found = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    kinds = {i: (r.record_type, r.refers_to) for i, r in found.items()}
    assert kinds == {1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}
    for i, _, html in pages:
        data = (html or "").encode()
        assert found[i].payload_bytes == len(data)
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert [bytes(r.payload) for r in warc.find_records(spark, path, [5]).collect()] == [("é" * 70000).encode()]


def test_repeated_passages_match_brute_force(docs):
    width, first, want = 10, {}, []
    order = lambda i: 1 << 62 if i is None else i
    for i, t, _ in ROWS:
        w = (t or "").encode().split()
        for a in range(len(w) - width + 1):
            k = tuple(w[a:a + width])
            first[k] = min(first.get(k, (1 << 63, 0)), (order(i), a))
    for i, t, _ in ROWS:
        w = (t or "").encode().split()
        keep = [True] * len(w)
        for a in range(len(w) - width + 1):
            if first[tuple(w[a:a + width])] < (order(i), a):
                keep[a:a + width] = [False] * width
        out = [x for x, k in zip(w, keep) if k]
        want.append((i, len(w), len(w) - len(out), b" ".join(out).decode()))
    found = repeated_passages.remove_repeats(docs, width)
    assert by_text(map(tuple, found.select("doc_id", "n_words", "n_removed", "kept_text").collect())) == by_text(want)


def test_similar_groups_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, t) for i, t, _ in ROWS if i != 3] + [(3, LINE)]
    for family in range(6):  # originals with altered copies at and around the threshold
        words = [f"f{family}w{k}" for k in range(int(rng.integers(12, 90)))]
        for copy in range(8):
            own = list(words)
            for at in rng.integers(0, len(own), copy // 2):
                own[at] = "altered"
            rows.append((100 + 10 * family + copy, " ".join(own)))
    shingles = []
    for _, t in rows:
        w = (t or "").encode().lower().split()
        shingles.append({tuple(w[a:a + 5]) for a in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            x, y = shingles[a], shingles[b]
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                root = [root[b] if r == root[a] else r for r in root]
    least = {}
    for (i, _), r in zip(rows, root):
        least[r] = min(least.get(r, 1 << 62), 1 << 62 if i is None else i)
    want = [(i, len(s), None if least[r] == 1 << 62 else least[r]) for (i, _), s, r in zip(rows, shingles, root)]
    found = similar_documents.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert by_text(map(tuple, found.collect())) == by_text(want)


def test_language_by_words_and_then_by_letters(spark):
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("the house and the garden", "en"), ("das haus und der garten", "de")] * 20)]
    model = language.train(spark.createDataFrame([*rows, (99, None, "en"), (98, "x", None)], "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "the garden"), (2, "der unden"), (3, None), (4, "12 ..."), (5, "THE")], "doc_id long, text string")
    found = {r.doc_id: r for r in language.identify(asked, model).collect()}
    assert [found[i].lang_pred for i in range(1, 6)] == ["en", "de", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_benchmark_items_are_found_with_edits(spark):
    item = "a train leaves the station at noon and another one follows an hour later on the same track"
    texts = [(1, f"Before. {item.upper()}! After"), (2, "x " * 50 + item.replace("noon", "nooon").replace("hour", "hou")),
             (3, item[:40]), (4, None), (5, "nothing of the kind")]
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    for block in (40, 10_000):
        found = benchmark_matches.find_passages(spark.createDataFrame(texts, "doc_id long, text string"), items, block_chars=block)
        assert sorted((r.doc_id, r.item_id, r.distance) for r in found.collect()) == [(1, 7, 0), (2, 7, 2)]


def test_language_model_counts_and_sums_to_one(spark, docs):
    from pyspark.sql import functions as F
    found = katz.score_texts(docs, F.col("doc_id") != 9).collect()
    tokens = lambda t: (t or "").encode().lower().split() + [None]
    seen = [x for i, t, _ in ROWS if i not in (9, None) for x in tokens(t)]
    total, distinct = len(seen), len(set(seen))
    base = lambda t: sum(np.log10((seen.count(w) + 1) / (total + distinct + 1)) for w in tokens(t))
    short = [(i, t) for i, t, _ in ROWS if i != 8]
    got = sorted(round(r.base_score, 6) for r in found if r.doc_id != 8)
    assert got == sorted(round(float(base(t)), 6) for _, t in short)
    assert {r.train_tokens for r in found} == {total}
    model, words, pairs, _ = katz.train(docs.select("text", (F.col("doc_id") != 9).alias("train")).fillna(False), 8)
    size, after = len(model.words) + 1, {}
    for r in pairs.collect():
        after.setdefault(r.key // size, {})[r.key % size] = r.n
    alone = np.append(10 ** model.word(model.counts[:-1]), model.unseen)
    assert alone.sum() == pytest.approx(1)
    for a, seen_after in after.items():
        p = alone * 10 ** model.backoff[a]
        for b, n in seen_after.items():
            p[b] *= 10 ** model.pair_gain(np.array([a * size + b]), np.array([n]))[0]
        assert p.sum() == pytest.approx(1)


@pytest.mark.parametrize("vocabulary", [300_000, 3, 0])
def test_language_model_uses_every_pair_whatever_a_task_holds(spark, monkeypatch, vocabulary):
    from pyspark.sql import functions as F
    monkeypatch.setattr(katz, "VOCABULARY", vocabulary)
    monkeypatch.setattr(katz, "FREQUENT_PAIRS", vocabulary)
    train, held = ["a b c a b", "a c once more", "b a b", "", "c b a d"], ["a c once", "once a unseen more", "unseen b", "d a b"]
    runs = [[None, *t.split(), ""] for t in train]
    words = Counter(w for r in runs for w in r[1:])
    pairs = Counter(p for r in runs for p in zip(r, r[1:]))
    contexts, total = Counter(w for r in runs for w in r[:-1]), sum(words.values())
    kept = lambda counts, n: n * (katz.discounts(Counter(counts.values()))[n] if n <= katz.TOP_DISCOUNTED else 1)
    unseen = 1 - sum(kept(words, n) for n in words.values()) / (total + 1)
    alone = lambda w: kept(words, words[w]) / (total + 1) if w in words else unseen

    def after(a, b):
        if (a, b) in pairs:
            return kept(pairs, pairs[a, b]) / (contexts[a] + 1)
        seen = [(w, n) for (x, w), n in pairs.items() if x == a]
        return alone(b) * (1 - sum(kept(pairs, n) for _, n in seen) / (contexts[a] + 1)) / (1 - sum(alone(w) for w, _ in seen))

    docs = spark.createDataFrame(list(enumerate(train + held)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in katz.score_texts(docs, F.col("doc_id") < len(train)).collect()}
    for i, t in enumerate(train + held):
        assert found[i] == pytest.approx(sum(np.log10(after(*p)) for p in zip([None, *t.split()], [*t.split(), ""])))
