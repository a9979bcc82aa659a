"""Rows that a limit could lose: rare languages, short benchmark items, similar texts of unlike length."""

import random

import pytest

from welltide.llm import benchmark_matches, language, similar_documents, token_counts
from tests.llm.test_texts import tokenizer


def words(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]


@pytest.mark.parametrize("percent", [70, 75, 90])
def test_similar_texts_of_unlike_length_link(spark, percent):
    texts = [words(k, n)[:int(n * share)] for k in range(12) for n in (40 + 37 * k,) for share in (1, 0.93, 0.86, 0.78, 0.72)]
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = similar_documents.similar_groups(docs, percent=percent)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(root))


def test_texts_are_compared_in_small_batches(spark, monkeypatch):
    setting, rows = "spark.sql.execution.arrow.maxRecordsPerBatch", {}
    usual, write = spark.conf.get(setting), similar_documents.materialize

    def watched(table, name):
        rows[name] = int(spark.conf.get(setting))
        return write(table, name)

    monkeypatch.setattr(similar_documents, "materialize", watched)
    docs = spark.createDataFrame([(i, " ".join(words(1, 60)[i:])) for i in range(3)], "doc_id long, text string")
    assert {r.component_id for r in similar_documents.similar_groups(docs).collect()} == {0}
    assert max(rows[name] for name in ("set-profiles", "shared-blocks", "shingle-sets")) <= 1000
    assert spark.conf.get(setting) == usual


def test_similarity_that_blocks_cannot_serve_is_rejected(spark):
    with pytest.raises(ValueError):
        similar_documents.similar_groups(spark.createDataFrame([(1, "a")], "doc_id long, text string"), percent=50)


def test_short_items_are_found_as_whole_words(spark):
    items = spark.createDataFrame([(1, "What is 7 x 8?"), (2, "ox"), (3, " ... "), (4, None)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "So: what is 7 X 8"), (2, "what is 7 x 88"), (3, "An ox."), (4, "boxes"), (5, "ox"), (6, "")], "doc_id long, text string")
    found = benchmark_matches.find_passages(docs, items)
    assert sorted((r.doc_id, r.item_id, r.distance, r.match_end, r.item_chars) for r in found.collect()) == [
        (1, 1, 0, 16, 13), (3, 2, 0, 5, 2), (5, 2, 0, 2, 2)]


def test_items_match_like_a_comparison_with_every_part(spark):
    rng = random.Random(3)
    items = [(i, "".join(rng.choice("abcd ") for _ in range(rng.randrange(34, 60)))) for i in range(12)]
    docs = []
    for i in range(60):
        part = list(rng.choice(items)[1])
        for _ in range(rng.randrange(5)):
            part[rng.randrange(len(part))] = rng.choice(["", "a", "bd"])
        docs.append((i, "".join(rng.choice("abcd ") for _ in range(40)) + "".join(part) + " cab"))

    def distance(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            last, row[0] = row[0], i
            for j, b in enumerate(text, 1):
                last, row[j] = row[j], min(last + (a != b), row[j] + 1, row[j - 1] + 1)
        return min(row)

    plain = benchmark_matches.plain
    want = {(d, i, n) for d, t in docs for i, x in items if (n := distance(plain(x), plain(t))) <= int(0.06 * len(plain(x)))}
    found = benchmark_matches.find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                            spark.createDataFrame(items, "item_id long, text string"), min_chars=20)
    assert len(want) > 15 and {(r.doc_id, r.item_id, r.distance) for r in found.collect()} == want


def test_a_rare_language_is_learned_whole(spark):
    rows = [(i, " ".join(words(i, 30)), "aa") for i in range(300)] + [(1000, "uncommon saying", "bb")]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), docs_per_language=50)
    asked = spark.createDataFrame([(1, "saying"), (2, "½ ² ⅷ"), (3, None)], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify(asked, model).collect()} == {1: "bb", 2: "und", 3: "und"}


def test_token_counts_accept_a_column_named_digest(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one two", "x")], "doc_id long, text string, digest string")
    found = token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json"), str(tmp_path / "cache")).first()
    assert found.asDict() == {"doc_id": 1, "digest": "x", "n_bytes": 7, "n_tokens": 2}


def test_sets_go_to_their_partners_once(spark, monkeypatch):
    written, write = [], similar_documents.materialize
    monkeypatch.setattr(similar_documents, "materialize", lambda df, name: written.append(name) or write(df, name))
    words = [f"w{n}" for n in range(60)]  # made-up texts: the second differs from the first in its last word
    rows = [(1, " ".join(words)), (2, " ".join([*words[:-1], "other"])), (3, "a text like no other one here")]
    found = similar_documents.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {1: 1, 2: 1, 3: 3}
    assert written.count("similar-sets") == 2  # once for the best partners, once for what is left
