"""Katz backoff language model: trained on a corpus and applied to the texts of the same table.

A word after a word it was seen with gets its discounted share of that context; any other word gets
the context's backoff weight times its share of the whole corpus. The discounts are Good-Turing's,
and the backoff weights make the probabilities of every context sum to exactly one.

Every word and every pair counts, however rare. Counts are tables partitioned by key. To score texts,
the most frequent words and pairs are looked up in the task itself, all others are sent to the
partition that holds them, which answers with one sum per text. ``VOCABULARY`` and
``FREQUENT_PAIRS`` bound what a task holds and don't change the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welltide.llm.batches import batch_of, pack, raw_texts, small_batches, unpack
from welltide.llm.words import WORD_BASE, hash_words, mix
from welltide.sources.store import discard, materialize

VOCABULARY, FREQUENT_PAIRS = 300_000, 500_000
TOP_DISCOUNTED = 5  # counts above this are taken as they are
BLOCK_TOKENS, BUCKET_BYTES = 2_000_000, 16 << 20
END = np.uint64(0x454E44)  # stands for the end of a text
START = np.uint64(0x5354415254)  # stands before the first word of a text
PACKED = "bucket bigint, data binary"
SUMS = "doc bigint, n_tokens bigint, n_known bigint, base_score double, score double"
SUM_NAMES = ["doc", "n_tokens", "n_known", "base_score", "score"]
SUM_KINDS = [pa.int64()] * 3 + [pa.float64()] * 2


def discounts(times: dict[int, int]) -> np.ndarray:
    """Share that counts 0 to ``TOP_DISCOUNTED`` keep, by Good-Turing with Katz's correction.

    ``times`` has the number of entries for each count. Tables too small or too uneven for the
    estimate keep ``1 - 1 / (count + 1)`` instead.
    """
    k, keep = TOP_DISCOUNTED, np.ones(TOP_DISCOUNTED + 1)
    n = [times.get(r, 0) for r in range(k + 2)]
    common = (k + 1) * n[k + 1] / n[1] if n[1] else 1.0
    for r in range(1, k + 1):
        estimate = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if n[r] and common < 1 else 0.0
        keep[r] = estimate if 0 < estimate < 1 else 1 - 1 / (r + 1)
    return keep


def discounted(count: Column, keep: np.ndarray) -> Column:
    """A count column after discounting."""
    factors = F.array(*[F.lit(float(x)) for x in keep])
    return count * F.when(count <= TOP_DISCOUNTED, F.get(factors, count.cast("int"))).otherwise(1.0)


@dataclass
class Model:
    """What every task needs to score texts; its size is bounded by the vocabulary."""

    tokens: int  # training tokens
    distinct: int
    keep: np.ndarray  # discounts of word counts
    keep_pair: np.ndarray
    unseen: float  # probability of a word that was not seen in training
    words: np.ndarray  # hashes of the vocabulary, ascending
    counts: np.ndarray  # of the vocabulary, then of the start of a text
    backoff: np.ndarray  # log10 of the weight of each context
    pairs: np.ndarray  # frequent pairs, ascending
    pair_counts: np.ndarray

    def kept(self, n: np.ndarray, keep: np.ndarray) -> np.ndarray:
        return n * np.where(n <= TOP_DISCOUNTED, keep[np.minimum(n, TOP_DISCOUNTED)], 1.0)

    def word(self, n: np.ndarray) -> np.ndarray:
        """Log10 probability of a word by its count, without context."""
        return np.log10(np.where(n > 0, self.kept(n, self.keep) / (self.tokens + 1), self.unseen))

    def base(self, n: np.ndarray) -> np.ndarray:
        return np.log10((n + 1) / (self.tokens + self.distinct + 1))

    def pair_gain(self, pair: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Log10 probability of a pair's second word after the first, less what backing off gives."""
        a, b = pair // (len(self.words) + 1), pair % (len(self.words) + 1)
        return np.log10(self.kept(n, self.keep_pair) / (self.counts[a] + 1)) - self.backoff[a] - self.word(self.counts[b])


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places of keys in an ascending table, -1 where missing."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def _tokens(raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and the tokens of each text."""
    words, counts = hash_words([t.lower() for t in raw])
    return np.insert(words, np.cumsum(counts), END), counts + 1


def _pairs(words: np.ndarray, counts: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token its place in the vocabulary, that of the word before it, and their pair; -1
    where there is none."""
    here = _find(vocabulary, words)
    before = np.append(len(vocabulary), here[:-1])
    before[(np.cumsum(counts) - counts)] = len(vocabulary)
    return here, before, np.where((here >= 0) & (before >= 0), before * (len(vocabulary) + 1) + here, -1)


def _scarce(words: np.ndarray, counts: np.ndarray, here: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens that are outside the vocabulary or come after such a word: their places, the hashes of
    the words before them, and their own."""
    first = np.append(START, words[:-1])
    first[np.cumsum(counts) - counts] = START
    at = np.flatnonzero((here < 0) | (before < 0))
    return at, first[at], words[at]


def _pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a * np.uint64(WORD_BASE) + b)


def _by_bucket(bucket: np.ndarray, columns: list[np.ndarray], *shared: np.ndarray) -> pa.RecordBatch:
    """Columns dealt out by bucket; the first is ascending within each and sent as differences."""
    order = np.lexsort((columns[0], bucket))
    bucket, columns = bucket[order], [c[order] for c in columns]
    bounds = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = np.append(bounds[1:], len(bucket))
    data = []
    for a, b in zip(bounds, ends):
        steps = np.diff(columns[0][a:b].astype(np.uint64), prepend=np.uint64(0))
        planes = np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T)
        data.append(pack((planes, *(c[a:b] for c in columns[1:]), *shared)))
    return batch_of(["bucket", "data"], [pa.int64(), pa.binary()], [bucket[bounds], data])


def _open(data: bytes) -> list[np.ndarray]:
    planes, *rest = unpack(data)
    return [np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64), *rest]


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(keys.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def _totals(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a bucket with their summed counts."""
    keys, counts = (np.concatenate(x) for x in zip(*map(_open, table.column("data").to_pylist())))
    order = np.argsort(keys)
    starts = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
    return keys[order][starts], np.add.reduceat(counts[order].astype(np.int64), starts)


def _count(docs: DataFrame, buckets: int, keys_of) -> DataFrame:
    """Counts of keys, summed in blocks before they are exchanged; one row per bucket and block."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in small_batches(batches):
            found.append(keys_of(*_tokens(raw_texts(batch, "text"))))
            size += len(found[-1])
            if size >= BLOCK_TOKENS:
                keys, counts = np.unique(np.concatenate(found), return_counts=True)
                yield _by_bucket(_bucket(keys, buckets), [keys, counts.astype(np.int32)])
                found, size = [], 0
        if size:
            keys, counts = np.unique(np.concatenate(found), return_counts=True)
            yield _by_bucket(_bucket(keys, buckets), [keys, counts.astype(np.int32)])

    return docs.where("train").select("text").mapInArrow(emit, PACKED).groupBy("bucket")


def _cutoff(times: dict[int, int], most: int) -> int:
    """The lowest count at or above which there are no more than ``most`` entries."""
    total = 0
    for n in sorted(times, reverse=True):
        total += times[n]
        if total > most:
            return n + 1
    return 1


def _times(table: DataFrame) -> dict[int, int]:
    """Number of entries for each count up to 10,000; higher counts share that entry."""
    rows = table.groupBy(F.least("n", F.lit(10_000)).alias("n")).agg(F.count("*").alias("times")).collect()
    return {r.n: r.times for r in rows}


def train(docs: DataFrame, buckets: int) -> tuple[Model, DataFrame, DataFrame, DataFrame]:
    """The model of the rows with ``train``, the counts of all words and of all pairs within the
    vocabulary (``bucket``, ``key``, ``n``), and what the other pairs and contexts add to a score, in
    packed blocks."""

    def total_rows(table: pa.Table) -> pa.Table:
        keys, counts = _totals(table)
        return pa.table({"bucket": pa.array([table.column("bucket")[0].as_py()] * len(keys), pa.int64()),
                         "key": keys.view(np.int64), "n": counts})

    words = materialize(_count(docs, buckets, lambda w, _: w).applyInArrow(total_rows, "bucket bigint, key bigint, n bigint"), "word-counts")
    totals, times = words.agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).first(), _times(words)
    tokens, keep = totals.n or 0, discounts(times)
    least = _cutoff(times, VOCABULARY)
    top = words.where(F.col("n") >= least).select("key", "n").toArrow()
    order = np.argsort(hashes := top.column("key").to_numpy().view(np.uint64))
    vocabulary, counts = hashes[order], top.column("n").to_numpy()[order]
    word_counts, size = np.append(counts, docs.where("train").count()), len(vocabulary) + 1
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, word_counts))

    def pairs_of(found: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        pair = _pairs(found, sizes, shared.value[0])[2]
        return pair[pair >= 0].astype(np.uint64)

    pairs = materialize(_count(docs, buckets, pairs_of).applyInArrow(total_rows, "bucket bigint, key bigint, n bigint"), "pair-counts")
    scarce = _scarce_pairs(docs, words.where(F.col("n") < least), shared)
    pair_times, scarce_times = _times(pairs), _times(scarce)
    keep_pair = discounts({n: pair_times.get(n, 0) + scarce_times.get(n, 0) for n in {*pair_times, *scarce_times}})
    known = 1 - _kept_mass(words, keep, tokens)
    model = Model(tokens, totals.distinct, keep, keep_pair, known, vocabulary, word_counts, np.zeros(size), np.zeros(0, np.int64), np.zeros(0, np.int64))

    def weigh(batches: Iterator[pa.RecordBatch], light=docs.sparkSession.sparkContext.broadcast(model)) -> Iterator[pa.RecordBatch]:
        m, seen, share = light.value, np.zeros(size), np.zeros(size)
        for batch in batches:
            key, n = (batch.column(c).to_numpy() for c in ("key", "n"))
            seen += np.bincount(key // size, m.kept(n, m.keep_pair), size)
            share += np.bincount(key // size, 10 ** m.word(m.counts[key % size]), size)
        a = np.flatnonzero(seen)
        yield batch_of(["a", "seen", "share"], [pa.int64(), pa.float64(), pa.float64()], [a, seen[a], share[a]])

    contexts = materialize(scarce.groupBy("a", "n_a").agg(
        F.sum("n").alias("total"), F.sum(discounted(F.col("n"), keep_pair)).alias("seen"),
        F.sum(discounted(F.col("n_b"), keep) / (tokens + 1)).alias("share")), "scarce-contexts")
    sums = pairs.select("key", "n").mapInArrow(weigh, "a bigint, seen double, share double").groupBy("a").agg(F.sum("seen").alias("seen"), F.sum("share").alias("share"))
    seen, share = np.zeros(size), np.zeros(size)
    for table, place in ((sums.toArrow(), lambda a: a),
                         (contexts.where("n_a > 0").select("a", "seen", "share").toArrow(), lambda a: _context(vocabulary, a))):
        a = place(table.column("a").to_numpy())
        seen[a] += table.column("seen").to_numpy()
        share[a] += table.column("share").to_numpy()
    model.backoff = np.log10((1 - seen / (word_counts + 1)) / (1 - share))
    often = pairs.where(F.col("n") >= _cutoff(pair_times, FREQUENT_PAIRS)).select("key", "n").toArrow()
    order = np.argsort(keys := often.column("key").to_numpy())
    model.pairs, model.pair_counts = keys[order], often.column("n").to_numpy()[order]
    return model, words, pairs, _scarce_values(scarce, contexts, model, buckets)


def _context(vocabulary: np.ndarray, a: np.ndarray) -> np.ndarray:
    """Places of contexts by their hashes; the start of a text comes after the vocabulary."""
    a = a.view(np.uint64)
    return np.where(a == START, len(vocabulary), _find(vocabulary, a))


def _scarce_pairs(docs: DataFrame, rare: DataFrame, shared) -> DataFrame:
    """Counts ``n`` of the pairs with a word outside the vocabulary: hashes ``a`` and ``b`` of the words,
    ``n_b`` of the second one's count, and in ``n_a`` the first one's, or 0 outside the vocabulary."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, totals = shared.value
        for batch in small_batches(batches):
            found, counts = _tokens(raw_texts(batch, "text"))
            here, before, _ = _pairs(found, counts, vocabulary)
            at, a, b = _scarce(found, counts, here, before)
            n_a, n_b = (np.where(x[at] >= 0, totals[x[at]], 0) for x in (before, here))
            yield batch_of(["a", "b", "n_a", "n_b"], [pa.int64()] * 4, [a.view(np.int64), b.view(np.int64), n_a, n_b])

    found = (docs.where("train").select("text").mapInArrow(emit, "a bigint, b bigint, n_a bigint, n_b bigint")
             .groupBy("a", "b", "n_a", "n_b").agg(F.count("*").alias("n")))
    rare = rare.select(F.col("key").alias("rare"), F.col("n").alias("n_rare"))
    return materialize(found.join(rare, _only_if(F.col("n_b") == 0, "b", "rare"), "left")
                       .select("a", "b", "n", "n_a", F.coalesce("n_rare", "n_b").alias("n_b")), "scarce-pairs")


def _only_if(needed: Column, word: str, key: str) -> Column:
    """Join condition for a word's row where it is ``needed``; other pairs, which may share a very
    frequent word, are spread over all partitions."""
    return (F.when(needed, F.col(word)).otherwise(F.xxhash64("a", "b")) == F.col(key)) & needed


def _scarce_values(scarce: DataFrame, contexts: DataFrame, model: Model, buckets: int) -> DataFrame:
    """Log10 weights of the contexts outside the vocabulary, and gains of the scarce pairs."""
    shared = scarce.sparkSession.sparkContext.broadcast(model)
    weights = contexts.where("n_a = 0").select(
        F.col("a").alias("context"), "total", F.log10((1 - F.col("seen") / (F.col("total") + 1)) / (1 - F.col("share"))).alias("weight"))

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            a, b, n, n_b, total, weight = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("a", "b", "n", "n_b", "total", "weight"))
            weight = np.where(np.isnan(weight), m.backoff[_context(m.words, a)], weight)
            pair = n > 0
            key = np.where(pair, _pair_keys(a.view(np.uint64), b.view(np.uint64)), a.view(np.uint64))
            gain = np.log10(m.kept(np.maximum(n, 1), m.keep_pair) / (total + 1)) - weight - m.word(n_b)
            if len(key):
                yield _by_bucket(2 * buckets + _bucket(key, buckets), [key.astype(np.uint64), np.zeros(len(key), np.int8), np.where(pair, gain, weight)])

    pairs = (scarce.join(weights, _only_if(F.col("n_a") == 0, "a", "context"), "left")
             .select("a", "b", "n", "n_b", F.coalesce("total", "n_a").alias("total"), F.coalesce("weight", F.lit(float("nan"))).alias("weight")))
    alone = weights.select(F.col("context").alias("a"), *[F.lit(0).cast("long").alias(c) for c in ("b", "n", "n_b")], "total", "weight")
    packed = materialize(pairs.unionByName(alone).mapInArrow(values, PACKED), "scarce-values")
    discard(scarce, contexts)
    return packed


def _packed(table: DataFrame, kind: int, buckets: int) -> DataFrame:
    """Counts as packed blocks, for the exchange that brings them to the requests of one ``kind``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket, key, n = (batch.column(c).to_numpy() for c in ("bucket", "key", "n"))
            if len(key):
                yield _by_bucket(kind * buckets + bucket, [key.view(np.uint64), n, np.zeros(len(key), np.int8)])

    return table.select("bucket", "key", "n").mapInArrow(run, PACKED)


def _kept_mass(words: DataFrame, keep: np.ndarray, tokens: int) -> float:
    """Probability that the words seen in training have together; one more token than there are
    leaves something for unseen words in any case."""
    return (words.agg(F.sum(discounted(F.col("n"), keep))).first()[0] or 0.0) / (tokens + 1)


def score_texts(docs: DataFrame, train_on: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``train`` and the scores of every row: ``n_tokens`` (words and one end), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (add-one word model) and ``score``
    (this model), both as log10 probabilities of the text.

    The model learns from the rows for which ``train_on`` holds. Null and empty texts consist of
    the end alone. Repeated rows count each time in training and get the same scores. Without any
    training row, every token is unseen.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"),
                       F.coalesce(train_on, F.lit(False)).alias("train"),
                       F.xxhash64(F.col(f"`{key}`"), F.col(f"`{text}`"), F.coalesce(F.col(f"`{text}`"), F.lit(""))).alias("doc"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(8, size // BUCKET_BYTES)
    model, words, pairs, values = train(rows, buckets)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of texts: their sums over what the model itself holds, and requests for the rest."""
        m, sums, asked, total, n_docs, sent = shared.value, [], [], 0, 0, 0

        def send() -> Iterator[pa.RecordBatch]:
            block = TaskContext.get().partitionId() << 20 | sent
            own = (np.array([block]), *(np.concatenate(x) for x in zip(*sums)))
            yield batch_of(["bucket", "data"], [pa.int64(), pa.binary()], [[3 * buckets + block % buckets], [pack(own)]])
            bucket, found, doc = (np.concatenate(x) for x in zip(*asked))
            if len(found):
                yield _by_bucket(bucket, [found, doc.astype(np.int32)], np.array([block, n_docs]))

        for batch in small_batches(batches):
            found, counts = _tokens(raw_texts(batch, "text"))
            doc = np.repeat(np.arange(len(counts)), counts)
            here, before, pair = _pairs(found, counts, m.words)
            known, at = here >= 0, _find(m.pairs, pair)
            n = m.counts[here]
            score = np.where(known, m.word(n), 0.0) + np.where(before >= 0, m.backoff[before], 0.0)
            if len(m.pairs):
                score += np.where(at >= 0, m.pair_gain(np.maximum(pair, 0), m.pair_counts[at]), 0.0)
            add = lambda x: np.bincount(doc, x, len(counts))
            sums.append((batch.column("doc").to_numpy(), counts, add(known).astype(int), add(np.where(known, m.base(n), 0.0)), add(score)))
            open_ = (pair >= 0) & (at < 0)
            place, a, b = _scarce(found, counts, here, before)
            alone = before[place] < 0  # the weight of the context isn't in the model either
            wanted = [found[~known], pair[open_].astype(np.uint64), np.concatenate([_pair_keys(a, b), a[alone]])]
            asked.append((np.concatenate([kind * buckets + _bucket(keys, buckets) for kind, keys in enumerate(wanted)]),
                          np.concatenate(wanted),
                          np.concatenate([doc[~known], doc[open_], doc[place], doc[place[alone]]]) + n_docs))
            n_docs, total = n_docs + len(counts), total + len(asked[-1][0])
            if total >= BLOCK_TOKENS:
                yield from send()
                sums, asked, total, n_docs, sent = [], [], 0, 0, sent + 1
        if asked:
            yield from send()

    def answer(requests: pa.Table, table: pa.Table) -> pa.Table:
        """Sums over one bucket's entries for the texts of every block that has asked for some."""
        m, out = shared.value, []
        if requests.num_rows:
            bucket = requests.column("bucket")[0].as_py()
            blocks = [_open(data) for data in table.column("data").to_pylist()] or [[np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0)]]
            keys, counts, values_ = (np.concatenate(x) for x in zip(*blocks))
            order = np.argsort(keys)
            keys, counts, values_ = keys[order], counts[order], values_[order]
            for data in requests.column("data").to_pylist():
                if bucket >= 3 * buckets:
                    out.append((int(unpack(data)[0][0]), data))
                    continue
                found, doc, (block, n_docs) = _open(data)
                at = _find(keys, found)
                n = np.where(at >= 0, counts[at], 0) if len(keys) else np.zeros(len(found), int)
                some = np.flatnonzero(np.bincount(doc, minlength=n_docs))
                add = lambda x: np.bincount(doc, x, n_docs)[some]
                if bucket < buckets:
                    part = (add(m.word(n)), add(n > 0).astype(int), add(m.base(n)))
                else:
                    gain = np.zeros(len(found))
                    if bucket < 2 * buckets:
                        gain[n > 0] = m.pair_gain(found[n > 0].astype(np.int64), n[n > 0])
                    else:
                        gain[at >= 0] = values_[at[at >= 0]]
                    part = (add(gain),)
                out.append((int(block), pack((some.astype(np.int32), *part))))
        return pa.Table.from_batches([batch_of(["block", "data"], [pa.int64(), pa.binary()], zip(*out) if out else [[]] * 2)])

    def total_block(table: pa.Table) -> pa.Table:
        """All sums of one block added up, a row per text."""
        own, *parts = sorted((unpack(data) for data in table.column("data").to_pylist()), key=len, reverse=True)
        names, n_tokens, known, base, score = (np.array(x) for x in own[1:])
        for some, gain, *more in parts:
            score[some] += gain
            if more:
                known[some] += more[0]
                base[some] += more[1]
        return pa.Table.from_batches([batch_of(SUM_NAMES, SUM_KINDS, [names, n_tokens, known, base, score])])

    seldom = words.where(F.col("n") < int(model.counts[:-1].min()) if len(model.words) else F.lit(True))
    rare = _packed(seldom, 0, buckets).unionByName(_packed(pairs, 1, buckets)).unionByName(values)
    sums = (rows.select("doc", "text").mapInArrow(ask, PACKED).groupBy("bucket")
            .cogroup(rare.groupBy("bucket")).applyInArrow(answer, "block bigint, data binary")
            .groupBy("block").applyInArrow(total_block, SUMS).dropDuplicates(["doc"]))  # repeated rows have equal sums
    sums = materialize(sums, "text-scores")
    discard(words, pairs, values)
    return (rows.select("key", "train", "doc").join(sums, "doc")
            .select(F.col("key").alias(key), "train", F.col("n_tokens").cast("long").alias("n_tokens"),
                    F.col("n_known").cast("long").alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
                    "base_score", "score"))
