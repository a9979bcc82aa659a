"""Language identification: known words first, character n-grams for the rest.

A word that the model knows is scored by its log frequency in every language. An unseen word falls
back to its character n-grams: the longest length of which any n-gram is known decides.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welltide.llm.batches import small_batches, texts

WORDS = re.compile(r"[^\W\d_]+")
LONGEST = 5
CACHED_WORDS = 400_000
UNDETERMINED = "und"


def letter_words(text: str) -> list[str]:
    """Lower-case runs of letters. The pattern also takes signs such as ² and ½ for parts of words; they
    are rare, so only then the words are cut at them."""
    found = WORDS.findall(text.lower())
    if all(map(str.isalpha, found)):
        return found
    return "".join(c if c.isalpha() else " " for c in " ".join(found)).split()


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word with its two ends marked."""
    marked = f"<{word}>"
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


def log_shares(counts: np.ndarray) -> np.ndarray:
    """Log of the smoothed share that each row has in each column."""
    smoothed = counts + 0.5
    return np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32)


class LanguageModel:
    """Log frequencies by language of words, and of the n-grams of those words among all of the
    same length."""

    def __init__(self, languages: list[str], words: list[str], counts: np.ndarray):
        self.languages = languages
        self.words, self.word_logs = {w: i for i, w in enumerate(words)}, log_shares(counts)
        self.grams, logs = {}, []
        for n in range(1, LONGEST + 1):
            first, rows, sizes = len(self.grams), array("i"), []
            for w in words:
                found = grams(w, n)
                rows.extend(self.grams.setdefault(g, len(self.grams)) for g in found)
                sizes.append(len(found))
            rows = np.array(rows, np.int64) - first
            table = np.zeros((len(self.grams) - first, len(languages)))
            for i in range(len(languages)):
                table[:, i] = np.bincount(rows, np.repeat(counts[:, i], sizes), len(table))
            logs.append(log_shares(table))
        self.gram_logs = np.concatenate(logs)

    def score_unseen(self, words: list[str]) -> np.ndarray:
        """Scores by language of words that the model doesn't know: the mean of their longest known
        n-grams. The mark of a word's start is an n-gram that every model knows."""
        rows, sizes, look_up = [], [], self.grams.get
        for word in words:
            for n in range(LONGEST, 0, -1):
                if found := [r for g in grams(word, n) if (r := look_up(g)) is not None]:
                    break
            rows += found
            sizes.append(len(found))
        starts = np.cumsum([0, *sizes[:-1]])
        return np.add.reduceat(self.gram_logs[rows], starts) / np.array(sizes, np.float32)[:, None]


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          docs_per_language: int = 500) -> LanguageModel:
    """Fit a model on rows with a text and a language.

    A classifier needs few rows, so about ``docs_per_language`` of every language are read, chosen by
    a hash of ``key``; a rarer language keeps all its rows. This also limits the size of the model,
    which every task receives with all its words.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    totals = [(r[0], r.n) for r in rows.groupBy(F.col(lang).cast("string")).agg(F.count("*").alias("n")).collect()]
    buckets, chosen = 1 << 20, rows
    if totals:
        shares = F.create_map(*[F.lit(x) for name, n in totals for x in (name, int(buckets * min(1.0, docs_per_language / n)))])
        chosen = rows.where(F.pmod(F.xxhash64(key), F.lit(buckets)) < F.element_at(shares, F.col(lang).cast("string")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in small_batches(batches):
            for language, t in zip(batch.column("lang").to_pylist(), texts(batch, "text")):
                found.update((language, w) for w in letter_words(t))
        languages, words = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(languages, pa.string()), pa.array(words, pa.string()), pa.array(found.values(), pa.int64())],
            ["lang", "word", "n"])

    counts = (chosen.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
              .mapInArrow(count, "lang string, word string, n long")
              .groupBy("word", "lang").agg(F.sum("n").alias("n"))
              .toArrow())
    word, language = (counts.column(c).combine_chunks().dictionary_encode() for c in ("word", "lang"))
    languages = sorted(language.dictionary.to_pylist())
    column = np.array([languages.index(x) for x in language.dictionary.to_pylist()], int)
    table = np.zeros((len(word.dictionary), len(languages)))
    table[word.indices.to_numpy(), column[language.indices.to_numpy()]] = counts.column("n").to_numpy()
    return LanguageModel(languages, word.dictionary.to_pylist(), table)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score`` (0 to 1), the share of the best language.

    A text that is null or has no letter gets ``und`` and 0. Columns with these names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    inner = [f"c{i}" for i in range(len(kept))]
    read = inner[kept.index(text)] if text in kept else "text"  # a text goes to Python only once
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        row_of, width = dict(fitted.words), len(fitted.languages)
        table = np.zeros((len(row_of) + CACHED_WORDS, width), np.float32)  # takes memory as it fills
        table[:len(row_of)] = fitted.word_logs
        for batch in small_batches(batches):
            names, scores = [], []
            found = [letter_words(t) if width else [] for t in texts(batch, read)]
            unseen = list(set().union(*found).difference(row_of))
            if len(row_of) + len(unseen) > len(table):
                row_of = dict(fitted.words)
                unseen = list(set().union(*found).difference(row_of))
                table = np.resize(table, (max(len(table), len(row_of) + len(unseen)), width))
            if unseen:
                table[len(row_of):len(row_of) + len(unseen)] = fitted.score_unseen(unseen)
                row_of.update(zip(unseen, range(len(row_of), len(row_of) + len(unseen))))
            for words in found:
                if not words:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                total = table[np.fromiter(map(row_of.__getitem__, words), np.int64, len(words))].sum(0, dtype=np.float64)
                names.append(fitted.languages[best := int(total.argmax())])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in inner), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*inner, "lang_pred", "score"])

    source = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(kept, inner)],
                         *[F.col(f"`{text}`").alias("text")] * (read == "text"))
    fields = ", ".join(f"{n} {docs.schema[c].dataType.simpleString()}" for n, c in zip(inner, kept))
    return (source.mapInArrow(predict, f"{fields}, lang_pred string, score double")
            .select(*[F.col(n).alias(c) for n, c in zip(inner, kept)], "lang_pred", "score"))
