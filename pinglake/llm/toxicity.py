"""A toxicity classifier that doesn't hold group names against a text.

A logistic regression on the words of labelled texts. Names of groups of people
often stand in toxic texts, and a plain classifier would learn to distrust them.
So each training text that names a group is paired with a copy that names
another one instead, and the training penalises the squared difference between
the two scores.

Fitting takes a bounded sample of the labelled texts; every text is scored whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from pinglake.llm.workers import ship_package

#: Group names that may replace each other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("gay", "straight", "lesbian", "bisexual"), ("transgender", "cisgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"), ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"), ("immigrants", "locals"), ("deaf", "blind", "disabled"), ("old", "young"))
SWAPS = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, term in enumerate(group)}
WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class TrainingLimits:
    """Bounds of the sample and the vocabulary, and the weights of the penalties."""
    max_texts: int = 12_000
    min_texts_per_word: int = 5
    max_words: int = 50_000
    ridge: float = 1e-5
    counterfactual: float = 1.0
    steps: int = 300


def words_in(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def swapped(words: set[str]) -> set[str]:
    """The words with every group name replaced by the next one of its kind."""
    return {SWAPS.get(word, word) for word in words}


def features(words: set[str]) -> set[str]:
    """The words, and their first four letters with a star: word families count
    together where a language builds long words."""
    return words | {word[:4] + "*" for word in words}


class Rows:
    """Sets of word numbers as a sparse matrix with a scale for each word."""

    def __init__(self, sets: list[np.ndarray], scale: np.ndarray):
        self.scale, self.width, self.height = scale, len(scale), len(sets)
        self.row = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])
        self.word = np.concatenate([np.empty(0, np.int32), *sets])

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, (weights * self.scale)[self.word], self.height)

    def back(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.word, errors[self.row], self.width) * self.scale


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def correlation(sets: list[np.ndarray], y: np.ndarray, width: int) -> np.ndarray:
    """Absolute correlation of each word's presence with the label."""
    x, n = Rows(sets, np.ones(width)), max(len(y), 1)
    share, both, rate = x.back(np.ones(len(y))) / n, x.back(y) / n, y.sum() / n
    spread = np.sqrt(share * (1 - share) * rate * (1 - rate))
    return np.abs(both - share * rate) / np.maximum(spread, 1e-9)


def fit(texts: list[str], toxic: list[int], limits: TrainingLimits = TrainingLimits()) -> tuple[dict[str, float], float]:
    """Weights of words, and the bias, by gradient descent with Adam's step sizes.
    ``texts`` are the distinct words of each text, separated by spaces.

    Words are scaled by their correlation with the label, so that the many rare
    words that stand in a few toxic texts by chance weigh little.
    """
    counts = Counter()
    for text in texts:
        counts.update(features(words := set(text.split())) | features(swapped(words)))
    common = [w for w, n in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:limits.max_words] if n >= limits.min_texts_per_word]
    del counts
    number = {word: i for i, word in enumerate(common)}
    numbered = lambda words: np.array(sorted(number[w] for w in features(words) if w in number), np.int32)
    y = np.array(toxic, float)
    sets = [numbered(set(text.split())) for text in texts]
    scale = correlation(sets, y, len(common))
    x = Rows(sets, scale)
    named = [words for text in texts if (words := set(text.split())) & SWAPS.keys()]
    original, changed = Rows([numbered(w) for w in named], scale), Rows([numbered(swapped(w)) for w in named], scale)

    rate = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    params = np.append(np.zeros(len(common)), np.log(rate / (1 - rate)))
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, limits.steps + 1 if len(y) else 1):
        weights, bias = params[:-1], params[-1]
        error = (sigmoid(x.times(weights) + bias) - y) / len(y)
        gradient = np.append(x.back(error) + limits.ridge * weights, error.sum())
        if named:
            p, q = sigmoid(original.times(weights) + bias), sigmoid(changed.times(weights) + bias)
            gap = 2 * limits.counterfactual * (p - q) / len(named)
            up, down = gap * p * (1 - p), gap * q * (1 - q)
            gradient += np.append(original.back(up) - changed.back(down), (up - down).sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        params = params - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return dict(zip(common, (params[:-1] * scale).tolist())), float(params[-1])


def held_out() -> Column:
    """A fifth of all documents, by a checksum of their ids, is never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, limits: TrainingLimits) -> tuple[list[str], list[int]]:
    """A random sample, of bounded size, of labelled texts that aren't held out.
    Executors reduce texts to their distinct words."""
    chosen = (labels.where(F.col("toxic").isNotNull() & ~held_out()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(limits.max_texts))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [" ".join(sorted(words_in(text.as_py()))) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], pa.array(words, pa.string())], ["doc_id", "toxic", "words"])

    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text")
              .mapInArrow(reduce, "doc_id long, toxic int, words string"))
    rows = sorted(map(tuple, sample.collect()))
    return [words for _, _, words in rows], [toxic for _, toxic, _ in rows]


def score_toxicity(docs: DataFrame, labels: DataFrame, limits: TrainingLimits = TrainingLimits()) -> DataFrame:
    """One row per document: ``held_out``, ``score`` (0 to 1) and ``predicted``.
    Null and empty texts get the score of a text without known words."""
    ship_package(docs.sparkSession)
    weights, bias = fit(*training_texts(docs, labels, limits), limits)
    model = docs.sparkSession.sparkContext.broadcast((weights, bias))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = model.value
        for batch in batches:
            sums = [bias + sum(weights[w] for w in weights.keys() & features(words_in(text.as_py()))) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(sigmoid(np.array(sums, float)))],
                                             ["doc_id", "held_out", "score"])

    scored = docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(score, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
