"""Text quality classifier on supervised subword embeddings.

Every word and every character n-gram of a word has a learned vector, found
by hash.  A document is the mean of its vectors, a softmax layer turns the
mean into class probabilities, and numpy stochastic gradient descent fits
both on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.llm import codepoints as cp
from sitewatch.llm.common import slices, without
from sitewatch.llm.sampling import labelled_sample

BUCKETS = 1 << 17
SLICE_CHARS = 2_000_000


def features(text: cp.Chars) -> list[tuple[np.ndarray, np.ndarray]]:
    """(positions, buckets) of words, repeats and 3- and 4-grams of characters.

    N-grams may hold one blank at either end, as a word's first or last mark.
    A word equal to the one before it, or to the one before that, has one
    more feature, the same for all words.
    """
    mask = np.uint64(BUCKETS - 1)
    words = cp.words(text)
    out = [(words.starts, words.hashes & mask)]
    owner = np.repeat(np.arange(len(text.starts)), np.diff(words.first))
    for back in (1, 2):
        again = np.flatnonzero((words.hashes[back:] == words.hashes[:-back]) & (owner[back:] == owner[:-back])) + back
        out.append((words.starts[again], np.full(len(again), back, np.uint64)))
    p, gap = text.points.astype(np.uint64), cp.blank(text.points)
    p[gap] = 32
    for n in (3, 4):
        if len(p) < n:
            continue
        size = len(p) - n + 1
        inner = ~gap[1:size + 1]
        if n == 4:
            inner &= ~gap[2:size + 2]
        inner[text.ends[text.ends < size]] = False
        at = np.flatnonzero(inner)
        grams = p[at]
        for j in range(1, n):
            grams = (grams << np.uint64(16)) ^ p[at + j]
        out.append((at, cp.mix(grams + np.uint64(n)) & mask))
    return out


@dataclass
class QualityModel:
    """Weight of every feature bucket in the log-odds of class 1.

    The softmax of a mean vector is linear in the features, so scoring needs
    only each vector's product with the difference of the two class vectors.
    """

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        text = cp.chars(texts)
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for at, ids in features(text):
            first = np.searchsorted(at, np.append(text.starts, len(text.points)))
            total += cp.per_text(self.weights[ids], first)
            count += np.diff(first)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -30, 30)))


def fit(examples: list[tuple[str, int]], dim: int = 8, epochs: int = 6, rate: float = 0.5,
        seed: int = 7) -> QualityModel:
    """Train on (text, label 0 or 1) pairs by stochastic gradient descent.

    Without examples of both classes the model is constant: it accepts all
    texts, or rejects all if every example has label 0.
    """
    labels = np.array([int(y) for _, y in examples])
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(BUCKETS, np.float32), -30.0 if len(labels) and not labels.max() else 30.0)
    docs = []
    for text, _ in examples:
        ids, n = np.unique(np.concatenate([i for _, i in features(cp.chars([text]))]), return_counts=True)
        docs.append((ids.astype(np.int64), (n / max(1, n.sum())).astype(np.float32)))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (BUCKETS, dim)).astype(np.float32)
    output, bias = rng.normal(0, 1, dim).astype(np.float32), 0.0
    steps, step = epochs * len(docs), 0
    for _ in range(epochs):
        for i in rng.permutation(len(docs)):
            ids, share = docs[i]
            lr = rate * (1 - step / steps)
            step += 1
            held = vectors[ids]
            mean = share @ held
            odds = float(mean @ output) + bias
            wrong = labels[i] - 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            # Shares are small, so each vector moves by its share of the
            # squared norm and the mean moves by about the rate.
            vectors[ids] = held + np.outer(share / max(1e-9, float(share @ share)), lr * wrong * output) * 0.1
            output += lr * wrong * mean
            bias += 0.1 * lr * wrong
    return QualityModel((vectors @ output).astype(np.float32), bias)


def train_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_docs: int = 4_000,
                  max_chars: int = 24_000_000, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Fit the model on at most ``max_docs`` labelled documents, taken whole."""
    examples, counts = labelled_sample(docs, labels, max_docs, max_chars, id_col, text_col, label_col)
    model = fit(examples)
    good = sum(int(y) for _, y in examples)
    if 0 < good < len(examples):
        # The sample holds both classes equally often; the corpus does not.
        model.bias += float(np.log(counts[1] / counts[0]) - np.log(good / (len(examples) - good)))
    return model


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text",
                  to: str = "quality_score") -> DataFrame:
    """``docs`` plus the probability of label 1 of each whole text.

    Null and empty texts get the model's score of no features.  Equal texts
    get equal scores; a column named like the new one is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = [t or "" for t in batch]
            parts = [shared.value.score(texts[a:b]) for a, b in slices([len(t) for t in texts], SLICE_CHARS)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return without(docs, to).withColumn(to, score(text_col))
