"""Language identification by sparse logistic regression.

Texts are lower-cased, everything but letters becomes a blank, and character
1- to 3-grams are hashed.  A document's features are its n-gram frequencies
times their inverse document frequencies over the whole training corpus.
Follow-the-regularised-leader with an elastic net fits one weight vector per
language on a bounded sample; one temperature, fitted on sample documents
kept apart, calibrates the probabilities.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.llm import codepoints as cp
from sitewatch.llm.common import slices, without
from sitewatch.llm.sampling import labelled_sample

BUCKETS = 1 << 16
SLICE_CHARS = 2_000_000
UNKNOWN = "und"
_FACTORS = [np.uint32(x) for x in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)]


@functools.cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def grams(texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], cp.Chars]:
    """Buckets and validity of the n-grams that start at each character.

    An n-gram is valid if it holds a letter and no blank inside.
    """
    text = cp.chars([(t or "").lower() for t in texts])
    letter = _is_letter()[text.points]
    p = np.where(letter, text.points, np.uint32(32))
    p, letter = np.append(p, np.full(2, 32, np.uint32)), np.append(letter, [False, False])
    size, ids, h = len(text.points), [], np.uint32(0)
    for n in range(3):
        h = h + (p[n:n + size] + np.uint32(1)) * _FACTORS[n]
        x = h ^ (h >> np.uint32(15))
        x = x * _FACTORS[2 - n]
        ids.append((x ^ (x >> np.uint32(13))) & np.uint32(BUCKETS - 1))
    start = np.ones(size, bool)
    start[text.ends] = False
    a, b, c = letter[:size], letter[1:size + 1], letter[2:size + 2]
    valid = [a, start & (a | b), start & b & (a | c)]
    return ids, valid, text


@dataclass
class LanguageModel:
    """Languages and, per n-gram bucket, the weight towards each of them."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per text one value for each language, and its n-gram count."""
        ids, valid, text = grams(texts)
        out, count = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for x, ok in zip(ids, valid):
            at = np.flatnonzero(ok)
            first = np.searchsorted(at, np.append(text.starts, len(text.points)))
            count += np.diff(first)
            x = x[at]
            for k in range(len(self.languages)):
                out[:, k] += cp.per_text(self.weights[k][x], first)
        return out / np.maximum(count, 1)[:, None] + self.bias, count

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and probability; texts without a letter: ``und`` and 0."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        z, count = self.logits(texts)
        p = _softmax(z / self.temperature)
        best = p.argmax(1)
        names = [self.languages[k] if n else UNKNOWN for k, n in zip(best, count)]
        return names, np.where(count > 0, p[np.arange(len(p)), best], 0.0)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def document_frequencies(docs: DataFrame, text_col: str = "text") -> tuple[np.ndarray, int]:
    """Documents that hold each n-gram bucket, over all of ``docs``.

    Tasks count into one array of fixed size and send its filled cells once.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros(BUCKETS + 1, np.int64), 0
        for batch in batches:
            texts = [t or "" for t in batch[text_col]]
            for start, stop in slices([len(t) for t in texts], SLICE_CHARS):
                ids, valid, text = grams(texts[start:stop])
                for a, b in zip(text.starts, text.ends):
                    seen = np.zeros(BUCKETS, bool)
                    for x, ok in zip(ids, valid):
                        seen[x[a:b][ok[a:b]]] = True
                    total[:-1] += seen
                total[-1] += stop - start
        at = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": at, "n": total[at]})

    rows = (docs.select(text_col).mapInPandas(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(BUCKETS + 1, np.int64)
    out[rows["bucket"].to_numpy(int)] = rows["n"]
    return out[:-1], int(out[-1])


def fit(examples: list[tuple[str, str]], frequency: np.ndarray, n_docs: int, alpha: float = 0.5,
        beta: float = 1.0, l1: float = 1e-3, l2: float = 1e-3, epochs: int = 3, seed: int = 7) -> LanguageModel:
    """Train on (text, language) pairs; every tenth one sets the temperature."""
    languages = sorted({y for _, y in examples})
    k = len(languages)
    if k < 2:
        return LanguageModel(languages, np.zeros((k, BUCKETS), np.float32), np.zeros(k))
    # The frequencies of a text add up to 1; the factor brings typical
    # values to the order of one for the learning rate.
    idf = 30 * np.log((1 + n_docs) / (1 + frequency)) + 1
    docs = []
    for text, language in examples:
        ids, valid, _ = grams([text])
        at, n = np.unique(np.concatenate([x[ok] for x, ok in zip(ids, valid)]), return_counts=True)
        docs.append((at.astype(np.int64), n / max(1, n.sum()) * idf[at], languages.index(language)))
    apart = docs[::10] if len(docs) >= 50 else docs
    learn = [d for i, d in enumerate(docs) if i % 10] if len(docs) >= 50 else docs
    z, s = np.zeros((BUCKETS + 1, k)), np.zeros((BUCKETS + 1, k))
    rng = np.random.default_rng(seed)

    def weights(at):
        held = z[at]
        return np.where(np.abs(held) <= l1, 0.0,
                        -(held - np.sign(held) * l1) / ((beta + np.sqrt(s[at])) / alpha + l2))

    for _ in range(epochs):
        for i in rng.permutation(len(learn)):
            at, x, y = learn[i]
            at, x = np.append(at, BUCKETS), np.append(x, 1.0)
            w = weights(at)
            p = _softmax(x @ w)
            p[y] -= 1
            g = x[:, None] * p
            more = s[at] + g * g
            z[at] += g - (np.sqrt(more) - np.sqrt(s[at])) / alpha * w
            s[at] = more
    w = weights(np.arange(BUCKETS + 1))
    scores = np.array([x @ w[at] + w[-1] for at, x, _ in apart])
    truth = np.array([y for *_, y in apart])
    grid = np.geomspace(0.05, 20, 60)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in grid]
    return LanguageModel(languages, (w[:-1] * idf[:, None]).T.astype(np.float32).copy(), w[-1],
                         float(grid[int(np.argmin(loss))]))


def train_languages(docs: DataFrame, lang_col: str = "lang", max_docs: int = 4_000, max_chars: int = 24_000_000,
                    id_col: str = "doc_id", text_col: str = "text") -> LanguageModel:
    """Learn the languages of ``docs``; rows without a language are left out.

    Document frequencies cover all labelled rows; the regression is fitted on
    at most ``max_docs`` of them, in equal parts per language.
    """
    known = docs.where(F.col(lang_col).isNotNull())
    frequency, n = document_frequencies(known, text_col)
    examples, _ = labelled_sample(known.select(id_col, text_col), known, max_docs, max_chars, id_col, text_col,
                                  lang_col)
    return fit(examples, frequency, n)


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", to: str = "lang_pred",
                      score_to: str = "lang_score") -> DataFrame:
    """``docs`` plus the language of each whole text and its probability.

    Texts without a letter, null ones included, are ``und`` with score 0.
    Columns named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, names, scores = [t or "" for t in batch], [], []
            for a, b in slices([len(t) for t in texts], SLICE_CHARS):
                name, score = shared.value.predict(texts[a:b])
                names += name
                scores.extend(score)
            yield pd.DataFrame({"language": pd.Series(names, dtype=object), "score": pd.Series(scores, dtype=float)})

    return (without(docs, to, score_to).withColumn("__p", predict(text_col))
            .withColumns({to: F.col("__p.language"), score_to: F.col("__p.score")}).drop("__p"))
