"""Scoring of texts with a weighted backoff automaton.

States are the n-grams of the learned texts.  A state has an arc for every
word that follows it there, and a failure arc to the state without its first
word.  With c occurrences of a state, n of them followed by a word, and p the
word's probability in the shorter state, the arc weighs (n + S p) / (c + S)
and the failure arc S / (c + S), where S is ``SMOOTHING``.  So the
probabilities of all words after a state add up to 1.  Texts are walked once
from left to right, from state to state, adding up log-probabilities.

The automaton has every n-gram of the corpus and is never in one place.
Texts are cut into slices.  Each slice sends its distinct n-grams, with the
counts of its learned texts, to the parts of the automaton, and gets the
counts of the whole corpus back.  With these it has all arcs that its own
texts can take.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewatch.llm import codepoints as cp
from sitewatch.llm.common import slices, stored

END = np.uint64(0x5DEECE66D1234567)
ORDER = 2
SMOOTHING = 4.0
SLICE_CHARS = 2_000_000
# About so many n-grams, counted once per slice, make a part of the automaton.
PART_GRAMS = 1_000_000
ONE = np.uint64(1)


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, an end after each, and each text's bounds."""
    words = cp.words(cp.chars(texts, lower=True))
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def grams(h: np.ndarray, bounds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per order: (position of the last word, key) of all n-grams within a text.

    Keys of single words are odd, the others even.
    """
    before = np.arange(len(h)) - np.repeat(bounds[:-1], np.diff(bounds))
    out = [(np.arange(len(h)), h | ONE)]
    for n in range(1, ORDER):
        at = np.flatnonzero(before >= n)
        out.append((at, cp.combine(*[h[at - k] for k in range(n, -1, -1)]) & ~ONE))
    return out


def pack(values: np.ndarray) -> bytes:
    """64-bit integers byte by byte: all first bytes, all second bytes and so on.

    The high bytes of small numbers are zeros, which shuffles compress away.
    """
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def part_bounds(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """(parts in use, bounds) of sorted keys; each part is a range of keys."""
    at = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    first = np.flatnonzero(np.diff(at, prepend=np.uint64(parts)))
    return at[first].astype(np.int64), np.append(first, len(keys))


def probabilities(h: np.ndarray, bounds: np.ndarray, keys: np.ndarray, counts: np.ndarray, total: int,
                  distinct: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(count, probability alone, probability in its state) of every token.

    ``counts`` are the corpus counts of the n-grams ``keys``, sorted.
    """
    (_, words), *longer = grams(h, bounds)
    n = counts[np.searchsorted(keys, words)]
    alone = (n + 0.5) / (total + 0.5 * (distinct + 1))
    p, state = alone.copy(), n
    for at, g in longer:
        # A state ends in the word before; one never seen leaves p as it is.
        follows = counts[np.searchsorted(keys, g)]
        p[at] = (follows + SMOOTHING * p[at]) / (state[at - 1] + SMOOTHING)
        state = np.zeros(len(h), np.int64)
        state[at] = follows
    return n, alone, p


def walk(h: np.ndarray, bounds: np.ndarray, keys: np.ndarray, counts: np.ndarray, total: int,
         distinct: int) -> pd.DataFrame:
    """Figures of every text, given the corpus counts of all its n-grams."""
    n, alone, p = probabilities(h, bounds, keys, counts, total, distinct)
    return pd.DataFrame({"n_tokens": np.diff(bounds), "n_known": cp.per_text(n > 0, bounds).astype(np.int64),
                         "base_score": cp.per_text(np.log10(alone), bounds), "score": cp.per_text(np.log10(p), bounds)})


def _sliced(docs: DataFrame) -> DataFrame:
    """(slice, ids, learned, lengths, words, places): texts as numbers, one row a slice.

    ``words`` has the distinct word hashes and ``places`` each token's index
    there.  Stored, a slice stays the same whenever it is read again.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for a, b in slices([len(t) for t in texts], SLICE_CHARS):
                h, bounds = tokens(texts[a:b])
                words, places = np.unique(h, return_inverse=True)
                yield pd.DataFrame({
                    "slice": [number], "ids": [batch["id"].iloc[a:b].tolist()], "learned": [batch["learned"].iloc[a:b].tolist()],
                    "lengths": [np.diff(bounds)], "words": [words.tobytes()],
                    "places": [places.astype(np.min_scalar_type(len(words))).tobytes()]})
                number += 1

    kind = docs.schema["id"].dataType.simpleString()
    return stored(docs.mapInPandas(cut, f"slice long, ids array<{kind}>, learned array<boolean>, lengths array<long>, "
                                        "words binary, places binary"), "token-slices")


def _tokens_of(row) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes and bounds of a stored slice."""
    words, bounds = np.frombuffer(row.words, np.uint64), np.concatenate([[0], np.cumsum(row.lengths)]).astype(np.int64)
    return words[np.frombuffer(row.places, np.min_scalar_type(len(words)))], bounds


def _corpus_counts(texts: DataFrame, parts: int) -> DataFrame:
    """(slice, part, counts, total, distinct): counts of each slice's n-grams.

    ``total`` and ``distinct`` count the learned words of a part, in one of
    its rows.  A slice sends an n-gram once, so frequent ones stay small.
    """

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                h, bounds = _tokens_of(row)
                learned = np.repeat(np.asarray(row.learned, bool), np.diff(bounds))
                found = grams(h, bounds)
                keys, where = np.unique(np.concatenate([g for _, g in found]), return_inverse=True)
                n = np.bincount(where, np.concatenate([learned[at] for at, _ in found]), len(keys)).astype(np.int64)
                names, cuts = part_bounds(keys, parts)
                yield pd.DataFrame({"slice": row.slice, "part": names,
                                    "keys": [pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in zip(cuts, cuts[1:])],
                                    "counts": [pack(n[a:b]) for a, b in zip(cuts, cuts[1:])]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [np.cumsum(unpack(k).view(np.uint64), dtype=np.uint64) for k in rows["keys"]]
        distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
        n = np.bincount(where, np.concatenate([unpack(c) for c in rows["counts"]]), len(distinct)).astype(np.int64)
        cuts = np.cumsum([0, *map(len, keys)])
        words = n[(distinct & ONE) == 1]
        once = np.arange(len(rows)) == 0
        return pd.DataFrame({"slice": rows["slice"], "part": rows["part"],
                             "counts": [pack(n[where[a:b]]) for a, b in zip(cuts, cuts[1:])],
                             "total": once * words.sum(), "distinct": once * np.count_nonzero(words)})

    sent = texts.select("slice", "learned", "lengths", "words", "places").mapInPandas(
        send, "slice long, part long, keys binary, counts binary")
    return stored(sent.groupBy("part").applyInPandas(
        add, "slice long, part long, counts binary, total long, distinct long"), "gram-counts")


def score_texts(docs: DataFrame, learned: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) of every row.

    The automaton has all n-grams of the rows that ``learned`` marks; a null
    mark counts as false.  Scores are base-10 logarithms: ``base_score`` with
    word counts alone, ``score`` with the automaton.  Tokens are the
    blank-separated words, A-Z in lower case, and an end; ``n_known`` counts
    those that occur in learned texts.

    * Null and empty texts are the end alone.  Without learned rows every
      token is unknown.
    * Every row is scored, repeated ids and null ids too.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = _sliced(docs.select(F.col(id_col).alias("id"), F.coalesce(learned, F.lit(False)).alias("learned"),
                                F.col(text_col).alias("text")))
    n_tokens = texts.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    counts = _corpus_counts(texts, 1 + ORDER * n_tokens // PART_GRAMS)
    total, distinct = counts.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()

    def score(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        row = next(rows.itertuples())
        h, bounds = _tokens_of(row)
        keys = np.unique(np.concatenate([g for _, g in grams(h, bounds)]))
        found = np.concatenate([unpack(c) for c in replies.sort_values("part")["counts"]])
        return walk(h, bounds, keys, found, total, distinct).assign(id=row.ids)

    scored = texts.drop("learned").groupBy("slice").cogroup(counts.select("slice", "part", "counts").groupBy("slice")).applyInPandas(
        score, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                         "base_score", "score")
