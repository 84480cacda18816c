"""Passages that several documents share, by a sparse suffix array.

Of all suffixes of all texts, only those that start at a minimiser stay: the
10-word seed with the least hash among 40 successive ones.  Every passage of
50 words holds such a position, and its copies hold the same.  Suffixes whose
seed occurs in several documents are sorted, and each is compared with its
neighbours, to the right and to the left of the position.

Where more suffixes begin alike than are compared with each other, equal
passages may lie far apart in the order, behind different words.  There the
50-word windows that no earlier neighbour shares are also grouped by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitewatch.llm import codepoints as cp
from sitewatch.llm.common import bit_filter, may_hold, slices, stored

SEED_WORDS = 10
SEEDS = 40
MIN_WORDS = SEED_WORDS + SEEDS
SLICE_CHARS = 2_000_000
# Neighbours compared on either side of a suffix.
REACH = 4
WORD_BYTES = 3
_ODD = np.uint64(0xD1342543DE82EF95)


def minimisers(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, cp.Words]:
    """(text index, word position in the slice, near, far, seed) of kept suffixes.

    The windows that a suffix stands for start ``near`` to ``far`` words
    before it.
    """
    words = cp.words(cp.chars(texts, lower=True))
    h, none = words.hashes, np.zeros(0, int)
    if len(h) < SEED_WORDS:
        return none, none, none, none, none, words
    seeds = cp.combine(*[h[i:len(h) - SEED_WORDS + 1 + i] for i in range(SEED_WORDS)])
    owner, at, near, far = [none], [none], [none], [none]
    for k, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
        if b - a >= MIN_WORDS:
            windows = np.lib.stride_tricks.sliding_window_view(seeds[a:b - SEED_WORDS + 1], SEEDS)
            least = windows.argmin(1) + np.arange(len(windows))
            begin = np.flatnonzero(np.diff(least, prepend=-1))
            found = least[begin]
            at.append(found + a)
            near.append(found - np.append(begin[1:], len(least)) + 1)
            far.append(found - begin)
            owner.append(np.full(len(found), k))
    owner, at, near, far = (np.concatenate(x) for x in (owner, at, near, far))
    return owner, at, near, far, seeds[at].view(np.int64), words


def _contexts(words: cp.Words, owner: np.ndarray, at: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """The words from each position on and, backwards, those before it.

    Each word is three bytes, most significant first, and never zero; zeros
    fill up what lies outside the text.
    """
    short = np.maximum(words.hashes >> np.uint64(40), np.uint64(1)).astype(np.uint32)
    step = np.arange(MIN_WORDS)
    out = []
    for place in (at[:, None] + step, at[:, None] - 1 - step):
        inside = (place >= words.first[owner][:, None]) & (place < words.first[owner + 1][:, None])
        values = np.where(inside, short[np.clip(place, 0, len(short) - 1)], 0).astype(">u4")
        packed = np.ascontiguousarray(values[..., None].view(np.uint8)[..., 4 - WORD_BYTES:]).reshape(len(at), -1)
        out.append([row.tobytes() for row in packed])
    return out[0], out[1]


def _common(x: np.ndarray, distance: int) -> np.ndarray:
    """Equal leading words of each row and the row ``distance`` further on."""
    a, b = x[:-distance], x[distance:]
    differ = ((a != b) | (a == 0))
    return np.where(differ.any(1), differ.argmax(1), x.shape[1])


def _window_hashes(after: np.ndarray, before: np.ndarray, row: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Hash of the window that starts ``left`` words before the suffix ``row``."""
    kept, at = np.unique(row, return_inverse=True)
    around = cp.mix(np.concatenate([before[kept, ::-1], after[kept]], 1).astype(np.uint64))
    powers = np.cumprod(np.full(2 * MIN_WORDS, _ODD))
    sums = np.concatenate([np.zeros((len(kept), 1), np.uint64), np.cumsum(around * powers, 1, dtype=np.uint64)], 1)
    start = MIN_WORDS - left
    # Higher powers for earlier windows make equal words equal sums.
    return cp.mix((sums[at, start + MIN_WORDS] - sums[at, start]) * powers[2 * MIN_WORDS - 1 - start]).view(np.int64)


def _unsettled(rows: pd.DataFrame, words: list[np.ndarray], common: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """Windows that may also stand beyond the neighbours of their suffix.

    These are windows whose words from the suffix on begin more than
    ``REACH`` + 1 suffixes.  One that an earlier neighbour of another
    document shares is left out: it is found already, and the first of its
    kind stands for it.  ``other`` is a later neighbour that shares it.
    """
    ids, n = rows["id"].to_numpy(), len(rows)
    alike = np.zeros(n, int)
    if n > REACH + 1:
        run = _common(words[0], REACH + 1)
        for d in range(REACH + 2):
            alike[d:d + len(run)] = np.maximum(alike[d:d + len(run)], run)
    near = np.maximum(rows["near"].to_numpy(int), MIN_WORDS - alike)
    count = np.maximum(rows["far"].to_numpy(int) - near + 1, 0)
    row = np.repeat(np.arange(n), count)
    left = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + near[row]
    first, other = np.ones(len(row), bool), np.full(len(row), -1)
    for d, (r, l) in enumerate(common, 1):
        # Pair i is of the rows i and i + d; none reaches over the ends.
        r, l = (np.concatenate([np.full(d, -1), np.where(ids[:-d] != ids[d:], x, -1), np.full(d, -1)]) for x in (r, l))
        first &= (r[row] < MIN_WORDS - left) | (l[row] < left)
        other = np.where((r[row + d] >= MIN_WORDS - left) & (l[row + d] >= left), row + d, other)
    row, left, other = row[first], left[first], other[first]
    start = rows["pos"].to_numpy(np.int64)[row] - left
    return pd.DataFrame({"id": ids[row], "start": start, "stop": start + MIN_WORDS,
                         "other": pd.Series(ids[other], dtype=object).where(other >= 0, None),
                         "window": _window_hashes(*words, row, left)})


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spans that sorted suffixes share with a neighbour, windows and edge rows.

    The first and last rows of a task are handed on with their words, to be
    compared with those of the tasks beside it.
    """
    last, first = None, True
    for batch in batches:
        rows = batch if last is None else pd.concat([last, batch], ignore_index=True)
        if first:
            yield batch.head(REACH + 1).assign(start=-1, stop=-1, other=None, window=None)
            first = False
        last = rows.tail(REACH + 1)
        words = []
        for column in ("after", "before"):
            x = np.frombuffer(b"".join(rows[column]), np.uint8).reshape(len(rows), MIN_WORDS, WORD_BYTES)
            words.append((x.astype(np.uint32) << np.array([16, 8, 0], np.uint32)).sum(2, dtype=np.uint32))
        ids, pos = rows["id"].to_numpy(), rows["pos"].to_numpy(np.int64)
        right, left = np.zeros(len(rows), int), np.zeros(len(rows), int)
        other = np.full(len(rows), -1)
        common = [(_common(words[0], d), _common(words[1], d)) for d in range(1, min(REACH, len(rows) - 1) + 1)]
        for d, (r, l) in enumerate(common, 1):
            i = np.flatnonzero((r + l >= MIN_WORDS) & (ids[:-d] != ids[d:]))
            for x, y in ((i, i + d), (i + d, i)):
                right[x], left[x], other[x] = np.maximum(right[x], r[i]), np.maximum(left[x], l[i]), y
        hit = np.flatnonzero(other >= 0)
        spans = pd.DataFrame({"id": ids[hit], "start": pos[hit] - left[hit], "stop": pos[hit] + right[hit],
                              "other": ids[other[hit]], "window": None})
        for found in (spans, _unsettled(rows, words, common)):
            yield found.assign(pos=None, near=None, far=None, after=None, before=None)
    if last is not None:
        yield last.assign(start=-1, stop=-1, other=None, window=None)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, start_word, n_words, other_id): passages also found elsewhere.

    A passage has at least 50 successive words, equal but for A-Z in lower
    case and the white space between them, in two documents of different
    ids.  Overlapping passages of a document are joined; ``other_id`` is one
    document that holds a part of it.

    * Texts that are null or have fewer than 50 words have no passages, and
      rows without an id take no part.
    * Rows that repeat an id are one document.
    """
    docs = docs.where(F.col(id_col).isNotNull()).select(id_col, text_col)
    kind = docs.schema[0].dataType.simpleString()

    def sliced(batches):
        for batch in batches:
            ids, texts = batch.iloc[:, 0], [t or "" for t in batch.iloc[:, 1]]
            for a, b in slices([len(t) for t in texts], SLICE_CHARS):
                yield ids.iloc[a:b], minimisers(texts[a:b])

    def seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, (owner, _, _, _, seed, _) in sliced(batches):
            yield pd.DataFrame({"id": ids.iloc[owner].array, "seed": seed})

    shared = (docs.mapInPandas(seeds, f"id {kind}, seed long").groupBy("seed")
              .agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a != b"))
    table = docs.sparkSession.sparkContext.broadcast(bit_filter(shared, "seed"))

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, (owner, at, near, far, seed, words) in sliced(batches):
            keep = may_hold(table.value, seed)
            owner, at, near, far = owner[keep], at[keep], near[keep], far[keep]
            after, before = _contexts(words, owner, at) if len(at) else ([], [])
            yield pd.DataFrame({"id": ids.iloc[owner].array, "pos": at - words.first[owner],
                                "near": near, "far": far, "after": after, "before": before})

    schema = f"id {kind}, pos long, near byte, far byte, after binary, before binary"
    # Id and position break ties, so a passage of very many copies is spread
    # over tasks like any other rows.
    order = ["after", "id", "pos"]
    rows = stored(docs.mapInPandas(suffixes, schema), "passage-suffixes")
    out = f"{schema}, start long, stop long, other {kind}, window long"
    found = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_compare, out),
                   "passage-spans")
    # A few rows of each task meet here.
    edges = found.where("after is not null").select(rows.columns).distinct()
    between = edges.coalesce(1).sortWithinPartitions(*order).mapInPandas(_compare, out)
    found = found.union(stored(between, "passage-edges")).where("after is null").select(
        "id", "start", "stop", "other", "window")
    windows = found.where("window is not null")
    # Stored, the shared windows are a join side of known size.
    twice = stored(windows.groupBy("window").agg(F.min(F.least("id", F.coalesce("other", "id"))).alias("a"),
                                                 F.max(F.greatest("id", F.coalesce("other", "id"))).alias("b"))
                   .where("a != b"), "passage-windows")
    far_apart = windows.where("other is null").drop("other").join(twice, "window").select(
        "id", "start", "stop", F.when(F.col("a") != F.col("id"), F.col("a")).otherwise(F.col("b")).alias("other"))
    spans = found.where("window is null").drop("window").union(far_apart)

    by_start = Window.partitionBy("id").orderBy("start", "stop")
    before = F.max("stop").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(F.col("start") <= before, 0).otherwise(1)
    return (spans.withColumn("new", new).withColumn("part", F.sum("new").over(by_start))
            .groupBy("id", "part").agg(F.min("start").alias("start_word"), F.max("stop").alias("stop"),
                                       F.min("other").alias("other_id"))
            .select(F.col("id").alias(id_col), "start_word", (F.col("stop") - F.col("start_word")).alias("n_words"),
                    "other_id"))
