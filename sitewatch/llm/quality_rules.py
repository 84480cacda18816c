"""Document filter on simple rules and on character n-gram perplexity.

A modified Kneser-Ney model of character 4-grams is counted over all running
text of the corpus and kept as a table of packed n-grams.  Each language has a
lower and an upper bound of perplexity: text far below is repetitive or made
of filler, text far above is not running text of that language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitewatch.llm import codepoints as cp
from sitewatch.llm.common import slices, stored

ORDER = 4
# A model of more 4-grams than this is joined to the texts, not broadcast.
BROADCAST_GRAMS = 4 << 20
SLICE_CHARS = 2_000_000
SYMBOLS = np.array([ord(c) for c in "#*$%&|<>"], np.uint32)
WINDOW = 5
# A text with more than one symbol in so many characters is not running text.
SYMBOL_SHARE = 50
# Logarithmic distance from the median that is never too far, for languages
# whose texts are nearly all alike.
LEAST_WIDTH = 0.2


def packed_grams(text: cp.Chars) -> tuple[np.ndarray, np.ndarray]:
    """(positions, 4-grams) of all texts, 16 bits to a character.

    White space counts as a blank; no n-gram goes beyond its text.
    """
    p = np.where(cp.blank(text.points), np.uint32(32), text.points).astype(np.uint64) & np.uint64(0xFFFF)
    size = len(p) - ORDER + 1
    if size <= 0:
        return np.zeros(0, int), np.zeros(0, np.uint64)
    grams = p[:size]
    for j in range(1, ORDER):
        grams = grams << np.uint64(16) | p[j:size + j]
    inside = np.ones(len(p), bool)
    for j in range(ORDER):
        inside[np.maximum(text.ends - j, 0)] = False
    at = np.flatnonzero(inside[:size])
    return at, grams[at]


def count_grams(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(gram, n): every character 4-gram and its occurrences in running text.

    Texts made up of symbols to a good part do not count, or the model would
    come to expect them; 4-grams that only they have get 0.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch[text_col]]
            for a, b in slices([len(t) for t in texts], SLICE_CHARS):
                text = cp.chars(texts[a:b])
                at, grams = packed_grams(text)
                symbols = cp.per_text(np.isin(text.points, SYMBOLS), np.append(text.starts, len(text.points)))
                running = symbols * SYMBOL_SHARE <= text.ends - text.starts
                first = np.searchsorted(at, np.append(text.starts, len(text.points)))
                counted = np.repeat(running, np.diff(first))
                known, n = np.unique(grams[counted], return_counts=True)
                others = np.setdiff1d(grams[~counted], known)
                yield pd.DataFrame({"gram": np.concatenate([known, others]).view(np.int64),
                                    "n": np.concatenate([n, np.zeros(len(others), np.int64)])})

    return docs.select(text_col).mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def log_probabilities(counts: DataFrame) -> DataFrame:
    """(gram, log): log-probability of each 4-gram's last character after the others.

    Lower orders count the distinct characters before an n-gram instead of
    its occurrences; each order has three discounts, from its numbers of
    n-grams with counts 1 to 4.  What the discounts take from the n-grams of
    a context goes to the order below.
    """
    levels = [counts]
    for size in range(ORDER - 1, 0, -1):
        levels.insert(0, levels[0].groupBy(F.col("gram").bitwiseAND(F.lit((1 << 16 * size) - 1)).alias("gram"))
                      .agg(F.count_if(F.col("n") > 0).alias("n")))
    figures = [level.agg(F.count_if(F.col("n") > 0), *[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)])
               for level in levels]
    lower = None
    for size, (level, found) in enumerate(zip(levels, figures), 1):
        known, *found = found.first()
        n1, n2, n3, n4 = (max(1, n) for n in found)
        y = n1 / (n1 + 2 * n2)
        cuts = np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.1, [0.9, 1.8, 2.7]).tolist()
        n = F.col("n")
        cut = F.when(n == 0, 0.0).when(n == 1, cuts[0]).when(n == 2, cuts[1]).otherwise(cuts[2])
        # A context has at most 65,536 following characters.
        context = Window.partitionBy(F.shiftrightunsigned("gram", 16))
        once, twice, more = (F.count_if(x).over(context) for x in (n == 1, n == 2, n > 2))
        level = level.select("gram", (n - cut).alias("own"), F.sum("n").over(context).alias("total"),
                             (once * cuts[0] + twice * cuts[1] + more * cuts[2]).alias("taken"))
        if lower is None:
            level = level.withColumn("below", F.lit(1 / (1 + known)))
        else:
            shorter = F.col("gram").bitwiseAND(F.lit((1 << 16 * (size - 1)) - 1))
            level = level.withColumn("shorter", shorter).join(lower, "shorter")
        p = F.when(F.col("total") > 0, F.col("own") / F.col("total") + F.col("taken") / F.col("total") * F.col("below"))
        lower = level.select(F.col("gram").alias("shorter"), F.coalesce(p, "below").alias("below"))
    return lower.select(F.col("shorter").alias("gram"), F.log("below").alias("log"))


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def _repeated_words(h: np.ndarray) -> int:
    """Words inside 5-word windows that occur twice or more in the text."""
    if len(h) <= WINDOW:
        return 0
    windows = cp.combine(*[h[i:len(h) - WINDOW + 1 + i] for i in range(WINDOW)])
    _, at, n = np.unique(windows, return_inverse=True, return_counts=True)
    edge = np.zeros(len(h) + 1, int)
    again = np.flatnonzero(n[at] > 1)
    edge[again] += 1
    edge[again + WINDOW] -= 1
    return int((np.cumsum(edge) > 0).sum())


def by_gram(table: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted 4-grams and their log-probabilities."""
    grams = table["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(grams)
    return grams[order], table["log"].to_numpy(float)[order]


def measure(texts: list[str], model: tuple[np.ndarray, np.ndarray]) -> pd.DataFrame:
    """The figures of each text that the rules look at.

    ``model`` has every 4-gram of the texts.
    """
    text = cp.chars(texts)
    words = cp.words(text)
    sums = lambda x: cp.per_text(x, np.append(text.starts, len(x))).astype(np.int64)
    at, grams = packed_grams(text)
    distinct, where = np.unique(grams, return_inverse=True)
    first = np.searchsorted(at, np.append(text.starts, len(text.points)))
    logs = model[1][np.searchsorted(model[0], distinct)][where]
    n = np.diff(first)
    return pd.DataFrame({
        "n_words": np.diff(words.first), "word_chars": sums(~cp.blank(text.points)),
        "n_symbols": sums(np.isin(text.points, SYMBOLS)), "n_dup_lines": [_repeated_lines(t) for t in texts],
        "n_repeat_words": [_repeated_words(words.hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:])],
        "log_perplexity": np.where(n > 0, -cp.per_text(logs, first) / np.maximum(n, 1), np.nan)})


FIGURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "log_perplexity double")


def _sliced(docs: DataFrame) -> DataFrame:
    """``docs`` with the number of each text's slice, stored so that it stays."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for a, b in slices([len(t or "") for t in batch["text"]], SLICE_CHARS):
                yield batch.iloc[a:b].assign(slice=number)
                number += 1

    return stored(docs.mapInPandas(cut, T.StructType(docs.schema.fields + [T.StructField("slice", T.LongType())])),
                  "text-slices")


def _measured_by_join(docs: DataFrame, logs: DataFrame, schema: str) -> DataFrame:
    """Figures of every text, where each slice of texts gets its own part of the model."""
    texts = _sliced(docs)

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, rows in batch.groupby("slice"):
                found = np.unique(packed_grams(cp.chars(list(rows["text"])))[1])
                yield pd.DataFrame({"slice": number, "gram": found.view(np.int64)})

    def figures(rows: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        return measure([t or "" for t in rows["text"]], by_gram(model)).assign(id=rows["id"].array, lang=rows["lang"].array)

    wanted = texts.select("slice", "text").mapInPandas(grams, "slice long, gram long")
    return texts.groupBy("slice").cogroup(wanted.join(logs, "gram").groupBy("slice")).applyInPandas(figures, schema)


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(id, lang) and the figures of every text, stored."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"),
                       F.col(text_col).alias("text"))
    logs = stored(log_probabilities(stored(count_grams(docs), "gram-counts")), "gram-logs")
    schema = f"id {docs.schema['id'].dataType.simpleString()}, lang string, {FIGURES}"
    if logs.count() > BROADCAST_GRAMS:
        return stored(_measured_by_join(docs, logs, schema), "text-figures")
    shared = docs.sparkSession.sparkContext.broadcast(by_gram(logs.toArrow().to_pandas()))

    def figures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for a, b in slices([len(t) for t in texts], SLICE_CHARS):
                yield measure(texts[a:b], shared.value).assign(
                    id=batch["id"].iloc[a:b].array, lang=batch["lang"].iloc[a:b].array)

    return stored(docs.mapInPandas(figures, schema), "text-figures")


def filter_quality(docs: DataFrame, spreads: float = 8.0, short: float = 6.0, min_words: int = 10,
                   max_repeat_percent: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   lang_col: str = "lang") -> DataFrame:
    """(id, figures, perplexity, its bounds, base_failed, kept) of every row.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with
    more than ``max_repeat_percent`` percent of words in repeated 5-word
    windows.  Of the others, those within the perplexity bounds of their
    language are kept.  The bounds lie around the language's median, at
    ``spreads`` times the usual deviation; texts of n characters get
    ``short`` / sqrt(n) more, since short texts vary more.

    * Null and empty texts have no words and fail.
    * Rows without a language are one language of their own.
    * Every row is returned, repeated and null ids too.
    """
    rows = measured(docs, id_col, text_col, lang_col).withColumn(
        "base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    name = F.coalesce("lang", F.lit("(none)"))
    # Stored, the few rows have a known size and need no shuffle of the texts' figures.
    usual = stored(rows.where("not base_failed and not isnan(log_perplexity)").groupBy(name.alias("__lang"))
                   .agg(F.percentile_approx("log_perplexity", [0.16, 0.5, 0.84], 1000).alias("q")), "language-bounds")
    spread = F.greatest((F.col("q")[2] - F.col("q")[0]) / 2 * spreads, F.lit(LEAST_WIDTH))
    width = spread + short / F.sqrt(F.greatest(F.col("word_chars"), F.lit(1)))
    rows = rows.join(usual, name == F.col("__lang"), "left").withColumns({
        "perplexity": F.exp("log_perplexity"), "lower": F.exp(F.col("q")[1] - width), "upper": F.exp(F.col("q")[1] + width)})
    kept = ~F.col("base_failed") & F.coalesce(F.col("perplexity").between(F.col("lower"), F.col("upper")), F.lit(False))
    return rows.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       "n_repeat_words", "base_failed", kept.alias("kept"), "perplexity", "lower", "upper")
