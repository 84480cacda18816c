"""Grouping of spelling variants: words of a corpus that are one edit apart.

The vocabulary is a finite acceptor.  Composed with a transducer that makes
exactly one edit and with the acceptor again, it accepts the pairs of words
that differ by one inserted, deleted or replaced character.

Two such words agree in their first or in their last half.  So the vocabulary
is dealt out by these halves: reading a half leads to one initial state, and
its partition holds what the words may continue with.  Each partition is
minimised and composed on its own, and every pair is found in exactly one.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.llm.common import lower_ascii, stored

LETTERS = "[A-Za-zÀ-ÿ]+"
BATCH_ROWS = 50_000


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, word): every run of Latin letters of the texts, A-Z in lower case.

    Null and empty texts have none.  Repeated rows count again.
    """
    runs = F.regexp_extract_all(lower_ascii(F.col(text_col)), F.lit(LETTERS), F.lit(0))
    return docs.select(F.col(id_col), F.explode(runs).alias("word"))


class State:
    """A state of an acceptor; equal right languages share one state."""

    __slots__ = ("final", "arcs")

    def __init__(self, final: bool, arcs: dict[str, State]):
        self.final, self.arcs = final, arcs


class Partition:
    """Minimised acceptors over one partition, and their one-edit pairs."""

    def __init__(self):
        self.states: dict[tuple, State] = {}
        self.shared: dict[tuple[int, int], list[str]] = {}

    def acceptor(self, words: list[str], at: int = 0) -> State:
        """The minimal acceptor of sorted, distinct words from position ``at`` on."""
        final = len(words[0]) == at
        arcs = {c: self.acceptor(list(group), at + 1)
                for c, group in itertools.groupby(words[final:], key=lambda w: w[at])}
        key = (final, *((c, id(s)) for c, s in arcs.items()))
        return self.states.setdefault(key, State(final, arcs))

    def common(self, p: State, q: State) -> list[str]:
        """All texts that lead from both states to an end."""
        key = (id(p), id(q))
        if key not in self.shared:
            found = [""] if p.final and q.final else []
            for c, after in p.arcs.items():
                if c in q.arcs:
                    found += [c + rest for rest in self.common(after, q.arcs[c])]
            self.shared[key] = found
        return self.shared[key]

    def replaced(self, p: State, before: str = "") -> Iterator[tuple[str, str]]:
        """Pairs of accepted texts that differ in one character."""
        for (a, after_a), (b, after_b) in itertools.combinations(p.arcs.items(), 2):
            for rest in self.common(after_a, after_b):
                yield before + a + rest, before + b + rest
        for c, after in p.arcs.items():
            yield from self.replaced(after, before + c)

    def inserted(self, p: State, q: State, before: str = "") -> Iterator[tuple[str, str]]:
        """Pairs where the text of ``q`` has one character more than that of ``p``.

        Within a run of equal characters, the last one counts as inserted.
        """
        for c, after in q.arcs.items():
            for rest in self.common(p, after):
                if not rest.startswith(c):
                    yield before + rest, before + c + rest
            if c in p.arcs:
                yield from self.inserted(p.arcs[c], after, before + c)


def _dealt(words: DataFrame, min_chars: int) -> DataFrame:
    """(side, size, half, rest, n): each word in the partitions of its halves.

    ``size`` is the length of the shorter word of a pair, so a word of length
    L stands in the partitions of size L and, as the longer one, of L - 1.
    """
    word, length = F.col("word"), F.char_length("word")
    sized = words.withColumn("size", F.explode(F.array(length, length - 1))).where(F.col("size") >= min_chars)
    head = F.floor(F.col("size") / 2).cast("int")
    tail = F.col("size") - head
    first = F.struct(F.lit(0).alias("side"), F.substring(word, F.lit(1), head).alias("half"),
                     F.substring(word, head + 1, length).alias("rest"))
    last = F.struct(F.lit(1).alias("side"), F.substring(word, length - tail + 1, tail).alias("half"),
                    F.substring(word, F.lit(1), length - tail).alias("rest"))
    return sized.select("size", "n", F.explode(F.array(first, last)).alias("p")).select("p.*", "size", "n")


def _near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per word and partition: how many words are near, and the most frequent."""
    columns = ["side", "size", "half", "rest", "n"]
    rows = (row for batch in batches for row in zip(*[batch[c].tolist() for c in columns]))
    out = []
    for (side, size, half), group in itertools.groupby(rows, key=lambda r: r[:3]):
        counts = {r[3]: r[4] for r in group}
        if len(counts) < 2:
            continue
        short = size - len(half)
        texts = sorted(counts)
        partition = Partition()
        sides = [partition.acceptor(x) if x else None
                 for x in ([t for t in texts if len(t) == short], [t for t in texts if len(t) > short])]
        pairs = partition.replaced(sides[0]) if sides[0] else iter(())
        if all(sides):
            more = partition.inserted(*sides)
            # Pairs that agree in both halves belong to the first one.
            pairs = itertools.chain(pairs, more if side == 0 else (p for p in more if not p[1].startswith(p[0])))
        best = {}
        for a, b in pairs:
            for x, y in ((a, b), (b, a)):
                n, top = best.get(x, (0, (0, "")))
                best[x] = n + 1, min(top, (-counts[y], y))
        whole = (lambda t: half + t) if side == 0 else (lambda t: t + half)
        out += [(whole(x), n, whole(y), -rank) for x, (n, (rank, y)) in best.items()]
        if len(out) >= BATCH_ROWS:
            yield pd.DataFrame(out, columns=["word", "n_near", "form", "form_n"])
            out = []
    yield pd.DataFrame(out, columns=["word", "n_near", "form", "form_n"])


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each word's chain of forms.

    A form is at least twice as frequent as its word, so chains are short;
    each round doubles the steps taken.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(ahead, "root", "left").select("word", "root", "next"), "spelling-roots")
        if moved.where("next is not null").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, min_chars: int = 5, min_count: int = 3, word_col: str = "word") -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every frequent word.

    ``words`` has one row per occurrence.  Words of at least ``min_chars``
    characters found at least ``min_count`` times take part; ``n`` is their
    count and ``n_near`` the number of words one edit away.  ``form`` is the
    most frequent of these, ties going to the first in code-point order, if
    it occurs at least twice as often as the word.  ``root`` is where the
    forms lead to in the end, or the word itself.

    Null words are left out.  A word without a form has null ``form`` and
    ``form_n``.
    """
    if min_chars < 1:
        raise ValueError("words need at least one character")
    counts = stored(words.where(F.char_length(word_col) >= min_chars).groupBy(F.col(word_col).alias("word"))
                    .agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "spelling-vocabulary")
    key = ["side", "size", "half"]
    near = (_dealt(counts, min_chars).repartition(*key).sortWithinPartitions(*key)
            .select(*key, "rest", "n").mapInPandas(_near, "word string, n_near long, form string, form_n long"))
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                    F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best"))
    is_form = -F.col("best.rank") >= 2 * F.col("n")
    found = stored(counts.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.rank")).alias("form_n")), "spelling-forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
