"""Sampling of documents so that their tokens follow target shares.

Documents are counted in cells of source, language and topic.  Iterative
proportional fitting scales the cells' token weights to the target share of
every source, then of every language, then of every topic, until all three
hold at once.  A document is then kept with the probability of its cell.
All steps are DataFrame operations; only the table of cells is iterated on.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitewatch.llm.common import BLANKS, stored, without

NONE = "(none)"
# Sweeps between two looks at the change.
SWEEPS_A_ROUND = 5


def word_count(text: Column) -> Column:
    """Number of blank-separated words; 0 for null and blank texts."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(F.coalesce(F.length(trimmed), F.lit(0)) == 0, 0).otherwise(
        F.size(F.split(trimmed, "[ \t\n\x0b\x0c\r]+"))).cast("long")


def text_kind(text: Column) -> Column:
    """A coarse topic taken from the text: tables and markup, notes, prose, long reads."""
    n = F.char_length(text)
    marks = n - F.char_length(F.translate(text, "|#*$%&<>", ""))
    return (F.when(n.isNull() | (n == 0), "empty").when(marks * 50 > n, "tables and markup")
            .when(n < 600, "notes").when(n < 6000, "prose").otherwise("long reads"))


def flattened_shares(cells: DataFrame, dimensions: list[str], power: float) -> DataFrame:
    """Targets (dimension, value, share): each value's token share to ``power``.

    Powers under 1 raise small sources, languages and topics against large
    ones; power 1 keeps the shares as they are.
    """
    def one(d: str) -> DataFrame:
        sums = cells.groupBy(F.col(d).alias("value")).agg(F.sum("tokens").alias("n")).where("n > 0")
        return sums.select(F.lit(d).alias("dimension"), "value", F.pow(F.col("n").cast("double"), F.lit(power)).alias("share"))

    return reduce(DataFrame.union, map(one, dimensions))


def _sweep(cells: DataFrame, dimensions: list[str], most: float) -> DataFrame:
    """Scale the factors to the goals of every dimension in turn."""
    for d in dimensions:
        now = F.sum(F.col("tokens") * F.col("factor")).over(Window.partitionBy(d))
        scale = F.when(F.col("__now") > 0, F.coalesce(f"__goal{d}", F.lit(0.0)) / F.col("__now")).otherwise(1.0)
        cells = (cells.withColumn("__now", now)
                 .withColumn("factor", F.least(F.lit(most), F.col("factor") * scale)).drop("__now"))
    return cells


def rake(cells: DataFrame, targets: DataFrame, dimensions: list[str], most: float, tolerance: float = 0.01,
         max_sweeps: int = 25) -> DataFrame:
    """``cells`` plus ``factor``, which brings token weights to the targets.

    ``targets`` has (dimension, value, share); shares of a dimension are
    scaled to add up to 1, values without a target get weight 0, and values
    without tokens are left out.  No factor exceeds ``most``: a value that
    would need more gets what it can, and the others keep their proportions.
    Sweeps end when one changes no factor by more than ``tolerance``,
    relative to it; this is looked at after every few sweeps.  A warning tells
    when factors still change after ``max_sweeps``.

    ``cells`` has one row per combination of values in use, however many
    documents there are.  It stays in one partition, so sweeps need no shuffle.
    """
    names, cells = cells.columns, cells.coalesce(1)
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    if not total:
        return cells.withColumn("factor", F.lit(1.0))
    fitted = cells.withColumn("factor", F.lit(1.0))
    for d in dimensions:
        present = cells.where("tokens > 0").select(F.col(d).alias("value")).distinct()
        found = targets.where(F.col("dimension") == d).join(present, "value")
        whole = found.agg(F.sum("share")).first()[0] or 1.0
        fitted = fitted.join(found.select(F.col("value").alias(d), (F.col("share") * total / whole).alias(f"__goal{d}")),
                             d, "left")
    fitted = stored(fitted, "mixing-goals")
    change = F.max(F.when((F.col("tokens") > 0) & (F.col("__before") > 0),
                          F.abs(F.col("factor") / F.col("__before") - 1)))
    for _ in range(0, max_sweeps, SWEEPS_A_ROUND):
        fitted = fitted.drop("__before").coalesce(1)
        for _ in range(SWEEPS_A_ROUND - 1):
            fitted = _sweep(fitted, dimensions, most)
        # Stored after each round, the plan does not grow with the sweeps.
        fitted = stored(_sweep(fitted.withColumn("__before", F.col("factor")), dimensions, most), "mixing-cells")
        if (fitted.agg(change).first()[0] or 0.0) <= tolerance:
            break
    else:
        warnings.warn(f"after {max_sweeps} sweeps the factors still change by more than {tolerance:g}; "
                      "the sample may miss its targets")
    return fitted.select(*names, "factor")


def mix(docs: DataFrame, topic: Column | None = None, targets: DataFrame | None = None, power: float = 0.8,
        keep: float = 0.6, seed: int = 17, source_col: str = "source", lang_col: str = "lang", id_col: str = "doc_id",
        text_col: str = "text") -> DataFrame:
    """``docs`` plus ``topic``, ``n_tokens``, ``keep_probability`` and ``sampled``.

    The sample is expected to hold the share ``keep`` of all tokens, spread
    by the target shares of ``targets``: (dimension, value, share) rows for
    the dimensions source, lang and topic.  A value too rare for its target
    is kept whole.  Without ``targets`` the shares are the present ones,
    flattened by ``power``.

    * A null source, language or topic counts as the value "(none)".
    * Empty texts have no tokens and follow the factor of their cell.
    * The draw is a hash of id and text: reruns repeat it, and repeated rows
      stay or go together.
    * Columns named like the new ones are replaced.
    """
    docs = without(docs, "topic", "n_tokens", "keep_probability", "sampled")
    dimensions = ["__source", "__lang", "__topic"]
    value = lambda c: F.coalesce(c.cast("string"), F.lit(NONE))
    marked = docs.withColumns({
        "__source": value(F.col(source_col)), "__lang": value(F.col(lang_col)),
        "__topic": value(text_kind(F.col(text_col)) if topic is None else topic),
        "n_tokens": word_count(F.col(text_col))})
    cells = stored(marked.groupBy(*dimensions).agg(F.sum("n_tokens").alias("tokens")).coalesce(8),
                   "mixing-counts").coalesce(1)
    if targets is None:
        targets = flattened_shares(cells, dimensions, power)
    else:
        name = F.create_map(*[F.lit(x) for p in zip(("source", "lang", "topic"), dimensions) for x in p])
        targets = targets.withColumn("dimension", name[F.col("dimension")])
    fitted = rake(cells, targets, dimensions, most=1 / keep).select(
        *dimensions, F.least(F.lit(1.0), F.col("factor") * keep).alias("keep_probability"))
    draw = F.pmod(F.xxhash64(F.lit(seed), id_col, text_col), F.lit(1 << 40)) / float(1 << 40)
    return (marked.join(fitted, dimensions).select(
        *[F.col(f"`{c}`") for c in docs.columns], F.col("__topic").alias("topic"), "n_tokens", "keep_probability")
        .withColumn("sampled", draw < F.col("keep_probability")))
