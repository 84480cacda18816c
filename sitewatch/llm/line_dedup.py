"""Removal of lines that many documents share.

Every line gets a key: the line without white space at either end, A-Z in
lower case.  Keys are hashed, the distinct documents of each hash counted,
and the lines of keys found in too many documents dropped everywhere but in
one document.  The lines that stay are joined again by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewatch.llm.common import BLANKS, lower_ascii, stored, without

MIN_CHARS = 40
MIN_DOCS = 5


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _keys(text: Column, min_chars: int) -> Column:
    """Per line the two hashes of its key; null for short lines.

    96 bits keep different lines apart in corpora of many billion lines.
    """
    trimmed = F.transform(_lines(text), lambda line: F.btrim(line, F.lit(BLANKS)))
    lowered = F.transform(trimmed, lambda k: F.when(F.char_length(k) >= min_chars, lower_ascii(k)))
    return F.transform(lowered, lambda k: F.when(
        k.isNotNull(), F.struct(F.xxhash64(k).alias("a"), F.hash(k).alias("b"))))


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without shared lines, plus ``n_lines`` and ``n_dropped``.

    A key of at least ``min_chars`` characters found in at least ``min_docs``
    documents keeps its lines only in the document with the largest id.
    ``n_lines`` counts lines before dropping.  All rows and other columns
    stay; columns named like the two new ones are replaced.

    * A null or empty text is one empty line; a null text stays null.
    * Rows with the same id count as one document.  A row without an id is
      counted in no document and never keeps a shared line.
    * A document that loses all lines keeps its row with an empty text.
    """
    docs = without(docs, "n_lines", "n_dropped")
    # A row is found again by its id and a hash of its text, so repeated
    # ids with different texts keep their own positions.
    row = [F.col(id_col).alias("__id"), F.xxhash64(text_col).alias("__text")]
    lines = (docs.select(*row, F.posexplode(_keys(F.col(text_col), min_chars)).alias("pos", "key"))
             .where("key is not null").select("__id", "__text", "pos", "key.a", "key.b"))
    # Stored, the few shared keys are a join side of known size: Spark sends
    # them to all tasks, or splits the lines of a key that fills a partition.
    shared = stored(lines.groupBy("a", "b")
                    .agg(F.count_distinct("__id").alias("n"), F.max("__id").alias("keeper"))
                    .where(F.col("n") >= min_docs).select("a", "b", "keeper"), "shared-lines")
    drops = (lines.join(shared, ["a", "b"])
             .where(~F.col("__id").eqNullSafe(F.col("keeper")))
             .groupBy("__id", "__text").agg(F.collect_set("pos").alias("__drop")))

    keyed = docs.withColumns({"__i": F.col(id_col), "__t": F.xxhash64(text_col)})
    joined = keyed.join(drops, F.col("__i").eqNullSafe(F.col("__id")) & (F.col("__t") == F.col("__text")), "left")
    all_lines = _lines(F.col(text_col))
    stays = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("__drop"))
    kept = F.array_join(F.transform(stays, lambda i: F.get(all_lines, i)), "\n")
    return joined.select(
        *[(F.when(F.col("__drop").isNull(), F.col(c)).otherwise(kept).alias(c) if c == text_col else F.col(f"`{c}`"))
          for c in docs.columns],
        F.size(all_lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("__drop"), F.lit(0)).cast("long").alias("n_dropped"))
