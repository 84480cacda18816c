"""Bounded random samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASHES = 1 << 40


def fitting(sizes: dict[object, list[tuple[int, int]]], max_chars: int) -> list[int]:
    """Hashes of the texts to take, from (hash, characters) of each label.

    Every label has an equal part of ``max_chars``, and what it leaves over
    goes to labels with more text.  Texts that do not fit are passed over;
    a label of which no text fits gives its shortest.
    """
    kept, left = [], max_chars
    by_size = sorted(sizes.values(), key=lambda texts: sum(n for _, n in texts))
    for done, texts in enumerate(by_size):
        part, held = left // (len(by_size) - done), 0
        for hashed, n in sorted(texts):
            if held + n <= part:
                kept.append(hashed)
                held += n
        if not held and (full := [(n, hashed) for hashed, n in texts if n]):
            held, hashed = min(full)
            kept.append(hashed)
        left -= min(held, part)
    return kept


def labelled_sample(docs: DataFrame, labels: DataFrame, max_docs: int, max_chars: int,
                    id_col: str, text_col: str, label_col: str) -> tuple[list[tuple[str, object]], dict]:
    """Whole texts and labels of at most about ``max_docs`` documents.

    Also returns how many labelled rows each label value has in all.

    Labels are thinned evenly within each label value by a hash of the id,
    so every value gets an equal part of the bound and a rerun gives the same
    sample.  The thinned ids are few by construction and are broadcast; texts
    are fetched up to ``max_chars`` characters in total, in equal parts too.
    """
    labels = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("__id"), F.col(label_col).alias("__label"))
    counts = {r["__label"]: r["count"] for r in labels.groupBy("__label").count().collect()}
    if not counts:
        return [], {}
    each = max(1, max_docs // len(counts))
    shares = {k: min(1.0, each / n) for k, n in counts.items()}
    hashed = F.pmod(F.xxhash64("__id"), F.lit(HASHES))
    share = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col("__label"))
    chosen = labels.where(hashed / float(HASHES) < share).withColumn("__hash", hashed).dropDuplicates(["__id"])
    found = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("__id"))
    sizes = defaultdict(list)
    for label, key, n in found.groupBy("__label", "__hash").agg(
            F.sum(F.coalesce(F.char_length(text_col), F.lit(0)))).collect():
        sizes[label].append((key, n))
    rows = found.where(F.col("__hash").isin(fitting(sizes, max_chars))).select("__hash", text_col, "__label").collect()
    # Divided by its share, the hash spreads every label over the whole order.
    return [(r[1] or "", r[2]) for r in sorted(rows, key=lambda r: r[0] / shares[r[2]])], counts
