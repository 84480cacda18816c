"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewatch.session import checkpoint_dir

# The white space that separates words: blank, tab, newline, vertical tab,
# form feed and carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns an operator is about to add, in any case."""
    taken = {n.lower() for n in names}
    return df.drop(*[c for c in df.columns if c.lower() in taken])


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; every other letter stays as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage: later steps and lost executors read the files.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(lengths, most: int):
    """Consecutive (start, stop) row ranges of about ``most`` characters each.

    A row longer than ``most`` gets a range of its own, so the memory of a
    step follows the slice and not the Arrow batch.
    """
    start, held = 0, 0
    for i, n in enumerate(lengths):
        if i > start and held + n > most:
            yield start, i
            start, held = i, 0
        held += n
    if start < len(lengths):
        yield start, len(lengths)


# Bits of a filter; with many more values than this it lets most through,
# and the join that follows it drops them.
FILTER_BITS = 1 << 24


def bit_filter(df: DataFrame, column: str) -> np.ndarray:
    """A filter of fixed size over the long values of ``column``."""
    place = F.pmod(F.col(column), F.lit(FILTER_BITS))
    rows = (df.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    # Bucket n holds the values 32768 * (n - 1) + 1 to 32768 * n.
    table = np.zeros((FILTER_BITS // 32768 + 2, 4096), np.uint8)
    for r in rows:
        table[r["bucket"]] = np.frombuffer(r["bits"], np.uint8)
    return table


def may_hold(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the int64 ``values`` the filter lets through."""
    at = values % FILTER_BITS
    bucket, bit = np.where(at > 0, 1 + (at - 1) // 32768, 0), np.where(at > 0, (at - 1) % 32768, 0)
    return (table[bucket, bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def largest_counts(df: DataFrame, most: int, count_col: str = "n") -> DataFrame:
    """Rows of the highest counts, at most ``most`` of them.

    The cut lies between two levels of the count, eight to every doubling, so
    rows of equal counts stay or go together.
    """
    level = F.floor(F.log2(count_col) * 8)
    held, cut = 0, None
    for r in df.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        held += r["count"]
        if held > most:
            break
        cut = r["level"]
    return df.where(level >= cut) if cut is not None else df.where("false")
