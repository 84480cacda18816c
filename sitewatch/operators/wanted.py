"""Narrowing rows with large columns to wanted keys without shuffling them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of the filter; with many more keys than this it lets most rows through.
FILTER_BITS = 1 << 24


def maybe_wanted(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``df`` whose key is in ``keys``, and a few others.

    The caller joins the keys again once the large columns are reduced.  Here
    they become a bitmap of fixed size (2 MB at most), so the rows stay where
    they are read, however many keys there are.
    """
    place = F.pmod(F.xxhash64(*on), F.lit(FILTER_BITS))
    bits = (keys.groupBy(F.bitmap_bucket_number(place).alias("__bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("__bits")))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("__bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = (F.bitmap_bucket_number(place) == F.col("__bucket")) & (F.getbit(byte, (at % 8).cast("int")) == 1)
    return df.join(F.broadcast(bits), found, "left_semi")
