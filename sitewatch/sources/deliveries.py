"""Dropping repeated deliveries of rows with large columns."""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.session import checkpoint_dir


def first_deliveries(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per ``key``, where rows of equal keys are copies of each other.

    Only keys and file positions are grouped, and only the few repeated keys
    are joined back, so large columns are not shuffled to find copies.  Rows
    that do not come from Parquet files have no position; their copies are
    found by comparing whole rows.
    """
    try:
        placed = df.withColumn("__at", F.struct("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        return df.distinct()
    spark = df.sparkSession
    repeated = (placed.groupBy(*key).agg(F.min("__at").alias("__first"), F.count("*").alias("__n"))
                .where("__n > 1").drop("__n"))
    # Stored, the table has a known size before the join is planned.
    path = os.path.join(checkpoint_dir(spark), f"repeated-keys-{uuid.uuid4().hex}")
    repeated.write.parquet(path)
    repeated = spark.read.schema(repeated.schema).parquet(path).select(
        "__first", *[F.col(c).alias(f"__key_{i}") for i, c in enumerate(key)])
    same = [F.col(c).eqNullSafe(F.col(f"__key_{i}")) for i, c in enumerate(key)]
    return (placed.join(repeated, same, "left")
            .where(F.col("__first").isNull() | (F.col("__first") == F.col("__at"))).select(*df.columns))
