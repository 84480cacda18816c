"""Idempotent sinks for ``foreachBatch``.

Structured Streaming re-runs a micro-batch after a failure with the same
batch id and the same input.  Both sinks below give the same table when a
batch is applied twice, which makes the end-to-end result exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.sources.sinks import merge_by_key, read_if_present


def upsert_batch(batch: DataFrame, path: str, keys: list[str], partition_cols: list[str]) -> None:
    """Merge a micro-batch into a Parquet table by key (new rows win)."""
    merge_by_key(batch.sparkSession, batch, path, keys, partition_cols, "stream-merge")


def _latest_version(spark, path: str, before: int | None = None):
    table = read_if_present(spark, path)
    if table is None:
        return None
    versions = table.select("version")
    if before is not None:
        versions = versions.where(F.col("version") < before)
    return versions.agg(F.max("version")).first()[0]


def read_versioned(spark, path: str, schema) -> DataFrame:
    """The newest complete version of a versioned table (empty if none)."""
    latest = _latest_version(spark, path)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).where(F.col("version") == latest).select(*schema.fieldNames())


def write_version(table: DataFrame, path: str, version: int) -> None:
    """Write ``table`` as version ``version``, replacing only that version."""
    (table.withColumn("version", F.lit(version).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("version").parquet(path))


def previous_version(spark, path: str, version: int, schema) -> DataFrame:
    """The newest version older than ``version`` (empty if none)."""
    latest = _latest_version(spark, path, before=version)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).where(F.col("version") == latest).select(*schema.fieldNames())


def upsert_versioned(batch: DataFrame, path: str, keys: list[str], batch_id: int, schema,
                     staging: str) -> None:
    """Merge a micro-batch into a small table kept as one version per batch.

    The previous version's rows whose key is in the batch are replaced; the
    result is staged at ``staging`` and written as version ``batch_id``, so
    replaying a batch rewrites the same version.
    """
    spark = batch.sparkSession
    current = previous_version(spark, path, batch_id, schema)
    updates = batch.select(*schema.fieldNames())
    merged = current.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
    merged.write.mode("overwrite").parquet(staging)
    write_version(spark.read.parquet(staging), path, batch_id)
