"""Readers of the input tables with declared schemas.

Every table lives as ``<data_dir>/<name>.parquet`` (a file or a folder).  The
reader checks the stored schema against the declared one before any job
runs, so a missing column or a wrong type stops the job before it writes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sitewatch.sources import schemas


class SchemaMismatch(ValueError):
    """The stored table does not carry the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _comparable(dtype: T.DataType) -> str:
    # Stored timestamps may be written with or without a time zone; both
    # hold instants and read the same way.
    text = dtype.simpleString()
    return text.replace("timestamp_ntz", "timestamp")


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch when a declared column is missing or mistyped."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif _comparable(stored[field.name]) != _comparable(field.dataType):
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str,
               declared: T.StructType | None = None) -> DataFrame:
    """Read one input table, checked against its declared schema.

    Only the declared columns are returned, in declared order, so column
    pruning reaches the Parquet scan.
    """
    declared = declared or schemas.TABLES[name]
    df = spark.read.parquet(table_path(data_dir, name))
    check_schema(df, declared, name)
    out = df.select(*[f.name for f in declared.fields])
    for field in declared.fields:
        if out.schema[field.name].dataType != field.dataType:
            out = out.withColumn(field.name, out[field.name].cast(field.dataType))
    return out


def site_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_registry")


def page_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_fetches")


def traffic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traffic_events")


def click_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_log_lines")


def search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_results")


def analytics_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "analytics_export")


def stored_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_audits")


def stored_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_keywords")
