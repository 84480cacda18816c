"""Typing exported traffic reports whose cells are text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.functions.text import strip_ws

EXPORT_METRICS = ["sessions", "totalUsers", "screenPageViews", "newUsers"]


def whole_number(text):
    """Trimmed text read as a decimal and truncated toward zero; else null."""
    return strip_ws(text).try_cast("decimal(38,10)").try_cast("long")


def read_traffic_export(export: DataFrame) -> DataFrame:
    """Dates from YYYYMMDD (8 digits forming a real date), metrics to whole
    numbers, anything else to null; the original date text is kept."""
    date = F.when(F.col("date").rlike(r"^\d{8}$"), F.try_to_date(F.col("date"), "yyyyMMdd"))
    return export.select(
        "site", F.col("date").alias("raw_date"), date.alias("date"), "page_path",
        *[whole_number(F.col(m)).alias(m) for m in EXPORT_METRICS])
