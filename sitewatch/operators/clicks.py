"""Click log rollups and search-result hit counting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_KEY = ["site", "file_date"]


def newest_file_date(rows: DataFrame) -> dt.date | None:
    """The newest file date of the log (one scalar)."""
    return rows.agg(F.max("file_date")).first()[0]


def click_log_window(rows: DataFrame, days: int = 7, as_of=None) -> DataFrame:
    """Log rows of files dated as_of - (days - 1) .. as_of (default: newest)."""
    if as_of is None:
        as_of = newest_file_date(rows)
        if as_of is None:
            return rows.limit(0)
    end = F.lit(as_of).cast("date")
    start = F.date_sub(end, days - 1)
    return rows.where(F.col("file_date").between(start, end))


def clicks_by_engine(rows: DataFrame) -> DataFrame:
    """Clicks per site, file day and engine, ranked largest first."""
    w = Window.partitionBy(*DAY_KEY).orderBy(F.desc("clicks"), F.asc("engine"))
    return (rows.groupBy(*DAY_KEY, "engine").agg(F.sum("clicks").cast("long").alias("clicks"))
            .withColumn("engine_rank", F.row_number().over(w).cast("int")))


def top_engine(by_engine: DataFrame) -> DataFrame:
    """The engine with most clicks per site and day (ties: name ascending)."""
    return by_engine.where(F.col("engine_rank") == 1).select(*DAY_KEY, "engine", "clicks")


def click_day_summary(rows: DataFrame) -> DataFrame:
    """Total clicks, distinct engines and distinct runs per site and day.

    The legacy empty run time counts as one run.
    """
    return (rows.groupBy(*DAY_KEY)
            .agg(F.sum("clicks").cast("long").alias("total_clicks"),
                 F.count_distinct("engine").alias("engines"),
                 F.count_distinct("run_timestamp").alias("runs")))


def click_trend(window_rows: DataFrame) -> DataFrame:
    """Clicks per site, row date and engine (a null date is its own group)."""
    return (window_rows.groupBy("site", "date", "engine")
            .agg(F.sum("clicks").cast("long").alias("clicks")))


def click_run_totals(rows: DataFrame) -> DataFrame:
    """Per site and run: total clicks and 'engine=count' sorted by engine."""
    per_engine = (rows.groupBy("site", "run_timestamp", "engine")
                  .agg(F.sum("clicks").cast("long").alias("clicks")))
    return (per_engine.groupBy("site", "run_timestamp")
            .agg(F.sum("clicks").cast("long").alias("total_clicks"),
                 F.sort_array(F.collect_list(F.struct(F.col("engine").cast("binary").alias("k"),
                                                      "engine", "clicks"))).alias("parts"))
            .select("site", "run_timestamp", "total_clicks",
                    F.array_join(F.transform("parts", lambda p: F.concat(
                        p["engine"], F.lit("="), p["clicks"].cast("string"))), ", ").alias("breakdown")))


def result_hits_by_engine(results: DataFrame, engines=None) -> DataFrame:
    """Per run and listed engine: distinct stored result links containing
    the site's domain (case-sensitive); listed engines without hits get 0.

    No link is opened.  Without ``engines``, the engines of all results are
    listed: one row holds them, and every run gets a row for each.
    """
    distinct = results.distinct()
    runs = distinct.select("site", "run_timestamp").distinct()
    if engines is None:
        runs = runs.join(results.agg(F.collect_set("engine").alias("engines")))
    else:
        runs = runs.withColumn("engines", F.array(*[F.lit(e) for e in engines]).cast("array<string>"))
    grid = runs.select("site", "run_timestamp", F.explode("engines").alias("engine"))
    hits = (distinct.where(F.col("href").isNotNull() & F.col("href").contains(F.col("site")))
            .groupBy("site", "run_timestamp", "engine")
            .agg(F.count(F.lit(1)).alias("hits")))
    return (grid.join(hits, ["site", "run_timestamp", "engine"], "left")
            .select("site", "run_timestamp", "engine",
                    F.coalesce("hits", F.lit(0)).cast("long").alias("hits")))
