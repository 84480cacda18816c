"""Ingest jobs: typed, de-duplicated tables written partitioned for reuse.

Every write uses dynamic partition overwrite: a rerun replaces exactly the
partitions present in its input and leaves all others untouched.  Readers
check the declared schema first, so a missing column or a wrong type stops a
job before it writes anything.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.functions.text import utc_date
from sitewatch.session import checkpoint_dir
from sitewatch.sources import schemas
from sitewatch.sources.deliveries import first_deliveries
from sitewatch.sources.tables import check_schema


def write_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace the partitions of ``df`` at ``path`` (others are kept).

    The rows are rebalanced on the partition columns first, so each output
    partition is written by few tasks into few files; adaptive execution
    splits a partition that is too large (a hot site) across several tasks
    and packs small ones together.
    """
    (df.hint("rebalance", *partition_cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols)
     .parquet(path))


def fetch_ingest(fetches: DataFrame, out_path: str) -> DataFrame:
    """Write distinct stored responses partitioned by (site, report_date).

    Returns per crawl the rows read, the distinct rows written and the
    distinct failed fetches.  Copies share (site, report_date, url), so the
    de-duplication is keyed by those three columns.
    """
    check_schema(fetches, schemas.PAGE_FETCHES, "page_fetches")
    declared = fetches.select(*[f.name for f in schemas.PAGE_FETCHES.fields])
    write_partitions(first_deliveries(declared, ["site", "report_date", "url"]), out_path, ["site", "report_date"])
    written = (fetches.sparkSession.read.parquet(out_path)
               .join(declared.select("site", "report_date").distinct(), ["site", "report_date"], "left_semi")
               .groupBy("site", "report_date")
               .agg(F.count(F.lit(1)).alias("rows_written"),
                    F.count_if(F.col("status_code").isNull()).alias("failed_fetches")))
    read = declared.groupBy("site", "report_date").agg(F.count(F.lit(1)).alias("rows_read"))
    return (read.join(written, ["site", "report_date"], "left")
            .select("site", "report_date", "rows_read",
                    F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written"),
                    F.coalesce("failed_fetches", F.lit(0)).cast("long").alias("failed_fetches")))


def traffic_event_ingest(events: DataFrame, out_path: str) -> DataFrame:
    """Write one row per event_id partitioned by (site, UTC event date).

    Returns the written rows, read back.
    """
    check_schema(events, schemas.TRAFFIC_EVENTS, "traffic_events")
    columns = [f.name for f in schemas.TRAFFIC_EVENTS.fields]
    distinct = (events.select(*columns).distinct()
                .withColumn("event_date", utc_date(F.col("ts"))))
    write_partitions(distinct, out_path, ["site", "event_date"])
    # Only the partitions this run wrote: others under the same path may
    # come from earlier runs over other input.
    # Stored, their short list has a known size before the join is planned,
    # and the events read back are not shuffled to meet it.
    spark = events.sparkSession
    touched = distinct.select("site", "event_date").distinct()
    keys_path = os.path.join(checkpoint_dir(spark), f"event-partitions-{uuid.uuid4().hex}")
    touched.write.parquet(keys_path)
    touched = spark.read.schema(touched.schema).parquet(keys_path)
    back = spark.read.parquet(out_path)
    return back.join(touched, ["site", "event_date"], "left_semi").select(*columns, "event_date")
