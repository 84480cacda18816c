"""Streaming jobs: the technical audit, daily click trends and daily traffic
kept current while new input files arrive.

Each job reads a folder (or glob) of Parquet files as a file stream, keeps
its progress and state in a checkpoint location, and writes through an
idempotent ``foreachBatch`` sink, so stopping and restarting at any point
neither loses nor repeats input.  ``trigger_once=True`` processes what is
available and stops (``availableNow``); otherwise the query keeps running.
"""

from __future__ import annotations

import os
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from sitewatch.operators import audit as A
from sitewatch.session import checkpoint_dir, fresh_output_dir
from sitewatch.sources import schemas, sinks as report_sinks
from sitewatch.sources.click_log import read_click_log
from sitewatch.sources.tables import table_path
from sitewatch.streaming import sinks, visitors

CLICK_HORIZON_DAYS = 14


def _file_stream(spark: SparkSession, source: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if os.path.basename(source).endswith(".parquet") and "*" not in source:
        # A single table file: stream it through a glob of its own name.
        reader = reader.option("basePath", os.path.dirname(source))
        source = source[:-1] + "[" + source[-1] + "]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(query_writer, trigger_once: bool):
    if trigger_once:
        query = query_writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return query_writer.start()


# -- technical audit ----------------------------------------------------------

def audit_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                 trigger_once: bool = True, max_files_per_trigger: int | None = None):
    """Keep the technical audit table current as stored responses arrive.

    Rows are audited in the stream without state; each batch is merged into
    the table by (site, report_date, url), so copies arriving in different
    batches, and replays of a batch, leave one row per key.
    """
    stream = _file_stream(spark, source, schemas.PAGE_FETCHES, max_files_per_trigger)
    audited = A.audit_rows(A.typed_fetches(stream))

    def merge(batch: DataFrame, batch_id: int) -> None:
        sinks.upsert_batch(batch, table, A.PAGE_KEY, A.CRAWL_KEY)

    writer = (audited.writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    return _run(writer, trigger_once)


AUDIT_TABLE = T.StructType([T.StructField("site", T.StringType()),
                            T.StructField("report_date", T.DateType())] + schemas.AUDIT_FIELDS)


def audit_stream_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the audit stream over the stored responses and return the table."""
    out_dir = out_dir or fresh_output_dir(spark, "audit-stream")
    table = os.path.join(out_dir, "audit")
    audit_stream(spark, table_path(data_dir, "page_fetches"), table, os.path.join(out_dir, "checkpoint"))
    return report_sinks.read_report(spark, table, AUDIT_TABLE)


# -- click trend ----------------------------------------------------------------

CLICK_TREND = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("engine", T.StringType()),
    T.StructField("clicks", T.LongType()),
])


def click_trend_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                       horizon_days: int = CLICK_HORIZON_DAYS, trigger_once: bool = True,
                       max_files_per_trigger: int | None = None):
    """Daily clicks per site, row date and engine, kept current as click log
    lines arrive.

    The horizon is the watermark on the row date: state of older days is
    dropped and rows older than the watermark may be ignored.  Updated
    totals of each batch are merged into the table by key, as a new version
    of the table per batch id (read it with ``sinks.read_versioned``).
    """
    lines = _file_stream(spark, source, schemas.CLICK_LOG_LINES, max_files_per_trigger)
    rows = (read_click_log(lines).where(F.col("date").isNotNull())
            .withColumn("day", F.col("date").cast("timestamp"))
            .withWatermark("day", f"{horizon_days} days"))
    totals = (rows.groupBy("site", "day", "engine")
              .agg(F.sum("clicks").cast("long").alias("clicks"))
              .select("site", F.to_date("day").alias("date"), "engine", "clicks"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Daily totals per site and engine form a small table: each batch
        # writes a whole new version of it, keyed by the batch id.
        staging = os.path.join(checkpoint_dir(batch.sparkSession), f"click-trend-{uuid.uuid4().hex}")
        sinks.upsert_versioned(batch, table, ["site", "date", "engine"], batch_id, CLICK_TREND, staging)

    writer = (totals.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    return _run(writer, trigger_once)


def click_trend_stream_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the click trend stream over the stored log lines; return the table."""
    out_dir = out_dir or fresh_output_dir(spark, "click-trend-stream")
    table = os.path.join(out_dir, "trend")
    click_trend_stream(spark, table_path(data_dir, "click_log_lines"), table,
                       os.path.join(out_dir, "checkpoint"))
    return sinks.read_versioned(spark, table, CLICK_TREND)


# -- daily traffic ----------------------------------------------------------------

DAILY_TRAFFIC = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("sessions", T.LongType()),
    T.StructField("totalUsers", T.LongType()),
    T.StructField("screenPageViews", T.LongType()),
    T.StructField("newUsers", T.LongType()),
])

_DELTA = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("d_sessions", T.LongType()),
    T.StructField("d_users", T.LongType()),
    T.StructField("d_views", T.LongType()),
    T.StructField("d_new", T.LongType()),
])

def daily_traffic_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                         trigger_once: bool = True, max_files_per_trigger: int | None = None):
    """Daily sessions, users, page views and new users per site, kept
    current as visitor events arrive, however late.

    Each visitor's distinct events live in keyed state (repeated deliveries
    are dropped by event id there).  A batch re-sessionizes only the visitors
    it touches and emits the change of their per-day contribution; the
    changes are summed per (site, date) and applied to the daily table, which
    is written as a new version per batch id so a replayed batch is applied
    once.
    """
    events = _file_stream(spark, source, schemas.TRAFFIC_EVENTS, max_files_per_trigger)
    # The watermark on the arrival time tells each visitor which days are
    # final.  Files may be picked up out of order, for example after a bulk
    # copy, so it stays three days behind the newest arrival.
    prepared = events.withWatermark("received_at", "3 days").select(
        "site", "user_id", "event_id", "received_at",
        F.unix_micros("ts").alias("ts_micros"),
        (F.col("event_type") == "view").cast("long").alias("is_view"))
    # Python workers get the state function by value, so the job needs no
    # package installed on the executors.
    cloudpickle.register_pickle_by_value(visitors)
    deltas = prepared.groupBy("site", "user_id").applyInPandasWithState(
        visitors.visitor_update, _DELTA, visitors.VISITOR_STATE, "append", GroupStateTimeout.EventTimeTimeout)

    def apply(batch: DataFrame, batch_id: int) -> None:
        bs = batch.sparkSession
        change = (batch.groupBy("site", "date")
                  .agg(*[F.sum(c).alias(c) for c in ("d_sessions", "d_users", "d_views", "d_new")]))
        current = sinks.previous_version(bs, table, batch_id, DAILY_TRAFFIC)
        merged = (current.join(change, ["site", "date"], "full_outer")
                  .select("site", "date",
                          *[(F.coalesce(F.col(m), F.lit(0)) + F.coalesce(F.col(d), F.lit(0))).cast("long").alias(m)
                            for m, d in (("sessions", "d_sessions"), ("totalUsers", "d_users"),
                                         ("screenPageViews", "d_views"), ("newUsers", "d_new"))])
                  .where(F.col("totalUsers") > 0))
        staged = os.path.join(checkpoint_dir(bs), f"daily-traffic-{batch_id}-{uuid.uuid4().hex}")
        merged.write.mode("overwrite").parquet(staged)
        sinks.write_version(bs.read.parquet(staged), table, batch_id)

    writer = (deltas.writeStream.outputMode("append").foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    return _run(writer, trigger_once)


def daily_traffic_stream_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the daily traffic stream over the stored events; return the table."""
    out_dir = out_dir or fresh_output_dir(spark, "daily-traffic-stream")
    table = os.path.join(out_dir, "daily")
    daily_traffic_stream(spark, table_path(data_dir, "traffic_events"), table,
                         os.path.join(out_dir, "checkpoint"))
    return sinks.read_versioned(spark, table, DAILY_TRAFFIC)
