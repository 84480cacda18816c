"""Jobs over the click-bot log and stored search results."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from sitewatch.operators import clicks as CK
from sitewatch.session import fresh_output_dir
from sitewatch.sources import click_log, tables


def read_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed click rows parsed from the raw log lines."""
    return click_log.read_click_log(tables.click_log_lines(spark, data_dir))


def click_log_window(spark: SparkSession, data_dir: str, days: int = 7, as_of=None) -> DataFrame:
    return CK.click_log_window(read_click_log(spark, data_dir), days, as_of)


def clicks_by_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    return CK.clicks_by_engine(read_click_log(spark, data_dir))


def top_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    return CK.top_engine(CK.clicks_by_engine(read_click_log(spark, data_dir)))


def click_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return CK.click_day_summary(read_click_log(spark, data_dir))


def click_trend(spark: SparkSession, data_dir: str, days: int = 14, as_of=None) -> DataFrame:
    return CK.click_trend(click_log_window(spark, data_dir, days, as_of))


def click_run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return CK.click_run_totals(read_click_log(spark, data_dir))


def result_hits_by_engine(spark: SparkSession, data_dir: str, engines=None) -> DataFrame:
    return CK.result_hits_by_engine(tables.search_results(spark, data_dir), engines)


def click_log_ingest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Typed click table written partitioned by site and file date."""
    out_path = out_path or fresh_output_dir(spark, "clicks")
    return click_log.click_log_ingest(tables.click_log_lines(spark, data_dir), out_path)


def append_click_log(spark: SparkSession, data_dir: str, log_table: str | None = None,
                     runner: str | None = None, engines=None) -> DataFrame:
    """Append each bot run's hit counts to a click log table.

    Without ``log_table`` a new log table is started in the output folder
    from the stored log lines, and the runs are appended to it.
    """
    if log_table is None:
        log_table = os.path.join(fresh_output_dir(spark, "click-log"), "lines")
        tables.click_log_lines(spark, data_dir).write.parquet(log_table)
    runner = runner or f"sitewatch-{uuid.uuid4().hex[:8]}"
    hits = CK.result_hits_by_engine(tables.search_results(spark, data_dir), engines)
    return click_log.append_click_log(hits, log_table, runner)


# Reference SQL (DuckDB) for the click log queries.  Lines are split into
# CSV fields with a pattern that knows double-quoted fields.

CLICK_ROWS_SQL = r"""
WITH s AS (
  SELECT file_path, line_no, line,
         list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
                        lambda f: CASE WHEN f LIKE '"%"' AND length(f) >= 2
                                  THEN replace(f[2:-2], '""', '"') ELSE f END) AS f
  FROM click_log_lines),
k AS (
  SELECT *, len(f) AS nf FROM s
  WHERE line <> '' AND len(f) >= 4 AND lower(trim(f[1], E' \t\n\r\x0b\x0c')) <> 'date')
SELECT file_path, line_no,
       try_cast(nullif(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS file_date,
       CASE WHEN regexp_full_match(f[1], '\d{4}-\d{2}-\d{2}') THEN try_cast(f[1] AS DATE) END AS date,
       CASE WHEN nf = 4 THEN '' ELSE f[2] END AS run_timestamp,
       CASE WHEN nf = 4 THEN f[2] ELSE f[3] END AS site,
       CASE WHEN nf = 4 THEN f[3] ELSE f[4] END AS engine,
       coalesce(CAST(trunc(try_cast(trim(CASE WHEN nf = 4 THEN f[4] ELSE f[5] END, E' \t\n\r\x0b\x0c') AS DECIMAL(38,10))) AS BIGINT), 0) AS clicks
FROM k
"""

READ_CLICK_LOG_SQL = CLICK_ROWS_SQL

CLICKS_BY_ENGINE_SQL = f"""
WITH r AS ({CLICK_ROWS_SQL}),
g AS (SELECT site, file_date, engine, sum(clicks) AS clicks FROM r GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY site, file_date ORDER BY clicks DESC, engine) AS INTEGER) AS engine_rank
FROM g
"""

TOP_ENGINE_SQL = f"""
SELECT site, file_date, engine, clicks FROM ({CLICKS_BY_ENGINE_SQL}) WHERE engine_rank = 1
"""

CLICK_DAY_SUMMARY_SQL = f"""
SELECT site, file_date, sum(clicks) AS total_clicks, count(DISTINCT engine) AS engines,
       count(DISTINCT run_timestamp) AS runs
FROM ({CLICK_ROWS_SQL}) GROUP BY ALL
"""

CLICK_LOG_WINDOW_SQL = f"""
WITH r AS ({CLICK_ROWS_SQL})
SELECT * FROM r WHERE file_date BETWEEN (SELECT max(file_date) FROM r) - INTERVAL 6 DAY AND (SELECT max(file_date) FROM r)
"""

CLICK_TREND_SQL = f"""
WITH r AS ({CLICK_ROWS_SQL}),
w AS (SELECT * FROM r WHERE file_date BETWEEN (SELECT max(file_date) FROM r) - INTERVAL 13 DAY AND (SELECT max(file_date) FROM r))
SELECT site, date, engine, sum(clicks) AS clicks FROM w GROUP BY ALL
"""

CLICK_RUN_TOTALS_SQL = f"""
WITH r AS ({CLICK_ROWS_SQL}),
e AS (SELECT site, run_timestamp, engine, sum(clicks) AS clicks FROM r GROUP BY ALL)
SELECT site, run_timestamp, sum(clicks) AS total_clicks,
       string_agg(engine || '=' || clicks, ', ' ORDER BY engine) AS breakdown
FROM e GROUP BY ALL
"""

RESULT_HITS_BY_ENGINE_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM search_results),
runs AS (SELECT DISTINCT site, run_timestamp FROM d),
engines AS (SELECT DISTINCT engine FROM d WHERE engine IS NOT NULL),
hits AS (SELECT site, run_timestamp, engine, count(*) AS hits FROM d
         WHERE href IS NOT NULL AND contains(href, site) GROUP BY ALL)
SELECT r.site, r.run_timestamp, e.engine, coalesce(h.hits, 0) AS hits
FROM runs r, engines e LEFT JOIN hits h ON h.site IS NOT DISTINCT FROM r.site
  AND h.run_timestamp IS NOT DISTINCT FROM r.run_timestamp AND h.engine = e.engine
"""
