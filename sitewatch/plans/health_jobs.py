"""Jobs over saved audit reports: snapshots, history, comparisons, issue
rollups, load time summaries and the audit explorer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitewatch.operators import health as HL
from sitewatch.session import fresh_output_dir
from sitewatch.sources import sinks, tables
from sitewatch.sources.stored_audits import read_stored_audits as _read
from sitewatch.sources.stored_audits import report_dates as _report_dates


def read_stored_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved audit rows keyed by site, report date and crawl order."""
    return _read(tables.stored_audits(spark, data_dir))


def report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_dates(tables.stored_audits(spark, data_dir), tables.click_log_lines(spark, data_dir))


def audit_snapshot(spark: SparkSession, data_dir: str, report_date=None) -> DataFrame:
    return HL.audit_snapshot(read_stored_audits(spark, data_dir), report_date)


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return HL.audit_history(read_stored_audits(spark, data_dir))


def compare_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return HL.compare_snapshots(audit_history(spark, data_dir))


def compare_audit_dates(spark: SparkSession, data_dir: str, date_new=None, date_old=None) -> DataFrame:
    return HL.compare_audit_dates(audit_history(spark, data_dir), date_new, date_old)


def issue_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return HL.issue_distribution(read_stored_audits(spark, data_dir))


def issue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return HL.issue_trend(read_stored_audits(spark, data_dir))


def load_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return HL.load_time_histogram(read_stored_audits(spark, data_dir))


def load_time_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return HL.load_time_quantiles_approx(read_stored_audits(spark, data_dir))


def filter_by_issue_state(spark: SparkSession, data_dir: str, issue_state: str = "with_issues") -> DataFrame:
    return HL.filter_by_issue_state(read_stored_audits(spark, data_dir), issue_state)


def filter_by_status(spark: SparkSession, data_dir: str, statuses=("404", "ERROR")) -> DataFrame:
    return HL.filter_by_status(read_stored_audits(spark, data_dir), statuses)


def search_urls(spark: SparkSession, data_dir: str, pattern: str = "/blog/") -> DataFrame:
    return HL.search_urls(read_stored_audits(spark, data_dir), pattern)


def audit_view(spark: SparkSession, data_dir: str, issue_state: str = "all", statuses=(),
               url_pattern: str | None = None) -> DataFrame:
    return HL.audit_view(read_stored_audits(spark, data_dir), issue_state, statuses, url_pattern)


def distinct_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return HL.distinct_statuses(read_stored_audits(spark, data_dir))


def export_audit_csv(spark: SparkSession, data_dir: str, issue_state: str = "all", statuses=(),
                     url_pattern: str | None = None, out_path: str | None = None) -> DataFrame:
    """Filtered saved audits exported as one CSV file per site and date."""
    out_path = out_path or fresh_output_dir(spark, "audit-csv")
    rows = HL.audit_filter(read_stored_audits(spark, data_dir), issue_state, statuses, url_pattern)
    return sinks.export_audit_csv(rows, out_path)


# Reference SQL (DuckDB) for the saved-audit queries, over the input tables
# registered as views under their own names.

STORED_AUDIT_ROWS_SQL = r"""
WITH f AS (
  SELECT *, regexp_extract(file_path, '([^/]*)$', 1) AS file_name,
         regexp_matches(file_path, '^seo_reports/[^/]+$') AS is_root
  FROM stored_audits),
g AS (
  SELECT *, max(CASE WHEN is_root THEN 0 ELSE 1 END) OVER (PARTITION BY file_name) AS has_folder
  FROM f)
SELECT split_part(file_name, '_technical_audit_', 1) AS site,
       try_cast(nullif(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS report_date,
       row_no AS crawl_order, url, status, load_time_s, title, title_length, meta_description,
       meta_desc_length, h1_count, canonical, noindex, images_missing_alt, has_og_tags, has_schema, issues
FROM g WHERE NOT is_root OR has_folder = 0
"""

_SNAPSHOTS_SQL = r"""
snaps AS (
  SELECT site, report_date, count(*) AS total_pages,
         count(*) - count(*) FILTER (WHERE coalesce(length(issues), 0) > 0) AS clean_pages,
         count(*) FILTER (WHERE coalesce(length(issues), 0) > 0) AS pages_with_issues,
         count(*) FILTER (WHERE status LIKE '4%' OR status LIKE '5%' OR status LIKE 'E%') AS broken_pages,
         CAST(round_even(sum(CAST(load_time_s AS DECIMAL(18,2))) / count(load_time_s), 3) AS DOUBLE) AS avg_load_time,
         count(*) FILTER (WHERE load_time_s > 3.0) AS slow_pages,
         CAST(round_even((count(*) - count(*) FILTER (WHERE coalesce(length(issues), 0) > 0)) * 100.0 / count(*), 1) AS DOUBLE) AS health_score
  FROM a GROUP BY site, report_date)
"""

READ_STORED_AUDITS_SQL = STORED_AUDIT_ROWS_SQL

AUDIT_SNAPSHOT_SQL = f"""
WITH a AS ({STORED_AUDIT_ROWS_SQL}), {_SNAPSHOTS_SQL}
SELECT * FROM snaps QUALIFY report_date = max(report_date) OVER (PARTITION BY site)
"""

AUDIT_HISTORY_SQL = f"""
WITH a AS ({STORED_AUDIT_ROWS_SQL}), {_SNAPSHOTS_SQL}
SELECT site, report_date, CAST(row_number() OVER (PARTITION BY site ORDER BY report_date) AS INTEGER) AS seq,
       total_pages, clean_pages, pages_with_issues, broken_pages, avg_load_time, slow_pages, health_score
FROM snaps
"""

COMPARE_SNAPSHOTS_SQL = f"""
WITH a AS ({STORED_AUDIT_ROWS_SQL}), {_SNAPSHOTS_SQL},
p AS (
  SELECT *, lag(report_date) OVER w AS prev_date, lag(health_score) OVER w AS ph,
         lag(total_pages) OVER w AS pt, lag(pages_with_issues) OVER w AS pi,
         lag(broken_pages) OVER w AS pb, lag(avg_load_time) OVER w AS pl
  FROM snaps WINDOW w AS (PARTITION BY site ORDER BY report_date))
SELECT site, report_date, prev_date,
       CAST(round_even(CAST(health_score AS DECIMAL(10,1)) - CAST(ph AS DECIMAL(10,1)), 1) AS DOUBLE) AS d_health,
       total_pages - pt AS d_total_pages, pages_with_issues - pi AS d_pages_with_issues,
       broken_pages - pb AS d_broken_pages,
       CAST(round_even(CAST(coalesce(avg_load_time, 0) AS DECIMAL(10,3)) - CAST(coalesce(pl, 0) AS DECIMAL(10,3)), 3) AS DOUBLE) AS d_avg_load
FROM p WHERE prev_date IS NOT NULL
"""

_LABELS_SQL = r"""
labels AS (
  SELECT site, report_date, trim(piece, E' \t\n\r\x0b\x0c') AS issue
  FROM (SELECT site, report_date, unnest(string_split(issues, ' | ')) AS piece FROM a WHERE issues IS NOT NULL)
  WHERE trim(piece, E' \t\n\r\x0b\x0c') <> ''),
counts AS (SELECT site, report_date, issue, count(*) AS occurrences FROM labels GROUP BY ALL)
"""

ISSUE_DISTRIBUTION_SQL = f"""
WITH a AS ({STORED_AUDIT_ROWS_SQL}), {_LABELS_SQL}
SELECT site, report_date, rank, issue, occurrences FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY site, report_date ORDER BY occurrences DESC, issue) AS INTEGER) AS rank
  FROM counts) WHERE rank <= 10
"""

ISSUE_TREND_SQL = f"""
WITH a AS ({STORED_AUDIT_ROWS_SQL}), {_LABELS_SQL},
totals AS (SELECT site, report_date, count(*) AS n FROM a GROUP BY ALL)
SELECT c.site, c.report_date, c.issue, c.occurrences, c.occurrences / t.n AS share
FROM counts c JOIN totals t USING (site, report_date)
"""

LOAD_TIME_HISTOGRAM_SQL = f"""
WITH a AS ({STORED_AUDIT_ROWS_SQL}),
t AS (SELECT site, report_date, load_time_s FROM a WHERE load_time_s IS NOT NULL),
b AS (SELECT site, report_date, min(load_time_s) AS lo, max(load_time_s) AS hi FROM t GROUP BY ALL),
grid AS (
  SELECT site, report_date, lo, hi, (hi - lo) / 20 AS w, CASE WHEN lo = hi THEN 1 ELSE 20 END AS nbins,
         unnest(range(1, CASE WHEN lo = hi THEN 1 ELSE 20 END + 1)) AS bin FROM b),
binned AS (
  SELECT t.site, t.report_date,
         CASE WHEN b.lo = b.hi THEN 1 ELSE least(CAST(floor((t.load_time_s - b.lo) / ((b.hi - b.lo) / 20)) AS BIGINT) + 1, 20) END AS bin,
         count(*) AS pages
  FROM t JOIN b USING (site, report_date) GROUP BY ALL)
SELECT g.site, g.report_date, CAST(g.bin AS INTEGER) AS bin,
       CASE WHEN nbins = 1 THEN lo ELSE lo + (g.bin - 1) * w END AS bin_low,
       CASE WHEN nbins = 1 THEN hi ELSE lo + g.bin * w END AS bin_high,
       coalesce(pages, 0) AS pages
FROM grid g LEFT JOIN binned USING (site, report_date, bin)
"""

FILTER_BY_ISSUE_STATE_SQL = f"""
SELECT * FROM ({STORED_AUDIT_ROWS_SQL}) WHERE coalesce(length(issues), 0) > 0
"""

FILTER_BY_STATUS_SQL = f"""
SELECT * FROM ({STORED_AUDIT_ROWS_SQL}) WHERE status IN ('404', 'ERROR')
"""

SEARCH_URLS_SQL = f"""
SELECT * FROM ({STORED_AUDIT_ROWS_SQL}) WHERE regexp_matches(url, '/blog/', 'i')
"""

AUDIT_VIEW_SQL = f"""
SELECT site, report_date, crawl_order, url, status, load_time_s, title_length, meta_desc_length, h1_count,
       images_missing_alt, has_og_tags, has_schema, issues,
       count(*) OVER (PARTITION BY site, report_date) AS matched_pages,
       count(*) OVER (PARTITION BY site, report_date) AS total_pages
FROM ({STORED_AUDIT_ROWS_SQL})
"""

DISTINCT_STATUSES_SQL = f"""
SELECT site, report_date, status,
       CAST(row_number() OVER (PARTITION BY site, report_date ORDER BY status) AS INTEGER) AS status_rank
FROM (SELECT DISTINCT site, report_date, status FROM ({STORED_AUDIT_ROWS_SQL}))
"""

REPORT_DATES_SQL = r"""
WITH d AS (
  SELECT DISTINCT try_cast(nullif(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS report_date
  FROM (SELECT file_path FROM stored_audits UNION ALL SELECT file_path FROM click_log_lines))
SELECT report_date, CAST(row_number() OVER (ORDER BY report_date DESC) AS INTEGER) AS date_rank
FROM d WHERE report_date IS NOT NULL
"""
