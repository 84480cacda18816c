"""Jobs over visitor events and exported traffic reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewatch.operators import audience as AU
from sitewatch.operators import audit as A
from sitewatch.operators import landing as LP
from sitewatch.operators import traffic as TR
from sitewatch.session import fresh_output_dir
from sitewatch.sources import ingest, sinks, tables
from sitewatch.sources.traffic_export import read_traffic_export as _read_export


def _events(spark, data_dir):
    return tables.traffic_events(spark, data_dir)


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.sessionize_events(_events(spark, data_dir))


def filter_date_range(spark: SparkSession, data_dir: str, preset="last_28", start=None, end=None,
                      as_of=None) -> DataFrame:
    return TR.filter_date_range(_events(spark, data_dir), preset, start, end, as_of)


def traffic_report(spark: SparkSession, data_dir: str, dimensions=("date", "pagePath"),
                   preset="last_28", start=None, end=None, as_of=None, order_by_metric=None,
                   desc=True, limit=None) -> DataFrame:
    return TR.traffic_report(_events(spark, data_dir), dimensions, preset, start, end, as_of,
                             order_by_metric, desc, limit)


def daily_traffic(spark: SparkSession, data_dir: str, preset="last_28", start=None, end=None,
                  as_of=None) -> DataFrame:
    return TR.daily_traffic(_events(spark, data_dir), preset, start, end, as_of)


def traffic_totals(spark: SparkSession, data_dir: str, preset="last_28", start=None, end=None,
                   as_of=None) -> DataFrame:
    return TR.traffic_totals(_events(spark, data_dir), tables.site_registry(spark, data_dir),
                             preset, start, end, as_of)


def approx_traffic_totals(spark: SparkSession, data_dir: str, preset="last_28", start=None,
                          end=None, as_of=None) -> DataFrame:
    return AU.approx_traffic_totals(_events(spark, data_dir), tables.site_registry(spark, data_dir),
                                    preset, start, end, as_of)


def active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.active_visitors(_events(spark, data_dir))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.visitor_retention(_events(spark, data_dir))


def top_pages(spark: SparkSession, data_dir: str, preset="last_28", start=None, end=None,
              as_of=None, limit: int = 25) -> DataFrame:
    return TR.top_pages(_events(spark, data_dir), preset, start, end, as_of, limit)


def compare_periods(spark: SparkSession, data_dir: str, preset="last_28", start=None, end=None,
                    as_of=None) -> DataFrame:
    return TR.compare_periods(_events(spark, data_dir), tables.site_registry(spark, data_dir),
                              preset, start, end, as_of)


def unpivot_metrics(spark: SparkSession, data_dir: str,
                    metrics=("sessions", "totalUsers", "screenPageViews")) -> DataFrame:
    return TR.unpivot_metrics(daily_traffic(spark, data_dir), metrics)


def read_traffic_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_export(tables.analytics_export(spark, data_dir))


def landing_pages(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Sessions, first-time visitors and bounces per page on which visits begin."""
    return LP.landing_pages(_events(spark, data_dir), start, end)


def export_reconciliation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exported figures beside computed ones, per site, day and metric.

    Export rows without a usable date belong to no day; they are written
    unchanged to the folder ``undated`` of ``out_dir``.
    """
    export = tables.analytics_export(spark, data_dir)
    out_dir = out_dir or fresh_output_dir(spark, "reconciliation")
    LP.undated_export_rows(export).write.mode("overwrite").parquet(os.path.join(out_dir, "undated"))
    return LP.export_reconciliation(export, _events(spark, data_dir))


def export_traffic_report(spark: SparkSession, data_dir: str, dimensions=("date",), preset="last_28", start=None,
                          end=None, as_of=None, order_by_metric=None, desc=True, limit=None,
                          out_path: str | None = None) -> DataFrame:
    """A traffic report, daily by default, as one CSV file per site."""
    report = traffic_report(spark, data_dir, dimensions, preset, start, end, as_of, order_by_metric, desc, limit)
    return sinks.export_site_csv(report, out_path or fresh_output_dir(spark, "traffic-csv"), list(dimensions))


def traffic_event_ingest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One row per event written partitioned by site and UTC event date."""
    out_path = out_path or fresh_output_dir(spark, "events")
    return ingest.traffic_event_ingest(
        spark.read.parquet(tables.table_path(data_dir, "traffic_events")), out_path)


def page_traffic_with_issues(spark: SparkSession, data_dir: str, preset="last_28", start=None,
                             end=None, as_of=None, limit: int = 25) -> DataFrame:
    """Top viewed paths with the audit status and issues of the matching page
    in each site's newest crawl.

    Only the newest crawl's responses for the top paths are audited: the
    responses are narrowed to (site, url) pairs of the top pages before any
    HTML is parsed.
    """
    top = top_pages(spark, data_dir, preset, start, end, as_of, limit).withColumn(
        "audit_url", F.when(F.col("Path").isNotNull(), F.concat(F.lit("https://"), F.col("site"), F.col("Path"))))
    fetches = tables.page_fetches(spark, data_dir)
    newest = fetches.groupBy("site").agg(F.max("report_date").alias("audit_date"))
    wanted = (top.where(F.col("audit_url").isNotNull())
              .join(newest, "site", "inner")
              .select("site", F.col("audit_date").alias("report_date"), F.col("audit_url").alias("url")))
    audited = A.technical_audit(fetches.join(wanted, A.PAGE_KEY, "left_semi")).select(
        "site", F.col("url").alias("audit_url"), "status", "issues")
    return (top.join(newest, "site", "left")
            .join(audited, ["site", "audit_url"], "left")
            .select("site", "rank", "Path", "Pageviews", "audit_date", "audit_url", "status", "issues"))


# Reference SQL (DuckDB) for the traffic queries.  The default range is the
# last 28 UTC days ending on the newest event's date.

_SESSIONIZED_SQL = r"""
ev AS (SELECT DISTINCT ON (event_id) * FROM traffic_events ORDER BY event_id),
sz AS (
  SELECT *, CAST(sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY site, user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS INTEGER) AS session_no,
         row_number() OVER (PARTITION BY site, user_id ORDER BY ts, event_id) = 1 AS is_user_first
  FROM (SELECT *, lag(ts) OVER (PARTITION BY site, user_id ORDER BY ts, event_id) AS prev FROM ev)),
span AS (SELECT CAST(max(ts) AS DATE) AS as_of FROM ev),
rng AS (SELECT * FROM sz WHERE CAST(ts AS DATE) BETWEEN (SELECT as_of FROM span) - INTERVAL 27 DAY AND (SELECT as_of FROM span))
"""

SESSIONIZE_EVENTS_SQL = f"""
WITH {_SESSIONIZED_SQL}
SELECT event_id, site, user_id, ts, session_no, is_user_first FROM sz
"""

FILTER_DATE_RANGE_SQL = f"""
WITH {_SESSIONIZED_SQL}
SELECT event_id, site, ts, user_id, event_type, page_path FROM rng
"""

DAILY_TRAFFIC_SQL = f"""
WITH {_SESSIONIZED_SQL}
SELECT site, CAST(ts AS DATE) AS date,
       count(DISTINCT (user_id, session_no)) AS sessions, count(DISTINCT user_id) AS totalUsers,
       count(*) FILTER (WHERE event_type = 'view') AS screenPageViews,
       count(DISTINCT user_id) FILTER (WHERE is_user_first) AS newUsers
FROM rng GROUP BY ALL
"""

TRAFFIC_REPORT_SQL = f"""
WITH {_SESSIONIZED_SQL}
SELECT site, CAST(ts AS DATE) AS date, page_path AS pagePath,
       count(DISTINCT (user_id, session_no)) AS sessions, count(DISTINCT user_id) AS totalUsers,
       count(*) FILTER (WHERE event_type = 'view') AS screenPageViews,
       count(DISTINCT user_id) FILTER (WHERE is_user_first) AS newUsers
FROM rng GROUP BY ALL
"""

ACTIVE_VISITORS_SQL = """
WITH seen AS (SELECT DISTINCT site, user_id, CAST(ts AS DATE) AS day FROM traffic_events),
cal AS (SELECT site, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM seen), INTERVAL 1 DAY)) AS DATE) AS date
        FROM seen GROUP BY site)
SELECT c.site, c.date, count(DISTINCT user_id) FILTER (WHERE day = date) AS active_1,
       count(DISTINCT user_id) FILTER (WHERE day > date - 7) AS active_7, count(DISTINCT user_id) AS active_28
FROM cal c LEFT JOIN seen s ON s.site = c.site AND day BETWEEN date - 27 AND date
GROUP BY ALL
"""

VISITOR_RETENTION_SQL = """
WITH seen AS (SELECT DISTINCT site, user_id, CAST(date_trunc('week', ts) AS DATE) AS week FROM traffic_events),
c AS (SELECT *, min(week) OVER (PARTITION BY site, user_id) AS cohort_week FROM seen),
sizes AS (SELECT site, cohort_week, count(DISTINCT user_id) AS cohort_size FROM c GROUP BY ALL),
grid AS (SELECT *, CAST(unnest(range((SELECT max(week) FROM seen) - cohort_week + 1)) AS INTEGER) AS days FROM sizes)
SELECT g.site, g.cohort_week, days // 7 AS week_no, cohort_size, count(user_id) AS active,
       count(user_id) / cohort_size AS retention
FROM grid g LEFT JOIN c ON c.site = g.site AND c.cohort_week = g.cohort_week AND week = g.cohort_week + days
WHERE days % 7 = 0 GROUP BY g.site, g.cohort_week, days, cohort_size
"""

LANDING_PAGES_SQL = f"""
WITH {_SESSIONIZED_SQL},
s AS (SELECT site, user_id, session_no, bool_or(is_user_first) AS is_new,
             count(*) FILTER (WHERE event_type = 'view') AS views,
             min({{'ts': ts, 'id': event_id, 'path': page_path}}) FILTER (WHERE event_type = 'view') AS landing
      FROM sz GROUP BY ALL)
SELECT site, landing.path AS landing_path, count(*) AS sessions, count(*) FILTER (WHERE is_new) AS new_visitors,
       count(*) FILTER (WHERE views = 1) AS bounces, count(*) FILTER (WHERE views = 1) / count(*) AS bounce_rate
FROM s WHERE views > 0 GROUP BY ALL
"""

_TOTALS_BODY = """
  SELECT site, count(DISTINCT (user_id, session_no)) AS sessions, count(DISTINCT user_id) AS totalUsers,
         count(*) FILTER (WHERE event_type = 'view') AS screenPageViews,
         count(DISTINCT user_id) FILTER (WHERE is_user_first) AS newUsers
"""

TRAFFIC_TOTALS_SQL = f"""
WITH {_SESSIONIZED_SQL},
t AS ({_TOTALS_BODY} FROM rng GROUP BY site),
s AS (SELECT DISTINCT lower(domain) AS site FROM site_registry)
SELECT s.site, coalesce(sessions, 0) AS sessions, coalesce(totalUsers, 0) AS totalUsers,
       coalesce(screenPageViews, 0) AS screenPageViews, coalesce(newUsers, 0) AS newUsers
FROM s LEFT JOIN t USING (site)
"""

TOP_PAGES_SQL = f"""
WITH {_SESSIONIZED_SQL},
p AS (SELECT site, page_path, count(DISTINCT (user_id, session_no)) AS sessions,
             count(DISTINCT user_id) AS users, count(*) FILTER (WHERE event_type = 'view') AS views
      FROM rng GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY site ORDER BY views DESC, page_path ASC NULLS LAST) AS INTEGER) AS rank FROM p)
SELECT site, rank, page_path AS Path, views AS Pageviews, sessions AS Sessions, users AS Users
FROM r WHERE rank <= 25
"""

COMPARE_PERIODS_SQL = f"""
WITH {_SESSIONIZED_SQL},
prevr AS (SELECT * FROM sz WHERE CAST(ts AS DATE) BETWEEN (SELECT as_of FROM span) - INTERVAL 55 DAY AND (SELECT as_of FROM span) - INTERVAL 28 DAY),
s AS (SELECT DISTINCT lower(domain) AS site FROM site_registry),
c AS ({_TOTALS_BODY} FROM rng GROUP BY site),
p AS ({_TOTALS_BODY} FROM prevr GROUP BY site),
cl AS (UNPIVOT (SELECT s.site, coalesce(sessions, 0) AS sessions, coalesce(totalUsers, 0) AS totalUsers,
                       coalesce(screenPageViews, 0) AS screenPageViews, coalesce(newUsers, 0) AS newUsers
                FROM s LEFT JOIN c USING (site))
       ON sessions, totalUsers, screenPageViews, newUsers INTO NAME metric VALUE current),
pl AS (UNPIVOT (SELECT s.site, coalesce(sessions, 0) AS sessions, coalesce(totalUsers, 0) AS totalUsers,
                       coalesce(screenPageViews, 0) AS screenPageViews, coalesce(newUsers, 0) AS newUsers
                FROM s LEFT JOIN p USING (site))
       ON sessions, totalUsers, screenPageViews, newUsers INTO NAME metric VALUE previous)
SELECT site, metric, current, previous, CASE WHEN previous <> 0 THEN current - previous END AS delta
FROM cl JOIN pl USING (site, metric)
"""

UNPIVOT_METRICS_SQL = f"""
UNPIVOT ({DAILY_TRAFFIC_SQL}) ON sessions, totalUsers, screenPageViews INTO NAME metric VALUE value
"""

READ_TRAFFIC_EXPORT_SQL = r"""
SELECT site, date AS raw_date,
       CASE WHEN regexp_full_match(date, '\d{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS date,
       page_path,
       CAST(trunc(try_cast(trim(sessions) AS DECIMAL(38,10))) AS BIGINT) AS sessions,
       CAST(trunc(try_cast(trim(totalUsers) AS DECIMAL(38,10))) AS BIGINT) AS totalUsers,
       CAST(trunc(try_cast(trim(screenPageViews) AS DECIMAL(38,10))) AS BIGINT) AS screenPageViews,
       CAST(trunc(try_cast(trim(newUsers) AS DECIMAL(38,10))) AS BIGINT) AS newUsers
FROM analytics_export
"""

EXPORT_RECONCILIATION_SQL = f"""
WITH {_SESSIONIZED_SQL},
paths AS (SELECT site, CAST(ts AS DATE) AS date, page_path,
                 count(DISTINCT (user_id, session_no)) AS sessions, count(DISTINCT user_id) AS totalUsers,
                 count(*) FILTER (WHERE event_type = 'view') AS screenPageViews,
                 count(DISTINCT user_id) FILTER (WHERE is_user_first) AS newUsers
          FROM sz GROUP BY ALL),
typed AS ({READ_TRAFFIC_EXPORT_SQL}),
c AS (SELECT site, date, unnest(['sessions', 'totalUsers', 'screenPageViews', 'newUsers']) AS metric,
             unnest([sum(sessions), sum(totalUsers), sum(screenPageViews), sum(newUsers)]) AS computed
      FROM paths GROUP BY site, date),
e AS (SELECT site, date, unnest(['sessions', 'totalUsers', 'screenPageViews', 'newUsers']) AS metric,
             unnest([sum(sessions), sum(totalUsers), sum(screenPageViews), sum(newUsers)]) AS exported
      FROM typed WHERE date IS NOT NULL GROUP BY site, date)
SELECT coalesce(c.site, e.site) AS site, coalesce(c.date, e.date) AS date, coalesce(c.metric, e.metric) AS metric,
       CAST(exported AS BIGINT) AS exported, CAST(computed AS BIGINT) AS computed,
       CAST(exported - computed AS BIGINT) AS difference
FROM c FULL JOIN e ON c.site IS NOT DISTINCT FROM e.site AND c.date = e.date AND c.metric = e.metric
"""
