"""The daily refresh: crawl every registered site over stored responses and
write the audit, keyword and cluster reports, plus the health snapshots and
the site health board built on them.

The reach, the audit and the keyword report are each computed once and
written; later steps read the written tables, so no step recomputes an
earlier one and a rerun after a stop rewrites whole crawl partitions.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewatch.operators import clusters as C
from sitewatch.operators import crawl as R
from sitewatch.operators import health as HL
from sitewatch.operators import keywords as K
from sitewatch.operators import sites as S
from sitewatch.operators import traffic as TR
from sitewatch.plans import click_jobs
from sitewatch.session import checkpoint_dir, fresh_output_dir
from sitewatch.sources import schemas, sinks, tables

CRAWL_KEY = ["site", "report_date"]
SUMMARY_COLUMNS = ["site", "report_date", "audit_pages", "audit_issues", "keyword_pages"]


def run_summary(crawls: DataFrame, audit: DataFrame, keywords: DataFrame) -> DataFrame:
    """Audited pages, audited pages with issues and keyword pages per crawl."""
    a = audit.groupBy(*CRAWL_KEY).agg(
        F.count(F.lit(1)).alias("audit_pages"),
        F.count_if(F.coalesce(F.col("issues"), F.lit("")) != "").alias("audit_issues"))
    k = keywords.groupBy(*CRAWL_KEY).agg(F.count(F.lit(1)).alias("keyword_pages"))
    return (crawls.select(*CRAWL_KEY).join(a, CRAWL_KEY, "left").join(k, CRAWL_KEY, "left")
            .select(*CRAWL_KEY, *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                  for c in ("audit_pages", "audit_issues", "keyword_pages")]))


def refresh_reports(spark: SparkSession, data_dir: str, out_dir: str,
                    max_pages: int = R.DEFAULT_MAX_PAGES, max_keyword_pages: int = 30,
                    report_date=None) -> dict[str, DataFrame]:
    """Build and write the three reports for every registered crawl.

    Returns the written tables (read back) and the run summary.  Each crawl's
    partitions are replaced as a whole; crawls not run stay untouched.
    Unregistered sites are written as rejects.
    """
    fetches = tables.page_fetches(spark, data_dir)
    registry = tables.site_registry(spark, data_dir)
    if report_date is not None:
        day = report_date if isinstance(report_date, dt.date) else dt.date.fromisoformat(str(report_date))
        fetches = fetches.where(F.col("report_date") == F.lit(day))
    seeds = S.attach_site(fetches, registry)
    paths = {name: os.path.join(out_dir, name) for name in ("audit", "keywords", "clusters", "rejects")}

    rejects = S.unknown_site_rejects(fetches, registry)
    sinks.write_report(rejects, paths["rejects"], S.crawls(fetches))

    visits = R.reachable_pages(fetches, seeds, max_pages)
    sinks.write_report(R.crawl_audit(visits, fetches), paths["audit"], seeds)
    audit = sinks.read_report(spark, paths["audit"], schemas.AUDIT_REPORT).join(seeds.select(*CRAWL_KEY), CRAWL_KEY, "left_semi")

    sample = K.keyword_page_sample(audit, max_keyword_pages)
    sinks.write_report(K.keyword_report(fetches, sample), paths["keywords"], seeds)
    # The folder also holds crawls that were not run now.
    keywords = (sinks.read_report(spark, paths["keywords"], schemas.KEYWORD_REPORT)
                .join(seeds.select(*CRAWL_KEY), CRAWL_KEY, "left_semi"))

    clusters = C.cluster_report(C.keyword_clusters(C.keyword_candidates(keywords, seeds)))
    sinks.write_report(clusters, paths["clusters"], seeds)

    return {
        "audit": audit.select(*R.AUDIT_REPORT_COLUMNS),
        "keywords": keywords.select(*K.REPORT_COLUMNS),
        "clusters": sinks.read_report(spark, paths["clusters"], schemas.CLUSTER_REPORT),
        "rejects": sinks.read_report(spark, paths["rejects"], rejects.schema),
        "summary": run_summary(seeds, audit, keywords),
    }


def daily_site_refresh(spark: SparkSession, data_dir: str, max_pages: int = R.DEFAULT_MAX_PAGES,
                       max_keyword_pages: int = 30, report_date=None,
                       out_dir: str | None = None) -> DataFrame:
    """Entry point of the daily job: write the three reports, return the
    run summary of the crawls it ran."""
    out_dir = out_dir or fresh_output_dir(spark, "refresh")
    return refresh_reports(spark, data_dir, out_dir, max_pages, max_keyword_pages,
                           report_date)["summary"].select(*SUMMARY_COLUMNS)


def crawl_run_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audited pages, pages with issues and keyword pages per registered crawl."""
    return daily_site_refresh(spark, data_dir, out_dir=out_dir)


def snapshot_upsert(spark: SparkSession, data_dir: str, snapshot_table: str | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Health snapshot of every crawl audit merged into a snapshot table
    keyed by (site, report_date); returns the merged table."""
    out_dir = out_dir or fresh_output_dir(spark, "snapshots")
    snapshot_table = snapshot_table or os.path.join(out_dir, "snapshots")
    audit = crawl_audit_table(spark, data_dir, out_dir)
    snaps = HL.snapshots(audit)
    return sinks.merge_by_key(spark, snaps, snapshot_table, CRAWL_KEY, ["site"],
                              "snapshot-merge").select(*HL.SNAPSHOT_COLUMNS)


def crawl_audit_table(spark: SparkSession, data_dir: str, out_dir: str,
                      max_pages: int = R.DEFAULT_MAX_PAGES) -> DataFrame:
    """Write the crawl audit under ``out_dir`` and read it back."""
    fetches = tables.page_fetches(spark, data_dir)
    seeds = S.attach_site(fetches, tables.site_registry(spark, data_dir))
    path = os.path.join(out_dir, "audit")
    visits = R.reachable_pages(fetches, seeds, max_pages)
    sinks.write_report(R.crawl_audit(visits, fetches), path, seeds)
    return sinks.read_report(spark, path, schemas.AUDIT_REPORT)


def site_health_board(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per registered site: newest health, change and most common issue."""
    out_dir = out_dir or fresh_output_dir(spark, "board")
    audit = crawl_audit_table(spark, data_dir, out_dir)
    snaps = sinks.merge_by_key(spark, HL.snapshots(audit), os.path.join(out_dir, "snapshots"),
                               CRAWL_KEY, ["site"], "snapshot-merge")
    return HL.health_board(snaps, audit)


def dashboard_refresh(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Rebuild the tables behind a dashboard; returns each site's headline figures.

    Writes ``snapshots``, ``daily_traffic``, ``top_pages`` and ``click_trend``
    under ``out_dir``, each replaced as a whole but the snapshots, which are
    merged.  Traffic covers the 28 days that end on ``as_of`` (by default the
    day of the newest event), clicks the last 14.  The events of these days
    and of the 28 before them are sessionized once for all figures.
    """
    out_dir = out_dir or fresh_output_dir(spark, "dashboard")
    events, registry = tables.traffic_events(spark, data_dir), tables.site_registry(spark, data_dir)
    day = as_of if as_of is not None else TR.newest_event_date(events)
    span = None if day is None else TR.resolve_span(events, as_of=day)

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(os.path.join(out_dir, name))
        return spark.read.schema(df.schema).parquet(os.path.join(out_dir, name))

    sessions = TR.sessions_in_span(events, TR.with_previous(span))
    path = os.path.join(checkpoint_dir(spark), f"dashboard-sessions-{uuid.uuid4().hex}")
    sessions.write.parquet(path)
    sessions = spark.read.schema(sessions.schema).parquet(path)
    current = sessions.where(F.lit(False) if span is None else TR.in_span(*span))
    written(TR.session_metrics(current, ["date"]).select("site", "date", *TR.METRICS), "daily_traffic")
    written(TR.rank_pages(TR.session_metrics(current, ["pagePath"])), "top_pages")
    log = click_jobs.click_log_window(spark, data_dir, 14, None if span is None else span[1])
    written(click_jobs.CK.click_trend(log), "click_trend")
    snapshots = snapshot_upsert(spark, data_dir, os.path.join(out_dir, "snapshots"), out_dir)

    end = F.lit(None if span is None else span[1]).cast("date")
    newest = (snapshots.where(F.col("report_date") <= end).groupBy(F.lower("site").alias("site"))
              .agg(F.max(F.struct("report_date", "health_score", "broken_pages")).alias("audit")))
    clicks = log.groupBy(F.lower("site").alias("site")).agg(F.sum("clicks").alias("clicks"))
    before = F.col("previous.sessions")
    return (TR.period_totals(sessions, registry, span).join(newest, "site", "left").join(clicks, "site", "left")
            .select("site", end.alias("as_of"), F.col("audit.report_date").alias("audit_date"),
                    F.col("audit.health_score").alias("health_score"), F.col("audit.broken_pages").alias("broken_pages"),
                    *[F.col(f"current.{m}").alias(m) for m in TR.METRICS],
                    F.when(before != 0, F.col("current.sessions") - before).alias("d_sessions"),
                    F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks")))
