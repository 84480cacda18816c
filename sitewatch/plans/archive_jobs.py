"""Jobs that bring the reports of an older crawler together with new crawls."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewatch.operators import clusters as C
from sitewatch.operators import health as HL
from sitewatch.operators import keywords as K
from sitewatch.operators import tracked_keywords as TK
from sitewatch.plans.crawl_jobs import crawl_audit_rows, keyword_report_rows
from sitewatch.session import fresh_output_dir
from sitewatch.sources import schemas, sinks, tables
from sitewatch.sources.stored_audits import read_stored_audits, read_stored_keywords, with_archive

CRAWL_KEY = ["site", "report_date"]


def _merged(rows: DataFrame, path: str, schema) -> tuple[DataFrame, DataFrame]:
    """Write merged report rows; returns them read back, and each crawl's source.

    Only the crawls of this run are returned; the table may hold others.
    """
    spark = rows.sparkSession
    sinks.write_report(rows.select(*schema.fieldNames(), "source"), path)
    table = sinks.read_report(spark, path, type(schema)(list(schema)).add("source", "string"))
    crawls = table.select(*CRAWL_KEY, "source").distinct()
    return table, crawls


def audit_archive_merge(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One audit table of saved and new audits; returns its health history.

    Written by site and date with the ``source`` of every crawl, ``archive``
    or ``crawl``.  A crawl that both sources hold keeps its new rows.
    """
    rows = with_archive(crawl_audit_rows(spark, data_dir), read_stored_audits(tables.stored_audits(spark, data_dir)))
    table, crawls = _merged(rows, out_path or fresh_output_dir(spark, "audit-history"), schemas.AUDIT_REPORT)
    return HL.snapshots(table).join(crawls, CRAWL_KEY).select(*CRAWL_KEY, "source", *HL.SNAPSHOT_COLUMNS[2:])


def _keyword_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_archive(keyword_report_rows(spark, data_dir),
                        read_stored_keywords(tables.stored_keywords(spark, data_dir)))


def keyword_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sizes of each site's tracked keywords over all crawls, saved ones included."""
    return TK.keyword_trend(_keyword_rows(spark, data_dir), tables.site_registry(spark, data_dir))


def keyword_archive_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One keyword table and one cluster table of saved and new reports.

    Both are written by site and date under ``out_dir``.  Returns each crawl's
    content figures with the number and largest size of its clusters; sites
    that are not registered have no clusters.
    """
    out_dir = out_dir or fresh_output_dir(spark, "keyword-history")
    table, crawls = _merged(_keyword_rows(spark, data_dir), os.path.join(out_dir, "keywords"), schemas.KEYWORD_REPORT)
    sites = TK.known_keywords(tables.site_registry(spark, data_dir))
    registered = crawls.join(sites, "site")
    candidates = C.keyword_candidates(table.join(registered.select(*CRAWL_KEY), CRAWL_KEY, "left_semi"), registered)
    path = os.path.join(out_dir, "clusters")
    sinks.write_report(C.cluster_report(C.keyword_clusters(candidates)), path, crawls)
    clusters = sinks.read_report(spark, path, schemas.CLUSTER_REPORT).groupBy(*CRAWL_KEY).agg(
        F.count("*").alias("clusters"), F.max("keyword_count").alias("largest_cluster"))
    return (K.content_stats(table).join(crawls, CRAWL_KEY).join(clusters, CRAWL_KEY, "left")
            .select(*CRAWL_KEY, "source", "pages", "avg_word_count", "total_words",
                    F.coalesce("clusters", F.lit(0)).cast("long").alias("clusters"), "largest_cluster"))
