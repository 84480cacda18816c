"""Jobs over stored crawl responses: scans, audits, links, reach, keywords
and clusters.  Each job takes ``(spark, data_dir)`` plus its parameters and
returns a DataFrame; writing jobs also take an output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitewatch.operators import audit as A
from sitewatch.operators import clusters as C
from sitewatch.operators import crawl as R
from sitewatch.operators import keywords as K
from sitewatch.operators import link_rank as LR
from sitewatch.operators import links as L
from sitewatch.operators import page_changes as PC
from sitewatch.operators import sites as S
from sitewatch.operators import tracked_keywords as TK
from sitewatch.session import fresh_output_dir
from sitewatch.sources import ingest, schemas, sinks, tables


def _fetches(spark, data_dir):
    return tables.page_fetches(spark, data_dir)


def _seeds(spark, data_dir):
    return S.attach_site(_fetches(spark, data_dir), tables.site_registry(spark, data_dir))


# -- scans and ingest -------------------------------------------------------

def scan_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed stored responses, one row per crawl and URL."""
    return A.scan_fetches(_fetches(spark, data_dir))


def fetch_ingest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Distinct stored responses written partitioned by crawl."""
    out_path = out_path or fresh_output_dir(spark, "fetches")
    return ingest.fetch_ingest(spark.read.parquet(tables.table_path(data_dir, "page_fetches")), out_path)


def attach_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawls matched to registered sites."""
    return _seeds(spark, data_dir)


def unknown_site_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawls of unregistered sites."""
    return S.unknown_site_rejects(_fetches(spark, data_dir), tables.site_registry(spark, data_dir))


# -- audit --------------------------------------------------------------------

def page_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.page_signals(_fetches(spark, data_dir))


def audit_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.audit_issues(_fetches(spark, data_dir))


def technical_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.technical_audit(_fetches(spark, data_dir))


def audit_page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that appeared, vanished or changed since the previous crawl."""
    return PC.audit_page_changes(_fetches(spark, data_dir))


def duplicate_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that share their title or meta description with others."""
    return PC.duplicate_metadata(_fetches(spark, data_dir))


# -- links ----------------------------------------------------------------

def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.page_links(_fetches(spark, data_dir))


def crawlable_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.crawlable_links(L.page_links(_fetches(spark, data_dir)))


def internal_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.internal_links(L.page_links(_fetches(spark, data_dir)))


def link_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.link_type_counts(L.page_links(_fetches(spark, data_dir)))


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.broken_links(_fetches(spark, data_dir))


def internal_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly the internal links of each crawl support each page."""
    return LR.internal_link_rank(_fetches(spark, data_dir))


# -- reach --------------------------------------------------------------------

def reachable_pages(spark: SparkSession, data_dir: str, max_pages: int = R.DEFAULT_MAX_PAGES) -> DataFrame:
    fetches = _fetches(spark, data_dir)
    return R.reachable_pages(fetches, _seeds(spark, data_dir), max_pages)


def reachable_pages_uncapped(spark: SparkSession, data_dir: str) -> DataFrame:
    fetches = _fetches(spark, data_dir)
    return R.reachable_pages_uncapped(fetches, _seeds(spark, data_dir))


def crawl_depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.crawl_depth_profile(reachable_pages_uncapped(spark, data_dir))


def crawl_depth_profile_capped(spark: SparkSession, data_dir: str, max_pages: int = R.DEFAULT_MAX_PAGES) -> DataFrame:
    return R.crawl_depth_profile_capped(reachable_pages_uncapped(spark, data_dir), max_pages)


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    fetches = _fetches(spark, data_dir)
    seeds = _seeds(spark, data_dir)
    links = L.page_links(fetches)
    visits = R.reachable_pages_uncapped(fetches, seeds, links=links)
    return R.orphan_pages(fetches, seeds, visits, links=links)


def crawl_audit_rows(spark: SparkSession, data_dir: str,
                     max_pages: int = R.DEFAULT_MAX_PAGES) -> DataFrame:
    """Audit rows of each registered crawl in visit order (not written)."""
    fetches = _fetches(spark, data_dir)
    visits = R.reachable_pages(fetches, _seeds(spark, data_dir), max_pages)
    return R.crawl_audit(visits, fetches)


def site_crawl_audit(spark: SparkSession, data_dir: str, max_pages: int = R.DEFAULT_MAX_PAGES,
                     out_path: str | None = None) -> DataFrame:
    """Crawl audit written per site and day; returns the written rows.

    Crawls of unregistered sites are listed beside it, in ``<out_path>-rejects``.
    """
    out_path = out_path or fresh_output_dir(spark, "audit")
    fetches = _fetches(spark, data_dir)
    sinks.write_report(S.unknown_site_rejects(fetches, tables.site_registry(spark, data_dir)),
                       out_path.rstrip("/") + "-rejects", S.crawls(fetches))
    sinks.write_report(crawl_audit_rows(spark, data_dir, max_pages), out_path, _seeds(spark, data_dir))
    return sinks.read_report(spark, out_path, schemas.AUDIT_REPORT)


# -- keywords -----------------------------------------------------------------

def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.page_text(_fetches(spark, data_dir))


def page_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.page_headings(_fetches(spark, data_dir))


def page_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.page_tokens(_fetches(spark, data_dir))


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.term_counts(_fetches(spark, data_dir))


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.bigram_counts(_fetches(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.top_words(K.term_counts(_fetches(spark, data_dir)))


def top_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.top_bigrams(K.bigram_counts(_fetches(spark, data_dir)))


def page_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.page_keywords(_fetches(spark, data_dir))


def keyword_page_sample(spark: SparkSession, data_dir: str, max_pages: int = R.DEFAULT_MAX_PAGES,
                        max_keyword_pages: int = 30) -> DataFrame:
    """The first status-200 pages of each crawl in visit order.

    Visits carry the same status as their audit rows ('200' only for a stored
    status-200 response), so the sample needs no HTML audit.
    """
    visits = reachable_pages(spark, data_dir, max_pages)
    return K.keyword_page_sample(visits, max_keyword_pages)


def keyword_report_rows(spark: SparkSession, data_dir: str, max_pages: int = R.DEFAULT_MAX_PAGES,
                        max_keyword_pages: int = 30) -> DataFrame:
    """Keyword report rows of each crawl's sampled pages (not written)."""
    sample = keyword_page_sample(spark, data_dir, max_pages, max_keyword_pages)
    return K.keyword_report(_fetches(spark, data_dir), sample)


def keyword_report(spark: SparkSession, data_dir: str, max_pages: int = R.DEFAULT_MAX_PAGES,
                   max_keyword_pages: int = 30, out_path: str | None = None) -> DataFrame:
    """Keyword report written per site and day; returns the written rows."""
    out_path = out_path or fresh_output_dir(spark, "keywords")
    sinks.write_report(keyword_report_rows(spark, data_dir, max_pages, max_keyword_pages), out_path,
                       _seeds(spark, data_dir))
    return sinks.read_report(spark, out_path, schemas.KEYWORD_REPORT)


def content_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.content_stats(keyword_report_rows(spark, data_dir))


def keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.keyword_candidates(keyword_report_rows(spark, data_dir), _seeds(spark, data_dir))


def keyword_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.keyword_clusters(keyword_candidates(spark, data_dir))


def top_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.top_clusters(keyword_clusters(spark, data_dir))


def cluster_report(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Cluster report written per site and day; returns the written rows."""
    out_path = out_path or fresh_output_dir(spark, "clusters")
    sinks.write_report(C.cluster_report(keyword_clusters(spark, data_dir)), out_path, _seeds(spark, data_dir))
    return sinks.read_report(spark, out_path, schemas.CLUSTER_REPORT)


def tracked_keyword_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages of each crawl that use each of the site's tracked keywords."""
    return TK.tracked_keyword_coverage(_fetches(spark, data_dir), _seeds(spark, data_dir))


# Reference SQL (DuckDB) for the registry queries.

ATTACH_SITE_SQL = r"""
WITH c AS (SELECT DISTINCT site, report_date FROM page_fetches)
SELECT c.site, c.report_date, r.domain, r.site_url,
       regexp_extract(r.site_url, '^(.*?://[^/]*)', 1) AS origin, r.brand_name,
       regexp_replace(regexp_replace(lower(r.domain), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g') AS slug,
       r.tracked_keywords
FROM c JOIN site_registry r ON lower(c.site) = lower(r.domain)
"""

UNKNOWN_SITE_REJECTS_SQL = r"""
SELECT site, report_date, count(DISTINCT url) AS fetch_rows
FROM page_fetches WHERE lower(site) NOT IN (SELECT lower(domain) FROM site_registry WHERE domain IS NOT NULL)
GROUP BY ALL
"""
