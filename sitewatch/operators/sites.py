"""Matching crawls to registered sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.functions.text import slug
from sitewatch.functions.urls import origin_of

CRAWL_KEY = ["site", "report_date"]


def registry_sites(registry: DataFrame) -> DataFrame:
    """Registry rows with the lower-cased join key, slug and origin."""
    return registry.select(
        F.lower("domain").alias("site_key"),
        "domain", "site_url",
        origin_of(F.col("site_url")).alias("origin"),
        "brand_name",
        slug(F.col("domain")).alias("slug"),
        "tracked_keywords",
    )


def crawls(fetches: DataFrame) -> DataFrame:
    """Distinct (site, report_date) crawls of the stored responses."""
    return fetches.select(*CRAWL_KEY).distinct()


def attach_site(fetches: DataFrame, registry: DataFrame) -> DataFrame:
    """Each crawl whose site equals a registry domain ignoring case, with the
    site's seed URL, origin, brand, slug and tracked keywords."""
    reg = registry_sites(registry)
    return (crawls(fetches)
            .join(reg, F.lower(F.col("site")) == reg.site_key, "inner")
            .select("site", "report_date", "domain", "site_url", "origin",
                    "brand_name", "slug", "tracked_keywords"))


def unknown_site_rejects(fetches: DataFrame, registry: DataFrame) -> DataFrame:
    """Crawls of unregistered sites with their number of distinct responses."""
    # Copies share (site, report_date, url), so distinct rows are distinct
    # URLs; counting those keeps the html column out of the shuffle.
    keys = registry.select(F.lower("domain").alias("site_key")).distinct()
    return (fetches.select(*CRAWL_KEY, "url")
            .join(keys, F.lower(F.col("site")) == keys.site_key, "left_anti")
            .groupBy(*CRAWL_KEY)
            .agg(F.count_distinct("url").alias("fetch_rows")))
