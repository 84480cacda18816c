"""The link edge table and link classification.

Links are exploded from the body in the scan stage; only the narrow edge rows
(site, report_date, url, link_pos, href, origin, target) are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.functions import html as H
from sitewatch.functions.urls import is_crawlable, resolve
from sitewatch.operators.audit import CRAWL_KEY, PAGE_KEY, fetch_status, typed_fetches

LINK_KEY = PAGE_KEY + ["link_pos"]


def page_links(fetches: DataFrame) -> DataFrame:
    """Every href of each status-200 page in document order, resolved
    against ``https://`` + site."""
    pages = typed_fetches(fetches).where(F.col("status_code") == 200)
    # The outer explode keeps Spark from inferring a non-empty filter that
    # would run the href pattern twice; pages without links give a null row.
    exploded = pages.select(
        *PAGE_KEY,
        F.concat(F.lit("https://"), F.col("site")).alias("origin"),
        F.posexplode_outer(H.hrefs(F.col("body"))).alias("pos", "href"),
    ).where(F.col("href").isNotNull())
    return (exploded.select(
        *PAGE_KEY,
        (F.col("pos") + 1).cast("int").alias("link_pos"),
        "href", "origin",
        resolve(F.col("href"), F.col("origin")).alias("target"),
    ).distinct())


def crawlable_links(links: DataFrame) -> DataFrame:
    """Links whose targets are pages, not static assets or build artefacts."""
    return links.where(is_crawlable(F.col("target")))


def internal_links(links: DataFrame) -> DataFrame:
    """Crawlable links whose target starts with the origin (case-sensitive)."""
    return crawlable_links(links).where(F.col("target").startswith(F.col("origin")))


def link_type_counts(links: DataFrame) -> DataFrame:
    """Per crawl: links and distinct targets that are assets, internal pages
    or external pages."""
    crawlable = is_crawlable(F.col("target"))
    internal = crawlable & F.col("target").startswith(F.col("origin"))
    link_class = (F.when(~crawlable, F.lit("asset"))
                  .when(internal, F.lit("internal"))
                  .otherwise(F.lit("external")))
    return (links.select(*CRAWL_KEY, link_class.alias("link_class"), "target")
            .groupBy(*CRAWL_KEY, "link_class")
            .agg(F.count(F.lit(1)).alias("links"),
                 F.count_distinct("target").alias("distinct_targets")))


def broken_links(fetches: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Internal links whose target in the same crawl is an error (status code
    400 or more), a failed fetch or has no stored response."""
    links = internal_links(links if links is not None else page_links(fetches))
    status = fetch_status(fetches).select(
        *CRAWL_KEY, F.col("url").alias("target"), "status", "status_code")
    joined = links.join(status, CRAWL_KEY + ["target"], "left")
    target_status = (F.when(F.col("status").isNull(), F.lit("not fetched"))
                     .when(F.col("status") == "ERROR", F.lit("ERROR"))
                     .when(F.col("status_code") >= 400, F.col("status")))
    return (joined.select(*LINK_KEY, "target", target_status.alias("target_status"))
            .where(F.col("target_status").isNotNull()))
