"""Breadth-first reach over stored links, the crawl audit built on it, and
the reports that compare the reach with the stored pages.

The queue of a crawler is first in, first out and drops a URL already
visited, so the visit order equals the order in which URLs are first queued.
One level of the traversal is therefore one set-at-a-time step for all crawls
together:

1. join the level's status-200 pages to their internal links,
2. remove targets visited on earlier levels (anti-join),
3. keep each target's first discovery, the least (parent order, link_pos),
4. number the new targets per crawl after the pages already visited.

Each level is written as a table in the session's checkpoint folder, which
cuts the lineage and lets the loop survive a lost executor.  The loop stops when no
crawl has a frontier left, or every crawl has used its page budget.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitewatch.operators.audit import CRAWL_KEY, PAGE_KEY, fetch_status, not_fetched_audit, technical_audit
from sitewatch.operators.links import internal_links, page_links
from sitewatch.operators.wanted import maybe_wanted
from sitewatch.session import checkpoint_dir
from sitewatch.sources.schemas import AUDIT_COLUMNS

DEFAULT_MAX_PAGES = 80
# Consecutive parent pages whose counts are summed together.
PARENT_BUCKET = 4096
AUDIT_REPORT_COLUMNS = ["site", "report_date", "crawl_order", *AUDIT_COLUMNS]
VISIT_COLUMNS = ["site", "report_date", "crawl_order", "url", "depth", "parent_url", "status"]


def _materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write a step's result to the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the step once,
    and the re-read table carries exact size statistics for join planning.
    """
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _first_discovery(candidates: DataFrame) -> DataFrame:
    """Each target's least (parent order, link_pos), aggregated map-side."""
    return (candidates.groupBy(*CRAWL_KEY, "target")
            .agg(F.min(F.struct("parent_order", "link_pos", "parent_url", "visited",
                                "t_status", "t_code")).alias("first"))
            .select(*CRAWL_KEY, "target", "first.*"))


def _number_by_parent(candidates: DataFrame, bucket: int = PARENT_BUCKET) -> DataFrame:
    """Number a level's new URLs without gathering a crawl into one task.

    A URL's number is the count of new URLs found by earlier parents plus its
    rank among its parent's links.  The counts per parent are summed in
    buckets of ``bucket`` consecutive parent orders: a window over each crawl
    sees one row per bucket, a window over each bucket at most ``bucket``
    parents, and a window over each parent only that page's links.
    """
    first = _first_discovery(candidates)
    per_parent = (first.groupBy(*CRAWL_KEY, "parent_order")
                  .agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("b", F.floor(F.col("parent_order") / bucket)))
    before = Window.unboundedPreceding
    buckets = (per_parent.groupBy(*CRAWL_KEY, "b").agg(F.sum("n").alias("bn"))
               .select(*CRAWL_KEY, "b",
                       F.coalesce(F.sum("bn").over(Window.partitionBy(*CRAWL_KEY).orderBy("b")
                                                   .rowsBetween(before, -1)), F.lit(0)).alias("b_off"),
                       F.sum("bn").over(Window.partitionBy(*CRAWL_KEY)).alias("crawl_new")))
    in_bucket = Window.partitionBy(*CRAWL_KEY, "b").orderBy("parent_order").rowsBetween(before, -1)
    parents = (per_parent.join(buckets, CRAWL_KEY + ["b"], "inner")
               .select(*CRAWL_KEY, "parent_order", "crawl_new",
                       (F.col("b_off") + F.coalesce(F.sum("n").over(in_bucket), F.lit(0))).alias("p_off")))
    in_parent = Window.partitionBy(*CRAWL_KEY, "parent_order").orderBy("link_pos")
    return (first.join(parents, CRAWL_KEY + ["parent_order"], "inner")
            .select(*first.columns,
                    (F.col("visited") + F.col("p_off") + F.row_number().over(in_parent)).alias("crawl_order"),
                    (F.col("visited") + F.col("crawl_new")).alias("next_visited")))


def reachable_pages(fetches: DataFrame, crawl_seeds: DataFrame,
                    max_pages: int | None = DEFAULT_MAX_PAGES,
                    links: DataFrame | None = None,
                    parent_bucket: int = PARENT_BUCKET) -> DataFrame:
    """Visit order, depth and parent of every URL a crawl reaches.

    ``crawl_seeds`` holds (site, report_date, site_url).  ``max_pages=None``
    lifts the page budget.  URLs without a stored response are visited with
    status ``not fetched`` and use budget like any other.
    """
    spark = fetches.sparkSession
    scratch = os.path.join(checkpoint_dir(spark), f"reach-{uuid.uuid4().hex}")
    status = fetch_status(fetches)
    target_status = status.select(*CRAWL_KEY, F.col("url").alias("target"),
                                  F.col("status").alias("t_status"),
                                  F.col("status_code").alias("t_code"))
    # Internal links of status-200 pages, each with its target's status.
    edges = _materialize(
        internal_links(links if links is not None else page_links(fetches))
        .select(*CRAWL_KEY, F.col("url").alias("parent_url"), "link_pos", "target")
        .join(target_status, CRAWL_KEY + ["target"], "left"),
        os.path.join(scratch, "edges"))

    seeds = (crawl_seeds.select(*CRAWL_KEY, F.col("site_url").alias("target"))
             .join(target_status, CRAWL_KEY + ["target"], "left"))
    level = _materialize(seeds.select(
        *CRAWL_KEY,
        F.lit(1).alias("crawl_order"),
        F.col("target").alias("url"),
        F.lit(0).alias("depth"),
        F.lit(None).cast("string").alias("parent_url"),
        F.coalesce("t_status", F.lit("not fetched")).alias("status"),
        F.col("t_code").alias("status_code"),
        F.lit(1).alias("visited"),
    ), os.path.join(scratch, "level-0"))
    paths = [os.path.join(scratch, "level-0")]
    depth = 0
    while True:
        depth += 1
        frontier = level.where(F.col("status_code") == 200)
        if max_pages is not None:
            frontier = frontier.where(F.col("visited") < max_pages)
        # One scan of all levels so far, however many there are.
        seen = spark.read.schema(level.schema).parquet(*paths).select(*CRAWL_KEY, F.col("url").alias("target"))
        candidates = (frontier
                      .select(*CRAWL_KEY, F.col("url").alias("parent_url"),
                              F.col("crawl_order").alias("parent_order"), "visited")
                      .join(edges, CRAWL_KEY + ["parent_url"], "inner")
                      .join(seen, CRAWL_KEY + ["target"], "left_anti"))
        numbered = _number_by_parent(candidates, parent_bucket)
        new_level = numbered.select(
            *CRAWL_KEY,
            F.col("crawl_order").cast("int").alias("crawl_order"),
            F.col("target").alias("url"),
            F.lit(depth).alias("depth"),
            "parent_url",
            F.coalesce("t_status", F.lit("not fetched")).alias("status"),
            F.col("t_code").alias("status_code"),
            F.col("next_visited").cast("int").alias("visited"),
        )
        if max_pages is not None:
            new_level = new_level.where(F.col("crawl_order") <= max_pages).withColumn(
                "visited", F.least(F.col("visited"), F.lit(max_pages)))
        level = _materialize(new_level, os.path.join(scratch, f"level-{depth}"))
        if level.isEmpty():
            break
        paths.append(os.path.join(scratch, f"level-{depth}"))

    return spark.read.schema(level.schema).parquet(*paths).select(*VISIT_COLUMNS)


def reachable_pages_uncapped(fetches: DataFrame, crawl_seeds: DataFrame,
                             links: DataFrame | None = None) -> DataFrame:
    """Every URL reachable from each seed, with no page budget."""
    return reachable_pages(fetches, crawl_seeds, max_pages=None, links=links)


def crawl_depth_profile(visits: DataFrame) -> DataFrame:
    """Per crawl and depth: reachable pages, fine pages and broken pages."""
    broken = (F.col("status").startswith("4") | F.col("status").startswith("5")
              | F.col("status").isin("ERROR", "not fetched"))
    return (visits.groupBy(*CRAWL_KEY, "depth")
            .agg(F.count(F.lit(1)).alias("pages"),
                 F.count_if(F.col("status") == "200").alias("ok_pages"),
                 F.count_if(broken).alias("broken_pages")))


def crawl_depth_profile_capped(visits: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Per crawl and depth: pages inside the page budget and those left out.

    ``visits`` is the reach without a budget.  ``budget_share`` is the part
    of the crawl's budgeted pages that lies at this depth.
    """
    inside = F.col("crawl_order") <= max_pages
    levels = (crawl_depth_profile(visits).select(*CRAWL_KEY, "depth", "pages")
              .join(crawl_depth_profile(visits.where(inside)).select(
                  *CRAWL_KEY, "depth", F.col("pages").alias("n"), F.col("broken_pages").alias("broken")),
                  [*CRAWL_KEY, "depth"], "left").na.fill(0, ["n", "broken"]))
    whole = visits.where(inside).groupBy(*CRAWL_KEY).agg(F.count("*").alias("whole"))
    return levels.join(whole, CRAWL_KEY).select(
        *CRAWL_KEY, "depth", "pages", F.col("n").alias("in_budget"), (F.col("pages") - F.col("n")).alias("left_out"),
        F.col("broken").alias("broken_in_budget"), (F.col("n") / F.col("whole")).alias("budget_share"))


def orphan_pages(fetches: DataFrame, crawl_seeds: DataFrame, visits: DataFrame,
                 links: DataFrame | None = None) -> DataFrame:
    """Stored status-200 pages of registered crawls that the seed cannot
    reach, with the number of internal links pointing at them."""
    links = links if links is not None else page_links(fetches)
    pages = (fetch_status(fetches).where(F.col("status_code") == 200)
             .join(crawl_seeds.select(*CRAWL_KEY), CRAWL_KEY, "left_semi")
             .join(visits.select(*PAGE_KEY), PAGE_KEY, "left_anti")
             .select(*PAGE_KEY))
    inbound = (internal_links(links)
               .groupBy(*CRAWL_KEY, F.col("target").alias("url"))
               .agg(F.count(F.lit(1)).alias("inbound_links")))
    return (pages.join(inbound, PAGE_KEY, "left")
            .select(*PAGE_KEY, F.coalesce("inbound_links", F.lit(0)).cast("long").alias("inbound_links")))


def crawl_audit(visits: DataFrame, fetches: DataFrame) -> DataFrame:
    """Technical audit rows of the visited URLs, in visit order.

    Of the stored responses, those of visited URLs and hardly any others are
    audited.  A visited URL without a stored response gets an ``ERROR`` row
    with the text ``not fetched``.
    """
    cols = [*CRAWL_KEY, "crawl_order", *AUDIT_COLUMNS]
    stored = F.col("status") != "not fetched"
    keyed = visits.select(*CRAWL_KEY, "crawl_order", "url")
    audit = technical_audit(maybe_wanted(fetches, visits.where(stored), PAGE_KEY))
    missing = not_fetched_audit(visits.where(~stored).select(*keyed.columns))
    return keyed.join(audit, PAGE_KEY).select(*cols).unionByName(missing.select(*cols))
