"""Keyword candidates and keyword clusters per crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitewatch.functions.text import SEP, SEP_REGEX, strip_ws
from sitewatch.operators.audit import CRAWL_KEY

HEADING_MIN_EXCLUSIVE = 10
HEADING_MAX_EXCLUSIVE = 80
TOP_CLUSTERS = 15
REPORT_COLUMNS = ["site", "report_date", "rank", "cluster", "keyword_count", "keywords"]


def keyword_candidates(report: DataFrame, crawl_sites: DataFrame) -> DataFrame:
    """Tracked keywords, then H2 phrases of 11 to 79 characters, per crawl.

    Only crawls with keyword report rows take part.  Tracked keywords keep
    blanks and repeats and skip the length test; H2 cells are split on
    ' | ' again, so a heading holding the separator gives two phrases.
    """
    with_rows = report.select(*CRAWL_KEY).distinct()
    tracked = (crawl_sites.join(with_rows, CRAWL_KEY, "left_semi")
               .select(*CRAWL_KEY, F.posexplode(F.coalesce("tracked_keywords", F.array().cast("array<string>")))
                       .alias("pos", "keyword"))
               .select(*CRAWL_KEY, "keyword", F.lit("tracked").alias("source"),
                       F.lit(0).alias("src"), F.lit(0).alias("row_order"), "pos"))
    headings = (report.select(*CRAWL_KEY, "crawl_order",
                              F.posexplode(F.split(F.coalesce("h2s", F.lit("")), SEP_REGEX)).alias("pos", "piece"))
                .select(*CRAWL_KEY, strip_ws(F.col("piece")).alias("keyword"),
                        F.lit("heading").alias("source"), F.lit(1).alias("src"),
                        F.col("crawl_order").alias("row_order"), "pos")
                .where((F.length("keyword") > HEADING_MIN_EXCLUSIVE)
                       & (F.length("keyword") < HEADING_MAX_EXCLUSIVE)))
    w = Window.partitionBy(*CRAWL_KEY).orderBy("src", "row_order", "pos")
    return (tracked.unionByName(headings)
            .withColumn("cand_order", F.row_number().over(w).cast("int"))
            .select(*CRAWL_KEY, "cand_order", "keyword", "source"))


def cluster_key(keyword):
    """First two lower-cased words, the only word, or 'other'."""
    words = F.split(strip_ws(F.lower(keyword)), r"(?U)\s+")
    words = F.filter(words, lambda w: w != "")
    return (F.when(F.size(words) == 0, F.lit("other"))
            .otherwise(F.array_join(F.slice(words, 1, 2), " ")))


def keyword_clusters(candidates: DataFrame) -> DataFrame:
    """Members per (crawl, cluster), in candidate order, duplicates counted."""
    grouped = (candidates.withColumn("cluster", cluster_key(F.col("keyword")))
               .groupBy(*CRAWL_KEY, "cluster")
               .agg(F.count(F.lit(1)).alias("keyword_count"),
                    F.sort_array(F.collect_list(F.struct("cand_order", "keyword"))).alias("members"),
                    F.min("cand_order").cast("int").alias("first_order")))
    return grouped.select(
        *CRAWL_KEY, "cluster", "keyword_count",
        F.array_join(F.transform("members", lambda m: m["keyword"]), SEP).alias("keywords"),
        "first_order")


def ranked_clusters(clusters: DataFrame) -> DataFrame:
    w = Window.partitionBy(*CRAWL_KEY).orderBy(F.desc("keyword_count"), F.asc("first_order"))
    return clusters.withColumn("rank", F.row_number().over(w).cast("int"))


def top_clusters(clusters: DataFrame, k: int = TOP_CLUSTERS) -> DataFrame:
    """The k largest clusters per crawl; ties go to the cluster seen first."""
    return (ranked_clusters(clusters).where(F.col("rank") <= k)
            .select(*CRAWL_KEY, "rank", "cluster", "keyword_count"))


def cluster_report(clusters: DataFrame) -> DataFrame:
    """All clusters per crawl, largest first."""
    return ranked_clusters(clusters).select(*CRAWL_KEY, "rank", "cluster", "keyword_count", "keywords")
