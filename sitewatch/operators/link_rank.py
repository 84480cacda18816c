"""PageRank of every crawl's pages over its internal links.

A page's rank is what a reader would find who follows links at random and now
and then, or on a page without links, goes on to any page of the crawl.  The
pages reached by such jumps are the same for every page, so ranks are
proportional to the weights

    w(p) = 1 + 0.85 * sum of w(q) / out(q) over the pages q that link to p

which need no global figure while they are computed.  All crawls are solved
together; each round adds what reaches the pages over one link more.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.operators.audit import CRAWL_KEY, PAGE_KEY, fetch_status
from sitewatch.operators.links import internal_links, page_links
from sitewatch.session import checkpoint_dir

FOLLOW = 0.85
# Largest error of a rank, as a part of it.
TOLERANCE = 2e-4
# Rounds between two tables in the checkpoint folder.
ROUNDS_AT_ONCE = 8


def next_round(edges: DataFrame, state: DataFrame) -> DataFrame:
    """(id, weight, new) after what was new has moved on by one link.

    Joined by shuffle: broadcasts of every round would add up on the driver.
    """
    kept, moved = F.when(F.col("share").isNull(), F.col("weight")), F.col("new") * F.col("share")
    return (edges.join(state.hint("shuffle_hash"), edges["a"] == state["id"])
            .select(F.col("b").alias("id"), kept.alias("weight"), moved.alias("new"))
            .groupBy("id").agg(F.sum("weight").alias("weight"), F.coalesce(F.sum("new"), F.lit(0.0)).alias("new"))
            .select("id", (F.col("weight") + F.col("new")).alias("weight"), "new"))


def internal_link_rank(fetches: DataFrame, links: DataFrame | None = None, tolerance: float = TOLERANCE) -> DataFrame:
    """(site, report_date, url, inbound_pages, link_rank) of status-200 pages.

    Ranks of a crawl sum to 1.  Repeated links count once and links of a page
    to itself never.
    """
    spark = fetches.sparkSession
    scratch = os.path.join(checkpoint_dir(spark), f"link-rank-{uuid.uuid4().hex}")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(scratch, name))
        return spark.read.schema(df.schema).parquet(os.path.join(scratch, name))

    # Short numbers stand for the pages while ranks go around.
    pages = stored(fetch_status(fetches).where("status_code = 200").select(*PAGE_KEY)
                   .withColumn("id", F.monotonically_increasing_id()), "pages")
    links = internal_links(links if links is not None else page_links(fetches)).select(
        *CRAWL_KEY, "url", "target").where("url != target").distinct()
    pairs = stored(links.join(pages.withColumnRenamed("id", "a"), PAGE_KEY)
                   .join(pages.select(*CRAWL_KEY, F.col("url").alias("target"), F.col("id").alias("b")),
                         [*CRAWL_KEY, "target"]).select("a", "b"), "pairs")
    # Every page also leads to itself, without a share: this keeps its weight.
    edges = stored(pairs.join(pairs.groupBy("a").agg((FOLLOW / F.count("*")).alias("share")), "a")
                   .union(pages.select("id", "id", F.lit(None).cast("double"))), "edges")

    # ``weight`` holds the sum so far, ``new`` what the last round added.
    state = pages.select("id", F.lit(1.0).alias("weight"), F.lit(1.0).alias("new"))
    rounds = 0
    while True:
        for _ in range(ROUNDS_AT_ONCE):
            state = next_round(edges, state)
        rounds += ROUNDS_AT_ONCE
        state = stored(state, f"round-{rounds}")
        # Each round adds less to every page, in the end 0.85 of the one before.
        if state.where(F.col("new") * FOLLOW / (1 - FOLLOW) > tolerance * F.col("weight")).isEmpty():
            break

    ranked = pages.join(state, "id")
    total = ranked.groupBy(*CRAWL_KEY).agg(F.sum("weight").alias("total"))
    inbound = pairs.groupBy(F.col("b").alias("id")).agg(F.count("*").alias("n"))
    return (ranked.join(total, CRAWL_KEY).join(inbound, "id", "left")
            .select(*PAGE_KEY, F.coalesce("n", F.lit(0)).cast("long").alias("inbound_pages"),
                    (F.col("weight") / F.col("total")).alias("link_rank")))
