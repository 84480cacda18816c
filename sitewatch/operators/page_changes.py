"""Pages compared with each other: changes between crawls, repeated metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitewatch.functions import html as H
from sitewatch.operators import audit as A


def audit_page_changes(fetches: DataFrame) -> DataFrame:
    """Pages added, removed or changed since the site's previous crawl.

    A page has changed if its status or its set of issue labels differs.
    Every page takes part in its own crawl as the newer state and in the
    site's next crawl as the earlier one, so one grouping by URL compares all
    neighbouring crawls at once.
    """
    pages = A.page_issues(fetches)
    dates = Window.partitionBy("site").orderBy("report_date")
    crawls = fetches.select(*A.CRAWL_KEY).distinct().select(
        *A.CRAWL_KEY, F.lag("report_date").over(dates).alias("before"), F.lead("report_date").over(dates).alias("after"))
    as_newer = F.struct(F.col("report_date").alias("at"), F.col("before").alias("prev_date"), F.lit(True).alias("newer"))
    as_older = F.struct(F.col("after").alias("at"), F.col("report_date").alias("prev_date"), F.lit(False).alias("newer"))
    state = F.struct("status", "issues")
    pairs = (pages.join(crawls, A.CRAWL_KEY)
             .select("site", "url", state.alias("state"), F.inline(F.array(as_newer, as_older)))
             .where("at is not null and prev_date is not null")
             .groupBy("site", "at", "prev_date", "url")
             .agg(F.max(F.when(F.col("newer"), F.col("state"))).alias("new"),
                  F.max(F.when(~F.col("newer"), F.col("state"))).alias("old")))
    none = F.array().cast("array<string>")
    new, old = (F.coalesce(f"{side}.issues", none) for side in ("new", "old"))
    appeared = F.array_sort(F.array_except(new, old))
    resolved = F.when(F.col("new").isNull(), none).otherwise(F.array_sort(F.array_except(old, new)))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("new.status").eqNullSafe(F.col("old.status"))
                    | (F.size("appeared") + F.size("resolved") > 0), "changed"))
    return (pairs.withColumns({"appeared": appeared, "resolved": resolved}).withColumn("change", change)
            .where(F.col("change").isNotNull())
            .select("site", F.col("at").alias("report_date"), "prev_date", "url", "change",
                    F.col("old.status").alias("old_status"), F.col("new.status").alias("new_status"),
                    "appeared", "resolved"))


def duplicate_metadata(fetches: DataFrame) -> DataFrame:
    """Pages of a crawl that share their title or meta description.

    Only pages with status 200 and a non-empty text count; texts are compared
    exactly.  ``group_pages`` is the number of pages with the text.
    """
    body = F.col("body")
    fields = F.array(F.struct(F.lit("title").alias("field"), H.title(body).alias("text")),
                     F.struct(F.lit("meta_description").alias("field"), H.meta_description(body).alias("text")))
    texts = (A.typed_fetches(fetches).where(F.col("status_code") == 200)
             .select(*A.PAGE_KEY, F.inline(fields)).where(F.col("text") != "").distinct())
    group = [*A.CRAWL_KEY, "field", "text"]
    sizes = texts.groupBy(*group).agg(F.count(F.lit(1)).alias("group_pages")).where("group_pages > 1")
    return texts.join(sizes, group).select(*A.PAGE_KEY, "field", "text", "group_pages")
