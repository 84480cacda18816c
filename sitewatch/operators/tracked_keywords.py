"""How sites use their tracked keywords: coverage of pages and cluster trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitewatch.functions import html as H
from sitewatch.functions.text import strip_ws
from sitewatch.operators.audit import CRAWL_KEY, PAGE_KEY, typed_fetches
from sitewatch.operators.clusters import cluster_key, keyword_candidates

# Words are runs of letters and digits of any script.
WORD = r"[\p{L}\p{Nd}]+"
EDGES = r"^[^\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+$"


def _plain(text: Column) -> Column:
    """Lower case, stripped, every run of white space one space."""
    return strip_ws(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def _phrases(words: Column, pieces: Column, sizes: Column) -> Column:
    """Hashes of all phrases with as many words as ``sizes`` names.

    ``pieces`` are the words with the characters that follow them.  A phrase
    runs from the start of a word to the end of a later one, with everything
    in between, so it begins and ends at word borders.
    """

    def of_size(n: Column) -> Column:
        starts = F.when(n <= F.size(words), F.sequence(F.lit(1), F.size(words) - n + 1)).otherwise(
            F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(F.concat(
            F.array_join(F.slice(pieces, i, n - 1), ""), F.element_at(words, i + n - 1))))

    return F.flatten(F.transform(sizes, of_size))


def _whole(keyword: Column) -> Column:
    """A pattern for exactly this text between other characters than letters and digits."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(keyword, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.concat(F.lit(r"(?<![\p{L}\p{Nd}])"), quoted, F.lit(r"(?![\p{L}\p{Nd}])"))


def tracked_keyword_coverage(fetches: DataFrame, crawl_sites: DataFrame) -> DataFrame:
    """Per crawl and tracked keyword, the pages that use it in title, H1 or text.

    Keywords and texts are compared in lower case with single spaces.  A
    keyword counts where no letter or digit stands directly before or after
    it.  Blank keywords are dropped; unused ones have zeros.

    A site's keywords are looked up among the hashed phrases of each text.
    Only those that begin or end with other characters, such as ``c++``, are
    searched for one by one.
    """
    plain = F.filter(F.array_distinct(F.transform("tracked_keywords", _plain)), lambda k: k != "")
    rows = (crawl_sites.select(*CRAWL_KEY, F.explode(plain).alias("keyword"))
            .select("*", F.xxhash64("keyword").alias("hash"), F.col("keyword").rlike(EDGES).alias("odd"),
                    F.regexp_count("keyword", F.lit(WORD)).alias("size")))
    word_like = lambda c: F.when(~F.col("odd"), F.col(c))
    sites = rows.groupBy(*CRAWL_KEY).agg(
        F.collect_list(word_like("hash")).alias("hashes"), F.collect_set(word_like("size")).alias("sizes"),
        F.collect_list(F.when(F.col("odd"), F.struct("keyword", "hash"))).alias("odd"))

    body = F.col("body")
    # No keyword holds a line break, so none spans two headings.
    heads = F.array_join(F.transform(H.headings(body, H.H1_BLOCK), _plain), "\n")
    texts = {"title": _plain(H.title(body)), "h1": heads, "text": H.plain_text(body)}
    fields = F.array(*[F.struct(F.lit(name).alias("field"), text.alias("value")) for name, text in texts.items()])
    pages = typed_fetches(fetches).where(F.col("status_code") == 200)
    # Words are split before the join, so they are split once per text.
    split = pages.select(*PAGE_KEY, F.inline(fields)).select(
        "*", F.regexp_extract_all("value", F.lit(WORD), F.lit(0)).alias("words"),
        F.regexp_extract_all("value", F.lit(WORD + r"[^\p{L}\p{Nd}]*"), F.lit(0)).alias("pieces"))
    known = F.array_intersect(_phrases(F.col("words"), F.col("pieces"), F.col("sizes")), F.col("hashes"))
    odd = F.transform(F.filter("odd", lambda k: F.regexp_like("value", _whole(k["keyword"]))), lambda k: k["hash"])
    uses = (split.join(sites, CRAWL_KEY).select(*PAGE_KEY, "field", F.explode(F.concat(known, odd)).alias("hash"))
            .distinct().groupBy(*CRAWL_KEY, "hash")
            .agg(*[F.count_if(F.col("field") == name).alias(f"{name}_pages") for name in texts]))
    total = pages.select(*PAGE_KEY).distinct().groupBy(*CRAWL_KEY).agg(F.count("*").alias("pages"))
    counts = ["title_pages", "h1_pages", "text_pages", "pages"]
    return (rows.join(uses, [*CRAWL_KEY, "hash"], "left").join(total, CRAWL_KEY, "left")
            .select(*CRAWL_KEY, "keyword", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts]))


def known_keywords(registry: DataFrame) -> DataFrame:
    """(site, tracked_keywords) with the site in lower case and without null keywords."""
    return registry.select(F.lower("domain").alias("site"),
                           F.filter("tracked_keywords", lambda k: k.isNotNull()).alias("tracked_keywords"))


def keyword_trend(report: DataFrame, registry: DataFrame) -> DataFrame:
    """Size of each tracked keyword's cluster in every crawl, and its change.

    ``report`` holds keyword rows of new and saved crawls with sites in lower
    case.  Each crawl is compared with the site's nearest earlier one.
    """
    crawls = report.select(*CRAWL_KEY).distinct().join(known_keywords(registry), "site")
    sizes = (keyword_candidates(report, crawls).groupBy(*CRAWL_KEY, cluster_key(F.col("keyword")).alias("cluster"))
             .agg(F.count("*").alias("keyword_count")))
    tracked = (crawls.select(*CRAWL_KEY, F.explode(F.array_distinct("tracked_keywords")).alias("keyword"))
               .withColumn("cluster", cluster_key(F.col("keyword"))))
    # A tracked keyword is a candidate in every crawl of its site.
    dates = Window.partitionBy("site", "keyword").orderBy("report_date")
    return tracked.join(sizes, [*CRAWL_KEY, "cluster"]).select(
        *CRAWL_KEY, "keyword", "cluster", "keyword_count", F.lag("report_date").over(dates).alias("prev_date"),
        (F.col("keyword_count") - F.lag("keyword_count").over(dates)).alias("change"))
