"""Page text, headings, tokens, term and bigram counts, and keyword reports.

Text work happens per row in the scan stage (regular expressions over the
body).  A page's terms and bigrams are counted and ranked inside its own row
too, so neither its text nor its tokens are shuffled, and memory follows the
longest page instead of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitewatch.functions import html as H
from sitewatch.functions.text import SEP
from sitewatch.operators.audit import CRAWL_KEY, PAGE_KEY, typed_fetches
from sitewatch.operators.wanted import maybe_wanted
from sitewatch.sources.deliveries import first_deliveries

# Stop words that can match a token (tokens have three letters or more).
STOP_WORDS = (
    "about and are been but could did does for from had has have her his into its may might "
    "more not our shall she should than that the their then these they this those was were "
    "will with would you your"
).split()

TOP_WORDS = 20
TOP_BIGRAMS = 15
H2_LIMIT = 8
REPORT_COLUMNS = ["site", "report_date", "crawl_order", "url", "title", "h1", "h2s",
                  "top_words", "top_bigrams", "word_count"]


def _ok_pages(fetches: DataFrame) -> DataFrame:
    return typed_fetches(fetches).where(F.col("status_code") == 200).select(*PAGE_KEY, "body")


def page_text(fetches: DataFrame) -> DataFrame:
    """Plain lower-case text of every status-200 page."""
    return (_ok_pages(first_deliveries(fetches, PAGE_KEY))
            .select(*PAGE_KEY, H.plain_text(F.col("body")).alias("text")))


def page_headings(fetches: DataFrame) -> DataFrame:
    """Title, every H1 and the first eight H2s of each status-200 page."""
    body = F.col("body")
    return (_ok_pages(fetches)
            .select(*PAGE_KEY,
                    H.title(body).alias("title"),
                    H.headings(body, H.H1_BLOCK).alias("h1s"),
                    F.slice(H.headings(body, H.H2_BLOCK), 1, H2_LIMIT).alias("h2s"))
            .distinct())


def _tokens(pages: DataFrame) -> DataFrame:
    return pages.select(*PAGE_KEY, H.tokens(H.plain_text(F.col("body"))).alias("tokens"))


def page_tokens(fetches: DataFrame) -> DataFrame:
    """Ordered tokens and word count (stop words included) per page."""
    return (_tokens(_ok_pages(first_deliveries(fetches, PAGE_KEY)))
            .select(*PAGE_KEY, "tokens", F.size("tokens").cast("int").alias("word_count")))


def _kept(tokens):
    """Each token that is no stop word, with its 0-based position."""
    return F.array_compact(F.transform(tokens, lambda t, i: F.when(
        ~t.isin(STOP_WORDS), F.struct(t.alias("item"), i.alias("pos")))))


def _pairs(tokens):
    """Each pair of adjacent tokens without a stop word, with its position."""
    def pair(t, i):
        following = F.get(tokens, i + 1)
        return F.when(~t.isin(STOP_WORDS) & ~following.isin(STOP_WORDS),
                      F.struct(F.concat_ws(" ", t, following).alias("item"), i.alias("pos")))

    return F.array_compact(F.transform(tokens, pair))


def _counted(rows: DataFrame, items, name: str) -> DataFrame:
    """``rows`` with the array ``name`` of (item, n, first_pos), one entry per
    distinct item of the array ``items`` of (item, pos).

    Sorted, equal items stand together, the first position in front.
    """
    ordered, starts = F.col("__ordered"), F.col("__starts")
    rows = rows.withColumn("__ordered", F.sort_array(items)).withColumn("__starts", F.array_compact(F.transform(
        ordered, lambda x, i: F.when((i == 0) | (F.get(ordered, i - 1)["item"] != x["item"]), i))))
    entry = lambda at, k: F.struct(
        F.get(ordered, at)["item"].alias("item"),
        (F.coalesce(F.get(starts, k + 1), F.size(ordered)) - at).alias("n"),
        F.get(ordered, at)["pos"].alias("first_pos"))
    return rows.withColumn(name, F.transform(starts, entry)).drop("__ordered", "__starts")


def _count_rows(pages: DataFrame, items, item: str) -> DataFrame:
    """Occurrences and first position per (page, item); copies count once."""
    counted = _counted(_tokens(pages), items(F.col("tokens")), "counts").select(*PAGE_KEY, "counts")
    # The outer explode keeps Spark from inferring a filter that would repeat
    # all the work on a page for each of its tokens.
    return (first_deliveries(counted, PAGE_KEY)
            .select(*PAGE_KEY, F.explode_outer("counts").alias("x")).where(F.col("x").isNotNull())
            .select(*PAGE_KEY, F.col("x.item").alias(item), "x.n", "x.first_pos"))


def term_counts(fetches: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Per page and non-stop term: occurrences and first 0-based position."""
    return _count_rows(pages if pages is not None else _ok_pages(fetches), _kept, "term")


def bigram_counts(fetches: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Per page: adjacent token pairs where neither token is a stop word."""
    return _count_rows(pages if pages is not None else _ok_pages(fetches), _pairs, "bigram")


def _top(counts: DataFrame, item: str, k: int) -> DataFrame:
    w = Window.partitionBy(*PAGE_KEY).orderBy(F.desc("n"), F.asc("first_pos"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(*PAGE_KEY, F.col("rank").cast("int").alias("rank"), item, "n"))


def top_words(counts: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """The k most frequent terms per page; ties go to the term seen first."""
    return _top(counts, "term", k)


def top_bigrams(counts: DataFrame, k: int = TOP_BIGRAMS) -> DataFrame:
    """The k most frequent bigrams per page; ties go to the bigram seen first."""
    return _top(counts, "bigram", k)


def _rendered(counts, most: int):
    """The ``most`` frequent items as text; ties go to the item seen first."""
    ranked = F.sort_array(F.transform(counts, lambda x: F.struct((-x["n"]).alias("n"), x["first_pos"], x["item"])))
    return F.array_join(F.transform(F.slice(ranked, 1, most), lambda x: F.concat(
        x["item"], F.lit("("), (-x["n"]).cast("string"), F.lit(")"))), ", ")


def keyword_rows(pages: DataFrame) -> DataFrame:
    """Seven-column keyword rows of the given status-200 pages.

    Everything is taken from a page in one narrow pass; copies of a page give
    equal short rows, which are dropped at the end.
    """
    body = F.col("body")
    rows = pages.select(
        *PAGE_KEY,
        H.title(body).alias("title"),
        F.array_join(H.headings(body, H.H1_BLOCK), SEP).alias("h1"),
        F.array_join(F.slice(H.headings(body, H.H2_BLOCK), 1, H2_LIMIT), SEP).alias("h2s"),
        H.tokens(H.plain_text(body)).alias("tokens"))
    tokens = F.col("tokens")
    rows = _counted(_counted(rows, _kept(tokens), "terms"), _pairs(tokens), "bigrams")
    return (rows.select(*PAGE_KEY, "title", "h1", "h2s",
                        _rendered(F.col("terms"), TOP_WORDS).alias("top_words"),
                        _rendered(F.col("bigrams"), TOP_BIGRAMS).alias("top_bigrams"),
                        F.size("tokens").alias("word_count"))
            .distinct())


def page_keywords(fetches: DataFrame) -> DataFrame:
    """Keyword report row for every status-200 page."""
    return keyword_rows(_ok_pages(fetches))


def keyword_page_sample(crawl_audit: DataFrame, max_keyword_pages: int = 30) -> DataFrame:
    """The first status-200 pages of each crawl in visit order (filter, then cap)."""
    w = Window.partitionBy(*CRAWL_KEY).orderBy("crawl_order")
    return (crawl_audit.where(F.col("status") == "200")
            .select(*CRAWL_KEY, "crawl_order", "url")
            .withColumn("sample_rank", F.row_number().over(w).cast("int"))
            .where(F.col("sample_rank") <= max_keyword_pages)
            .select(*CRAWL_KEY, "sample_rank", "crawl_order", "url"))


def keyword_report(fetches: DataFrame, sample: DataFrame) -> DataFrame:
    """Keyword rows of the sampled pages; the stored body that fed the audit
    feeds the keywords too."""
    rows = keyword_rows(maybe_wanted(_ok_pages(fetches), sample, PAGE_KEY))
    return (sample.select(*PAGE_KEY, "crawl_order").join(rows, PAGE_KEY, "inner")
            .select(*CRAWL_KEY, "crawl_order", "url", "title", "h1", "h2s",
                    "top_words", "top_bigrams", "word_count"))


def content_stats(report: DataFrame) -> DataFrame:
    """Per crawl keyword report: pages, mean and total word count."""
    return (report.groupBy(*CRAWL_KEY)
            .agg(F.count(F.lit(1)).alias("pages"),
                 F.sum("word_count").cast("long").alias("total_words"))
            .select(*CRAWL_KEY, "pages",
                    (F.col("total_words") / F.col("pages")).alias("avg_word_count"),
                    "total_words"))
