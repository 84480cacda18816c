"""Technical audit of stored crawl responses.

``typed_fetches`` is a narrow projection of ``page_fetches`` and needs no
shuffle.  The HTML body is reduced to a handful of signal columns in the same
stage, and repeated deliveries are removed only afterwards, on the narrow
rows, so the large ``html`` column never crosses the network.  Repeated
deliveries are identical rows, so ``distinct()`` removes them with hash
aggregation (no sort).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.functions import html as H
from sitewatch.functions.rules import issue_labels
from sitewatch.functions.text import SEP
from sitewatch.sources.deliveries import first_deliveries

CRAWL_KEY = ["site", "report_date"]
PAGE_KEY = ["site", "report_date", "url"]

SIGNAL_COLUMNS = [
    "title", "title_length", "meta_description", "meta_desc_length", "h1_count",
    "canonical", "noindex", "images_missing_alt", "has_og_tags", "has_schema",
]


def _round_seconds(elapsed):
    """Seconds rounded half-even to 2 places from their shortest decimal text,
    so 2.675 gives 2.68 as written, not as stored in binary."""
    as_decimal = elapsed.cast("string").try_cast("decimal(38,18)")
    return F.bround(as_decimal, 2).cast("double")


def typed_fetches(fetches: DataFrame) -> DataFrame:
    """Type raw responses without removing repeats (no shuffle).

    ``status`` is the code as text or ``ERROR`` for a failed fetch, ``body``
    is the HTML only for status 200 (else ``''``), ``load_time_s`` is rounded.
    """
    failed = F.col("status_code").isNull()
    return fetches.select(
        "site", "report_date", "url",
        F.when(failed, F.lit("ERROR")).otherwise(F.col("status_code").cast("string")).alias("status"),
        "status_code",
        F.when(failed, F.lit(None).cast("double")).otherwise(_round_seconds(F.col("elapsed_s"))).alias("load_time_s"),
        F.when(F.col("status_code") == 200, F.coalesce(F.col("html"), F.lit(""))).otherwise(F.lit("")).alias("body"),
        F.when(failed, F.col("error")).alias("error"),
        "fetched_at",
    )


def scan_fetches(fetches: DataFrame) -> DataFrame:
    """One typed row per (site, report_date, url); copies count once."""
    return typed_fetches(first_deliveries(fetches, PAGE_KEY))


def fetch_status(fetches: DataFrame) -> DataFrame:
    """Narrow (site, report_date, url, status, status_code) per stored response."""
    return (typed_fetches(fetches)
            .select(*PAGE_KEY, "status", "status_code")
            .distinct())


def _signals(body):
    title = H.title(body)
    meta = H.meta_description(body)
    return {
        "title": title,
        "title_length": F.length(title).cast("int"),
        "meta_description": meta,
        "meta_desc_length": F.length(meta).cast("int"),
        "h1_count": H.h1_count(body),
        "canonical": H.canonical(body),
        "noindex": H.noindex(body),
        "images_missing_alt": H.images_missing_alt(body),
        "has_og_tags": H.has_og_tags(body),
        "has_schema": H.has_schema(body),
    }


def _with_signals(typed: DataFrame) -> DataFrame:
    sig = _signals(F.col("body"))
    return typed.select(
        *PAGE_KEY, "status", "status_code", "load_time_s", "error",
        *[sig[name].alias(name) for name in SIGNAL_COLUMNS],
    )


def page_signals(fetches: DataFrame) -> DataFrame:
    """Title, description, lengths, H1 count, canonical and tag flags per page.

    Non-200 and failed fetches have an empty body and so give '', 0 and false.
    """
    return (_with_signals(typed_fetches(fetches))
            .select(*PAGE_KEY, *SIGNAL_COLUMNS)
            .distinct())


def _issues_array(df: DataFrame):
    return issue_labels(
        F.col("status_code"), F.col("status_code").isNull(), F.col("error"),
        F.col("title_length"), F.col("meta_desc_length"), F.col("h1_count"),
        F.col("load_time_s"), F.col("noindex"), F.col("images_missing_alt"),
        F.col("has_og_tags"), F.col("has_schema"))


def audit_issues(fetches: DataFrame) -> DataFrame:
    """Issue labels of every stored response, in rule-slot order."""
    sig = _with_signals(typed_fetches(fetches))
    return (sig.select(*PAGE_KEY, _issues_array(sig).alias("issues"))
            .distinct())


def page_issues(fetches: DataFrame) -> DataFrame:
    """Status and distinct issue labels of every stored response.

    A failed fetch without an error text has no label.
    """
    sig = _with_signals(typed_fetches(fetches))
    labels = F.array_sort(F.array_distinct(F.filter(_issues_array(sig), lambda x: x != "")))
    return sig.select(*PAGE_KEY, "status", labels.alias("issues")).distinct()


def audit_rows(typed: DataFrame) -> DataFrame:
    """The 14 audit columns from typed responses (repeats not yet removed)."""
    sig = _with_signals(typed)
    return sig.select(
        *PAGE_KEY, "status", "load_time_s", *SIGNAL_COLUMNS,
        F.array_join(_issues_array(sig), SEP).alias("issues"),
    )


def technical_audit(fetches: DataFrame) -> DataFrame:
    """The 14-column technical audit of every stored response."""
    return audit_rows(typed_fetches(fetches)).distinct()


def not_fetched_audit(visits: DataFrame) -> DataFrame:
    """Audit rows for visited URLs that have no stored response."""
    return visits.select(
        *[c for c in visits.columns],
        F.lit("ERROR").alias("status"),
        F.lit(None).cast("double").alias("load_time_s"),
        F.lit("").alias("title"), F.lit(0).alias("title_length"),
        F.lit("").alias("meta_description"), F.lit(0).alias("meta_desc_length"),
        F.lit(0).alias("h1_count"), F.lit("").alias("canonical"),
        F.lit(False).alias("noindex"), F.lit(0).alias("images_missing_alt"),
        F.lit(False).alias("has_og_tags"), F.lit(False).alias("has_schema"),
        F.lit("not fetched").alias("issues"),
    )
