"""Declared schemas of the input tables and of the reports the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

SITE_REGISTRY = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("site_url", T.StringType()),
    T.StructField("brand_name", T.StringType()),
    T.StructField("site_description", T.StringType()),
    T.StructField("tracked_keywords", T.ArrayType(T.StringType())),
    T.StructField("competitors", T.ArrayType(T.StringType())),
])

PAGE_FETCHES = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("url", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("elapsed_s", T.DoubleType()),
    T.StructField("html", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

TRAFFIC_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("page_path", T.StringType()),
    T.StructField("referrer", T.StringType()),
    T.StructField("device", T.StringType()),
])

CLICK_LOG_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SEARCH_RESULTS = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("run_timestamp", T.StringType()),
    T.StructField("engine", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("href", T.StringType()),
    T.StructField("anchor_text", T.StringType()),
])

ANALYTICS_EXPORT = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("site", "date", "page_path", "sessions", "totalUsers",
                 "screenPageViews", "newUsers")
])

# Audit columns in report order, shared by the stored and the computed audit.
AUDIT_FIELDS = [
    T.StructField("url", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("load_time_s", T.DoubleType()),
    T.StructField("title", T.StringType()),
    T.StructField("title_length", T.IntegerType()),
    T.StructField("meta_description", T.StringType()),
    T.StructField("meta_desc_length", T.IntegerType()),
    T.StructField("h1_count", T.IntegerType()),
    T.StructField("canonical", T.StringType()),
    T.StructField("noindex", T.BooleanType()),
    T.StructField("images_missing_alt", T.IntegerType()),
    T.StructField("has_og_tags", T.BooleanType()),
    T.StructField("has_schema", T.BooleanType()),
    T.StructField("issues", T.StringType()),
]
AUDIT_COLUMNS = [f.name for f in AUDIT_FIELDS]

STORED_AUDITS = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("row_no", T.IntegerType())]
    + AUDIT_FIELDS
)

KEYWORD_FIELDS = [T.StructField(name, T.StringType())
                  for name in ("url", "title", "h1", "h2s", "top_words", "top_bigrams")]
KEYWORD_FIELDS.append(T.StructField("word_count", T.IntegerType()))
KEYWORD_COLUMNS = [f.name for f in KEYWORD_FIELDS]

STORED_KEYWORDS = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("row_no", T.IntegerType())]
    + KEYWORD_FIELDS
)

# Columns the audit explorer shows (title, description, canonical and
# noindex are left out).
AUDIT_DISPLAY_COLUMNS = [
    "url", "status", "load_time_s", "title_length", "meta_desc_length", "h1_count",
    "images_missing_alt", "has_og_tags", "has_schema", "issues",
]

SNAPSHOT = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("total_pages", T.LongType()),
    T.StructField("clean_pages", T.LongType()),
    T.StructField("pages_with_issues", T.LongType()),
    T.StructField("broken_pages", T.LongType()),
    T.StructField("avg_load_time", T.DoubleType()),
    T.StructField("slow_pages", T.LongType()),
    T.StructField("health_score", T.DoubleType()),
])

TABLES = {
    "site_registry": SITE_REGISTRY,
    "page_fetches": PAGE_FETCHES,
    "traffic_events": TRAFFIC_EVENTS,
    "click_log_lines": CLICK_LOG_LINES,
    "search_results": SEARCH_RESULTS,
    "analytics_export": ANALYTICS_EXPORT,
    "stored_audits": STORED_AUDITS,
    "stored_keywords": STORED_KEYWORDS,
}

_CRAWL_FIELDS = [T.StructField("site", T.StringType()), T.StructField("report_date", T.DateType())]

AUDIT_REPORT = T.StructType(_CRAWL_FIELDS + [T.StructField("crawl_order", T.IntegerType())] + AUDIT_FIELDS)

KEYWORD_REPORT = T.StructType(_CRAWL_FIELDS + [T.StructField("crawl_order", T.IntegerType())] + KEYWORD_FIELDS)

CLUSTER_REPORT = T.StructType(_CRAWL_FIELDS + [
    T.StructField("rank", T.IntegerType()),
    T.StructField("cluster", T.StringType()),
    T.StructField("keyword_count", T.LongType()),
    T.StructField("keywords", T.StringType()),
])
