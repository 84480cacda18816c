"""Reading audit and keyword reports saved by an older crawler, and report dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitewatch.functions.text import file_name, first_iso_date
from sitewatch.sources.schemas import AUDIT_COLUMNS, KEYWORD_COLUMNS

# Text that separates the site from the date in a report's file name.
AUDIT_MARK = "_technical_audit_"
KEYWORD_MARK = "_page_keywords_"


def _saved_rows(stored: DataFrame, mark: str, columns: list[str]) -> DataFrame:
    """Report rows keyed by (site, report_date, crawl_order).

    Site and date come from the file name.  A file directly under the report
    root is ignored when a site folder holds a file of the same name.
    """
    name = file_name(F.col("file_path"))
    rows = stored.select(
        "file_path", name.alias("file_name"),
        F.col("file_path").rlike(r"^seo_reports/[^/]+$").alias("is_root"),
        F.substring_index(name, mark, 1).alias("site"),
        first_iso_date(name).alias("report_date"),
        F.col("row_no").alias("crawl_order"),
        *columns,
    )
    # One row per file in a site folder, found from the paths alone.
    in_folder = rows.where(~F.col("is_root")).select(F.col("file_name").alias("folder_file")).distinct()
    kept = rows.join(in_folder, F.col("is_root") & (F.col("file_name") == F.col("folder_file")), "left_anti")
    return kept.select("site", "report_date", "crawl_order", *columns)


def read_stored_audits(stored: DataFrame) -> DataFrame:
    """Rows of the saved audit reports."""
    return _saved_rows(stored, AUDIT_MARK, AUDIT_COLUMNS)


def read_stored_keywords(stored: DataFrame) -> DataFrame:
    """Rows of the saved keyword reports."""
    return _saved_rows(stored, KEYWORD_MARK, KEYWORD_COLUMNS)


def with_archive(new: DataFrame, archive: DataFrame) -> DataFrame:
    """New and saved report rows in one table, with ``source`` crawl or archive.

    Sites are lower-cased.  A crawl that both hold keeps only its new rows.
    """
    crawl = ["site", "report_date"]
    new, archive = (df.withColumn("site", F.lower("site")) for df in (new, archive))
    old = archive.join(new.select(*crawl).distinct(), crawl, "left_anti")
    return (new.withColumn("source", F.lit("crawl"))
            .unionByName(old.select(*new.columns).withColumn("source", F.lit("archive"))))


def report_dates(stored_audits: DataFrame, click_log_lines: DataFrame) -> DataFrame:
    """Distinct dates of any stored report file, newest first (date_rank 1)."""
    dates = (stored_audits.select("file_path")
             .unionByName(click_log_lines.select("file_path"))
             .select(first_iso_date(file_name(F.col("file_path"))).alias("report_date"))
             .where(F.col("report_date").isNotNull())
             .distinct())
    # Distinct calendar dates are few (a few hundred a year), so one ordered
    # window over all of them is safe.
    return dates.select(
        "report_date",
        F.row_number().over(Window.orderBy(F.desc("report_date"))).cast("int").alias("date_rank"))
