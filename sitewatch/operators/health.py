"""Health snapshots, their history and comparisons, and the audit explorer.

Inputs are audit rows keyed by (site, report_date, crawl_order), either read
from stored reports or produced by a crawl.  Aggregates are grouped by crawl
first, which shrinks the data to one row per crawl before any per-site
window runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitewatch.functions.text import split_labels
from sitewatch.operators.audit import CRAWL_KEY
from sitewatch.sources.schemas import AUDIT_DISPLAY_COLUMNS

SLOW_SECONDS = 3.0
HISTOGRAM_BINS = 20
TOP_ISSUES = 10

SNAPSHOT_COLUMNS = ["site", "report_date", "total_pages", "clean_pages", "pages_with_issues",
                    "broken_pages", "avg_load_time", "slow_pages", "health_score"]


def has_issues(col="issues"):
    return F.coalesce(F.length(F.col(col)) > 0, F.lit(False))


def snapshots(audit: DataFrame) -> DataFrame:
    """Health snapshot of every crawl in the audit rows.

    Load times are summed as decimals, so the mean does not depend on the
    order in which partitions are combined.
    """
    broken = (F.col("status").startswith("4") | F.col("status").startswith("5")
              | F.col("status").startswith("E"))
    # NaN compares greater than any number in Spark; a NaN time counts as
    # missing, never as slow.
    seconds = F.when(~F.isnan("load_time_s"), F.col("load_time_s"))
    load = seconds.cast("decimal(28,10)")
    agg = (audit.groupBy(*CRAWL_KEY)
           .agg(F.count(F.lit(1)).alias("total_pages"),
                F.count_if(has_issues()).alias("pages_with_issues"),
                F.count_if(F.coalesce(broken, F.lit(False))).alias("broken_pages"),
                F.count_if(F.coalesce(seconds > SLOW_SECONDS, F.lit(False))).alias("slow_pages"),
                F.sum(load).alias("load_sum"),
                F.count(load).alias("load_n")))
    clean = F.col("total_pages") - F.col("pages_with_issues")
    mean = F.col("load_sum").cast("decimal(38,10)") / F.col("load_n").cast("decimal(20,0)")
    health = clean.cast("decimal(38,10)") * 100 / F.col("total_pages").cast("decimal(20,0)")
    return agg.select(
        *CRAWL_KEY, "total_pages", clean.alias("clean_pages"), "pages_with_issues",
        "broken_pages",
        F.when(F.col("load_n") > 0, F.bround(mean, 3)).cast("double").alias("avg_load_time"),
        "slow_pages",
        F.bround(health, 1).cast("double").alias("health_score"),
    )


def audit_snapshot(audit: DataFrame, report_date=None) -> DataFrame:
    """Snapshot of each site's newest audit, or of the given date."""
    snaps = snapshots(audit if report_date is None
                      else audit.where(F.col("report_date") == F.lit(report_date).cast("date")))
    newest = F.max("report_date").over(Window.partitionBy("site"))
    return (snaps.withColumn("newest", newest)
            .where(F.col("report_date") == F.col("newest"))
            .select(*SNAPSHOT_COLUMNS))


def audit_history(audit: DataFrame) -> DataFrame:
    """Snapshots of every audit date, numbered oldest first per site."""
    w = Window.partitionBy("site").orderBy("report_date")
    return (snapshots(audit).withColumn("seq", F.row_number().over(w).cast("int"))
            .select("site", "report_date", "seq", *SNAPSHOT_COLUMNS[2:]))


def compare_snapshots(history: DataFrame) -> DataFrame:
    """Change against each site's nearest earlier audit date."""
    w = Window.partitionBy("site").orderBy("report_date")
    prev = {c: F.lag(c).over(w) for c in
            ["report_date", "health_score", "total_pages", "pages_with_issues",
             "broken_pages", "avg_load_time"]}
    load_now = F.coalesce(F.col("avg_load_time"), F.lit(0.0)).cast("decimal(20,3)")
    load_before = F.coalesce(prev["avg_load_time"], F.lit(0.0)).cast("decimal(20,3)")
    return (history.select(
        "site", "report_date",
        prev["report_date"].alias("prev_date"),
        F.bround(F.col("health_score").cast("decimal(10,1)")
                 - prev["health_score"].cast("decimal(10,1)"), 1).cast("double").alias("d_health"),
        (F.col("total_pages") - prev["total_pages"]).alias("d_total_pages"),
        (F.col("pages_with_issues") - prev["pages_with_issues"]).alias("d_pages_with_issues"),
        (F.col("broken_pages") - prev["broken_pages"]).alias("d_broken_pages"),
        F.bround(load_now - load_before, 3).cast("double").alias("d_avg_load"),
    ).where(F.col("prev_date").isNotNull()))


def compare_audit_dates(history: DataFrame, date_new=None, date_old=None) -> DataFrame:
    """Each site's health on one audit date against that on an earlier one.

    ``date_new`` defaults to a site's newest audit, ``date_old`` to the
    nearest one before ``date_new``.  Sites without both audits are left out.
    """
    figures = ["health_score", "total_pages", "pages_with_issues", "broken_pages", "avg_load_time"]
    rows = history.select("site", F.struct("report_date", *figures).alias("audit"))
    on = lambda day: F.lit(True) if day is None else F.col("audit.report_date") == F.lit(day).cast("date")
    new = rows.where(on(date_new)).groupBy("site").agg(F.max("audit").alias("new"))
    old = (rows.where(on(date_old)).join(new, "site").where("audit.report_date < new.report_date")
           .groupBy("site", "new").agg(F.max("audit").alias("old")))
    change = lambda c: F.col(f"new.{c}") - F.col(f"old.{c}")
    places = lambda side, c, n: F.coalesce(F.col(f"{side}.{c}"), F.lit(0.0)).cast(f"decimal(20,{n})")
    return old.select(
        "site", F.col("new.report_date").alias("date_new"), F.col("old.report_date").alias("date_old"),
        *[F.col(f"new.{c}") for c in figures],
        (places("new", "health_score", 1) - places("old", "health_score", 1)).cast("double").alias("d_health"),
        *[change(c).alias(f"d_{c}") for c in ("total_pages", "pages_with_issues", "broken_pages")],
        (places("new", "avg_load_time", 3) - places("old", "avg_load_time", 3)).cast("double").alias("d_avg_load"))


def issue_counts(audit: DataFrame) -> DataFrame:
    """Occurrences of each issue label per crawl (labels keep their numbers)."""
    return (audit.select(*CRAWL_KEY, F.explode(split_labels(F.col("issues"))).alias("issue"))
            .groupBy(*CRAWL_KEY, "issue")
            .agg(F.count(F.lit(1)).alias("occurrences")))


def issue_distribution(audit: DataFrame, k: int = TOP_ISSUES) -> DataFrame:
    """The k most frequent labels per crawl; ties by label ascending."""
    w = Window.partitionBy(*CRAWL_KEY).orderBy(F.desc("occurrences"), F.asc("issue"))
    return (issue_counts(audit).withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select(*CRAWL_KEY, "rank", "issue", "occurrences"))


def issue_trend(audit: DataFrame) -> DataFrame:
    """Every label's occurrences per crawl and its share of the crawl's rows."""
    totals = audit.groupBy(*CRAWL_KEY).agg(F.count(F.lit(1)).alias("rows"))
    return (issue_counts(audit).join(totals, CRAWL_KEY, "inner")
            .select(*CRAWL_KEY, "issue", "occurrences",
                    (F.col("occurrences") / F.col("rows")).alias("share")))


def load_time_histogram(audit: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width load time bins per crawl from min to max; empty bins kept."""
    times = audit.where(F.col("load_time_s").isNotNull()).select(*CRAWL_KEY, "load_time_s")
    bounds = (times.groupBy(*CRAWL_KEY)
              .agg(F.min("load_time_s").alias("lo"), F.max("load_time_s").alias("hi"))
              .withColumn("nbins", F.when(F.col("lo") == F.col("hi"), 1).otherwise(bins))
              .withColumn("w", (F.col("hi") - F.col("lo")) / bins))
    grid = bounds.select(*CRAWL_KEY, "lo", "hi", "w", "nbins",
                         F.explode(F.sequence(F.lit(1), F.col("nbins"))).alias("bin"))
    binned = (times.join(bounds, CRAWL_KEY, "inner")
              .select(*CRAWL_KEY, F.when(F.col("nbins") == 1, F.lit(1)).otherwise(
                  F.least(F.floor((F.col("load_time_s") - F.col("lo")) / F.col("w")) + 1,
                          F.lit(bins))).cast("int").alias("bin"))
              .groupBy(*CRAWL_KEY, "bin").agg(F.count(F.lit(1)).alias("pages")))
    return (grid.join(binned, CRAWL_KEY + ["bin"], "left")
            .select(*CRAWL_KEY, F.col("bin").cast("int").alias("bin"),
                    F.when(F.col("nbins") == 1, F.col("lo"))
                    .otherwise(F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_low"),
                    F.when(F.col("nbins") == 1, F.col("hi"))
                    .otherwise(F.col("lo") + F.col("bin") * F.col("w")).alias("bin_high"),
                    F.coalesce("pages", F.lit(0)).cast("long").alias("pages")))


def load_time_quantiles_approx(audit: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of load time per crawl.

    ``percentile_approx`` keeps a bounded sketch per group, so a crawl of
    any size is summarised without sorting its values in one task.
    """
    q = F.percentile_approx("load_time_s", [0.5, 0.9], accuracy)
    return (audit.where(F.col("load_time_s").isNotNull())
            .groupBy(*CRAWL_KEY)
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select(*CRAWL_KEY, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def filter_by_issue_state(audit: DataFrame, issue_state: str = "with_issues") -> DataFrame:
    """Keep all rows, rows with issues, or clean rows."""
    if issue_state == "all":
        return audit
    if issue_state == "with_issues":
        return audit.where(has_issues())
    if issue_state == "clean":
        return audit.where(~has_issues())
    raise ValueError(f"unknown issue_state {issue_state!r}")


def filter_by_status(audit: DataFrame, statuses=("404", "ERROR")) -> DataFrame:
    """Keep rows whose status text is one of the given ones; empty keeps all."""
    statuses = list(statuses or [])
    return audit.where(F.col("status").isin(statuses)) if statuses else audit


def search_urls(audit: DataFrame, pattern: str | None = "/blog/") -> DataFrame:
    """Keep rows whose URL matches a case-insensitive Java regular expression."""
    if pattern is None:
        return audit
    return audit.where(F.coalesce(F.col("url").rlike("(?iu)" + pattern), F.lit(False)))


def audit_filter(audit: DataFrame, issue_state: str = "all", statuses=(),
                 url_pattern: str | None = None) -> DataFrame:
    """The explorer's combined filter (all given filters must hold)."""
    return search_urls(filter_by_status(filter_by_issue_state(audit, issue_state), statuses),
                       url_pattern)


def audit_view(audit: DataFrame, issue_state: str = "all", statuses=(),
               url_pattern: str | None = None) -> DataFrame:
    """Matching rows with the ten display columns, and matched against total
    pages per crawl, in one pass over the rows."""
    matched = F.lit(True)
    if issue_state == "with_issues":
        matched = matched & has_issues()
    elif issue_state == "clean":
        matched = matched & ~has_issues()
    elif issue_state != "all":
        raise ValueError(f"unknown issue_state {issue_state!r}")
    if statuses:
        matched = matched & F.col("status").isin(list(statuses))
    if url_pattern is not None:
        matched = matched & F.coalesce(F.col("url").rlike("(?iu)" + url_pattern), F.lit(False))
    flagged = audit.withColumn("matched", F.coalesce(matched, F.lit(False)))
    # Per-crawl counts are an aggregate joined back (one row per crawl), so
    # a large crawl is counted with partial aggregation, not in one task.
    counts = (flagged.groupBy(*CRAWL_KEY)
              .agg(F.count_if("matched").alias("matched_pages"), F.count(F.lit(1)).alias("total_pages")))
    return (flagged.where("matched").join(counts, CRAWL_KEY, "inner")
            .select(*CRAWL_KEY, "crawl_order", *AUDIT_DISPLAY_COLUMNS, "matched_pages", "total_pages"))


def distinct_statuses(audit: DataFrame) -> DataFrame:
    """Distinct statuses per crawl, ranked as text (code point order)."""
    w = Window.partitionBy(*CRAWL_KEY).orderBy(F.col("status").cast("binary"))
    return (audit.select(*CRAWL_KEY, "status").distinct()
            .withColumn("status_rank", F.row_number().over(w).cast("int")))


def health_board(snaps: DataFrame, audit: DataFrame) -> DataFrame:
    """Per site: newest snapshot, change against the previous one and the
    most common issue label of the newest crawl."""
    w = Window.partitionBy("site").orderBy(F.desc("report_date"))
    ordered = (snaps.withColumn("pos", F.row_number().over(w))
               .withColumn("prev_date", F.lead("report_date").over(w))
               .withColumn("prev_health", F.lead("health_score").over(w))
               .where(F.col("pos") == 1))
    top = issue_distribution(audit.join(ordered.select(*CRAWL_KEY), CRAWL_KEY, "left_semi"), 1)
    return (ordered.join(top.select(*CRAWL_KEY, F.col("issue").alias("top_issue")), CRAWL_KEY, "left")
            .select("site", F.col("report_date").alias("latest_date"), "health_score",
                    "total_pages", "pages_with_issues", "prev_date",
                    F.bround(F.col("health_score").cast("decimal(10,1)")
                             - F.col("prev_health").cast("decimal(10,1)"), 1).cast("double")
                    .alias("health_delta"),
                    "top_issue"))
