"""Landing pages of visits, and exported traffic figures beside computed ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.functions.text import utc_date
from sitewatch.operators import traffic as TR
from sitewatch.sources.traffic_export import read_traffic_export

SESSION_KEY = ["site", "user_id", "session_no"]


def landing_pages(events: DataFrame, start=None, end=None) -> DataFrame:
    """Sessions, first-time visitors and bounces per site and landing path.

    A session lands on the path of its first ``view`` event; sessions without
    one are left out.  ``start`` and ``end`` bound the UTC date of that view.
    A bounce is a session with exactly one view.  Sessions are numbered over
    the whole history, so a range never cuts one in two.
    """
    rows = TR.sessionize(TR.distinct_events(events.select(*TR.EVENT_COLUMNS)))
    is_view = F.coalesce(F.col("event_type") == "view", F.lit(False))
    sessions = (rows.groupBy(*SESSION_KEY)
                .agg(F.min(F.when(is_view, F.struct("ts", "event_id", "page_path"))).alias("landing"),
                     F.count_if(is_view).alias("views"),
                     F.max("is_user_first").alias("is_new"))
                .where(F.col("landing").isNotNull()))
    day = utc_date(F.col("landing.ts"))
    if start is not None:
        sessions = sessions.where(day >= F.lit(start).cast("date"))
    if end is not None:
        sessions = sessions.where(day <= F.lit(end).cast("date"))
    return (sessions.groupBy("site", F.col("landing.page_path").alias("landing_path"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if("is_new").alias("new_visitors"),
                 F.count_if(F.col("views") == 1).alias("bounces"))
            .withColumn("bounce_rate", F.col("bounces") / F.col("sessions")))


def undated_export_rows(export: DataFrame) -> DataFrame:
    """Exported report rows, unchanged, whose date text is no usable date."""
    typed = read_traffic_export(export.select("site", "date", "page_path", *TR.METRICS))
    bad = typed.where(F.col("date").isNull()).select(F.col("raw_date").alias("_raw")).distinct()
    return export.join(bad, F.col("date").eqNullSafe(F.col("_raw")), "left_semi")


def export_reconciliation(export: DataFrame, events: DataFrame) -> DataFrame:
    """Exported and computed metrics per site and day, and their difference.

    Both sides are summed over page paths, so a visitor on two paths counts
    twice on both.  A side without any value for the day is null.
    """
    first, last = events.agg(F.min(utc_date(F.col("ts"))), F.max(utc_date(F.col("ts")))).first()
    computed = TR.traffic_report(events, ("date", "pagePath"), start=first, end=last)
    exported = read_traffic_export(export).where(F.col("date").isNotNull())

    def daily(rows: DataFrame, side: str) -> DataFrame:
        sums = rows.groupBy("site", "date").agg(*[F.sum(m).alias(m) for m in TR.METRICS])
        return sums.unpivot(["site", "date"], TR.METRICS, "metric", side)

    # Added up instead of joined, so days without a site name match as well.
    both = daily(exported, "exported").unionByName(daily(computed, "computed"), allowMissingColumns=True)
    return (both.groupBy("site", "date", "metric")
            .agg(F.max("exported").alias("exported"), F.max("computed").alias("computed"))
            .withColumn("difference", F.col("exported") - F.col("computed")))
