"""Audience figures that are kept per site and day.

``audience_days`` turns events into one small row per site and day, with a
sketch of the day's visitors and counts that add up over days.  Totals of any
date range are then merged from these rows, without the events.

Sessions need no ordering of single events: within a slot as long as the
session gap no new session can begin after the first event, so the first and
last time of each slot are enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitewatch.functions.text import utc_date
from sitewatch.operators.traffic import METRICS, SESSION_GAP_SECONDS, distinct_events, newest_event_date, resolve_span

# Base-2 logarithm of a sketch's size; the usual error is under 1%.
SKETCH_SIZE = 14
VISITOR = ["site", "user_id"]


def audience_days(events: DataFrame) -> DataFrame:
    """(site, date, visitors, started, carried, views, new_visitors).

    ``visitors`` is a mergeable sketch of the day's visitors.  ``started``
    counts the sessions that begin on the day, ``carried`` those that began
    before it and still have an event on it.
    """
    gap = SESSION_GAP_SECONDS * 1_000_000
    slots = (distinct_events(events.select("event_id", *VISITOR, "ts", "event_type"))
             .groupBy(*VISITOR, F.floor(F.unix_micros("ts") / F.lit(gap)).alias("slot"))
             .agg(F.min("ts").alias("first"), F.max("ts").alias("last"),
                  F.count_if(F.col("event_type") == "view").alias("views")))
    # One row per visitor and slot, however many events a visitor has.
    earlier = F.lag("last").over(Window.partitionBy(*VISITOR).orderBy("slot"))
    slots = slots.withColumns({"date": utc_date(F.col("first")), "earlier": earlier})
    starts = F.col("earlier").isNull() | (F.unix_micros("first") - F.unix_micros("earlier") > gap)
    return slots.groupBy("site", "date").agg(
        F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("visitors"), F.count_if(starts).alias("started"),
        F.count_if(~starts & (utc_date(F.col("earlier")) < F.col("date"))).alias("carried"),
        F.sum("views").alias("views"), F.count_if(F.col("earlier").isNull()).alias("new_visitors"))


def merged_totals(days: DataFrame, start, end) -> DataFrame:
    """Traffic totals per site from the rows of ``audience_days`` in [start, end].

    Only ``totalUsers`` is an estimate; the other figures are exact.
    """
    # A session counts on its first day, or on the first day of the range.
    sessions = F.col("started") + F.when(F.col("date") == F.lit(start), F.col("carried")).otherwise(0)
    return days.where(F.col("date").between(F.lit(start), F.lit(end))).groupBy("site").agg(
        F.sum(sessions).alias("sessions"), F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("totalUsers"),
        F.sum("views").alias("screenPageViews"), F.sum("new_visitors").alias("newUsers"))


def approx_traffic_totals(events: DataFrame, registry: DataFrame, preset="last_28", start=None, end=None,
                          as_of=None) -> DataFrame:
    """Traffic totals per registered site, merged from daily rows (0 if none)."""
    span = resolve_span(events, preset, start, end, as_of)
    days = audience_days(events)
    totals = merged_totals(days, *span) if span else merged_totals(days.limit(0), None, None)
    sites = registry.select(F.lower("domain").alias("site")).distinct()
    return sites.join(totals, "site", "left").select(
        "site", *[F.coalesce(m, F.lit(0)).cast("long").alias(m) for m in METRICS])


def _newest_day(events: DataFrame) -> Column:
    """The day of the newest event; null without events."""
    return F.lit(newest_event_date(events)).cast("date")


def active_visitors(events: DataFrame, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Distinct visitors of the last 1, 7 and 28 days, per site and day.

    A visitor seen on a day counts from then on for as many days as the span
    has, or until seen again.  So each active day adds one at its start and
    takes one away at its end, and sums over a site's calendar give the
    figures; no day is repeated for every span that holds it.
    """
    seen = events.select(*VISITOR, utc_date(F.col("ts")).alias("date")).distinct()
    again = F.lead("date").over(Window.partitionBy(*VISITOR).orderBy("date"))
    steps = seen.withColumn("again", again).select("site", F.explode(F.array(
        F.struct("date", *[F.lit(1).alias(f"d{n}") for n in spans]),
        *[F.struct(F.least(F.date_add("date", n), "again").alias("date"),
                   *[F.lit(-1 if n == m else 0).alias(f"d{m}") for m in spans]) for n in spans])).alias("s"))
    steps = steps.groupBy("site", "s.date").agg(*[F.sum(f"s.d{n}").alias(f"d{n}") for n in spans])
    calendar = (events.groupBy("site").agg(utc_date(F.min("ts")).alias("oldest"))
                .select("site", F.explode(F.sequence("oldest", _newest_day(events))).alias("date")))
    so_far = Window.partitionBy("site").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(steps, ["site", "date"], "left").select(
        "site", "date", *[F.coalesce(F.sum(f"d{n}").over(so_far), F.lit(0)).alias(f"active_{n}") for n in spans])


def visitor_retention(events: DataFrame) -> DataFrame:
    """Share of each week's new visitors who come back in later weeks.

    A cohort is the visitors of a site whose first event falls in the week.
    It has a row for every week up to the newest event's, also for weeks in
    which nobody came back.
    """
    week = F.trunc(utc_date(F.col("ts")), "week")
    weeks = events.select(*VISITOR, week.alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy(*VISITOR))
    active = (weeks.withColumn("cohort_week", cohort)
              .groupBy("site", "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"))
              .agg(F.count("*").alias("active")))
    # At week 0 the whole cohort is active.
    last = (F.datediff(_newest_day(events), "cohort_week") / 7).cast("int")
    grid = (active.where("week_no = 0")
            .select("site", "cohort_week", F.col("active").alias("cohort_size"),
                    F.explode(F.sequence(F.lit(0), last)).alias("week_no")))
    return grid.join(active, ["site", "cohort_week", "week_no"], "left").select(
        "site", "cohort_week", "week_no", "cohort_size", F.coalesce("active", F.lit(0)).alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("retention"))
