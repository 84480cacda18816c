"""Traffic metrics over visitor events.

Metric definitions (per group of events):

- ``screenPageViews``: events with ``event_type = 'view'``
- ``totalUsers``: distinct ``user_id``
- ``sessions``: distinct ``(user_id, session_no)``; a gap of more than 30
  minutes between a visitor's consecutive events starts a new session
- ``newUsers``: distinct users whose first event ever on the site is in the group

Sessions are numbered over the whole history before any date filter, so a
range never makes old visitors look new.  All metrics are computed in two
aggregation steps: first per (site, user, group), which the sessionizing
window has already partitioned by (site, user) so it needs no shuffle, then
per group, where each user contributes one small row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitewatch.functions.text import utc_date

SESSION_GAP_SECONDS = 30 * 60
METRICS = ["sessions", "totalUsers", "screenPageViews", "newUsers"]
DIMENSIONS = {"date": "date", "pagePath": "page_path", "device": "device"}
PRESETS = {"last_7": 7, "last_28": 28, "last_90": 90}
EVENT_COLUMNS = ["event_id", "site", "ts", "user_id", "event_type", "page_path"]


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id: repeated deliveries are identical rows, so a
    hash-based ``distinct()`` removes them."""
    return events.distinct()


# Width of the time buckets that a visitor's events are ordered in.
SESSION_BUCKET_SECONDS = 3600


def _starts(ts, prev):
    gap = F.unix_micros(ts) - F.unix_micros(prev)
    return F.when(prev.isNull() | (gap > SESSION_GAP_SECONDS * 1_000_000), 1).otherwise(0)


def sessionize(events: DataFrame, bucket_seconds: int = SESSION_BUCKET_SECONDS) -> DataFrame:
    """Add session_no and is_user_first per (site, user_id), ordered by
    (ts, event_id), over all the events given.

    No task gets more than one bucket of a visitor's events.  Events are ordered within (site, user, time bucket).  The first event of
    a bucket takes the last time of the visitor's previous bucket, and the
    session number adds the starts of all earlier buckets.  The windows over
    a visitor's buckets see one row per bucket; the others see one bucket.
    """
    bucket = F.floor(F.unix_micros("ts") / F.lit(bucket_seconds * 1_000_000))
    keyed = events.withColumn("_b", bucket)
    in_bucket = Window.partitionBy("site", "user_id", "_b").orderBy("ts", "event_id")
    per_user = Window.partitionBy("site", "user_id").orderBy("_b")
    before = Window.unboundedPreceding
    ends = (keyed.groupBy("site", "user_id", "_b").agg(F.max("ts").alias("_last"))
            .select("site", "user_id", "_b",
                    F.lag("_last").over(per_user).alias("_prev_last"),
                    (F.row_number().over(per_user) == 1).alias("_first_bucket")))
    marked = (keyed.withColumn("_prev_in", F.lag("ts").over(in_bucket))
              .withColumn("_rn", F.row_number().over(in_bucket))
              .join(ends, ["site", "user_id", "_b"], "inner")
              .withColumn("new_session", _starts(F.col("ts"), F.coalesce("_prev_in", "_prev_last")))
              .withColumn("_run", F.sum("new_session").over(in_bucket.rowsBetween(before, Window.currentRow))))
    offsets = (marked.groupBy("site", "user_id", "_b").agg(F.sum("new_session").alias("_bs"))
               .select("site", "user_id", "_b",
                       F.coalesce(F.sum("_bs").over(per_user.rowsBetween(before, -1)), F.lit(0)).alias("_off")))
    return (marked.join(offsets, ["site", "user_id", "_b"], "inner")
            .select(*events.columns,
                    (F.col("_off") + F.col("_run")).cast("int").alias("session_no"),
                    (F.col("_first_bucket") & (F.col("_rn") == 1)).alias("is_user_first")))


def sessionize_events(events: DataFrame) -> DataFrame:
    return (sessionize(distinct_events(events))
            .select("event_id", "site", "user_id", "ts", "session_no", "is_user_first"))


def newest_event_date(events: DataFrame) -> dt.date | None:
    """UTC date of the newest event (one scalar)."""
    return events.agg(F.max(utc_date(F.col("ts")))).first()[0]


def date_span(as_of: dt.date, preset: str = "last_28", start=None, end=None):
    """Inclusive (start, end) dates of a preset range as of a date."""
    if preset == "custom":
        if start is None or end is None:
            raise ValueError("custom range needs start and end")
        return _as_date(start), _as_date(end)
    if preset == "ytd":
        return dt.date(as_of.year, 1, 1), as_of
    if preset not in PRESETS:
        raise ValueError(f"unknown preset {preset!r}")
    return as_of - dt.timedelta(days=PRESETS[preset] - 1), as_of


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def in_span(start: dt.date, end: dt.date):
    """Events whose UTC date of ts lies in [start, end], as a ts range that
    Parquet can use to skip row groups."""
    lo = dt.datetime.combine(start, dt.time(), tzinfo=dt.timezone.utc)
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    return (F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi))


def resolve_span(events: DataFrame, preset="last_28", start=None, end=None, as_of=None):
    if preset == "custom" or (start is not None and end is not None):
        return date_span(None, "custom", start, end)
    if as_of is None:
        as_of = newest_event_date(events)
        if as_of is None:
            return None
    return date_span(_as_date(as_of), preset)


def filter_date_range(events: DataFrame, preset="last_28", start=None, end=None,
                      as_of=None) -> DataFrame:
    """Distinct events inside an inclusive UTC date range."""
    span = resolve_span(events, preset, start, end, as_of)
    distinct = distinct_events(events).select(*EVENT_COLUMNS)
    if span is None:
        return distinct.limit(0)
    return distinct.where(in_span(*span))


def sessions_in_span(events: DataFrame, span) -> DataFrame:
    """The span's distinct events with their sessions.

    Only events of the span are sessionized; a session that began earlier
    counts like any other.  ``is_user_first`` marks a visitor's first event
    ever, found with one aggregate over the history.
    """
    within = F.lit(False) if span is None else in_span(*span)
    rows = sessionize(distinct_events(events.select(*EVENT_COLUMNS, "device").where(within)))
    first = (events.groupBy("site", "user_id").agg(F.min(F.struct("ts", "event_id")).alias("first"))
             .select("site", "user_id", "first.ts", "first.event_id").where(within)
             .select("site", "user_id", "event_id", F.lit(True).alias("is_user_first")))
    return (rows.drop("is_user_first").join(first, ["site", "user_id", "event_id"], "left")
            .withColumn("is_user_first", F.coalesce("is_user_first", F.lit(False))))


def session_metrics(rows: DataFrame, dims: list[str]) -> DataFrame:
    """Metrics per (site, *dims) over sessionized events.

    A dimension is a report dimension or a column of ``rows``.
    """
    cols = {"date": utc_date(F.col("ts")), "pagePath": F.col("page_path")}
    rows = rows.select("site", "user_id", "session_no", "is_user_first", "event_type",
                       *[cols.get(d, F.col(d)).alias(d) for d in dims])
    per_user = (rows.groupBy("site", "user_id", *dims)
                .agg(F.count_if(F.col("event_type") == "view").alias("views"),
                     F.count_distinct("session_no").alias("user_sessions"),
                     F.max(F.col("is_user_first").cast("int")).alias("first")))
    return (per_user.groupBy("site", *dims)
            .agg(F.sum("user_sessions").cast("long").alias("sessions"),
                 F.count(F.lit(1)).cast("long").alias("totalUsers"),
                 F.sum("views").cast("long").alias("screenPageViews"),
                 F.sum("first").cast("long").alias("newUsers")))


def _metrics(events: DataFrame, span, dims: list[str]) -> DataFrame:
    """Metrics per (site, *dims) over events in the span."""
    return session_metrics(sessions_in_span(events, span), dims)


def traffic_report(events: DataFrame, dimensions=("date", "pagePath"), preset="last_28",
                   start=None, end=None, as_of=None, order_by_metric=None,
                   desc: bool = True, limit=None) -> DataFrame:
    """Metrics by chosen dimensions over a date range; optionally the first
    ``limit`` rows per site by one metric (ties by dimension values), or by
    the dimension values alone if no metric is given."""
    dims = list(dimensions)
    unknown = [d for d in dims if d not in DIMENSIONS]
    if unknown:
        raise ValueError(f"unknown dimensions {unknown}")
    span = resolve_span(events, preset, start, end, as_of)
    out = _metrics(events, span, dims)
    if limit:
        order = [F.asc_nulls_last(d) for d in dims]
        if order_by_metric:
            order.insert(0, F.desc(order_by_metric) if desc else F.asc(order_by_metric))
        w = Window.partitionBy("site").orderBy(*(order or ["site"]))
        out = out.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= limit).drop("_rank")
    return out.select("site", *dims, *METRICS)


def daily_traffic(events: DataFrame, preset="last_28", start=None, end=None, as_of=None) -> DataFrame:
    """The four metrics per site and UTC day; days without events are absent."""
    return traffic_report(events, ["date"], preset, start, end, as_of)


def traffic_totals(events: DataFrame, registry: DataFrame, preset="last_28", start=None,
                   end=None, as_of=None) -> DataFrame:
    """The four metrics per registered site over the whole range (0 if none)."""
    span = resolve_span(events, preset, start, end, as_of)
    totals = _metrics(events, span, [])
    sites = registry.select(F.lower("domain").alias("site")).distinct()
    return (sites.join(totals, "site", "left")
            .select("site", *[F.coalesce(m, F.lit(0)).cast("long").alias(m) for m in METRICS]))


def top_pages(events: DataFrame, preset="last_28", start=None, end=None, as_of=None,
              limit: int = 25) -> DataFrame:
    """Each site's paths with most page views (ties: path ascending, null last)."""
    span = resolve_span(events, preset, start, end, as_of)
    return rank_pages(_metrics(events, span, ["pagePath"]), limit)


def rank_pages(per_path: DataFrame, limit: int = 25) -> DataFrame:
    """The first paths of each site by page views."""
    w = Window.partitionBy("site").orderBy(F.desc("screenPageViews"), F.asc_nulls_last("pagePath"))
    return (per_path.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= limit)
            .select("site", "rank", F.col("pagePath").alias("Path"),
                    F.col("screenPageViews").alias("Pageviews"),
                    F.col("sessions").alias("Sessions"), F.col("totalUsers").alias("Users")))


def with_previous(span):
    """The span and the equally long one just before it, as one span."""
    return span and (span[0] - (span[1] - span[0]) - dt.timedelta(days=1), span[1])


def period_totals(rows: DataFrame, registry: DataFrame, span) -> DataFrame:
    """(site, current, previous): metrics of the span and of the time before it.

    ``rows`` are the sessionized events of both.  A session that runs over
    the border counts in both periods.  Sites without events have zeros.
    """
    current = F.lit(False) if span is None else F.col("ts") >= F.lit(
        dt.datetime.combine(span[0], dt.time(), tzinfo=dt.timezone.utc))
    totals = session_metrics(rows.withColumn("is_current", current), ["is_current"])
    sides = {"current": F.col("is_current"), "previous": ~F.col("is_current")}
    totals = totals.groupBy("site").agg(*[F.max(F.when(on, F.col(m))).alias(f"{side}_{m}")
                                          for side, on in sides.items() for m in METRICS])
    sites = registry.select(F.lower("domain").alias("site")).distinct()
    return sites.join(totals, "site", "left").select("site", *[
        F.struct(*[F.coalesce(f"{side}_{m}", F.lit(0)).cast("long").alias(m) for m in METRICS]).alias(side)
        for side in sides])


def compare_periods(events: DataFrame, registry: DataFrame, preset="last_28", start=None,
                    end=None, as_of=None) -> DataFrame:
    """Totals of the range against the equally long period just before it,
    one row per registered site and metric; delta is null when the earlier
    value is 0.  Both periods are sessionized in one pass."""
    span = resolve_span(events, preset, start, end, as_of)
    totals = period_totals(sessions_in_span(events, with_previous(span)), registry, span)
    return totals.select("site", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"current.{m}").alias("current"), F.col(f"previous.{m}").alias("previous"))
        for m in METRICS]))).withColumn("delta", F.when(
            F.col("previous") != 0, F.col("current") - F.col("previous")))


def unpivot_metrics(daily: DataFrame, metrics=("sessions", "totalUsers", "screenPageViews")) -> DataFrame:
    """Long (site, date, metric, value) rows for charting."""
    return daily.unpivot(["site", "date"], list(metrics), "metric", "value").select(
        "site", "date", "metric", F.col("value").cast("long").alias("value"))
