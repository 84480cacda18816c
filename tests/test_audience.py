"""Daily audience rows against exact totals; visits are made up for the test."""

import datetime as dt

import pytest

from sitewatch.operators import audience, traffic
from sitewatch.plans import traffic_jobs

NAMES = ("event_id long, site string, ts timestamp, received_at timestamp, user_id long, event_type string, "
         "page_path string, referrer string, device string")
START = dt.datetime(2025, 3, 3, 23, 0, tzinfo=dt.timezone.utc)


def events(spark, times):
    """Views of site ``a`` at (visitor, seconds after 23:00)."""
    rows = [(i, "a", START + dt.timedelta(seconds=s), START, u, "view", "/", None, None) for i, (u, s) in enumerate(times)]
    return spark.createDataFrame(rows + rows[:2], NAMES)


def test_sessions_over_midnight_and_at_the_gap(spark):
    visits = events(spark, [
        (1, 0), (1, 1800), (1, 3600.000001), (1, 3601),      # the second gap is just too long
        (2, 3000), (2, 4700), (2, 6400), (2, 90_000),        # carried over midnight, back on the third day
        (3, 3599), (3, 3600)])
    registry = spark.createDataFrame([("A",), ("quiet",)], "domain string")
    day = START.date()
    for first, last in ((0, 0), (0, 1), (1, 1), (1, 2), (2, 2), (0, 2), (5, 6)):
        span = dict(start=day + dt.timedelta(days=first), end=day + dt.timedelta(days=last))
        exact = traffic.traffic_totals(visits, registry, **span).collect()
        assert sorted(audience.approx_traffic_totals(visits, registry, **span).collect()) == sorted(exact)


def test_estimates_stay_near_the_exact_totals(spark, sf001):
    exact = {r.site: r for r in traffic_jobs.traffic_totals(spark, sf001, "last_90").collect()}
    found = traffic_jobs.approx_traffic_totals(spark, sf001, "last_90").collect()
    assert len(found) == len(exact)
    for r in found:
        e = exact[r.site]
        assert (r.sessions, r.screenPageViews, r.newUsers) == (e.sessions, e.screenPageViews, e.newUsers)
        assert r.totalUsers == pytest.approx(e.totalUsers, rel=0.05)


def test_active_visitors_count_once_in_a_span(spark):
    hours = lambda d: d * 86_400
    found = audience.active_visitors(events(spark, [(1, 0), (1, hours(2)), (2, hours(2)), (1, hours(9))])).collect()
    assert [tuple(r)[2:] for r in sorted(found)] == [
        (1, 1, 1), (0, 1, 1), (2, 2, 2), *[(0, 2, 2)] * 6, (1, 1, 2)]


def test_retention_has_every_week(spark):
    week = 7 * 86_400
    found = audience.visitor_retention(events(spark, [(1, 0), (2, 60), (1, 2 * week), (1, 2 * week + 9), (3, week)])).collect()
    assert [(r.cohort_week.day, *tuple(r)[2:]) for r in sorted(found)] == [
        (3, 0, 2, 2, 1.0), (3, 1, 2, 0, 0.0), (3, 2, 2, 1, 0.5), (10, 0, 1, 1, 1.0), (10, 1, 1, 0, 0.0)]
