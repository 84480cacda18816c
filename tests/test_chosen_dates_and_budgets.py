"""Audit dates chosen by the user, and how a crawl's page budget is spent."""

import datetime as dt

from sitewatch.operators import crawl, health
from sitewatch.plans import health_jobs


def test_chosen_dates_agree_with_neighbours(spark, sf0001):
    deltas = ["d_health", "d_total_pages", "d_pages_with_issues", "d_broken_pages", "d_avg_load"]
    steps = {(r.site, r.report_date): r for r in health_jobs.compare_snapshots(spark, sf0001).collect()}
    rows = health_jobs.compare_audit_dates(spark, sf0001).collect()
    assert len(rows) == len({site for site, _ in steps}) > 0
    for r in rows:
        step = steps[r.site, r.date_new]
        assert r.date_old == step.prev_date
        assert [r[c] for c in deltas] == [step[c] for c in deltas]


def test_dates_further_apart(spark):
    day = lambda n: dt.date(2025, 3, n)
    history = spark.createDataFrame(
        [("a", day(1), 50.0, 10, 5, 1, None), ("a", day(2), 60.0, 10, 4, 1, 1.5), ("a", day(3), 70.5, 12, 3, 0, 0.25),
         ("b", day(3), 70.0, 10, 3, 1, 1.0)],
        "site string, report_date date, health_score double, total_pages long, pages_with_issues long, "
        "broken_pages long, avg_load_time double")
    found = health.compare_audit_dates(history, day(3), day(1)).collect()
    assert [tuple(r) for r in found] == [("a", day(3), day(1), 70.5, 12, 3, 0, 0.25, 20.5, 2, -2, -1, 0.25)]
    assert health.compare_audit_dates(history, day(1), day(3)).isEmpty()


def test_budget_by_depth(spark):
    day = dt.date(2025, 3, 1)
    visits = spark.createDataFrame(
        [("a", day, n, f"u{n}", depth, None, status) for n, depth, status in
         [(1, 0, "200"), (2, 1, "404"), (3, 1, "200"), (4, 1, "ERROR"), (5, 2, "200")]],
        "site string, report_date date, crawl_order int, url string, depth int, parent_url string, status string")
    found = crawl.crawl_depth_profile_capped(visits, 3).orderBy("depth").collect()
    assert [tuple(r)[2:] for r in found] == [(0, 1, 1, 0, 0, 1 / 3), (1, 3, 2, 1, 1, 2 / 3), (2, 1, 0, 1, 0, 0.0)]
