"""Reruns of writing jobs, and the dashboard tables."""

import datetime as dt

from helpers import DAY, fetch, fetches, page

from sitewatch.operators import audit, health, page_changes
from sitewatch.plans import click_jobs, crawl_jobs, refresh, traffic_jobs
from sitewatch.sources import sinks


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_crawl_without_rows_loses_its_partition(spark, scratch_dir):
    schema = "site string, report_date date, n int"
    df = spark.createDataFrame([("a b=/é", DAY, 1), ("007", DAY, 2), ("c", DAY, 3)], schema)
    sinks.write_report(df, f"{scratch_dir}/r", df)
    assert rows(sinks.read_report(spark, f"{scratch_dir}/r", df.schema)) == rows(df)
    again = spark.createDataFrame([("007", DAY, 4)], schema)
    # c was not run, so its rows stay.
    sinks.write_report(again, f"{scratch_dir}/r", df.where("site != 'c'"))
    assert rows(sinks.read_report(spark, f"{scratch_dir}/r", df.schema)) == [("007", DAY, 4), ("c", DAY, 3)]
    sinks.write_report(df.where("false"), f"{scratch_dir}/r", df)
    assert rows(sinks.read_report(spark, f"{scratch_dir}/r", df.schema)) == []


def test_refresh_without_keyword_pages_replaces_earlier_ones(spark, sf0001, scratch_dir):
    first = refresh.refresh_reports(spark, sf0001, scratch_dir)
    assert first["keywords"].count() and first["clusters"].count()
    again = refresh.refresh_reports(spark, sf0001, scratch_dir, max_keyword_pages=0)
    assert again["keywords"].count() == again["clusters"].count() == 0
    assert all(r.keyword_pages == 0 and r.audit_pages for r in again["summary"].collect())


def test_an_export_returns_its_own_rows(spark, scratch_dir):
    df = spark.createDataFrame([("a", DAY, 1), ("b", DAY, 2)], "site string, date date, sessions long")
    assert rows(sinks.export_site_csv(df, f"{scratch_dir}/e", ["date"])) == rows(df)
    only = df.where("site = 'a'")
    assert rows(sinks.export_site_csv(only, f"{scratch_dir}/e", ["date"])) == rows(only)
    assert rows(sinks.export_site_csv(df.where("false"), f"{scratch_dir}/e", ["date"])) == []


def test_crawl_audit_parses_visited_pages_and_lists_rejects(spark, sf0001, scratch_dir):
    got = crawl_jobs.site_crawl_audit(spark, sf0001, out_path=f"{scratch_dir}/audit")
    visits = {(r.site, r.report_date, r.crawl_order, r.url, r.status) for r in crawl_jobs.reachable_pages(spark, sf0001).collect()}
    assert {(r.site, r.report_date, r.crawl_order, r.url, "not fetched" if r.issues == "not fetched" else r.status)
            for r in got.collect()} == visits
    whole = {tuple(r) for r in crawl_jobs.technical_audit(spark, sf0001).collect()}
    stored = got.where("issues is distinct from 'not fetched'").drop("crawl_order")
    assert {tuple(r) for r in stored.select(*crawl_jobs.technical_audit(spark, sf0001).columns).collect()} <= whole
    rejects = crawl_jobs.unknown_site_rejects(spark, sf0001)
    if rejects.count():
        assert rows(sinks.read_report(spark, f"{scratch_dir}/audit-rejects", rejects.schema)) == rows(rejects)


def test_a_failed_fetch_without_a_text_has_no_label(spark):
    later = DAY + dt.timedelta(days=7)
    data = fetches(spark, [fetch("a", "u", None, None), fetch("a", "u", page(), day=later), fetch("a", "v", page(), day=later)])
    got = {r.url: r for r in page_changes.audit_page_changes(data).collect()}
    assert (got["u"].old_status, got["u"].resolved) == ("ERROR", []) and got["v"].change == "added"
    assert audit.audit_issues(data).count() == 3


def test_mean_load_time_is_not_rounded_first(spark):
    df = spark.createDataFrame([("a", DAY, "200", t, None) for t in (0.004, 0.004, 0.004)],
                               "site string, report_date date, status string, load_time_s double, issues string")
    assert health.snapshots(df).first().avg_load_time == 0.004


def test_dashboard_figures_equal_those_of_their_own_jobs(spark, sf0001, scratch_dir):
    as_of = dt.date(2025, 5, 20)
    got = {r.site: r for r in refresh.dashboard_refresh(spark, sf0001, as_of, scratch_dir).collect()}
    again = refresh.dashboard_refresh(spark, sf0001, as_of, scratch_dir)
    assert rows(again) == sorted(map(tuple, got.values()), key=repr)
    for name, job in {"daily_traffic": traffic_jobs.daily_traffic, "top_pages": traffic_jobs.top_pages}.items():
        assert rows(spark.read.parquet(f"{scratch_dir}/{name}")) == rows(job(spark, sf0001, as_of=as_of))
    assert rows(spark.read.parquet(f"{scratch_dir}/click_trend")) == rows(click_jobs.click_trend(spark, sf0001, as_of=as_of))
    totals = {r.site: r for r in traffic_jobs.traffic_totals(spark, sf0001, as_of=as_of).collect()}
    deltas = {r.site: r.delta for r in traffic_jobs.compare_periods(spark, sf0001, as_of=as_of).collect() if r.metric == "sessions"}
    snapshots = refresh.snapshot_upsert(spark, sf0001).collect()
    assert got.keys() == totals.keys() == deltas.keys()
    for site, r in got.items():
        t = totals[site]
        assert (r.sessions, r.totalUsers, r.screenPageViews, r.newUsers) == (t.sessions, t.totalUsers, t.screenPageViews, t.newUsers)
        newest = max((s for s in snapshots if s.site.lower() == site and s.report_date <= as_of),
                     key=lambda s: s.report_date, default=None)
        assert (r.d_sessions, r.audit_date) == (deltas[site], newest and newest.report_date)
        assert r.health_score == (newest and newest.health_score)
