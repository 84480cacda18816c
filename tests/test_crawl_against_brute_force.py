"""Links and breadth-first reach against plain-Python versions."""
import pytest

from sitewatch.plans import crawl_jobs as J


def _norm(rows):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def data(sf001):
    return sf001


@pytest.fixture(scope="module")
def internal(spark, data):
    return {tuple(r) for r in J.internal_links(spark, data).select("site", "report_date", "url", "link_pos").collect()}


def test_load_time_quantiles_within_one_percent(spark, data):
    import math
    from sitewatch.plans import health_jobs
    rows = health_jobs.read_stored_audits(spark, data).where("load_time_s IS NOT NULL").collect()
    values = {}
    for r in rows:
        values.setdefault((r.site, r.report_date), []).append(r.load_time_s)
    for r in health_jobs.load_time_quantiles_approx(spark, data).collect():
        vals = sorted(values[(r.site, r.report_date)])
        n = len(vals)
        assert r.n == n
        slack = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            exact = math.ceil(q * n)
            allowed = {vals[i - 1] for i in range(max(1, exact - slack), min(n, exact + slack) + 1)}
            assert got in allowed
