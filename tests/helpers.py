"""Small hand-built inputs for unit tests; all pages and sites are made up."""

import datetime as dt

from sitewatch.sources import schemas

DAY = dt.date(2024, 1, 30)
AT = dt.datetime(2024, 1, 30, 12, 0, tzinfo=dt.timezone.utc)


def fetch(site, url, html="", status=200, elapsed=0.5, error=None, day=DAY):
    return (site, day, url, status, None if status is None else elapsed, html, error, AT)


def fetches(spark, rows):
    return spark.createDataFrame(rows, schemas.PAGE_FETCHES)


def page(title="A title that is long enough to pass", desc="d" * 100, body="", head=""):
    return (f"<html><head><title>{title}</title>"
            f'<meta name="description" content="{desc}">'
            f'<meta property="og:title" content="x"><script type="application/ld+json">{{}}</script>'
            f"{head}</head><body><h1>Main</h1>{body}</body></html>")
