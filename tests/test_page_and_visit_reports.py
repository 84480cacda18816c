"""Page changes, repeated metadata and exported traffic on made-up rows."""

import csv
import datetime as dt
import glob

from helpers import DAY, fetch, fetches, page

from sitewatch.operators import landing, page_changes
from sitewatch.plans import traffic_jobs

SITE, LATER = "a.example", DAY + dt.timedelta(days=7)


def test_page_changes(spark):
    good, no_h1 = page(), page().replace("<h1>Main</h1>", "")
    rows = [fetch(SITE, "same", good), fetch(SITE, "same", good, day=LATER),
            fetch(SITE, "gone", no_h1), fetch(SITE, "new", no_h1, day=LATER),
            fetch(SITE, "worse", good), fetch(SITE, "worse", no_h1, day=LATER), fetch(SITE, "worse", no_h1, day=LATER),
            fetch(SITE, "better", no_h1), fetch(SITE, "better", good, day=LATER),
            fetch(SITE, "dead", good), fetch(SITE, "dead", "", 404, day=LATER),
            fetch("once.example", "x", good)]
    found = {r.url: r for r in page_changes.audit_page_changes(fetches(spark, rows)).collect()}
    assert found.keys() == {"gone", "new", "worse", "better", "dead"}
    assert {(r.site, r.report_date, r.prev_date) for r in found.values()} == {(SITE, LATER, DAY)}
    assert tuple(found["gone"])[4:] == ("removed", "200", None, [], [])
    assert tuple(found["new"])[4:7] == ("added", None, "200") and len(found["new"].appeared) == 1
    assert tuple(found["worse"])[4:] == ("changed", "200", "200", found["new"].appeared, [])
    assert tuple(found["better"])[4:] == ("changed", "200", "200", [], found["new"].appeared)
    assert (found["dead"].change, found["dead"].new_status) == ("changed", "404")


def test_duplicate_metadata(spark):
    rows = [fetch(SITE, "a", page("One", "x")), fetch(SITE, "a", page("One", "x")), fetch(SITE, "b", page("One", "y")),
            fetch(SITE, "c", page("one", "y")), fetch(SITE, "d", page("", "")), fetch(SITE, "e", page("", "")),
            fetch(SITE, "f", page("One", "x"), 404), fetch(SITE, "g", page("one", "z"), day=LATER)]
    found = {tuple(r)[2:] for r in page_changes.duplicate_metadata(fetches(spark, rows)).collect()}
    assert found == {("a", "title", "One", 2), ("b", "title", "One", 2),
                     ("b", "meta_description", "y", 2), ("c", "meta_description", "y", 2)}


def test_export_rows_without_date(spark):
    rows = [("a", d, "/", "1", "1", "1", "1") for d in ("20250301", "(other)", "2025-03-01", None)]
    names = "site string, date string, page_path string, sessions string, totalUsers string, screenPageViews string, newUsers string"
    found = landing.undated_export_rows(spark.createDataFrame(rows, names)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(rows[1:], key=str)


def test_exported_traffic_files(spark, sf0001, tmp_path):
    got = traffic_jobs.export_traffic_report(spark, sf0001, out_path=str(tmp_path / "csv")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, traffic_jobs.daily_traffic(spark, sf0001).collect()))
    for site in {r.site for r in got}:
        (file,) = glob.glob(f"{tmp_path}/csv/site={site}/*.csv")
        with open(file, newline="") as f:
            header, *lines = csv.reader(f)
        assert header == ["date", "sessions", "totalUsers", "screenPageViews", "newUsers"]
        assert lines == [[str(v) for v in tuple(r)[1:]] for r in sorted(r for r in got if r.site == site)]
