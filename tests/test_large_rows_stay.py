"""Large rows are not shuffled to meet a list of keys, however long that list is."""

import datetime as dt
import os

import pytest

from sitewatch.operators import crawl as R
from sitewatch.operators import keywords as K
from sitewatch.operators.wanted import maybe_wanted
from sitewatch.sources import ingest, schemas

DAY = dt.date(2025, 3, 1)


def shuffled(df, capsys) -> str:
    """The columns that the plan of ``df`` sends through a shuffle."""
    capsys.readouterr()
    df.explain("formatted")
    parts = capsys.readouterr().out.split("\n\n")
    return "\n".join(p for p in parts if p.lstrip().startswith("(") and " Exchange" in p.strip().splitlines()[0])


@pytest.fixture
def threshold(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    yield lambda value: spark.conf.set(name, value)
    spark.conf.unset(name)


@pytest.fixture
def stored_pages(spark, scratch_dir):
    html = "<title>t</title><h1>h</h1> garden garden tools"
    values = {"site": "a.example", "report_date": DAY, "status_code": 200, "elapsed_s": 0.5, "html": html}
    rows = [[{**values, "url": f"https://a.example/{i}"}.get(f) for f in schemas.PAGE_FETCHES.fieldNames()] for i in range(200)]
    spark.createDataFrame(rows, schemas.PAGE_FETCHES).write.parquet(os.path.join(scratch_dir, "p"))
    return spark.read.parquet(os.path.join(scratch_dir, "p"))


def visits(spark, stored_pages):
    rows = [("a.example", DAY, i + 1, f"https://a.example/{i}", "200") for i in range(20)]
    return spark.createDataFrame(rows, "site string, report_date date, crawl_order int, url string, status string")


def test_wanted_rows_are_all_kept(spark, stored_pages):
    wanted = visits(spark, stored_pages)
    kept = {r.url for r in maybe_wanted(stored_pages, wanted, K.PAGE_KEY).collect()}
    assert kept >= {r.url for r in wanted.collect()} and len(kept) < 25


def test_page_bodies_are_not_shuffled_for_keywords(spark, stored_pages, threshold, capsys):
    threshold("-1")
    report = K.keyword_report(stored_pages, visits(spark, stored_pages))
    columns = shuffled(report, capsys)
    assert "top_words" in columns and "html#" not in columns and "body#" not in columns
    rows = report.collect()
    assert len(rows) == 20 and {r.top_words for r in rows} == {"garden(2), tools(1)"}


def test_page_bodies_are_not_shuffled_for_the_audit(spark, stored_pages, threshold, capsys):
    threshold("-1")
    audit = R.crawl_audit(visits(spark, stored_pages), stored_pages)
    columns = shuffled(audit, capsys)
    assert "h1_count" in columns and "html#" not in columns and "body#" not in columns
    assert sorted(r.crawl_order for r in audit.collect()) == list(range(1, 21))


def test_ingested_events_are_not_shuffled_when_read_back(spark, scratch_dir, threshold, capsys):
    stamp = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)
    values = {"site": "a.example", "ts": stamp, "received_at": stamp, "event_type": "view", "device": "phone"}
    names = schemas.TRAFFIC_EVENTS.fieldNames()
    rows = [[{**values, "event_id": i, "user_id": i * 7919, "page_path": f"/{i * 104729}"}.get(f) for f in names]
            for i in range(20000)]
    spark.createDataFrame(rows, schemas.TRAFFIC_EVENTS).write.parquet(os.path.join(scratch_dir, "e"))
    threshold("20000")
    back = ingest.traffic_event_ingest(spark.read.parquet(os.path.join(scratch_dir, "e")), os.path.join(scratch_dir, "out"))
    assert "page_path" not in shuffled(back, capsys)
    assert back.count() == 20000
