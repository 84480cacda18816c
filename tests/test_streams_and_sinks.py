"""Streams over several input files and a restart, and sink round trips."""

import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from oracle_compare import rows_of

from sitewatch.operators import audit as A
from sitewatch.operators import clicks as CK
from sitewatch.operators import traffic as TR
from sitewatch.plans import click_jobs, crawl_jobs, health_jobs
from sitewatch.sources import click_log, ingest, sinks, tables
from sitewatch.sources.tables import SchemaMismatch
from sitewatch.streaming import jobs as S
from sitewatch.streaming import sinks as stream_sinks


def _split(data_dir, name, folder, parts, order_by=None, repeat=True):
    """Write a table as several files; with ``repeat`` some rows of a file
    are delivered again in the next one."""
    table = pq.read_table(os.path.join(data_dir, f"{name}.parquet"))
    if order_by:
        table = table.sort_by(order_by)
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    for i in range(parts):
        chunk = table.slice(bounds[i], bounds[i + 1] - bounds[i])
        if i > 0 and repeat:
            chunk = pa.concat_tables([chunk, table.slice(bounds[i - 1], min(5, bounds[i] - bounds[i - 1]))])
        pq.write_table(chunk, os.path.join(folder, f"part-{i:03d}.parquet"))
    return bounds


def _stage(scratch, data_dir, name, parts, order_by=None, repeat=True):
    """Split a table into files that are later linked into the stream's input."""
    staged = os.path.join(scratch, "staged")
    _split(data_dir, name, staged, parts, order_by, repeat)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    files = sorted(glob.glob(os.path.join(staged, "*.parquet")))
    return inbox, files


def _deliver(files, inbox):
    for f in files:
        os.link(f, os.path.join(inbox, os.path.basename(f)))


def test_audit_stream_batches_and_restart(spark, sf001, scratch_dir):
    inbox, files = _stage(scratch_dir, sf001, "page_fetches", 4)
    table, ckpt = os.path.join(scratch_dir, "audit"), os.path.join(scratch_dir, "ckpt")
    _deliver(files[:2], inbox)
    S.audit_stream(spark, os.path.join(inbox, "*.parquet"), table, ckpt, max_files_per_trigger=1)
    _deliver(files[2:], inbox)
    S.audit_stream(spark, os.path.join(inbox, "*.parquet"), table, ckpt, max_files_per_trigger=1)
    got = rows_of(sinks.read_report(spark, table, S.AUDIT_TABLE))
    assert got == rows_of(crawl_jobs.technical_audit(spark, sf001))


def test_click_trend_stream_matches_batch(spark, sf001, scratch_dir):
    inbox, files = _stage(scratch_dir, sf001, "click_log_lines", 3, repeat=False)
    table, ckpt = os.path.join(scratch_dir, "trend"), os.path.join(scratch_dir, "ckpt")
    _deliver(files[:1], inbox)
    S.click_trend_stream(spark, os.path.join(inbox, "*.parquet"), table, ckpt, max_files_per_trigger=1)
    _deliver(files[1:], inbox)
    S.click_trend_stream(spark, os.path.join(inbox, "*.parquet"), table, ckpt, max_files_per_trigger=1)
    rows = click_jobs.read_click_log(spark, sf001)
    newest = rows.agg({"date": "max"}).first()[0]
    import datetime as dt
    lo = newest - dt.timedelta(days=13)
    want = CK.click_trend(rows).where(f"date >= '{lo}'")
    got = stream_sinks.read_versioned(spark, table, S.CLICK_TREND).where(f"date >= '{lo}'")
    assert rows_of(got) and rows_of(got) == rows_of(want)


def test_daily_traffic_stream_late_and_repeated_events(spark, sf001, scratch_dir):
    inbox, files = _stage(scratch_dir, sf001, "traffic_events", 4, order_by="received_at")
    table, ckpt = os.path.join(scratch_dir, "daily"), os.path.join(scratch_dir, "ckpt")
    _deliver(files[:2], inbox)
    S.daily_traffic_stream(spark, os.path.join(inbox, "*.parquet"), table, ckpt, max_files_per_trigger=1)
    _deliver(files[2:], inbox)
    S.daily_traffic_stream(spark, os.path.join(inbox, "*.parquet"), table, ckpt, max_files_per_trigger=1)
    got = rows_of(stream_sinks.read_versioned(spark, table, S.DAILY_TRAFFIC))
    events = tables.traffic_events(spark, sf001)
    want = rows_of(TR.daily_traffic(events, "custom", "2000-01-01", "2100-01-01"))
    assert got == want


def test_fetch_ingest_checks_schema_before_writing(spark, scratch_dir):
    bad = spark.createDataFrame([("a.example", "2024-01-30", "u")], "site string, report_date string, url string")
    out = os.path.join(scratch_dir, "fetches")
    with pytest.raises(SchemaMismatch):
        ingest.fetch_ingest(bad, out)
    assert not os.path.exists(out)


def test_fetch_ingest_rerun_replaces_only_its_partitions(spark, sf001, scratch_dir):
    raw = spark.read.parquet(tables.table_path(sf001, "page_fetches"))
    out = os.path.join(scratch_dir, "fetches")
    first = rows_of(ingest.fetch_ingest(raw, out))
    one_site = raw.where(raw.site == raw.select("site").first()[0])
    ingest.fetch_ingest(one_site, out)
    assert spark.read.parquet(out).count() == sum(r[3] for r in first)


def test_export_csv_round_trip(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "csv")
    back = health_jobs.export_audit_csv(spark, sf001, issue_state="with_issues", out_path=out)
    rows = health_jobs.read_stored_audits(spark, sf001)
    from sitewatch.operators import health as HL
    want = HL.filter_by_issue_state(rows, "with_issues")
    assert rows_of(back) == rows_of(want.na.replace("", None))
    files = glob.glob(os.path.join(out, "site=*", "report_date=*", "*.csv"))
    crawls = want.select("site", "report_date").distinct().count()
    assert len(files) == crawls
    with open(files[0], encoding="utf-8") as fh:
        assert fh.readline().strip() == ("url,status,load_time_s,title,title_length,meta_description,"
                                         "meta_desc_length,h1_count,canonical,noindex,images_missing_alt,"
                                         "has_og_tags,has_schema,issues")


def test_append_click_log_adds_new_files_only(spark, sf001, scratch_dir):
    log = os.path.join(scratch_dir, "log")
    lines = tables.click_log_lines(spark, sf001)
    lines.write.parquet(log)
    before = rows_of(spark.read.parquet(log))
    hits = CK.result_hits_by_engine(tables.search_results(spark, sf001))
    appended = click_log.append_click_log(hits, log, "runner-x")
    after = spark.read.parquet(log)
    old_paths = {r[0] for r in before}
    kept = rows_of(after.where(after.file_path.isin(list(old_paths))))
    assert kept == before
    new = after.where(after.file_path.startswith("bots/runner-x/"))
    headers = new.where("line_no = 1").collect()
    assert headers and all(h.line == click_log.LOG_HEADER for h in headers)
    assert new.select("file_path").distinct().count() == len(headers)
    assert appended.count() == hits.count()
    with pytest.raises(FileExistsError):
        click_log.append_click_log(hits, log, "runner-x")


def test_snapshot_merge_is_idempotent(spark, sf0001, scratch_dir):
    from sitewatch.plans import refresh
    first = rows_of(refresh.snapshot_upsert(spark, sf0001, out_dir=scratch_dir))
    again = rows_of(refresh.snapshot_upsert(spark, sf0001, snapshot_table=os.path.join(scratch_dir, "snapshots"),
                                            out_dir=os.path.join(scratch_dir, "second")))
    assert first == again


def test_refresh_writes_reports_per_crawl(spark, sf0001, scratch_dir):
    from sitewatch.plans import refresh
    out = refresh.refresh_reports(spark, sf0001, scratch_dir)
    summary = rows_of(out["summary"])
    audit_counts = {(r[0], r[1]): r[2] for r in summary}
    for (site, day), n in audit_counts.items():
        folder = os.path.join(scratch_dir, "audit", f"site={site}", f"report_date={day}")
        assert (n > 0) == os.path.isdir(folder)
    audit_before = rows_of(out["audit"])
    again = refresh.refresh_reports(spark, sf0001, scratch_dir)
    assert rows_of(again["audit"]) == audit_before
    assert rows_of(again["summary"]) == summary


def test_scan_fetches_keeps_text_as_stored(spark, sf001):
    typed = A.scan_fetches(tables.page_fetches(spark, sf001))
    assert typed.count() == typed.select("site", "report_date", "url").distinct().count()
    assert typed.where("status_code != 200 AND body != ''").count() == 0


class _State:
    """A stand-in for Spark's GroupState in unit tests of the state function."""

    def __init__(self, watermark_ms=0):
        self.value, self.watermark_ms, self.timeout = None, watermark_ms, None
        self.hasTimedOut = False

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def getCurrentWatermarkMs(self):
        return self.watermark_ms

    def setTimeoutTimestamp(self, ms):
        self.timeout = ms


def test_visitor_state_drops_final_days():
    import datetime as dt

    import numpy as np
    import pandas as pd

    from sitewatch.streaming import visitors as V

    day = V._DAY_MICROS

    def batch(rows):
        return pd.DataFrame({"ts_micros": [r[0] for r in rows], "event_id": [r[1] for r in rows],
                             "is_view": [r[2] for r in rows]})

    # Made-up visits of one visitor: day 1 twice (one session), day 2, later day 9.
    first = [(1 * day + 3600_000_000, 1, 1), (1 * day + 3700_000_000, 2, 0), (2 * day, 3, 1)]
    state = _State()
    out1 = pd.concat(list(V.visitor_update(("s", 7), iter([batch(first)]), state)))
    state.watermark_ms = (9 * day) // 1000
    out2 = pd.concat(list(V.visitor_update(("s", 7), iter([batch([(9 * day + 60, 4, 1)])]), state)))
    events = np.frombuffer(state.value[0], dtype=np.int64).reshape(-1, 3)
    assert list(events[:, 1]) == [4]          # days 1 and 2 are final and dropped
    assert state.value[2] == first[0][0]      # first event ever is remembered
    assert state.value[3] == 2 * day          # newest dropped event
    totals = pd.concat([out1, out2]).groupby("date").sum(numeric_only=True)
    epoch = dt.date(1970, 1, 1)
    assert totals.loc[epoch + dt.timedelta(days=1)].tolist() == [1, 1, 1, 1]
    assert totals.loc[epoch + dt.timedelta(days=2)].tolist() == [1, 1, 1, 0]
    assert totals.loc[epoch + dt.timedelta(days=9)].tolist() == [1, 1, 1, 0]
