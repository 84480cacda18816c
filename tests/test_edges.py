"""Edge cases of extraction, audit rules, links, reach, terms, clusters,
click log parsing and traffic ranges, on small hand-built tables."""

import datetime as dt

from helpers import DAY, fetch, fetches, page
from pyspark.sql import functions as F

from sitewatch.operators import audit as A
from sitewatch.operators import clusters as C
from sitewatch.operators import crawl as R
from sitewatch.operators import keywords as K
from sitewatch.operators import links as L
from sitewatch.operators import traffic as TR
from sitewatch.operators import clicks as CK
from sitewatch.sources import click_log, schemas

SITE = "a.example"
ORIGIN = "https://a.example"


def _signals(spark, html):
    return A.page_signals(fetches(spark, [fetch(SITE, ORIGIN, html)])).first()


def test_title_is_untagged_and_stripped(spark):
    row = _signals(spark, "<TITLE> A <b>B</b> &amp; C </TITLE>")
    assert row.title == "A B &amp; C" and row.title_length == 11


def test_description_stops_at_apostrophe(spark):
    assert _signals(spark, '<meta name="description" content="It\'s here">').meta_description == "It"


def test_description_with_content_first(spark):
    assert _signals(spark, '<meta content="Hello" name="description">').meta_description == "Hello"


def test_canonical_needs_rel_before_href(spark):
    assert _signals(spark, '<link href="/x" rel="canonical">').canonical == ""


def test_noindex_in_any_content(spark):
    assert _signals(spark, '<meta name="x" content="about noindex">').noindex is True


def test_images_without_alt(spark):
    row = _signals(spark, '<img src="a"><img alt=""><img data-alt="x"><img alt>')
    assert row.images_missing_alt == 2


def test_heading_and_text(spark):
    df = fetches(spark, [fetch(SITE, ORIGIN, "<h2>Go<br>Far</h2>one<script>x</script>two")])
    assert K.page_headings(df).first().h2s == ["GoFar"]
    assert K.page_text(df).first().text == "go far onetwo"


def _issues(spark, rows):
    out = A.technical_audit(fetches(spark, rows)).select("url", "issues").collect()
    return {r.url: r.issues.split(" | ") if r.issues else [] for r in out}


def test_title_length_thresholds(spark):
    rows = [fetch(SITE, f"{ORIGIN}/{n}", page(title="t" * n)) for n in (0, 29, 30, 65, 66)]
    got = _issues(spark, rows)
    title_labels = {n: [x for x in got[f"{ORIGIN}/{n}"] if "itle" in x] for n in (0, 29, 30, 65, 66)}
    assert title_labels == {0: ["Missing title"], 29: ["Title short (29)"], 30: [], 65: [],
                            66: ["Title long (66)"]}


def test_description_length_thresholds(spark):
    rows = [fetch(SITE, f"{ORIGIN}/{n}", page(desc="d" * n)) for n in (0, 69, 70, 160, 161)]
    got = _issues(spark, rows)
    labels = {n: [x for x in got[f"{ORIGIN}/{n}"] if "eta" in x] for n in (0, 69, 70, 160, 161)}
    assert labels == {0: ["Missing meta desc"], 69: ["Meta short (69)"], 70: [], 160: [],
                      161: ["Meta long (161)"]}


def test_slow_label_uses_rounded_time(spark):
    rows = [fetch(SITE, f"{ORIGIN}/{i}", page(), elapsed=t) for i, t in enumerate((3.0, 3.004, 3.01, 4.0))]
    got = _issues(spark, rows)
    slow = [[x for x in got[f"{ORIGIN}/{i}"] if x.startswith("Slow")] for i in range(4)]
    assert slow == [[], [], ["Slow (3.01s)"], ["Slow (4.0s)"]]


def test_error_pages_and_failures(spark):
    rows = [fetch(SITE, f"{ORIGIN}/404", page(), status=404, elapsed=0.1),
            fetch(SITE, f"{ORIGIN}/204", "", status=204, elapsed=0.1),
            fetch(SITE, f"{ORIGIN}/down", None, status=None, error="ConnectTimeout: made up")]
    got = _issues(spark, rows)
    assert got[f"{ORIGIN}/404"] == ["HTTP 404", "Missing title", "Missing meta desc", "No H1",
                                   "No OG tags", "No Schema"]
    assert got[f"{ORIGIN}/204"] == ["Missing title", "Missing meta desc", "No H1", "No OG tags", "No Schema"]
    assert got[f"{ORIGIN}/down"] == ["ConnectTimeout: made up"]
    failed = A.scan_fetches(fetches(spark, rows)).where("status = 'ERROR'").first()
    assert failed.load_time_s is None and failed.body == ""


def test_load_time_rounds_half_even_from_text(spark):
    rows = [fetch(SITE, f"{ORIGIN}/{i}", "", elapsed=t) for i, t in enumerate((2.675, 0.125))]
    got = {r.url: r.load_time_s for r in A.scan_fetches(fetches(spark, rows)).collect()}
    assert got == {f"{ORIGIN}/0": 2.68, f"{ORIGIN}/1": 0.12}


def _targets(spark, hrefs):
    html = "".join(f'<a href="{h}">x</a>' for h in hrefs)
    links = L.page_links(fetches(spark, [fetch(SITE, f"{ORIGIN}/docs/x", html)]))
    return links.orderBy("link_pos")


def test_link_resolution(spark):
    got = [r.target for r in _targets(spark, ["next", "../next", "//a.example/next", "#top", "?page=2",
                                              "/t", "/t/", "/t#part"]).collect()]
    assert got == [f"{ORIGIN}/next"] * 3 + [f"{ORIGIN}/t", f"{ORIGIN}/t/", f"{ORIGIN}/t#part"]


def test_crawlable_and_internal(spark):
    links = _targets(spark, ["/A.PNG?v=1", "/cdn-cgi/x", "/get?file=a.pdf", "mailto:x@a.example",
                             "http://a.example/", "https://a.example.other.test/"])
    crawlable = [r.href for r in L.crawlable_links(links).orderBy("link_pos").collect()]
    internal = [r.href for r in L.internal_links(links).orderBy("link_pos").collect()]
    assert crawlable == ["/get?file=a.pdf", "mailto:x@a.example", "http://a.example/",
                         "https://a.example.other.test/"]
    assert internal == ["/get?file=a.pdf", "https://a.example.other.test/"]


def _graph(spark, b_status=200):
    def links(*names):
        return "".join(f'<a href="{ORIGIN if n == "S" else "/" + n}">{n}</a>' for n in names)
    rows = [fetch(SITE, ORIGIN, links("B", "A")),
            fetch(SITE, f"{ORIGIN}/B", links("D", "S") if b_status == 200 else "", status=b_status),
            fetch(SITE, f"{ORIGIN}/A", links("C", "D")),
            fetch(SITE, f"{ORIGIN}/C", ""), fetch(SITE, f"{ORIGIN}/D", "")]
    df = fetches(spark, rows)
    seeds = spark.createDataFrame([(SITE, DAY, ORIGIN)], "site string, report_date date, site_url string")
    return df, seeds


def _order(visits):
    return [r.url.rsplit("/", 1)[-1] if r.url != ORIGIN else "S"
            for r in visits.orderBy("crawl_order").collect()]


def test_reach_order_cycle_and_diamond(spark):
    df, seeds = _graph(spark)
    assert _order(R.reachable_pages(df, seeds)) == ["S", "B", "A", "D", "C"]


def test_reach_budget(spark):
    df, seeds = _graph(spark)
    assert _order(R.reachable_pages(df, seeds, max_pages=4)) == ["S", "B", "A", "D"]


def test_reach_error_page_adds_no_links(spark):
    df, seeds = _graph(spark, b_status=404)
    assert _order(R.reachable_pages(df, seeds)) == ["S", "B", "A", "C", "D"]


def test_not_fetched_target_is_visited(spark):
    rows = [fetch(SITE, ORIGIN, '<a href="/missing">m</a>')]
    seeds = spark.createDataFrame([(SITE, DAY, ORIGIN)], "site string, report_date date, site_url string")
    visits = R.reachable_pages(fetches(spark, rows), seeds).orderBy("crawl_order").collect()
    assert [(v.url, v.status, v.depth, v.parent_url) for v in visits] == [
        (ORIGIN, "200", 0, None), (f"{ORIGIN}/missing", "not fetched", 1, ORIGIN)]


def _terms(spark, text):
    df = fetches(spark, [fetch(SITE, ORIGIN, f"<p>{text}</p>")])
    return df


def test_tokens_and_bigrams(spark):
    df = _terms(spark, "terms of service")
    assert K.page_tokens(df).first().tokens == ["terms", "service"]
    assert [r.bigram for r in K.bigram_counts(df).collect()] == ["terms service"]
    df = _terms(spark, "read the terms")
    assert K.page_tokens(df).first().word_count == 3
    assert K.term_counts(df).count() == 2 and K.bigram_counts(df).count() == 0


def test_top_words_ties_go_to_first_seen(spark):
    row = K.page_keywords(_terms(spark, "zebra apple zebra apple mango")).first()
    assert row.top_words == "zebra(2), apple(2), mango(1)"


def test_unicode_word_boundaries(spark):
    toks = K.page_tokens(_terms(spark, "café abc1 well-known abc- model-19")).first().tokens
    assert toks == ["well-known", "abc", "model-"]


def test_empty_page_keeps_its_row(spark):
    row = K.page_keywords(_terms(spark, "")).first()
    assert (row.word_count, row.top_words, row.top_bigrams) == (0, "", "")


def test_cluster_candidates_and_keys(spark):
    h2s = " | ".join(["x" * 10, "y" * 80, "z" * 11, "w" * 79])
    report = spark.createDataFrame(
        [(SITE, DAY, 1, ORIGIN, "t", "", h2s, "", "", 0)], schemas.KEYWORD_REPORT)
    sites = spark.createDataFrame([(SITE, DAY, ["Site Audit tool", "site audit", ""])],
                                  "site string, report_date date, tracked_keywords array<string>")
    cands = C.keyword_candidates(report, sites).orderBy("cand_order").collect()
    assert [c.keyword for c in cands] == ["Site Audit tool", "site audit", "", "z" * 11, "w" * 79]
    clusters = {r.cluster: (r.keyword_count, r.keywords) for r in
                C.keyword_clusters(C.keyword_candidates(report, sites)).collect()}
    assert clusters["site audit"] == (2, "Site Audit tool | site audit")
    assert clusters["other"] == (1, "")


def test_ninth_heading_is_ignored(spark):
    html = "".join(f"<h2>Heading number {i:02d}</h2>" for i in range(1, 10))
    row = K.page_keywords(fetches(spark, [fetch(SITE, ORIGIN, html)])).first()
    assert row.h2s.count(" | ") == 7 and "09" not in row.h2s


# Click-bot log lines made up for the test: a header, legacy, empty-count,
# fractional, extra-field and short lines.
CLICK_LINES = [
    " Date ,run_timestamp,site,engine,clicks",
    "2024-01-30,2024-01-30T10:00:00Z,a.example,e1,5",
    "2024-01-30,a.example,e2,2",
    "2024-01-30,2024-01-30T10:00:00Z,a.example,e2,",
    "2024-01-30,2024-01-30T10:00:00Z,a.example,e1,3.7",
    "2024-01-30,2024-01-30T10:00:00Z,a.example,e1,4,extra",
    "2024-01-30,a.example",
]


def test_click_log_ragged_lines(spark):
    path = "bots/r1/a-example/traffic_generated_2024-01-30.csv"
    lines = spark.createDataFrame([(path, i + 1, t) for i, t in enumerate(CLICK_LINES)],
                                  schemas.CLICK_LOG_LINES)
    rows = click_log.read_click_log(lines)
    assert rows.count() == 5
    summary = CK.click_day_summary(rows).first()
    assert (summary.total_clicks, summary.engines, summary.runs) == (14, 2, 2)
    legacy = rows.where("line_no = 3").first()
    assert legacy.run_timestamp == "" and legacy.clicks == 2 and legacy.file_date == DAY


def _events(spark, rows):
    """Visitor events made up for the test (one site, chosen times)."""
    return spark.createDataFrame(
        [(i, "a.example", ts, ts, user, kind, "/p", None, None) for i, (ts, user, kind) in enumerate(rows)],
        schemas.TRAFFIC_EVENTS)


def _t(day, hh, mm=0, us=0):
    return dt.datetime(2024, 1, day, hh, mm, 0, us, tzinfo=dt.timezone.utc)


def test_date_ranges():
    assert TR.date_span(DAY, "last_7") == (dt.date(2024, 1, 24), DAY)
    assert TR.date_span(DAY, "ytd") == (dt.date(2024, 1, 1), DAY)


def test_sessions_gap_and_midnight(spark):
    events = _events(spark, [
        (_t(29, 23, 50), 1, "view"), (_t(30, 0, 20), 1, "view"),          # exactly 30 minutes
        (_t(30, 0, 50, 1), 1, "view"),                                      # 30 minutes + 1 µs
    ])
    sess = {r.event_id: r.session_no for r in TR.sessionize_events(events).collect()}
    assert sess == {0: 1, 1: 1, 2: 2}
    daily = {r.date: r.sessions for r in TR.daily_traffic(events, "custom", "2024-01-29", "2024-01-30").collect()}
    assert daily == {dt.date(2024, 1, 29): 1, dt.date(2024, 1, 30): 2}
    reg = spark.createDataFrame([("A.example",)], "domain string")
    total = TR.traffic_totals(events, reg, "custom", "2024-01-29", "2024-01-30").first()
    assert (total.sessions, total.totalUsers, total.screenPageViews, total.newUsers) == (2, 1, 3, 1)


def test_empty_range_and_zero_previous(spark):
    events = _events(spark, [(_t(30, 10), 1, "view")])
    reg = spark.createDataFrame([("a.example",)], "domain string")
    assert TR.daily_traffic(events, "custom", "2023-01-01", "2023-01-02").count() == 0
    total = TR.traffic_totals(events, reg, "custom", "2023-01-01", "2023-01-02").first()
    assert (total.sessions, total.totalUsers, total.screenPageViews, total.newUsers) == (0, 0, 0, 0)
    deltas = {r.metric: r.delta for r in TR.compare_periods(events, reg, "last_7").collect()}
    assert deltas == {"sessions": None, "totalUsers": None, "screenPageViews": None, "newUsers": None}


def test_snapshot_rules(spark):
    audit = spark.createDataFrame(
        [("s", DAY, i, "u", st, lt, "", 0, "", 0, 0, "", False, 0, False, False, iss)
         for i, (st, lt, iss) in enumerate([("200", 0.5, None), ("200", 3.5, ""), ("404", 0.1, "HTTP 404"),
                                           ("ERROR", None, "boom"), ("500", float("nan"), "HTTP 500")])],
        schemas.AUDIT_REPORT)
    from sitewatch.operators import health as HL
    s = HL.snapshots(audit).first()
    assert (s.total_pages, s.clean_pages, s.pages_with_issues, s.broken_pages, s.slow_pages) == (5, 2, 3, 3, 1)
    assert s.avg_load_time == round((0.5 + 3.5 + 0.1) / 3, 3) and s.health_score == 40.0
    assert s.clean_pages + s.pages_with_issues == s.total_pages


def test_html_column_is_not_shuffled(spark):
    df = fetches(spark, [fetch(SITE, ORIGIN, page())])
    for plan in (A.technical_audit(df), L.page_links(df), K.term_counts(df)):
        text = plan._jdf.queryExecution().executedPlan().toString()
        for line in text.splitlines():
            if "Exchange" in line:
                assert "html" not in line and "body" not in line


def test_no_python_udf_in_batch_jobs(spark):
    df = fetches(spark, [fetch(SITE, ORIGIN, page())])
    for plan in (A.technical_audit(df), L.page_links(df), K.page_keywords(df)):
        text = plan._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert F is not None


def test_bucketed_sessions_equal_per_visitor_sessions(spark, sf001):
    """The split used for visitors too busy for one task, with small buckets
    so that sessions cross bucket edges."""
    from sitewatch.sources import tables
    events = TR.distinct_events(tables.traffic_events(spark, sf001))
    cols = ["event_id", "session_no", "is_user_first"]
    plain = TR.sessionize(events).select(*cols).collect()
    split = TR.sessionize(events, bucket_seconds=600).select(*cols).collect()
    assert sorted(map(tuple, plain)) == sorted(map(tuple, split))
