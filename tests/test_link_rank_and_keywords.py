"""Link ranks, keyword coverage and keyword trends against plain versions."""

import datetime as dt
import re
import unicodedata
from collections import defaultdict
import numpy as np
from helpers import DAY, fetch, fetches, page

from sitewatch.operators import link_rank, sites, tracked_keywords
from sitewatch.plans import crawl_jobs
from sitewatch.sources import schemas
from sitewatch.sources.stored_audits import read_stored_keywords, with_archive


def plain_ranks(pages, edges):
    """Exact ranks of one crawl: pages without links out lead everywhere."""
    at = {p: i for i, p in enumerate(pages)}
    m = np.zeros((len(pages), len(pages)))
    for a, b in edges:
        m[at[b], at[a]] = 1
    follow = np.where(m.sum(0) > 0, m / np.maximum(m.sum(0), 1), 1 / len(pages))
    return dict(zip(pages, np.linalg.solve(np.eye(len(pages)) - 0.85 * follow, np.full(len(pages), 0.15 / len(pages))))), m.sum(1)


def test_rank_rounds_broadcast_nothing(spark):
    edges = spark.createDataFrame([(1, 2, 0.85), (1, 1, None), (2, 2, None)], "a long, b long, share double")
    state = spark.createDataFrame([(1, 1.0, 1.0), (2, 1.0, 1.0)], "id long, weight double, new double")
    moved = link_rank.next_round(edges, state)
    assert {tuple(r) for r in moved.collect()} == {(1, 1.0, 0.0), (2, 1.85, 0.85)}
    assert "Broadcast" not in moved._jdf.queryExecution().executedPlan().toString()


def test_link_rank(spark):
    host = "https://a.example"
    link = lambda *to: page(body="".join(f'<a href="/{t}">x</a>' for t in to))
    # A chain, a hub, a page that only links to itself, and one without links.
    out = {"": ["1", "hub", "hub"], **{str(i): [str(i + 1), "hub"] for i in range(1, 30)}, "30": [], "hub": ["", "self", "gone"],
           "self": ["self"], "alone": ["hub", "x.png"]}
    rows = [fetch("a.example", f"{host}/{p}", link(*to)) for p, to in out.items()]
    rows += [rows[3], fetch("a.example", f"{host}/gone", "", 404), fetch("b.example", "https://b.example/", link("1"))]
    got = {r.url: r for r in link_rank.internal_link_rank(fetches(spark, rows)).collect()}
    pages = [f"{host}/{p}" for p in out]
    edges = {(f"{host}/{a}", f"{host}/{b}") for a, to in out.items() for b in to if b in out and a != b}
    ranks, inbound = plain_ranks(pages, edges)
    assert got.keys() == {*pages, "https://b.example/"} and got["https://b.example/"].link_rank == 1
    for p, n in zip(pages, inbound):
        assert abs(got[p].link_rank / ranks[p] - 1) < 1e-3 and got[p].inbound_pages == n
    assert abs(sum(got[p].link_rank for p in pages) - 1) < 1e-9
    assert link_rank.internal_link_rank(fetches(spark, [])).count() == 0


def uses(text, keyword):
    """Whether the keyword stands in the text without a letter or digit beside it."""
    beside = lambda c: unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd"
    return any(not (m.start() and beside(text[m.start() - 1])) and not beside((text + " ")[m.end()])
               for m in re.finditer(f"(?={re.escape(keyword)})", text)
               for m in [re.compile(re.escape(keyword)).match(text, m.start())])


def test_keyword_coverage_at_word_borders(spark):
    keywords = ["Site  Audit", "site audit", " ", None, "c++", "日本", "über", "a.b", "#1", "??", r"x\Ey", "unused"]
    registry = spark.createDataFrame([("A.example", "https://a.example", None, None, keywords, []),
                                      ("c.example", "https://c.example", None, None, None, [])], schemas.SITE_REGISTRY)
    texts = ["Site audit.", "site audits", "site\n audit", "site-audit", "xc++", "C++!", "c++1", "日本語", "日本 ", "Über alles", "überall",
             "a.b", "a b", "a.b.c", "#1", "#12", "why??", "?? ok", r"x\Ey", "an onsite audit", "site site audit"]
    rows = [fetch("a.example", f"https://a.example/{i}", page(title=t, body=f"<h1>site</h1><h1>{t}</h1><p>audit</p>"))
            for i, t in enumerate(texts)]
    data = fetches(spark, rows + rows[:2] + [fetch("a.example", "https://a.example/x", "site audit", 404)])
    got = tracked_keywords.tracked_keyword_coverage(data, sites.attach_site(data, registry)).collect()
    plain = lambda s: re.sub(r"\s+", " ", s.lower()).strip()
    expected = {}
    for k in {plain(k) for k in keywords if k} - {""}:
        n = sum(uses(plain(t), k) for t in texts)
        expected[k] = (n, n, sum(uses(plain(f"{t} main site {t} audit"), k) for t in texts), len(texts))
    assert {r.keyword: (r.title_pages, r.h1_pages, r.text_pages, r.pages) for r in got} == expected
    assert expected["site audit"][0] == 3 and expected["c++"][0] == 1


def test_keyword_coverage_of_stored_pages(spark, sf0001):
    heads = {(r.site, r.report_date, r.url): r for r in crawl_jobs.page_headings(spark, sf0001).collect()}
    texts = {(r.site, r.report_date, r.url): r.text for r in crawl_jobs.page_text(spark, sf0001).collect()}
    plain = lambda s: re.sub(r"\s+", " ", s.lower()).strip()
    expected, pages = {}, defaultdict(list)
    for key in texts:
        pages[key[:2]].append(key)
    for r in crawl_jobs.attach_site(spark, sf0001).collect():
        own = pages[r.site, r.report_date]
        for k in {plain(k) for k in r.tracked_keywords or [] if k} - {""}:
            expected[r.site, r.report_date, k] = (
                sum(uses(plain(heads[p].title), k) for p in own), sum(any(uses(plain(h), k) for h in heads[p].h1s) for p in own),
                sum(uses(texts[p], k) for p in own), len(own))
    got = crawl_jobs.tracked_keyword_coverage(spark, sf0001).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected


def test_saved_keyword_reports_and_trend(spark):
    rows = lambda path, h2s: [(path, i + 1, f"u{i}", "t", None, h, None, None, 5) for i, h in enumerate(h2s)]
    name = "a.example_page_keywords_2024-01-{}.csv"
    saved = spark.createDataFrame(
        rows("seo_reports/a/" + name.format("03"), ["Water pump repair | Water pump prices", None])
        + rows("seo_reports/" + name.format("03"), ["Water pump hidden copy"])
        + rows("seo_reports/" + name.format("10"), ["Water pump for gardens"])
        + rows("seo_reports/b/b.example_page_keywords_2024-01-03.csv", ["not registered"]), schemas.STORED_KEYWORDS)
    kept = read_stored_keywords(saved).collect()
    assert sorted((r.site, r.report_date.day, r.crawl_order) for r in kept) == [
        ("a.example", 3, 1), ("a.example", 3, 2), ("a.example", 10, 1), ("b.example", 3, 1)]
    new = spark.createDataFrame([("A.example", dt.date(2024, 1, 10), 1, "u", "t", "", "Something else entirely", "", "", 5),
                                 ("A.example", dt.date(2024, 1, 20), 1, "u", "t", "", "Water pump one | Water pump two", "", "", 5)],
                                schemas.KEYWORD_REPORT)
    merged = with_archive(new, read_stored_keywords(saved))
    assert {(r.site, r.report_date.day, r.source) for r in merged.collect()} == {
        ("a.example", 3, "archive"), ("a.example", 10, "crawl"), ("a.example", 20, "crawl"), ("b.example", 3, "archive")}
    registry = spark.createDataFrame([("A.Example", "x", None, None, ["Water pump", "water pump", "", None, ""], [])],
                                     schemas.SITE_REGISTRY)
    got = {(r.report_date.day, r.keyword): (r.cluster, r.keyword_count, r.prev_date and r.prev_date.day, r.change)
           for r in tracked_keywords.keyword_trend(merged, registry).collect()}
    # Two tracked phrases and two blank ones are in every crawl.
    assert got == {(day, k): v for k, rows in {
        "Water pump": ("water pump", [4, 2, 4]), "water pump": ("water pump", [4, 2, 4]), "": ("other", [2, 2, 2])}.items()
        for day, v in zip((3, 10, 20), [(rows[0], n, p, None if p is None else n - b)
                                        for n, p, b in zip(rows[1], (None, 3, 10), (None, *rows[1]))])}
