"""Reports on a made-up page, with the expected rows worked out by hand."""

import pytest
from helpers import fetch, fetches

from sitewatch.functions.text import strip_ws
from sitewatch.operators import audit as A
from sitewatch.operators import keywords as K
from sitewatch.operators import links as L
from sitewatch.sources import click_log, sinks, traffic_export

URL = "https://a.example/x"
HTML = ("<html><head><title>Red shoes</title><style>p {color: blue}</style></head><body>"
        "<h1>Shoes</h1><h2>Buy <b>red shoes</b></h2><img src='s.png'>"
        "<p>Red shoes and red socks.</p><a href='/y?a=1\n&b=2'>next</a></body></html>")


@pytest.fixture(scope="module")
def page(spark):
    return fetches(spark, [fetch("a.example", URL, HTML)])


def test_technical_audit(page):
    row = A.technical_audit(page).first()
    assert (row.title, row.title_length, row.meta_desc_length, row.h1_count) == ("Red shoes", 9, 0, 1)
    assert (row.images_missing_alt, row.noindex, row.has_og_tags, row.has_schema) == (1, False, False, False)
    assert row.issues == "Title short (9) | Missing meta desc | 1 img no alt | No OG tags | No Schema"


def test_query_string_with_newline_is_kept(page):
    assert [r.target for r in L.page_links(page).collect()] == ["https://a.example/y?a=1\n&b=2"]


def test_terms_and_bigrams(page):
    # red shoes shoes buy red shoes red shoes and red socks next
    terms = {tuple(r)[3:] for r in K.term_counts(page).collect()}
    assert terms == {("red", 4, 0), ("shoes", 4, 1), ("buy", 1, 3), ("socks", 1, 10), ("next", 1, 11)}
    pairs = {tuple(r)[3:5] for r in K.bigram_counts(page).collect()}
    assert pairs == {("red shoes", 3), ("shoes shoes", 1), ("shoes buy", 1), ("buy red", 1), ("shoes red", 1),
                     ("red socks", 1), ("socks next", 1)}


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_bigrams_are_counted_without_a_shuffle(page):
    above = plan_of(K.bigram_counts(page)).split("Generate")
    assert len(above) > 1 and "Exchange" not in above[0]


def test_keyword_rows_never_spread_tokens(page):
    assert "Generate" not in plan_of(K.page_keywords(page))
    row = K.page_keywords(page).first()
    assert row.top_words == "red(4), shoes(4), buy(1), socks(1), next(1)" and row.word_count == 12
    assert row.top_bigrams.startswith("red shoes(3), shoes shoes(1), shoes buy(1)")


def test_huge_numbers_affect_only_their_own_cell(spark):
    line = '2025-01-06,2025-01-06T08:00:00Z,"a ""x"" b",search.example,99999999999999999999'
    rows = spark.createDataFrame([("bots/r/a/traffic_generated_2025-01-06.csv", 1, line)],
                                 "file_path string, line_no int, line string")
    row = click_log.read_click_log(rows).first()
    assert (row.site, row.clicks) == ('a "x" b', 0)
    export = spark.createDataFrame([("99999999999999999999",)], "n string")
    assert export.select(traffic_export.whole_number(strip_ws(export.n))).first()[0] is None


def test_only_an_absent_table_counts_as_absent(spark, scratch_dir):
    assert sinks.read_if_present(spark, f"{scratch_dir}/none") is None
    with open(f"{scratch_dir}/part-0.parquet", "w") as f:
        f.write("not a table")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        sinks.read_if_present(spark, scratch_dir)


def test_refresh_of_one_date_leaves_other_dates_alone(spark, sf0001, scratch_dir):
    from sitewatch.plans import refresh

    read = lambda t, out: {tuple(r) for r in t[out].collect()}
    before = refresh.refresh_reports(spark, sf0001, scratch_dir)
    held = {k: read(before, k) for k in ("clusters", "rejects")}
    day = max(r.report_date for r in before["summary"].collect())
    after = refresh.refresh_reports(spark, sf0001, scratch_dir, report_date=day)
    assert {k: read(after, k) for k in held} == held
    assert {r.report_date for r in after["summary"].collect()} == {day}
