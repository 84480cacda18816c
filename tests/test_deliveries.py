"""Copies are dropped without shuffling page bodies."""

from helpers import fetch, fetches

from sitewatch.operators.audit import PAGE_KEY, scan_fetches
from sitewatch.sources.deliveries import first_deliveries


def test_one_row_per_key(spark, scratch_dir):
    one, two, none = fetch("a", "u", "x" * 50), fetch("a", "v", "y"), fetch("a", None, "z")
    made = fetches(spark, [one, two, one, none, one, none])
    made.repartition(3).write.parquet(f"{scratch_dir}/pages")
    stored = spark.read.parquet(f"{scratch_dir}/pages")
    for df in (made, stored, stored.select(*reversed(made.columns))):
        got = first_deliveries(df, PAGE_KEY)
        assert got.columns == df.columns
        assert sorted((r.url or "", r.html) for r in got.collect()) == [("", "z"), ("u", "x" * 50), ("v", "y")]
    assert first_deliveries(stored.where("url = 'w'"), PAGE_KEY).count() == 0


def test_scan_joins_repeated_keys_only(spark, sf0001):
    pages = spark.read.parquet(f"{sf0001}/page_fetches.parquet")
    plan = scan_fetches(pages)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan and "HashAggregate" not in plan
    assert scan_fetches(pages).count() == pages.select(*PAGE_KEY).distinct().count()
