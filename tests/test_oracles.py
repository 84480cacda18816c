"""Every query with reference SQL against DuckDB over the same tables."""

import importlib
import os

import pytest
from conftest import data_root
from oracle_compare import diff, duck, rows_of, sql_rows

MODULES = ["crawl_jobs", "health_jobs", "click_jobs", "traffic_jobs"]


def _cases():
    cases = []
    for mod_name in MODULES:
        mod = importlib.import_module(f"sitewatch.plans.{mod_name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = getattr(mod, attr[:-4].lower(), None)
                if callable(job):
                    cases.append(pytest.param(job, getattr(mod, attr), id=attr[:-4].lower()))
    return cases


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("job,sql", _cases())
def test_matches_reference_sql(spark, folder, job, sql):
    df = job(spark, folder)
    got = rows_of(df)
    want = sql_rows(duck(folder), sql, df.columns)
    assert got == want, diff(got, want)
