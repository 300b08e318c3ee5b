"""Every batch job with a DuckDB statement returns the same rows as that statement."""

import os

import pytest

from tests.conftest import data_root
from tests.frames import diff, duck, spark_rows
from windlog.plans import dashboard, drift, incidents, lake, logs, requests, stats, stores

MODULES = [logs, stats, dashboard, stores, requests, lake, incidents, drift]
STREAM_ONLY = {"STREAM_RUNNING_STATS_SQL", "STREAM_ERROR_RATE_ALARM_SQL", "STREAM_RECENT_FEED_SQL",
               "ARCHIVE_LOGS_SQL"}


def _pairs():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_") and name not in STREAM_ONLY:
                fn = name[:-4].lower()
                if hasattr(mod, fn):
                    out.append(pytest.param(mod, fn, name, id=fn))
    return out


@pytest.mark.parametrize("mod,fn,sql", _pairs())
def test_matches_duckdb(spark, sf001, mod, fn, sql):
    got = spark_rows(getattr(mod, fn)(spark, sf001))
    want = duck(sf001).execute(getattr(mod, sql)).df()
    assert diff(got, want) is None, diff(got, want)


@pytest.mark.parametrize("mod,fn,sql", _pairs())
def test_matches_duckdb_on_odd_tables(spark, mod, fn, sql):
    """The same on the copy of the tables with NULLs, repeated rows and repeated keys."""
    odd = data_root() + "/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd tables beside the scale folders")
    got = spark_rows(getattr(mod, fn)(spark, odd))
    want = duck(odd).execute(getattr(mod, sql)).df()
    assert diff(got, want) is None, diff(got, want)
