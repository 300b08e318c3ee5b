"""Physical plans: no Python in the hot path, pruned scans, bounded broadcasts, no global sorts."""

from windlog.operators.stats import arrival_keys
from windlog.plans import dashboard, logs, requests, stats
from windlog.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counts_stay_in_the_jvm_and_read_few_columns(spark, sf001):
    text = _plan(logs.error_counts(spark, sf001))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "broker_ts" not in text.split("ReadSchema")[1].split("\n")[0]
    assert "SortAggregate" not in text


def test_catalog_is_broadcast(spark, sf001):
    text = _plan(requests.validate_requests(spark, sf001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_recent_feed_uses_bounded_top_k(spark, sf001):
    text = _plan(arrival_keys(tables.log_records(spark, sf001), 50))
    assert "WindowGroupLimit" in text


def test_latest_revision_is_hash_aggregated(spark, sf001):
    text = _plan(dashboard.classify_severity(spark, sf001))
    assert "SortAggregate" not in text
    assert "PushedFilters: [IsNotNull(index_name), EqualTo(index_name,error-counts)]" in text
