"""Dashboard: grading bounds, re-bucketing, gap filling, width choice, nesting and ranking."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from windlog.functions.metrics import severity
from windlog.operators import dashboard as D
from windlog.operators import revisions as R
from windlog.plans.dashboard import graded_chart

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _docs(spark, rows):
    # Made-up stored counts: (seconds after T0, service, count, batch_id).
    data = [("error-counts", b, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s + 10), svc, n)
            for s, svc, n, b in rows]
    return spark.createDataFrame(data, "index_name string, batch_id long, window_start timestamp, "
                                       "window_end timestamp, service string, error_count long")


def _catalog(spark, services):
    return spark.createDataFrame([(s, 0, "x", "INFO", "m", 200, 1, 2) for s in services],
                                 "service string, ordinal int, action string, level string, message string, "
                                 "status_code int, rt_min int, rt_max int")


@pytest.mark.parametrize("n,status", [(0, "normal"), (10, "normal"), (11, "warning"), (30, "warning"),
                                      (31, "critical")])
def test_severity_bounds(spark, n, status):
    assert spark.range(1).select(severity(F.lit(n)).alias("s")).first().s == status


def test_chart_sparse_and_filled(spark):
    docs = _docs(spark, [(0, "auth-service", 4, 1), (10, "auth-service", 8, 2), (60, "api-gateway", 31, 3),
                         (60, "billing", 99, 4)])
    cat = _catalog(spark, ["auth-service", "payment-service", "api-gateway"])
    lo, hi = T0, T0 + dt.timedelta(seconds=89)
    sparse = graded_chart(docs, cat, index_name="error-counts", count_col="error_count", out_col="errors",
                          lo=lo, hi=hi, width_s=30).collect()
    got = {(r.key.replace(tzinfo=None) if r.key.tzinfo else r.key, r.service): (r.errors, r.status) for r in sparse}
    assert sorted(v for v in got.values()) == [(12, "warning"), (31, "critical")]
    filled = graded_chart(docs, cat, index_name="error-counts", count_col="error_count", out_col="errors",
                          lo=lo, hi=hi, width_s=30, fill=True)
    assert filled.count() == 9
    assert filled.filter("errors = 0 and status = 'normal'").count() == 7


def test_latest_revision_not_sum(spark):
    docs = _docs(spark, [(0, "a", 2, 1), (0, "a", 3, 2), (0, "a", 4, 3), (0, "a", 4, 3)])
    cur = R.latest_revisions(docs, "error_count").collect()
    assert [(r.error_count, r.batch_id) for r in cur] == [(4, 3)]
    summed = docs.agg(F.sum("error_count")).first()[0]
    assert summed == 13


@pytest.mark.parametrize("seconds,width", [(0, 10), (500, 10), (501, 30), (3 * 3600, 300),
                                           (400 * 86400, 2592000), (3000 * 86400, 2592000)])
def test_auto_width(seconds, width):
    assert D.choose_width(T0, T0 + dt.timedelta(seconds=seconds)) == width


def test_rebucketing_keeps_totals(spark, sf001):
    from windlog.plans import dashboard as plan
    hist = plan.time_histogram(spark, sf001).agg(F.sum("requests")).first()[0]
    from windlog.plans.stores import stream_latest_counts
    cur = stream_latest_counts(spark, sf001).filter("index_name = 'request-counts'").agg(F.sum("count")).first()[0]
    assert hist == cur


def test_flatten_drops_empty_lists(spark):
    tree = spark.createDataFrame([(T0, [("a", 3), ("b", 4)]), (T0 + dt.timedelta(hours=1), []),
                                  (T0 + dt.timedelta(hours=2), None)],
                                 "bucket_start timestamp, by_service array<struct<service:string,total_errors:bigint>>")
    out = D.flatten_buckets(tree).collect()
    assert sorted((r.service, r.errors) for r in out) == [("a", 3), ("b", 4)]


def test_top_services_caps_and_breaks_ties(spark):
    rows = [(0, f"s{i:02d}", 1, b) for i in range(12) for b in range(12 - i)]
    rows += [(0, "s00", 1, 99)]
    out = D.top_services(_docs(spark, rows), "error_count", 3600).orderBy("rank").collect()
    assert [r.rank for r in out] == list(range(1, 11))
    assert out[0].service == "s00" and out[0].doc_count == 13


def test_revision_sum_at_least_latest(spark, sf001):
    from windlog.plans import dashboard as plan
    cur = {(r.key, r.service): r.errors for r in plan.error_dashboard(spark, sf001).collect()}
    raw = {(r.key, r.service): r.errors for r in plan.dashboard_revision_sum(spark, sf001).collect()}
    assert set(cur) <= set(raw) and all(raw[k] >= v for k, v in cur.items())


def test_filters_reach_the_scan(spark, sf001):
    from windlog.plans import dashboard as plan
    text = plan.error_dashboard(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "window_start" in text and "error-counts" in text
