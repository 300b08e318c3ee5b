"""Requests and generation: validation, clamps, lookup, bursts, listing and generated tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from windlog.operators import scenarios as S

T0 = dt.datetime(2024, 1, 1, 12, 0, 0, 700000, tzinfo=dt.timezone.utc)
CATALOG = [  # A small made-up catalog in the shape of the real one.
    ("harbour-log", 0, "login", "INFO", "Berth was assigned", 200, 50, 200),
    ("harbour-log", 1, "failed-login", "WARN", "Crane is slow to answer", 401, 100, 500),
    ("harbour-log", 2, "db-timeout", "ERROR", "Pilot boat did not reply", 500, 3000, 5000),
    ("parcel-desk", 0, "process", "INFO", "Parcel was weighed", 200, 100, 300),
    ("parcel-desk", 1, "refund", "INFO", "Parcel was sent back", 200, 150, 400),
    ("tide-gauge", 0, "route", "INFO", "Water level was read", 200, 20, 100),
]


def _catalog(spark):
    return spark.createDataFrame(CATALOG, "service string, ordinal int, action string, level string, "
                                          "message string, status_code int, rt_min int, rt_max int")


def _requests(spark):
    rows = [(1, "harbour-log", "login", None), (2, "harbour-log", "login", -3), (3, "harbour-log", "login", 0),
            (4, "harbour-log", "db-timeout", 50), (5, "tide-gauge", "route", 5000),
            (6, "parcel-desk", None, 20), (7, "parcel-desk", "", 20), (8, None, "login", 1),
            (9, "", "login", 1), (10, "billing", "login", 1), (11, "harbour-log", "refund", 1),
            (12, "Harbour-Log", "login", 1), (13, " harbour-log", "login", 1)]
    return spark.createDataFrame([(i, T0, s, a, c) for i, s, a, c in rows],
                                 "request_id long, requested_at timestamp, service string, action string, count int")


def test_validation_reasons_and_counts(spark):
    v = {r.request_id: (r.reject_reason, r.effective_count)
         for r in S.validate_requests(_requests(spark), _catalog(spark)).collect()}
    assert v[1] == v[2] == v[3] == (None, 1)
    assert v[4] == (None, 50) and v[5] == (None, 1000) and v[6] == v[7] == (None, 20)
    assert v[8] == v[9] == ("service_required", None)
    assert v[10] == v[12] == v[13] == ("unknown_service", None)
    assert v[11] == ("unknown_action", None)


def test_expansion_laws(spark):
    cat = _catalog(spark)
    v = S.validate_requests(_requests(spark), cat)
    ev = S.expand_requests(v, cat, seed=7).cache()
    assert ev.count() == v.agg(F.sum("effective_count")).first()[0]
    joined = ev.join(cat, ["service", "level", "message", "status_code"])
    ok = joined.filter(F.col("response_time_ms").between(F.col("rt_min"), F.col("rt_max")))
    assert ok.select("request_id", "event_no").distinct().count() == ev.count()
    timeout = ev.filter("request_id = 4")
    assert timeout.filter("level = 'ERROR' and status_code = 500").count() == 50
    assert timeout.first().timestamp == "2024-01-01T12:00:00"
    assert ev.filter("request_id = 6").select("message").distinct().count() == 2
    again = S.expand_requests(v, cat, seed=7).repartition(5)
    assert ev.exceptAll(again).count() == 0


def test_messages_parse_back(spark):
    from windlog.functions import json as J
    cat = _catalog(spark)
    msgs = S.as_messages(S.expand_requests(S.validate_requests(_requests(spark), cat), cat))
    back = msgs.select(F.try_parse_json("value").alias("v")).select(*J.log_fields(F.col("v")))
    assert back.filter("timestamp is null or service is null or response_time_ms is null").count() == 0


def test_service_listing(spark):
    out = {r.service: [(a.action, a.level, a.label) for a in r.actions]
           for r in S.service_listing(_catalog(spark)).collect()}
    assert [a[0] for a in out["harbour-log"]] == ["login", "failed-login", "db-timeout"]


def test_synthetic_logs_shares_and_repeatability(spark):
    cat = _catalog(spark)
    n = 200_000
    a = S.synthetic_logs(spark, cat, n, seed=3).cache()
    assert a.count() == n
    shares = {r.service: r["count"] / n for r in a.groupBy("service").count().collect()}
    assert all(abs(s - 1 / 3) < 0.01 for s in shares.values())
    auth = a.filter("service = 'harbour-log'")
    m = auth.count()
    levels = {r.level: r["count"] / m for r in auth.groupBy("level").count().collect()}
    assert abs(levels["INFO"] - 60 / 100) < 0.015 and abs(levels["ERROR"] - 15 / 100) < 0.015
    assert a.filter("response_time_ms < 0").count() == 0
    b = S.synthetic_logs(spark, cat, n, seed=3, num_partitions=3)
    assert a.exceptAll(b).count() == 0
    first = a.orderBy("row_id").limit(21).collect()
    assert first[0].timestamp == "2026-03-02T00:00:00" and first[20].timestamp == "2026-03-02T00:00:01"


def test_failed_publish_leaves_the_counts(spark, scratch):
    from windlog.plans.requests import publish_events
    from windlog.sources.topic import LandingTopic
    cat = _catalog(spark)
    events = S.expand_requests(S.validate_requests(_requests(spark), cat), cat)
    counts = scratch + "/counts"
    publish_events(events, LandingTopic(scratch + "/topic"), counts)
    n = events.count()
    with open(scratch + "/file", "w"):  # a topic cannot be written below a file
        pass
    with pytest.raises(Exception):
        publish_events(events, LandingTopic(scratch + "/file/topic"), counts)
    assert spark.read.parquet(counts).agg(F.sum("event_count")).first()[0] == n


def test_rejects_have_a_table_that_reruns_keep(spark, sf001, scratch):
    from windlog import config
    from windlog.plans import requests as plan
    spark.conf.set(config.REJECTS_CONF, scratch + "/rejects")
    try:
        validated = plan.validate_requests(spark, sf001)
        expected = {(r.request_id, r.reject_reason) for r in validated.filter("reject_reason is not null").collect()}
        plan.validate_requests(spark, sf001)
        rows = spark.read.parquet(scratch + "/rejects").collect()
        assert expected and len(rows) == len(expected) and {(r.request_id, r.reject_reason) for r in rows} == expected
    finally:
        spark.conf.unset(config.REJECTS_CONF)


def test_names_come_from_the_session(spark):
    import pytest
    from windlog import config
    from windlog.sources import topic
    from windlog.streaming.live_counts import LiveSettings
    assert (topic.topic_name(spark), LiveSettings.of(spark).error_index) == ("service-logs", "error-counts")
    with pytest.raises(ValueError, match="brokers"):
        topic.broker_list(spark)
    for name, value in ((config.TOPIC_CONF, "logs-2"), (config.ERROR_INDEX_CONF, "errors-2"), (config.BROKERS_CONF, "b:1")):
        spark.conf.set(name, value)
    try:
        assert (topic.topic_name(spark), LiveSettings.of(spark).error_index, topic.broker_list(spark)) == ("logs-2", "errors-2", "b:1")
    finally:
        for name in (config.TOPIC_CONF, config.ERROR_INDEX_CONF, config.BROKERS_CONF):
            spark.conf.unset(name)
