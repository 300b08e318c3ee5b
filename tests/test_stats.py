"""Statistics: rounding, alarm, recent feed and the snapshot record."""

import pytest
from pyspark.sql import functions as F

from tests.builders import at, event, records
from windlog.functions.metrics import alarm, percent_one_decimal
from windlog.operators import stats


@pytest.mark.parametrize("errors,total,rate,on", [
    (0, 0, 0.0, False), (1, 16, 6.3, False), (1, 5, 20.0, False), (501, 2500, 20.0, False),
    (401, 2000, 20.1, True), (3, 2000, 0.2, False), (23, 80, 28.8, True)])
def test_rate_rounds_half_up(spark, errors, total, rate, on):
    df = spark.createDataFrame([(errors, total)], "e long, n long")
    r = df.select(percent_one_decimal(F.col("e"), F.col("n")).alias("r")).select("r", alarm(F.col("r")).alias("a"))
    got = r.first()
    assert got.r == rate and got.a == on


def test_recent_feed_is_arrival_order(spark):
    vals = [event(0, service=f"s{i}") for i in range(60)]
    recs = records(spark, vals, arrival=lambda i: at(0))  # one arrival second: order by partition, offset
    feed = stats.recent_logs(recs).orderBy("rank").collect()
    assert [r.offset for r in feed] == list(range(59, 9, -1))
    assert [r.rank for r in feed] == list(range(1, 51))


def test_recent_feed_ignores_copies(spark):
    vals = [event(i) for i in range(60)]
    recs = records(spark, vals)
    dup = recs.filter("offset >= 55")
    feed = stats.recent_logs(recs.unionByName(dup)).collect()
    assert len(feed) == 50 and len({r.offset for r in feed}) == 50


def test_feed_lines(spark):
    # Made-up feed rows.
    df = spark.createDataFrame([(1, "2026-03-02T10:00:07+02:00", -1), (2, None, None), (3, "no-tee", 5)],
                               "rank int, timestamp string, response_time_ms int")
    df = df.select("rank", "timestamp", F.lit("INFO").alias("level"), F.lit("a").alias("service"),
                   F.lit("m").alias("message"), "response_time_ms", F.lit(200).alias("status_code"))
    out = stats.feed_lines(df).orderBy("rank").collect()
    assert [(r.time_of_day, r.latency) for r in out] == [("10:00:07+02:00", "-1ms"), ("", None), ("", "5ms")]


def test_snapshot_sums(spark, sf001):
    from windlog.plans import stats as plan
    r = plan.stats_snapshot(spark, sf001).first()
    total = plan.total_events(spark, sf001).first().total
    assert r.total == total == sum(r.by_service.values()) == sum(r.by_level.values())
    assert len(r.recent_logs) == 50
    assert r.error_rate == plan.error_rate(spark, sf001).first().error_rate


def test_snapshot_labels_null_keys(spark):
    vals = [event(1), "not json", event(2, level="ERROR")]
    recs = records(spark, vals)
    pairs = stats.narrow_events(recs, "service", "level").groupBy("service", "level").count() \
        .withColumnRenamed("count", "event_count")
    r = stats.snapshot(pairs, stats.recent_logs(recs)).first()
    assert r.by_service == {"a": 2, "(null)": 1}
    assert r.by_level["(null)"] == 1 and r.total == 3
    assert r.error_rate == 33.3 and r.alarm


def test_counts_sum_to_total(spark, sf001):
    from windlog.plans import stats as plan
    total = plan.total_events(spark, sf001).first().total
    for fn in (plan.counts_by_service, plan.counts_by_level):
        assert fn(spark, sf001).agg(F.sum("event_count")).first()[0] == total


def test_feed_reads_payloads_only_near_the_end(spark, sf0001):
    from windlog.operators.stats import records_by_arrival
    from windlog.sources import tables
    hits = records_by_arrival(tables.log_records(spark, sf0001, spread=False), 5)
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(broker_ts," in plan
    assert hits.select("partition", "offset").distinct().count() == 5
