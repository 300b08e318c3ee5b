"""Records are read as they are now, and only whole JSON objects and exact timestamps count."""

import datetime as dt

from pyspark.sql import functions as F

from windlog.operators.ingest import parse_logs, quarantine_bad_records
from windlog.plans import logs, stats
from windlog.schemas import TABLE_SCHEMAS

AT = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)
# Made-up log events for these tests.
EVENT = '{"timestamp": "2026-03-02T10:00:00", "service": "%s", "level": "ERROR"}'


def _land(spark, folder, rows):
    spark.createDataFrame([(0, n, AT, bytearray(v, "utf8")) for n, v in rows], TABLE_SCHEMAS["log_records"]) \
        .write.mode("append").parquet(f"{folder}/log_records.parquet")


def test_counts_follow_a_topic_that_grows(spark, scratch):
    _land(spark, scratch, [(n, EVENT % "a") for n in (1, 2, 2)])
    assert logs.error_counts(spark, scratch).agg(F.sum("error_count")).head()[0] == 2
    assert stats.stats_snapshot(spark, scratch).head().total == 2
    _land(spark, scratch, [(n, EVENT % "(null)") for n in (3, 3, 4)] + [(5, '{"level": "INFO"}')])
    assert logs.error_counts(spark, scratch).agg(F.sum("error_count")).head()[0] == 4
    snapshot = stats.stats_snapshot(spark, scratch).head()
    assert snapshot.total == 5 and snapshot.by_service == {"a": 2, "(null)": 3}


def test_only_one_whole_object_counts(spark):
    good = EVENT % "a"
    texts = [good, good + " x", good + good, good + ", " + good, good + "] x", good[:-1] + ', "service": "b"}',
             '{"timestamp": "2026-03-02T10:00:00\\n", "service": "a"}']
    records = spark.createDataFrame([(0, n, AT, bytearray(t, "utf8")) for n, t in enumerate(texts)], TABLE_SCHEMAS["log_records"])
    rows = {r.offset: r for r in parse_logs(records).collect()}
    assert [rows[n].service for n in range(7)] == ["a", None, None, None, None, "b", "a"]
    assert [rows[n].event_time is not None for n in range(7)] == [True, False, False, False, False, True, False]
    _, bad = quarantine_bad_records(records)
    assert {r.offset: r.reason for r in bad.collect()} == {1: "not_object", 2: "not_object", 3: "not_object", 4: "not_object", 6: "bad_timestamp"}
