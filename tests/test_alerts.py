"""Error alerts: raised by the record that passes a threshold, once, also over several batches and a restart."""

from tests.builders import at, event, records
from windlog.streaming.alerts import ALERT_SCHEMA, start_error_alerts
from windlog.streaming.snapshots import SnapshotStore

NOW = {"availableNow": True}


def test_alerts_once_over_restarts(spark, scratch):
    store = SnapshotStore(spark, scratch + "/alerts")

    def arrive(values, offset):
        records(spark, values, start_offset=offset, arrival=lambda i: at(offset + i)).coalesce(1).write.mode("append").parquet(scratch + "/topic")
        stream = spark.readStream.schema(spark.read.parquet(scratch + "/topic").schema).parquet(scratch + "/topic")
        start_error_alerts(stream, store, scratch + "/checkpoint", severities={"warning": 2, "critical": 5}, trigger=NOW).awaitTermination()
        return sorted((r.service or "", r.severity, r.raised_at) for r in store.every(ALERT_SCHEMA).collect())

    error = [event(5, level="ERROR"), event(5, service=None, level="ERROR")]
    warning = ("a", "warning", at(102).replace(tzinfo=None))
    assert arrive(["broken", event(5)], 0) == []
    assert arrive([error[0], event(9), error[0], error[1], event(400, level="ERROR")], 100) == [warning]
    # Delivered again: nothing counts twice.
    assert arrive([error[0], event(9), error[0], error[1], event(400, level="ERROR")], 100) == [warning]
    later = arrive([error[0]] * 4 + [error[1]], 200)
    assert later == sorted([warning, ("a", "critical", at(202).replace(tzinfo=None)), ("", "warning", at(204).replace(tzinfo=None))])
