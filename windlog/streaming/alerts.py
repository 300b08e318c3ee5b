"""Alerts raised as soon as a service's errors pass a threshold, once per bucket and severity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windlog import config
from windlog.functions.time import bucket_start
from windlog.operators.ingest import filter_level, may_have_level, parse_logs
from windlog.streaming.deliveries import each_once
from windlog.streaming.snapshots import SnapshotStore

COUNT_SCHEMA = "service string, bucket_start timestamp, errors long"
ALERT_SCHEMA = "service string, bucket_start timestamp, severity string, raised_at timestamp"
#: How long a bucket's count is kept after the newest bucket; later errors raise nothing.
KEEP = dt.timedelta(days=7)
SEVERITIES = {"warning": config.WARNING_ABOVE + 1, "critical": config.CRITICAL_ABOVE + 1}


def raised(errors: DataFrame, counted: DataFrame, severities: dict[str, int]) -> DataFrame:
    """Alerts that new errors (service, bucket_start, broker_ts) raise, given the counts of all errors before them.

    Only the first few errors of a bucket can reach a threshold, so each task passes on no more than that many,
    however many errors one service has.
    """
    arrival = Window.partitionBy("service", "bucket_start").orderBy("broker_ts")
    first = errors.withColumn("place", F.row_number().over(arrival)).filter(F.col("place") <= max(severities.values()))
    known = counted.select(F.col("service").alias("_service"), F.col("bucket_start").alias("_bucket"), F.col("errors").alias("_errors"))
    placed = first.join(known, F.col("service").eqNullSafe(F.col("_service")) & (F.col("bucket_start") == F.col("_bucket")), "left") \
        .withColumn("place", F.col("place") + F.coalesce("_errors", F.lit(0)))
    severity = F.coalesce(*[F.when(F.col("place") == at, F.lit(name)) for name, at in severities.items()])
    return placed.select("service", "bucket_start", severity.alias("severity"), F.col("broker_ts").alias("raised_at")).filter(F.col("severity").isNotNull())


def start_error_alerts(records: DataFrame, alerts: SnapshotStore, checkpoint: str, *, width_s: int = 300, severities: dict[str, int] | None = None,
                       keep: dt.timedelta = KEEP, level: str = config.ERROR_LEVEL, trigger: dict | None = None):
    """Publish alerts in the micro-batch that passes a threshold: ``severities`` names the error that raises each.

    Each record counts once. Alerts and counts are stored under the batch id, so a batch that is run again after a
    failure publishes the same alerts in the same place, and a restart goes on from the last counts.
    """
    counts = SnapshotStore(alerts.spark, alerts.path + "-counts")

    def watch(fresh: DataFrame, batch_id: int) -> None:
        events = filter_level(parse_logs(may_have_level(fresh, level), dedupe=False), level).filter(F.col("event_time").isNotNull())
        errors = events.select("service", bucket_start(F.col("event_time"), width_s).alias("bucket_start"), "broker_ts")
        counted = counts.before(batch_id)
        if counted is None:
            counted = alerts.spark.createDataFrame([], COUNT_SCHEMA)
        newest = counted.agg(F.max("bucket_start")).first()[0]
        recent = F.lit(True) if newest is None else F.col("bucket_start") >= F.lit(newest - keep)
        errors = errors.filter(recent).persist()
        try:
            alerts.write(raised(errors, counted, severities or SEVERITIES), batch_id)
            new = errors.groupBy("service", "bucket_start").agg(F.count(F.lit(1)).alias("errors"))
            both = counted.filter(recent).select(*new.columns).unionByName(new)
            counts.write(both.groupBy("service", "bucket_start").agg(F.sum("errors").alias("errors")).coalesce(1), batch_id)
        finally:
            errors.unpersist()
    received = SnapshotStore(alerts.spark, alerts.path + "-offsets")
    return (records.writeStream.queryName("error_alerts").foreachBatch(each_once(received, watch)).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": config.TRIGGER_INTERVAL})).start())
