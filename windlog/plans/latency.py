"""Response-time profile per service: the latency panel beside the error chart.

Response times are carried by every log event; this job summarises them per
service and hour over records with an event time, each record once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlog.functions.time import bucket_start
from windlog.operators.stats import narrow_events
from windlog.session import prepare
from windlog.sources import tables

HOUR = 3600
# Relative accuracy of the percentile sketch: 1 / accuracy of the value range.
PERCENTILE_ACCURACY = 10_000


def latency_profile(events: DataFrame, width_s: int = HOUR, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per (bucket, service): events, events with a latency, mean, p50, p95, p99 and maximum.

    Percentiles come from Spark's mergeable sketch, combined map-side, so a
    hot service does not gather its rows in one task. Negative latencies are
    kept: they are what the producer sent.
    """
    rt = F.col("response_time_ms")
    pct = F.percentile_approx(rt, [0.5, 0.95, 0.99], accuracy)
    agg = (events.filter(F.col("event_time").isNotNull())
           .groupBy(bucket_start(F.col("event_time"), width_s).alias("bucket_start"), "service")
           .agg(F.count(F.lit(1)).alias("events"), F.count(rt).alias("timed_events"),
                F.avg(rt).alias("mean_ms"), pct.alias("_p"), F.max(rt).alias("max_ms")))
    return agg.select("bucket_start", "service", "events", "timed_events", "mean_ms",
                      F.col("_p")[0].alias("p50_ms"), F.col("_p")[1].alias("p95_ms"),
                      F.col("_p")[2].alias("p99_ms"), "max_ms")


def service_latency_profile(spark: SparkSession, tables_dir: str, width_s: int = HOUR) -> DataFrame:
    """Hourly response-time profile per service over the whole topic."""
    records = tables.log_records(prepare(spark), tables_dir)
    return latency_profile(narrow_events(records, "event_time", "service", "response_time_ms"), width_s)
