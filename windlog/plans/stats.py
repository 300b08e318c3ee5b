"""Live-statistics jobs over the whole topic: totals, breakdowns, error rate, recent feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windlog.operators import stats
from windlog.plans.sql import utc_wall, with_parsed
from windlog.session import new_run_dir, prepare
from windlog.sources import tables


def _records(spark: SparkSession, tables_dir: str, spread: bool = True) -> DataFrame:
    return tables.log_records(prepare(spark), tables_dir, spread=spread)


def total_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct records on the topic."""
    return stats.total_events(_records(spark, tables_dir))


def counts_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per exact service value, NULL one group."""
    return stats.counts_by(stats.narrow_events(_records(spark, tables_dir), "service"), "service")


def counts_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per exact level value, NULL one group."""
    return stats.counts_by(stats.narrow_events(_records(spark, tables_dir), "level"), "level")


def error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time share of ERROR events and the alarm read from it."""
    return stats.error_rate(stats.narrow_events(_records(spark, tables_dir), "level"))


def error_rate_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error rate and alarm per service."""
    return stats.error_rate_by(stats.narrow_events(_records(spark, tables_dir), "service", "level"), "service")


def recent_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 records that arrived last, newest first."""
    return stats.recent_logs(_records(spark, tables_dir, spread=False))


def recent_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recent feed shaped as display lines."""
    return stats.feed_lines(stats.recent_logs(_records(spark, tables_dir, spread=False)))


def stats_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record: total, counts by service and level, recent feed, error rate and alarm."""
    pairs = stats.narrow_events(_records(spark, tables_dir), "service", "level").groupBy("service", "level").count()
    # One row per distinct (service, level): small, and read by three parts of the record. It is written to a folder of
    # this run, as a cached frame would be reused after the topic has grown.
    path = new_run_dir(spark, "pair-counts")
    pairs.withColumnRenamed("count", "event_count").write.parquet(path)
    pairs = spark.read.parquet(path)
    return stats.snapshot(pairs, stats.recent_logs(_records(spark, tables_dir, spread=False)))


TOTAL_EVENTS_SQL = """
SELECT count(*)::BIGINT AS total FROM (SELECT DISTINCT "partition", "offset" FROM log_records)
"""

COUNTS_BY_SERVICE_SQL = with_parsed("""
SELECT service, count(*)::BIGINT AS event_count FROM parsed GROUP BY service
""")

COUNTS_BY_LEVEL_SQL = with_parsed("""
SELECT level, count(*)::BIGINT AS event_count FROM parsed GROUP BY level
""")

_RATE = """CASE WHEN total > 0 THEN floor((2000 * errors + total) / (2 * total)) / 10.0 ELSE 0.0 END"""

ERROR_RATE_SQL = with_parsed(f"""
, agg AS (SELECT count(*)::BIGINT AS total, count(*) FILTER (WHERE level = 'ERROR')::BIGINT AS errors FROM parsed)
SELECT total, errors, ({_RATE})::DOUBLE AS error_rate, ({_RATE}) > 20 AS alarm FROM agg
""")

ERROR_RATE_BY_SERVICE_SQL = with_parsed(f"""
, agg AS (SELECT service, count(*)::BIGINT AS total, count(*) FILTER (WHERE level = 'ERROR')::BIGINT AS errors
          FROM parsed GROUP BY service)
SELECT service, total, errors, ({_RATE})::DOUBLE AS error_rate, ({_RATE}) > 20 AS alarm FROM agg
""")

RECENT_LOGS_SQL = with_parsed("""
SELECT row_number() OVER (ORDER BY broker_ts DESC, "partition" DESC, "offset" DESC)::INTEGER AS rank,
       "partition", "offset", broker_ts, "timestamp", service, level, message, response_time_ms, status_code
FROM parsed ORDER BY broker_ts DESC, "partition" DESC, "offset" DESC LIMIT 50
""")

RECENT_FEED_LINES_SQL = with_parsed("""
, recent AS (
  SELECT row_number() OVER (ORDER BY broker_ts DESC, "partition" DESC, "offset" DESC)::INTEGER AS rank, *
  FROM parsed ORDER BY broker_ts DESC, "partition" DESC, "offset" DESC LIMIT 50)
SELECT rank, coalesce(string_split("timestamp", 'T')[2], '') AS time_of_day, level, service, message,
       response_time_ms::VARCHAR || 'ms' AS latency, status_code
FROM recent
""")

# Over the whole topic, the streamed statistics end equal to these batch statements.
STREAM_RUNNING_STATS_SQL = with_parsed("""
SELECT service, level, count(*)::BIGINT AS event_count FROM parsed GROUP BY service, level
""")
STREAM_ERROR_RATE_ALARM_SQL = ERROR_RATE_SQL


# Timestamps as UTC wall-clock values, the form Spark returns them in.
RECENT_LOGS_SQL = utc_wall(RECENT_LOGS_SQL, 'broker_ts')
STREAM_RECENT_FEED_SQL = RECENT_LOGS_SQL
