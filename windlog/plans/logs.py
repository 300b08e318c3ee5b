"""Jobs over the raw log topic: decode, parse, quarantine, filter and window counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlog import config
from windlog.operators import ingest, windows
from windlog.plans.sql import bucket, iso_z, utc_wall, with_parsed
from windlog.session import new_run_dir, prepare
from windlog.sources import tables


def _distinct_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.distinct_records(tables.log_records(prepare(spark), tables_dir))


def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's payload as UTF-8 text, with its position and arrival time."""
    return ingest.decode_payload(_distinct_records(spark, tables_dir), dedupe=False)


def parse_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record as the six typed log fields plus event time."""
    parsed = ingest.parse_logs(_distinct_records(spark, tables_dir), dedupe=False)
    return parsed.select(*ingest.PARSED_COLUMNS)


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that cannot be placed in time, with the reason, written to a table of their own and read back."""
    _, bad = ingest.quarantine_bad_records(_distinct_records(spark, tables_dir), dedupe=False)
    return tables.stored(bad, f"{new_run_dir(spark, 'quarantine')}/quarantined_records")


def event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's timestamp text and the event time derived from it (NULL when not ISO-8601)."""
    parsed = ingest.parse_logs(tables.log_records(prepare(spark), tables_dir), dedupe=False)
    return ingest.one_per_record(parsed.select("partition", "offset", "timestamp", "event_time"))


def filter_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed records whose level is exactly ERROR."""
    errors = ingest.filter_level(ingest.parse_logs(_distinct_records(spark, tables_dir), dedupe=False),
                                 config.ERROR_LEVEL)
    return errors.select(*ingest.PARSED_COLUMNS)


def error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ERROR records per service per 10-second window, bounds as ISO text."""
    records = tables.log_records(prepare(spark), tables_dir)
    counts = windows.batch_window_counts(records, count_col="error_count", level=config.ERROR_LEVEL)
    return windows.as_documents(counts, "error_count")


def request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records per service per 10-second window, bounds as ISO text."""
    records = tables.log_records(prepare(spark), tables_dir)
    counts = windows.batch_window_counts(records, count_col="request_count")
    return windows.as_documents(counts, "request_count")


def combined_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and errors per service and window from one aggregate."""
    return windows.batch_combined_counts(tables.log_records(prepare(spark), tables_dir))


def peek_messages(spark: SparkSession, tables_dir: str, n: int = config.PEEK_LENGTH) -> DataFrame:
    """The first ``n`` records in arrival order, payload as unparsed text."""
    from pyspark.sql import Window
    from windlog.operators.stats import records_by_arrival
    records = tables.log_records(prepare(spark), tables_dir, spread=False)
    first = ingest.decode_payload(records_by_arrival(records, n, newest=False))
    order = [F.col(c).asc() for c in ("broker_ts", "partition", "offset")]
    return first.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                        "partition", "offset", "broker_ts", "json_str")


PARSE_LOGS_SQL = with_parsed("""
SELECT "partition", "offset", broker_ts, "timestamp", service, level, message,
       response_time_ms, status_code, event_time
FROM parsed
""")

EVENT_TIMES_SQL = with_parsed("""
SELECT "partition", "offset", "timestamp", event_time FROM parsed
""")

DECODE_PAYLOAD_SQL = with_parsed("""
SELECT "partition", "offset", broker_ts, json_str FROM parsed
""")

QUARANTINE_BAD_RECORDS_SQL = with_parsed("""
SELECT "partition", "offset", broker_ts, json_str,
       CASE WHEN json_str IS NULL THEN 'no_value' WHEN NOT is_object THEN 'not_object'
            ELSE 'bad_timestamp' END AS reason
FROM parsed WHERE event_time IS NULL
""")

FILTER_LEVEL_SQL = with_parsed("""
SELECT "partition", "offset", broker_ts, "timestamp", service, level, message,
       response_time_ms, status_code, event_time
FROM parsed WHERE level = 'ERROR'
""")

ERROR_COUNTS_SQL = with_parsed(f"""
SELECT {iso_z(bucket('event_time', 10))} AS window_start,
       {iso_z(bucket('event_time', 10) + " + INTERVAL 10 SECOND")} AS window_end,
       service, count(*)::BIGINT AS error_count
FROM parsed WHERE event_time IS NOT NULL AND level = 'ERROR'
GROUP BY 1, 2, 3
""")

REQUEST_COUNTS_SQL = with_parsed(f"""
SELECT {iso_z(bucket('event_time', 10))} AS window_start,
       {iso_z(bucket('event_time', 10) + " + INTERVAL 10 SECOND")} AS window_end,
       service, count(*)::BIGINT AS request_count
FROM parsed WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3
""")

COMBINED_WINDOW_COUNTS_SQL = with_parsed(f"""
SELECT {bucket('event_time', 10)} AS window_start,
       {bucket('event_time', 10)} + INTERVAL 10 SECOND AS window_end,
       service, count(*)::BIGINT AS request_count,
       count(*) FILTER (WHERE level = 'ERROR')::BIGINT AS error_count
FROM parsed WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3
""")

PEEK_MESSAGES_SQL = with_parsed("""
SELECT row_number() OVER (ORDER BY broker_ts, "partition", "offset")::INTEGER AS rank,
       "partition", "offset", broker_ts, json_str
FROM parsed ORDER BY broker_ts, "partition", "offset" LIMIT 5
""")


# Timestamps as UTC wall-clock values, the form Spark returns them in.
PARSE_LOGS_SQL = utc_wall(PARSE_LOGS_SQL, 'broker_ts', 'event_time')
EVENT_TIMES_SQL = utc_wall(EVENT_TIMES_SQL, 'event_time')
DECODE_PAYLOAD_SQL = utc_wall(DECODE_PAYLOAD_SQL, 'broker_ts')
QUARANTINE_BAD_RECORDS_SQL = utc_wall(QUARANTINE_BAD_RECORDS_SQL, 'broker_ts')
FILTER_LEVEL_SQL = utc_wall(FILTER_LEVEL_SQL, 'broker_ts', 'event_time')
COMBINED_WINDOW_COUNTS_SQL = utc_wall(COMBINED_WINDOW_COUNTS_SQL, 'window_start', 'window_end')
PEEK_MESSAGES_SQL = utc_wall(PEEK_MESSAGES_SQL, 'broker_ts')
