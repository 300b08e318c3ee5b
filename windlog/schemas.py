"""Declared schemas: every input and stored table is read with a fixed schema."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The six fields of one log event, in message order.
LOG_FIELDS = StructType([
    StructField("timestamp", StringType(), True),
    StructField("service", StringType(), True),
    StructField("level", StringType(), True),
    StructField("message", StringType(), True),
    StructField("response_time_ms", IntegerType(), True),
    StructField("status_code", IntegerType(), True),
])
LOG_FIELD_NAMES = [f.name for f in LOG_FIELDS.fields]
STRING_FIELDS = ("timestamp", "service", "level", "message")
INT_FIELDS = ("response_time_ms", "status_code")

# Comments attached to the lake table's columns.
LOG_FIELD_COMMENTS = {
    "timestamp": "Event time as ISO-8601 text, UTC when no offset is given",
    "service": "Name of the service that logged the event",
    "level": "Log level, such as INFO, WARN or ERROR",
    "message": "Free-text log message",
    "response_time_ms": "Response time in milliseconds",
    "status_code": "HTTP status code",
}

# A raw record as delivered by the topic: position, arrival time and payload.
RAW_RECORD = StructType([
    StructField("partition", IntegerType(), True),
    StructField("offset", LongType(), True),
    StructField("broker_ts", TimestampType(), True),
    StructField("value", BinaryType(), True),
])
RECORD_KEY = ["partition", "offset"]
ARRIVAL_ORDER = ["broker_ts", "partition", "offset"]

# Stored count revisions, one store per index name.
ERROR_COUNT_DOC = StructType([
    StructField("index_name", StringType(), True),
    StructField("batch_id", LongType(), True),
    StructField("window_start", TimestampType(), True),
    StructField("window_end", TimestampType(), True),
    StructField("service", StringType(), True),
    StructField("error_count", LongType(), True),
])
REQUEST_COUNT_DOC = StructType([
    StructField("index_name", StringType(), True),
    StructField("batch_id", LongType(), True),
    StructField("window_start", TimestampType(), True),
    StructField("window_end", TimestampType(), True),
    StructField("service", StringType(), True),
    StructField("request_count", LongType(), True),
])


def count_doc_schema(count_col: str) -> StructType:
    """Stored revision schema for a count column name."""
    return StructType(ERROR_COUNT_DOC.fields[:-1] + [StructField(count_col, LongType(), True)])


# Known services and the scenarios they log.
SCENARIO = StructType([
    StructField("service", StringType(), True),
    StructField("ordinal", IntegerType(), True),
    StructField("action", StringType(), True),
    StructField("level", StringType(), True),
    StructField("message", StringType(), True),
    StructField("status_code", IntegerType(), True),
    StructField("rt_min", IntegerType(), True),
    StructField("rt_max", IntegerType(), True),
])

# Requests to inject a burst of events.
EVENT_REQUEST = StructType([
    StructField("request_id", LongType(), True),
    StructField("requested_at", TimestampType(), True),
    StructField("service", StringType(), True),
    StructField("action", StringType(), True),
    StructField("count", IntegerType(), True),
])

TABLE_SCHEMAS = {
    "log_records": RAW_RECORD,
    "scenario_catalog": SCENARIO,
    "log_requests": EVENT_REQUEST,
    "error_count_docs": ERROR_COUNT_DOC,
    "request_count_docs": REQUEST_COUNT_DOC,
}

FEED_EVENT = ArrayType(LOG_FIELDS)

# The keyed table of current counts, both series together.
LATEST_COUNT = StructType([
    StructField("series", StringType(), True),
    StructField("index_name", StringType(), True),
    StructField("window_start", TimestampType(), True),
    StructField("window_end", TimestampType(), True),
    StructField("service", StringType(), True),
    StructField("count", LongType(), True),
    StructField("batch_id", LongType(), True),
])
